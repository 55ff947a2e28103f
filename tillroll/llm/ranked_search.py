"""Ranked search: for each query text, the documents that score highest.

A document's score sums, over the query's terms, a weight for how rare the term is
times a share that grows with the term's frequency in the document and falls with
the document's length. Scores are whole numbers, so equal scores are really equal.

Each task indexes its own documents, a bounded number at a time: per query term
the documents that hold it, highest impact first. The lists of a query are read
from the top and side by side, without looking documents up (the NRA method). What
was read bounds a document's score from below; the next impact of each list where
it hasn't appeared bounds it from above. Documents that can't reach the best ones are
let go, and reading ends once the scores of all others are settled. The best
documents of all tasks are then ranked together, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import Words, hash_words, in_pieces, text_bytes
from tillroll.session import read_table

# A term's share in a document is tf / (tf + SATURATION * m), where m is 1 for a document
# of average length and LENGTH_SHARE of it follows the length. All three are fractions of SCALE.
SATURATION, LENGTH_SHARE, SCALE = 8, 90, 1000
# Characters of query texts that are searched for in one pass over the documents.
QUERY_CHARACTERS = 1 << 27
# Terms in documents that a task indexes at once.
INDEXED_AT_ONCE = 1 << 22
# Entries read from each list at first; every further step reads four times as deep.
FIRST_DEPTH = 256

# Terms consist of letters, digits and all characters beyond ASCII.
_BLANKED = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def hash_terms(texts: pa.Array) -> Words:
    """A 64-bit hash of every term of each text, with A-Z lower-cased."""
    data, bounds = text_bytes(texts)
    return hash_words(pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(_BLANKED[data])))


class Queries:
    """The distinct terms of several query texts."""

    def __init__(self, rows: list[Row]) -> None:
        self.ids = np.array([r.item_id for r in rows], np.int64)
        words = hash_terms(pa.array([r.text for r in rows], pa.large_string()))
        self.terms, number = np.unique(words.hashes, return_inverse=True)
        self.own = [np.unique(number[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]

    def count_in(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which text holds which term how often."""
        if not len(self.terms):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[at] == words.hashes
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        pairs, counts = np.unique(text[known] * len(self.terms) + at[known], return_counts=True)
        return *np.divmod(pairs, len(self.terms)), counts


def query_blocks(queries: DataFrame, characters: int = QUERY_CHARACTERS) -> Iterator[Queries]:
    """The queries in blocks of bounded size; the texts of equal item_id are one query."""
    texts = queries.where("item_id is not null").groupBy("item_id").agg(
        F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text"))
    block, size = [], 0
    for row in texts.toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= characters:
            yield Queries(block)
            block, size = [], 0
    if block:
        yield Queries(block)


class Statistics(NamedTuple):
    documents: int
    """Documents with a term."""
    length: int
    """Their terms, repeats included."""
    weights: np.ndarray
    """Per query term, how rare it is."""

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What terms add to the scores of documents of the given lengths."""
        relative = 100 - LENGTH_SHARE + LENGTH_SHARE * length * self.documents // max(self.length, 1)
        return self.weights[term] * (SCALE ** 3 * count // (SCALE * count + SATURATION * relative))


def gather_statistics(docs: DataFrame, queries: Queries) -> Statistics:
    """Count documents, terms, and the documents that hold each query term."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.terms) + 2, np.int64)
        for batch in in_pieces(batches):
            words = hash_terms(batch.column("text"))
            held = shared.value.count_in(words)[1]
            total[:-2] += np.bincount(held, minlength=len(total) - 2)
            total[-2:] += np.count_nonzero(np.diff(words.bounds)), len(words.hashes)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    shared.destroy()
    total = np.zeros(len(queries.terms) + 2, np.int64)
    total[sums["term"]] = sums["n"]
    documents, length = total[-2:].tolist()
    return Statistics(documents, length, np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in total[:-2].tolist()], np.int64))


class ImpactLists:
    """For each term the documents that hold it, highest impact first."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, ids: np.ndarray, n_terms: int) -> None:
        order = np.argsort((term + 1 << 36) - impact)
        self.doc, self.impact, self.ids = doc[order], impact[order], ids
        self.bounds = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents with a score above 0, equal scores by id."""
        starts, ends = self.bounds[terms], self.bounds[terms + 1]
        low = np.zeros(len(self.ids))
        seen = np.zeros((len(terms), len(self.ids)), bool)
        possible = np.ones(len(self.ids), bool)
        at, depth = starts, FIRST_DEPTH
        while True:
            till = np.minimum(starts + depth, ends)
            counts = till - at
            entries = np.arange(counts.sum()) + np.repeat(at - np.cumsum(counts) + counts, counts)
            of = np.repeat(np.arange(len(terms)), counts)
            entries, of = (x[possible[self.doc[entries]]] for x in (entries, of))
            low += np.bincount(self.doc[entries], self.impact[entries], len(low))
            seen[of, self.doc[entries]] = True
            at, depth = till, 4 * depth
            ahead = np.zeros(len(terms), np.int64)
            ahead[at < ends] = self.impact[at[at < ends]]
            least = np.partition(low, -k)[-k] if len(low) > k else 0
            open_docs = np.flatnonzero(possible & (low + ahead.sum() >= least))
            missing = ahead @ ~seen[:, open_docs]
            stays = low[open_docs] + missing >= least
            possible[:] = False
            possible[open_docs[stays]] = True
            if not missing[stays].any():
                found = np.flatnonzero(possible & (low > 0))
                found = found[np.lexsort((self.ids[found], -low[found]))[:k]]
                return self.ids[found], low[found].astype(np.int64)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, characters: int = QUERY_CHARACTERS) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id,
    text): item_id, rank from 1, doc_id and score, which is above 0. Equal scores rank
    by doc_id.

    Missing and empty texts have no term: such documents are never found, such queries
    find nothing. Repeated documents each take a rank. Rows without doc_id or item_id
    are left out of the result; the former still count for how rare a term is.
    """
    spark, found = docs.sparkSession, None
    for block in query_blocks(queries, characters):
        shared = spark.sparkContext.broadcast((block, gather_statistics(docs, block)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, statistics = shared.value
            held: list[tuple[np.ndarray, ...]] = []
            ids: list[np.ndarray] = []

            def ranked() -> Iterator[pa.RecordBatch]:
                lists = ImpactLists(*map(np.concatenate, zip(*held)), np.concatenate(ids), len(queries.terms))
                held.clear(), ids.clear()
                for number, terms in zip(queries.ids, queries.own):
                    found, scores = lists.best(terms[statistics.weights[terms] > 0], k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number)), pa.array(found), pa.array(scores)],
                                                     ["item_id", "doc_id", "score"])

            for batch in in_pieces(batches):
                batch = batch.filter(batch.column("doc_id").is_valid())
                words = hash_terms(batch.column("text"))
                doc, term, count = queries.count_in(words)
                held.append((doc + sum(map(len, ids)), term, statistics.impacts(term, count, np.diff(words.bounds)[doc])))
                ids.append(batch.column("doc_id").to_numpy())
                if sum(len(x[0]) for x in held) + sum(map(len, ids)) >= INDEXED_AT_ONCE:
                    yield from ranked()
            if ids:
                yield from ranked()

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item_id long, doc_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
