"""Finding passages of benchmark items in documents.

Every document is read in windows as long as the items, in words; one shorter than
an item is a single window. A window that shares no shingle with an item can't be
similar to it, so only the windows around shared shingles get a SimHash
fingerprint. An index over the fingerprints' eight blocks finds all items within
the Hamming radius: of 24 differing bits, some block has three at most. What it
finds is verified by the exact similarity of the shingles, weighted by how often
each occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import SHINGLE_WORDS, Words, hash_words, in_pieces, shingle_hashes
from tillroll.session import read_table

LEAST_SIMILARITY = 0.75
# Sets with a similarity of 0.75 differ in 11 of 64 bits on average, with a standard
# deviation of 3; the radius is four deviations beyond.
RADIUS, BLOCKS = 24, 8
# Items are sent to the executors in groups of about this many, each with a pass of its own.
ITEMS_AT_ONCE = 50_000

_BLOCK_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """SimHashes (rows of eight bytes) of every run of ``size`` shingles."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    total = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, 0, dtype=np.int32)))
    return np.packbits(total[size:] - total[:-size] > 0, axis=1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The shingles that two lists share over all of theirs, repeats included."""
    keys, counts = np.unique(np.concatenate((a, b)), return_counts=True)
    own = np.zeros(len(keys), np.int64)
    np.add.at(own, np.searchsorted(keys, a), 1)
    return float(np.minimum(own, counts - own).sum() / max(np.maximum(own, counts - own).sum(), 1))


class Match(NamedTuple):
    text: int
    item_id: int | None
    similarity: float
    first_word: int


class ItemsOfOneLength:
    def __init__(self, n_words: int, ids: list[int | None], shingles: list[np.ndarray]) -> None:
        self.n_words, self.ids, self.shingles = n_words, ids, shingles
        self.runs = len(shingles[0])
        self.known = np.unique(np.concatenate(shingles))
        self.prints = np.concatenate([fingerprints(s, self.runs) for s in shingles])
        # near[b, v]: the items whose block b is close enough to the value v.
        self.near = np.stack([_BLOCK_DISTANCE[:, self.prints[:, b]] <= RADIUS // BLOCKS for b in range(BLOCKS)])

    def search(self, shingles: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """Of each similar item the number, its best similarity and where that begins.
        ``anchors``: where the text has shingles of the items."""
        best: dict[int, tuple[float, int]] = {}
        breaks = np.flatnonzero(np.diff(anchors) > self.runs) + 1
        for near in np.split(anchors, breaks):
            low = max(0, int(near[0]) - self.runs + 1)
            part = shingles[low:int(near[-1]) + self.runs]
            # A text shorter than the items is one window.
            size = min(self.runs, len(part))
            prints = fingerprints(part, size)
            found = np.zeros((len(prints), len(self.ids)), bool)
            for b in range(BLOCKS):
                found |= self.near[b, prints[:, b]]
            for at, item in np.argwhere(found):
                if np.bitwise_count(prints[at] ^ self.prints[item]).sum() <= RADIUS:
                    similarity = weighted_similarity(part[at:at + size], self.shingles[item])
                    if similarity >= LEAST_SIMILARITY and similarity > best.get(item, (0.0, 0))[0]:
                        best[item] = (similarity, low + int(at))
        for item, (similarity, at) in best.items():
            yield item, similarity, at


class Benchmark:
    """Benchmark items by their length in words. Items without words match nothing."""

    def __init__(self, ids: list[int | None], texts: list[str | None]) -> None:
        words = hash_words(pa.array(texts, pa.string()))
        by_length: dict[int, list[int]] = {}
        for i, n in enumerate(np.diff(words.bounds).tolist()):
            by_length.setdefault(n, []).append(i)
        self.lengths = []
        for n, own in sorted(by_length.items()):
            if n:
                hashes, bounds = shingle_hashes(words, min(n, SHINGLE_WORDS))
                self.lengths.append(ItemsOfOneLength(n, [ids[i] for i in own], [hashes[bounds[i]:bounds[i + 1]] for i in own]))

    def search(self, texts: pa.Array) -> Iterator[Match]:
        """All items found in each text, text after text within a length."""
        words = hash_words(texts)
        for size in sorted({min(x.n_words, SHINGLE_WORDS) for x in self.lengths}):
            hashes, bounds = shingle_hashes(words, size)
            lengths = [x for x in self.lengths if min(x.n_words, SHINGLE_WORDS) == size]
            known = np.unique(np.concatenate([x.known for x in lengths]))
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            anchors = np.flatnonzero(known[at] == hashes)
            rows = np.searchsorted(bounds, anchors, "right") - 1
            for own in np.split(np.arange(len(anchors)), np.flatnonzero(np.diff(rows)) + 1) if len(anchors) else ():
                row = int(rows[own[0]])
                text, places = hashes[bounds[row]:bounds[row + 1]], anchors[own] - bounds[row]
                for items in lengths:
                    hit = places[np.isin(text[places], items.known)]
                    for item, similarity, start in items.search(text, hit) if len(hit) else ():
                        yield Match(row, items.ids[item], similarity, start)


def _in_groups(benchmark: DataFrame, at_once: int) -> Iterator[Benchmark]:
    groups = max(1, -(-benchmark.count() // at_once))
    for group in range(groups):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).select("item_id", "text").collect()
        yield Benchmark([r.item_id for r in rows], [r.text for r in rows])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Every benchmark item found in a whole text: doc_id, item_id, the similarity of
    the best window and the number of its first word.

    Missing and empty texts hold no item; repeated rows are searched each.
    """
    found = None
    for items in _in_groups(benchmark, at_once):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches):
                matches = list(shared.value.search(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([m.text for m in matches], pa.int64())),
                     pa.array([m.item_id for m in matches], pa.int64()), pa.array([m.similarity for m in matches], pa.float64()),
                     pa.array([m.first_word for m in matches], pa.int64())], ["doc_id", "item_id", "similarity", "first_word"])

        part = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, similarity double, first_word long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    for items in _in_groups(benchmark, at_once):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[m.text for m in shared.value.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items of ``benchmark`` found in the ``documents`` table."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
