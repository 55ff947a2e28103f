"""A learned quality score: gradient-boosted trees over document statistics.

One pass over the texts turns each document into a dozen numbers. Trees are
grown on histograms of those numbers over a bounded sample of labelled
documents, and flattened into arrays, so that scoring walks all documents of a
batch down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labels import fold, one_label
from tillroll.llm.words import STOP_WORDS, hash_words, in_pieces, shingle_hashes, text_bytes
from tillroll.session import read_table, shared_root

STATISTICS = ("log_words", "word_bytes", "words_per_line", "capitals", "digits", "stops", "exclamations", "marks",
              "stop_words", "distinct_words", "distinct_runs", "one_byte")
# At most so many labelled documents are learned from: those with the smallest hashed ids.
MOST_LABELLED = 20_000
FOLDS, HELD_OUT = 3, 1

# Kinds of bytes: 0 white space, 1 other letters, 2 capitals, 3 digits, 4 . , ; :, 5 ! and ?, 6 other marks, 7 newline.
_KIND = np.ones(256, np.int64)
_KIND[:128] = 6
_KIND[[*range(97, 123)]] = 1
_KIND[[*range(65, 91)]] = 2
_KIND[[*range(48, 58)]] = 3
_KIND[list(b".,;:'\"()-")] = 4
_KIND[list(b"!?")] = 5
_KIND[list(b" \t\x0b\x0c\r")] = 0
_KIND[10] = 7


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` per text; an empty or missing one has zeros."""
    data, bounds = text_bytes(texts)
    words = hash_words(texts)
    n = len(texts)
    row = np.repeat(np.arange(n), np.diff(bounds))
    kinds = np.bincount(row * 8 + _KIND[data], minlength=8 * n).reshape(n, 8).astype(float)
    solid = np.maximum(kinds[:, 1:7].sum(1), 1)
    counts = np.diff(words.bounds).astype(float)
    some = np.maximum(counts, 1)

    def distinct_share(hashes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        own = np.repeat(np.arange(n, dtype=np.uint64), np.diff(limits))
        keys = np.unique((own << np.uint64(44)) | (hashes >> np.uint64(20)))
        return np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=n) / np.maximum(np.diff(limits), 1)

    stops = np.isin(words.hashes, _stop_hashes())
    stop_counts = np.bincount(np.repeat(np.arange(n), np.diff(words.bounds)), stops, n)
    return np.column_stack([
        np.log1p(counts), solid / some, counts / (kinds[:, 7] + 1), *(kinds[:, 2:7] / solid[:, None]).T[:5],
        stop_counts / some, distinct_share(*words), distinct_share(*shingle_hashes(words)),
        kinds.max(1) / np.maximum(kinds.sum(1), 1),
    ]) * (counts > 0)[:, None]


def _stop_hashes() -> np.ndarray:
    return np.unique(hash_words(pa.array(sorted(set().union(*STOP_WORDS.values())))).hashes)


class BoostedTrees:
    """Complete binary trees in arrays: inner node i has the children 2i+1 and 2i+2."""

    def __init__(self, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, least: float = 1.0) -> None:
        self.trees, self.depth, self.bins, self.rate, self.least = trees, depth, bins, rate, least
        self.start = 0.0
        self.feature = np.zeros((0, 2 ** depth - 1), np.int64)
        self.limit = np.zeros((0, 2 ** depth - 1))
        self.leaf = np.zeros((0, 2 ** depth))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn labels of 0 and 1. Without both labels every score is their share,
        one half when there are none."""
        share = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(share / (1 - share)))
        if not len(y) or y.min() == y.max():
            return self
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
        margin = np.full(len(y), self.start)
        features, limits, leaves = [], [], []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, p * (1 - p)
            feature, limit = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, np.inf)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, width = 2 ** level - 1, 2 ** level
                cell = (node - first) * self.bins
                best = np.full(width, 1e-6)
                total = [np.bincount(node - first, w, width)[:, None] for w in (slope, curve)]
                for f, own in enumerate(binned):
                    g, h = (np.bincount(cell + own, w, width * self.bins).reshape(width, self.bins).cumsum(1)[:, :-1]
                            for w in (slope, curve))
                    gain = (g ** 2 / (h + self.least) + (total[0] - g) ** 2 / (total[1] - h + self.least)
                            - total[0] ** 2 / (total[1] + self.least))[:, :len(edges[f])]
                    if gain.shape[1]:
                        at = gain.argmax(1)
                        top = gain[np.arange(width), at]
                        better = np.flatnonzero(top > best)
                        best[better] = top[better]
                        feature[first + better], limit[first + better] = f, edges[f][at[better]]
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
            node -= 2 ** self.depth - 1
            leaf = self.rate * np.bincount(node, slope, 2 ** self.depth) / (
                np.bincount(node, curve, 2 ** self.depth) + self.least)
            margin += leaf[node]
            features.append(feature), limits.append(limit), leaves.append(leaf)
        self.feature, self.limit, self.leaf = np.stack(features), np.stack(limits), np.stack(leaves)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        margin, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id and ``statistics`` of every whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            values = text_statistics(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(values.ravel(), len(STATISTICS)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad); documents held out aren't
    learned from. Repeated rows are scored each.
    """
    shared_root(docs.sparkSession)
    measured = measure_documents(docs).checkpoint()
    known = measured.join(one_label(labels, "quality"), "doc_id").where(fold("doc_id", FOLDS) != HELD_OUT)
    sample = known.orderBy(F.xxhash64("doc_id"), "statistics").limit(most_labelled).select("statistics", "label").toPandas()
    x = np.stack(sample["statistics"]) if len(sample) else np.zeros((0, len(STATISTICS)))
    model = BoostedTrees().fit(x, sample["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned quality of every document of the ``documents`` table."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
