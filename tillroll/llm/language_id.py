"""Language identification by unigrams over a fixed public vocabulary.

Each language has a probability for every piece of the vocabulary. The
probability of a word is the sum over all its segmentations into pieces, found
by a forward algorithm, so no single segmentation has to be right. The piece
probabilities are learned by expectation maximisation, which counts each piece
by the share of the segmentations that use it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.labels import fold
from tillroll.llm.words import LOWER, hash_words, in_pieces, mix, text_bytes, word_spans
from tillroll.session import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
FOLDS, HELD_OUT = 5, 0
# Per language, at most so many documents are learned from (those with the smallest
# hashed ids), and of their words the most frequent ones.
MOST_DOCUMENTS, MOST_WORDS = 500, 10_000
ROUNDS = 3
REMEMBERED_WORDS = 1_500_000
# New words are scored in groups of about this many bytes.
BYTES_AT_ONCE = 1 << 18
UNDETERMINED = "und"


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def hash_pieces(pieces: set[bytes]) -> dict[int, np.ndarray]:
    """By size in bytes, the sorted 64-bit hashes of the pieces."""
    by_size: dict[int, list[bytes]] = {}
    for piece in pieces:
        by_size.setdefault(len(piece), []).append(piece)
    tables = {}
    for size, own in sorted(by_size.items()):
        letters = np.frombuffer(b"".join(own), np.uint8).reshape(-1, size)
        hashes = np.zeros(len(own), np.uint64)
        for column in letters.T:
            hashes = hashes * _BASE + _BYTE_VALUES[column]
        tables[size] = np.sort(hashes)
    return tables


def read_pieces(path: str) -> dict[int, np.ndarray]:
    """The hashes of the vocabulary's pieces, lower-cased, without white space; every
    single byte is a piece."""
    with open(path, "rb") as file:
        tokens = {base64.b64decode(line.split()[0]).lower().strip() for line in file}
    return hash_pieces((tokens | {bytes([b]) for b in range(256)}) - {b""})


class WordBytes(NamedTuple):
    letters: np.ndarray
    """The lower-cased bytes of all words, one after the other."""
    bounds: np.ndarray

    def find(self, pieces: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size by size, where pieces start in the words, and their numbers."""
        at, first = np.arange(len(self.letters)), 0
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - at
        values, hashes = _BYTE_VALUES[self.letters], np.zeros(len(at), np.uint64)
        for size in range(1, max(pieces) + 1):
            fits = left[at] >= size
            at = at[fits]
            hashes = hashes[fits] * _BASE + values[at + size - 1]
            if size in pieces:
                table = pieces[size]
                found = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
                real = table[found] == hashes
                yield size, at[real], found[real] + first
                first += len(table)


def take_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> WordBytes:
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    return WordBytes(LOWER[data[np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])]], bounds)


class Segmentations:
    """Which pieces lie where in some words. A word of n bytes has n + 1 borders. The
    first borders of all words are numbered first, then the second ones and so on, each
    time from the longest word to the shortest."""

    def __init__(self, words: WordBytes, pieces: dict[int, np.ndarray]) -> None:
        lengths = np.diff(words.bounds)
        row = np.empty(len(lengths), np.int64)
        row[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        shorter = np.concatenate(([0], np.cumsum(np.bincount(lengths))[:-1]))
        self.first = np.concatenate(([0], np.cumsum(len(lengths) - shorter)))
        self.last = self.first[lengths] + row
        rows = np.repeat(row, lengths)
        place = np.arange(len(rows)) - np.repeat(words.bounds[:-1], lengths)
        found = [(self.first[place[at]] + rows[at], self.first[place[at] + size] + rows[at], number)
                 for size, at, number in words.find(pieces)]
        source, target, number = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(target, kind="stable")
        self.source, self.target, self.number = source[order], target[order], number[order]
        self.begin = np.searchsorted(self.target, np.arange(self.first[-1] + 1))
        """Where the pieces that end at each border begin in the lists."""

    def forward(self, logs: np.ndarray) -> np.ndarray:
        """The log probability of all segmentations up to each border, for each language
        (a column of ``logs``, which has those of the pieces)."""
        sums = np.zeros((self.first[-1], logs.shape[1]))
        for low, high in zip(self.first[1:-1], self.first[2:]):
            a, b = self.begin[low], self.begin[high]
            sums[low:high] = np.logaddexp.reduceat(sums[self.source[a:b]] + logs[self.number[a:b]], self.begin[low:high] - a)
        return sums

    def scores(self, logs: np.ndarray) -> np.ndarray:
        """The log probability of each word in each language."""
        return self.forward(logs)[self.last]

    def expected(self, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of all words."""
        ahead, behind = self.forward(logs[:, None])[:, 0], np.full(self.first[-1], -np.inf)
        behind[self.last] = np.log(counts) - ahead[self.last]
        own = logs[self.number]
        for low, high in zip(self.first[-2:0:-1], self.first[:1:-1]):
            a, b = self.begin[low], self.begin[high]
            np.logaddexp.at(behind, self.source[a:b], behind[self.target[a:b]] + own[a:b])
        return np.bincount(self.number, np.exp(behind[self.target] + own + ahead[self.source]), len(logs))


class LanguageModel:
    def __init__(self, languages: list[str], pieces: dict[int, np.ndarray], logs: np.ndarray) -> None:
        self.languages, self.pieces, self.logs = languages, pieces, logs
        self.keys, self.known = np.zeros(0, np.uint64), np.zeros((0, len(languages)), np.float32)

    def __getstate__(self) -> tuple:
        return self.languages, self.pieces, self.logs

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def new_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        groups = np.cumsum(ends - starts) // BYTES_AT_ONCE
        cuts = np.flatnonzero(np.diff(groups)) + 1
        return np.concatenate([np.zeros((0, len(self.languages)))] + [
            Segmentations(take_words(data, a, b), self.pieces).scores(self.logs)
            for a, b in zip(np.split(starts, cuts), np.split(ends, cuts)) if len(a)])

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of all words, and the texts' bounds; words met before are
        remembered."""
        hashes, bounds = hash_words(texts)
        data, text_bounds = text_bytes(texts)
        starts, ends = word_spans(data, text_bounds)
        unique, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, unique), max(len(self.keys) - 1, 0))
        new = self.keys[at] != unique if len(self.keys) else np.ones(len(unique), bool)
        scores = np.empty((len(unique), len(self.languages)), np.float32)
        scores[~new] = self.known[at[~new]] if len(self.keys) else 0
        scores[new] = self.new_scores(data, starts[sample[new]], ends[sample[new]])
        if len(self.keys) > REMEMBERED_WORDS:
            self.keys, self.known = self.keys[:0], self.known[:0]
        place = np.searchsorted(self.keys, unique[new])
        self.keys, self.known = np.insert(self.keys, place, unique[new]), np.insert(self.known, place, scores[new], 0)
        return scores[back], bounds

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's likeliest language, and its probability."""
        scores, bounds = self.word_scores(texts)
        sums = np.zeros((len(scores) + 1, len(self.languages)))
        np.cumsum(scores, 0, out=sums[1:], dtype=float)
        total = np.diff(sums[bounds], axis=0)
        shares = np.exp(total - total.max(1, keepdims=True))
        return total.argmax(1), shares.max(1) / shares.sum(1)


def learn_languages(docs: DataFrame, tokenizer_dir: str | None = None) -> LanguageModel:
    """Learn every language in ``lang`` from a bounded sample of its documents."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ids = docs.where("lang is not null and text is not null").select("lang", "doc_id").withColumn(
        "place", F.row_number().over(chosen)).where(F.col("place") <= MOST_DOCUMENTS).select("lang", "doc_id")
    words = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
             .select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").count().withColumn("place", F.row_number().over(frequent))
             .where(F.col("place") <= MOST_WORDS).orderBy("lang", "place").toPandas())
    languages, n_pieces = sorted(words["lang"].unique()), sum(map(len, pieces.values()))
    logs = np.zeros((n_pieces, len(languages)))
    for i, language in enumerate(languages):
        own = words[words["lang"] == language]
        data, bounds = text_bytes(pa.array(own["word"], pa.string()))
        segmentations = Segmentations(take_words(data, bounds[:-1], bounds[1:]), pieces)
        chance = np.full(n_pieces, 1 / n_pieces)
        for _ in range(ROUNDS):
            used = segmentations.expected(np.log(chance), own["count"].to_numpy(float)) + 0.01
            chance = used / used.sum()
        logs[:, i] = np.log(chance)
    return LanguageModel(languages, pieces, logs)


def identify_languages(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict every document's language: doc_id, held_out, lang_pred and score.

    Documents held out aren't learned from. A missing text, one without a letter,
    and every text when there is nothing to learn from is ``und`` with score 0.
    Repeated rows are predicted each.
    """
    model = learn_languages(docs.where(fold("doc_id", FOLDS) != HELD_OUT), tokenizer_dir)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            best, score = shared.value.predict(batch.column("text"))
            names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lettered"), names, pa.array(score)],
                                             ["doc_id", "lettered", "lang_pred", "score"])

    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    held_out = (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out")
    if not model.languages:
        return texts.select("doc_id", held_out, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(predict, "doc_id long, lettered boolean, lang_pred string, score double").select(
        "doc_id", held_out, F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the ``documents`` table."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
