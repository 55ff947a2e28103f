"""A toxicity score: a small convolutional network over hashed words.

Every word is looked up by its hash and by the hashes of its first four and five
bytes, so that forms of a known stem are recognised too; its embedding is the
sum of theirs. Filters over one, two and three words, max pooling over the whole
text and a logistic layer follow. The network learns from all labelled documents:
in each round every task goes on from the same network with its own share of them,
and the networks that result are averaged. A threshold is calibrated for each
language, which is guessed from function words, and the score is shifted so that it
lies at 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labels import fold, one_label
from tillroll.llm.similarity_join import _marked, _numbers, bit_map, stored
from tillroll.llm.words import STOP_WORDS, Words, hash_words, in_pieces, leading_bytes, mix, text_bytes, word_spans
from tillroll.session import new_work_dir, read_table
from tillroll.sources.tables import remove_own_folder

FOLDS, HELD_OUT = 5, 0
STEMS = (4, 5)
# A word or stem gets an embedding when it stands in so many of the labelled documents, and
# in one of so many, so that the network doesn't grow with their number.
LEAST_DOCUMENTS, RAREST = 5, 2_000
BATCH, RATE = 64, 0.02
# All documents are learned from in each round. Few of them need more rounds, until
# so many texts were seen.
LEAST_ROUNDS, MOST_ROUNDS, LEAST_SEEN = 3, 8, 50_000
# Documents that one task learns from in a round; more of them make more tasks.
LEARNER_DOCUMENTS = 8192
# Thresholds are told apart to this part of a margin.
STEPS_A_MARGIN = 256
SIZE, FILTERS, WIDTHS = 8, 6, (1, 2, 3)
LANGUAGES = (*STOP_WORDS, "other")


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three hashes per word (a row each) and the bounds of the texts' words."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    hashes = [hash_words(texts).hashes]
    for size in STEMS:
        if not len(starts):
            hashes.append(hashes[0])
            continue
        stem = np.zeros((len(starts), 8), np.uint8)
        stem[:, :size] = leading_bytes(data, starts, ends, size)
        hashes.append(mix(stem.view(np.uint64)[:, 0] + np.uint64(size)))
    return np.stack(hashes), np.searchsorted(starts, bounds)


_STOPS = [np.unique(hash_words(pa.array(words)).hashes) for words in STOP_WORDS.values()]


def guess_languages(words: Words) -> np.ndarray:
    """The number in ``LANGUAGES`` whose function words each text has most of."""
    counts = [np.diff(np.concatenate(([0], np.cumsum(np.isin(words.hashes, own))))[words.bounds]) for own in _STOPS]
    return np.where(np.max(counts, 0) > 0, np.argmax(counts, 0), len(_STOPS))


def _pool(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The largest value of each text and filter, 0 at least."""
    out = np.zeros((len(bounds) - 1, values.shape[1]), np.float32)
    some = np.flatnonzero(np.diff(bounds) > 0)
    if len(some):
        out[some] = np.maximum(np.maximum.reduceat(values, bounds[some], 0), 0)
    return out


class ToxicityNet:
    def __init__(self, known: np.ndarray, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.known = known
        """Sorted hashes with an embedding; row 0 stands for all others and is zero."""
        start = {
            "embed": rng.normal(0, 0.1, (len(known) + 1, SIZE)),
            **{f"filter{w}": rng.normal(0, 0.3, (w, SIZE, FILTERS)) for w in WIDTHS},
            "bias": np.zeros(FILTERS * len(WIDTHS)), "out": rng.normal(0, 0.3, FILTERS * len(WIDTHS)), "start": np.zeros(1),
        }
        start["embed"][0] = 0
        self.shapes = {name: part.shape for name, part in start.items()}
        self.weights = np.concatenate([part.ravel() for part in start.values()]).astype(np.float32)
        self.shift = np.zeros(len(LANGUAGES), np.float32)

    def parts(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Views of the parts of the network in a vector with all its weights."""
        ends = np.cumsum([int(np.prod(shape)) for shape in self.shapes.values()])
        return {name: own.reshape(shape) for (name, shape), own in zip(self.shapes.items(), np.split(weights, ends[:-1]))}

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(hashes.shape, np.int32)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, 0).astype(np.int32)

    def convolve(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """All filters at each word; a filter doesn't reach into the next text."""
        parts = self.parts(self.weights)
        x = sum(parts["embed"].take(own, 0) for own in rows)
        out = []
        for w in WIDTHS:
            value = x @ parts[f"filter{w}"][0]
            for k in range(1, w):
                ahead = x @ parts[f"filter{w}"][k]
                for back in range(k):
                    first = bounds[:-1] + back
                    ahead[first[first < bounds[1:]]] = 0
                value[:-k] += ahead[k:]
            out.append(value)
        return np.concatenate(out, 1) + parts["bias"]

    def margin(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        parts = self.parts(self.weights)
        return _pool(self.convolve(rows, bounds), bounds) @ parts["out"] + parts["start"]

    def slope(self, rows: np.ndarray, bounds: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The gradient of the weighted logistic loss. Of each text and filter only the
        place with the largest value gets one."""
        slope = np.zeros_like(self.weights)
        parts, grads = self.parts(self.weights), self.parts(slope)
        values = self.convolve(rows, bounds)
        pooled = _pool(values, bounds)
        error = (weight * (1 / (1 + np.exp(-(pooled @ parts["out"] + parts["start"]))) - y) / len(y)).astype(np.float32)
        grads["out"][:], grads["start"][0] = pooled.T @ error, error.sum()
        back = error[:, None] * parts["out"] * (pooled > 0)
        grads["bias"][:] = back.sum(0)
        places = np.stack([a + values[a:b].argmax(0) if a < b else np.zeros(values.shape[1], np.int64)
                           for a, b in zip(bounds, bounds[1:])])
        for i, w in enumerate(WIDTHS):
            text, column = np.nonzero(back[:, i * FILTERS:(i + 1) * FILTERS])
            for k in range(w):
                at = places[text, i * FILTERS + column] + k
                inside = at < bounds[text + 1]
                used, own, f = rows[:, at[inside]], back[text, i * FILTERS + column][inside, None], column[inside]
                np.add.at(grads[f"filter{w}"][k].T, f, own * parts["embed"][used].sum(0))
                np.add.at(grads["embed"], used, np.broadcast_to(own * parts[f"filter{w}"][k].T[f], (*used.shape, SIZE)))
        grads["embed"][0] = 0
        return slope

    def calibrate(self, language: int, places: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> None:
        """Set a language's threshold to that with the fewest errors, each label weighing
        the same. ``clean`` and ``toxic`` documents have margins within the step that
        begins at each of the ascending ``places``."""
        if not clean.sum() or not toxic.sum():
            return
        missed = np.concatenate(([0], np.cumsum(toxic))) / toxic.sum()
        wrong = 1 - np.concatenate(([0], np.cumsum(clean))) / clean.sum()
        cuts = np.concatenate(([places[0] - 1], (places[1:] + places[:-1] + 1) / 2, [places[-1] + 2])) / STEPS_A_MARGIN
        errors = missed + wrong
        self.shift[language] = np.median(cuts[errors <= errors.min() + 1e-12])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each whole text is toxic."""
        hashes, bounds = word_features(texts)
        margin = self.margin(self.rows(hashes), bounds) - self.shift[guess_languages(Words(hashes[0], bounds))]
        return 1 / (1 + np.exp(-margin.astype(float)))


class Learned(NamedTuple):
    """What a task, or several together, learned in a round."""
    documents: int
    weights: np.ndarray


def _average(batches: Iterator[pa.RecordBatch]) -> Learned:
    """The mean of several networks, each weighing as much as the documents behind it."""
    documents, total = 0, np.zeros(1)
    for batch in batches:
        for row in batch.to_pylist():
            total = total + row["documents"] * np.frombuffer(row["weights"], np.float32).astype(float)
            documents += row["documents"]
    return Learned(documents, (total / max(documents, 1)).astype(np.float32))


def _one_row(learned: Learned) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([learned.documents]), pa.array([learned.weights.tobytes()])], ["documents", "weights"])


def _word_rows(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's rows of the embedding, and the bounds of the texts' words."""
    texts = [np.frombuffer(words, np.int32).reshape(1 + len(STEMS), -1) for words in column.to_pylist()]
    return texts, np.concatenate(([0], np.cumsum([t.shape[1] for t in texts])))


def learn_round(examples: DataFrame, net: ToxicityNet, weight: np.ndarray, turn: int, rate: float) -> np.ndarray:
    """The weights of ``net`` after going once over all ``examples`` (label and words, the rows
    of the embedding) with Adam. ``weight`` has the weight of either label."""
    sent = examples.sparkSession.sparkContext.broadcast(net)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, steps, documents = copy(sent.value), 0, 0
        net.weights = net.weights.copy()
        mean, square = np.zeros_like(net.weights), np.zeros_like(net.weights)
        rng = np.random.default_rng(turn)
        for piece in in_pieces(batches, "words", 16 << 20):
            texts, _ = _word_rows(piece.column("words"))
            y = piece.column("label").to_numpy().astype(np.int64)
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                own = order[at:at + BATCH]
                rows = np.concatenate([texts[i] for i in own], 1)
                rows = np.where(rng.random(rows.shape, np.float32) < 0.4, 0, rows)  # so that no single word decides
                slope = net.slope(rows, np.concatenate(([0], np.cumsum([texts[i].shape[1] for i in own]))), y[own], weight[y[own]])
                steps += 1
                # Words that the batch says nothing about stay as they are.
                moved = np.flatnonzero(slope)
                mean[moved] += 0.1 * (slope[moved] - mean[moved])
                square[moved] += 0.001 * (slope[moved] ** 2 - square[moved])
                net.weights[moved] -= rate * (mean[moved] / (1 - 0.9 ** steps)) / (np.sqrt(square[moved] / (1 - 0.999 ** steps)) + 1e-8)
            documents += len(order)
        if documents:
            yield _one_row(Learned(documents, net.weights))

    schema = "documents long, weights binary"
    learned = examples.mapInArrow(learn, schema)
    parts = learned.rdd.getNumPartitions()
    while parts > 32:
        parts = -(-parts // 32)
        learned = learned.repartition(parts).mapInArrow(
            lambda batches: (_one_row(own) for own in [_average(batches)] if own.documents), schema)
    result = _average(learned.toArrow().to_batches())
    sent.destroy()
    return result.weights


def find_known_words(labelled: DataFrame, documents: int) -> np.ndarray:
    """The hashes of words and stems that stand in enough of the labelled documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            hashes, bounds = word_features(batch.column("text"))
            seen, at = np.unique(hashes, return_inverse=True)
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            pairs = np.unique(at.reshape(hashes.shape) * batch.num_rows + text)
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(
                np.bincount(pairs // batch.num_rows, minlength=len(seen)))], ["hash", "n"])

    known = labelled.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(
        F.col("n") >= max(LEAST_DOCUMENTS, documents / RAREST)).select("hash").toArrow()
    return np.sort(known.column("hash").to_numpy().view(np.uint64))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityNet:
    """Learn from all labelled documents, or those where ``usable`` holds. Without labelled documents of
    both kinds every text scores under 0.5."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "toxicity")
    known = one_label(labels, "toxic")
    if usable is not None:
        known = known.where(usable)
    asked = spark.sparkContext.broadcast(bit_map(known, "doc_id"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_marked(asked.value, _numbers(batch, "doc_id"))))

    # Most texts without a label are left out before the join, which spares their shuffle.
    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(choose, "doc_id long, text string")
    labelled = stored(texts.join(known, "doc_id").dropDuplicates(["doc_id"]).select("label", "text"), f"{folder}/texts", "zstd")
    counts = dict(labelled.groupBy("label").count().collect())
    if len(counts) < 2:
        net = ToxicityNet(np.zeros(0, np.uint64))
        net.parts(net.weights)["start"][0] = -5
        remove_own_folder(spark, folder)
        return net
    documents = sum(counts.values())
    net = ToxicityNet(find_known_words(labelled, documents))
    sent = spark.sparkContext.broadcast(net)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            hashes, bounds = word_features(batch.column("text"))
            rows = sent.value.rows(hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(guess_languages(Words(hashes[0], bounds))),
                 pa.array([rows[:, a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["label", "language", "words"])

    examples = stored(labelled.mapInArrow(look_up, "label double, language long, words binary"), folder, "zstd")
    remove_own_folder(spark, f"{folder}/texts")
    weight = np.array([documents / (2 * counts[label]) for label in (0.0, 1.0)])
    rounds = min(max(-(-LEAST_SEEN // documents), LEAST_ROUNDS), MOST_ROUNDS)
    for turn in range(rounds):
        net.weights = learn_round(examples.select("label", "words").coalesce(-(-documents // LEARNER_DOCUMENTS)), net, weight,
                                  turn, RATE * (1 - turn / rounds))
    sent.destroy()
    sent = spark.sparkContext.broadcast(net)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "words"):
            rows, bounds = _word_rows(batch.column("words"))
            margins = np.floor(sent.value.margin(np.concatenate(rows, 1), bounds) * STEPS_A_MARGIN)
            yield pa.RecordBatch.from_arrays([batch.column("language"), batch.column("label"), pa.array(margins.astype(np.int64))],
                                             ["language", "label", "place"])

    margins = examples.mapInArrow(place, "language long, label double, place long").groupBy("language", "place").agg(
        F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).toPandas()
    for language, own in margins.sort_values("place").groupby("language"):
        net.calibrate(language, *(own[c].to_numpy() for c in ("place", "clean", "toxic")))
    sent.destroy()
    asked.destroy()
    remove_own_folder(spark, folder)
    return net


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1: toxic).

    ``labels`` has doc_id and toxic; documents held out aren't learned from.
    Missing texts score like empty ones, repeated rows are scored each.
    """
    net = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels, fold("doc_id", FOLDS) != HELD_OUT))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(net.value.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; all columns stay."""
    net = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            yield batch.filter(pa.array(net.value.score(batch.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document of the ``documents`` table."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
