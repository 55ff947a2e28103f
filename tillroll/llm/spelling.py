"""Spelling variants: words of a corpus that differ by one letter.

The vocabulary is an automaton, a minimal acceptor of its words. Composed with a
transducer that inserts, deletes or replaces one letter, and with the acceptor again,
it accepts the pairs of words that are one edit apart.

The composition is split by its first states. Two words one edit apart have the first
half of their letters in common, or the last half. So each task takes the words that
begin alike, or end alike, and composes the automaton of what is left of them; that
keeps every machine small, however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import in_pieces
from tillroll.session import shared_root

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
# A word is a variant of a near one that is at least so many times as frequent.
TIMES_AS_FREQUENT = 2
# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 20
SLICE = ["backward", "length", "half"]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` for the words of all whole texts that are long and
    frequent enough, with only A-Z in lower case. Missing texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = [(word, n) for word, n in counts.items() if len(word) >= LEAST_LETTERS]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in in_pieces(batches):
            for text in batch.column("text").drop_null().to_pylist():
                lower = text.encode().lower().decode()  # of bytes, only A-Z are letters
                # A very long text isn't held as a list of all its words.
                counts.update(WORD.findall(lower) if len(lower) < 1 << 20 else (m[0] for m in WORD.finditer(lower)))
            if len(counts) > COUNTED_AT_ONCE:
                yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= LEAST_OCCURRENCES)


class Acceptor:
    """The minimal automaton of sorted, distinct words. A state's number is larger than
    those of the states behind it. The words that lead from a state to an end are
    numbered in their order, so they needn't be spelled out."""

    def __init__(self, words: list[str]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.ends: list[bool] = []
        self.sizes: list[int] = []
        self.offsets: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}
        # The states along the last word, which may still get arcs.
        path: list[tuple[dict[str, int], bool]] = [({}, False)]
        last = ""
        for word in words:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            self._close(path, last, shared)
            path += [({}, False) for _ in word[shared:]]
            path[-1] = (path[-1][0], True)
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[tuple[dict[str, int], bool]], last: str, keep: int) -> None:
        while len(path) > keep + 1:
            state = self._state(*path.pop())
            path[-1][0][last[len(path) - 1]] = state

    def _state(self, arcs: dict[str, int], end: bool) -> int:
        key = (end, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            total, offsets = int(end), {}
            for letter, to in arcs.items():
                offsets[letter] = total
                total += self.sizes[to]
            self.arcs.append(arcs)
            self.ends.append(end)
            self.sizes.append(total)
            self.offsets.append(offsets)
        return self._known[key]

    def shared(self, a: int, b: int, but: str = "") -> Iterator[tuple[int, int]]:
        """The words that lead to an end from both states, by their numbers in each;
        without those that begin with the letter ``but``."""
        todo = [(a, b, 0, 0, but)]
        while todo:
            a, b, i, j, but = todo.pop()
            if a == b and not but:
                yield from zip(range(i, i + self.sizes[a]), range(j, j + self.sizes[b]))
                continue
            if self.ends[a] and self.ends[b]:
                yield i, j
            todo += [(to, self.arcs[b][letter], i + self.offsets[a][letter], j + self.offsets[b][letter], "")
                     for letter, to in self.arcs[a].items() if letter != but and letter in self.arcs[b]]

    def one_edit_apart(self) -> list[tuple[int, int]]:
        """The numbers of all pairs of words with one edit between them, each pair once."""
        pairs: list[list[tuple[int, int]]] = []
        for state, arcs in enumerate(self.arcs):
            offsets, found = self.offsets[state], []
            for letter, to in arcs.items():
                at = offsets[letter]
                found += [(at + i, at + j) for i, j in pairs[to]]
                found += [(i, at + j) for i, j in self.shared(state, to, letter)]  # the letter is inserted
                for other, beyond in arcs.items():
                    if other > letter:
                        found += [(at + i, offsets[other] + j) for i, j in self.shared(to, beyond)]
            pairs.append(found)
        return pairs[self.start]


def slices(vocabulary: DataFrame) -> DataFrame:
    """Every word with the slices it belongs to. A slice has the words of ``length`` and
    of one letter more whose first letters, half of ``length``, are equal; the slices
    that look ``backward`` hold words from their last letter to their first."""
    lengths = F.explode(F.filter(F.array(F.length("word") - 1, F.length("word")), lambda n: n >= LEAST_LETTERS))
    half = F.floor(F.col("length") / 2).cast("int")
    both_ways = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    spelled = both_ways.select("n", "backward", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")).alias("spelled"), lengths.alias("length"))
    return spelled.select("backward", "length", F.substring("spelled", F.lit(1), half).alias("half"),
                          F.substr("spelled", half + 1).alias("rest"), "n")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``vocabulary`` (word, n)
    that are one edit apart, in both directions."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for frame in frames:
            yield from frame.itertuples(index=False, name=None)

    def compose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[str, str, int]] = []
        for (backward, length, half), members in groupby(rows(frames), key=lambda row: row[:3]):
            rests, counts = zip(*(row[3:] for row in members))
            if len(rests) < 2:
                continue
            for i, j in Acceptor(rests).one_edit_apart():
                a, b = half + rests[i], half + rests[j]
                # Two of the longer words meet in a slice of their own length.
                if len(a) + len(b) > 2 * length + 1:
                    continue
                if backward:
                    a, b = a[::-1], b[::-1]
                    if a[:len(half)] == b[:len(half)]:
                        continue
                found += [(a, b, counts[j]), (b, a, counts[i])]
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["word", "near", "near_n"])
                found = []
        yield pd.DataFrame(found, columns=["word", "near", "near_n"])

    dealt = slices(vocabulary).repartition(*SLICE).sortWithinPartitions(*SLICE, "rest")
    return dealt.mapInPandas(compose, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that its forms lead to. Each step doubles
    how far a word has come; forms grow in frequency, so they never lead in a circle."""
    at = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = at.select(F.col("word").alias("via"), F.col("root").alias("beyond"))
        moved = at.join(further, F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        if moved.where("moved").isEmpty():
            return at
        at = moved.drop("moved")


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """Each word of ``vocabulary`` (word, n; words distinct and of at least five letters)
    with its ``form``, the most frequent near word if that is at least twice as frequent,
    else null; ``root``, the last of the forms that follow from it; ``n_near``, how many
    words are near; and ``form_n``, the form's n. Equally frequent forms: the first one in
    code-point order. An empty vocabulary gives an empty table."""
    shared_root(vocabulary.sparkSession)
    vocabulary = vocabulary.select("word", "n").checkpoint()
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    named = vocabulary.join(best, "word", "left").withColumn("form_n", F.when(
        -F.col("best.minus_n") >= TIMES_AS_FREQUENT * F.col("n"), -F.col("best.minus_n"))).select(
        "word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n").checkpoint()
    return named.join(follow_forms(named.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
