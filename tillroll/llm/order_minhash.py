"""Fingerprints of texts that follow their edit distance (Order MinHash).

A text is read as runs of three words. Repeated runs are told apart by their number of
occurrence. Each part of the fingerprint picks the two runs that come first in an order
of its own, and hashes them in the order in which they stand in the text. So two texts
agree in a part if they share these runs and also have them in the same order.

The orders are one circle of hashes, entered at another point for each part: every run
is hashed once, and texts of a few words fill all parts too. Everything is a column
expression, so fingerprints need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64
RUN_WORDS = 3
# A word is at most so long; longer ones, as in scripts without spaces, count as several.
WORD = r"[^ \t\n\x0B\f\r]{1,12}"
# A hash shares its 64 bits with the place of its run, which takes the lower ones.
PLACE_BITS = 28
_PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _kind(placed: Column) -> Column:
    return F.shiftright(placed, PLACE_BITS)


def _placed(hash_: Column, place: Column) -> Column:
    return hash_.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.bitwiseAND(_PLACE))


def _number_repeats(repeats: Column) -> Column:
    """New hashes for the second and further occurrences of runs, by their number.
    ``repeats`` is sorted, so equal runs stand together."""
    firsts = F.filter(F.transform(repeats, lambda x, i: F.when((i == 0) | (_kind(x) != _kind(F.get(repeats, i - 1))), i)),
                      lambda i: i.isNotNull())
    return _let(firsts, lambda firsts: F.flatten(F.transform(firsts, lambda first, i: F.transform(
        F.slice(repeats, first + 1, F.coalesce(F.get(firsts, i + 1), F.size(repeats)) - first),
        lambda x, copy: _placed(F.xxhash64(_kind(x), copy), x)))))


def _tell_apart(runs: Column) -> Column:
    """The sorted hashes of runs with their places, where repeated runs differ too."""
    def renumber(placed: Column) -> Column:
        repeats = F.filter(placed, lambda x, i: _kind(x) == _kind(F.get(placed, i - 1)))
        return _let(repeats, lambda repeats: F.sort_array(F.concat(F.array_except(placed, repeats), _number_repeats(repeats))))

    placed = F.sort_array(F.transform(runs, lambda h, i: _placed(h, i.cast("long"))))
    return _let(placed, lambda placed: F.when(
        F.size(F.array_distinct(runs)) < F.size(runs), renumber(placed)).otherwise(placed))


def _pick(runs: Column, order: Column) -> Column:
    """Per part, a hash of the two runs that follow its point of the circle."""
    size = F.size(order)
    steps = F.filter(F.array(*(F.lit(1 << i) for i in range(PLACE_BITS - 1, -1, -1))), lambda step: step <= size)

    def part(least: Column, steps: Column) -> Column:
        below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(order, at + step - 1) < least, at + step).otherwise(at))
        return _let(below, lambda i: _let(
            F.transform(F.array(i, i + 1), lambda i: F.get(order, i % size).bitwiseAND(_PLACE).cast("int")),
            lambda two: F.shiftright(F.xxhash64(F.get(runs, F.least(two[0], two[1])), F.get(runs, F.greatest(two[0], two[1]))), 32)
            .cast("int")))

    points = F.array(*(F.lit(-(1 << 63) + i * ((1 << 64) // PARTS)) for i in range(PARTS)))
    return _let(steps, lambda steps: F.transform(points, lambda least: part(least, steps)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, 64 numbers of 32 bits. Equal texts have equal
    fingerprints; that of a missing text, or of one without words, is all zeros."""
    def of_words(words: Column) -> Column:
        runs = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, RUN_WORDS))))
        # Near the end runs are cut off; they only count in texts that have no others.
        whole = F.slice(runs, F.lit(1), F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(1)))
        return _let(whole, lambda runs: _let(_tell_apart(runs), lambda order: _pick(runs, order)))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
    return _let(words, lambda words: F.when(F.size(words) > 0, of_words(words)).otherwise(
        F.array_repeat(F.lit(0), PARTS)))


def likeness(a: Column, b: Column) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / PARTS


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each ``text`` as text."""
    return docs.withColumn("fingerprint", as_text(fingerprint(F.col("text"))))
