"""Rule-based document quality: a table of thresholds on length, symbol,
stop-word and line measures, compiled into Spark expressions.

No user function runs: every measure is a built-in expression over the words
and lines of the whole text, and each rule compares one measure to its bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import STOP_WORDS
from tillroll.session import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


class Rule(NamedTuple):
    """Bounds of one measure; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


# A document is kept when every measure lies within its bounds.
RULES = (
    Rule("mean_word_chars", 2.5, 12),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("ellipsis_line_ratio", None, 0.3),
    Rule("bullet_line_ratio", None, 0.9),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of eight words that occurs twice or more.

    Runs are compared by 64-bit hashes. Only texts in which a run repeats pay
    for the sort that finds the repeated places.
    """
    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(p: Column) -> Column:
            same = F.filter(p, lambda x, i: F.coalesce(x["h"] == F.get(p, i - 1)["h"], F.lit(False))
                            | F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False)))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        return _let(_let(placed, repeats), lambda at: _total(F.transform(
            at, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(REPEAT_WINDOW))))))

    def doubled(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    # From hashes of one word to hashes of two, four and eight.
    runs = doubled(doubled(doubled(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    runs = _let(runs, lambda h: F.slice(h, 1, F.size(h) - REPEAT_WINDOW + 1))
    return F.when(F.size(words) < REPEAT_WINDOW, F.lit(0).cast("long")).otherwise(_let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r))))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Counts and ratios of every whole ``text``, by ``doc_id``.

    A missing text measures like an empty one: all counts and ratios are 0.
    Repeated rows are measured each; other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(
        "doc_id", text.alias("text"),
        F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]+", " "), " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    words, lines = F.col("words"), F.col("lines")
    listed = sorted(set().union(*STOP_WORDS.values()))
    counts = parts.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
        F.size(F.filter(words, lambda w: w.isin(*listed, *map(str.capitalize, listed)))).alias("stop_words"),
        F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("ellipsis_lines"),
        F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•]"))).alias("bullet_lines"),
    )

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (100 * ratio("n_repeat_words", "n_words")).alias("repeat_word_percent"),
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        ratio("ellipsis_lines", "n_lines").alias("ellipsis_line_ratio"),
        ratio("bullet_lines", "n_lines").alias("bullet_line_ratio"),
    )


def broken_rules(rules: Sequence[Rule] = RULES) -> Column:
    """The names of the measures that lie outside their bounds, in table order."""
    def broken(rule: Rule) -> Column:
        value, outside = F.col(rule.measure), F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        return F.when(outside, F.lit(rule.measure))

    return F.array_compact(F.array(*map(broken, rules)))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure every document and say whether it is kept, and which rules it broke.

    ``base_failed`` is exact: under 20 words, or over 30 % of the words in
    repeated runs. ``kept`` also needs all of ``rules``.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measure_quality(docs).withColumn("broken_rules", broken_rules(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules",
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' verdict on every document of the ``documents`` table."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"))
