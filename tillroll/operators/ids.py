"""Dense surrogate keys 1..N in a given order without a global window.

A window with no partition would pull every row through one task. Instead a
sample of the order keys cuts the rows into slices of similar size; the rows of
each slice are counted, and a row's id is its place within its slice plus the
rows of all slices before. Running totals work alike. The cuts and counts are settled before the table is
returned and are part of its plan, so nothing stays persisted, and a task that
is run again gives the same ids. ``df`` is read four times, three of them for
its order keys only: number a table from its files when it is costly to compute.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "__seq_slice"
ROWS_A_SLICE = 1 << 16
MOST_SLICES = 20_000
# Sampled keys per slice: enough that no slice gets more than about twice its share.
SAMPLED = 20


def range_partition(df: DataFrame, keys: list[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``keys``; without a number, by the shuffle setting."""
    if num_partitions:
        return df.repartitionByRange(num_partitions, *keys)
    return df.repartitionByRange(*keys)


def _cuts(keys: DataFrame, rows: int, slices: int) -> list[tuple]:
    """The first keys of all slices but the first one, ascending."""
    every = max(1, rows // (SAMPLED * slices))
    sample = keys.where(F.pmod(F.xxhash64(*keys.columns), F.lit(every)) == 0).distinct().orderBy(*keys.columns).collect()
    return [tuple(sample[len(sample) * i // slices]) for i in range(1, slices)] if sample else []


def _slice_of(keys: DataFrame, cuts: list[tuple]) -> Column:
    """How many ``cuts`` are at or before a row's key, found by halving steps."""
    types = [f.dataType for f in keys.schema.fields]
    literal = F.array(*(F.struct(*(F.lit(v).cast(t) for v, t in zip(cut, types))) for cut in cuts))
    key = F.struct(*keys.columns)
    steps = F.array(*(F.lit(1 << i) for i in range(len(cuts).bit_length() - 1, -1, -1)))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(literal, at + step - 1) <= key, at + step).otherwise(at))


def with_running_total(df: DataFrame, order_by: list[str], amount: Column, name: str, num_slices: int | None = None) -> DataFrame:
    """Add ``name``, the total of ``amount`` over a row and all rows before it in the
    order of the columns ``order_by``, ascending with NULLs first. They should identify
    a row, or totals of equal rows may change between runs."""
    keys = df.select(*order_by)
    rows = 0 if num_slices == 1 else keys.count()
    slices = num_slices or min(MOST_SLICES, -(-rows // ROWS_A_SLICE))
    cuts = _cuts(keys, rows, slices) if slices > 1 else []
    own, start = F.lit(0), F.lit(0)
    if cuts:
        own = _slice_of(keys, cuts)
        totals = dict(df.select(own.alias(_SLICE), amount.alias("n")).groupBy(_SLICE).agg(F.sum("n")).collect())
        start = F.get(F.lit(list(accumulate((totals.get(i, 0) for i in range(len(cuts))), initial=0))), F.col(_SLICE))
    in_slice = Window.partitionBy(_SLICE).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(_SLICE, own).withColumn(name, start + F.sum(amount).over(in_slice)).drop(_SLICE)


def with_sequence_id(df: DataFrame, order_by: list[str], id_name: str, offset: int | Column = 0,
                     num_slices: int | None = None) -> DataFrame:
    """Add ``id_name`` = offset + 1..N in the order of the columns ``order_by``. The id
    column is placed first."""
    numbered = with_running_total(df.drop(id_name), order_by, F.lit(1), "__seq_place", num_slices)
    return numbered.select((F.lit(offset) + F.col("__seq_place")).cast("bigint").alias(id_name),
                           *[c for c in df.columns if c != id_name])
