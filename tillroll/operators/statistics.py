"""Column statistics of a table: rows, NULLs, distinct values, min and max."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A sketch has two to this power registers.
SKETCH_BITS = 14


def _as_text(c: Column, dtype: T.DataType, session_tz: str) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.TimestampType):
        # Rendered as UTC wall time whatever the session zone.
        return F.date_format(F.to_utc_timestamp(c, session_tz), "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def column_statistics(df: DataFrame, columns: list[str], session_tz: str, exact_distinct: bool = False) -> DataFrame:
    """One row per column: n_rows, null_count, n_distinct, min_value and
    max_value as text.

    Everything comes from one aggregate over the table. Distinct values are estimated
    by a sketch per column, which is small and combined before the shuffle; its standard
    error is below one percent, and it is exact for few values. With
    ``exact_distinct`` they are counted, which shuffles all distinct values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        col = F.col(c)
        hashed = F.when(col.isNotNull(), F.xxhash64(col))
        distinct = F.count_distinct(col) if exact_distinct else F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)), F.lit(0))
        aggs += [F.count(col).alias(f"nn{i}"), F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}"), distinct.cast("bigint").alias(f"nd{i}")]
    rows = [F.struct(
        F.lit(c).alias("column_name"),
        F.col("__n").alias("n_rows"),
        (F.col("__n") - F.col(f"nn{i}")).alias("null_count"),
        F.col(f"nd{i}").alias("n_distinct"),
        _as_text(F.col(f"lo{i}"), types[c], session_tz).alias("min_value"),
        _as_text(F.col(f"hi{i}"), types[c], session_tz).alias("max_value"),
    ) for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("s")).select("s.*")
