"""Trusted rows -> stamped staging batches, and audits of the staging table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_literal
from tillroll.functions.numbers import to_money
from tillroll.operators.ids import with_sequence_id
from tillroll.operators.schemas import FACT_REQUIRED, STAGING_COLUMNS, TRUSTED_COLUMNS, require_columns


def stamp_batch(trusted: DataFrame, batch_id: str, loaded_at: datetime, order_col: str = "src_pos") -> DataFrame:
    """Trusted rows with one batch id and load time, money as DECIMAL(18,2)
    (halves away from zero; a value that does not fit fails the load).
    ``order_col`` is kept for numbering."""
    require_columns(trusted, (order_col, *TRUSTED_COLUMNS))
    return trusted.select(
        order_col,
        F.lit(batch_id).alias("batch_id"),
        utc_literal(loaded_at).alias("loaded_at_utc"),
        *[to_money(F.col(c), c).alias(c) if c in ("unit_price", "line_total") else F.col(c) for c in TRUSTED_COLUMNS],
    )


def number_batch(stamped: DataFrame, id_offset: int | Column = 0, order_col: str = "src_pos") -> DataFrame:
    """Staging ids offset+1.. in ``order_col`` order; staging columns only."""
    return with_sequence_id(stamped, [order_col], "online_retail_stg_id", offset=id_offset).select(*STAGING_COLUMNS)


def stage_batch(trusted: DataFrame, batch_id: str, loaded_at: datetime, id_offset: int | Column = 0,
                order_col: str = "src_pos") -> DataFrame:
    """Stamp and number trusted rows as one staging batch."""
    return number_batch(stamp_batch(trusted, batch_id, loaded_at, order_col), id_offset, order_col)


def next_staging_offset(staged: DataFrame) -> int:
    """The largest existing staging id, 0 for an empty table."""
    value = staged.agg(F.max("online_retail_stg_id")).first()[0]
    return int(value or 0)


def batch_row_counts(staged: DataFrame) -> DataFrame:
    """Per batch: load time (earliest if several), rows, id range, and the
    total rows of staging on every row (a scalar subquery)."""
    total = staged.agg(F.count(F.lit(1))).scalar()
    return staged.groupBy("batch_id").agg(
        F.min("loaded_at_utc").alias("loaded_at_utc"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("online_retail_stg_id").alias("min_stg_id"),
        F.max("online_retail_stg_id").alias("max_stg_id"),
    ).withColumn("total_rows", total)


def staging_constraint_violations(staged: DataFrame) -> DataFrame:
    """Rows breaking the staging and fact NOT NULL / UNIQUE rules; all five
    constraints always present."""
    fact_bound = F.lit(True)
    for c in FACT_REQUIRED:
        fact_bound = fact_bound & F.col(c).isNotNull()
    singles = staged.agg(
        F.count_if(F.col("online_retail_stg_id").isNull()).alias("stg_id_not_null"),
        F.count_if(F.col("batch_id").isNull()).alias("batch_id_not_null"),
        F.count_if(F.col("loaded_at_utc").isNull()).alias("loaded_at_not_null"),
        F.count_if(fact_bound & F.col("is_cancellation").isNull()).alias("fact_is_cancellation_not_null"),
    )
    # Every row whose non-NULL id occurs more than once.
    dup_rows = (staged.filter(F.col("online_retail_stg_id").isNotNull()).groupBy("online_retail_stg_id").count()
                .filter(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")))
    names = ("stg_id_not_null", "stg_id_unique", "batch_id_not_null", "loaded_at_not_null",
             "fact_is_cancellation_not_null")
    singles_long = singles.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(n).cast("bigint").alias("n_violations"))
        for n in names if n != "stg_id_unique"])).alias("e")).select("e.*")
    unique_long = dup_rows.select(F.lit("stg_id_unique").alias("constraint_name"),
                                  F.col("n").cast("bigint").alias("n_violations"))
    return singles_long.unionByName(unique_long).withColumn("ok", F.col("n_violations") == 0)


def duplicate_staged_lines(staged: DataFrame) -> DataFrame:
    """Groups of staging rows equal in every column but id, batch and load
    time: the trace of a batch appended twice."""
    content = [c for c in STAGING_COLUMNS if c not in ("online_retail_stg_id", "batch_id", "loaded_at_utc")]
    groups = staged.groupBy(*content).agg(
        F.min("online_retail_stg_id").alias("first_stg_id"),
        F.count(F.lit(1)).alias("n_copies"),
        F.array_sort(F.collect_set("batch_id")).alias("batch_ids"),
    )
    return groups.filter(F.col("n_copies") > 1).select(
        "first_stg_id", "invoice_no", "stock_code", "invoice_date", "quantity", "n_copies",
        F.size("batch_ids").cast("bigint").alias("n_batches"), "batch_ids")


def late_lines_by_batch(staged: DataFrame) -> DataFrame:
    """Per load: lines dated before the newest invoice time any earlier load
    had already brought (the high mark). Batches are reduced to one row each
    before the ordered window; the per-batch high mark is then broadcast back
    (one row per load, a bounded table)."""
    batches = staged.groupBy("batch_id").agg(
        F.min("loaded_at_utc").alias("loaded_at_utc"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("invoice_date").alias("max_date"),
    )
    earlier = Window.orderBy("loaded_at_utc", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = batches.withColumn("high_mark", F.max("max_date").over(earlier))
    late = (staged.select("batch_id", "invoice_date")
            .join(F.broadcast(marks.select("batch_id", "high_mark")), "batch_id")
            .filter(F.col("invoice_date") < F.col("high_mark"))
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_late"), F.min("invoice_date").alias("oldest_late")))
    return marks.join(late, "batch_id", "left").select(
        "batch_id", "loaded_at_utc", "n_rows", F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        "high_mark", "oldest_late")
