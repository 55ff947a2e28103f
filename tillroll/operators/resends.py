"""Staging lines whose content was loaded before, by a full or a partial resend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.schemas import TRUSTED_COLUMNS


def content_digest() -> Column:
    """A digest of what a line says, without its id, batch and load time. NULL equals
    NULL. Digests keep long descriptions out of shuffles."""
    return F.sha2(F.to_json(F.struct(*TRUSTED_COLUMNS)), 256)


def _batch_times(staged: DataFrame) -> DataFrame:
    return staged.groupBy("batch_id").agg(F.min("loaded_at_utc").alias("load_time"), F.count("*").alias("batch_lines"))


def _copies(staged: DataFrame) -> DataFrame:
    """Per content and batch: its copies and their smallest id. A content that a third of
    all lines share shrinks to a row per batch before the shuffle."""
    return staged.select(content_digest().alias("content"), "batch_id", "online_retail_stg_id").groupBy("content", "batch_id").agg(
        F.count("*").alias("n"), F.min("online_retail_stg_id").alias("first_id")).join(_batch_times(staged), "batch_id")


def mark_resent_lines(staged: DataFrame) -> DataFrame:
    """``staged`` with ``resent``: whether another batch keeps the line's content, the one
    with most copies of it; of several the one loaded first."""
    kept = _copies(staged).groupBy("content").agg(
        F.min(F.struct((-F.col("n")).alias("minus_n"), "load_time", "batch_id")).alias("best"), F.count("*").alias("batches")
    ).where("batches > 1").select("content", F.col("best.batch_id").alias("keeper"))
    return staged.withColumn("content", content_digest()).join(kept, "content", "left").withColumn(
        "resent", F.coalesce(F.col("batch_id") != F.col("keeper"), F.lit(False))).select(*staged.columns, "resent")


def batch_replay_diff(staged: DataFrame) -> DataFrame:
    """Every line whose content an earlier batch holds, with the earliest such batch, the
    smallest id there, and how many lines of the line's own batch are replayed."""
    first = F.min(F.struct("load_time", "batch_id", "first_id"))
    copies = _copies(staged)
    origin = copies.groupBy("content").agg(first.alias("first"), F.count("*").alias("batches")).where("batches > 1")
    replayed = copies.select("content", "batch_id", "batch_lines", "n").join(origin, "content").where("batch_id <> first.batch_id").withColumn(
        "batch_replayed", F.sum("n").over(Window.partitionBy("batch_id")))
    return staged.select("online_retail_stg_id", "batch_id", content_digest().alias("content")).join(replayed, ["content", "batch_id"]).select(
        "online_retail_stg_id", "batch_id", F.col("first.batch_id").alias("source_batch_id"), F.col("first.first_id").alias("source_stg_id"),
        "batch_lines", "batch_replayed")
