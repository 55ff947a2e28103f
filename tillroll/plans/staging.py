"""Trusted rows -> staging loads, and staging audits as jobs."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import staging as ops
from tillroll.operators.analytics import ConstraintViolation
from tillroll.operators.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from tillroll.plans.trusted import trusted_lines
from tillroll.session import batch_id_for, new_work_dir, read_table, utc_now
from tillroll.sources.tables import TableSet, remove_own_folder

log = logging.getLogger(__name__)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_lines")


def _validate(batch: DataFrame) -> int:
    """Check the NOT NULL rules of a written batch (its ids are generated
    unique); returns its row count. One aggregate pass."""
    fact_bound = F.lit(True)
    for c in ("invoice_no", "invoice_date", "quantity", "unit_price", "line_total"):
        fact_bound = fact_bound & F.col(c).isNotNull()
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("online_retail_stg_id").isNull() | F.col("batch_id").isNull()
                   | F.col("loaded_at_utc").isNull()).alias("keys"),
        F.count_if(fact_bound & F.col("is_cancellation").isNull()).alias("flags"),
    ).first()
    if row["keys"] or row["flags"]:
        raise ConstraintViolation(f"staging batch breaks NOT NULL rules: {row['keys']} key rows, "
                                  f"{row['flags']} cancellation flags")
    return int(row["n"])


def _stamp_and_number(spark: SparkSession, trusted: DataFrame, base: str, batch_id: str, loaded_at: datetime,
                      offset: int) -> DataFrame:
    # The stamped batch is written once (money casts that do not fit fail
    # here); ids are then assigned from the written files, so the cleaning
    # upstream is not recomputed by the range sample and the shuffle.
    incoming = f"{base}/_incoming"
    ops.stamp_batch(trusted, batch_id, loaded_at).write.mode("overwrite").parquet(incoming)
    return ops.number_batch(spark.read.parquet(incoming), offset)


def overwrite_staging(spark: SparkSession, trusted: DataFrame, staging_root: str, batch_id: str,
                      loaded_at: datetime, lineage: dict | None = None) -> dict:
    """Replace staging with ``trusted`` as one batch, ids restarting at 1.

    The batch is written under a new run folder of ``staging_root``,
    validated, and only then published; readers keep the previous staging
    until then, so a bad load changes nothing. ``lineage`` is recorded in the
    publication marker (what the load was built from)."""
    tables = TableSet(spark, staging_root)
    run = tables.new_run(batch_id)
    base = tables.run_path(run)
    numbered = _stamp_and_number(spark, trusted, base, batch_id, loaded_at, 0)
    numbered.write.mode("overwrite").partitionBy("batch_id").parquet(f"{base}/data")
    n = _validate(spark.read.schema(STAGING_SCHEMA).parquet(f"{base}/data"))
    tables.publish(run, {"batch_id": batch_id, "rows": n, **(lineage or {})})
    remove_own_folder(spark, f"{base}/_incoming")
    log.info("staging loaded: %d rows in batch %s", n, batch_id)
    return {"total_rows": n, "batch_rows": n}


def append_staging(spark: SparkSession, trusted: DataFrame, staging_root: str, batch_id: str,
                   loaded_at: datetime) -> dict:
    """Add ``trusted`` as a new batch of the published staging; ids continue
    from the current maximum. Earlier batch folders are not rewritten and
    nothing is deduplicated."""
    tables = TableSet(spark, staging_root)
    run = tables.current_run()
    if run is None:
        return overwrite_staging(spark, trusted, staging_root, batch_id, loaded_at)
    base = tables.run_path(run)
    current = read_staging(spark, staging_root)
    offset = ops.next_staging_offset(current)
    side = f"{base}/_append_{batch_id}"
    numbered = _stamp_and_number(spark, trusted, side, batch_id, loaded_at, offset)
    numbered.write.mode("append").partitionBy("batch_id").parquet(f"{base}/data")
    remove_own_folder(spark, side)
    table = read_staging(spark, staging_root)
    return {"total_rows": table.count(), "batch_rows": table.filter(F.col("batch_id") == batch_id).count()}


def load_staging(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                 loaded_at: datetime | None = None) -> DataFrame:
    """Load the trusted rows as the only staging batch; returns staging."""
    loaded_at = loaded_at or utc_now()
    batch_id = batch_id or batch_id_for(loaded_at)
    root = f"{new_work_dir(spark, 'staging')}/online_retail"
    overwrite_staging(spark, trusted_lines(spark, tables_dir), root, batch_id, loaded_at)
    return read_staging(spark, root)


def read_staging(spark: SparkSession, staging_root: str) -> DataFrame:
    """The published staging table. The schema is given so the 20-digit batch
    ids of the partition folders stay text instead of being read as numbers."""
    run = TableSet(spark, staging_root).current_run()
    if run is None:
        raise FileNotFoundError(f"no published staging under {staging_root}")
    path = f"{TableSet(spark, staging_root).run_path(run)}/data"
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_COLUMNS)


def append_staging_batch(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                         loaded_at: datetime | None = None) -> DataFrame:
    """Existing staging (the staged_lines table) plus the trusted rows appended
    as a new batch. The new batch is written to the shared folder; the
    existing table is read, never rewritten."""
    loaded_at = loaded_at or utc_now()
    batch_id = batch_id or batch_id_for(loaded_at)
    existing = _staged(spark, tables_dir)
    offset = ops.next_staging_offset(existing)
    base = new_work_dir(spark, "staging_append")
    numbered = _stamp_and_number(spark, trusted_lines(spark, tables_dir), base, batch_id, loaded_at, offset)
    numbered.write.mode("append").partitionBy("batch_id").parquet(f"{base}/data")
    remove_own_folder(spark, f"{base}/_incoming")
    added = spark.read.schema(STAGING_SCHEMA).parquet(f"{base}/data").select(*STAGING_COLUMNS)
    batch_rows = _validate(added)
    total = existing.count() + batch_rows
    log.info("staging appended: batch %s holds %d rows, staging %d rows", batch_id, batch_rows, total)
    return existing.unionByName(added)


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, load time and id range of every staging batch."""
    return ops.batch_row_counts(_staged(spark, tables_dir))


def staging_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each staging and fact constraint."""
    return ops.staging_constraint_violations(_staged(spark, tables_dir))


def duplicate_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging lines loaded more than once, with the batches that carried them."""
    return ops.duplicate_staged_lines(_staged(spark, tables_dir))


def late_lines_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, lines dated before what earlier loads had already covered."""
    return ops.late_lines_by_batch(_staged(spark, tables_dir))
