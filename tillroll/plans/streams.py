"""Streaming jobs over a tables folder, each drained with an available-now
trigger into the shared folder and read back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_work_dir, utc_now
from tillroll.sources.tables import is_dir
from tillroll.streaming import jobs
from tillroll.streaming.common import drain, file_stream


def _stream(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of files."""
    if is_dir(spark, f"{tables_dir}/{table}.parquet"):
        return file_stream(spark, f"{tables_dir}/{table}.parquet", max_files_per_trigger=max_files)
    return file_stream(spark, tables_dir, f"{table}.parquet", max_files)


def streaming_trusted_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-clean the raw table to trusted and quarantine; returns trusted."""
    work = new_work_dir(spark, "stream_trusted")
    drain(jobs.start_trusted_ingest(_stream(spark, tables_dir, "invoice_lines_raw"), f"{work}/out",
                                    f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out/trusted")


def streaming_staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table into staging, one batch per micro-batch; returns staging."""
    work = new_work_dir(spark, "stream_staging")
    drain([jobs.start_staging_append(_stream(spark, tables_dir, "invoice_lines_raw"), f"{work}/staging",
                                     f"{work}/checkpoint")])
    return jobs.read_streamed_staging(spark, f"{work}/staging")


def streaming_quality_counters(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Row-level check counts kept as running state; returns the counts."""
    work = new_work_dir(spark, "stream_quality")
    drain([jobs.start_quality_counters(_stream(spark, tables_dir, "staged_lines"), f"{work}/counts",
                                       f"{work}/checkpoint", run_time or utc_now())])
    return jobs.counters_as_rows(spark.read.parquet(f"{work}/counts"))


def streaming_product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product summary kept current from streamed staging rows."""
    work = new_work_dir(spark, "stream_products")
    s1 = _stream(spark, tables_dir, "staged_lines")
    s2 = _stream(spark, tables_dir, "staged_lines")
    drain(jobs.start_summary(jobs.product_measure_updates(s1), jobs.distinct_invoice_updates(s2, "stock_code"),
                             "stock_code", f"{work}/summary", f"{work}/checkpoint", "product_summary"))
    return jobs.read_product_summary(spark, f"{work}/summary")


def streaming_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer summary kept current from streamed staging rows."""
    work = new_work_dir(spark, "stream_customers")
    s1 = _stream(spark, tables_dir, "staged_lines")
    s2 = _stream(spark, tables_dir, "staged_lines")
    drain(jobs.start_summary(jobs.customer_measure_updates(s1), jobs.distinct_invoice_updates(s2, "customer_id"),
                             "customer_id", f"{work}/summary", f"{work}/checkpoint", "customer_summary"))
    return jobs.read_customer_summary(spark, f"{work}/summary")


def stream_daily_revenue(spark: SparkSession, tables_dir: str, lateness: str = "3 days") -> tuple[DataFrame, DataFrame]:
    """Stream staging to daily revenue closed after an allowed lateness, and to the
    lines left out of it because they are dated after their load."""
    work = new_work_dir(spark, "stream_daily_revenue")
    staged = _stream(spark, tables_dir, "staged_lines")
    drain([jobs.start_windowed_daily_revenue(staged, f"{work}/daily", f"{work}/checkpoint/daily", lateness),
           jobs.start_postdated_lines(staged, f"{work}/postdated", f"{work}/checkpoint/postdated")])
    return spark.read.parquet(f"{work}/daily"), spark.read.parquet(f"{work}/postdated")


def windowed_daily_revenue_with_lateness(spark: SparkSession, tables_dir: str, lateness: str = "3 days"):
    """Daily revenue closed after an allowed lateness, from streamed staging."""
    return stream_daily_revenue(spark, tables_dir, lateness)[0]
