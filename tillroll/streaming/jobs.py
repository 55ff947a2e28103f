"""Streaming jobs: trusted ingest, staging append, quality counters, product
and customer summaries, and daily revenue closed after an allowed lateness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numbers import MONEY
from tillroll.operators.analytics import fact_rows
from tillroll.operators.cleaning import clean_invoice_lines, split_valid_rejected
from tillroll.operators.quality import row_conditions
from tillroll.operators.schemas import FACT_REQUIRED, STAGING_COLUMNS, STAGING_SCHEMA
from tillroll.operators.staging import stage_batch
from tillroll.session import batch_id_for, session_time_zone, utc_now
from tillroll.sources.tables import TableSet, read_json_lines
from tillroll.streaming.common import BucketedSummary, epoch_run_id


def _available_now(writer, checkpoint: str, name: str):
    return writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True)


# ---- trusted ingest ----

def start_trusted_ingest(raw_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> list[StreamingQuery]:
    """Clean landed records as they arrive: valid rows are appended to
    ``out_dir/trusted``, rejected rows with their reasons to
    ``out_dir/quarantine``. Both are file sinks, exactly-once across restarts."""
    valid, rejected = split_valid_rejected(clean_invoice_lines(raw_stream))
    q1 = _available_now(valid.writeStream.format("parquet").option("path", f"{out_dir}/trusted"),
                        f"{checkpoint_dir}/trusted", "trusted_ingest").start()
    q2 = _available_now(rejected.writeStream.format("parquet").option("path", f"{out_dir}/quarantine"),
                        f"{checkpoint_dir}/quarantine", "quarantine_ingest").start()
    return [q1, q2]


# ---- staging append ----

def start_staging_append(raw_stream: DataFrame, staging_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each micro-batch's valid rows to staging as its own batch: one
    20-digit batch id per micro-batch, ids continuing after the highest id of
    the earlier epochs in src_pos order.

    A micro-batch is written to ``staging_dir/epoch=<n>`` (overwrite) and its
    last id to ``staging_dir/_ids``. A replayed epoch reads the ids of earlier
    epochs only, so it rewrites the same rows: nothing is lost or doubled."""
    valid, _ = split_valid_rejected(clean_invoice_lines(raw_stream))
    ids = TableSet(valid.sparkSession, f"{staging_dir}/_ids")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        loaded_at = utc_now()
        offset = 0
        done = [r for r in _published_runs(ids) if r < epoch_run_id(epoch)]
        if done:
            # Ids only grow, so the newest earlier epoch holds the largest id.
            offset = int(read_json_lines(spark, f"{ids.run_path(max(done))}/{ids.MARKER}")[0]["value"])
        staged = stage_batch(batch, batch_id_for(loaded_at), loaded_at, id_offset=offset)
        target = f"{staging_dir}/data/epoch={epoch}"
        staged.write.mode("overwrite").parquet(target)
        top = spark.read.parquet(target).agg(F.max("online_retail_stg_id")).first()[0]
        ids.publish(epoch_run_id(epoch), {"value": int(top if top is not None else offset)})

    return _available_now(valid.writeStream.foreachBatch(write_batch), checkpoint_dir, "staging_append").start()


def _published_runs(tables: TableSet) -> list[str]:
    from tillroll.sources.tables import list_dirs, path_exists
    runs = [d.split("=", 1)[1] for d in list_dirs(tables.spark, tables.root) if d.startswith("run=")]
    return [r for r in runs if path_exists(tables.spark, f"{tables.run_path(r)}/{tables.MARKER}")]


def read_streamed_staging(spark: SparkSession, staging_dir: str) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{staging_dir}/data").select(*STAGING_COLUMNS)


# ---- quality counters ----

def quality_counters(staged_stream: DataFrame, run_time: datetime) -> DataFrame:
    """Running counts of the staging row-level checks (a global streaming
    aggregate: its state is a handful of counters)."""
    conds = row_conditions(run_time)
    return staged_stream.agg(F.count(F.lit(1)).alias("staging_has_rows"),
                             *[F.count_if(c).alias(n) for n, c in conds])


def start_quality_counters(staged_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                           run_time: datetime) -> StreamingQuery:
    """Keep the counts current in checkpointed state; each micro-batch
    overwrites ``out_dir`` with the running totals."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    counts = quality_counters(staged_stream, run_time)
    return _available_now(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint_dir,
                          "quality_counters").start()


def counters_as_rows(counts: DataFrame) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("observed_value")) for c in counts.columns
    ])).alias("e")).select("e.*")


# ---- summaries ----

def _is_fact() -> Column:
    cond = F.lit(True)
    for c in FACT_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def _net(x: str) -> Column:
    return F.sum(F.when(~F.col("is_cancellation"), F.col(x)).otherwise(F.lit(0)))


def product_measure_updates(staged_stream: DataFrame) -> DataFrame:
    """Per product, running measures over fact rows plus the latest
    description over all its rows (one state row per product)."""
    fact = _is_fact()
    latest = F.struct(F.col("invoice_date").isNotNull().alias("has_date"), F.col("invoice_date").alias("ts"),
                      F.col("online_retail_stg_id").alias("id"), F.col("description").alias("description"))
    return staged_stream.filter(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.max(latest).alias("latest"),
        F.min(F.when(fact, F.col("invoice_date"))).alias("first_invoice_date"),
        F.max(F.when(fact, F.col("invoice_date"))).alias("last_invoice_date"),
        F.count_if(fact).alias("total_order_lines"),
        F.sum(F.when(fact, F.col("quantity"))).alias("gross_quantity"),
        _net_if(fact, "quantity").alias("net_quantity"),
        F.sum(F.when(fact, F.col("line_total"))).alias("gross_revenue"),
        _net_if(fact, "line_total").alias("net_revenue"),
    )


def _net_if(cond: Column, x: str) -> Column:
    return F.sum(F.when(cond & ~F.col("is_cancellation"), F.col(x)).otherwise(F.lit(0)))


def distinct_invoice_updates(staged_stream: DataFrame, key: str) -> DataFrame:
    """Per key, distinct invoices so far: (key, invoice) pairs are
    deduplicated in checkpointed state, then counted."""
    pairs = fact_rows(staged_stream).filter(F.col(key).isNotNull()).select(key, "invoice_no")
    return pairs.dropDuplicates([key, "invoice_no"]).groupBy(key).agg(F.count(F.lit(1)).alias("n_invoices"))


def customer_measure_updates(staged_stream: DataFrame) -> DataFrame:
    return fact_rows(staged_stream).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_order_date"),
        F.max("invoice_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_order_lines"),
        _net("quantity").alias("net_quantity"),
        _net("line_total").alias("net_revenue"),
    )


def start_summary(measures: DataFrame, invoices: DataFrame, key: str, out_dir: str,
                  checkpoint_dir: str, name: str) -> list[StreamingQuery]:
    """Two stateful queries (measures; distinct invoices) whose update-mode
    output is merged into bucketed summaries after every micro-batch."""
    spark = measures.sparkSession
    parts = {"measures": BucketedSummary(spark, f"{out_dir}/measures", key),
             "invoices": BucketedSummary(spark, f"{out_dir}/invoices", key)}

    def sink(part: str):
        return lambda batch, epoch: parts[part].merge(epoch, batch)

    q1 = _available_now(measures.writeStream.outputMode("update").foreachBatch(sink("measures")),
                        f"{checkpoint_dir}/measures", f"{name}_measures").start()
    q2 = _available_now(invoices.writeStream.outputMode("update").foreachBatch(sink("invoices")),
                        f"{checkpoint_dir}/invoices", f"{name}_invoices").start()
    return [q1, q2]


def _parts(spark: SparkSession, out_dir: str, key: str) -> tuple[DataFrame, DataFrame]:
    return (BucketedSummary(spark, f"{out_dir}/measures", key).read(),
            BucketedSummary(spark, f"{out_dir}/invoices", key).read())


def read_product_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    measures, invoices = _parts(spark, out_dir, "stock_code")
    joined = measures.filter(F.col("total_order_lines") > 0).join(invoices, "stock_code", "left")
    return joined.select(
        "stock_code", F.col("latest.description").alias("latest_description"), "first_invoice_date",
        "last_invoice_date", F.coalesce("n_invoices", F.lit(0)).alias("total_invoices"), "total_order_lines",
        "gross_quantity", "net_quantity", F.col("gross_revenue").cast(MONEY).alias("gross_revenue"),
        F.col("net_revenue").cast(MONEY).alias("net_revenue"))


def read_customer_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    measures, invoices = _parts(spark, out_dir, "customer_id")
    return measures.join(invoices, "customer_id", "left").select(
        "customer_id", "first_order_date", "last_order_date",
        F.coalesce("n_invoices", F.lit(0)).alias("total_orders"), "total_order_lines", "net_quantity",
        F.col("net_revenue").cast(MONEY).alias("net_revenue"))


# ---- daily revenue with lateness ----

def _postdated():
    loaded = F.col("loaded_at_utc").cast("timestamp_ntz")
    return F.coalesce(F.col("invoice_date") > loaded + F.expr("interval 1 day"), F.lit(False))


def postdated_lines(staged: DataFrame) -> DataFrame:
    """Fact lines dated over a day after they were loaded, which daily revenue leaves out."""
    return fact_rows(staged.where(_postdated()))


def windowed_daily_revenue(staged_stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Net and gross revenue per invoice day. A day is emitted once the
    watermark (latest invoice time seen minus ``lateness``) passes its end;
    lines arriving for a day already closed are dropped. Invoice wall times
    are read as UTC so that days end at wall-clock midnight.

    Lines dated over a day after they were loaded are left to
    ``start_postdated_lines``: one wrong date would close all days before it."""
    tz = session_time_zone(staged_stream.sparkSession)
    events = fact_rows(staged_stream.where(~_postdated())).withColumn(
        "event_time", F.to_utc_timestamp(F.col("invoice_date").cast("timestamp"), tz))
    daily = events.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", "1 day").alias("day"), F.to_date("invoice_date").alias("invoice_date_date")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_cancellation")).alias("n_cancel_lines"),
        F.sum("line_total").cast(MONEY).alias("gross_revenue"),
        _net("line_total").cast(MONEY).alias("net_revenue"),
    )
    return daily.drop("day")


def start_windowed_daily_revenue(staged_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                 lateness: str = "3 days") -> StreamingQuery:
    daily = windowed_daily_revenue(staged_stream, lateness)
    return _available_now(daily.writeStream.outputMode("append").format("parquet").option("path", out_dir),
                          checkpoint_dir, "daily_revenue").start()


def start_postdated_lines(staged_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the lines that daily revenue leaves out for their date to ``out_dir``."""
    return _available_now(postdated_lines(staged_stream).writeStream.format("parquet").option("path", out_dir),
                          checkpoint_dir, "postdated_lines").start()
