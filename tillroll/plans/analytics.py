"""Staging -> fact and summaries: queries, the all-or-nothing rebuild and table
statistics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analytics, approx, reports
from tillroll.operators.schemas import FACT_COLUMNS
from tillroll.operators.statistics import column_statistics
from tillroll.session import new_work_dir, read_table, session_time_zone, utc_now
from tillroll.sources.tables import TableSet, write_json_lines, write_table

log = logging.getLogger(__name__)

STAGING_TABLE = "staged_lines"
FACT_PARTITIONS = ("invoice_year", "invoice_month")
# Sort keys inside each fact file, so Parquet min/max statistics prune lookups
# by invoice, product, customer and country within a month partition.
FACT_SORT = ("invoice_date", "invoice_no", "stock_code", "customer_id", "country")


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table."""
    return read_table(spark, tables_dir, STAGING_TABLE)


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of staging, without ids: what the reports aggregate."""
    return analytics.fact_rows(staged(spark, tables_dir))


def write_fact(fact: DataFrame, path: str, enforce: bool = True) -> DataFrame:
    """Check the NOT NULL rules (unless ``enforce`` is off), then write the
    fact partitioned by year and month, sorted for lookups; returns the
    written table."""
    if enforce:
        analytics.assert_fact_constraints(fact)
    write_table(fact, path, partition_by=FACT_PARTITIONS, sort_by=FACT_SORT, cluster=True)
    return fact.sparkSession.read.schema(fact.schema).parquet(path).select(*FACT_COLUMNS)


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, validate and write the sales fact; return the written table."""
    fact = analytics.fact_sales(staged(spark, tables_dir))
    return write_fact(fact, f"{new_work_dir(spark, 'fact_sales')}/fact_sales")


def product_sales_summary(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Per product: latest name, first and last sale, invoices, lines, gross and net totals."""
    s = staged(spark, tables_dir)
    return analytics.product_sales_summary(analytics.fact_rows(s), s, run_time or utc_now())


def customer_sales_summary(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Per known customer: first and last order, orders, lines, net totals."""
    return analytics.customer_sales_summary(facts(spark, tables_dir), run_time or utc_now())


def latest_product_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's description on its most recent staging line."""
    return analytics.latest_descriptions(staged(spark, tables_dir))


def top_products_by_net_revenue(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest net revenue."""
    s = staged(spark, tables_dir)
    return analytics.top_products_by_net_revenue(analytics.fact_rows(s), s, k)


def top_customers_by_net_revenue(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` known customers with the highest net revenue."""
    return analytics.top_customers_by_net_revenue(facts(spark, tables_dir), k)


def monthly_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per calendar month and country."""
    return reports.monthly_sales_by_country(facts(spark, tables_dir))


def monthly_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's sales per calendar month."""
    return reports.monthly_product_sales(facts(spark, tables_dir))


def country_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per country over the whole history, with the anonymous share."""
    return reports.country_sales_summary(facts(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines rolled up to whole invoices."""
    return reports.invoice_totals(facts(spark, tables_dir))


def cancellation_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each product's lines are cancellations, and what they carry."""
    return reports.cancellation_rate_by_product(facts(spark, tables_dir))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price each product sold at, first and last seen."""
    return reports.product_price_history(facts(spark, tables_dir))


def description_variants_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold under more than one normalized description."""
    return reports.description_variants_per_product(staged(spark, tables_dir))


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers booked under more than one country."""
    return reports.customer_country_conflicts(facts(spark, tables_dir))


def customer_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first-order month, followed month by month."""
    return reports.customer_cohort_revenue(facts(spark, tables_dir))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per calendar day."""
    return reports.daily_sales(facts(spark, tables_dir))


def customer_recency_frequency_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known customer: recency, order frequency and net value."""
    return reports.customer_recency_frequency_value(facts(spark, tables_dir))


def approx_distinct_customers_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per country and month."""
    return approx.approx_distinct_customers_by_country_month(facts(spark, tables_dir))


def approx_distinct_invoices_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct invoices per product."""
    return approx.approx_distinct_invoices_per_product(facts(spark, tables_dir))


def approx_unit_price_quantiles_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile price per product."""
    return approx.approx_unit_price_quantiles_by_product(facts(spark, tables_dir))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one percent of the sales lines."""
    return approx.heavy_hitter_products(facts(spark, tables_dir))


def analytics_table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column statistics of the fact table built from staging. The fact is
    written with its layout and the statistics are stored beside it; broken
    NOT NULL rules do not stop the statistics, which help find them."""
    path = f"{new_work_dir(spark, 'fact_sales')}/fact_sales"
    fact = write_fact(analytics.fact_sales(staged(spark, tables_dir)), path, enforce=False)
    cols = [c for c in FACT_COLUMNS if c != "fact_sales_id"]
    rows = [r.asDict() for r in column_statistics(fact, cols, session_time_zone(spark)).collect()]
    write_json_lines(spark, rows, f"{path}/_statistics.json")
    schema = "column_name string, n_rows bigint, null_count bigint, n_distinct bigint, min_value string, max_value string"
    return spark.createDataFrame([tuple(r[c] for c in ("column_name", "n_rows", "null_count", "n_distinct",
                                                        "min_value", "max_value")) for r in rows], schema)


# ---- all-or-nothing rebuild ----

def rebuild_analytics(spark: SparkSession, staging: DataFrame, root: str, run_time: datetime | None = None,
                      run_id: str | None = None, lineage: dict | None = None,
                      written: Callable[[str, int], None] = lambda table, rows: None) -> DataFrame:
    """Rebuild fact, product and customer summaries under a new run folder of
    ``root`` and publish them together.

    The fact is written first (partitioned by year and month, sorted for
    lookups) and the summaries are built from the written fact. Constraints
    are checked, and only then the publication marker is written: if any step
    fails, readers keep seeing the previous complete set. Column statistics of
    the fact are refreshed after publishing and stored beside the tables.
    ``written`` hears of each table once it is written and checked. Returns
    (table_name, n_rows)."""
    run_time = run_time or utc_now()
    tables = TableSet(spark, root)
    run_id = tables.new_run(run_id or run_time.strftime("%Y%m%d%H%M%S%f"))
    base = tables.run_path(run_id)
    fact = write_fact(analytics.fact_sales(staging), f"{base}/fact_sales")
    counts = {"fact_sales": fact.count()}
    written("fact_sales", counts["fact_sales"])
    for name, key, build in (("product_sales_summary", "stock_code", lambda: analytics.product_sales_summary(fact, staging, run_time)),
                             ("customer_sales_summary", "customer_id", lambda: analytics.customer_sales_summary(fact, run_time))):
        table = build()
        write_table(table, f"{base}/{name}")
        counts[name] = _count_unique(spark.read.schema(table.schema).parquet(f"{base}/{name}"), key)
        written(name, counts[name])
    tables.publish(run_id, {"run_id": run_id, "generated_at_utc": run_time.isoformat(), "row_counts": counts,
                            **(lineage or {})})
    # Statistics are refreshed once the tables are published; one row per fact
    # column, small enough to store straight from the driver.
    stats = [r.asDict() for r in column_statistics(
        fact, [c for c in FACT_COLUMNS if c != "fact_sales_id"], session_time_zone(spark)).collect()]
    write_json_lines(spark, stats, f"{base}/_statistics/fact_sales.json")
    return spark.createDataFrame([(k, v) for k, v in counts.items()], "table_name string, n_rows bigint")


def _count_unique(df: DataFrame, key: str) -> int:
    """Row count of a summary, raising when its key repeats (one job)."""
    row = df.groupBy(key).count().agg(F.sum("count").alias("n"), F.count_if(F.col("count") > 1).alias("dup")).first()
    if row["dup"]:
        raise analytics.ConstraintViolation(f"{row['dup']} duplicate {key} values")
    return int(row["n"] or 0)


def analytics_rebuild(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Rebuild and publish fact and summaries into a fresh folder; row counts per table."""
    root = new_work_dir(spark, "analytics")
    return rebuild_analytics(spark, staged(spark, tables_dir), root, run_time)
