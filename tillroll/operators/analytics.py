"""Staging -> sales fact -> product and customer summaries.

Measures follow the retail convention of this pipeline: ``gross_*`` sums every
line, cancellations included; ``net_*`` leaves cancellation lines out, so net is
usually *at least* gross. Counts and first/last dates include cancellations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_literal
from tillroll.functions.numbers import MONEY
from tillroll.operators.ids import with_sequence_id
from tillroll.operators.schemas import FACT_COLUMNS, FACT_NOT_NULL, FACT_REQUIRED


class ConstraintViolation(RuntimeError):
    """Rows break a NOT NULL or UNIQUE rule of a table about to be published."""


def fact_rows(staged: DataFrame) -> DataFrame:
    """Staging rows usable as sales: all of FACT_REQUIRED present."""
    cond = None
    for c in FACT_REQUIRED:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return staged.filter(cond)


def with_date_parts(df: DataFrame) -> DataFrame:
    ts = F.col("invoice_date")
    return df.withColumns({
        "invoice_date_date": F.to_date(ts),
        "invoice_year": F.year(ts),
        "invoice_month": F.month(ts),
        "invoice_day": F.dayofmonth(ts),
    })


def fact_sales(staged: DataFrame, with_ids: bool = True) -> DataFrame:
    """The sales fact: one row per usable staging line, with calendar parts and
    batch lineage; description is dropped. ``fact_sales_id`` numbers rows
    1..N in staging-id order."""
    facts = with_date_parts(fact_rows(staged))
    if not with_ids:
        return facts.select(*[c for c in FACT_COLUMNS if c != "fact_sales_id"], "online_retail_stg_id")
    numbered = with_sequence_id(facts, ["online_retail_stg_id"], "fact_sales_id")
    return numbered.select(*FACT_COLUMNS)


def fact_null_violations(fact: DataFrame) -> DataFrame:
    """One row: per NOT NULL fact column, rows holding NULL there."""
    present = [c for c in FACT_NOT_NULL if c in fact.columns]
    return fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])


def assert_fact_constraints(fact: DataFrame) -> None:
    """Raise ConstraintViolation when any NOT NULL fact column holds NULL."""
    row = fact_null_violations(fact).first().asDict()
    broken = {k: v for k, v in row.items() if v}
    if broken:
        raise ConstraintViolation(f"fact_sales NOT NULL violated: {broken}")


def _net(x: str) -> Column:
    return F.sum(F.when(~F.col("is_cancellation"), F.col(x)).otherwise(F.lit(0)))


def _money_sum(c: Column) -> Column:
    # A sum of DECIMAL(18,2) widens to (28,2); the tables store (18,2).
    return c.cast(MONEY)


def latest_descriptions(staged: DataFrame) -> DataFrame:
    """Each product's description on its latest staging row: newest invoice
    time first (NULL times last), then highest staging id. Computed as a
    ``max`` over an ordered struct, which aggregates partially on the map side
    so a product holding a large share of rows never lands whole in one task."""
    key = F.struct(
        F.col("invoice_date").isNotNull().alias("has_date"),
        F.col("invoice_date").alias("ts"),
        F.col("online_retail_stg_id").alias("id"),
        F.col("description").alias("description"),
    )
    best = staged.filter(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(F.max(key).alias("m"))
    return best.select(
        "stock_code",
        F.col("m.description").alias("latest_description"),
        F.col("m.id").alias("latest_stg_id"),
        F.col("m.ts").alias("latest_invoice_date"),
    )


def product_measures(fact: DataFrame) -> DataFrame:
    """Per non-NULL stock code: first/last sale, distinct invoices, lines,
    gross and net quantity and revenue."""
    return fact.filter(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        F.count_distinct("invoice_no").alias("total_invoices"),
        F.count(F.lit(1)).alias("total_order_lines"),
        F.sum("quantity").alias("gross_quantity"),
        _net("quantity").alias("net_quantity"),
        _money_sum(F.sum("line_total")).alias("gross_revenue"),
        _money_sum(_net("line_total")).alias("net_revenue"),
    )


PRODUCT_SUMMARY_COLUMNS = (
    "product_summary_id", "stock_code", "latest_description", "first_invoice_date", "last_invoice_date",
    "total_invoices", "total_order_lines", "gross_quantity", "net_quantity", "gross_revenue", "net_revenue",
    "updated_at_utc",
)
CUSTOMER_SUMMARY_COLUMNS = (
    "customer_summary_id", "customer_id", "first_order_date", "last_order_date", "total_orders",
    "total_order_lines", "net_quantity", "net_revenue", "updated_at_utc",
)


def product_sales_summary(fact: DataFrame, staged: DataFrame, run_time: datetime,
                          with_ids: bool = True) -> DataFrame:
    """One row per product: measures from the fact, the latest description from
    staging (which may be NULL even when older rows have text). Aggregation
    happens before the join, so the join is one row per product on each side."""
    summary = product_measures(fact).join(
        latest_descriptions(staged).select("stock_code", "latest_description"), "stock_code", "left"
    ).withColumn("updated_at_utc", utc_literal(run_time))
    if not with_ids:
        return summary.select(*PRODUCT_SUMMARY_COLUMNS[1:])
    return with_sequence_id(summary, ["stock_code"], "product_summary_id").select(*PRODUCT_SUMMARY_COLUMNS)


def customer_measures(fact: DataFrame) -> DataFrame:
    # Anonymous lines share one NULL key; they are dropped before the shuffle.
    return fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_order_date"),
        F.max("invoice_date").alias("last_order_date"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_lines"),
        _net("quantity").alias("net_quantity"),
        _money_sum(_net("line_total")).alias("net_revenue"),
    )


def customer_sales_summary(fact: DataFrame, run_time: datetime, with_ids: bool = True) -> DataFrame:
    """One row per known customer: first/last order, distinct orders, lines,
    net quantity and revenue. No gross measures."""
    summary = customer_measures(fact).withColumn("updated_at_utc", utc_literal(run_time))
    if not with_ids:
        return summary.select(*CUSTOMER_SUMMARY_COLUMNS[1:])
    return with_sequence_id(summary, ["customer_id"], "customer_summary_id").select(*CUSTOMER_SUMMARY_COLUMNS)


def _check_k(k: int) -> None:
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")


def top_products_by_net_revenue(fact: DataFrame, staged: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest net revenue (ties: stock code)."""
    _check_k(k)
    measures = product_measures(fact).select("stock_code", "net_revenue", "gross_revenue", "total_order_lines")
    top = measures.orderBy(F.desc("net_revenue"), F.asc("stock_code")).limit(k)
    named = top.join(latest_descriptions(staged).select("stock_code", "latest_description"), "stock_code", "left")
    return _ranked(named, ["net_revenue", "stock_code"]).select(
        "rank", "stock_code", "latest_description", "net_revenue", "gross_revenue", "total_order_lines")


def top_customers_by_net_revenue(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k known customers with the highest net revenue (ties: customer id)."""
    _check_k(k)
    measures = customer_measures(fact).select("customer_id", "net_revenue", "total_orders", "last_order_date")
    top = measures.orderBy(F.desc("net_revenue"), F.asc("customer_id")).limit(k)
    return _ranked(top, ["net_revenue", "customer_id"]).select(
        "rank", "customer_id", "net_revenue", "total_orders", "last_order_date")


def _ranked(top: DataFrame, order: list[str]) -> DataFrame:
    # At most k rows remain, so a single-partition window is bounded by k.
    from pyspark.sql import Window
    w = Window.orderBy(F.desc(order[0]), F.asc(order[1]))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
