"""Sales reports over the fact rows of staging.

Every report is a grouped aggregate with map-side partial aggregation, so a hot
key (one product or country holding a large share of lines) is reduced inside
each map task before the shuffle. Exact distinct counts use Spark's two-phase
distinct aggregation, which shuffles on (key, value) first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import MONEY
from tillroll.functions.text import strip_unicode

def _cancel() -> Column:
    return F.col("is_cancellation")


def _net_sum(x: str) -> Column:
    return F.sum(F.when(~_cancel(), F.col(x)).otherwise(F.lit(0)))


def _revenue() -> list[Column]:
    return [
        F.sum("line_total").cast(MONEY).alias("gross_revenue"),
        _net_sum("line_total").cast(MONEY).alias("net_revenue"),
    ]


def monthly_sales_by_country(fact: DataFrame) -> DataFrame:
    """Per calendar month and country (exact text; NULL is its own group)."""
    return fact.groupBy(
        F.year("invoice_date").alias("invoice_year"), F.month("invoice_date").alias("invoice_month"), "country"
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
        *_revenue(),
    )


def monthly_product_sales(fact: DataFrame) -> DataFrame:
    """Per product and calendar month, gross and net of cancellations."""
    return fact.filter(F.col("stock_code").isNotNull()).groupBy(
        "stock_code", F.year("invoice_date").alias("invoice_year"), F.month("invoice_date").alias("invoice_month")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.sum("quantity").alias("gross_quantity"),
        _net_sum("quantity").alias("net_quantity"),
        *_revenue(),
    )


def country_sales_summary(fact: DataFrame) -> DataFrame:
    """Per country over the whole history, with the anonymous share."""
    return fact.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_lines"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        *_revenue(),
    )


def invoice_totals(fact: DataFrame) -> DataFrame:
    """Fact lines rolled up to whole invoices."""
    return fact.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").cast(MONEY).alias("invoice_total"),
        F.min("invoice_date").alias("invoice_date"),
        F.min("customer_id").alias("customer_id"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("country").alias("country"),
        F.coalesce(F.bool_or(_cancel()), F.lit(False)).alias("is_cancellation"),
    )


def cancellation_rate_by_product(fact: DataFrame) -> DataFrame:
    """How often each product's lines are cancellations and what they carry."""
    agg = fact.filter(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(_cancel()).alias("n_cancel_lines"),
        F.coalesce(F.sum(F.when(_cancel(), F.col("quantity"))), F.lit(0)).cast("bigint").alias("cancelled_quantity"),
        F.coalesce(F.sum(F.when(_cancel(), F.col("line_total"))), F.lit(0)).cast(MONEY).alias("cancelled_revenue"),
    )
    return agg.select(
        "stock_code", "n_lines", "n_cancel_lines",
        (F.col("n_cancel_lines").cast("double") / F.col("n_lines")).alias("cancel_rate"),
        "cancelled_quantity", "cancelled_revenue",
    )


def product_price_history(fact: DataFrame) -> DataFrame:
    """Every (product, unit price) sold outside cancellations, with when the
    price was first and last seen."""
    return fact.filter(F.col("stock_code").isNotNull() & ~_cancel()).groupBy("stock_code", "unit_price").agg(
        F.min("invoice_date").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
    )


def description_variants_per_product(staged: DataFrame) -> DataFrame:
    """Products sold under two or more descriptions once trimmed and upper-cased.
    Distinct (product, variant) pairs are formed first, so the per-product list
    holds each variant once."""
    norm = F.upper(strip_unicode(F.col("description")))
    pairs = (
        staged.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .select("stock_code", norm.alias("variant"))
        .groupBy("stock_code", "variant").agg(F.count(F.lit(1)).alias("n"))
    )
    per_product = pairs.groupBy("stock_code").agg(
        F.count_if(F.col("variant") != "").alias("n_variants"),
        F.array_sort(F.collect_list(F.when(F.col("variant") != "", F.col("variant")))).alias("variants"),
        F.sum("n").alias("n_lines"),
    )
    return per_product.filter(F.col("n_variants") >= 2)


def customer_country_conflicts(fact: DataFrame) -> DataFrame:
    """Known customers booked under two or more countries."""
    pairs = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "country").agg(
        F.count(F.lit(1)).alias("n"))
    per_customer = pairs.groupBy("customer_id").agg(
        F.array_sort(F.collect_list("country")).alias("countries"),
        F.count("country").alias("n_countries"),
        F.sum("n").alias("n_lines"),
    )
    return per_customer.filter(F.col("n_countries") >= 2)


def customer_cohort_revenue(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by
    month. Lines are first reduced to one row per (customer, month), so hot
    customers shrink before any shuffle and no join with the line data is
    needed; the cohort is the customer's earliest month among those rows."""
    from pyspark.sql import Window
    month = F.trunc(F.to_date("invoice_date"), "month")
    per_month = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", month.alias("activity")).agg(
        _net_sum("line_total").alias("net"))
    cohort = per_month.withColumn("cohort", F.min("activity").over(Window.partitionBy("customer_id")))
    return cohort.groupBy("cohort", "activity").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("net").cast(MONEY).alias("net_revenue"),
    ).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.date_format("activity", "yyyy-MM").alias("activity_month"),
        F.months_between("activity", "cohort").cast("int").alias("months_since"),
        "n_customers", "net_revenue",
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per calendar day: invoices, lines, customers, cancelled invoices and
    revenue gross and net of cancellations."""
    return fact.groupBy(F.to_date("invoice_date").alias("invoice_date_date")).agg(
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct(F.when(_cancel(), F.col("invoice_no"))).alias("n_cancel_invoices"),
        *_revenue(),
    )


def customer_recency_frequency_value(fact: DataFrame) -> DataFrame:
    """Per known customer: last order, days from it to the latest invoice day
    of the whole fact (the as-of day, a scalar subquery), distinct orders that
    are not cancellations, and net revenue; the usual inputs to customer
    segmentation."""
    as_of = fact.agg(F.max(F.to_date("invoice_date"))).scalar()
    per_customer = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_order_date"),
        F.count_distinct(F.when(~_cancel(), F.col("invoice_no"))).alias("frequency"),
        _net_sum("line_total").cast(MONEY).alias("monetary"),
    )
    return per_customer.select(
        "customer_id", "last_order_date",
        F.datediff(as_of, F.to_date("last_order_date")).alias("recency_days"),
        "frequency", "monetary",
    )
