"""Sketch-based estimates for questions where exact answers cost a shuffle of
every distinct value. All of them merge partial sketches on the map side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts; 1% keeps
# every estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_country_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return fact.groupBy(
        F.year("invoice_date").alias("invoice_year"), F.month("invoice_date").alias("invoice_month"), "country"
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_distinct_invoices_per_product(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    agg = fact.filter(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("total_order_lines"),
        F.approx_count_distinct("invoice_no", rsd).alias("approx_invoices"),
    )
    # An estimate never exceeds the number of lines it was drawn from.
    return agg.withColumn("approx_invoices", F.least("approx_invoices", "total_order_lines"))


def approx_unit_price_quantiles_by_product(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile selling price of each product (non
    cancellation lines). Every value returned is a price actually sold."""
    agg = fact.filter(F.col("stock_code").isNotNull() & ~F.col("is_cancellation")).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("stock_code", "n_lines", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of the lines with a stock code.

    Per-product line counts come from a grouped count with map-side partial
    aggregation: each map task emits one row per product it saw, so the
    shuffle carries at most (map tasks x products) rows whatever the skew, and
    the counts are exact (a sketch would save nothing over that). The total
    is a scalar subquery."""
    coded = fact.filter(F.col("stock_code").isNotNull())
    total = coded.agg(F.count(F.lit(1))).scalar()
    counts = coded.groupBy("stock_code").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.filter(F.col("est_lines") >= F.lit(min_share) * total).select(
        "stock_code", "est_lines", (F.col("est_lines").cast("double") / total).alias("share"))
