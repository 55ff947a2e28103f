"""A product holding a third of all lines: summaries stay exact, and the
aggregation is partial before the shuffle."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import analytics
from tillroll.operators.schemas import STAGING_SCHEMA

RUN = datetime(2012, 1, 1)


def skewed_staging(spark, n=6000):
    # Invented staging lines: stock code HOT carries a third of them.
    rnd = random.Random(7)
    rows = []
    for i in range(1, n + 1):
        code = "HOT" if i % 3 == 0 else f"P{rnd.randrange(200)}"
        cancel = rnd.random() < 0.05
        qty = -rnd.randrange(1, 5) if cancel else rnd.randrange(1, 20)
        price = Decimal(rnd.randrange(1, 999)) / 100
        rows.append((i, "20110101000000000000", datetime(2011, 1, 1), ("C" if cancel else "") + str(500000 + i // 4),
                     code, f"D{rnd.randrange(3)}", qty, datetime(2010, 1, 1) + timedelta(hours=i % 5000), price,
                     rnd.choice([None, 14001, 14002, 15000 + i % 50]), "UK", (price * qty).quantize(Decimal("0.01")),
                     cancel))
    return spark.createDataFrame(rows, STAGING_SCHEMA).repartition(6)


def test_summary_exact_under_skew(spark):
    staged = skewed_staging(spark)
    rows = staged.collect()
    fact = analytics.fact_rows(staged)
    got = {r["stock_code"]: r for r in analytics.product_sales_summary(fact, staged, RUN).collect()}
    hot = [r for r in rows if r["stock_code"] == "HOT"]
    assert len(hot) == len(rows) // 3
    g = got["HOT"]
    assert g["total_order_lines"] == len(hot)
    assert g["total_invoices"] == len({r["invoice_no"] for r in hot})
    assert g["gross_quantity"] == sum(r["quantity"] for r in hot)
    assert g["net_revenue"] == sum((r["line_total"] for r in hot if not r["is_cancellation"]), Decimal("0"))
    latest = max(hot, key=lambda r: (r["invoice_date"] is not None, r["invoice_date"], r["online_retail_stg_id"]))
    assert g["latest_description"] == latest["description"]
    assert sorted(r["product_summary_id"] for r in got.values()) == list(range(1, len(got) + 1))


def test_aggregation_is_partial_before_the_shuffle(spark):
    staged = skewed_staging(spark)
    plan = analytics.product_measures(analytics.fact_rows(staged))._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
    latest = analytics.latest_descriptions(staged)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in latest
    customers = analytics.customer_measures(analytics.fact_rows(staged))
    assert customers.filter(F.col("customer_id").isNull()).count() == 0
