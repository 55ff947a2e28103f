"""Jobs on returns, baskets, customers, demand, names and months against reference SQL
and plain Python."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillroll.operators import insights as ops
from tillroll.operators.schemas import STAGING_SCHEMA
from tillroll.plans import insight_sql as S
from tillroll.plans import insights, trusted
from tillroll.plans.analytics import facts


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (insights.products_bought_together, S.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (insights.customer_segments, S.CUSTOMER_SEGMENTS_SQL),
    (insights.product_name_history, S.PRODUCT_NAME_HISTORY_SQL),
    (insights.monthly_revenue_restatements, S.MONTHLY_REVENUE_RESTATEMENTS_SQL),
    (insights.batch_replay_diff, S.BATCH_REPLAY_DIFF_SQL),
    (trusted.recover_rejected_records, S.RECOVER_REJECTED_RECORDS_SQL),
])
def test_job_matches_reference(spark, data_dir, tables, job, sql):
    assert_same(job(spark, f"{data_dir}/{tables}"), duck(f"{data_dir}/{tables}"), sql)


def test_month_first_files_match_reference(spark, data_dir):
    found = trusted.correct_month_first_dates(spark, f"{data_dir}/sf0.1")
    assert found.count() > 100
    assert_same(found, duck(f"{data_dir}/sf0.1"), S.CORRECT_MONTH_FIRST_DATES_SQL)


def made_up_lines(spark, seed, n=600):
    """Invented staging lines of few products, customers and times, so that ties abound."""
    rng = random.Random(seed)
    rows = []
    for i in rng.sample(range(10_000), n):
        back = rng.random() < 0.4
        quantity, price = (-1 if back else 1) * rng.randint(1, 9), Decimal(rng.randint(0, 500)) / 100
        rows.append((i, "b", datetime(2024, 1, 1), ("C" if back else "") + str(i // 9), rng.choice(["A", "a", "B", None]), "d", quantity,
                     datetime(2011, 1, 1) + timedelta(days=rng.randint(0, 40)), price, rng.choice([1, 2, None]), "x", price * quantity, back))
    rows += [(20_000, "b", datetime(2024, 1, 1), "C1", "A", "d", 5, datetime(2011, 3, 1), Decimal(1), 1, "x", Decimal(5), True),
             (20_001, "b", datetime(2024, 1, 1), "1", "A", "d", -5, datetime(2011, 3, 1), Decimal(1), 1, "x", Decimal(-5), False)]
    return rows, spark.createDataFrame(rows, STAGING_SCHEMA).repartition(5)


@pytest.mark.parametrize("seed", range(4))
def test_returns_take_the_latest_open_sales(spark, seed):
    rows, staged = made_up_lines(spark, seed)
    left = {r[0]: r[6] for r in rows if not r[12] and r[6] > 0}
    want = set()
    for r in sorted((r for r in rows if r[12] and r[6] < 0), key=lambda r: (r[7], r[0])):
        units = -r[6]
        suits = [s for s in rows if s[0] in left and s[4] == r[4] is not None and s[9] == r[9] is not None and s[7] <= r[7]]
        for s in sorted(suits, key=lambda s: (s[7], s[0]), reverse=True):
            taken = min(units, left[s[0]])
            if taken:
                want.add((r[0], s[0], taken, taken * s[8]))
                units, left[s[0]] = units - taken, left[s[0]] - taken
        if units:
            want.add((r[0], None, units, None))
    got = [tuple(r) for r in ops.match_returns_to_sales(staged).collect()]
    assert len(got) == len(want) and set(got) == want
    assert ops.match_returns_to_sales(staged.where("not is_cancellation")).count() == 0


def test_names_in_use(spark):
    names = ["mug", "mug", " ", None, "\u3000\t", "Mug", "mug", "cup", "mug "]  # a month apart, loaded in reverse
    rows = [(100 - i, "b", datetime(2024, 1, 1), "1", "A", name, 1, datetime(2011, 1 + i, 1), Decimal(1), 1, "x", Decimal(1), False)
            for i, name in enumerate(names)]
    rows.append((1, *rows[7][1:5], "older row of the same time", *rows[7][6:]))
    found = ops.product_name_history(spark.createDataFrame(rows, STAGING_SCHEMA)).orderBy("version").collect()
    assert [(r.description, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in found] == [
        ("mug", 1, 6, False), ("Mug", 6, 7, False), ("mug", 7, 8, False), ("cup", 8, 9, False), ("mug ", 9, None, True)]


def test_score_limits_over_many_slices(spark, monkeypatch):
    from tillroll.operators import ids
    monkeypatch.setattr(ids, "ROWS_A_SLICE", 7)
    _, staged = made_up_lines(spark, 9)
    staged = staged.withColumn("customer_id", F.col("online_retail_stg_id") % 90)
    rows = ops.customer_segments(staged).collect()
    for score, value in ops.SCORES.items():
        for r in rows:
            assert r[score] == 1 + 5 * sum(x[value] < r[value] for x in rows) // len(rows)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_last_month_and_ignore_later_lines(spark, data_dir, tables):
    fact = facts(spark, f"{data_dir}/{tables}").cache()
    sold = defaultdict(int)
    for r in fact.where("not is_cancellation and stock_code is not null").groupBy(
            "stock_code", F.date_format("invoice_date", "yyyy-MM").alias("month")).agg(F.sum("quantity").alias("n")).collect():
        sold[r.stock_code, r.month] = r.n
    month = date(2011, 11, 1)
    rows = ops.forecast_product_demand(fact, month).collect()
    earlier = ops.forecast_product_demand(fact.where("invoice_date < '2011-11-01'"), month).collect()
    assert sorted(rows) == sorted(earlier) and rows
    assert all(r.previous_units == sold[r.stock_code, "2011-10"] and r.forecast_units >= 0 for r in rows)
    missed = lambda column: sum(abs(r[column] - sold[r.stock_code, "2011-11"]) for r in rows)
    assert missed("forecast_units") <= missed("previous_units")
    fact.unpersist()
