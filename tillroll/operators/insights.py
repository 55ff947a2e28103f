"""What sales lines say about returns, baskets, customers, demand, names and months.

``fact`` stands for fact rows of staging: lines with all values that a sale needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from decimal import ROUND_CEILING, Decimal
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip_unicode
from tillroll.operators.ids import with_running_total

# ---- returns ----

PAIR = ["stock_code", "customer_id"]


def match_returns_to_sales(fact: DataFrame) -> DataFrame:
    """Which sale each cancelled unit reverses: the customer's latest purchase of the
    product, up to the return, that has units left.

    Sales pile up and returns take from the top. The height of the pile after every
    line follows from running totals, and a sale whose units lie below all later
    heights is never touched. So only sales that returns reach, and the returns, go on
    to the matching itself, which keeps one customer's open sales of one product."""
    returns = F.col("is_cancellation") & (F.col("quantity") < 0)
    lines = fact.select(*PAIR, "invoice_date", "online_retail_stg_id", "quantity", "unit_price", returns.alias("is_return")).where(
        returns | (~F.col("is_cancellation") & (F.col("quantity") > 0)))
    # A return without a customer or product, and pairs without returns, have nothing to match.
    lone = lines.where("is_return and (stock_code is null or customer_id is null)").select(
        F.col("online_retail_stg_id").alias("return_stg_id"), F.lit(None).cast("bigint").alias("sale_stg_id"),
        (-F.col("quantity")).alias("units"), F.lit(None).cast("decimal(18,2)").alias("unit_price"))
    paired = lines.join(lines.where("is_return").select(*PAIR).distinct(), PAIR, "left_semi")

    in_order = Window.partitionBy(*PAIR).orderBy("invoice_date", "is_return", "online_retail_stg_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    total = paired.withColumn("total", F.sum("quantity").over(so_far))
    height = total.withColumn("height", F.col("total") - F.least(F.lit(0), F.min("total").over(so_far)))
    later = Window.partitionBy(*PAIR).orderBy(F.desc("invoice_date"), F.desc("is_return"), F.desc("online_retail_stg_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    reached = height.withColumn("lowest", F.min("height").over(later)).where("is_return or lowest < height").select(
        *PAIR, "invoice_date", "is_return", "online_retail_stg_id", "quantity", "unit_price")

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.astype({"customer_id": "int64"}).itertuples(index=False, name=None))
        found = []
        for _, lines in groupby(rows, key=lambda row: row[:2]):
            open_sales: list[list] = []
            for *_, is_return, line, quantity, price in lines:
                if not is_return:
                    open_sales.append([line, quantity, price])
                    continue
                units = -quantity
                while units and open_sales:
                    sale = open_sales[-1]
                    taken = min(units, sale[1])
                    found.append((line, sale[0], taken, sale[2]))
                    units -= taken
                    sale[1] -= taken
                    if not sale[1]:
                        open_sales.pop()
                if units:
                    found.append((line, None, units, None))
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=columns).astype({"sale_stg_id": "Int64"})
                found = []
        yield pd.DataFrame(found, columns=columns).astype({"sale_stg_id": "Int64"})

    columns = ["return_stg_id", "sale_stg_id", "units", "unit_price"]
    matched = reached.repartition(*PAIR).sortWithinPartitions(*PAIR, "invoice_date", "is_return", "online_retail_stg_id").mapInPandas(
        match, "return_stg_id bigint, sale_stg_id bigint, units bigint, unit_price decimal(18,2)")
    return matched.unionByName(lone).select(
        "return_stg_id", "sale_stg_id", "units", (F.col("units").cast("decimal(19,0)") * F.col("unit_price")).cast("decimal(38,2)").alias("amount"))


# ---- baskets ----

def products_bought_together(fact: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of products that share at least ``min_support`` of all baskets, in both
    directions, with support, confidence and lift. A pair is never more frequent than
    its products, so lines of rare ones are dropped before any pair is formed; what is
    left of a basket has at most as many products as there are frequent ones."""
    baskets = fact.where("not is_cancellation and stock_code is not null").select("invoice_no", "stock_code").distinct()
    n = baskets.select("invoice_no").distinct().count()
    least = int((Decimal(str(min_support)) * n).to_integral_value(ROUND_CEILING))
    products = baskets.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= max(least, 1))
    frequent = baskets.join(products, "stock_code", "left_semi")
    other = frequent.select("invoice_no", F.col("stock_code").alias("other"))
    pairs = frequent.join(other, "invoice_no").where("stock_code < other").groupBy("stock_code", "other").agg(
        F.count("*").alias("n_baskets")).where(F.col("n_baskets") >= least)
    ways = F.explode(F.array(*(F.struct(F.col(a).alias("antecedent"), F.col(b).alias("consequent"))
                               for a, b in (("stock_code", "other"), ("other", "stock_code")))))
    counts = lambda name: products.select(F.col("stock_code").alias(name), F.col("n").alias(f"n_{name}"))
    both = pairs.select(ways.alias("p"), "n_baskets").select("p.*", "n_baskets").join(
        counts("antecedent"), "antecedent").join(counts("consequent"), "consequent")
    # Counts are multiplied before they are divided, so both directions give equal lift.
    return both.select(
        "antecedent", "consequent", "n_baskets", (F.col("n_baskets") / n).alias("support"),
        (F.col("n_baskets") / F.col("n_antecedent")).alias("confidence"),
        (F.col("n_baskets").cast("double") * n / (F.col("n_antecedent").cast("double") * F.col("n_consequent"))).alias("lift"))


# ---- customers ----

SCORES = {"recency_score": "last_purchase", "frequency_score": "n_orders", "monetary_score": "net_revenue"}


def _fifths(values: DataFrame, column: str, n: int) -> list:
    """The values from which the scores 2 to 5 begin: the first ones with so many fifths
    of all customers below them. Equal values are counted first, and no task sorts all."""
    counts = values.groupBy(column).agg(F.count("*").alias("n"))
    below = with_running_total(counts, [column], F.col("n"), "total").withColumn("below", F.col("total") - F.col("n"))
    return list(below.agg(*(F.min(F.when(5 * F.col("below") >= k * n, F.col(column))) for k in range(1, 5))).first())


def customer_segments(fact: DataFrame) -> DataFrame:
    """Known customers scored from 1 to 5 by how lately, how often and for how much they
    buy. Equal values share a score."""
    customers = fact.where("customer_id is not null and not is_cancellation").groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"), F.count_distinct("invoice_no").alias("n_orders"),
        F.sum("line_total").cast("decimal(18,2)").alias("net_revenue"))
    n, types, scores = customers.count(), dict(customers.dtypes), {}
    for name, column in SCORES.items():
        score = F.lit(1)
        for value in _fifths(customers, column, n) if n else ():
            if value is not None:
                score += (F.col(column) >= F.lit(str(value)).cast(types[column])).cast("int")
        scores[name] = score
    return customers.withColumns(scores).withColumn("segment", F.concat(*(F.col(c).cast("string") for c in SCORES)))


# ---- demand ----

AVERAGED = (1, 2, 3, 6, 12)
TRIED_MONTHS = 6


def forecast_product_demand(fact: DataFrame, month: date = date(2011, 11, 1)) -> DataFrame:
    """Expected units of each product in ``month``, from earlier months only: the mean of
    its last 1, 2, 3, 6 or 12 months. Which of them is used for all products follows from
    how far off each would have been in the last six months, where the value of the month
    before is one of the candidates."""
    first = F.lit(month.replace(day=1)).cast("timestamp_ntz")
    back = (month.year * 12 + month.month) - (F.year("invoice_date") * 12 + F.month("invoice_date"))
    sold = fact.where(~F.col("is_cancellation") & F.col("stock_code").isNotNull() & (F.col("invoice_date") < first))
    months = range(1, max(AVERAGED) + TRIED_MONTHS + 1)
    demand = sold.groupBy("stock_code").agg(
        F.max(back).alias("since"), *(F.coalesce(F.sum(F.when(back == i, F.col("quantity"))), F.lit(0)).alias(f"m{i}") for i in months))

    def mean(before: int, of: int) -> Column:
        return F.greatest(F.lit(0.0), sum(F.col(f"m{before + i}") for i in range(1, of + 1)) / F.lit(float(of)))

    missed = {n: sum(F.when(F.col("since") > t, F.abs(mean(t, n) - F.col(f"m{t}"))).otherwise(0.0) for t in range(1, TRIED_MONTHS + 1))
              for n in AVERAGED}
    errors = demand.agg(*(F.sum(missed[n]) for n in AVERAGED)).first()
    best = min(zip(errors, AVERAGED))[1] if errors[0] is not None else 1
    return demand.select("stock_code", F.col("m1").alias("previous_units"), mean(0, best).alias("forecast_units"))


# ---- names ----

def product_name_history(staged: DataFrame) -> DataFrame:
    """Each product's names with the period in which each was in use.

    Changes are looked for within months first. What is left of a product, few rows even
    if it holds a third of all lines, is then compared from month to month."""
    named = staged.where("stock_code is not null and invoice_date is not null").where(strip_unicode(F.col("description")) != "")
    times = named.groupBy("stock_code", "invoice_date").agg(F.max(F.struct("online_retail_stg_id", "description")).alias("last")).select(
        "stock_code", "invoice_date", F.col("last.description").alias("description"))

    def changes(rows: DataFrame, *slices: Column) -> DataFrame:
        before = F.lag("description").over(Window.partitionBy("stock_code", *slices).orderBy("invoice_date"))
        return rows.withColumn("before", before).where("before is null or before <> description").drop("before")

    runs = changes(changes(times, F.date_trunc("month", "invoice_date")))
    in_time = Window.partitionBy("stock_code").orderBy("invoice_date")
    return runs.select(
        "stock_code", F.row_number().over(in_time).cast("bigint").alias("version"), "description", F.col("invoice_date").alias("valid_from"),
        F.lead("invoice_date").over(in_time).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


# ---- months ----

def monthly_revenue_restatements(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """What each load added to the revenue of every month, and the month's revenue then."""
    loads = staged.groupBy("batch_id").agg(F.min("loaded_at_utc").alias("loaded_at_utc"))
    changes = fact.groupBy(F.year("invoice_date").alias("invoice_year"), F.month("invoice_date").alias("invoice_month"), "batch_id").agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum(F.when(~F.col("is_cancellation"), F.col("line_total"))), F.lit(0)).cast("decimal(38,2)").alias("revenue_change"))
    # A row per month and load is left, however many lines a month has.
    by_load = Window.partitionBy("invoice_year", "invoice_month").orderBy("loaded_at_utc", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return changes.join(loads, "batch_id").select(
        "invoice_year", "invoice_month", "batch_id", "loaded_at_utc", "n_lines", "revenue_change",
        F.sum("revenue_change").over(by_load).cast("decimal(38,2)").alias("revenue_after"))
