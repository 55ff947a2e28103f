"""Declarative data-quality checks over staging and the analytics tables.

A check measures one number and compares it with a rule
(``observed OPERATOR value``). Checks that read the same table are fused into
one aggregate, so staging is scanned once for all of its checks. Each check is
still resolved on its own first, and if the fused job fails every check of that
table is rerun alone: one broken check fails by itself, at its own severity,
with the error message kept, and never sinks the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import iso_utc_text, ntz_literal
from tillroll.functions.numbers import money_gap_exceeds
from tillroll.functions.rules import OPERATORS, rule_holds_py

SEVERITIES = ("critical", "warning")
EARLIEST_PLAUSIBLE = datetime(2005, 1, 1)


@dataclass(frozen=True)
class Check:
    """One check. Exactly one of ``metric`` (an aggregate Column over
    ``table``), ``measure`` (a function of the tables returning a one-row,
    one-column DataFrame) or ``sql`` (scalar SQL; ``{name}`` placeholders name
    the tables) says how to measure it."""

    position: int
    name: str
    severity: str
    description: str
    operator: str
    value: float
    table: str | None = None
    metric: Callable[[], Column] | None = None
    measure: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None
    sql: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(f"check {self.name}: unknown severity {self.severity!r}")
        if self.operator not in OPERATORS:
            raise ValueError(f"check {self.name}: unknown operator {self.operator!r}")
        given = sum(x is not None for x in (self.metric, self.measure, self.sql))
        if given != 1 or (self.metric is not None and not self.table):
            raise ValueError(f"check {self.name}: give one of metric (with table), measure or sql")


# ---- row-level conditions shared by the staging checks and suspect rows ----

STAGING_CRITICAL = ("invoice_no", "invoice_date", "quantity", "unit_price", "line_total", "country", "is_cancellation")
FACT_CRITICAL = ("invoice_no", "invoice_date", "quantity", "unit_price", "line_total", "invoice_date_date",
                 "is_cancellation")


def any_null(cols: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def inconsistent_total() -> Column:
    return money_gap_exceeds(F.col("line_total"), F.col("quantity"), F.col("unit_price"))


def date_out_of_range(run_time: datetime) -> Column:
    ts = F.col("invoice_date")
    return (ts < ntz_literal(EARLIEST_PLAUSIBLE)) | (ts > ntz_literal(run_time + timedelta(days=1)))


def negative_price() -> Column:
    return F.col("unit_price") < 0


def negative_quantity_not_cancellation() -> Column:
    return (F.col("quantity") < 0) & ~F.col("is_cancellation")


def row_conditions(run_time: datetime) -> list[tuple[str, Column]]:
    """The row-level staging checks as (name, condition), in report order."""
    return [
        ("staging_critical_fields_not_null", any_null(STAGING_CRITICAL)),
        ("staging_line_total_consistency", inconsistent_total()),
        ("staging_invoice_date_out_of_reasonable_range", date_out_of_range(run_time)),
        ("staging_negative_unit_price", negative_price()),
        ("staging_negative_quantity_not_cancellation", negative_quantity_not_cancellation()),
    ]


# ---- the built-in checks ----

def _rows() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Callable[[], Column]) -> Callable[[], Column]:
    return lambda: F.count_if(cond())


def _duplicate_keys(table: str, key: str) -> Callable[[Mapping[str, DataFrame]], DataFrame]:
    # Keys that occur more than once (not surplus rows); a NULL key forms a group.
    return lambda t: t[table].groupBy(key).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)))


def _uncovered_keys(summary: str, key: str) -> Callable[[Mapping[str, DataFrame]], DataFrame]:
    # Distinct non-NULL fact keys with no summary row.
    def measure(t: Mapping[str, DataFrame]) -> DataFrame:
        keys = t["fact_sales"].select(key).filter(F.col(key).isNotNull()).distinct()
        return keys.join(t[summary].select(key), key, "left_anti").agg(F.count(F.lit(1)))
    return measure


def _row_count_difference(t: Mapping[str, DataFrame]) -> DataFrame:
    # Signed staging rows minus fact rows, as one row: both counts in one union pass.
    both = t["staging"].select(F.lit(1).alias("s")).unionByName(t["fact_sales"].select(F.lit(-1).alias("s")))
    return both.agg(F.sum("s"))


def staging_checks(run_time: datetime) -> list[Check]:
    """The six checks that read staging alone."""
    cond = dict(row_conditions(run_time))
    return [
        Check(1, "staging_has_rows", "critical", "Staging holds at least one row", ">", 0.0,
              "staging", _rows),
        Check(3, "staging_critical_fields_not_null", "critical",
              "No staging row lacks invoice, date, quantity, price, total, country or cancellation flag",
              "==", 0.0, "staging", _count_if(lambda: cond["staging_critical_fields_not_null"])),
        Check(5, "staging_line_total_consistency", "critical",
              "Staging line totals equal quantity x price within one cent", "==", 0.0,
              "staging", _count_if(inconsistent_total)),
        Check(13, "staging_invoice_date_out_of_reasonable_range", "warning",
              "Staging invoice dates lie between 2005-01-01 and one day after the run", "==", 0.0,
              "staging", _count_if(lambda: date_out_of_range(run_time))),
        Check(14, "staging_negative_unit_price", "warning", "No staging line has a negative unit price",
              "==", 0.0, "staging", _count_if(negative_price)),
        Check(15, "staging_negative_quantity_not_cancellation", "warning",
              "Negative quantities occur only on cancellations", "==", 0.0,
              "staging", _count_if(negative_quantity_not_cancellation)),
    ]


def analytics_checks() -> list[Check]:
    """The ten checks over the fact table and the two summaries."""
    return [
        Check(2, "analytics_fact_sales_has_rows", "critical", "The fact table holds at least one row",
              ">", 0.0, "fact_sales", _rows),
        Check(4, "analytics_fact_sales_critical_fields_not_null", "critical",
              "No fact row lacks invoice, date, quantity, price, total, calendar date or cancellation flag",
              "==", 0.0, "fact_sales", _count_if(lambda: any_null(FACT_CRITICAL))),
        Check(6, "analytics_fact_sales_line_total_consistency", "critical",
              "Fact line totals equal quantity x price within one cent", "==", 0.0,
              "fact_sales", _count_if(inconsistent_total)),
        Check(7, "staging_fact_sales_row_count_difference", "critical",
              "Every staging row reached the fact table", "==", 0.0, measure=_row_count_difference),
        Check(8, "product_summary_has_rows", "critical", "The product summary holds at least one row",
              ">", 0.0, "product_sales_summary", _rows),
        Check(9, "product_summary_unique_stock_code", "critical", "Stock codes are unique in the product summary",
              "==", 0.0, measure=_duplicate_keys("product_sales_summary", "stock_code")),
        Check(10, "customer_summary_unique_customer_id", "critical",
              "Customer ids are unique in the customer summary", "==", 0.0,
              measure=_duplicate_keys("customer_sales_summary", "customer_id")),
        Check(11, "product_summary_covers_fact_sales_stock_codes", "critical",
              "Every fact stock code has a product summary row", "==", 0.0,
              measure=_uncovered_keys("product_sales_summary", "stock_code")),
        Check(12, "customer_summary_covers_fact_sales_customers", "critical",
              "Every known fact customer has a customer summary row", "==", 0.0,
              measure=_uncovered_keys("customer_sales_summary", "customer_id")),
        Check(16, "customer_summary_has_rows", "warning", "The customer summary holds at least one row",
              ">", 0.0, "customer_sales_summary", _rows),
    ]


def builtin_checks(run_time: datetime) -> list[Check]:
    return sorted(staging_checks(run_time) + analytics_checks(), key=lambda c: c.position)


# ---- running checks ----

RESULT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("observed_value", T.DoubleType()),
    T.StructField("operator", T.StringType()),
    T.StructField("rule_value", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _normalize(value) -> float | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return 1.0 if value else 0.0
    return float(value)


def _message(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}".strip()


def _measure_alone(spark: SparkSession, check: Check, tables: Mapping[str, DataFrame]):
    if check.metric is not None:
        row = tables[check.table].agg(check.metric().alias("v")).first()
    elif check.measure is not None:
        row = check.measure(tables).first()
    else:
        row = spark.sql(check.sql, **dict(tables)).first()
    return _normalize(row[0] if row is not None else None)


def measure_checks(spark: SparkSession, checks: list[Check], tables: Mapping[str, DataFrame]) -> list[dict]:
    """Measure every check; one result dict per check, in position order."""
    observed: dict[str, float | None] = {}
    errors: dict[str, str] = {}

    by_table: dict[str, list[tuple[Check, Column]]] = {}
    for check in checks:
        if check.metric is None:
            continue
        try:
            expr = check.metric().alias(f"c{check.position}")
            tables[check.table].agg(expr)  # resolves the expression now, without running a job
            by_table.setdefault(check.table, []).append((check, expr))
        except Exception as exc:
            errors[check.name] = _message(exc)

    for table, items in by_table.items():
        try:
            row = tables[table].agg(*[e for _, e in items]).first()
            for i, (check, _) in enumerate(items):
                observed[check.name] = _normalize(row[i])
        except Exception:
            for check, _ in items:
                try:
                    observed[check.name] = _measure_alone(spark, check, tables)
                except Exception as exc:
                    errors[check.name] = _message(exc)

    for check in checks:
        if check.metric is not None:
            continue
        try:
            observed[check.name] = _measure_alone(spark, check, tables)
        except Exception as exc:
            errors[check.name] = _message(exc)

    results = []
    for check in sorted(checks, key=lambda c: c.position):
        value = None if check.name in errors else observed.get(check.name)
        passed = check.name not in errors and rule_holds_py(value, check.operator, check.value)
        results.append({
            "position": check.position, "name": check.name, "severity": check.severity,
            "description": check.description, "observed_value": value, "operator": check.operator,
            "rule_value": float(check.value), "status": "pass" if passed else "fail",
            "error": errors.get(check.name),
        })
    return results


def verdict(results: list[dict]) -> str:
    """FAIL on any failed critical check, else WARN on any failed warning, else PASS."""
    failed = [r for r in results if r["status"] != "pass"]
    if any(r["severity"] == "critical" for r in failed):
        return "FAIL"
    if any(r["severity"] == "warning" for r in failed):
        return "WARN"
    return "PASS"


def results_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in RESULT_SCHEMA.fields) for r in results], RESULT_SCHEMA)


def report_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    """One row per check with the report status repeated on every row."""
    status = verdict(results)
    return results_frame(spark, results).select(
        "position", "name", "severity", "observed_value", "operator", "rule_value", "status", "error",
        F.lit(status).alias("report_status"),
    )


def summary_frame(spark: SparkSession, results: list[dict], run_time: datetime) -> DataFrame:
    """The one-row verdict of a report."""
    failed = [r for r in results if r["status"] != "pass"]
    row = (
        iso_utc_text(run_time), verdict(results), len(results), len(results) - len(failed), len(failed),
        sum(r["severity"] == "critical" for r in failed), sum(r["severity"] == "warning" for r in failed),
    )
    schema = ("generated_at_utc string, status string, total_checks bigint, passed_checks bigint, "
              "failed_checks bigint, critical_failed bigint, warning_failed bigint")
    return spark.createDataFrame([row], schema)


def checks_frame(spark: SparkSession, checks: list[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """position, name, severity, observed_value, operator, rule_value."""
    return results_frame(spark, measure_checks(spark, checks, tables)).select(
        "position", "name", "severity", "observed_value", "operator", "rule_value")


def suspect_rows(staged: DataFrame, run_time: datetime) -> DataFrame:
    """Staging rows that trip at least one row-level check, with the names of
    the checks they trip in report order."""
    conds = row_conditions(run_time)
    names = F.array(*[F.when(c, F.lit(n)) for n, c in conds])
    tripped = F.filter(names, lambda x: x.isNotNull())
    return staged.select(
        "online_retail_stg_id", "batch_id", "invoice_no", "stock_code", tripped.alias("failed_checks")
    ).filter(F.size("failed_checks") > 0)


def reconcile_layer_totals(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Summary totals against the fact they were built from: lines, net
    quantity and net revenue, exact decimals. Each table is reduced to three
    (measure, side, value) rows, unioned, and pivoted by one small aggregate."""
    dec = "decimal(38,2)"
    net = ~F.col("is_cancellation")

    def long(df: DataFrame, side: str, lines: Column, qty: Column, rev: Column) -> DataFrame:
        agg = df.agg(lines.cast(dec).alias("order_lines"), qty.cast(dec).alias("net_quantity"),
                     rev.cast(dec).alias("net_revenue"))
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.lit(side).alias("side"), F.col(m).alias("value"))
            for m in ("order_lines", "net_quantity", "net_revenue")])).alias("e")).select("e.*")

    def fact_side(key: str, side: str) -> DataFrame:
        f = fact.filter(F.col(key).isNotNull())
        return long(f, side, F.count(F.lit(1)),
                    F.coalesce(F.sum(F.when(net, F.col("quantity")).otherwise(0)), F.lit(0)),
                    F.coalesce(F.sum(F.when(net, F.col("line_total")).otherwise(0)), F.lit(0)))

    def summary_side(df: DataFrame, side: str) -> DataFrame:
        return long(df, side, F.coalesce(F.sum("total_order_lines"), F.lit(0)),
                    F.coalesce(F.sum("net_quantity"), F.lit(0)), F.coalesce(F.sum("net_revenue"), F.lit(0)))

    parts = (fact_side("stock_code", "fact_products")
             .unionByName(summary_side(products, "summary_products"))
             .unionByName(fact_side("customer_id", "fact_customers"))
             .unionByName(summary_side(customers, "summary_customers")))
    sides = ("fact_products", "summary_products", "fact_customers", "summary_customers")
    wide = parts.groupBy("measure").agg(*[F.max(F.when(F.col("side") == s, F.col("value"))).alias(s) for s in sides])
    ok = (F.col("fact_products") == F.col("summary_products")) & (F.col("fact_customers") == F.col("summary_customers"))
    return wide.select("measure", *sides, F.coalesce(ok, F.lit(False)).alias("ok"))
