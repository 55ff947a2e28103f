"""Quality checks, report, gate and check-history audits as jobs."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import iso_utc_text
from tillroll.operators import analytics, history, quality
from tillroll.session import new_work_dir, read_table, utc_now
from tillroll.sources.tables import write_json_lines

log = logging.getLogger(__name__)


class QualityGateFailed(RuntimeError):
    """The quality report's verdict is FAIL."""


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_lines")


def analytics_tables(staging: DataFrame, run_time: datetime) -> dict[str, DataFrame]:
    """Staging plus the fact and both summaries built from it (ids are not
    needed by any check, so they are not assigned here)."""
    fact = analytics.fact_sales(staging, with_ids=False)
    return {
        "staging": staging,
        "fact_sales": fact,
        "product_sales_summary": analytics.product_sales_summary(fact, staging, run_time, with_ids=False),
        "customer_sales_summary": analytics.customer_sales_summary(fact, run_time, with_ids=False),
    }


def staging_checks(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The six checks that read staging alone."""
    run_time = run_time or utc_now()
    return quality.checks_frame(spark, quality.staging_checks(run_time), {"staging": _staged(spark, tables_dir)})


def analytics_checks(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The ten checks over the fact and the summaries."""
    run_time = run_time or utc_now()
    tables = analytics_tables(_staged(spark, tables_dir), run_time)
    return quality.checks_frame(spark, quality.analytics_checks(), tables)


def run_report(spark: SparkSession, tables: dict[str, DataFrame], run_time: datetime,
               extra_checks: list[quality.Check] = ()) -> list[dict]:
    checks = quality.builtin_checks(run_time) + list(extra_checks)
    return quality.measure_checks(spark, checks, tables)


def quality_report(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """All sixteen checks judged, with the report status on every row. The
    report is also saved as one JSON document under the shared folder."""
    run_time = run_time or utc_now()
    results = run_report(spark, analytics_tables(_staged(spark, tables_dir), run_time), run_time)
    save_report(spark, results, run_time, f"{new_work_dir(spark, 'quality')}/quality_checks_report.json")
    return quality.report_frame(spark, results)


def save_report(spark: SparkSession, results: list[dict], run_time: datetime, path: str) -> None:
    """The report as one JSON document: time, status, summary and the checks in
    position order."""
    failed = [r for r in results if r["status"] != "pass"]
    document = {
        "generated_at_utc": iso_utc_text(run_time),
        "status": quality.verdict(results),
        "summary": {
            "total_checks": len(results), "passed_checks": len(results) - len(failed),
            "failed_checks": len(failed),
            "critical_failed": sum(r["severity"] == "critical" for r in failed),
            "warning_failed": sum(r["severity"] == "warning" for r in failed),
        },
        "checks": [
            {"name": r["name"], "severity": r["severity"], "description": r["description"], "status": r["status"],
             "observed_value": r["observed_value"],
             "expected_rule": {"operator": r["operator"], "value": r["rule_value"]}, "error": r["error"]}
            for r in sorted(results, key=lambda r: r["position"])
        ],
    }
    write_json_lines(spark, [document], path)


def enforce_quality_gate(spark: SparkSession, tables: dict[str, DataFrame], run_time: datetime,
                         report_path: str, fail_on_fail: bool = True) -> DataFrame:
    """Run the checks, save the report, then stop with QualityGateFailed when
    the verdict is FAIL. WARN and PASS go through; tables are left as they are
    either way. Returns the one-row verdict."""
    results = run_report(spark, tables, run_time)
    save_report(spark, results, run_time, report_path)
    summary = quality.summary_frame(spark, results, run_time)
    status = quality.verdict(results)
    log.info("quality verdict %s (report at %s)", status, report_path)
    if status == "FAIL" and fail_on_fail:
        raise QualityGateFailed(f"quality verdict FAIL; report saved at {report_path}")
    return summary


def quality_gate(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Save the report under the shared folder and return the verdict row.
    The exception on FAIL is raised by ``enforce_quality_gate`` inside a
    pipeline run (see ``plans.refresh``); here the verdict is returned."""
    run_time = run_time or utc_now()
    tables = analytics_tables(_staged(spark, tables_dir), run_time)
    path = f"{new_work_dir(spark, 'quality')}/quality_checks_report"
    return enforce_quality_gate(spark, tables, run_time, path, fail_on_fail=False)


# Checks a team adds beside the built-in ones: scalar SQL over the tables,
# named in braces. Each runs on its own, so a broken one fails alone.
EXAMPLE_DEFINED_CHECKS = (
    quality.Check(17, "staging_null_stock_code", "warning", "Staging lines without a stock code",
                  "==", 0.0, sql="SELECT COUNT(*) FROM {staging} WHERE stock_code IS NULL"),
    quality.Check(18, "staging_batches_loaded", "critical", "Staging holds at least one load batch",
                  ">", 0.0, sql="SELECT COUNT(DISTINCT batch_id) FROM {staging}"),
    quality.Check(19, "fact_sales_zero_price_share", "warning", "Share of fact lines sold at price zero",
                  "<", 0.05, sql="SELECT AVG(CASE WHEN unit_price = 0 THEN 1.0 ELSE 0.0 END) FROM {fact_sales}"),
    quality.Check(20, "product_summary_matches_returns_table", "warning",
                  "Compares against a returns table this deployment does not have (shows error isolation)",
                  "==", 0.0, sql="SELECT COUNT(*) FROM {returns}"),
)


def run_defined_checks(spark: SparkSession, tables_dir: str, run_time: datetime | None = None,
                       checks: tuple[quality.Check, ...] = EXAMPLE_DEFINED_CHECKS) -> DataFrame:
    """The built-in checks plus user-defined SQL checks, judged together."""
    run_time = run_time or utc_now()
    tables = analytics_tables(_staged(spark, tables_dir), run_time)
    results = run_report(spark, tables, run_time, list(checks))
    return quality.report_frame(spark, results)


def suspect_staged_lines(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Staging rows tripping row-level checks, with the checks they trip."""
    return quality.suspect_rows(_staged(spark, tables_dir), run_time or utc_now())


def reconcile_layer_totals(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Summary totals against the fact they were built from."""
    run_time = run_time or utc_now()
    t = analytics_tables(_staged(spark, tables_dir), run_time)
    return quality.reconcile_layer_totals(t["fact_sales"], t["product_sales_summary"], t["customer_sales_summary"])


# ---- check history ----

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "check_history")


def evaluate_check_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded check re-judged against its rule."""
    return history.evaluate_check_history(_history(spark, tables_dir)).drop("generated_at_utc")


def check_history_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded checks rolled up per run into a status."""
    return history.check_history_rollup(history.evaluate_check_history(_history(spark, tables_dir)))


def check_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check: failures, last failure and failing streaks over the runs."""
    return history.check_failure_streaks(history.evaluate_check_history(_history(spark, tables_dir)))
