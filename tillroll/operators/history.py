"""Audit of recorded quality-check results across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_double
from tillroll.functions.rules import OPERATORS, rule_holds
from tillroll.functions.text import strip_unicode


def normalize_observed(c) -> "F.Column":
    """Recorded text -> number: 'true' 1, 'false' 0 (case matters), a finite
    plain decimal number as itself, anything else NULL."""
    v = strip_unicode(c)
    return F.when(v == "true", F.lit(1.0)).when(v == "false", F.lit(0.0)).otherwise(to_double(v))


def evaluate_check_history(history: DataFrame) -> DataFrame:
    """Re-judge each recorded check (one per run and position; copies count
    once) against its rule."""
    checks = history.dropDuplicates(["run_id", "position"])
    observed = normalize_observed(F.col("observed_value"))
    passed = (
        F.col("error").isNull() & observed.isNotNull() & F.col("operator").isin(list(OPERATORS))
        & rule_holds(observed, F.col("operator"), F.col("rule_value"))
    )
    return checks.select(
        "run_id", "position", "name", "severity", "generated_at_utc",
        observed.alias("observed"), F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def check_history_rollup(judged: DataFrame) -> DataFrame:
    """Per run: counts and a PASS / WARN / FAIL status. Only the exact
    severities 'critical' and 'warning' count towards the status."""
    failed = ~F.col("passed")
    agg = judged.groupBy("run_id").agg(
        F.min("generated_at_utc").alias("generated_at_utc"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count_if(failed).alias("failed_checks"),
        F.count_if(failed & (F.col("severity") == "critical")).alias("critical_failed"),
        F.count_if(failed & (F.col("severity") == "warning")).alias("warning_failed"),
    )
    status = (F.when(F.col("critical_failed") > 0, "FAIL").when(F.col("warning_failed") > 0, "WARN")
              .otherwise("PASS"))
    return agg.withColumn("status", status)


def check_failure_streaks(judged: DataFrame) -> DataFrame:
    """Per check name: runs holding it, failures, last failure time, longest
    and current run of consecutive failures. Runs are ordered by time, then id.
    Windows are partitioned by check name and hold one row per run."""
    per_run = judged.groupBy("name", "run_id").agg(
        F.min("generated_at_utc").alias("ts"), F.bool_or(~F.col("passed")).alias("failed"))
    order = Window.partitionBy("name").orderBy("ts", "run_id")
    by_state = Window.partitionBy("name", "failed").orderBy("ts", "run_id")
    ranked = per_run.withColumn("rn", F.row_number().over(order)).withColumn(
        "island", F.col("rn") - F.row_number().over(by_state))
    islands = ranked.filter("failed").groupBy("name", "island").agg(
        F.count(F.lit(1)).alias("length"), F.max("rn").alias("end_rn"))
    per_name = ranked.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if("failed").alias("n_failed"),
        F.max(F.when(F.col("failed"), F.col("ts"))).alias("last_failed_at"),
    )
    streaks = islands.join(per_name.select("name", "n_runs"), "name").groupBy("name").agg(
        F.max("length").alias("longest_streak"),
        F.max(F.when(F.col("end_rn") == F.col("n_runs"), F.col("length"))).alias("current_streak"),
    )
    return per_name.join(streaks, "name", "left").select(
        "name", "n_runs", "n_failed", "last_failed_at",
        F.coalesce("longest_streak", F.lit(0)).cast("bigint").alias("longest_streak"),
        F.coalesce("current_streak", F.lit(0)).cast("bigint").alias("current_streak"),
    )
