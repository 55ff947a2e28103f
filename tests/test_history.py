"""Check-history audit on small invented run records."""

from datetime import datetime

from tillroll.operators import history

SCHEMA = ("run_id bigint, generated_at_utc timestamp, position int, name string, severity string, "
          "description string, observed_value string, operator string, rule_value double, error string")


def t(day):
    return datetime(2011, 1, day)


# Invented run records: padded and textual values, unknown operators and
# severities, a copy of one row, and an aborted run.
ROWS = [
    (1, t(1), 1, "has_rows", "critical", "d", " 12 ", ">", 0.0, None),
    (1, t(1), 2, "nulls", "critical", "d", "0", "==", 0.0, None),
    (1, t(1), 3, "neg", "warning", "d", "3.0", "==", 0.0, None),
    (1, t(1), 3, "neg", "warning", "d", "3.0", "==", 0.0, None),
    (2, t(2), 1, "has_rows", "critical", "d", "true", ">", 0.0, None),
    (2, t(2), 2, "nulls", "Critical", "d", "n/a", "==", 0.0, None),
    (2, t(2), 3, "neg", "warning", "d", "0.083", "=>", 0.0, None),
    (3, t(3), 1, "has_rows", "critical", "d", None, ">", 0.0, "relation missing"),
    (3, t(3), 2, "nulls", "info", "d", "false", "==", 0.0, None),
    (4, t(4), 1, "has_rows", "critical", "d", "5", "!=", 0.0, None),
    (4, t(4), 3, "neg", "warning", "d", "2", "<=", 0.0, None),
]


def judged(spark):
    return history.evaluate_check_history(spark.createDataFrame(ROWS, SCHEMA))


def test_evaluation(spark):
    out = {(r["run_id"], r["position"]): r for r in judged(spark).collect()}
    assert len(out) == 10
    assert out[(1, 1)]["observed"] == 12.0 and out[(1, 1)]["passed"]
    assert out[(1, 3)]["observed"] == 3.0 and not out[(1, 3)]["passed"]
    assert out[(2, 1)]["observed"] == 1.0 and out[(2, 1)]["passed"]
    assert out[(2, 2)]["observed"] is None and not out[(2, 2)]["passed"]
    assert out[(2, 3)]["observed"] == 0.083 and not out[(2, 3)]["passed"]
    assert not out[(3, 1)]["passed"]
    assert out[(3, 2)]["observed"] == 0.0 and out[(3, 2)]["passed"]


def test_rollup(spark):
    runs = {r["run_id"]: r for r in history.check_history_rollup(judged(spark)).collect()}
    assert (runs[1]["total_checks"], runs[1]["failed_checks"], runs[1]["status"]) == (3, 1, "WARN")
    assert (runs[2]["critical_failed"], runs[2]["warning_failed"], runs[2]["failed_checks"]) == (0, 1, 2)
    assert runs[2]["status"] == "WARN"
    assert runs[3]["status"] == "FAIL" and runs[3]["total_checks"] == 2
    assert runs[4]["status"] == "WARN"


def test_streaks(spark):
    s = {r["name"]: r for r in history.check_failure_streaks(judged(spark)).collect()}
    assert (s["neg"]["n_runs"], s["neg"]["n_failed"], s["neg"]["longest_streak"], s["neg"]["current_streak"]) == (
        3, 3, 3, 3)
    assert (s["has_rows"]["n_failed"], s["has_rows"]["longest_streak"], s["has_rows"]["current_streak"]) == (1, 1, 0)
    assert s["has_rows"]["last_failed_at"] == t(3)
    assert (s["nulls"]["n_runs"], s["nulls"]["n_failed"], s["nulls"]["current_streak"]) == (3, 1, 0)
