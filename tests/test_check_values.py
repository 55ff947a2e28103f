"""Observed check values on the sample tables against reference SQL."""

from datetime import datetime

import pytest

from tests.compare import duck
from tillroll.plans import quality
from tillroll.plans.reference_sql import ANALYTICS_CHECK_VALUES_SQL, STAGING_CHECK_VALUES_SQL_TEMPLATE

RUN = datetime(2011, 12, 10, 12, 0, 0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_check_values_match_reference(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    con = duck(tables)
    want = dict(con.sql(STAGING_CHECK_VALUES_SQL_TEMPLATE.format(run_time="2011-12-10 12:00:00")).fetchall())
    want.update(dict(con.sql(ANALYTICS_CHECK_VALUES_SQL).fetchall()))
    got = {r["name"]: r for r in quality.quality_report(spark, tables, RUN).collect()}
    assert set(got) == set(want)
    for name, value in want.items():
        assert got[name]["observed_value"] == value, name
        assert got[name]["error"] is None
    statuses = {r["report_status"] for r in got.values()}
    assert len(statuses) == 1


def test_defined_checks_run_beside_builtin_ones(spark, data_dir):
    rows = {r["name"]: r for r in quality.run_defined_checks(spark, f"{data_dir}/sf0.01", RUN).collect()}
    assert len(rows) == 20
    assert rows["staging_batches_loaded"]["status"] == "pass" and rows["staging_batches_loaded"]["observed_value"] > 0
    broken = rows["product_summary_matches_returns_table"]
    assert broken["status"] == "fail" and broken["error"] and broken["observed_value"] is None
    builtin = quality.quality_report(spark, f"{data_dir}/sf0.01", RUN).collect()
    assert all(rows[r["name"]]["observed_value"] == r["observed_value"] for r in builtin)
