"""Each check must pass on clean tables and fail on a mutation built to
break it; a broken check fails alone."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.plans.quality import analytics_tables

RUN = datetime(2012, 1, 1)


@pytest.fixture(scope="module")
def clean_tables(spark, data_dir):
    staged = spark.read.parquet(f"{data_dir}/sf0.01/staged_lines.parquet")
    # Keep the rows no check objects to, so every check passes before mutation.
    ok = staged
    for name, cond in quality.row_conditions(RUN):
        ok = ok.filter(~F.coalesce(cond, F.lit(False)))
    ok = ok.filter(F.col("stock_code").isNotNull()).cache()
    return {k: v.cache() for k, v in analytics_tables(ok, RUN).items()}


def run(spark, tables, extra=()):
    results = quality.measure_checks(spark, quality.builtin_checks(RUN) + list(extra), tables)
    return {r["name"]: r for r in results}


def test_all_pass_on_clean_tables(spark, clean_tables):
    results = run(spark, clean_tables)
    assert [r["name"] for r in results.values() if r["status"] != "pass"] == []
    assert quality.verdict(list(results.values())) == "PASS"


def _mutated(spark, clean_tables, table, fn):
    return {**clean_tables, table: fn(clean_tables[table])}


@pytest.mark.parametrize("table, mutate, check, observed", [
    ("staging", lambda d: d.limit(0), "staging_has_rows", 0),
    ("fact_sales", lambda d: d.limit(0), "analytics_fact_sales_has_rows", 0),
    ("product_sales_summary", lambda d: d.limit(0), "product_summary_has_rows", 0),
    ("customer_sales_summary", lambda d: d.limit(0), "customer_summary_has_rows", 0),
    ("staging", lambda d: d.withColumn("country", F.when(F.col("online_retail_stg_id") == F.lit(
        d.agg(F.min("online_retail_stg_id")).first()[0]), None).otherwise(F.col("country"))),
     "staging_critical_fields_not_null", 1),
    ("fact_sales", lambda d: d.withColumn("invoice_date_date", F.lit(None).cast("date")),
     "analytics_fact_sales_critical_fields_not_null", None),
    ("product_sales_summary", lambda d: d.unionByName(d.limit(1)).unionByName(d.limit(1)),
     "product_summary_unique_stock_code", 1),
    ("customer_sales_summary", lambda d: d.unionByName(d.limit(1)).unionByName(d.limit(1)),
     "customer_summary_unique_customer_id", 1),
    ("product_sales_summary", lambda d: d.orderBy("stock_code").offset(1),
     "product_summary_covers_fact_sales_stock_codes", 1),
    ("customer_sales_summary", lambda d: d.orderBy("customer_id").offset(1),
     "customer_summary_covers_fact_sales_customers", 1),
    ("fact_sales", lambda d: d.orderBy("invoice_no", "stock_code").offset(1),
     "staging_fact_sales_row_count_difference", 1),
])
def test_mutation_fails_its_check(spark, clean_tables, table, mutate, check, observed):
    tables = _mutated(spark, clean_tables, table, mutate)
    result = run(spark, tables)[check]
    assert result["status"] == "fail"
    if observed is not None:
        assert result["observed_value"] == observed


def _first_row_changed(d, col, value):
    first = d.agg(F.min("invoice_no")).first()[0]
    first_id = d.filter(F.col("invoice_no") == first).agg(F.min("stock_code")).first()[0]
    hit = (F.col("invoice_no") == first) & (F.col("stock_code") == first_id)
    return d.withColumn(col, F.when(hit, value).otherwise(F.col(col)))


def test_total_off_by_two_cents_fails_both_consistency_checks(spark, clean_tables):
    bump = F.col("line_total") + F.lit(0.02).cast("decimal(18,2)")
    tables = {**clean_tables,
              "staging": _first_row_changed(clean_tables["staging"], "line_total", bump),
              "fact_sales": _first_row_changed(clean_tables["fact_sales"], "line_total", bump)}
    results = run(spark, tables)
    assert results["staging_line_total_consistency"]["status"] == "fail"
    assert results["analytics_fact_sales_line_total_consistency"]["status"] == "fail"


def test_one_cent_gap_passes(spark):
    rows = [(1, 1000, "0.00", "1.00"), (2, 1, "0.125", "0.13"), (3, 3, "0.33", "1.00"), (4, 3, "0.33", "1.01")]
    df = spark.createDataFrame(rows, "id int, quantity bigint, p string, t string").select(
        "id", "quantity", F.col("p").cast("decimal(18,2)").alias("unit_price"),
        F.col("t").cast("decimal(18,2)").alias("line_total"))
    flags = {r["id"]: r["bad"] for r in df.select("id", quality.inconsistent_total().alias("bad")).collect()}
    assert flags == {1: True, 2: False, 3: False, 4: True}


def test_warnings_turn_report_to_warn(spark, clean_tables):
    late = F.lit(RUN + timedelta(days=2)).cast("timestamp_ntz")
    neg = -F.abs(F.col("unit_price")) - F.lit(1).cast("decimal(18,2)")
    staging = _first_row_changed(clean_tables["staging"], "invoice_date", late)
    staging = _first_row_changed(staging, "unit_price", neg)
    results = run(spark, {**clean_tables, "staging": staging})
    assert results["staging_invoice_date_out_of_reasonable_range"]["observed_value"] == 1
    assert results["staging_negative_unit_price"]["observed_value"] == 1
    assert quality.verdict(list(results.values())) in ("WARN", "FAIL")


def test_broken_check_fails_alone(spark, clean_tables):
    extra = [
        quality.Check(17, "reads_missing_table", "critical", "points at a table that does not exist", "==", 0.0,
                      sql="SELECT COUNT(*) FROM no_such_table_here"),
        quality.Check(18, "bad_column", "warning", "names a column that does not exist", "==", 0.0,
                      table="staging", metric=lambda: F.count_if(F.col("no_such_column") > 0)),
        quality.Check(19, "sql_ok", "warning", "a working SQL check", ">", 0.0,
                      sql="SELECT COUNT(*) FROM {staging}"),
    ]
    results = run(spark, clean_tables, extra)
    assert results["reads_missing_table"]["status"] == "fail" and results["reads_missing_table"]["error"]
    assert results["reads_missing_table"]["observed_value"] is None
    assert results["bad_column"]["status"] == "fail" and results["bad_column"]["error"]
    assert results["sql_ok"]["status"] == "pass"
    assert all(results[c.name]["status"] == "pass" for c in quality.builtin_checks(RUN))
    assert quality.verdict(list(results.values())) == "FAIL"


def test_unknown_severity_or_operator_is_refused():
    with pytest.raises(ValueError):
        quality.Check(1, "x", "info", "d", ">", 0.0, sql="SELECT 1")
    with pytest.raises(ValueError):
        quality.Check(1, "x", "warning", "d", "=>", 0.0, sql="SELECT 1")


def test_suspect_rows_reproduce_check_counts(spark, data_dir):
    staged = spark.read.parquet(f"{data_dir}/odd/staged_lines.parquet")
    suspects = quality.suspect_rows(staged, RUN)
    per_check = {r["c"]: r["n"] for r in suspects.select(F.explode("failed_checks").alias("c"))
                 .groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    results = {r["name"]: r for r in quality.measure_checks(spark, quality.staging_checks(RUN), {"staging": staged})}
    for name, _ in quality.row_conditions(RUN):
        assert per_check.get(name, 0) == results[name]["observed_value"], name
