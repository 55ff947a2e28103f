"""Physical plans: no Python in the data path, column pruning and filter
pushdown at the Parquet scan."""

import re

import pytest

from tillroll.plans import analytics, quality, staging, trusted

LAZY_JOBS = [
    trusted.clean_invoice_lines, trusted.trusted_lines, trusted.rejected_lines, trusted.reject_reason_counts,
    trusted.reject_reasons_by_file, trusted.raw_column_profile, trusted.repeated_raw_records,
    trusted.infer_file_date_order, trusted.stock_code_variants, staging.batch_row_counts, staging.staging_constraint_violations,
    staging.duplicate_staged_lines, staging.late_lines_by_batch, analytics.latest_product_description,
    analytics.monthly_sales_by_country, analytics.monthly_product_sales, analytics.country_sales_summary,
    analytics.invoice_totals, analytics.cancellation_rate_by_product, analytics.product_price_history,
    analytics.description_variants_per_product, analytics.customer_country_conflicts,
    analytics.customer_cohort_revenue, analytics.daily_sales, analytics.approx_distinct_customers_by_country_month,
    analytics.approx_distinct_invoices_per_product, analytics.approx_unit_price_quantiles_by_product,
    analytics.customer_recency_frequency_value, quality.suspect_staged_lines, quality.evaluate_check_history,
    quality.check_history_rollup, quality.check_failure_streaks,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_product_summary_reads_only_needed_columns(spark, data_dir):
    text = plan_text(analytics.product_sales_summary(spark, f"{data_dir}/sf0.001"))
    schemas = read_schemas(text)
    assert schemas
    for schema in schemas:
        assert "country" not in schema and "customer_id" not in schema and "batch_id" not in schema


def test_fact_filters_reach_the_scan(spark, data_dir):
    text = plan_text(analytics.monthly_sales_by_country(spark, f"{data_dir}/sf0.001"))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("IsNotNull(invoice_no)" in p and "IsNotNull(line_total)" in p for p in pushed)


def test_anonymous_lines_are_dropped_before_the_customer_shuffle(spark, data_dir):
    text = plan_text(analytics.top_customers_by_net_revenue(spark, f"{data_dir}/sf0.001"))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("IsNotNull(customer_id)" in p for p in pushed)
