"""Publishing jobs: skip when unchanged, all-or-nothing analytics, staging
loads, upserts and the refresh chain."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tillroll.operators import analytics as A
from tillroll.plans import analytics as plan
from tillroll.plans.refresh import run_daily_refresh
from tillroll.plans.staging import append_staging, overwrite_staging, read_staging
from tillroll.plans.trusted import run_trusted_build, trusted_lines
from tillroll.sources.tables import TableSet

RUN = datetime(2012, 1, 1)


def scratch():
    return tempfile.mkdtemp(prefix="tillroll-test-")


def test_trusted_build_skips_unchanged_input(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines_raw.parquet")
    out = scratch()
    first = run_trusted_build(spark, raw, out, RUN)
    assert not first["skipped"] and first["row_count_read"] == raw.count()
    assert first["row_count_read"] == first["row_count_valid"] + first["row_count_rejected"]
    assert run_trusted_build(spark, raw, out, RUN)["skipped"]
    assert not run_trusted_build(spark, raw, out, RUN, force=True)["skipped"]
    changed = raw.filter(F.col("src_pos") % 2 == 0)
    assert not run_trusted_build(spark, changed, out, RUN)["skipped"]
    assert spark.read.parquet(f"{out}/trusted").count() + spark.read.parquet(f"{out}/rejected").count() \
        == changed.count()


def test_trusted_build_writes_empty_outputs(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines_raw.parquet").limit(0)
    out = scratch()
    m = run_trusted_build(spark, raw, out, RUN)
    assert m["row_count_read"] == 0
    assert spark.read.parquet(f"{out}/trusted").count() == 0
    assert "invalid_reasons" in spark.read.parquet(f"{out}/rejected").columns


def test_staging_overwrite_then_append(spark, data_dir):
    trusted = trusted_lines(spark, f"{data_dir}/sf0.001")
    root = scratch() + "/staging"
    n = trusted.count()
    assert overwrite_staging(spark, trusted, root, "20120101000000000000", RUN)["total_rows"] == n
    assert overwrite_staging(spark, trusted, root, "20120102000000000000", RUN)["total_rows"] == n
    staged = read_staging(spark, root)
    assert staged.agg(F.min("online_retail_stg_id"), F.max("online_retail_stg_id")).first()[:] == (1, n)
    ordered = [r["src_pos"] for r in trusted.select("src_pos").orderBy("src_pos").collect()]
    ids = staged.orderBy("online_retail_stg_id").select("invoice_no").collect()
    assert len(ids) == len(ordered)
    counts = append_staging(spark, trusted, root, "20120103000000000000", RUN)
    assert counts == {"total_rows": 2 * n, "batch_rows": n}
    staged = read_staging(spark, root)
    assert staged.select("online_retail_stg_id").distinct().count() == 2 * n
    assert staged.filter(F.col("batch_id") == "20120103000000000000").agg(
        F.min("online_retail_stg_id")).first()[0] == n + 1


def test_failed_rebuild_keeps_previous_tables(spark, data_dir):
    staged = spark.read.parquet(f"{data_dir}/sf0.01/staged_lines.parquet")
    root = scratch()
    counts = {r["table_name"]: r["n_rows"] for r in plan.rebuild_analytics(spark, staged, root, RUN, "0001").collect()}
    tables = TableSet(spark, root)
    assert tables.current_run() == "0001"
    assert tables.read("fact_sales").count() == counts["fact_sales"]
    broken = staged.withColumn("is_cancellation", F.lit(None).cast("boolean"))
    with pytest.raises(A.ConstraintViolation):
        plan.rebuild_analytics(spark, broken, root, RUN, "0002")
    assert tables.current_run() == "0001"
    fact = tables.read("fact_sales")
    assert fact.count() == counts["fact_sales"]
    assert sorted(r["fact_sales_id"] for r in fact.select("fact_sales_id").collect()) == list(
        range(1, counts["fact_sales"] + 1))


def test_summary_totals_equal_fact_totals(spark, data_dir):
    staged = spark.read.parquet(f"{data_dir}/odd/staged_lines.parquet").filter(F.col("is_cancellation").isNotNull())
    fact = A.fact_sales(staged, with_ids=False)
    products = A.product_sales_summary(fact, staged, RUN)
    customers = A.customer_sales_summary(fact, RUN)
    from tillroll.operators.quality import reconcile_layer_totals
    assert all(r["ok"] for r in reconcile_layer_totals(fact, products, customers).collect())


def test_daily_refresh_names_the_table_that_failed(spark, data_dir, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("made to fail for this test")

    monkeypatch.setattr(A, "customer_measures", broken)
    files = spark.read.parquet(f"{data_dir}/sf0.001/export_files.parquet")
    manifests = spark.read.parquet(f"{data_dir}/sf0.001/raw_manifests.parquet").limit(0)
    rows = {r.stage: (r.status, r.rows_out) for r in run_daily_refresh(spark, files, manifests, scratch(), run_time=RUN).collect()}
    assert rows["fact_sales"][0] == rows["product_sales_summary"][0] == "done" and rows["fact_sales"][1] > 0
    assert rows["customer_sales_summary"] == ("failed", None) and rows["quality"] == ("not_run", None)


def test_table_statistics_against_exact(spark, data_dir):
    from tillroll.operators.statistics import column_statistics
    staged = spark.read.parquet(f"{data_dir}/sf0.01/staged_lines.parquet")
    fact = A.fact_sales(staged, with_ids=False)
    cols = ["invoice_no", "customer_id", "invoice_date", "unit_price", "is_cancellation", "loaded_at_utc"]
    for exact in (True, False):
        stats = {r["column_name"]: r for r in column_statistics(fact, cols, "UTC", exact_distinct=exact).collect()}
        for c in cols:
            want = fact.agg(F.count_distinct(c), F.count_if(F.col(c).isNull())).first()
            assert stats[c]["null_count"] == want[1]
            assert abs(stats[c]["n_distinct"] - want[0]) <= 0.05 * want[0], c
            if exact:
                assert stats[c]["n_distinct"] == want[0], c
    assert stats["is_cancellation"]["min_value"] == "false"
    assert len(stats["invoice_date"]["max_value"]) == 19


def test_sketches_stay_within_bounds(spark, data_dir):
    from tillroll.operators import approx
    staged = spark.read.parquet(f"{data_dir}/sf0.1/staged_lines.parquet")
    fact = A.fact_rows(staged)
    est = approx.approx_distinct_customers_by_country_month(fact)
    exact = fact.groupBy(F.year("invoice_date").alias("invoice_year"), F.month("invoice_date").alias("invoice_month"),
                         "country").agg(F.count_distinct("customer_id").alias("exact"))
    assert est.count() == exact.count()
    keys = ["invoice_year", "invoice_month", "country"]
    rows = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys]).collect()
    assert len(rows) == exact.count()
    assert all(abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    inv = approx.approx_distinct_invoices_per_product(fact).join(
        fact.groupBy("stock_code").agg(F.count_distinct("invoice_no").alias("exact")), "stock_code").collect()
    assert all(abs(r["approx_invoices"] - r["exact"]) <= 0.05 * r["exact"] for r in inv)
    assert all(r["approx_invoices"] <= r["total_order_lines"] for r in inv)
    q = approx.approx_unit_price_quantiles_by_product(fact).collect()
    counted = fact.filter(F.col("stock_code").isNotNull() & ~F.col("is_cancellation"))
    prices = {}
    for r in counted.select("stock_code", "unit_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in q:
        vals = prices[r["stock_code"]]
        for name, quant in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            at_most = sum(v <= r[name] for v in vals)
            under = sum(v < r[name] for v in vals)
            assert r[name] in vals
            # The value's rank range [under, at_most] meets the target band;
            # with many equal prices no value's cumulative count is near q.
            assert at_most >= (quant - 0.01) * len(vals) and under <= (quant + 0.01) * len(vals) + 1
    hh = {r["stock_code"]: r for r in approx.heavy_hitter_products(fact).collect()}
    counts = {r[0]: r[1] for r in fact.filter(F.col("stock_code").isNotNull()).groupBy("stock_code").count().collect()}
    n = sum(counts.values())
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(hh)
    assert all(counts[s] >= 0.009 * n and abs(r["est_lines"] - counts[s]) <= 0.001 * n for s, r in hh.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_that_does_not_fit_fails_the_load(spark, ansi):
    from tillroll.operators.staging import stamp_batch
    from tillroll.operators.schemas import TRUSTED_COLUMNS
    cols = "src_pos bigint, invoice_no string, stock_code string, description string, quantity bigint, " \
           "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string, line_total double, " \
           "is_cancellation boolean"
    # An invented line whose price and total are far too large for DECIMAL(18,2).
    rows = [(1, "1", "A", None, 1, datetime(2011, 1, 1), 1e30, None, "X", 1e30, False)]
    trusted = spark.createDataFrame(rows, cols).select("src_pos", *TRUSTED_COLUMNS)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="does not fit"):
            stamp_batch(trusted, "b", RUN).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_refresh_command_over_an_inbox(spark, data_dir):
    from tillroll.plans.refresh import earlier_manifests, main
    inbox, root = scratch(), scratch()
    for r in spark.read.parquet(f"{data_dir}/sf0.001/export_files.parquet").collect():
        with open(f"{inbox}/{r['file_name'].replace('/', '_')}", "wb") as fh:
            fh.write(bytes(r["content"]))
    code = main(["--inbox", inbox, "--root", root])
    assert code in (0, 1)
    first = earlier_manifests(spark, root)
    assert first.count() > 0
    # A second run finds every file unchanged and lands nothing new.
    main(["--inbox", inbox, "--root", root])
    assert earlier_manifests(spark, root).count() == first.count()


def test_late_lines_with_tied_load_times(spark):
    from decimal import Decimal
    from tillroll.operators import staging as ops
    from tillroll.operators.schemas import STAGING_SCHEMA
    t0 = datetime(2011, 3, 1)

    # Invented loads: B and C share a load time, so B (smaller id) counts as earlier.
    def line(i, batch, day):
        return (i, batch, t0, "1", "A", None, 1, None if day is None else datetime(2011, 1, day),
                Decimal("1.00"), None, "UK", Decimal("1.00"), False)

    rows = [line(1, "A", 10), line(2, "A", 20), line(3, "B", 25), line(4, "B", 5), line(5, "C", 21),
            line(6, "C", 24), line(7, "C", None)]
    rows = [r[:2] + ((t0 if r[1] == "A" else datetime(2011, 3, 2)),) + r[3:] for r in rows]
    out = {r["batch_id"]: r for r in ops.late_lines_by_batch(spark.createDataFrame(rows, STAGING_SCHEMA)).collect()}
    assert out["A"]["high_mark"] is None and out["A"]["n_late"] == 0
    assert out["B"]["high_mark"] == datetime(2011, 1, 20) and out["B"]["n_late"] == 1
    assert out["B"]["oldest_late"] == datetime(2011, 1, 5)
    assert out["C"]["high_mark"] == datetime(2011, 1, 25) and out["C"]["n_late"] == 2
    assert out["C"]["n_rows"] == 3
    counts = {r["batch_id"]: r for r in ops.batch_row_counts(spark.createDataFrame(rows, STAGING_SCHEMA)).collect()}
    assert counts["C"]["min_stg_id"] == 5 and counts["C"]["max_stg_id"] == 7 and counts["C"]["total_rows"] == 7


def test_fact_job_refuses_null_cancellation_flags(spark, data_dir):
    import glob
    from tillroll.session import shared_root
    before = set(glob.glob(shared_root(spark).removeprefix("file:") + "/fact_sales-*/fact_sales/*"))
    with pytest.raises(A.ConstraintViolation):
        plan.fact_sales(spark, f"{data_dir}/odd")
    after = set(glob.glob(shared_root(spark).removeprefix("file:") + "/fact_sales-*/fact_sales/*"))
    assert after == before
