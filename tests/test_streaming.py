"""Streaming jobs against their batch equivalents, over several
micro-batches and across a stop and restart."""

import tempfile
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import analytics as A
from tillroll.operators import cleaning, quality
from tillroll.streaming import jobs
from tillroll.streaming.common import drain, file_stream

RUN = datetime(2012, 1, 1)


def split_into_files(df, folder, key, parts):
    """Write ``df`` as ``parts`` files, in ``key`` order, one per write."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(key) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(key) <= edges[i + 1])
        df.filter(cond).coalesce(1).write.mode("append").parquet(folder)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trusted_ingest_and_staging_across_restart(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines_raw.parquet")
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    land = f"{work}/landing"
    split_into_files(raw.filter(F.col("src_pos") < 1500), land, "src_pos", 3)
    drain(jobs.start_trusted_ingest(file_stream(spark, land, max_files_per_trigger=1), f"{work}/out", f"{work}/ck"))
    drain([jobs.start_staging_append(file_stream(spark, land, max_files_per_trigger=1), f"{work}/stg",
                                     f"{work}/ck_stg")])
    # More files arrive after the stop; the restarted queries pick up only those.
    raw.filter(F.col("src_pos") >= 1500).coalesce(1).write.mode("append").parquet(land)
    drain(jobs.start_trusted_ingest(file_stream(spark, land, max_files_per_trigger=1), f"{work}/out", f"{work}/ck"))
    drain([jobs.start_staging_append(file_stream(spark, land, max_files_per_trigger=1), f"{work}/stg",
                                     f"{work}/ck_stg")])
    valid, rejected = cleaning.split_valid_rejected(cleaning.clean_invoice_lines(raw))
    assert same_rows(spark.read.parquet(f"{work}/out/trusted"), valid)
    assert same_rows(spark.read.parquet(f"{work}/out/quarantine"), rejected)
    staged = jobs.read_streamed_staging(spark, f"{work}/stg")
    assert staged.count() == valid.count()
    assert staged.select("online_retail_stg_id").distinct().count() == valid.count()
    assert staged.select("batch_id").distinct().count() >= 2
    trusted_cols = ["invoice_no", "stock_code", "quantity", "invoice_date", "customer_id", "country"]
    assert same_rows(staged.select(trusted_cols), valid.select(trusted_cols))
    # Ids increase with src_pos across micro-batches: the rows in id order are
    # the valid rows in src_pos order (repeated records are interchangeable).
    by_id = [tuple(r) for r in staged.orderBy("online_retail_stg_id").select(trusted_cols).collect()]
    by_pos = [tuple(r) for r in valid.orderBy("src_pos").select(trusted_cols).collect()]
    assert by_id == by_pos


def test_stateful_summaries_and_counters(spark, data_dir):
    staged = spark.read.parquet(f"{data_dir}/sf0.01/staged_lines.parquet")
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    land = f"{work}/landing"
    split_into_files(staged, land, "online_retail_stg_id", 3)
    s1, s2 = (file_stream(spark, land, max_files_per_trigger=1) for _ in range(2))
    drain(jobs.start_summary(jobs.product_measure_updates(s1), jobs.distinct_invoice_updates(s2, "stock_code"),
                             "stock_code", f"{work}/p", f"{work}/ck_p", "p"))
    streamed = jobs.read_product_summary(spark, f"{work}/p")
    batch = A.product_sales_summary(A.fact_rows(staged), staged, RUN, with_ids=False).drop("updated_at_utc")
    assert same_rows(streamed.select(batch.columns), batch)
    c1, c2 = (file_stream(spark, land, max_files_per_trigger=1) for _ in range(2))
    drain(jobs.start_summary(jobs.customer_measure_updates(c1), jobs.distinct_invoice_updates(c2, "customer_id"),
                             "customer_id", f"{work}/c", f"{work}/ck_c", "c"))
    streamed_c = jobs.read_customer_summary(spark, f"{work}/c")
    batch_c = A.customer_sales_summary(A.fact_rows(staged), RUN, with_ids=False).drop("updated_at_utc")
    assert same_rows(streamed_c.select(batch_c.columns), batch_c)
    drain([jobs.start_quality_counters(file_stream(spark, land, max_files_per_trigger=1), f"{work}/q",
                                       f"{work}/ck_q", RUN)])
    counters = {r["name"]: r["observed_value"] for r in jobs.counters_as_rows(spark.read.parquet(f"{work}/q")).collect()}
    results = quality.measure_checks(spark, quality.staging_checks(RUN), {"staging": staged})
    assert counters == {r["name"]: r["observed_value"] for r in results}


def test_late_lines_are_dropped_after_their_day_closes(spark):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    land = f"{work}/landing"
    cols = ("online_retail_stg_id bigint, invoice_no string, invoice_date timestamp_ntz, quantity bigint, "
            "unit_price decimal(18,2), line_total decimal(18,2), is_cancellation boolean")

    # Invented lines in three arrivals. After the second, the watermark
    # (latest time minus 3 days) has passed 1 March, so a 1 March line in the
    # third arrival is late and dropped; the 10 March day is still open.
    def batch(rows):
        spark.createDataFrame(rows, cols).withColumn("loaded_at_utc", F.lit(datetime(2011, 4, 1))).coalesce(
            1).write.mode("append").parquet(land)

    d = Decimal
    batch([(1, "1", datetime(2011, 3, 1, 10), 1, d(1), d(1), False), (2, "2", datetime(2011, 3, 10, 10), 1, d(2), d(2), False)])
    batch([(3, "3", datetime(2011, 3, 9, 9), 1, d(7), d(7), False), (4, "4", datetime(2011, 3, 20, 9), 1, d(3), d(3), False)])
    batch([(5, "5", datetime(2011, 3, 1, 12), 1, d(5), d(5), False), (6, "6", datetime(2011, 3, 10, 12), 1, d(4), d(4), False)])
    drain([jobs.start_windowed_daily_revenue(file_stream(spark, land, max_files_per_trigger=1), f"{work}/out",
                                             f"{work}/ck", "3 days")])
    days = {str(r["invoice_date_date"]): r["net_revenue"] for r in spark.read.parquet(f"{work}/out").collect()}
    assert days["2011-03-01"] == 1
    assert days["2011-03-09"] == 7 and days["2011-03-10"] == 6
    assert "2011-03-20" not in days
