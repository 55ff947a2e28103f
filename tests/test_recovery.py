"""Reruns, late fixes and folders of files: results that must survive them."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tillroll.operators.analytics import fact_rows
from tillroll.plans import staging, streams
from tillroll.session import new_work_dir, read_table
from tillroll.sources.tables import TableSet


def test_a_load_with_a_lower_batch_id_replaces_staging(spark, data_dir):
    from tillroll.plans.trusted import trusted_lines
    root, when = new_work_dir(spark, "staging-test"), datetime(2024, 1, 1, tzinfo=timezone.utc)
    lines = trusted_lines(spark, f"{data_dir}/sf0.001")
    staging.overwrite_staging(spark, lines, root, "2" * 20, when)
    for batch in ("1" * 20, "1" * 20):
        staging.overwrite_staging(spark, lines.limit(5), root, batch, when)
        assert staging.read_staging(spark, root).count() == 5


def test_an_earlier_attempt_keeps_its_folder(spark):
    tables = TableSet(spark, new_work_dir(spark, "runs-test"))
    assert tables.new_run("a") == "a"
    tables.publish("a", {})
    assert tables.new_run("a") == "a-2"


def test_daily_revenue_with_a_wrong_date_over_a_folder_of_files(spark, data_dir):
    """One invoice date in 2031 must not close the days before it."""
    lines = read_table(spark, f"{data_dir}/sf0.001", "staged_lines").where("invoice_date < '2012-01-01'")
    wrong = lines.where("unit_price is not null and quantity is not null").limit(1).withColumn(
        "invoice_date", F.lit("2031-01-01").cast("timestamp_ntz"))
    days = []
    for table in (lines, wrong.unionByName(lines)):
        folder = new_work_dir(spark, "tables-test")
        table.repartitionByRange(4, "invoice_date").write.parquet(f"{folder}/staged_lines.parquet")
        days.append(sorted(map(tuple, streams.windowed_daily_revenue_with_lateness(spark, folder).collect())))
    assert days[0] and days[0] == days[1]


def test_daily_revenue_and_postdated_lines_hold_every_line(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.001", "staged_lines").where("invoice_date < '2012-01-01'")
    wrong = fact_rows(lines).limit(3).withColumn("invoice_date", F.lit("2031-01-01").cast("timestamp_ntz"))
    folder = new_work_dir(spark, "tables-test")
    wrong.unionByName(lines).write.parquet(f"{folder}/staged_lines.parquet")
    daily, postdated = streams.stream_daily_revenue(spark, folder)
    # Days within the lateness of the last line are still open.
    last = lines.agg(F.max("invoice_date")).first()[0]
    still_open = F.date_add(F.to_date("invoice_date"), 1) > F.lit(last) - F.expr("interval 3 days")
    every = wrong.unionByName(fact_rows(lines).where(~still_open)).agg(F.count("*"), F.sum("line_total")).first()
    in_days = daily.agg(F.sum("n_lines"), F.sum("gross_revenue")).first()
    left_out = postdated.agg(F.count("*"), F.sum("line_total")).first()
    assert left_out[0] == 3 and in_days[0] > 0
    assert (in_days[0] + left_out[0], in_days[1] + left_out[1]) == tuple(every)
