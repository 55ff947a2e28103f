"""Changes of the sales warehouse: what they return, that fact and summaries then equal a
rebuild, and that everything else stays as it was."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillroll.operators import analytics
from tillroll.operators.schemas import STAGING_COLUMNS
from tillroll.plans import increments, insight_sql
from tillroll.plans.warehouse import CUSTOMERS, PRODUCTS
from tillroll.session import read_table
from tillroll.sources.versions import ChangedMeanwhile

BEFORE, RUN = (datetime(y, 1, 1, tzinfo=timezone.utc) for y in (2012, 2013))


def staged(spark, tables):
    return read_table(spark, tables, "staged_lines").select(*STAGING_COLUMNS)


def assert_equals_rebuild(house):
    lines = house.staging()
    facts = analytics.fact_rows(lines)
    rebuilt = {PRODUCTS: analytics.product_sales_summary(facts, lines, RUN, with_ids=False),
               CUSTOMERS: analytics.customer_sales_summary(facts, RUN, with_ids=False)}
    for summary, want in rebuilt.items():
        columns = [c for c in want.columns if c != "updated_at_utc"]
        got = house.summary(summary)
        assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, want.select(columns).collect()))
        assert got.select(summary.id_column).distinct().count() == got.count()
        assert house.row_counts(house.versions.tables())[summary.table] == got.count()
    columns = [c for c in house.fact().columns if c != "fact_sales_id"]
    want = analytics.with_date_parts(facts).select(columns)
    assert house.fact().select(columns).exceptAll(want).count() == 0 and house.fact().count() == want.count()
    assert house.fact().select("fact_sales_id").distinct().count() == want.count()


def test_rollback_and_resends_match_reference(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    assert_same(increments.roll_back_staging_batch(spark, tables), duck(tables), insight_sql.ROLL_BACK_STAGING_BATCH_SQL)
    assert_same(increments.remove_resent_lines(spark, tables), duck(tables), insight_sql.REMOVE_RESENT_LINES_SQL)
    assert_same(increments.find_sales_lines(spark, tables), duck(tables), insight_sql.FIND_SALES_LINES_SQL)


def test_changes_touch_only_their_batches_and_keys(spark, data_dir):
    lines = staged(spark, f"{data_dir}/sf0.001")
    newest = increments.newest_batch(lines)
    extra = lines.where("stock_code is not null and customer_id is not null").limit(3).withColumns(
        {"batch_id": F.lit("late"), "online_retail_stg_id": F.col("online_retail_stg_id") + 10**15, "description": F.lit("new name")})
    # A line that is no sale can still rename its product, and one product is new.
    rows = extra.collect()
    extra = spark.createDataFrame([rows[0], rows[1].__class__(*[None if c == "quantity" else v for c, v in zip(STAGING_COLUMNS, rows[1])]),
                                   rows[2].__class__(*["NEW" if c == "stock_code" else v for c, v in zip(STAGING_COLUMNS, rows[2])])], lines.schema)
    house = increments.open_warehouse(spark, lines, BEFORE)
    assert_equals_rebuild(house)
    first = house.versions.tables()
    old = {r.stock_code: r for r in house.summary(PRODUCTS).collect()}

    house.change(RUN, add=extra)
    assert_equals_rebuild(house)
    second = house.versions.tables()
    for table in ("staging", "fact_sales", "product_sales_summary"):
        assert second[table].items() > first[table].items()
    touched = {rows[0].stock_code, rows[1].stock_code, "NEW"}
    for r in house.summary(PRODUCTS).collect():
        assert (r.updated_at_utc.year == 2013) == (r.stock_code in touched)
        assert r == old[r.stock_code] if r.stock_code not in touched else r.stock_code == "NEW" or r.product_summary_id == old[r.stock_code].product_summary_id

    changes = increments.roll_back_batch(house, "late", RUN).collect()
    assert {(r.entity_key, r.change) for r in changes if r.entity == "product"} == {
        (code, "deleted" if code == "NEW" else "updated") for code in touched}
    assert_equals_rebuild(house)
    assert house.versions.tables()["staging"] == first["staging"]
    increments.roll_back_batch(house, newest, RUN)
    house.merge_layers()
    assert_equals_rebuild(house)
    with pytest.raises(ValueError):
        increments.roll_back_batch(house, newest, RUN)
    with pytest.raises(ChangedMeanwhile):
        house.versions.publish(1, {})


def test_a_refused_row_changes_nothing(spark, data_dir):
    lines = staged(spark, f"{data_dir}/sf0.001")
    first, last = (lines.agg(f("batch_id")).first()[0] for f in (F.min, F.max))
    broken = lines.withColumn("is_cancellation", F.when(F.col("batch_id") != first, F.col("is_cancellation")))
    house = increments.open_warehouse(spark, broken, BEFORE, check=False)
    before = house.versions.tables()
    with pytest.raises(analytics.ConstraintViolation):
        increments.roll_back_batch(house, last, RUN)
    assert house.versions.tables() == before
    increments.roll_back_batch(house, first, RUN)


def test_resends_are_removed_once(spark, data_dir):
    house = increments.open_warehouse(spark, staged(spark, f"{data_dir}/sf0.01"), BEFORE)
    before = house.staging().count()
    left = increments.drop_resent_lines(house, RUN).count()
    assert left < before and house.versions.read(house.versions.tables()["resent_lines"], house.staging().schema).count() == before - left
    assert_equals_rebuild(house)
    version = house.versions.number()
    assert increments.drop_resent_lines(house, RUN).count() == left and house.versions.number() == version


def test_lookups_skip_files(spark, data_dir):
    # Customers and countries that buy within a few weeks, and a product sold on few days.
    weeks = F.floor(F.datediff(F.to_date("invoice_date"), F.lit("2009-12-01")) / 21)
    lines = staged(spark, f"{data_dir}/sf0.01").where("invoice_date is not null").withColumns({
        "customer_id": weeks.cast("bigint"), "country": F.concat(F.lit("country "), weeks),
        "stock_code": F.when(F.to_date("invoice_date").between("2010-05-01", "2010-05-05"), "rare").otherwise(F.col("stock_code"))})
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}  # many files
    usual = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    house = increments.open_warehouse(spark, lines, BEFORE)
    for name, value in usual.items():
        spark.conf.set(name, value)
    every = len(house.fact().inputFiles())
    fact = spark.createDataFrame(house.fact().collect(), house.fact().schema)
    row, rare = fact.where("customer_id = 9").first(), "rare"
    asked = [({"invoice_nos": [row.invoice_no]}, F.col("invoice_no") == row.invoice_no), ({"stock_codes": [rare]}, F.col("stock_code") == rare),
             ({"customer_ids": [row.customer_id]}, F.col("customer_id") == row.customer_id), ({"countries": [row.country]}, F.col("country") == row.country),
             ({"date_from": date(2010, 3, 1), "date_to": date(2010, 3, 9)}, F.col("invoice_date_date").between("2010-03-01", "2010-03-09")),
             ({"date_to": date(2003, 12, 31)}, F.col("invoice_date_date") <= "2003-12-31"),
             ({"customer_ids": [row.customer_id], "countries": [row.country, "none"]}, (F.col("customer_id") == row.customer_id) & (F.col("country") == row.country))]
    read = []
    for parameters, condition in asked:
        found = house.find_lines(**parameters)
        want = fact.where(condition)
        assert found.exceptAll(want).count() == 0 and found.count() == want.count()
        read.append(len(found.inputFiles()))
    assert every > 50 and read[0] <= 2 and max(read) < every / 4, (every, read)
    assert house.find_lines().count() == fact.count()
    assert house.find_lines(stock_codes=[]).count() == house.find_lines(customer_ids=[-1]).count() == 0


def test_files_grow_with_batches_and_tasks_not_their_product(spark, data_dir):
    lines = staged(spark, f"{data_dir}/sf0.001").withColumn("batch_id", F.concat(F.lit("load "), F.col("online_retail_stg_id") % 12))
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    house = increments.open_warehouse(spark, lines, BEFORE, check=False)
    for name, value in usual.items():
        spark.conf.set(name, value)
    tables = house.versions.tables()
    for table in ("staging", "fact_sales", "fact_index"):
        assert len(tables[table]) == 12
        assert len(house.versions.read(tables[table], "batch_id string").inputFiles()) <= 12 + 20, table


def test_new_exports_are_loaded_once(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    files, manifests = read_table(spark, tables, "export_files"), read_table(spark, tables, "raw_manifests")
    house = increments.open_warehouse(spark, staged(spark, tables), BEFORE)
    before = house.versions.tables()
    rows = {r.table_name: r for r in increments.load_new_exports(house, files, manifests, RUN, "next", stop_on_fail=False).collect()}
    assert_equals_rebuild(house)
    tables_now = house.versions.tables()
    added = house.staging().where("batch_id = 'next'")
    assert rows["staging"].rows_inserted == rows["fact_sales"].rows_inserted == added.count() > 0
    for table, r in rows.items():
        assert r.rows_after == r.rows_before + r.rows_inserted == house.row_counts(tables_now)[table]
    known = {r.stock_code for r in staged(spark, tables).collect()}
    assert rows["product_sales_summary"].rows_updated == len({r.stock_code for r in added.collect()} & known)
    assert tables_now["staging"].items() > before["staging"].items()
    again = increments.load_new_exports(house, files, manifests, RUN, "again", stop_on_fail=False).collect()
    assert house.versions.tables() == tables_now
    assert all(r.rows_inserted == r.rows_updated == 0 and r.rows_after == rows[r.table_name].rows_after for r in again)


def test_files_dont_grow_with_batches(spark, data_dir):
    lines = staged(spark, f"{data_dir}/sf0.001").withColumn("batch_id", F.concat(F.lit("load "), F.col("online_retail_stg_id") % 40))
    house = increments.open_warehouse(spark, lines, BEFORE, check=False)
    tables = house.versions.tables()
    for table in ("staging", "fact_sales", "fact_index"):
        assert len(tables[table]) == 40
        assert len(house.versions.read(tables[table], "batch_id string").inputFiles()) < 20, table
    # A batch that is written again and one that is taken out leave their old rows in shared files.
    again = spark.createDataFrame(house.staging().where("batch_id = 'load 3'").limit(5).collect(), lines.schema)
    house.change(RUN, add=again, drop=("load 3", "load 4"), check=False)
    assert_equals_rebuild(house)
    assert house.staging().where("batch_id = 'load 3'").count() == 5 and house.staging().where("batch_id = 'load 4'").count() == 0
    codes = [r.stock_code for r in house.fact().select("stock_code").distinct().collect()]
    found = house.find_lines(stock_codes=codes)
    assert found.count() == house.fact().where("stock_code is not null").count()
    assert found.where("batch_id = 'load 4'").count() == 0
