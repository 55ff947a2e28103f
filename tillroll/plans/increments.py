"""Jobs that change the sales warehouse by what is new or wrong, not by a rebuild."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_utc_text
from tillroll.operators import cleaning, resends
from tillroll.operators import staging as staging_ops
from tillroll.operators.ids import with_sequence_id
from tillroll.operators.schemas import RAW_COLUMNS, STAGING_COLUMNS
from tillroll.plans.quality import enforce_quality_gate
from tillroll.plans.warehouse import CUSTOMERS, PRODUCTS, Warehouse
from tillroll.session import batch_id_for, new_work_dir, read_table, utc_now
from tillroll.sources import exports
from tillroll.sources.tables import remove_own_folder

MANIFEST_SCHEMA = ("source_file string, source_sha256 string, raw_path string, columns array<string>, "
                   "ingested_at_utc string, stage string, notes string")


def newest_batch(staged: DataFrame) -> str | None:
    """The batch loaded last; of several, the one with the greatest id."""
    row = staged.agg(F.max(F.struct("loaded_at_utc", "batch_id")).alias("last")).first()
    return row.last and row.last.batch_id


def open_warehouse(spark: SparkSession, staged: DataFrame, run_time: datetime, check: bool = True) -> Warehouse:
    """A new warehouse under the shared folder, filled from a staging table."""
    house = Warehouse(spark, new_work_dir(spark, "warehouse"))
    house.change(run_time, add=staged, check=check)
    return house


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_lines").select(*STAGING_COLUMNS)


# ---- new exports ----

def load_new_exports(house: Warehouse, files: DataFrame, manifests: DataFrame, run_time: datetime,
                     batch_id: str, stop_on_fail: bool = True) -> DataFrame:
    """Load the exports that neither ``manifests`` nor an earlier load knows as one new
    batch. Manifest entries, rejected records, staging, fact and summaries are
    published together, so a run that stops before that can simply be repeated, and one
    that stops after it has nothing left to do. The quality report of the changed
    tables is saved beside them; a FAIL raises an error then, unless ``stop_on_fail``
    is off. Returns per table the rows before, inserted, updated and after."""
    spark, before = house.spark, house.versions.tables()
    root = house.versions.root
    counts = house.row_counts(before)
    columns = [c.split()[0] for c in MANIFEST_SCHEMA.split(", ")]
    known = manifests.select(*columns).unionByName(house.versions.read(before.get("raw_manifests", {}), MANIFEST_SCHEMA))
    scratch = f"{root}/incoming/{batch_id_for(utc_now())}"
    new = exports.ingest_status(files, known).where("status = 'ingested'").select(
        "source_file", "source_sha256", F.lit(None).cast("string").alias("raw_path"), "columns",
        F.lit(iso_utc_text(run_time)).alias("ingested_at_utc"), F.lit("staging").alias("stage"), F.lit(batch_id).alias("notes"))
    entries = house.versions.write(new, "raw_manifests", batch_id)
    inserted = updated = dict.fromkeys(counts, 0)
    if entries[batch_id]["rows"]:
        if batch_id in before.get("staging", {}):
            raise ValueError(f"staging already holds a batch {batch_id}")
        # One small row per file; their content stays where it is if that row set is small enough to be sent along.
        chosen = files.join(house.versions.read(entries, MANIFEST_SCHEMA).select(F.col("source_file").alias("file_name")), "file_name", "left_semi")
        records = exports.parse_export_records(chosen, keep=("received_at",)).withColumnsRenamed({"file_name": "source_file", "record_no": "line_no"})
        order = ("received_at", "source_file", "line_no")
        cleaning.clean_invoice_lines(records.select(*order, *RAW_COLUMNS), keep=order).write.parquet(scratch)
        tagged = with_sequence_id(spark.read.parquet(scratch), list(order), "src_pos")
        valid, rejected = cleaning.split_valid_rejected(tagged)
        last = house.staging(before).agg(F.max("online_retail_stg_id")).first()[0] or 0
        batch = staging_ops.stage_batch(valid, batch_id, run_time, last)
        change = house.change(run_time, add=batch, others={
            "raw_manifests": entries, "rejected": house.versions.write(rejected, "rejected", batch_id)})
        remove_own_folder(spark, scratch)
        after = house.row_counts(change.tables)
        inserted = {t: n - counts[t] for t, n in after.items()}
        for summary in (PRODUCTS, CUSTOMERS):
            layer = next(iter(change.layers[summary.table].values()))
            updated = updated | {summary.table: layer["rows"] - layer["added"]}
        named = {"staging": house.staging(change.tables), "fact_sales": house.fact(change.tables),
                 **{s.table: house.summary(s, change.tables) for s in (PRODUCTS, CUSTOMERS)}}
        enforce_quality_gate(spark, named, run_time, f"{root}/quality/{batch_id}.json", stop_on_fail)
    return spark.createDataFrame(
        [(t, counts[t], inserted[t], updated[t], counts[t] + inserted[t]) for t in counts],
        "table_name string, rows_before bigint, rows_inserted bigint, rows_updated bigint, rows_after bigint")


def incremental_refresh(spark: SparkSession, tables_dir: str, run_time: datetime | None = None,
                        batch_id: str | None = None) -> DataFrame:
    """Load the exports received since the last ingest on top of the staging table."""
    run_time = run_time or utc_now()
    house = open_warehouse(spark, _staged(spark, tables_dir), run_time - timedelta(microseconds=1))
    return load_new_exports(house, read_table(spark, tables_dir, "export_files"), read_table(spark, tables_dir, "raw_manifests"),
                            run_time, batch_id or batch_id_for(run_time), stop_on_fail=False)


# ---- wrong loads ----

def roll_back_batch(house: Warehouse, batch_id: str, run_time: datetime) -> DataFrame:
    """Take a batch out of staging and fact and correct both summaries. Returns the
    summary rows that it touched: their new values, or that they are gone."""
    if batch_id not in house.versions.tables().get("staging", {}):
        raise ValueError(f"staging holds no batch {batch_id}")
    layers = house.change(run_time, drop=(batch_id,)).layers
    columns = {PRODUCTS: ("latest_description", "first_invoice_date", "last_invoice_date", "total_invoices"),
               CUSTOMERS: (None, "first_order_date", "last_order_date", "total_orders")}
    rows = []
    for (summary, (name, first, last, invoices)), entity in zip(columns.items(), ("product", "customer")):
        rows.append(house.layers(summary, layers[summary.table]).where("known").select(
            F.lit(entity).alias("entity"), F.col(summary.key).cast("string").alias("entity_key"),
            F.when(F.col("gone"), "deleted").otherwise("updated").alias("change"),
            (F.col(name) if name else F.lit(None).cast("string")).alias("latest_description"),
            F.col(first).alias("first_date"), F.col(last).alias("last_date"), F.col(invoices).alias("n_invoices"),
            F.col("total_order_lines").alias("n_lines"), "net_quantity", "net_revenue"))
    return rows[0].unionByName(rows[1])


def roll_back_staging_batch(spark: SparkSession, tables_dir: str, run_time: datetime | None = None,
                            batch_id: str | None = None) -> DataFrame:
    """Undo a load, by default the last one."""
    run_time, staged = run_time or utc_now(), _staged(spark, tables_dir)
    house = open_warehouse(spark, staged, run_time, check=False)
    return roll_back_batch(house, batch_id or newest_batch(staged), run_time)


def drop_resent_lines(house: Warehouse, run_time: datetime) -> DataFrame:
    """Take lines that were loaded again out of staging, and correct fact and summaries.
    The removed lines are kept as the table ``resent_lines``. Only batches that lose
    lines are written anew. Returns staging as it is then."""
    marked = resends.mark_resent_lines(house.staging())
    removed = house.versions.write(marked.where("resent").drop("resent"), "resent_lines", f"after version {house.versions.number()}")
    lines = house.versions.read(removed, house.staging().schema)
    batches = [r.batch_id for r in lines.select("batch_id").distinct().collect()]
    if batches:
        rest = house.staging().where(F.col("batch_id").isin(batches)).join(lines.select("online_retail_stg_id"), "online_retail_stg_id", "left_anti")
        house.change(run_time, add=rest, drop=tuple(batches), others={"resent_lines": removed})
    return house.staging()


def remove_resent_lines(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Staging without the lines that a full or partial resend loaded again."""
    run_time = run_time or utc_now()
    return drop_resent_lines(open_warehouse(spark, _staged(spark, tables_dir), run_time, check=False), run_time)


# ---- lookups and summaries ----

def find_sales_lines(spark: SparkSession, tables_dir: str, invoice_nos: list[str] | None = None,
                     stock_codes: list[str] | None = ("21984",), customer_ids: list[int] | None = (14001,),
                     countries: list[str] | None = None, date_from: date | None = None, date_to: date | None = None) -> DataFrame:
    """The fact lines of given invoices, products, customers, countries and days."""
    house = open_warehouse(spark, _staged(spark, tables_dir), utc_now())
    return house.find_lines(invoice_nos, stock_codes, customer_ids, countries, date_from, date_to)


def _merge_newest_batch(spark: SparkSession, tables_dir: str, run_time: datetime | None) -> Warehouse:
    """A warehouse of all other batches, as of the load before, and then the newest one."""
    run_time, staged = run_time or utc_now(), _staged(spark, tables_dir)
    newest = newest_batch(staged)
    earlier = staged.where(F.col("batch_id") != newest)
    micros = earlier.agg(F.unix_micros(F.max("loaded_at_utc"))).first()[0]
    before = run_time if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
    house = open_warehouse(spark, earlier, before, check=False)
    house.change(run_time, add=staged.where(F.col("batch_id") == newest), check=False)
    return house


def upsert_product_summary_by_batch(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The product summary after merging the newest batch into it."""
    return _merge_newest_batch(spark, tables_dir, run_time).summary(PRODUCTS)


def upsert_customer_summary_by_batch(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The customer summary after merging the newest batch into it."""
    return _merge_newest_batch(spark, tables_dir, run_time).summary(CUSTOMERS)
