"""A sales warehouse that follows its loads: staging, fact and summaries that change
together, batch by batch, instead of being rebuilt.

Staging and fact have a part per batch, so batches come and go without a rewrite of
others. Summaries are kept in layers: a change writes the rows of the products and
customers that it touches, and readers take the newest row of each. Distinct invoices,
first and last dates and latest names can't be added up or subtracted, so touched rows
are computed again from all their lines; the other lines are read but not shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analytics
from tillroll.operators.ids import range_partition, with_sequence_id
from tillroll.operators.schemas import FACT_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from tillroll.sources.tables import remove_own_folder
from tillroll.sources.versions import Tables, Versions, rows_of

FACT_SCHEMA = ("fact_sales_id bigint, invoice_no string, stock_code string, customer_id bigint, country string, "
               "invoice_date timestamp_ntz, invoice_date_date date, invoice_year int, invoice_month int, invoice_day int, "
               "quantity bigint, unit_price decimal(18,2), line_total decimal(18,2), is_cancellation boolean, "
               "batch_id string, loaded_at_utc timestamp")
INDEX_SCHEMA = "column_name string, value string, batch_id string, file_name string"
INDEXED = ("invoice_no", "stock_code", "customer_id", "country", "invoice_date_date")


class Summary(NamedTuple):
    table: str
    key: str
    id_column: str
    schema: str
    build: Callable[[DataFrame, DataFrame, datetime], DataFrame]
    """Its rows without ids, from fact and staging rows."""


PRODUCTS = Summary(
    "product_sales_summary", "stock_code", "product_summary_id",
    "product_summary_id bigint, stock_code string, latest_description string, first_invoice_date timestamp_ntz, "
    "last_invoice_date timestamp_ntz, total_invoices bigint, total_order_lines bigint, gross_quantity bigint, "
    "net_quantity bigint, gross_revenue decimal(18,2), net_revenue decimal(18,2), updated_at_utc timestamp",
    lambda fact, staged, run_time: analytics.product_sales_summary(fact, staged, run_time, with_ids=False))
CUSTOMERS = Summary(
    "customer_sales_summary", "customer_id", "customer_summary_id",
    "customer_summary_id bigint, customer_id bigint, first_order_date timestamp_ntz, last_order_date timestamp_ntz, "
    "total_orders bigint, total_order_lines bigint, net_quantity bigint, net_revenue decimal(18,2), updated_at_utc timestamp",
    lambda fact, staged, run_time: analytics.customer_sales_summary(fact, run_time, with_ids=False))


class Change(NamedTuple):
    tables: Tables
    """All parts after the change."""
    layers: dict[str, dict[str, dict]]
    """By summary, the layer with the touched rows; ``known`` tells those that existed
    before, ``gone`` those that have no fact row any more."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.versions = spark, Versions(spark, root)

    def staging(self, tables: Tables | None = None) -> DataFrame:
        tables = self.versions.tables() if tables is None else tables
        return self.versions.read(tables.get("staging", {}), STAGING_SCHEMA)

    def fact(self, tables: Tables | None = None) -> DataFrame:
        tables = self.versions.tables() if tables is None else tables
        return self.versions.read(tables.get("fact_sales", {}), FACT_SCHEMA)

    def layers(self, summary: Summary, parts: dict[str, dict]) -> DataFrame:
        return self.versions.read(parts, f"{summary.schema}, known boolean, gone boolean, layer bigint")

    def summary(self, summary: Summary, tables: Tables | None = None) -> DataFrame:
        """The newest row of each product or customer that still has one."""
        tables = self.versions.tables() if tables is None else tables
        parts = tables.get(summary.table, {})
        rows = self.layers(summary, parts)
        if len(parts) > 1:
            newest = F.max_by(F.struct(*[c for c in rows.columns if c != summary.key]), "layer")
            rows = rows.groupBy(summary.key).agg(newest.alias("row")).select(summary.key, "row.*")
        return rows.where("not gone").drop("known", "gone", "layer").select(*self.spark.createDataFrame([], summary.schema).columns)

    def row_counts(self, tables: Tables) -> dict[str, int]:
        """Rows of staging, fact and summaries. Layers count the keys that they add and lose."""
        counts = {t: rows_of(tables.get(t, {})) for t in ("staging", "fact_sales")}
        return counts | {s.table: sum(p["added"] - p["lost"] for p in tables.get(s.table, {}).values()) for s in (PRODUCTS, CUSTOMERS)}

    def _add(self, rows: DataFrame, tables: Tables) -> dict[str, dict[str, dict]]:
        """Write staging rows with their fact rows and index, a part per batch. The
        fact's files each hold a range of time, and the index names the files in which an
        invoice, product, customer, country or day occurs. Within a file, lines of one
        product stand together, so readers of a product skip most of its pages."""
        staged = self.versions.write_parts(range_partition(rows.select(*STAGING_COLUMNS), ["batch_id", "online_retail_stg_id"]), "staging", "batch_id")
        last = self.fact(tables).agg(F.max("fact_sales_id")).first()[0] or 0
        facts = analytics.with_date_parts(analytics.fact_rows(self.versions.read(staged, STAGING_SCHEMA)))
        numbered = with_sequence_id(facts, ["online_retail_stg_id"], "fact_sales_id", offset=last).select(*FACT_COLUMNS)
        fact = self.versions.write_parts(range_partition(numbered, ["batch_id", "invoice_date"]).sortWithinPartitions(
            "stock_code", "invoice_date"), "fact_sales", "batch_id")
        entries = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in INDEXED)))
        if not fact:
            return {"staging": staged}
        places = self.versions.read(fact, FACT_SCHEMA).select("batch_id", F.col("_metadata.file_name").alias("file_name"), entries.alias("e"))
        entries = range_partition(places.select("e.*", "batch_id", "file_name").where("value is not null").distinct(), ["column_name", "value", "batch_id"])
        index = self.versions.write_parts(entries.sortWithinPartitions("column_name", "value"), "fact_index", "batch_id")
        return {"staging": staged, "fact_sales": fact, "fact_index": index}

    def _touch(self, summary: Summary, keys: DataFrame, before: Tables, after: Tables, run_time: datetime) -> dict[str, dict]:
        """Write a layer with the rows of ``keys`` as they are after a change."""
        stored = self.summary(summary, before).select(F.col(summary.key).alias("key"), F.col(summary.id_column).alias("old_id"))
        known = bool(before.get(summary.table))
        scope = lambda rows: rows.join(keys, summary.key, "left_semi") if known else rows
        rows = summary.build(scope(self.fact(after)), scope(self.staging(after)), run_time)
        touched = keys.withColumnRenamed(summary.key, "asked").join(rows, F.col("asked") == F.col(summary.key), "left").join(
            stored, F.col("asked") == F.col("key"), "left").where(f"{summary.key} is not null or key is not null")
        layer = max(map(int, before.get(summary.table, {})), default=0) + 1
        marked = touched.withColumn("gone", F.col(summary.key).isNull()).withColumn(summary.key, F.col("asked")).withColumn(
            "known", F.col("key").isNotNull()).withColumn("layer", F.lit(layer).cast("bigint"))
        # Written before new rows are numbered, so that the summary is computed once.
        scratch = f"{self.versions.root}/{summary.table}/unnumbered-{uuid.uuid4().hex}"
        marked.drop("asked", "key").write.parquet(scratch)
        marked = self.spark.read.parquet(scratch)
        top = stored.agg(F.max("old_id")).first()[0] or 0
        new = with_sequence_id(marked.where("not known"), [summary.key], summary.id_column, offset=top)
        columns = [*self.spark.createDataFrame([], summary.schema).columns, "known", "gone", "layer"]
        whole = marked.where("known").withColumn(summary.id_column, F.col("old_id")).select(*columns).unionByName(new.select(*columns))
        parts = self.versions.write(whole, summary.table, f"{layer:06d}")
        tally = marked.agg(F.count_if(~F.col("known")), F.count_if(F.col("gone"))).first()
        parts[f"{layer:06d}"] |= {"added": tally[0], "lost": tally[1]}
        remove_own_folder(self.spark, scratch)
        return parts

    def change(self, run_time: datetime, add: DataFrame | None = None, drop: tuple[str, ...] = (),
               others: Tables | None = None, check: bool = True) -> Change:
        """Take the batches ``drop`` out, put the staging rows ``add`` in, bring fact and
        summaries up to date and publish all of it, with new parts of ``others``, as one
        version. A fact row that breaks the NOT NULL rules stops it, unless ``check`` is off."""
        number = self.versions.number()
        before = self.versions.tables(number)
        after = {table: {k: v for k, v in parts.items() if table not in ("staging", "fact_sales", "fact_index") or k not in drop}
                 for table, parts in before.items()}
        gone = {k: v for k, v in before.get("staging", {}).items() if k in drop}
        added = self._add(add, before) if add is not None else {}
        for table, parts in (*added.items(), *(others or {}).items()):
            after[table] = after.get(table, {}) | parts
        if check:
            analytics.assert_fact_constraints(self.fact(after))
        moved = self.versions.read({**{f"- {k}": v for k, v in gone.items()}, **added.get("staging", {})}, STAGING_SCHEMA)
        layers = {}
        for summary in (PRODUCTS, CUSTOMERS):
            keys = moved.select(summary.key).where(F.col(summary.key).isNotNull()).distinct()
            layers[summary.table] = self._touch(summary, keys, before, after, run_time)
            after[summary.table] = after.get(summary.table, {}) | layers[summary.table]
        self.versions.publish(number, after)
        return Change(after, layers)

    def merge_layers(self) -> None:
        """Rewrite each summary as one layer, so that reading it needs no merge. Worth
        doing from time to time; nothing else changes."""
        number = self.versions.number()
        tables = self.versions.tables(number)
        for summary in (PRODUCTS, CUSTOMERS):
            layer = max(map(int, tables[summary.table]))
            rows = self.summary(summary, tables).withColumns({"known": F.lit(False), "gone": F.lit(False), "layer": F.lit(layer).cast("bigint")})
            part = self.versions.write(rows, summary.table, f"{layer:06d}")
            part[f"{layer:06d}"] |= {"added": part[f"{layer:06d}"]["rows"], "lost": 0}
            tables[summary.table] = part
        self.versions.publish(number, tables)

    def find_lines(self, invoice_nos: list[str] | None = None, stock_codes: list[str] | None = None,
                   customer_ids: list[int] | None = None, countries: list[str] | None = None,
                   date_from: date | None = None, date_to: date | None = None) -> DataFrame:
        """The fact rows that meet all conditions given. Only the files that hold a value
        of every condition are read."""
        asked = [(c, v) for c, v in zip(INDEXED, (invoice_nos, stock_codes, customer_ids, countries)) if v is not None]
        rows, places = F.lit(True), F.lit(False)
        for column, values in asked:
            rows &= F.col(column).isin(list(values))
            places |= (F.col("column_name") == column) & F.col("value").isin([str(v) for v in values])
        if date_from or date_to:
            within = lambda day: reduce(Column.__and__, [c for c in (date_from and day >= F.lit(date_from), date_to and day <= F.lit(date_to)) if c is not None])
            rows &= within(F.col("invoice_date_date"))
            places |= (F.col("column_name") == "invoice_date_date") & within(F.col("value").try_cast("date"))
            asked.append(("invoice_date_date", None))
        tables = self.versions.tables()
        if not asked:
            return self.fact(tables)
        # Files, not rows, reach the driver, which lists them for any read anyway.
        files = self.versions.read(tables.get("fact_index", {}), INDEX_SCHEMA).where(places).groupBy("batch_id", "file_name").agg(
            F.count_distinct("column_name").alias("n")).where(F.col("n") == len(asked)).collect()
        return self.versions.read(tables.get("fact_sales", {}), FACT_SCHEMA, sorted(
            {f"{tables['fact_sales'][f.batch_id]['folder']}/{f.file_name}" for f in files})).where(rows)
