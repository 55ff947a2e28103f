"""The daily refresh: ingest -> trusted -> staging -> analytics -> quality gate.

Each stage reads only what the previous stage wrote under the run's root
folder, so a stopped run can restart at a named stage. Stage durations are
logged; the first failing stage stops the chain and later stages are reported
as not run.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.schemas import RAW_COLUMNS
from tillroll.plans import quality as quality_plan
from tillroll.plans.analytics import rebuild_analytics
from tillroll.plans.exports import read_landed, run_ingest
from tillroll.plans.staging import overwrite_staging, read_staging
from tillroll.plans.trusted import run_trusted_build
from tillroll.session import batch_id_for, new_work_dir, read_table, utc_now
from tillroll.sources.tables import TableSet, read_json_lines

log = logging.getLogger(__name__)

STAGES = ("ingest", "trusted", "rejected", "staging", "fact_sales", "product_sales_summary",
          "customer_sales_summary", "quality")
# Named restart points and the first result row each one produces.
RESTART_POINTS = ("ingest", "trusted", "staging", "analytics", "quality")


def run_daily_refresh(spark: SparkSession, files: DataFrame, manifests: DataFrame, root: str,
                      force: bool = False, run_time: datetime | None = None, batch_id: str | None = None,
                      start_at: str = "ingest") -> DataFrame:
    """Run the chain under ``root``; returns (stage, status, rows_out)."""
    if start_at not in RESTART_POINTS:
        raise ValueError(f"start_at must be one of {RESTART_POINTS}")
    run_time = run_time or utc_now()
    batch_id = batch_id or batch_id_for(run_time)
    results: dict[str, tuple[str, int | None]] = {}
    skip = RESTART_POINTS[:RESTART_POINTS.index(start_at)]

    def timed(name: str, fn):
        started = time.monotonic()
        out = fn()
        log.info("stage %s done in %.1fs", name, time.monotonic() - started)
        return out

    def ingest():
        status, landed = run_ingest(spark, files, manifests, f"{root}/raw", force, run_time)
        results["ingest"] = ("done", landed.count())

    def trusted():
        landed = read_landed(spark, f"{root}/raw")
        held = landed.where("over_long").select("source_file").distinct().count()
        if held:
            log.warning("%d landed files have records longer than their header and are left out", held)
        raw = landed.where("not coalesce(over_long, false)").select("src_pos", "source_file", "line_no", *RAW_COLUMNS)
        manifest = run_trusted_build(spark, raw, f"{root}/trusted", run_time, force)
        results["trusted"] = ("done", manifest["row_count_valid"])
        results["rejected"] = ("done", manifest["row_count_rejected"])

    def staging():
        # Skipped when the published staging was loaded from this same trusted build.
        built_from = read_json_lines(spark, f"{root}/trusted/manifest")[0]["raw_fingerprint"]
        previous = _published(spark, f"{root}/staging")
        if not force and previous and previous.get("trusted_fingerprint") == built_from:
            log.info("stage staging skipped: trusted input unchanged")
            results["staging"] = ("done", previous["rows"])
            return
        trusted_rows = spark.read.parquet(f"{root}/trusted/trusted")
        counts = overwrite_staging(spark, trusted_rows, f"{root}/staging", batch_id, run_time,
                                   {"trusted_fingerprint": built_from})
        results["staging"] = ("done", counts["total_rows"])

    def analytics():
        # Skipped when the published tables were built from the current staging run.
        staging_run = TableSet(spark, f"{root}/staging").current_run()
        previous = _published(spark, f"{root}/analytics")
        if not force and previous and previous.get("staging_run") == staging_run:
            log.info("stage analytics skipped: staging unchanged")
            for name, n in previous["row_counts"].items():
                results[name] = ("done", n)
            return
        rebuild_analytics(spark, read_staging(spark, f"{root}/staging"), f"{root}/analytics", run_time,
                          lineage={"staging_run": staging_run},
                          written=lambda table, rows: results.update({table: ("done", rows)}))

    def quality():
        tables = TableSet(spark, f"{root}/analytics")
        named = {"staging": read_staging(spark, f"{root}/staging"),
                 **{t: tables.read(t) for t in ("fact_sales", "product_sales_summary", "customer_sales_summary")}}
        summary = quality_plan.enforce_quality_gate(spark, named, run_time, f"{root}/quality/report")
        results["quality"] = ("done", summary.first()["passed_checks"])

    steps = [("ingest", ingest, ("ingest",)), ("trusted", trusted, ("trusted", "rejected")),
             ("staging", staging, ("staging",)),
             ("analytics", analytics, ("fact_sales", "product_sales_summary", "customer_sales_summary")),
             ("quality", quality, ("quality",))]
    failed = False
    for name, fn, produces in steps:
        if name in skip:
            for p in produces:
                results.setdefault(p, ("skipped", None))
            continue
        if failed:
            for p in produces:
                results[p] = ("not_run", None)
            continue
        try:
            timed(name, fn)
        except Exception:
            log.exception("stage %s failed", name)
            failed = True
            # Of a stage that writes several tables, the first one that isn't done has failed.
            results[next((p for p in produces if p not in results), produces[-1])] = ("failed", None)
    rows = [(s, *results.get(s, ("not_run", None))) for s in STAGES]
    return spark.createDataFrame(rows, "stage string, status string, rows_out bigint")


def _published(spark: SparkSession, root: str) -> dict | None:
    """The marker record of the newest published run under ``root``."""
    tables = TableSet(spark, root)
    run = tables.current_run()
    if run is None:
        return None
    records = read_json_lines(spark, f"{tables.run_path(run)}/{tables.MARKER}")
    return records[0] if records else None


def daily_refresh(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Run the whole chain once into a fresh folder; one row per stage."""
    root = new_work_dir(spark, "daily_refresh")
    return run_daily_refresh(spark, read_table(spark, tables_dir, "export_files"),
                             read_table(spark, tables_dir, "raw_manifests"), root, force)


MANIFEST_SCHEMA = ("source_file string, source_sha256 string, raw_path string, row_count bigint, "
                   "columns array<string>, ingested_at_utc string, stage string, notes string")


def earlier_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries written by earlier runs under ``root`` (none on a
    first run). Corrupt lines are dropped."""
    from tillroll.sources.tables import path_exists
    path = f"{root}/raw/manifests"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).option("mode", "DROPMALFORMED").json(path)


def main(argv: list[str] | None = None) -> int:
    """Run the daily refresh once; exit status 1 when a stage failed."""
    import argparse

    parser = argparse.ArgumentParser(prog="python -m tillroll.plans.refresh", description=__doc__)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--inbox", help="folder of received CSV exports")
    source.add_argument("--tables", help="folder holding export_files.parquet and raw_manifests.parquet")
    parser.add_argument("--root", required=True, help="shared folder for every stage's output")
    parser.add_argument("--force", action="store_true", help="ingest and rebuild even when inputs are unchanged")
    parser.add_argument("--start-at", default="ingest", choices=RESTART_POINTS)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("tillroll-daily-refresh").getOrCreate()
    if args.inbox:
        from tillroll.sources.exports import read_export_files
        files, manifests = read_export_files(spark, args.inbox), earlier_manifests(spark, args.root)
    else:
        files = read_table(spark, args.tables, "export_files")
        manifests = read_table(spark, args.tables, "raw_manifests")
    rows = run_daily_refresh(spark, files, manifests, args.root, args.force, start_at=args.start_at).collect()
    for r in rows:
        print(f"{r['stage']:24s} {r['status']:8s} {'' if r['rows_out'] is None else r['rows_out']}")
    return 1 if any(r["status"] == "failed" for r in rows) else 0


if __name__ == "__main__":
    raise SystemExit(main())
