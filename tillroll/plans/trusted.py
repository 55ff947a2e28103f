"""Raw landed records -> trusted table, quarantine and manifest."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, corrections
from tillroll.operators.schemas import RAW_COLUMNS, require_columns
from tillroll.session import new_work_dir, read_table, utc_now
from tillroll.sources.tables import path_exists, read_json_lines, remove_own_folder, write_json_lines

log = logging.getLogger(__name__)

RAW_TABLE = "invoice_lines_raw"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw records table."""
    return read_table(spark, tables_dir, RAW_TABLE)


def raw_for_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records spread over the cores when the scan is under-split."""
    return raw_lines(spark, tables_dir)


def tagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record cleaned and tagged with its invalid reasons."""
    return cleaning.clean_invoice_lines(raw_for_cleaning(spark, tables_dir))


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record typed into the ten trusted columns, with the
    reasons it is invalid ('' when valid). Drops nothing."""
    return tagged_lines(spark, tables_dir)


def trusted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid typed records (src_pos + ten trusted columns), not written."""
    return cleaning.split_valid_rejected(tagged_lines(spark, tables_dir))[0]


def build_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trusted build into a fresh folder (trusted and rejected
    tables, then the manifest) and return the written trusted table."""
    out = new_work_dir(spark, "trusted")
    run_trusted_build(spark, raw_for_cleaning(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/trusted")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined records with their converted values and reasons."""
    return cleaning.split_valid_rejected(tagged_lines(spark, tables_dir))[1]


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per rejection reason."""
    return cleaning.reject_reason_counts(tagged_lines(spark, tables_dir))


def trusted_manifest(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Run the trusted build into a fresh folder, which saves its manifest as
    JSON beside the outputs, and return that manifest as one row."""
    out = new_work_dir(spark, "trusted")
    m = run_trusted_build(spark, raw_for_cleaning(spark, tables_dir), out, run_time or utc_now())
    schema = ("row_count_read bigint, row_count_valid bigint, row_count_rejected bigint, "
              "invalid_reason_counts map<string,bigint>, valid_columns array<string>, generated_at_utc string")
    row = (m["row_count_read"], m["row_count_valid"], m["row_count_rejected"], m["invalid_reason_counts"],
           m["valid_columns"], m["generated_at_utc"])
    return spark.createDataFrame([row], schema)


def reject_reasons_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per source file and reason, with the file's total."""
    raw = raw_for_cleaning(spark, tables_dir)
    return cleaning.reject_reasons_by_file(cleaning.clean_invoice_lines(raw, keep=("source_file",)))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, NA-token, blank, padded and distinct values per raw column."""
    return cleaning.raw_column_profile(raw_lines(spark, tables_dir))


def first_n_trusted_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` valid rows first in file order, for a trial load."""
    return cleaning.first_n_rows(trusted_lines(spark, tables_dir), n)


def repeated_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records sent more than once, with their first position and spread."""
    return cleaning.repeated_raw_records(raw_lines(spark, tables_dir))


def infer_file_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each source file writes slash dates day-first or month-first."""
    return cleaning.infer_file_date_order(raw_lines(spark, tables_dir))


def stock_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stock code spellings that merge into one product once cleaned."""
    return cleaning.stock_code_variants(raw_lines(spark, tables_dir))


def correct_month_first_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trusted table with the dates of month-first files read as such, and
    list every record whose date that changed."""
    path = f"{new_work_dir(spark, 'trusted')}/trusted"
    corrections.correct_month_first_dates(raw_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path).where("day_first_date is not null").select(
        "src_pos", "source_file", "invoice_no", F.col("day_first_date").alias("trusted_date"),
        F.col("invoice_date").alias("corrected_date"))


def recover_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trusted table and the quarantine with rejected records moved back into
    the sales where other lines of their invoice tell the missing date or country, and
    list these records."""
    out = new_work_dir(spark, "trusted")
    # Cleaned once: what follows reads the written records several times.
    tagged_lines(spark, tables_dir).write.parquet(f"{out}/tagged")
    tagged = spark.read.parquet(f"{out}/tagged")
    corrections.recover_rejected(tagged).write.parquet(f"{out}/recovered")
    recovered = spark.read.parquet(f"{out}/recovered")
    valid, rejected = cleaning.split_valid_rejected(tagged)
    valid.unionByName(recovered.drop("filled_columns")).write.parquet(f"{out}/trusted")
    rejected.join(recovered.select("src_pos"), "src_pos", "left_anti").write.parquet(f"{out}/rejected")
    remove_own_folder(spark, f"{out}/tagged")
    return recovered


# ---- the publishing job ----

def raw_fingerprint(raw: DataFrame) -> str:
    """An order-independent fingerprint of a raw table: row count plus the sum
    of per-row 64-bit hashes over the position and the eight fields, computed
    in one distributed aggregate."""
    h = F.xxhash64(F.col("src_pos"), *[F.col(c) for c in RAW_COLUMNS])
    row = raw.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(h.cast("decimal(38,0)")).alias("s")).first()
    return f"{row['n']}:{row['s']}"


def run_trusted_build(spark: SparkSession, raw: DataFrame, out_dir: str, run_time: datetime | None = None,
                      force: bool = False, day_first: bool = True) -> dict:
    """Clean ``raw`` and publish ``out_dir/trusted`` (valid rows),
    ``out_dir/rejected`` (with reasons) and ``out_dir/manifest`` (written last).

    Skips the work and returns the stored manifest when the raw input's
    fingerprint equals the one recorded and both outputs exist, unless
    ``force``. Both outputs are written even when empty."""
    run_time = run_time or utc_now()
    require_columns(raw, RAW_COLUMNS)
    fingerprint = raw_fingerprint(raw)
    manifest_path = f"{out_dir}/manifest"
    if not force and path_exists(spark, manifest_path) and path_exists(spark, f"{out_dir}/trusted") \
            and path_exists(spark, f"{out_dir}/rejected"):
        previous = read_json_lines(spark, manifest_path)
        if previous and previous[0].get("raw_fingerprint") == fingerprint:
            log.info("trusted build skipped: raw input unchanged")
            return {**previous[0], "skipped": True}
    # Both outputs come from one cleaning pass, held only for the two writes.
    tagged = cleaning.clean_invoice_lines(raw, day_first=day_first).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = cleaning.split_valid_rejected(tagged)
        valid.write.mode("overwrite").parquet(f"{out_dir}/trusted", compression="snappy")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected", compression="snappy")
        stats = cleaning.trusted_manifest(tagged, run_time).first()
    finally:
        tagged.unpersist()
    manifest = {
        "dataset": "online_retail", "stage": "trusted",
        "generated_at_utc": stats["generated_at_utc"], "raw_fingerprint": fingerprint,
        "output_parquet": f"{out_dir}/trusted", "rejected_parquet": f"{out_dir}/rejected",
        "row_count_read": stats["row_count_read"], "row_count_valid": stats["row_count_valid"],
        "row_count_rejected": stats["row_count_rejected"],
        "invalid_reason_counts": dict(stats["invalid_reason_counts"]),
        "valid_columns": list(stats["valid_columns"]),
    }
    write_json_lines(spark, [manifest], manifest_path)
    return {**manifest, "skipped": False}
