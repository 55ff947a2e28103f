"""Mending cleaned records from what other records of their file or invoice say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import SLASH_DATE_PREFIX, build_timestamp
from tillroll.functions.text import strip_unicode
from tillroll.operators.cleaning import clean_invoice_lines, infer_file_date_order, split_valid_rejected
from tillroll.operators.schemas import TRUSTED_COLUMNS


def correct_month_first_dates(raw: DataFrame) -> DataFrame:
    """The valid records of ``raw`` with source_file and ``day_first_date``. Files in which
    more dates can only be month-first than only day-first are read month-first. Where
    that changes a date, ``day_first_date`` is what it was before, else NULL."""
    files = infer_file_date_order(raw).where("month_first_only > day_first_only").select(
        "source_file", F.lit(True).alias("month_first"))
    slashed = raw.withColumn("slashed", strip_unicode(F.col("InvoiceDate")).rlike(SLASH_DATE_PREFIX))
    valid = split_valid_rejected(clean_invoice_lines(slashed, keep=("src_pos", "source_file", "slashed")))[0]
    at = F.col("invoice_date")
    swapped = F.when(F.col("month_first") & F.col("slashed") & (F.dayofmonth(at) <= 12) & (F.dayofmonth(at) != F.month(at)),
                     build_timestamp(F.year(at), F.dayofmonth(at), F.month(at), F.hour(at), F.minute(at), F.second(at)))
    return valid.join(files, "source_file", "left").withColumn("swapped", swapped).select(
        "src_pos", "source_file", *[F.coalesce("swapped", at).alias(c) if c == "invoice_date" else F.col(c) for c in TRUSTED_COLUMNS],
        F.when(F.col("swapped").isNotNull(), at).alias("day_first_date"))


FILLED = ("invoice_date", "country")


def recover_rejected(tagged: DataFrame) -> DataFrame:
    """The rejected records that lack only an invoice date or country which more than half
    of the valid records of their invoice agree on: with these values, and the names of
    the ``filled_columns``. ``tagged`` (cleaned records with their reasons) is read several
    times."""
    present = [F.col(c).isNotNull() for c in ("invoice_no", "stock_code", "quantity", "unit_price")]
    lacking = tagged.where(F.col("invalid_reasons") != "")
    for condition in present:
        lacking = lacking.where(condition)
    valid = tagged.where(F.col("invalid_reasons") == "").join(lacking.select("invoice_no").distinct(), "invoice_no", "left_semi")
    for column in FILLED:
        # Counted by value first, so an invoice with very many lines is a few rows.
        agreed = valid.groupBy("invoice_no", column).agg(F.count("*").alias("n")).groupBy("invoice_no").agg(
            F.max(F.struct("n", column)).alias("most"), F.sum("n").alias("all")).where("2 * most.n > all").select(
            "invoice_no", F.col(f"most.{column}").alias(f"agreed_{column}"))
        lacking = lacking.join(agreed, "invoice_no", "left")
    whole = {c: F.coalesce(c, f"agreed_{c}") for c in FILLED}
    return lacking.where(whole["invoice_date"].isNotNull() & whole["country"].isNotNull()).select(
        "src_pos", *[whole[c].alias(c) if c in whole else F.col(c) for c in TRUSTED_COLUMNS],
        F.filter(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in FILLED)), lambda x: x.isNotNull()).alias("filled_columns"))
