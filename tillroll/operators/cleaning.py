"""Raw landed records -> typed trusted rows, with reasons for every rejection.

All cleaning is column expressions in one projection: no shuffle, no UDF.
Nothing is dropped here; ``split_valid_rejected`` routes each record to exactly
one of the two outputs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import (ISO_DATE_PREFIX, ISO_TIME, SLASH_DATE_PREFIX, SLASH_TIME, build_timestamp,
                                     iso_utc_text)
from tillroll.functions.numbers import EXACT_NUMBER, PLAIN_NUMBER, finite, integral, line_total
from tillroll.functions.text import NA_TOKENS, na_to_null, strip_unicode
from tillroll.operators.schemas import RAW_COLUMNS, TRUSTED_COLUMNS, VALIDITY_COLUMNS, require_columns

REASON_PREFIX = "missing_or_invalid_"
REASONS: tuple[str, ...] = tuple(REASON_PREFIX + c for c in VALIDITY_COLUMNS)


def _stack(df: DataFrame, keep: list[str], cols: dict[str, Column]) -> DataFrame:
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()])


def clean_invoice_lines(raw: DataFrame, keep: tuple[str, ...] = ("src_pos",),
                        na_tokens: tuple[str, ...] = NA_TOKENS, day_first: bool = True) -> DataFrame:
    """Type and clean every raw record and tag it with ``invalid_reasons``.

    Output: ``keep`` columns, the ten trusted columns, ``invalid_reasons``
    (';'-joined ``missing_or_invalid_<col>`` for each NULL among the validity
    columns; '' for a valid record).

    The work is written as stacked projections, each binding intermediate
    values once (cleaned text, then number and date pieces, then typed
    values). Catalyst does not collapse a projection into the next when that
    would duplicate a non-trivial expression, and code generation does not
    share subexpressions across CASE branches, so this layout keeps every
    parse to one evaluation per row.
    """
    require_columns(raw, RAW_COLUMNS)
    k = list(keep)
    # 1. NA tokens out, Unicode trim; 2. blanks to NULL.
    trimmed = _stack(raw, k, {f"t_{c}": strip_unicode(na_to_null(F.col(c), na_tokens)) for c in RAW_COLUMNS})
    text = _stack(trimmed, k, {f"t_{c}": F.when(F.col(f"t_{c}") != "", F.col(f"t_{c}")) for c in RAW_COLUMNS})
    # 3. Pieces: upper-cased codes, number guards and casts, date shape and digit groups.
    pieces = _stack(text, k, {
        "invoice_no": F.upper("t_InvoiceNo"),
        "stock_code": F.upper("t_StockCode"),
        "description": F.col("t_Description"),
        "country": F.col("t_Country"),
        "q_ok": F.col("t_Quantity").rlike(EXACT_NUMBER),
        "q_dec": F.col("t_Quantity").try_cast("decimal(38,18)"),
        "c_ok": F.col("t_CustomerID").rlike(EXACT_NUMBER),
        "c_dec": F.col("t_CustomerID").try_cast("decimal(38,18)"),
        "p_ok": F.col("t_UnitPrice").rlike(PLAIN_NUMBER),
        "p_dbl": F.col("t_UnitPrice").try_cast("double"),
        "d_slash": F.col("t_InvoiceDate").rlike(SLASH_TIME),
        "d_iso": F.col("t_InvoiceDate").rlike(ISO_TIME),
        "d_parts": F.regexp_extract_all("t_InvoiceDate", F.lit(r"\d+"), 0),
    })
    # 4. Typed numbers and date fields.
    plain = ["invoice_no", "stock_code", "description", "country", "d_slash", "d_iso"]
    typed = _stack(pieces, k + plain, {
        "quantity": integral(F.col("q_ok"), F.col("q_dec")),
        "customer_id": integral(F.col("c_ok"), F.col("c_dec")),
        "unit_price": finite(F.col("p_ok"), F.col("p_dbl")),
        **{f"x{i}": F.try_element_at("d_parts", F.lit(i)).try_cast("int") for i in range(1, 7)},
    })
    # 5. Invoice time, line total, cancellation flag.
    x = [F.col(f"x{i}") for i in range(1, 7)]
    sec = F.coalesce(x[5], F.lit(0))
    dmy = F.when(F.col("d_slash"), build_timestamp(x[2], x[1], x[0], x[3], x[4], sec))
    mdy = F.when(F.col("d_slash"), build_timestamp(x[2], x[0], x[1], x[3], x[4], sec))
    iso = F.when(F.col("d_iso"), build_timestamp(x[0], x[1], x[2], x[3], x[4], sec))
    first, second = (dmy, mdy) if day_first else (mdy, dmy)
    final = _stack(typed, k, {
        "invoice_no": F.col("invoice_no"),
        "stock_code": F.col("stock_code"),
        "description": F.col("description"),
        "quantity": F.col("quantity"),
        "invoice_date": F.coalesce(first, second, iso),
        "unit_price": F.col("unit_price"),
        "customer_id": F.col("customer_id"),
        "country": F.col("country"),
        "line_total": line_total(F.col("quantity"), F.col("unit_price")),
        "is_cancellation": F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False)),
    })
    return add_invalid_reasons(final)


def add_invalid_reasons(df: DataFrame) -> DataFrame:
    reasons = F.concat_ws(";", *[F.when(F.col(c).isNull(), F.lit(REASON_PREFIX + c)) for c in VALIDITY_COLUMNS])
    return df.withColumn("invalid_reasons", reasons)


def _route(tagged: DataFrame, keep_row: Column, cols: list[str]) -> DataFrame:
    # A generator over a zero- or one-element array selects the rows. Unlike a
    # Filter, it is not pushed below the cleaning projections, which would
    # re-inline (and re-run) every parse inside the predicate.
    picked = F.explode(F.when(keep_row, F.array(F.struct(*cols))).otherwise(F.array()))
    return tagged.select(picked.alias("r")).select("r.*")


def split_valid_rejected(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reasons column, rejected rows with it)."""
    cols = [c for c in tagged.columns if c != "invalid_reasons"]
    valid = _route(tagged, F.col("invalid_reasons") == "", cols)
    rejected = _route(tagged, F.col("invalid_reasons") != "", tagged.columns)
    return valid, rejected


def _reason_flags(reasons: Column) -> list[Column]:
    # A reason appears at most once per record; test membership per reason.
    return [F.array_contains(F.split(reasons, ";"), r) for r in REASONS]


def reject_reason_counts(tagged: DataFrame) -> DataFrame:
    """One row per occurring reason with the number of rejected records carrying
    it. A single pass: one count per reason in the same aggregate, then unpivot."""
    flags = _reason_flags(F.col("invalid_reasons"))
    counts = tagged.agg(*[F.count_if(f).alias(r) for f, r in zip(flags, REASONS)])
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(f"`{r}`").alias("n_rows")) for r in REASONS
    ])).alias("e")).select("e.*")
    return long.filter(F.col("n_rows") > 0)


def trusted_manifest(tagged: DataFrame, run_time: datetime) -> DataFrame:
    """One-row record of a trusted build: counts read / valid / rejected, the
    reason map (occurring reasons only) and the trusted column list."""
    flags = _reason_flags(F.col("invalid_reasons"))
    valid = F.col("invalid_reasons") == ""
    agg = tagged.agg(
        F.count(F.lit(1)).alias("row_count_read"),
        F.count_if(valid).alias("row_count_valid"),
        F.count_if(~valid).alias("row_count_rejected"),
        *[F.count_if(f).alias(f"n{i}") for i, f in enumerate(flags)],
    )
    entries = F.array(*[F.struct(F.lit(r).alias("key"), F.col(f"n{i}").alias("value")) for i, r in enumerate(REASONS)])
    return agg.select(
        "row_count_read", "row_count_valid", "row_count_rejected",
        F.map_from_entries(F.filter(entries, lambda e: e["value"] > 0)).alias("invalid_reason_counts"),
        F.array(*[F.lit(c) for c in TRUSTED_COLUMNS]).alias("valid_columns"),
        F.lit(iso_utc_text(run_time)).alias("generated_at_utc"),
    )


def reject_reasons_by_file(tagged: DataFrame) -> DataFrame:
    """Per source file and reason: rejected records carrying it, and the file's
    total records. One aggregate per file, then unpivot; no join back."""
    flags = _reason_flags(F.col("invalid_reasons"))
    per_file = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_read"),
        *[F.count_if(f).alias(f"n{i}") for i, f in enumerate(flags)],
    )
    long = per_file.select(
        "source_file", "n_read",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"n{i}").alias("n_rows"))
                            for i, r in enumerate(REASONS)])).alias("e"),
    )
    return long.select("source_file", "e.reason", "e.n_rows", "n_read").filter(F.col("n_rows") > 0)


def raw_column_profile(raw: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Per raw column: rows, NULLs, exact NA tokens, blanks, padded values and
    exact distinct values. Values are unpivoted and pre-aggregated per
    (column, value) so repeated values collapse before the final per-column
    aggregate."""
    require_columns(raw, RAW_COLUMNS)
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS
    ])).alias("e")).select("e.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    is_token = v.isin(list(na_tokens))
    trimmed = strip_unicode(v)
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(is_token, F.col("n"))), F.lit(0)).alias("n_na_token"),
        F.coalesce(F.sum(F.when(~is_token & (trimmed == ""), F.col("n"))), F.lit(0)).alias("n_blank"),
        F.coalesce(F.sum(F.when(trimmed != v, F.col("n"))), F.lit(0)).alias("n_padded"),
        F.count(v).alias("n_distinct"),
    ).select("column_name", *[F.col(c).cast("bigint") for c in
                              ("n_rows", "n_null", "n_na_token", "n_blank", "n_padded", "n_distinct")])


def first_n_rows(valid: DataFrame, n: int, order_col: str = "src_pos") -> DataFrame:
    """The n rows with the smallest ``order_col`` (a deterministic trial load)."""
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    return valid.orderBy(order_col).limit(n)


def repeated_raw_records(raw: DataFrame) -> DataFrame:
    """Groups of records whose eight CSV fields are equal (NULL equals NULL),
    with the smallest position, the number of copies and of distinct files."""
    require_columns(raw, RAW_COLUMNS)
    groups = raw.groupBy(*RAW_COLUMNS).agg(
        F.min("src_pos").alias("first_src_pos"),
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("source_file").alias("n_files"),
    )
    return groups.filter(F.col("n_copies") > 1).select("first_src_pos", *RAW_COLUMNS, "n_copies", "n_files")


def infer_file_date_order(raw: DataFrame) -> DataFrame:
    """Per source file, whether slash dates read day-first or month-first,
    judged from the values that only one reading allows."""
    v = raw.select("source_file", strip_unicode(F.col("InvoiceDate")).alias("v"))
    parts = v.select("source_file", F.col("v").rlike(ISO_DATE_PREFIX).alias("is_iso"),
                     F.regexp_extract_all("v", F.lit(SLASH_DATE_PREFIX), 0).alias("m"))
    fields = parts.select("source_file", "is_iso", (F.size("m") > 0).alias("is_slash"),
                          F.split(F.try_element_at("m", F.lit(1)), "/").alias("ab"))
    is_slash = F.col("is_slash")
    a = F.try_element_at("ab", F.lit(1)).try_cast("int")
    b = F.try_element_at("ab", F.lit(2)).try_cast("int")
    agg = fields.groupBy("source_file").agg(
        F.count_if(is_slash).alias("n_slash"),
        F.count_if(is_slash & a.between(13, 31) & (b <= 12)).alias("day_first_only"),
        F.count_if(is_slash & (b > 12) & (a <= 12)).alias("month_first_only"),
        F.count_if("is_iso").alias("n_iso"),
    )
    order = (
        F.when((F.col("day_first_only") > 0) & (F.col("month_first_only") > 0), "mixed")
        .when(F.col("day_first_only") > 0, "day_first")
        .when(F.col("month_first_only") > 0, "month_first")
        .when((F.col("n_slash") == 0) & (F.col("n_iso") > 0), "iso")
        .otherwise("unknown")
    )
    return agg.withColumn("date_order", order)


def stock_code_variants(raw: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Raw stock codes that differ only by case or surrounding white space and
    so become one product once cleaned: per cleaned code, the distinct raw
    spellings (sorted), how many there are, and the lines carrying them.
    Spellings are counted first, so a hot code shrinks before its list is
    built."""
    cleaned = F.upper(strip_unicode(na_to_null(F.col("StockCode"), na_tokens)))
    spellings = raw.select(cleaned.alias("stock_code"), F.col("StockCode").alias("spelling")).filter(
        F.col("stock_code").isNotNull() & (F.col("stock_code") != "")
    ).groupBy("stock_code", "spelling").agg(F.count(F.lit(1)).alias("n"))
    per_code = spellings.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("n").alias("n_lines"),
    )
    return per_code.filter(F.col("n_spellings") >= 2)
