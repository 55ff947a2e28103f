"""Column contracts of the retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The eight CSV fields every export must carry, by header name.
RAW_COLUMNS: tuple[str, ...] = (
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
)

# Trusted columns, in order (each raw field maps to its snake_case name).
TRUSTED_COLUMNS: tuple[str, ...] = (
    "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
    "customer_id", "country", "line_total", "is_cancellation",
)

# A NULL in any of these, in this order, rejects a record.
VALIDITY_COLUMNS: tuple[str, ...] = (
    "invoice_no", "stock_code", "quantity", "unit_price", "invoice_date", "country",
)

STAGING_COLUMNS: tuple[str, ...] = (
    "online_retail_stg_id", "batch_id", "loaded_at_utc", *TRUSTED_COLUMNS,
)

# Staging rows that reach the fact table have all of these.
FACT_REQUIRED: tuple[str, ...] = ("invoice_no", "invoice_date", "quantity", "unit_price", "line_total")

FACT_COLUMNS: tuple[str, ...] = (
    "fact_sales_id", "invoice_no", "stock_code", "customer_id", "country", "invoice_date",
    "invoice_date_date", "invoice_year", "invoice_month", "invoice_day", "quantity", "unit_price",
    "line_total", "is_cancellation", "batch_id", "loaded_at_utc",
)

# NOT NULL columns of the fact table, checked before it is published.
FACT_NOT_NULL: tuple[str, ...] = (
    "fact_sales_id", "invoice_no", "quantity", "unit_price", "line_total", "is_cancellation",
)


class ColumnContractError(ValueError):
    """A table lacks columns it must have."""


def require_columns(df: DataFrame, required: tuple[str, ...] | list[str]) -> None:
    """Raise naming the missing columns (sorted) and the columns found. Case
    matters. Runs no Spark job."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ColumnContractError(f"missing required columns {missing}; found {list(df.columns)}")


STAGING_SCHEMA = T.StructType([
    T.StructField("online_retail_stg_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("loaded_at_utc", T.TimestampType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("line_total", T.DecimalType(18, 2)),
    T.StructField("is_cancellation", T.BooleanType()),
])
