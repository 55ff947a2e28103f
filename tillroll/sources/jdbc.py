"""Staging rows -> a relational database table over JDBC.

The database assigns the surrogate id, so the twelve other staging columns
are written. Spark's JDBC writer sends ``INSERT`` statements in pages
(``batchsize``), one connection per partition; ``max_connections`` bounds the
partitions, and so the concurrent connections. With ``truncate`` the target
is emptied (``TRUNCATE``, keeping its definition and the database-side id
sequence) before the rows go in. Each partition commits on its own, so a
failure part way leaves a partial load: callers that need all-or-nothing
should load a side table and swap it in on the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.schemas import STAGING_COLUMNS

EXPORT_COLUMNS = tuple(c for c in STAGING_COLUMNS if c != "online_retail_stg_id")
PAGE_ROWS = 5000


def export_staging(staging: DataFrame, url: str, table: str, properties: dict[str, str],
                   max_connections: int = 8, page_rows: int = PAGE_ROWS) -> None:
    """Empty ``table`` and insert every staging row's twelve columns."""
    rows = staging.select(*EXPORT_COLUMNS).coalesce(max_connections)
    (rows.write.format("jdbc")
     .option("url", url)
     .option("dbtable", table)
     .option("batchsize", page_rows)
     .option("numPartitions", max_connections)
     .option("truncate", "true")
     .options(**properties)
     .mode("overwrite")
     .save())


def read_back(spark, url: str, table: str, properties: dict[str, str], id_column: str,
              lower: int, upper: int, partitions: int = 8) -> DataFrame:
    """Read the table back in ``partitions`` parallel ranges of its id, without
    the id column."""
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", id_column).option("lowerBound", lower).option("upperBound", upper)
          .option("numPartitions", partitions).option("preferTimestampNTZ", "true").options(**properties).load())
    return df.select(*EXPORT_COLUMNS)
