"""Catalog declarations for published tables, so SQL users can query them by
name. Declarations are idempotent (``IF NOT EXISTS``) and point at the
folders the jobs write; they never move or rewrite data."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.sources.tables import TableSet

ANALYTICS_TABLES = ("fact_sales", "product_sales_summary", "customer_sales_summary")


def declare_parquet_table(spark: SparkSession, database: str, table: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet LOCATION '{location}'")


def declare_analytics(spark: SparkSession, root: str, database: str = "analytics") -> list[str]:
    """Declare the current published run of the analytics tables under
    ``database``; the fact's year/month partitions are registered too.
    Returns the qualified table names."""
    tables = TableSet(spark, root)
    run = tables.current_run()
    if run is None:
        raise FileNotFoundError(f"no published run under {root}")
    names = []
    for table in ANALYTICS_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        declare_parquet_table(spark, database, table, f"{tables.run_path(run)}/{table}")
        if table == "fact_sales":
            spark.sql(f"MSCK REPAIR TABLE `{database}`.`{table}`")
        names.append(f"{database}.{table}")
    return names
