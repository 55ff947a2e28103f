"""Returns, baskets, customers, demand, names and months, as jobs over staging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import insights, resends
from tillroll.plans.analytics import facts, staged


def match_returns_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale that each cancelled unit reverses."""
    return insights.match_returns_to_sales(facts(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str, min_support: float = 0.001) -> DataFrame:
    """Products that are often on one invoice, with support, confidence and lift."""
    return insights.products_bought_together(facts(spark, tables_dir), min_support)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers scored by how lately, how often and for how much they buy."""
    return insights.customer_segments(facts(spark, tables_dir))


def forecast_product_demand(spark: SparkSession, tables_dir: str, month: date = date(2011, 11, 1)) -> DataFrame:
    """Units of each product expected to sell in ``month``."""
    return insights.forecast_product_demand(facts(spark, tables_dir), month)


def product_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's names with the period each was in use."""
    return insights.product_name_history(staged(spark, tables_dir))


def monthly_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each load changed the revenue of every month."""
    return insights.monthly_revenue_restatements(staged(spark, tables_dir), facts(spark, tables_dir))


def batch_replay_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose content an earlier batch already holds."""
    return resends.batch_replay_diff(staged(spark, tables_dir))
