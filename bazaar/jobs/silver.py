"""Clean-layer jobs over the raw tables (results only; see jobs.pipeline for
the jobs that also write the lake's tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.jobs.context import RetailTables
from bazaar.plans import silver


def silver_customers(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """One day's customer file cleaned to one row per customer id (default day: the newest)."""
    t = RetailTables(spark, tables_dir)
    return t.silver_customers(ds or t.last_extract_date)


def silver_products(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """One day's product file cleaned to one valid row per product id (default day: the newest)."""
    t = RetailTables(spark, tables_dir)
    return t.silver_products(ds or t.last_extract_date)


def silver_orders_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order items of every day, one row per item key."""
    return RetailTables(spark, tables_dir).silver_orders


def rejected_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order items the clean layer refuses, with the first rule each breaks."""
    return silver.rejected_order_lines(RetailTables(spark, tables_dir).order_lines)
