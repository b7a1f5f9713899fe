"""History jobs: type-2 replays, snapshot steps, dimensions and change views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.jobs.context import RetailTables
from bazaar.plans import history


def customer_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full customer history from every daily customer file in date order."""
    return RetailTables(spark, tables_dir).customer_history


def product_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full product history from every daily product file in date order."""
    return RetailTables(spark, tables_dir).product_history


def _history_before(t: RetailTables, by_day: DataFrame, replay, ds) -> DataFrame:
    return replay(by_day.where(F.col("extract_date") < F.lit(ds).cast("date")))


def snapshot_customers(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """One snapshot step at extract day ds (default: the newest) on the history of
    the earlier days."""
    t = RetailTables(spark, tables_dir)
    ds = ds or t.last_extract_date
    before = _history_before(t, t.silver_customers_by_day, history.customer_history, ds)
    return history.snapshot_customers(before, t.silver_customers(ds), f"{ds} 00:00:00")


def snapshot_products(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """One snapshot step at extract day ds (default: the newest) on the product history of the earlier days."""
    t = RetailTables(spark, tables_dir)
    ds = ds or t.last_extract_date
    before = _history_before(t, t.silver_products_by_day, history.product_history, ds)
    return history.snapshot_products(before, t.silver_products(ds), f"{ds} 00:00:00")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension: every history version with a surrogate key, closed end date and current flag."""
    return RetailTables(spark, tables_dir).dim_customer


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension: every history version with a surrogate key, closed end date and current flag."""
    return RetailTables(spark, tables_dir).dim_product


def customers_as_of(spark: SparkSession, tables_dir: str, t=None) -> DataFrame:
    """Customer attributes as they stood at moment t (default: noon of the newest
    extract day)."""
    tables = RetailTables(spark, tables_dir)
    t = t or f"{tables.last_extract_date} 12:00:00"
    return history.customers_as_of(tables.dim_customer, t)


def products_as_of(spark: SparkSession, tables_dir: str, t=None) -> DataFrame:
    """Product attributes and price as they stood at moment t (default: noon of
    the newest extract day)."""
    tables = RetailTables(spark, tables_dir)
    t = t or f"{tables.last_extract_date} 12:00:00"
    return history.products_as_of(tables.dim_product, t)


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's price or currency between consecutive history versions."""
    return history.product_price_changes(RetailTables(spark, tables_dir).product_history)


def customer_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer file: customers new, changed, unchanged and missing against the history, and what changed."""
    t = RetailTables(spark, tables_dir)
    return history.customer_change_summary(t.silver_customers_by_day, t.extract_days)
