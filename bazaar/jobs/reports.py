"""Report jobs over the order item fact built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.jobs.context import RetailTables
from bazaar.plans import deliveries, gold, reports
from bazaar.sources.rates import fx_rate_history


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly AZN revenue and distinct orders by current category and country."""
    return reports.monthly_revenue(RetailTables(spark, tables_dir).fact_current)


def monthly_revenue_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue by the category and country valid when each order was placed."""
    return reports.monthly_revenue(RetailTables(spark, tables_dir).revenue_as_of)


def category_country_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of AZN revenue of each current category within each current country."""
    return reports.category_country_mix(reports.monthly_revenue(RetailTables(spark, tables_dir).fact_current))


def rate_drift_impact(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Monthly revenue per currency at the rates of each order day against the newest rates."""
    t = RetailTables(spark, tables_dir)
    return reports.rate_drift_impact(t.fact, fx_rate_history(t.fx_payloads), start, end)


def order_item_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose status or price a later export corrected, with old and new values."""
    t = RetailTables(spark, tables_dir)
    return deliveries.item_corrections(t.order_lines, t.order_exports, t.order_reexports)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest AZN spend, with current name and country and order count."""
    t = RetailTables(spark, tables_dir)
    return reports.top_customers(t.fact, t.dim_customer)


def monthly_aov_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average order value and total AZN revenue per month from per-order totals."""
    return reports.monthly_aov_trend(RetailTables(spark, tables_dir).fact)


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per order status and their share of all distinct orders."""
    return reports.order_status_funnel(RetailTables(spark, tables_dir).fact)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: items, orders, buyers, gross AZN revenue and revenue without cancelled or refunded orders."""
    return reports.daily_revenue(RetailTables(spark, tables_dir).fact)


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly AZN revenue and distinct orders by category and country with subtotals and a grand total."""
    return reports.revenue_rollup(RetailTables(spark, tables_dir).fact_current)


def top_products_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest AZN revenue in each month."""
    t = RetailTables(spark, tables_dir)
    return reports.top_products_monthly(t.fact, t.dim_product)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last order, orders, items, active days, spend and average order value."""
    return reports.customer_lifetime_value(RetailTables(spark, tables_dir).fact)


def segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly buyers, orders and AZN revenue per current customer segment."""
    return reports.segment_revenue(RetailTables(spark, tables_dir).fact_current)


def currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly items, orders and sales per original currency, in local value and in AZN."""
    return reports.currency_exposure(RetailTables(spark, tables_dir).fact)


def unconverted_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact items without an AZN price, per currency."""
    return reports.unconverted_items(RetailTables(spark, tables_dir).fact)


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order: customer, first and last time, statuses, items, units, currencies, AZN total."""
    return reports.order_summary(RetailTables(spark, tables_dir).fact)


def fact_order_items_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order item fact for every day, prices converted at the newest rates."""
    return RetailTables(spark, tables_dir).fact


def fact_with_current_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact item with the current customer and product attributes."""
    return RetailTables(spark, tables_dir).fact_current.select(*gold.WIDE_COLUMNS)


def fact_with_dims_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact item with the customer and product versions valid at its order time."""
    return RetailTables(spark, tables_dir).fact_as_of.select(*gold.WIDE_COLUMNS)
