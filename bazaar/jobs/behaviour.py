"""Behaviour analytics jobs over the fact built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.jobs.context import RetailTables
from bazaar.plans import behaviour, reports


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, buyers and the share of them with two or more distinct orders."""
    return behaviour.repeat_purchase_rate(RetailTables(spark, tables_dir).fact)


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signup-month cohort and order month, how many cohort customers bought and their share of the cohort."""
    t = RetailTables(spark, tables_dir)
    return behaviour.signup_cohort_retention(t.fact, t.silver_customers(t.last_extract_date))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, each scored 1 to 5 by its cumulative share."""
    return behaviour.rfm_scores(RetailTables(spark, tables_dir).fact)


def order_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and AZN revenue per fixed order-value band, plus a row for orders without a priced item."""
    return behaviour.order_value_histogram(RetailTables(spark, tables_dir).fact)


def basket_pairs(spark: SparkSession, tables_dir: str, min_support: float = 0.0005) -> DataFrame:
    """Product pairs bought in the same order with support, confidence both ways and lift."""
    return behaviour.basket_pairs(RetailTables(spark, tables_dir).fact, min_support)


def days_between_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For customers with several orders, the mean and longest gap in days between consecutive orders."""
    return behaviour.days_between_orders(RetailTables(spark, tables_dir).fact)


def cancellation_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, its orders and how many of them were cancelled or refunded."""
    return behaviour.cancellation_rate_by_product(RetailTables(spark, tables_dir).fact)


def price_realization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, charged prices against the current catalog price in the same currency."""
    t = RetailTables(spark, tables_dir)
    return behaviour.price_realization(t.fact, t.dim_product)


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and AZN revenue by weekday (Monday = 1) and hour of the order time."""
    return behaviour.hourly_order_profile(RetailTables(spark, tables_dir).fact)


def new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, first-time and returning buyers and the AZN revenue of each group."""
    return behaviour.new_vs_returning_customers(RetailTables(spark, tables_dir).fact)


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, item rows and a HyperLogLog estimate of distinct buyers."""
    return behaviour.approx_distinct_customers_monthly(RetailTables(spark, tables_dir).fact)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the number of priced orders and estimated 50th, 90th and 99th percentile order totals."""
    return behaviour.approx_order_value_quantiles(RetailTables(spark, tables_dir).fact)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the products sold in at least one percent of the month's item rows, with their counts."""
    return behaviour.approx_top_products(RetailTables(spark, tables_dir).fact)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current attributes, signup, lifetime spend and RFM per customer, for every
    customer with a current dimension row or a fact row."""
    t = RetailTables(spark, tables_dir)
    current = t.dim_customer.where("is_current").select(
        "customer_id", "customer_name", "country_code", "customer_segment", F.lit(True).alias("has_dim_row"))
    signup = t.silver_customers(t.last_extract_date).select("customer_id", "signup_date_ts")
    clv = reports.customer_lifetime_value(t.fact).select(
        "customer_id", "orders", "total_spent_azn", F.col("last_order_ts"))
    rfm = behaviour.rfm_scores(t.fact).select("customer_id", "rfm")
    people = current.join(clv, "customer_id", "full_outer")
    return (
        people.join(signup, "customer_id", "left").join(rfm, "customer_id", "left")
        .select(
            "customer_id", "customer_name", "country_code", "customer_segment", "signup_date_ts",
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "total_spent_azn", "last_order_ts",
            "rfm", F.coalesce("has_dim_row", F.lit(False)).alias("has_dim_row"),
        )
    )
