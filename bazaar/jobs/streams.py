"""Streaming jobs over the raw tables, each in a fresh lake and checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.jobs.context import RetailTables
from bazaar.session import new_work_dir
from bazaar.sinks.lake import Lake
from bazaar.streaming import orders
from bazaar.streaming.orders import FileSource


def _work(spark, label):
    root = new_work_dir(spark, label)
    return Lake(spark, f"{root}/lake"), f"{root}/checkpoint", root


def stream_exports_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream export files into the clean order table, upserting items by key."""
    lake, ckpt, _ = _work(spark, "stream-exports")
    return orders.exports_to_silver(spark, FileSource(tables_dir, "order_exports.parquet"), lake, ckpt)


def stream_order_lines_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed raw order items into the fact, converted to AZN and upserted by key."""
    lake, ckpt, _ = _work(spark, "stream-lines")
    rates = RetailTables(spark, tables_dir).rates
    return orders.order_lines_to_fact(spark, FileSource(tables_dir, "order_lines.parquet"), rates, lake, ckpt)


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream export files into a daily AZN revenue table that counts each item key once."""
    lake, ckpt, _ = _work(spark, "stream-revenue")
    rates = RetailTables(spark, tables_dir).rates
    return orders.daily_revenue_from_exports(spark, FileSource(tables_dir, "order_exports.parquet"), rates, lake, ckpt)


def stream_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream export files and count orders for an earlier or later day than their file."""
    _, ckpt, root = _work(spark, "stream-late")
    return orders.late_orders_from_exports(spark, FileSource(tables_dir, "order_exports.parquet"), f"{root}/late", ckpt)


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw order items and keep distinct orders per clean status in the state store."""
    _, ckpt, root = _work(spark, "stream-status")
    return orders.status_counts_from_lines(spark, FileSource(tables_dir, "order_lines.parquet"), f"{root}/status", ckpt)
