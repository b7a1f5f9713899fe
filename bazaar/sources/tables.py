"""Locating and reading the raw input tables.

Each raw table is a Parquet dataset named `<name>.parquet` inside a tables
directory. Reads are lazy; Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("order_lines", "order_exports", "order_reexports", "customer_extracts", "product_extracts", "fx_payloads")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
