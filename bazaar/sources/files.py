"""Delivered files: header CSV extracts and paged JSON exports.

CSV fields are read as text with an explicit schema (no inference); a field
equal as a whole to a missing-value token becomes NULL. A path that matches
no file is an error, as a missing daily file must stop the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.cleaning import MISSING_TOKENS, nullify_tokens
from bazaar.sources.exports import read_order_pages

CUSTOMER_CSV_SCHEMA = "customer_id string, full_name string, country string, segment string, signup_date string"
PRODUCT_CSV_SCHEMA = "product_id string, product_name string, category string, unit_price string, currency string"

__all__ = ["read_csv_raw", "read_csv_with_header", "read_order_pages", "customer_extract_files", "product_extract_files",
           "rate_payload_files", "CUSTOMER_CSV_SCHEMA", "PRODUCT_CSV_SCHEMA"]


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Fields as they are written; the caller decides which of them are missing values."""
    return (spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000").option("emptyValue", ""))


def read_csv_with_header(spark: SparkSession, path: str, na_values=MISSING_TOKENS) -> DataFrame:
    """Read CSV files as text with the columns of their own header: padding and case kept,
    missing-value tokens as NULL. Fails when no file matches `path`.

    Quoted fields may hold line breaks, so one task reads a whole file; a large delivery
    should come as a folder of files."""
    raw = _csv_reader(spark).csv(path, multiLine=True)
    if not raw.columns:
        raise ValueError(f"{path} has no header")
    return raw.select(*(nullify_tokens(F.col(f"`{c}`"), na_values).alias(c) for c in raw.columns))


def read_csv_raw(spark: SparkSession, path: str, schema: str, na_values=MISSING_TOKENS) -> DataFrame:
    """Read header CSV files as text: padding and case kept, missing-value tokens
    as NULL, plus `_source_file`. Fails when no file matches `path`."""
    raw = _csv_reader(spark).schema(schema).csv(path)
    cols = [c.split()[0] for c in schema.split(",")]
    return raw.select(*[nullify_tokens(F.col(c), na_values).alias(c) for c in cols],
                      F.col("_metadata.file_path").alias("_source_file"))


def day_in_path(path_col: Column) -> Column:
    """The first yyyy-MM-dd date that appears in a file path."""
    return F.regexp_extract(path_col, r"(\d{4}-\d{2}-\d{2})", 1).cast("date")


def customer_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Daily customer CSV files as extract rows; the day comes from the file path."""
    rows = read_csv_raw(spark, path, CUSTOMER_CSV_SCHEMA)
    return rows.select(day_in_path(F.col("_source_file")).alias("extract_date"),
                       *[c for c in rows.columns if c != "_source_file"])


def product_extract_files(spark: SparkSession, path: str) -> DataFrame:
    rows = read_csv_raw(spark, path, PRODUCT_CSV_SCHEMA)
    return rows.select(day_in_path(F.col("_source_file")).alias("extract_date"),
                       *[c for c in rows.columns if c != "_source_file"])


def rate_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored rate responses, one JSON document per file: fetched_at is the file
    time, source_url the file path, payload the whole text."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("_metadata.file_path").alias("source_url"),
        F.col("value").alias("payload"),
    )
