"""Lazily derived layers over one directory of raw tables.

`RetailTables` exposes the raw tables and every layer built from them as
DataFrames. Nothing is computed until an action runs; properties are cached
as plans so that a job composing several layers shares one plan per layer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans import gold, history, silver
from bazaar.session import materialize
from bazaar.sources import files
from bazaar.sources import rates as rates_src
from bazaar.sources.tables import read_table


class RetailTables:
    """Layers over the raw tables of `tables_dir`; `frames` replaces any raw table
    by a DataFrame of the same shape (see `from_files`)."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.frames = dict(frames or {})

    @classmethod
    def from_files(cls, spark: SparkSession, customers_csv: str, products_csv: str, exports_json: str,
                   rates_json: str, tables_dir: str | None = None) -> "RetailTables":
        """Layers over delivered files: daily customer and product CSV files (the
        day in each path), paged JSON order exports and stored rate responses.
        Landed order lines, if any, come from `tables_dir`."""
        frames = {
            "customer_extracts": files.customer_extract_files(spark, customers_csv),
            "product_extracts": files.product_extract_files(spark, products_csv),
            "order_exports": files.read_order_pages(spark, exports_json),
            "fx_payloads": files.rate_payload_files(spark, rates_json),
        }
        return cls(spark, tables_dir, frames)

    def raw(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.tables_dir is None:
            raise ValueError(f"no source for the raw table {name}")
        return read_table(self.spark, self.tables_dir, name)

    # raw tables
    @cached_property
    def order_lines(self) -> DataFrame:
        return self.raw("order_lines")

    @cached_property
    def order_exports(self) -> DataFrame:
        return self.raw("order_exports")

    @cached_property
    def order_reexports(self) -> DataFrame:
        return self.raw("order_reexports")

    @cached_property
    def customer_extracts(self) -> DataFrame:
        return self.raw("customer_extracts")

    @cached_property
    def product_extracts(self) -> DataFrame:
        return self.raw("product_extracts")

    @cached_property
    def fx_payloads(self) -> DataFrame:
        return self.raw("fx_payloads")

    # extract days
    @cached_property
    def extract_days(self) -> DataFrame:
        """Every customer extract day (one column extract_date)."""
        return self.customer_extracts.select("extract_date").distinct()

    @cached_property
    def product_days(self) -> DataFrame:
        return self.product_extracts.select("extract_date").distinct()

    @cached_property
    def last_extract_date(self):
        """The newest customer extract day, as a Python date (one value)."""
        return self.customer_extracts.agg(F.max("extract_date")).first()[0]

    # silver
    @cached_property
    def customer_files(self) -> DataFrame:
        return silver.file_rows(self.customer_extracts, silver.CUSTOMER_FILE_COLUMNS)

    @cached_property
    def product_files(self) -> DataFrame:
        return silver.file_rows(self.product_extracts, silver.PRODUCT_FILE_COLUMNS)

    @cached_property
    def silver_customers_by_day(self) -> DataFrame:
        return silver.silver_customers(self.customer_files)

    @cached_property
    def silver_products_by_day(self) -> DataFrame:
        return silver.silver_products(self.product_files)

    def silver_customers(self, ds) -> DataFrame:
        return silver.silver_customers(silver.file_rows(self.customer_extracts, silver.CUSTOMER_FILE_COLUMNS, ds),
                                       by=()).select(*silver.CUSTOMER_COLUMNS)

    def silver_products(self, ds) -> DataFrame:
        return silver.silver_products(silver.file_rows(self.product_extracts, silver.PRODUCT_FILE_COLUMNS, ds),
                                      by=()).select(*silver.PRODUCT_COLUMNS)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self.order_lines, count=self.order_lines.count())

    @cached_property
    def silver_orders_by_day(self) -> DataFrame:
        """`silver_orders` with the rows of a day together, to be stored in a folder per day."""
        return silver.silver_orders(self.order_lines, by_day=True, count=self.order_lines.count())

    # rates and fact
    @cached_property
    def rates(self) -> DataFrame:
        return rates_src.fx_rates(self.fx_payloads)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_order_items(self.silver_orders, self.rates)

    @cached_property
    def fact_by_day(self) -> DataFrame:
        """`fact` with the rows of a day together, to be stored in a folder per day."""
        return gold.fact_order_items(self.silver_orders_by_day, self.rates)

    # histories and dimensions
    @cached_property
    def customer_history(self) -> DataFrame:
        return history.customer_history(self.silver_customers_by_day)

    @cached_property
    def product_history(self) -> DataFrame:
        return history.product_history(self.silver_products_by_day)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return history.dim_customer(self.customer_history)

    @cached_property
    def dim_product(self) -> DataFrame:
        return history.dim_product(self.product_history)

    @cached_property
    def stored_dims(self) -> tuple[DataFrame, DataFrame]:
        """Both dimensions, worked out once for a job that counts and joins them."""
        return materialize(self.dim_customer), materialize(self.dim_product)

    @cached_property
    def fact_current(self) -> DataFrame:
        return gold.fact_with_current_dims(self.fact, *self.stored_dims)

    @cached_property
    def fact_as_of(self) -> DataFrame:
        return gold.fact_with_dims_as_of(self.fact, *self.stored_dims)

    @cached_property
    def revenue_as_of(self) -> DataFrame:
        """`fact_as_of` with only what revenue by category and country needs."""
        return gold.fact_with_dims_as_of(self.fact, *self.stored_dims, gold.REVENUE_COLUMNS, ("country_code",), ("category",))
