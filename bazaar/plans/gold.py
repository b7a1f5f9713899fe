"""The published (gold) layer: the order item fact and its widened forms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bazaar.operators.joins import MAX_BROADCAST_ROWS, carry_versions, convert_currency, join_current, join_few_versions, version_timeline
from bazaar.session import materialize

FACT_COLUMNS = ("order_item_key", "order_id", "customer_id", "product_id", "order_ts", "order_date",
                "order_status", "quantity", "original_unit_price", "currency_code", "unit_price_azn")
WIDE_COLUMNS = ("order_item_key", "order_date", "order_id", "quantity", "unit_price_azn", "customer_id",
                "customer_sk", "customer_name", "country_code", "customer_segment", "product_id",
                "product_sk", "product_name", "category")
#: Fact columns that are widened.
ITEM_COLUMNS = ("order_item_key", "order_date", "order_id", "order_ts", "quantity", "unit_price_azn", "customer_id", "product_id")
#: Fact columns that revenue reports by category and country are made of.
REVENUE_COLUMNS = ("order_id", "order_ts", "quantity", "unit_price_azn", "customer_id", "product_id")
CUSTOMER_ATTRS = ("customer_sk", "customer_name", "country_code", "customer_segment")
PRODUCT_ATTRS = ("product_sk", "product_name", "category")


def fact_order_items(silver: DataFrame, rates: DataFrame, *extra: str) -> DataFrame:
    """Clean items with prices converted to AZN; natural keys only, and any `extra` columns."""
    return (
        convert_currency(silver, rates)
        .withColumnRenamed("unit_price", "original_unit_price")
        .select(*FACT_COLUMNS, *extra)
    )


def fact_with_current_dims(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    w = join_current(fact.select(*ITEM_COLUMNS), dim_customer, "customer_id", CUSTOMER_ATTRS)
    w = join_current(w, dim_product, "product_id", PRODUCT_ATTRS)
    return w


def fact_with_dims_as_of(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, columns=ITEM_COLUMNS,
                         customer_attrs=CUSTOMER_ATTRS, product_attrs=PRODUCT_ATTRS) -> DataFrame:
    """Every fact item with the customer and product versions valid at its order time. The dimensions
    are counted, so pass stored tables. Only for larger ones than tasks can hold, the items are stored and sorted beside the versions.

    Versions and stored items are moved with all given columns, so a report should name those it needs."""
    items = fact.select(*columns)
    sides = [(dim_customer, "customer_id", customer_attrs), (dim_product, "product_id", product_attrs)]
    few = [dim.count() <= MAX_BROADCAST_ROWS for dim, _, _ in sides]
    wide = items = items if all(few) else materialize(items)
    for (dim, key, cols), small in sorted(zip(sides, few), key=lambda side: side[1]):
        wide = join_few_versions(wide, dim, key, "order_ts", cols) if small else carry_versions(
            wide, version_timeline(items, dim, key, "order_ts", cols), key, "order_ts", cols)
    return wide
