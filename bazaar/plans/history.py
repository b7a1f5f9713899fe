"""Customer and product histories and what is derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.cleaning import PERCENT
from bazaar.functions.keys import version_key
from bazaar.functions.money import rounded_ratio
from bazaar.operators.scd2 import change_counts, scd2_merge, scd2_replay

CUSTOMER_CHECKED = ("customer_name", "country_code", "customer_segment")
PRODUCT_CHECKED = ("product_name", "category", "unit_price", "currency_code")
OPEN_END = "9999-12-31 00:00:00"


def customer_history(silver_by_day: DataFrame) -> DataFrame:
    """Every version of every customer from the clean files of all days."""
    return scd2_replay(silver_by_day, "customer_id", CUSTOMER_CHECKED)


def product_history(silver_by_day: DataFrame) -> DataFrame:
    return scd2_replay(silver_by_day, "product_id", PRODUCT_CHECKED)


def snapshot_customers(history: DataFrame | None, silver: DataFrame, as_of) -> DataFrame:
    return scd2_merge(history, silver, "customer_id", CUSTOMER_CHECKED, as_of)


def snapshot_products(history: DataFrame | None, silver: DataFrame, as_of) -> DataFrame:
    return scd2_merge(history, silver, "product_id", PRODUCT_CHECKED, as_of)


def dimension(history: DataFrame, key: str, sk: str, checked) -> DataFrame:
    """Publish a history: surrogate key, closed end date and a current flag."""
    return history.select(
        version_key(key, "valid_from").alias(sk),
        key, *checked, "valid_from",
        F.coalesce("valid_to", F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_customer(history: DataFrame) -> DataFrame:
    return dimension(history, "customer_id", "customer_sk", CUSTOMER_CHECKED)


def dim_product(history: DataFrame) -> DataFrame:
    return dimension(history, "product_id", "product_sk", PRODUCT_CHECKED)


def customers_as_of(dim: DataFrame, t) -> DataFrame:
    """Each customer's version valid at moment t (absent before its first version)."""
    ts = F.lit(t).cast("timestamp_ntz")
    return dim.where((F.col("valid_from") <= ts) & (ts < F.col("valid_to"))).select(
        "customer_id", "customer_sk", "customer_name", "country_code", "customer_segment", "valid_from"
    )


def products_as_of(dim: DataFrame, t) -> DataFrame:
    """Each product's version valid at moment t (absent before its first version)."""
    ts = F.lit(t).cast("timestamp_ntz")
    return dim.where((F.col("valid_from") <= ts) & (ts < F.col("valid_to"))).select(
        "product_id", "product_sk", "product_name", "category", "unit_price", "currency_code", "valid_from"
    )


def product_price_changes(history: DataFrame) -> DataFrame:
    """Consecutive product versions whose price or currency differ."""
    w = Window.partitionBy("product_id").orderBy("valid_from")
    pairs = history.select(
        "product_id", F.col("valid_from").alias("changed_at"),
        F.lag("unit_price").over(w).alias("old_price"), F.col("unit_price").alias("new_price"),
        F.lag("currency_code").over(w).alias("old_currency"), F.col("currency_code").alias("new_currency"),
        F.lag("valid_from").over(w).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    moved = ~F.col("old_price").eqNullSafe(F.col("new_price")) | ~F.col("old_currency").eqNullSafe(
        F.col("new_currency"))
    pct = F.when(
        (F.col("old_currency") == F.col("new_currency")) & (F.col("old_price") > 0),
        rounded_ratio((F.col("new_price") - F.col("old_price")) * F.lit(100), F.col("old_price"), 2, PERCENT),
    )
    return pairs.where(moved).select(
        "product_id", "changed_at", "old_price", "new_price", "old_currency", "new_currency",
        pct.cast(PERCENT).alias("pct_change"),
    )


def customer_change_summary(silver_by_day: DataFrame, days: DataFrame) -> DataFrame:
    c = change_counts(silver_by_day, "customer_id", CUSTOMER_CHECKED, days)
    return c.select(
        "extract_date",
        F.col("new").cast("long").alias("new_customers"),
        F.col("changed").cast("long").alias("changed"),
        F.col("unchanged").cast("long").alias("unchanged"),
        F.col("missing").cast("long").alias("missing"),
        F.col("chg_customer_name").cast("long").alias("name_changes"),
        F.col("chg_country_code").cast("long").alias("country_changes"),
        F.col("chg_customer_segment").cast("long").alias("segment_changes"),
    ).orderBy("extract_date")


def integrity_violations(history: DataFrame, entity: str, key: str) -> DataFrame:
    """Keys without exactly one open version, versions overlapping an earlier one,
    and empty intervals. A correct history gives no rows."""
    opens = (
        history.groupBy(key)
        .agg(F.sum(F.col("valid_to").isNull().cast("long")).alias("n"))
        .where(F.col("n") != 1)
        .select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"),
                F.lit("open_versions").alias("problem"), F.col("n").cast("string").alias("detail"))
    )
    far = F.lit(OPEN_END).cast("timestamp_ntz")
    w = Window.partitionBy(key).orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (
        history.withColumn("_reach", F.max(F.coalesce("valid_to", far)).over(w))
        .where(F.col("_reach") > F.col("valid_from"))
        .select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"),
                F.lit("overlap").alias("problem"),
                F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss").alias("detail"))
    )
    empty = (
        history.where(F.col("valid_to") <= F.col("valid_from"))
        .select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"),
                F.lit("empty_interval").alias("problem"),
                F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss").alias("detail"))
    )
    return opens.unionByName(overlaps).unionByName(empty)
