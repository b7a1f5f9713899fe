"""Joins of the star schema.

The rates table and dimensions of up to MAX_BROADCAST_ROWS rows are sent to every
task, so that the far larger fact stays where it is: a shuffle for each dimension would move
all items again. Their rows are counted first, so pass stored frames. Larger dimensions are left to the planner, and
adaptive execution splits skewed partitions (a walk-in customer holding a large share of all
items).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.cleaning import MONEY

MAX_BROADCAST_RATES = 100_000
#: Some hundred MB of customers with their attributes.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_within(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the frame is checked to hold at most max_rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def convert_currency(items: DataFrame, rates: DataFrame, base: str = "AZN") -> DataFrame:
    """Adds unit_price_azn: the price itself for the base currency; otherwise
    price * rate rounded half away from zero to 2 places per unit; NULL when the
    currency has no rate. The join neither adds nor drops rows (codes are unique)."""
    r = broadcast_if_within(rates.select("currency_code", F.col("rate_to_azn").alias("_rate")),
                            MAX_BROADCAST_RATES)
    converted = F.when(F.col("currency_code") == F.lit(base), F.col("unit_price")).otherwise(
        F.round(F.col("unit_price") * F.col("_rate"), 2)
    )
    return items.join(r, "currency_code", "left").withColumn(
        "unit_price_azn", converted.cast(MONEY)
    ).drop("_rate")


def convert_at_day_rates(fact: DataFrame, rate_history: DataFrame, base: str = "AZN") -> DataFrame:
    """Adds day_price_azn: the original price converted like `convert_currency`, at the last
    rate fetched on or before the order date; NULL when there was none yet."""
    later = Window.partitionBy("_code").orderBy("_from")
    daily = (
        rate_history.groupBy(F.col("currency_code").alias("_code"), F.col("fetched_at").cast("date").alias("_from"))
        .agg(F.max(F.struct("fetched_at", "rate_to_azn"))["rate_to_azn"].alias("_rate"))
        .withColumn("_to", F.lead("_from").over(later))
    )
    r = broadcast_if_within(daily, MAX_BROADCAST_RATES)
    valid = (F.col("currency_code") == F.col("_code")) & (F.col("_from") <= F.col("order_date")) & (
        F.col("_to").isNull() | (F.col("order_date") < F.col("_to")))
    converted = F.when(F.col("currency_code") == F.lit(base), F.col("original_unit_price")).otherwise(
        F.round(F.col("original_unit_price") * F.col("_rate"), 2))
    return fact.join(r, valid, "left").withColumn("day_price_azn", converted.cast(MONEY)).drop("_code", "_from", "_to", "_rate")


def join_current(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left join to the current version of a dimension; unmatched rows keep NULLs."""
    current = dim.where(F.col("is_current")).select(key, *cols)
    return fact.join(broadcast_if_within(current), key, "left")


def join_as_of(rows: DataFrame, dim: DataFrame, key: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """Left join to the version valid at `ts` (valid_from <= ts < valid_to, versions of a key not
    overlapping). `rows` is read twice, so pass a stored table."""
    return carry_versions(rows, version_timeline(rows, dim, key, ts, cols), key, ts, cols)


def join_few_versions(rows: DataFrame, dim: DataFrame, key: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """`join_as_of` for a dimension that fits into memory: every task gets the versions of all keys,
    and `rows` are read once and not moved."""
    version = F.struct(F.col("valid_from").cast("timestamp_ntz").alias("valid_from"), "valid_to", *cols)
    versions = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(version).alias("_versions"))
    at = F.col(ts).cast("timestamp_ntz")
    begun = F.array_max(F.filter("_versions", lambda v: v["valid_from"] <= at))
    found = rows.join(F.broadcast(versions), key, "left").withColumn("_version", begun)
    valid = F.col("_version.valid_to").isNull() | (at < F.col("_version.valid_to"))
    return found.select(*rows.columns, *(F.when(valid, F.col(f"_version.{c}")).alias(c) for c in cols))


def version_timeline(rows: DataFrame, dim: DataFrame, key: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """key, _day, _at and _version: every version of `dim` on the day it begins and, for each other
    day on which `rows` has the key, the version that is valid when that day begins.

    Only keys and days are sorted here, so a key's group is no longer than the calendar."""
    version = F.struct("valid_to", *cols)
    begun = dim.where(F.col(key).isNotNull()).select(
        key, F.to_date("valid_from").alias("_day"), F.col("valid_from").cast("timestamp_ntz").alias("_at"), version.alias("_version"))
    asked = rows.select(key, F.to_date(ts).alias("_day")).distinct().select("*", F.lit(None).cast(begun.schema["_version"].dataType).alias("_version"))
    by_day = begun.groupBy(key, "_day").agg(F.max_by("_version", "_at").alias("_version")).unionByName(asked).groupBy(key, "_day").agg(
        F.max_by("_version", F.col("_version").isNotNull()).alias("_version"), F.bool_or(F.col("_version").isNull()).alias("_asked"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = by_day.withColumn("_version", F.last("_version", ignorenulls=True).over(earlier)).where("_asked and _version is not null")
    return begun.unionByName(opening.select(key, "_day", F.lit(None).cast("timestamp_ntz").alias("_at"), "_version"))


def carry_versions(rows: DataFrame, timeline: DataFrame, key: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """`rows` with `cols` of the last version of `timeline` up to `ts`.

    Rows and versions of a key are sorted together day by day and the last version is carried
    forward. No row is compared with more than one version, and a key that holds a large share of all
    rows is spread over as many tasks as it has days."""
    placed = rows.withColumns({"_day": F.to_date(ts), "_at": F.col(ts).cast("timestamp_ntz"), "_row": F.lit(True)})
    upto = Window.partitionBy(key, "_day").orderBy(F.col("_at").asc_nulls_first(), F.col("_row").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    found = placed.unionByName(timeline, allowMissingColumns=True).withColumn("_version", F.last("_version", ignorenulls=True).over(upto)).where("_row")
    valid = F.col("_version.valid_to").isNull() | (F.col("_at") < F.col("_version.valid_to"))
    return found.select(*rows.columns, *(F.when(valid, F.col(f"_version.{c}")).alias(c) for c in cols))
