"""Data checks on the order item fact. Each returns its violations; no rows
means the check passes. NULL rules follow the usual generic tests: a NULL
foreign key or status passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.joins import broadcast_if_within
from bazaar.session import materialize

ACCEPTED_STATUSES = ("CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED", "REFUNDED", "RETRYED")
NOT_NULL_COLUMNS = ("order_item_key", "order_id", "customer_id")


def check_unique(fact: DataFrame, col: str = "order_item_key") -> DataFrame:
    return (
        fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def check_not_null(fact: DataFrame, cols=NOT_NULL_COLUMNS) -> DataFrame:
    parts = [
        fact.where(F.col(c).isNull()).select(F.lit(c).alias("column_name"), *NOT_NULL_COLUMNS)
        for c in cols
    ]
    return reduce(DataFrame.unionByName, parts)


def check_relationship(fact: DataFrame, col: str, dim: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values found in no version of the parent, with row and order counts. The
    parents are counted, so pass a stored table."""
    parents = broadcast_if_within(dim.select(F.col(field).alias(col)))
    return (
        fact.where(F.col(col).isNotNull())
        .join(parents, col, "left_anti")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("order_id").alias("orders"))
    )


def check_accepted_values(fact: DataFrame, col: str = "order_status", values=ACCEPTED_STATUSES) -> DataFrame:
    return (
        fact.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col).agg(F.count(F.lit(1)).alias("fact_rows"))
    )


def repeatable_keys(fact: DataFrame) -> DataFrame:
    """Date and key of the rows whose key may occur more than once: 40 bits of its hash do. Only these short
    hashes are shuffled for all rows, since keys hardly compress."""
    keys = fact.where(F.col("order_item_key").isNotNull()).select(
        "order_date", "order_item_key", F.shiftrightunsigned(F.xxhash64("order_item_key"), 24).alias("_hash"))
    repeated = materialize(keys.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash"))
    return keys.join(broadcast_if_within(repeated), "_hash", "left_semi").drop("_hash")


def day_violations(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """What the six fact checks find on each order date: check_name, the violating value and the
    number of rows or keys. Every date has a row, named `rows`, also if it passes.

    A key fixes the order time, so equal keys always share their date and dates can be checked apart."""
    count = F.count(F.lit(1)).alias("failures")

    def found(rows: DataFrame, name: str, value: str | None = None) -> DataFrame:
        text = F.col(value).cast("string") if value else F.lit(None).cast("string")
        return rows.groupBy("order_date", text.alias("value")).agg(count).select("order_date", F.lit(name).alias("check_name"), "value", "failures")

    keys = repeatable_keys(fact).groupBy("order_date", "order_item_key").agg(F.count(F.lit(1)).alias("copies"))
    parents = broadcast_if_within(dim_customer.select("customer_id"))
    parts = [
        found(fact, "rows"),
        found(keys.where("copies > 1"), "unique_order_item_key"),
        *(found(fact.where(F.col(c).isNull()), f"not_null_{c}") for c in NOT_NULL_COLUMNS),
        found(fact.where(F.col("customer_id").isNotNull()).join(parents, "customer_id", "left_anti"), "relationships_customer_id", "customer_id"),
        found(fact.where(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*ACCEPTED_STATUSES)), "accepted_values_order_status", "order_status"),
    ]
    return reduce(DataFrame.unionByName, parts)


def report_of(violations: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One failure count per check from the violations of all dates. Customers that came into the
    dimension after their date was checked no longer count."""
    names = ["unique_order_item_key", *(f"not_null_{c}" for c in NOT_NULL_COLUMNS), "relationships_customer_id", "accepted_values_order_status"]
    known = dim_customer.select(F.lit("relationships_customer_id").alias("check_name"), F.col("customer_id").alias("value")).distinct()
    rows = violations.where("check_name <> 'rows'").join(known, ["check_name", "value"], "left_anti")
    counted = rows.groupBy("check_name").agg(F.sum("failures").alias("rows"), F.count_distinct("value").alias("values"))
    failures = F.when(F.col("check_name") == "accepted_values_order_status", F.col("values")).otherwise(F.col("rows"))
    return violations.sparkSession.createDataFrame([(n,) for n in names], "check_name string").join(counted, "check_name", "left").select(
        "check_name", F.coalesce(failures, F.lit(0)).cast("long").alias("failures")).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def check_report(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The six fact checks, one failure count per check, from one pass of
    aggregates over the fact plus the key and relationship checks."""
    nulls = fact.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in NOT_NULL_COLUMNS])
    null_rows = nulls.select(F.inline(F.array(*[
        F.struct(F.lit(f"not_null_{c}").alias("check_name"), F.coalesce(F.col(c), F.lit(0)).alias("failures"))
        for c in NOT_NULL_COLUMNS
    ])))
    unique = check_unique(fact).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique_order_item_key").alias("check_name"), "failures")
    rel = check_relationship(fact, "customer_id", dim_customer, "customer_id").agg(
        F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("failures")
    ).select(F.lit("relationships_customer_id").alias("check_name"), "failures")
    accepted = check_accepted_values(fact).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("accepted_values_order_status").alias("check_name"), "failures")
    return (
        unique.unionByName(null_rows).unionByName(rel).unionByName(accepted)
        .select("check_name", F.col("failures").cast("long").alias("failures"))
        .withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
    )
