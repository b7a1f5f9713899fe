"""Type-2 history (SCD2) with the check strategy.

A key gets a new version when it first appears and whenever one of the
checked columns differs (NULL-safely) from its open version. Keys missing from
a day's file keep their open version. Versions are half-open intervals
[valid_from, valid_to); the open one has valid_to NULL.

Two forms are provided:
  * `scd2_merge` applies one day's clean state to a stored history (one step);
  * `scd2_replay` derives the whole history from every day's state at once.
    A key's day states are ordered with `lag` over a window partitioned by the
    key, so a window holds one row per day the key was delivered, never a
    whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _differs(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return reduce(lambda x, y: x | y, [~x.eqNullSafe(y) for x, y in zip(a, b)])


def scd2_replay(states: DataFrame, key: str, checked: Sequence[str], day: str = "extract_date") -> DataFrame:
    """Whole history from day states (one row per (day, key) with `checked`).

    Equals applying `scd2_merge` for every day in ascending order, with
    as_of = day at midnight."""
    w = Window.partitionBy(key).orderBy(day)
    starts = (
        states.select(key, day, *checked)
        .withColumn("_first", F.lag(day).over(w).isNull())
        .withColumn("_chg", _differs([F.col(c) for c in checked], [F.lag(c).over(w) for c in checked]))
        .where(F.col("_first") | F.col("_chg"))
        .withColumn("valid_from", F.col(day).cast("timestamp_ntz"))
    )
    v = Window.partitionBy(key).orderBy("valid_from")
    return starts.select(key, *checked, "valid_from", F.lead("valid_from").over(v).alias("valid_to"))


def scd2_merge(history: DataFrame | None, current: DataFrame, key: str, checked: Sequence[str],
               as_of) -> DataFrame:
    """One snapshot step: `current` (one row per key) applied to `history` at as_of.

    Re-running the same step on its own result changes nothing."""
    cols = [key, *checked, "valid_from", "valid_to"]
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    cur = current.select(key, *checked)
    if history is None:
        return cur.select(key, *checked, as_of_col.alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull()).select(*cols)
    open_ = history.where(F.col("valid_to").isNull()).select(*cols)
    h = open_.select(F.col(key).alias("_hk"), *[F.col(c).alias(f"_h_{c}") for c in checked],
                     F.col("valid_from").alias("_h_from"))
    j = h.join(cur, h["_hk"] == cur[key], "full_outer")
    hk = F.coalesce(F.col("_hk"), F.col(key))
    kept = F.struct(hk.alias(key), *[F.col(f"_h_{c}").alias(c) for c in checked],
                    F.col("_h_from").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    closing = F.struct(hk.alias(key), *[F.col(f"_h_{c}").alias(c) for c in checked],
                       F.col("_h_from").alias("valid_from"), as_of_col.alias("valid_to"))
    opening = F.struct(hk.alias(key), *[F.col(c) for c in checked],
                       as_of_col.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    changed = _differs([F.col(f"_h_{c}") for c in checked], [F.col(c) for c in checked])
    versions = (
        F.when(F.col("_hk").isNull(), F.array(opening))
        .when(F.col(key).isNull() | ~changed, F.array(kept))
        # a changed key whose open version began at this very as_of is replaced
        .when(F.col("_h_from") == as_of_col, F.array(opening))
        .otherwise(F.array(closing, opening))
    )
    stepped = j.select(F.inline(versions))
    return closed.unionByName(stepped.select(*cols))


def change_counts(states: DataFrame, key: str, checked: Sequence[str], days: DataFrame,
                  day: str = "extract_date") -> DataFrame:
    """Per day: keys new, changed, unchanged and missing against the history built
    from earlier days, and how many changed keys differ in each checked column.

    `days` lists every day (one column `day`), so days whose clean file is empty
    still get a row."""
    w = Window.partitionBy(key).orderBy(day)
    flagged = (
        states.select(key, day, *checked)
        .withColumn("_new", F.lag(day).over(w).isNull())
        .select(key, day, "_new", *[
            (~F.col("_new") & ~F.col(c).eqNullSafe(F.lag(c).over(w))).alias(f"_d_{c}") for c in checked
        ])
        .withColumn("_chg", reduce(lambda a, b: a | b, [F.col(f"_d_{c}") for c in checked]))
    )
    per_day = flagged.groupBy(day).agg(
        F.sum(F.col("_new").cast("long")).alias("new"),
        F.sum(F.col("_chg").cast("long")).alias("changed"),
        F.sum((~F.col("_new") & ~F.col("_chg")).cast("long")).alias("unchanged"),
        *[F.sum(F.col(f"_d_{c}").cast("long")).alias(f"chg_{c}") for c in checked],
    )
    full = days.join(per_day, day, "left").na.fill(0)
    cum = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return full.withColumn(
        "missing", F.coalesce(F.sum("new").over(cum), F.lit(0)) - F.col("changed") - F.col("unchanged")
    )
