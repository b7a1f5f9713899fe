"""Keep one row per key.

`keep_first` picks, per key, the row that sorts first under a list of
descending orderings. It is written as `max(struct(...))` in a grouped
aggregate instead of `row_number()` over a window: hash aggregation combines
partially on the map side, needs no sort, and a key with many rows never has
to be held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_nulls_first(c: Column | str) -> list[Column]:
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def desc_nulls_last(c: Column | str) -> list[Column]:
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNotNull(), col]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per `keys`: the row maximal under `order` (a list of sort terms, each
    maximised in turn; see desc_nulls_first/desc_nulls_last), then under all
    remaining columns so that the choice is deterministic."""
    rest = [c for c in df.columns if c not in keys]
    terms = [t.alias(f"_o{i}") for i, t in enumerate(order)]
    payload = [F.col(c) for c in rest]
    winner = F.max(F.struct(*terms, *payload)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])
