"""Rows that lie by day already are stored without a shuffle, and keys are compared by short hashes."""

import pytest
from pyspark.sql import functions as F

from bazaar.plans import checks
from bazaar.sinks.lake import WRITERS, Lake


@pytest.mark.parametrize("by_day", [True, False])
def test_only_scattered_rows_are_gathered(spark, scratch, monkeypatch, by_day):
    """Twelve tasks hold twelve days: a day each, or some rows of every day."""
    day = F.spark_partition_id() if by_day else (F.col("id") % 12).cast("int")
    rows = spark.range(0, 1200, numPartitions=12).withColumn("order_date", F.date_add(F.lit("2026-01-01").cast("date"), day))
    clustered, stage, before = [], Lake._stage, spark.conf.get(WRITERS)
    monkeypatch.setattr(Lake, "_stage", lambda self, *a: clustered.append(a[-1]) or stage(self, *a))
    lake = Lake(spark, scratch)
    lake.replace_as_stored("lines", rows)
    assert clustered == [by_day] and spark.conf.get(WRITERS) == before
    assert sorted(map(tuple, lake.read("lines").collect())) == sorted(map(tuple, rows.collect()))
    lake.replace_days("lines", rows.where("order_date = '2026-01-02'").limit(5))
    assert lake.read("lines").count() == 1105


def test_keys_are_not_shuffled_to_find_repeated_ones(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 1), ("a", 1), (None, 1), (None, 1)], "order_item_key string, n int").withColumn(
        "order_date", F.lit("2026-01-01").cast("date"))
    found = checks.repeatable_keys(fact)
    assert [r.order_item_key for r in found.collect()] == ["a", "a"]
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
