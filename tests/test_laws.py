"""Laws between jobs, checked on the odd tables (NULLs, repeats, repeated keys)."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.jobs.context import RetailTables
from bazaar.plans import reports, silver
from bazaar.sinks.lake import Lake


@pytest.fixture(scope="module")
def tables(spark, odd):
    return RetailTables(spark, odd)


def test_as_of_revenue_totals_equal_current_totals(tables):
    def totals(df):
        per_month = df.groupBy("order_month").agg(F.sum("total_revenue_azn").alias("t"))
        return {r.order_month: r.t for r in per_month.collect()}
    assert totals(reports.monthly_revenue(tables.fact_as_of)) == totals(reports.monthly_revenue(tables.fact_current))


def test_all_days_equal_union_of_day_loads(spark, tables):
    # the law holds day by day; twelve days keep the union plan small
    days = [r[0] for r in tables.order_lines.select(F.substring("order_ts", 1, 10)).distinct().collect()]
    per_day = reduce(DataFrame.unionByName, [silver.silver_orders(tables.order_lines, d) for d in sorted(days)[:12]])
    first = per_day.select("order_date").distinct().collect()
    all_days = silver.silver_orders(tables.order_lines).where(F.col("order_date").isin([r[0] for r in first]))
    assert sorted(map(repr, per_day.collect())) == sorted(map(repr, all_days.collect()))


def test_clean_keys_are_unique_and_typed(tables):
    clean = tables.silver_orders
    assert clean.groupBy("order_item_key").count().where("count > 1").count() == 0
    assert clean.where(F.col("quantity").isNull() | F.col("unit_price").isNull()).count() == 0


def test_items_by_day_are_the_same_and_shuffled_once(spark, sf001, scratch, capsys):
    tables = RetailTables(spark, sf001)
    for by_day, plain in ((tables.silver_orders_by_day, tables.silver_orders), (tables.fact_by_day, tables.fact)):
        assert by_day.exceptAll(plain).isEmpty() and plain.exceptAll(by_day).isEmpty()
    capsys.readouterr()
    tables.silver_orders_by_day.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    lake = Lake(spark, scratch)
    lake.replace("items", tables.silver_orders_by_day, "order_date", clustered=True)
    assert lake.read("items").count() == tables.silver_orders.count()
