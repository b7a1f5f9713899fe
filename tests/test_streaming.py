"""Streams give the batch results whatever the batching, across a restart."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from bazaar.jobs.context import RetailTables
from bazaar.plans import gold, reports, silver
from bazaar.sinks.lake import Lake
from bazaar.sources import exports as X
from bazaar.streaming import orders
from bazaar.streaming.orders import FileSource


def rows(df):
    return sorted(map(repr, df.collect()))


def split_files(df, folder, parts):
    """Write `df` as `parts` separate Parquet files, in two arrival waves."""
    first, second = f"{folder}/wave1", f"{folder}/wave2"
    a, b = df.randomSplit([0.5, 0.5], seed=5)
    a.repartition(parts).write.parquet(first)
    b.repartition(parts).write.parquet(second)
    return first, second


def arrive(src, dst):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(f"{src}/{name}", f"{dst}/{os.path.basename(src)}-{name}")


class StoppingLake(Lake):
    """Fails before the revenue of a batch is written, for the test."""

    def replace_days(self, name, df):
        if name == orders.DAILY_REVENUE:
            raise RuntimeError("stopped for the test")
        super().replace_days(name, df)


def test_revenue_after_a_stop_between_two_writes(spark, sf001):
    t = RetailTables(spark, sf001)
    work = tempfile.mkdtemp(prefix="bazaar-stream-")
    src = FileSource(sf001, "order_exports.parquet")
    with pytest.raises(Exception, match="stopped for the test"):
        orders.daily_revenue_from_exports(spark, src, t.rates, StoppingLake(spark, f"{work}/lake"), f"{work}/ck")
    got = orders.daily_revenue_from_exports(spark, src, t.rates, Lake(spark, f"{work}/lake"), f"{work}/ck")
    items = silver.silver_orders(X.flatten_items(X.export_orders(t.order_exports)))
    want = reports.daily_revenue(gold.fact_order_items(items, t.rates)).select("order_date", "items", "orders", "revenue_azn")
    assert rows(got) == rows(want)


def test_order_line_streams_match_batch(spark, sf01):
    t = RetailTables(spark, sf01)
    work = tempfile.mkdtemp(prefix="bazaar-stream-")
    w1, w2 = split_files(t.order_lines, work, 2)
    inbox = f"{work}/inbox"
    arrive(w1, inbox)
    arrive(w2, inbox)
    src = FileSource(inbox, "*.parquet", files_per_batch=1)
    fact = orders.order_lines_to_fact(spark, src, t.rates, Lake(spark, f"{work}/lake"), f"{work}/ck")
    assert rows(fact) == rows(t.fact)
    counts = orders.status_counts_from_lines(spark, src, f"{work}/status", f"{work}/ck2")
    want = reports.order_status_funnel(t.fact).select("order_status", "unique_orders")
    assert rows(counts) == rows(want)


def _line(status, ts="2024-05-01 10:00:00", order="o1"):
    return ("b", None, "s", order, "c1", ts, status, "AZN", "p1", "2", "3.50")


@pytest.mark.parametrize("statuses", [[None, " "], [" ", None], [None, None], ["PAID", "PAID"]])
def test_a_blank_status_stays_whichever_batch_brings_it(spark, sf001, statuses):
    rates, work = RetailTables(spark, sf001).rates, tempfile.mkdtemp(prefix="bazaar-stream-")
    lake, source = Lake(spark, f"{work}/lake"), FileSource(f"{work}/inbox", "*.parquet")
    lines = []
    for n, status in enumerate(statuses):
        lines += [_line(status), _line("PAID", order=f"o{n + 2}")]
        spark.createDataFrame(lines[-2:], orders.ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        fact = orders.order_lines_to_fact(spark, source, rates, lake, f"{work}/ck")
    whole = spark.createDataFrame(lines, orders.ORDER_LINES_SCHEMA)
    assert rows(fact) == rows(gold.fact_order_items(silver.silver_orders(whole), rates))


def test_streams_without_any_row_give_empty_tables(spark, sf001):
    t, work = RetailTables(spark, sf001), tempfile.mkdtemp(prefix="bazaar-stream-")
    t.order_exports.limit(0).write.parquet(f"{work}/exports")
    t.order_lines.limit(0).write.parquet(f"{work}/lines")
    lake, exports, lines = Lake(spark, f"{work}/lake"), FileSource(f"{work}/exports"), FileSource(f"{work}/lines")
    assert orders.exports_to_silver(spark, exports, lake, f"{work}/a").columns == list(silver.ORDER_COLUMNS)
    assert orders.order_lines_to_fact(spark, lines, t.rates, lake, f"{work}/b").collect() == []
    assert orders.daily_revenue_from_exports(spark, exports, t.rates, lake, f"{work}/c").collect() == []


def test_the_first_batch_is_stored_by_one_write_and_later_ones_leave_no_copy(spark, sf001, scratch, monkeypatch):
    def refuse(_):
        raise AssertionError("the batch was stored once more")

    t, lake, source = RetailTables(spark, sf001), Lake(spark, f"{scratch}/lake"), FileSource(f"{scratch}/inbox", "*.parquet")
    with monkeypatch.context() as patched:
        patched.setattr(orders, "materialize", refuse)
        t.order_lines.write.parquet(f"{scratch}/inbox")
        assert rows(orders.order_lines_to_fact(spark, source, t.rates, lake, f"{scratch}/ck")) == rows(t.fact)
    t.order_lines.limit(50).write.mode("append").parquet(f"{scratch}/inbox")
    assert rows(orders.order_lines_to_fact(spark, source, t.rates, lake, f"{scratch}/ck")) == rows(t.fact)
    assert os.listdir(f"{scratch}/lake/_passing") == []
