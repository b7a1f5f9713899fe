"""Type-2 history: the one-pass replay equals applying snapshot steps in order."""

import datetime as dt

from pyspark.sql import functions as F

from bazaar.jobs.context import RetailTables
from bazaar.operators.scd2 import scd2_merge, scd2_replay
from bazaar.plans import history

STATE = "extract_date date, k string, a string, b string"
D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def scenario(spark):
    rows = [
        (D1, "same", "x", "y"), (D2, "same", "x", "y"), (D3, "same", "x", "y"),
        (D1, "chg", "x", "y"), (D2, "chg", "x2", "y"), (D3, "chg", "x2", "y"),
        (D1, "null", "x", "y"), (D2, "null", "x", None), (D3, "null", "x", None),
        (D2, "new", "n", "n"),
        (D1, "gone", "g", "g"),
        (D1, "back", "v1", "y"), (D2, "back", "v2", "y"), (D3, "back", "v1", "y"),
    ]
    return spark.createDataFrame(rows, STATE)


def stepwise(states, days):
    hist = None
    for d in days:
        cur = states.where(F.col("extract_date") == F.lit(d))
        hist = scd2_merge(hist, cur, "k", ["a", "b"], f"{d} 00:00:00")
    return hist


def rows_of(df):
    return sorted((tuple(r) for r in df.select("k", "a", "b", "valid_from", "valid_to").collect()), key=repr)


def test_replay_equals_steps(spark):
    states = scenario(spark)
    replay = scd2_replay(states, "k", ["a", "b"])
    steps = stepwise(states, [D1, D2, D3])
    assert rows_of(replay) == rows_of(steps)
    got = {(r.k, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in replay.collect()}
    assert ("back", 1, 2) in got and ("back", 2, 3) in got and ("back", 3, None) in got
    assert ("gone", 1, None) in got          # vanished keys stay open
    assert ("null", 2, None) in got and ("null", 1, 2) in got
    assert ("same", 1, None) in got


def test_rerun_step_is_noop(spark):
    states = scenario(spark)
    once = stepwise(states, [D1, D2, D3])
    again = scd2_merge(once, states.where(F.col("extract_date") == F.lit(D3)), "k", ["a", "b"], f"{D3} 00:00:00")
    assert rows_of(once) == rows_of(again)


def test_histories_on_tables_are_consistent(spark, sf001):
    t = RetailTables(spark, sf001)
    for h, key, name in ((t.customer_history, "customer_id", "customer"), (t.product_history, "product_id", "product")):
        assert history.integrity_violations(h, name, key).count() == 0
    dim = t.dim_customer
    assert dim.where("is_current").groupBy("customer_id").count().where("count != 1").count() == 0


def test_as_of_views_pick_the_valid_version(spark, sf001):
    t = RetailTables(spark, sf001)
    moment = "2026-01-03 12:00:00"
    got = history.customers_as_of(t.dim_customer, moment)
    assert got.groupBy("customer_id").count().where("count > 1").count() == 0
    import datetime as _dt
    m = _dt.datetime(2026, 1, 3, 12)
    expected = {r.customer_sk for r in t.dim_customer.collect() if r.valid_from <= m < r.valid_to}
    assert {r.customer_sk for r in got.collect()} == expected
    products = history.products_as_of(t.dim_product, moment)
    assert products.groupBy("product_id").count().where("count > 1").count() == 0
