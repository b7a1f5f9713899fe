"""Joins of the fact to its dimensions, and reports over them, leave the items where they are."""

import datetime as dt
import re

import pytest

from bazaar.plans import checks, gold, reports

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
DAY, END = dt.datetime(2026, 1, 1), dt.datetime(9999, 12, 31)


@pytest.fixture()
def star(spark):
    """Made-up items of three orders with dimensions, under a planner that broadcasts nothing by itself."""
    items = [("k1", "O1", "C1", "P1", 2, 1.0), ("k2", "O1", "C1", "P2", 1, 5.0), ("k3", "O2", "C1", "P1", 1, None),
             ("k4", "O3", "C2", "P1", 3, 2.0), ("k5", "O3", "C2", "P9", 1, 1.0), ("k6", "O3", "C2", "P1", 1, 4.0)]
    fact = spark.createDataFrame(items, "order_item_key string, order_id string, customer_id string, product_id string, quantity int, price double")
    fact = fact.selectExpr("*", "cast(price as decimal(18,2)) unit_price_azn", "timestamp_ntz'2026-01-03 10:00:00' order_ts", "date'2026-01-03' order_date")
    old, new = (DAY, dt.datetime(2026, 1, 4), False), (dt.datetime(2026, 1, 4), END, True)
    span = "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    customers = spark.createDataFrame(
        [("C1", "s1", "Ann", "AZ", "VIP", *old), ("C1", "s2", "Ann", "TR", "VIP", *new), ("C2", "s3", "Bo", "AZ", "VIP", DAY, END, True)],
        f"customer_id string, customer_sk string, customer_name string, country_code string, customer_segment string, {span}")
    products = spark.createDataFrame([("P1", "t1", "Cup", "Home", DAY, END, True), ("P2", "t2", "Pen", "Office", *new)],
                                     f"product_id string, product_sk string, product_name string, category string, {span}")
    before = spark.conf.get(THRESHOLD)
    spark.conf.set(THRESHOLD, -1)
    yield fact.repartition("order_id"), customers, products
    spark.conf.set(THRESHOLD, before)


def shuffles(df):
    """The keys by which rows are dealt out, without the first deal by order_id."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [x for x in re.findall(r"Exchange hashpartitioning\((.*)", plan) if "REPARTITION_BY_COL" not in x]


def test_current_attributes_come_without_a_shuffle(star):
    wide = gold.fact_with_current_dims(*star)
    assert not shuffles(wide)
    assert {r.order_item_key: (r.country_code, r.category) for r in wide.collect()} == {
        "k1": ("TR", "Home"), "k2": ("TR", "Office"), "k3": ("TR", "Home"), "k4": ("AZ", "Home"), "k5": ("AZ", None), "k6": ("AZ", "Home")}


def test_attributes_of_the_order_time_come_without_a_shuffle_of_items(star, monkeypatch):
    wide = gold.fact_with_dims_as_of(*star)
    assert not [x for x in shuffles(wide) if "order_date" in x or "_day" in x or "order_id" in x]
    found = sorted(map(str, wide.select(*gold.WIDE_COLUMNS).collect()))
    assert {r.order_item_key: (r.country_code, r.category) for r in wide.collect()} == {
        "k1": ("AZ", "Home"), "k2": ("AZ", None), "k3": ("AZ", "Home"), "k4": ("AZ", "Home"), "k5": ("AZ", None), "k6": ("AZ", "Home")}
    for most in (2, 0):  # one dimension, then both are too large for memory
        monkeypatch.setattr(gold, "MAX_BROADCAST_ROWS", most)
        assert sorted(map(str, gold.fact_with_dims_as_of(*star).select(*gold.WIDE_COLUMNS).collect())) == found


def test_unknown_products_are_found_without_a_shuffle_of_known_ones(star):
    fact, _, products = star
    found = checks.check_relationship(fact, "product_id", products, "product_id")
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("P9", 1, 1)]


def test_an_order_is_not_copied_for_each_level(star):
    rolled = reports.revenue_rollup(gold.fact_with_current_dims(*star))
    assert not [x for x in shuffles(rolled) if "order_id" in x]
    month = dt.date(2026, 1, 1)
    assert {tuple(r)[:4]: (r.revenue_azn and float(r.revenue_azn), r.orders) for r in rolled.collect()} == {
        (0, month, "Home", "TR"): (2.0, 2), (0, month, "Office", "TR"): (5.0, 1), (0, month, "Home", "AZ"): (10.0, 1), (0, month, None, "AZ"): (1.0, 1),
        (1, month, "Home", None): (12.0, 3), (1, month, "Office", None): (5.0, 1), (1, month, None, None): (1.0, 1),
        (2, month, None, None): (18.0, 3), (3, None, None, None): (18.0, 3)}


def test_monthly_revenue_deals_out_no_items(star):
    monthly = reports.monthly_revenue(gold.fact_with_current_dims(*star))
    assert not [x for x in shuffles(monthly) if "order_id" in x]
    assert {(r.category, r.country_code): (float(r.total_revenue_azn), r.total_orders) for r in monthly.collect()} == {
        ("Home", "TR"): (2.0, 2), ("Office", "TR"): (5.0, 1), ("Home", "AZ"): (10.0, 1), (None, "AZ"): (1.0, 1)}


def test_monthly_revenue_as_of_the_order_deals_out_no_items(star):
    monthly = reports.monthly_revenue(gold.fact_with_dims_as_of(*star))
    assert not [x for x in shuffles(monthly) if "order_id" in x]
    assert {(r.category, r.country_code): (float(r.total_revenue_azn), r.total_orders) for r in monthly.collect()} == {
        ("Home", "AZ"): (12.0, 3), (None, "AZ"): (6.0, 2)}
