"""Data checks on made-up fact rows that violate them."""

import datetime as dt

import pytest

from bazaar.plans import checks

FACT = "order_item_key string, order_id string, customer_id string, product_id string, order_status string, order_date date"
DAY, NEXT = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        ("k1", "O1", "C1", "P1", "PAID", DAY), ("k1", "O1", "C1", "P1", "PAID", DAY), ("k2", "O2", None, None, None, DAY),
        (None, "O3", "C9", "P9", "LOST", DAY), (None, None, "C9", "P9", "LOST", NEXT), ("k3", "O5", "C8", "P1", "", NEXT)], FACT)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([("C1",), ("C1",), (None,)], "customer_id string")


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_check_lists_its_violations(fact, customers):
    assert found(checks.check_unique(fact)) == [("k1", 2)]
    assert found(checks.check_not_null(fact)) == [
        ("customer_id", "k2", "O2", None), ("order_id", None, None, "C9"), ("order_item_key", None, "O3", "C9"), ("order_item_key", None, None, "C9")]
    assert found(checks.check_relationship(fact, "customer_id", customers, "customer_id")) == [("C8", 1, 1), ("C9", 2, 1)]
    assert found(checks.check_accepted_values(fact)) == [("", 1), ("LOST", 2)]


def test_days_checked_apart_give_the_full_report(fact, customers, spark):
    expected = [("accepted_values_order_status", 2, "fail"), ("not_null_customer_id", 1, "fail"), ("not_null_order_id", 1, "fail"),
                ("not_null_order_item_key", 2, "fail"), ("relationships_customer_id", 3, "fail"), ("unique_order_item_key", 1, "fail")]
    apart = checks.day_violations(fact.where("order_date = '2026-01-01'"), customers).unionByName(
        checks.day_violations(fact.where("order_date = '2026-01-02'"), customers))
    assert found(checks.check_report(fact, customers)) == expected == found(checks.report_of(apart, customers))
    later = customers.union(spark.createDataFrame([("C9",)], "customer_id string"))
    assert found(checks.report_of(apart, later)) == found(checks.check_report(fact, later))
    sound = fact.where("order_id = 'O1'").dropDuplicates()
    assert {r.status for r in checks.report_of(checks.day_violations(sound, customers), customers).collect()} == {"pass"}
