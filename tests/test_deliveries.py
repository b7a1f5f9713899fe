"""Corrected orders and day rates, on small made-up orders."""

import datetime as dt
from decimal import Decimal

import pytest

from bazaar.operators.joins import convert_at_day_rates
from bazaar.sources.exports import EXPORT_SCHEMA

LINES = "order_id string, customer_id string, order_ts string, status string, currency string, product_id string, quantity string, unit_price string"
TS = "2026-01-01T10:00:00"


def order(oid, status, *items):
    return (oid, "C1", TS, status, "AZN", [(p, "1", price) for p, price in items])


def export(name, day, *pages):
    return (name, dt.datetime(2026, 1, day), [(i + 1, i + 2 if i + 1 < len(pages) else None, list(p)) for i, p in enumerate(pages)])


@pytest.fixture(scope="module")
def frames(spark):
    lines = [("O1", "C1", TS, "PAID", "AZN", "P1", "1", "12.50"), ("O1", "C1", TS, "PAID", "AZN", "P2", "1", "3"),
             ("O2", "C1", TS, "PAID", "AZN", "P1", "1", "9"), ("O2", "C1", TS, "PAID", "AZN", "P1", "1", "9.0")]
    first = [export("a", 2, [order(" O1", "paid ", ("P1", "12.5"))], [order("O1", "SHIPPED", ("P1", "12.5"))])]
    later = [export("b", 3, [order("O1", "SHIPPED", ("P1", "13"), ("P2", "3")), order("O3", "PAID", ("P1", "1"))]),
             export("c", 4, [order("O1", "SHIPPED", ("P1", "0"))])]
    return (spark.createDataFrame(lines, LINES), spark.createDataFrame(first, EXPORT_SCHEMA),
            spark.createDataFrame(later, EXPORT_SCHEMA))


def test_day_rate_is_the_last_one_fetched_by_the_order_day(spark):
    at = dt.datetime
    rates = spark.createDataFrame(
        [(at(2026, 1, 2, 8), "USD", Decimal("1.5")), (at(2026, 1, 2, 20), "USD", Decimal("1.6")), (at(2026, 1, 5), "USD", Decimal("2"))],
        "fetched_at timestamp_ntz, currency_code string, rate_to_azn decimal(18,6)")
    fact = spark.createDataFrame([(d, c, Decimal("10")) for d, c in (
        (dt.date(2026, 1, 1), "USD"), (dt.date(2026, 1, 2), "USD"), (dt.date(2026, 1, 4), "USD"), (dt.date(2026, 1, 9), "USD"),
        (dt.date(2026, 1, 1), "AZN"), (dt.date(2026, 1, 9), "XXX"))], "order_date date, currency_code string, original_unit_price decimal(18,2)")
    got = {(r.order_date.day, r.currency_code): r.day_price_azn for r in convert_at_day_rates(fact, rates).collect()}
    assert got == {(1, "USD"): None, (2, "USD"): 16, (4, "USD"): 16, (9, "USD"): 20, (1, "AZN"): 10, (9, "XXX"): None}
