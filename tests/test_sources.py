"""Paged exports and rate payloads on hand-made documents."""

import datetime as dt
from decimal import Decimal

import pytest

from bazaar.sources import exports as X
from bazaar.sources import rates as R


def order(oid, ts="2026-01-01T10:00:00", items=(("P1", "1", "2.5"),)):
    its = None if items is None else [dict(product_id=p, quantity=q, unit_price=u) for p, q, u in items]
    return dict(order_id=oid, customer_id="C1", order_ts=ts, status="PAID", currency="AZN", items=its)


def page(n, nxt, orders):
    return dict(page=n, next_page=nxt, data=orders)


def exports_df(spark, files):
    rows = [(f"/x/orders/2026-01-01/f{i}.json", dt.datetime(2026, 1, 1), pages) for i, pages in enumerate(files)]
    return spark.createDataFrame(rows, X.EXPORT_SCHEMA)


def test_chain_rules(spark):
    f = [
        page(2, None, [order("B")]),
        page(1, 2, [order("A")]),
        page(3, None, [order("UNREACHED")]),
        page(2, None, [order("REPEAT")]),        # repeated number: the first entry counts
        page(4, None, None),
    ]
    items = X.flatten_all_exports(exports_df(spark, [f]))
    assert sorted(r.order_id for r in items.collect()) == ["A", "B"]
    audit = X.export_page_audit(exports_df(spark, [f])).first()
    assert (audit.pages_total, audit.pages_reached, audit.pages_unreached, audit.repeated_numbers,
            audit.orders_reached, audit.chain_ok) == (5, 2, 3, 1, 2, True)


def test_items_null_and_empty(spark):
    f = [page(1, None, [order("A", items=None), order("B", items=()), order("C", ts=None)])]
    items = X.flatten_all_exports(exports_df(spark, [f])).collect()
    assert [(r.order_id, r.product_id) for r in items] == [("B", None)]


@pytest.mark.parametrize("pages", [
    [page(1, 5, [order("A")])],                       # dangling link
    [page(1, 2, [order("A")]), page(2, 1, [])],       # cycle
])
def test_broken_chain_fails(spark, pages):
    with pytest.raises(Exception):
        X.flatten_all_exports(exports_df(spark, [pages])).collect()
    audit = X.export_page_audit(exports_df(spark, [pages])).first()
    assert audit.chain_ok is False


def payloads(spark, texts):
    rows = [(dt.datetime(2026, 1, 1, i), "https://rates.invalid", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "fetched_at timestamp_ntz, source_url string, payload string")


def test_rates_newest_and_rules(spark):
    newest = '{"date":"2026-01-02","rates":{"AZN":1.0," usd":0.6,"JPY":128,"VES":0}}'
    df = payloads(spark, ['{"date":"2026-01-01","rates":{"AZN":1.0}}', newest])
    got = {r.currency_code: r.rate_to_azn for r in R.fx_rates(df).collect()}
    assert got == {"AZN": Decimal("1.000000"), "USD": Decimal("1.666667"), "JPY": Decimal("0.007812"),
                   "VES": Decimal("0.000000")}


def test_rates_fail_on_repeat_or_empty(spark):
    with pytest.raises(Exception):
        R.fx_rates(payloads(spark, ['{"rates":{"USD":0.6," USD":0.6}}'])).collect()
    with pytest.raises(Exception):
        R.fx_rates(payloads(spark, ['{"rates":{}}'])).collect()
    assert R.fx_rate_history(payloads(spark, ['{"date":"2026-01-01"}'])).count() == 0
