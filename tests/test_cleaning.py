"""Cleaning rules, keys and de-duplication on small hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.functions import cleaning as C
from bazaar.functions.keys import order_item_key, version_key
from bazaar.plans import silver

LINE_SCHEMA = ("_batch_id string, _ingested_at timestamp_ntz, _source_name string, order_id string, "
               "customer_id string, order_ts string, status string, currency string, product_id string, "
               "quantity string, unit_price string")
AT = dt.datetime(2026, 1, 2, 3, 4, 5)


def lines(spark, rows):
    return spark.createDataFrame([("b1", AT, "f", *r) for r in rows], LINE_SCHEMA)


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([("2.0",), ("12.50",), ("10",), ("0.004",), ("194",)], "s string")
    out = [r[0] for r in df.select(C.plain_decimal_text(C.as_decimal("s"))).collect()]
    assert out == ["2", "12.5", "10", "0.004", "194"]


def test_country_and_codes(spark):
    df = spark.createDataFrame([(" Azerbaijan ",), ("usa",), ("France",), ("ukraïna",), (None,)], "c string")
    out = [r[0] for r in df.select(C.normalize_country("c")).collect()]
    assert out == ["AZ", "US", "FRANCE", "UKRAÏNA", None]


def test_mixed_dates(spark):
    df = spark.createDataFrame([("12.09.2021",), ("1.2.2021",), ("2022-10-07",), (None,)], "s string")
    out = [r[0] for r in df.select(C.parse_mixed_date("s")).collect()]
    assert out == [dt.datetime(2021, 9, 12), dt.datetime(2021, 2, 1), dt.datetime(2022, 10, 7), None]


def test_bad_date_fails(spark):
    df = spark.createDataFrame([("31/12/2021",)], "s string")
    with pytest.raises(Exception):
        df.select(C.parse_mixed_date("s")).collect()


def test_order_ts_ignores_zone_keeps_fraction(spark):
    df = spark.createDataFrame([("2025-10-01T05:34:02+04:00",), ("2025-10-01 05:34:02.123",)], "s string")
    out = [r[0] for r in df.select(C.parse_order_ts("s")).collect()]
    assert out == [dt.datetime(2025, 10, 1, 5, 34, 2), dt.datetime(2025, 10, 1, 5, 34, 2, 123000)]


def test_missing_tokens(spark):
    df = spark.createDataFrame([("NA",), ("",), ("n/a",), ("x",), ("NAN",)], "s string")
    assert [r[0] for r in df.select(C.nullify_tokens("s")).collect()] == [None, None, None, "x", "NAN"]


def test_version_key_format(spark):
    df = spark.createDataFrame([("C1", dt.datetime(2026, 1, 1))], "id string, vf timestamp_ntz")
    got = df.select(version_key("id", "vf")).first()[0]
    import hashlib
    assert got == hashlib.md5(b"C1-2026-01-01 00:00:00").hexdigest()


def test_item_key_matches_plain_text_md5(spark):
    import hashlib
    df = lines(spark, [(" O1 ", "C1", "2026-01-01T10:00:00", "paid", "AZN", "P1", "2.0", "12.50")])
    got = df.select(order_item_key("order_id", "customer_id", "order_ts", "status", "currency", "product_id",
                                   C.as_decimal("quantity"), C.as_decimal("unit_price"))).first()[0]
    assert got == hashlib.md5(b"O1-C1-2026-01-01T10:00:00-paid-AZN-P1-2-12.5").hexdigest()


def test_silver_orders_rules(spark):
    rows = [
        ("O1", "C1", "2026-01-01T10:00:00", "paid", "AZN", "P1", "2", "12.5"),
        ("O1", "C1", "2026-01-01T10:00:00", "paid", "AZN", "P1", "2.0", "12.50"),   # same key
        ("O1", "C1", "2026-01-01T10:00:00", "PAID", "AZN", "P1", "2", "12.5"),      # case differs: new key
        ("O2", "C1", "2026-01-01T11:00:00", None, "usd ", "P2", "1.5", "0.004"),   # NULL status kept
        ("O3", "C1", "2026-01-01T11:00:00", "PAID", "AZN", "P2", "0", "5"),         # quantity 0
        ("O4", "C1", "2026-01-01T11:00:00", "PAID", "AZN", "P2", "1", "-1"),        # negative price
        ("O5", None, "2026-01-01T11:00:00", "PAID", "AZN", "P2", "1", "1"),         # NULL customer
        ("O6", "", "2026-01-01T11:00:00", "PAID", "AZN", "P2", "2.5", "1"),         # '' passes
        ("O7", "C1", "2026-01-02T11:00:00", "PAID", "AZN", "P2", "1", "1"),         # other day
    ]
    out = silver.silver_orders(lines(spark, rows), "2026-01-01").orderBy("order_id", "order_status").collect()
    assert [(r.order_id, r.order_status) for r in out] == [("O1", "PAID"), ("O1", "PAID"), ("O2", None), ("O6", "PAID")]
    o2 = [r for r in out if r.order_id == "O2"][0]
    assert o2.quantity == 2 and o2.unit_price == Decimal("0.00") and o2.currency_code == "USD"
    o6 = [r for r in out if r.order_id == "O6"][0]
    assert o6.quantity == 2  # half to even
    rejected = silver.rejected_order_lines(lines(spark, rows)).orderBy("order_id").collect()
    assert [(r.order_id, r.reason) for r in rejected] == [("O3", "quantity"), ("O4", "unit_price"), ("O5", "customer_id")]


CUST = "extract_date date, customer_id string, full_name string, country string, segment string, signup_date string"


def test_silver_customers_dedup(spark):
    d = dt.date(2026, 1, 1)
    rows = [
        (d, "C1", "Ann", "az", "vip", "2021-01-01"),
        (d, " C1 ", "Ann (updated)", "az", "vip", "2021-01-01"),  # tie on signup: greatest name wins
        (d, "C2", "Bob", "tr", None, "2021-01-01"),
        (d, "C2", "Bob", "tr", None, None),                      # NULL signup beats any date
        (d, "C3", "Cat", "France", "retail", "2021-01-01"),
        (d, "C3", "Cat", "France", "retail", "02.03.2022"),      # later signup wins
        (d, None, "Nobody", "az", "vip", "2021-01-01"),
    ]
    raw = silver.file_rows(spark.createDataFrame(rows, CUST), silver.CUSTOMER_FILE_COLUMNS)
    out = {r.customer_id: r for r in silver.silver_customers(raw).collect()}
    assert set(out) == {"C1", "C2", "C3"}
    assert out["C1"].customer_name == "Ann (updated)"
    assert out["C2"].signup_date_ts is None
    assert out["C3"].signup_date_ts == dt.datetime(2022, 3, 2) and out["C3"].country_code == "FRANCE"


PROD = "extract_date date, product_id string, product_name string, category string, unit_price string, currency string"


def test_silver_products_placeholders(spark):
    d = dt.date(2026, 1, 1)
    rows = [
        (d, "P1", "DUPLICATE ROW", "Home", "5", "AZN"),
        (d, "P1", "Lamp", "Home", "5.005", "azn "),
        (d, "P2", "duplicate row", "Home", "3", "USD"),           # lone placeholder survives
        (d, "P3", "Chair", "Home", "-4", "EUR"),                 # real row with bad price wins, then dropped
        (d, "P3", "DUPLICATE ROW", "Home", "4", "EUR"),
    ]
    raw = silver.file_rows(spark.createDataFrame(rows, PROD), silver.PRODUCT_FILE_COLUMNS)
    out = {r.product_id: r for r in silver.silver_products(raw).collect()}
    assert set(out) == {"P1", "P2"}
    assert out["P1"].product_name == "Lamp" and out["P1"].unit_price == Decimal("5.01") and out["P1"].currency_code == "AZN"
