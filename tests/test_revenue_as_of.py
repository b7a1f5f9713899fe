"""Revenue by the versions valid at order time moves only the columns it reports on."""

import datetime as dt
from decimal import Decimal

from bazaar.jobs.context import RetailTables
from bazaar.plans import gold, reports

ITEM = ("order_item_key string, order_date date, order_id string, order_ts timestamp_ntz, quantity int, "
        "unit_price_azn decimal(18,2), customer_id string, product_id string")
VERSION = "valid_from timestamp_ntz, valid_to timestamp_ntz, "


def test_large_dimensions_move_no_item_keys(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(gold, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(gold, "materialize", lambda df: stored.append(df.columns) or df)
    at, later = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 2)
    tables = RetailTables(spark)
    tables.fact = spark.createDataFrame([("k1", at.date(), "O1", at, 2, Decimal("5.00"), "C1", "P1")], ITEM)
    customers = [(dt.datetime(2026, 1, 1), later, "C1", "s1", "Ann", "AZ", "VIP"), (later, None, "C1", "s2", "Ann", "TR", "VIP")]
    tables.stored_dims = (
        spark.createDataFrame(customers, VERSION + "customer_id string, customer_sk string, customer_name string, country_code string, customer_segment string"),
        spark.createDataFrame([(dt.datetime(2026, 1, 1), None, "P1", "s3", "Tea", "Food")], VERSION + "product_id string, product_sk string, product_name string, category string"))
    rows = reports.monthly_revenue(tables.revenue_as_of).collect()
    assert [(r.category, r.country_code, r.total_revenue_azn, r.total_orders) for r in rows] == [("Food", "AZ", 10, 1)]
    assert stored and "order_item_key" not in stored[0]
