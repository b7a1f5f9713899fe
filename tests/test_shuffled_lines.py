"""Order lines are keyed after they are moved: an MD5 key hardly compresses in a shuffle."""

import pytest

from bazaar.plans import silver

LINE = "order_id string, customer_id string, order_ts string, status string, currency string, product_id string, quantity string, unit_price string"


@pytest.mark.parametrize("by_day", [False, True])
def test_keys_are_made_after_the_only_shuffle(spark, by_day):
    row = ("O1", "C1", "2026-01-01T10:00:00", "PAID", "AZN", "P1", "2", "5.00")  # made up for the test
    clean = silver.silver_orders(spark.createDataFrame([row, row], LINE), by_day=by_day)
    after, *before = clean._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert "md5(" in after and len(before) == 1 and "md5(" not in before[0]
    assert clean.count() == 1
