"""Models work the order item fact out once, however often they pass over their customers."""

import pytest

from bazaar.plans import behaviour


@pytest.fixture()
def counted(spark):
    """Made-up items of 90 customers, and a count of the item rows that were computed."""
    seen = spark.sparkContext.accumulator(0)
    rows = [(f"C{i % 90}", f"O{i // 2 * 90 + i % 90}", i % 7 + 1, float(i % 90 // 30 * 50 + 5)) for i in range(360)]

    def compute(row):
        seen.add(1)
        return row

    made = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(compute), "customer_id string, order_id string, quantity int, price double")
    return made.selectExpr(
        "*", "cast(price as decimal(18,2)) unit_price_azn", "cast(price as decimal(18,2)) original_unit_price", "'PAID' order_status",
        "'AZN' currency_code", "timestamp_ntz'2026-01-03 10:00:00' order_ts", "date'2026-01-03' order_date"), seen, len(rows)


def test_the_customer_base(counted):
    fact, seen, rows = counted
    base = behaviour.rfm_base(fact)
    assert base.count() == 90 and {r.recency_days for r in base.collect()} == {1}
    assert seen.value == rows
