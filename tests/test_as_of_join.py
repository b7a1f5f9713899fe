"""The point-in-time join against a search over all versions, on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bazaar.operators.joins import join_as_of

VERSIONS = "product_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, price int, note string"
SALES = "sale int, product_id string, at timestamp_ntz, valid_from string"  # with a name that versions have too
START, END = dt.datetime(2026, 1, 1), dt.datetime(9999, 12, 31)


def moment(rng, minutes=20 * 1440):
    return START + dt.timedelta(minutes=rng.randrange(minutes))


@pytest.fixture(scope="module")
def made():
    """Versions of products with one to 300 of them, some with gaps, and sales that meet version starts and ends."""
    rng, versions = random.Random(8), []
    for product, n in (("often", 300), ("some", 7), ("once", 1), (None, 3)):
        starts = sorted({moment(rng) for _ in range(n)})
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], END])):
            versions.append((product, a, a + (b - a) / 2 if i % 5 == 4 else b, i, None if i % 3 else "x"))
    times = [v[1] for v in versions] + [v[2] for v in versions if v[2] < END] + [moment(rng) for _ in range(2000)] + [START - dt.timedelta(days=90), None]
    sales = [(i, rng.choice(["often"] * 6 + ["some", "once", "unknown", None]), at, "own") for i, at in enumerate(times)]
    return versions, sales


def test_each_row_gets_the_version_of_its_moment(spark, made):
    versions, sales = made
    found = join_as_of(spark.createDataFrame(sales, SALES), spark.createDataFrame(versions, VERSIONS), "product_id", "at", ["price", "note"])
    assert found.columns == ["sale", "product_id", "at", "valid_from", "price", "note"]
    matched = 0
    rows = {r.sale: r for r in found.collect()}
    for sale, product, at, own in sales:
        valid = [v[3:] for v in versions if product and at and v[0] == product and v[1] <= at < v[2]]
        assert tuple(rows[sale]) == (sale, product, at, own, *(valid[0] if valid else (None, None)))
        matched += bool(valid)
    assert len(rows) == len(sales) == found.count() and 1000 < matched < len(sales)


def test_a_single_product_is_spread_over_tasks(spark, made):
    versions, sales = made
    one = spark.createDataFrame([s for s in sales if s[1] == "often"], SALES)
    found = join_as_of(one, spark.createDataFrame(versions, VERSIONS), "product_id", "at", ["price"])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, False)
    try:
        tasks = found.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < one.count() / 2


def test_without_rows_or_versions(spark, made):
    versions, sales = (spark.createDataFrame(r, s) for r, s in zip(made, (VERSIONS, SALES)))
    assert join_as_of(sales.where("false"), versions, "product_id", "at", ["price"]).isEmpty()
    assert join_as_of(sales, versions.where("false"), "product_id", "at", ["price"]).where("price is null").count() == sales.count()
