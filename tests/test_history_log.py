"""The change log of a history against single snapshot steps, and writes that were stopped half-way."""

import datetime as dt
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bazaar.operators.scd2 import scd2_merge
from bazaar.session import materialize
from bazaar.sinks.lake import Lake

STATES = "extract_date date, id string, name string, city string"
DAYS = [dt.date(2026, 1, d) for d in range(1, 7)]


@pytest.fixture(scope="module")
def states(spark):
    """Made-up keys that appear, change, change back and vanish."""
    rng = random.Random(6)
    rows = [(day, f"k{k}", rng.choice("ab"), rng.choice(["x", None])) for day in DAYS for k in range(30) if rng.random() < 0.8]
    return spark.createDataFrame(rows, STATES)


def rows(df):
    return sorted(map(repr, df.select("id", "name", "city", "valid_from", "valid_to").collect()))


def stepwise(states, days):
    found = None
    for day in days:
        found = materialize(scd2_merge(found, states.where(F.col("extract_date") == F.lit(day)), "id", ["name", "city"], f"{day} 00:00:00"))
    return found


class Stopped(Lake):
    """Ends for the test once a write is complete beside the tables, with the old rows half gone."""

    loses = None

    def _put(self, staged):
        if self.loses:
            shutil.rmtree(Path(self.root, self.loses))
            raise RuntimeError("stopped for the test")
        super()._put(staged)


@pytest.mark.parametrize("whole", [True, False])
def test_a_write_stopped_half_way_is_finished(spark, scratch, whole):
    table = spark.range(6).selectExpr("id", "date_add(date '2026-01-01', cast(id % 3 as int)) as order_date")
    lake = Stopped(spark, scratch)
    lake.replace("t", table, "order_date")
    lake.loses = "t" if whole else "t/order_date=2026-01-02"
    with pytest.raises(RuntimeError):
        (lake.replace if whole else lake.replace_days)("t", table.where("id % 3 = 1").withColumn("id", F.col("id") + 100), *(["order_date"] if whole else []))
    after = Lake(spark, scratch)
    after.recover()
    expected = [101, 104] if whole else [0, 2, 3, 5, 101, 104]
    assert sorted(r.id for r in after.read("t").collect()) == expected
    after.replace_days("t", table.where("id = 1"))
    later = Lake(spark, scratch)
    later.recover()  # must not bring the finished write back
    assert sorted(r.id for r in later.read("t").collect()) == ([1] if whole else [0, 1, 2, 3, 5])
