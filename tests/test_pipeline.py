"""Laws of the daily loads: a range equals its days in turn, a re-run changes
nothing, and a restart after an interruption finishes with the same tables."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.plans import gold
from bazaar.plans.pipeline import DailyLoad
from bazaar.sinks.lake import FACT, RAW_ORDERS, SILVER_ORDERS, Lake

DAYS = ["2026-01-01", "2026-01-02", "2026-01-03"]


def snapshot(load, days):
    lake = load.lake
    rows = {}
    for name in (RAW_ORDERS, SILVER_ORDERS, FACT):
        df = lake.read(name).drop("_batch_id", "_ingested_at", "_ingested_silver", "_ingested_gold")
        rows[name] = sorted(map(repr, df.collect()))
    for log in (load.customer_log, load.product_log):
        rows[log.name] = sorted(map(repr, log.read().collect()))
    for name in ("dim_customer", "dim_product", "silver_customers", "silver_products", "check_report"):
        rows[name] = sorted(map(repr, lake.read(name).drop("_ingested_silver", "bronze_ingested_at").collect()))
    return rows


@pytest.fixture(scope="module")
def started(spark, sf001):
    """A lake with the state before the first day; tests work on copies of it."""
    load = DailyLoad(spark, sf001, tempfile.mkdtemp(prefix="bazaar-lake-"))
    load.adopt_existing(history_before=DAYS[0])
    return load.lake.root


def copy_of(lake_root):
    root = tempfile.mkdtemp(prefix="bazaar-lake-") + "/lake"
    shutil.copytree(lake_root, root)
    return root


@pytest.fixture(scope="module")
def range_load(spark, sf001, started):
    load = DailyLoad(spark, sf001, copy_of(started))
    load.run(DAYS[0], DAYS[-1])
    return load


def test_range_equals_days_in_turn(spark, sf001, started, range_load):
    daily = DailyLoad(spark, sf001, copy_of(started))
    for d in DAYS:
        daily.run(d)
    assert snapshot(daily, DAYS) == snapshot(range_load, DAYS)


def test_rerun_changes_nothing(spark, sf001, range_load):
    before = snapshot(range_load, DAYS)
    again = DailyLoad(spark, sf001, range_load.lake.root)
    fs, p = again.lake._fs_path(f"{again.lake.root}/_journal")
    fs.delete(p, True)
    again.run(DAYS[0], DAYS[-1])
    assert snapshot(again, DAYS) == before


class Interrupted(DailyLoad):
    """Records one step, does the work of the next one and then stops for the test."""

    recorded = None

    def run(self, *days):
        note = self.lake.note

        def stopping(day, step="done"):
            if self.recorded:
                raise RuntimeError("stopped for the test")
            note(day, step)
            self.recorded = (day, step)

        self.lake.note = stopping
        return super().run(*days)


def test_restart_after_every_step(spark, sf001, started, range_load):
    root, recorded = copy_of(started), []
    while True:
        load = Interrupted(spark, sf001, root)
        try:
            load.run(DAYS[0], DAYS[-1])
            break
        except RuntimeError:
            recorded.append(load.recorded)
    days = [day for day, step in recorded if step == "done"]
    assert days == DAYS[:-1] and len(recorded) == len(set(recorded)) > 15
    assert snapshot(load, DAYS) == snapshot(range_load, DAYS)


def test_a_shorter_range_after_a_stop_publishes_its_last_day(spark, sf001, started):
    stopped, straight = copy_of(started), DailyLoad(spark, sf001, copy_of(started))
    for _ in range(5):  # the first of two days is done, but for what only a last day has
        with pytest.raises(RuntimeError):
            Interrupted(spark, sf001, stopped).run(DAYS[0], DAYS[1])
    shorter = DailyLoad(spark, sf001, stopped)
    assert shorter.lake.noted(DAYS[0]) and not shorter.lake.exists("dim_customer")
    shorter.run(DAYS[0])
    straight.run(DAYS[0])
    assert snapshot(shorter, DAYS[:1]) == snapshot(straight, DAYS[:1])


def test_day_touches_only_its_date(spark, started, range_load):
    fact = range_load.lake.read(FACT)
    before = Lake(spark, started).read(FACT)
    outside = ~F.col("order_date").isin(DAYS)
    cols = [c for c in gold.FACT_COLUMNS]
    assert sorted(map(repr, fact.where(outside).select(*cols).collect())) == \
        sorted(map(repr, before.where(outside).select(*cols).collect()))


def test_unknown_file_type_fails_before_writing(spark, sf001):
    from bazaar.jobs import pipeline
    with pytest.raises(ValueError):
        pipeline.land_all_sources(spark, sf001, specs=[
            {"file_type": "xml", "source": "customer_extracts", "target_table": "raw_customers"}])
