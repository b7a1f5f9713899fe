"""Days that run on one lasting lake."""

from pyspark.sql import functions as F

from bazaar.jobs import pipeline
from bazaar.plans.pipeline import DailyLoad
from bazaar.sinks.lake import FACT


def rows(df):
    return sorted(map(repr, df.collect()))


def test_calls_on_one_lake_equal_one_call(spark, sf001, scratch):
    first = rows(pipeline.lake_daily_reports(spark, sf001, "2026-01-01", "2026-01-01", scratch + "/a"))
    both = rows(pipeline.lake_daily_reports(spark, sf001, "2026-01-01", "2026-01-02", scratch + "/a"))
    assert first and set(first) < set(both)
    assert both == rows(pipeline.lake_daily_reports(spark, sf001, "2026-01-01", "2026-01-02", scratch + "/b"))


def test_reload_touches_only_its_days(spark, sf001, scratch):
    load = DailyLoad(spark, sf001, scratch)
    load.run("2026-01-01", "2026-01-02")
    other = F.col("order_date") == F.lit("2026-01-02").cast("date")
    before = rows(load.lake.read(FACT).where(other))
    exports = load.tables.order_exports.unionByName(load.tables.order_reexports)
    once = load.reload(["2026-01-01"], exports)
    assert 0 < once.where("added").count() < once.count()
    assert load.reload(["2026-01-01"], exports).where("added").isEmpty()
    assert rows(load.lake.read(FACT).where(other)) == before
