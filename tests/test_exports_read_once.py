"""Days that are run in turn share one reading of the export files."""

from bazaar.plans import pipeline
from bazaar.jobs import pipeline as jobs


def test_reports_of_several_days_read_the_exports_once(spark, sf001, scratch, monkeypatch):
    read, ran, rows_of_days = [], [], pipeline.export_rows_of_days
    monkeypatch.setattr(pipeline, "export_rows_of_days", lambda exports, days, *a: read.append(list(days)) or rows_of_days(exports, days, *a))
    monkeypatch.setattr(pipeline.DailyLoad, "_run_day", lambda self, day, orders, last: ran.append((day, last, orders.count() > 0)))
    monkeypatch.setattr(pipeline.Lake, "read_days", lambda *a: None)
    load = pipeline.DailyLoad(spark, sf001, scratch)
    monkeypatch.setattr(jobs, "DailyLoad", lambda *a: load)
    monkeypatch.setattr(load.lake, "read", lambda name: spark.createDataFrame([], "as_of date, order_month date, category string, country_code string, total_revenue_azn int, total_orders int"))
    monkeypatch.setattr(load.lake, "write_version", lambda *a: None)
    monkeypatch.setattr(jobs.gold, "fact_with_current_dims", lambda *a: None)
    monkeypatch.setattr(jobs.reports, "monthly_revenue", lambda wide: None)
    jobs.lake_daily_reports(spark, sf001, "2026-01-01", "2026-01-02")
    assert read == [["2026-01-01", "2026-01-02"]]
    assert ran == [("2026-01-01", True, True), ("2026-01-02", True, True)]
