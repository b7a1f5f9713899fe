"""File readers, plan shapes and cross-report laws."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.jobs.context import RetailTables
from bazaar.plans import reports
from bazaar.sinks.lake import DAY, FACT, Lake
from bazaar.sources.files import CUSTOMER_CSV_SCHEMA, read_csv_raw, read_order_pages


def test_csv_tokens_padding_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="bazaar-csv-")
    # made-up customer rows for the test
    with open(f"{folder}/customers.csv", "w") as f:
        f.write('customer_id,full_name,country,segment,signup_date\n')
        f.write('C1, Ann ,azerbaijan,vip,2021-01-01\n')
        f.write('C2,"Doe, Jane",NA,,12.09.2021\n')
        f.write(',"Quote ""Q""",N/A,null,\n')
    rows = read_csv_raw(spark, f"{folder}/*.csv", CUSTOMER_CSV_SCHEMA).orderBy("signup_date").collect()
    by = {r.full_name: r for r in rows}
    assert by[" Ann "].country == "azerbaijan"
    assert by["Doe, Jane"].country is None and by["Doe, Jane"].segment is None
    assert by['Quote "Q"'].customer_id is None and by['Quote "Q"'].segment is None


def test_csv_missing_file_fails(spark):
    with pytest.raises(Exception):
        read_csv_raw(spark, "/nonexistent/bazaar/*.csv", CUSTOMER_CSV_SCHEMA).collect()


def test_json_export_files(spark):
    folder = tempfile.mkdtemp(prefix="bazaar-json-") + "/2026-01-01"
    os.makedirs(folder)
    doc = {"pages": [{"page": 1, "next_page": None, "data": [
        {"order_id": "O1", "customer_id": "C1", "order_ts": "2026-01-01T10:00:00", "status": "PAID",
         "currency": "AZN", "items": [{"product_id": "P1", "quantity": "2", "unit_price": "3.5"}]}]}]}
    with open(f"{folder}/export-1.json", "w") as f:
        json.dump(doc, f, indent=2)
    df = read_order_pages(spark, f"{folder}/*.json")
    r = df.first()
    assert r.export_file.endswith("export-1.json") and r.pages[0].data[0].order_id == "O1"


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return RetailTables(spark, sf001)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rates_are_broadcast_and_no_python(tables):
    plan = plan_of(tables.fact)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for report in (reports.monthly_revenue(tables.fact_current), reports.order_status_funnel(tables.fact)):
        p = plan_of(report)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_day_reads_prune_partitions(spark, tables):
    lake = Lake(spark, tempfile.mkdtemp(prefix="bazaar-lake-"))
    lake.replace(FACT, tables.fact, DAY)
    day = lake.read_days(FACT, ["2026-01-02"])
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan and "2026-01-02" in plan


def test_widening_keeps_fact_rows(tables):
    n = tables.fact.count()
    assert tables.fact_current.count() == n
    assert tables.fact_as_of.count() == n
    assert tables.fact_current.select("order_item_key").distinct().count() == n


def test_monthly_revenue_agrees_with_aov_trend(tables):
    by_month = reports.monthly_revenue(tables.fact_current).groupBy("order_month").agg(
        F.round(F.sum("total_revenue_azn"), 2).alias("a"))
    trend = reports.monthly_aov_trend(tables.fact).select("order_month", F.col("total_monthly_revenue_azn").alias("b"))
    mismatched = by_month.join(trend, "order_month", "full_outer").where(~F.col("a").eqNullSafe(F.col("b")))
    assert mismatched.count() == 0


def test_funnel_shares_and_empty_fact(tables):
    funnel = reports.order_status_funnel(tables.fact)
    assert funnel.select(F.sum("rate_pct")).first()[0] >= 99
    assert reports.order_status_funnel(tables.fact.limit(0)).count() == 0


def test_layers_over_delivered_files(spark):
    from bazaar.jobs.context import RetailTables
    from bazaar.plans import reports

    root = tempfile.mkdtemp(prefix="bazaar-files-")
    # made-up delivered files for the test: two daily customer and product files, one export, one rate response
    for day, name in (("2026-01-01", "Ann"), ("2026-01-02", "Ann B")):
        os.makedirs(f"{root}/customers/{day}")
        os.makedirs(f"{root}/products/{day}")
        with open(f"{root}/customers/{day}/customers.csv", "w") as f:
            f.write(f"customer_id,full_name,country,segment,signup_date\nC1,{name},az,vip,2021-01-01\n")
        with open(f"{root}/products/{day}/products.csv", "w") as f:
            f.write("product_id,product_name,category,unit_price,currency\nP1,Lamp,Home,10.00,usd\n")
    os.makedirs(f"{root}/exports/2026-01-02")
    doc = {"pages": [{"page": 1, "next_page": None, "data": [
        {"order_id": "O1", "customer_id": "C1", "order_ts": "2026-01-02T10:00:00", "status": "paid",
         "currency": "USD", "items": [{"product_id": "P1", "quantity": "2", "unit_price": "10.00"}]}]}]}
    with open(f"{root}/exports/2026-01-02/export.json", "w") as f:
        json.dump(doc, f, indent=1)
    os.makedirs(f"{root}/rates")
    with open(f"{root}/rates/latest.json", "w") as f:
        json.dump({"base": "AZN", "date": "2026-01-02", "rates": {"AZN": 1.0, "USD": 0.5}}, f)
    t = RetailTables.from_files(spark, f"{root}/customers/*/*.csv", f"{root}/products/*/*.csv",
                                f"{root}/exports/*/*.json", f"{root}/rates/*.json")
    assert [r.valid_to is None for r in t.customer_history.orderBy("valid_from").collect()] == [False, True]
    fact = t.raw("order_exports")
    from bazaar.sources import exports as X
    from bazaar.plans import gold, silver
    items = silver.silver_orders(X.flatten_items(X.export_orders(fact)))
    converted = gold.fact_order_items(items, t.rates).first()
    assert str(converted.unit_price_azn) == "20.00" and converted.order_status == "PAID"
    assert reports.order_status_funnel(gold.fact_order_items(items, t.rates)).first().rate_pct == 100
