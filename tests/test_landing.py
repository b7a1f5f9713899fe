"""Landing of files that a configuration lists. All files are made up for the tests."""

import json
from pathlib import Path

import pytest

from bazaar.jobs import pipeline
from bazaar.plans.landing import FileSpec, column_profile, land_files
from bazaar.sinks.lake import Lake

ORDER = {"order_id": "O1", "customer_id": "C1", "order_ts": "2026-01-02T08:00:00", "status": "PAID", "currency": "AZN",
         "items": [{"product_id": "P1", "quantity": "1", "unit_price": "2"}, {"product_id": "P2", "quantity": "1"}]}


@pytest.fixture()
def files(scratch):
    folder = Path(scratch) / "files"
    folder.mkdir()
    (folder / "shops.csv").write_text('shop id,Name,"open, since"\n 1 ,"a ""b""\nc",N/A\n2,,2020\n2,nan ,2020\n')
    (folder / "orders.json").write_text(json.dumps({"pages": [{"page": 1, "next_page": None, "data": [ORDER, ORDER | {"order_ts": "2026-01-03"}]}]}))
    return str(folder)


def test_any_columns_land_as_text(spark, scratch, files):
    specs = [FileSpec("csv", files + "/shops.csv", "shops"), FileSpec("json", files + "/orders.json", "orders")]
    found = {(r.target_table, r.column_name): tuple(r)[2:] for r in pipeline.land_listed_files(spark, specs, "2026-01-02", scratch + "/lake").collect()}
    assert {k: v for k, v in found.items() if k[0] == "shops"} == {
        ("shops", "shop id"): (1, 3, 3, 2), ("shops", "Name"): (2, 3, 2, 2), ("shops", "open, since"): (3, 3, 2, 1)}
    assert found["orders", "order_id"] == (1, 2, 2, 1) and found["orders", "unit_price"] == (8, 2, 1, 1) and len(found) == 11
    lake = Lake(spark, scratch + "/lake")
    assert lake.read("shops").columns[:3] == ["_batch_id", "_ingested_at", "_source_name"]
    assert {tuple(r)[3:] for r in lake.read("shops").collect()} == {(" 1 ", 'a "b"\nc', None), ("2", None, "2020"), ("2", "nan ", "2020")}
    none_of_day = pipeline.land_listed_files(spark, specs[1:], "2026-01-09", scratch + "/other")
    assert none_of_day.isEmpty()


@pytest.mark.parametrize("bad", [FileSpec("xml", "shops.csv", "x"), FileSpec("csv", "missing.csv", "shops"), FileSpec("csv", "clash.csv", "x"), FileSpec("csv", "empty.csv", "x")])
def test_a_bad_entry_changes_no_table(spark, scratch, files, bad):
    Path(files, "clash.csv").write_text("id,_BATCH_ID\n1,2\n")
    Path(files, "empty.csv").write_text("")
    good = FileSpec("csv", files + "/shops.csv", "shops")
    lake = Lake(spark, scratch + "/lake")
    land_files(lake, [good], "2026-01-02")
    before = lake.read("shops").collect()
    with pytest.raises(Exception, match="xml|missing.csv|clash.csv|empty.csv"):
        land_files(lake, [good, FileSpec(bad.file_type, f"{files}/{bad.file_name}", bad.target_table)], "2026-01-02")
    assert Lake(spark, scratch + "/lake").read("shops").collect() == before
    assert not lake.exists("x")


def test_profile_of_a_table_without_rows(spark):
    table = spark.createDataFrame([], "x string, place int").toDF("a.b", "place")
    assert sorted(map(tuple, column_profile(table).collect())) == [("a.b", 1, 0, 0, 0), ("place", 2, 0, 0, 0)]


@pytest.mark.parametrize("source", ["no_such_source", "customer_extracts"])
def test_an_unknown_source_lands_nothing(spark, sf001, source):
    specs = [{"file_type": "json", "source": source, "target_table": "raw_orders"}]
    with pytest.raises(FileNotFoundError, match=source):
        pipeline.land_all_sources(spark, sf001, specs=specs)


def test_rates_land_with_any_list(spark, sf001):
    specs = [{"file_type": "csv", "source": "product_extracts", "target_table": "raw_products"}]
    found = pipeline.land_all_sources(spark, sf001, specs=specs).collect()
    assert [(r.target_table, r.file_type) for r in found] == [("raw_products", "csv"), ("raw_rates", "json")]
    assert all(r.rows_landed > 0 for r in found)
