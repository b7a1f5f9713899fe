"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import datetime as dt
import json

import pandas as pd
import pytest

from bazaar.jobs import history, pipeline
from bazaar.plans.silver import CUSTOMER_FILE_COLUMNS

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}


def tok(v):
    return None if v is None or v in TOKENS else v


@pytest.fixture(scope="module")
def raw(spark, sf01):
    def load(name):
        return spark.read.parquet(f"{sf01}/{name}.parquet").collect()
    return {n: load(n) for n in ("order_exports", "fx_payloads", "customer_extracts", "product_extracts")}


def walk(pages):
    """Follow next_page from 1 over the first entry of each number."""
    canon = {}
    for p in pages or []:
        if p.page is not None and p.page not in canon:
            canon[p.page] = p
    seen, cur, ok = [], (1 if canon else None), True
    while cur is not None:
        if cur not in canon or cur in seen:
            ok = False
            break
        seen.append(cur)
        cur = canon[cur].next_page
    return canon, seen, ok


def silver_customer_rows(raw, day):
    """The clean customer file of one day, by plain Python."""
    best = {}
    for r in raw["customer_extracts"]:
        if r.extract_date != day:
            continue
        f = {c: tok(r[c]) for c in CUSTOMER_FILE_COLUMNS}
        if f["customer_id"] is None:
            continue
        cid = f["customer_id"].strip(" ")[:50]
        aliases = {"azerbaijan": "AZ", "az": "AZ", "turkey": "TR", "tr": "TR", "russia": "RU", "ru": "RU",
                   "united states": "US", "usa": "US", "us": "US", "germany": "DE", "de": "DE",
                   "georgia": "GE", "ge": "GE"}
        country = None if f["country"] is None else aliases.get(f["country"].strip(" ").lower(),
                                                                 f["country"].strip(" ").upper())
        seg = None if f["segment"] is None else f["segment"].strip(" ").upper()
        s = f["signup_date"]
        if s is None:
            signup = None
        elif s.count(".") >= 2:
            d_, m_, y_ = s.split(".")
            signup = dt.datetime(int(y_), int(m_), int(d_))
        else:
            signup = dt.datetime.fromisoformat(s)
        name = None if f["full_name"] is None else f["full_name"].strip(" ")
        row = (cid, name, country, seg, signup)

        def order(x):
            # descending with NULL first on every term
            return tuple((v is None, v if v is not None else "") for v in (x[4], x[1], x[2], x[3]))
        if cid not in best or order(row) > order(best[cid]):
            best[cid] = row
    return best


def test_customer_change_summary(spark, sf01, raw):
    days = sorted({r.extract_date for r in raw["customer_extracts"]})
    got = {r.extract_date: r for r in history.customer_change_summary(spark, sf01).collect()}
    open_versions = {}
    for d in days:
        cur = {k: v[1:4] for k, v in silver_customer_rows(raw, d).items()}
        new = [k for k in cur if k not in open_versions]
        changed = [k for k in cur if k in open_versions and open_versions[k] != cur[k]]
        unchanged = [k for k in cur if k in open_versions and open_versions[k] == cur[k]]
        missing = [k for k in open_versions if k not in cur]
        g = got[d]
        assert (g.new_customers, g.changed, g.unchanged, g.missing) == (len(new), len(changed), len(unchanged), len(missing))
        assert g.name_changes == sum(1 for k in changed if open_versions[k][0] != cur[k][0])
        assert g.country_changes == sum(1 for k in changed if open_versions[k][1] != cur[k][1])
        assert g.segment_changes == sum(1 for k in changed if open_versions[k][2] != cur[k][2])
        open_versions.update(cur)


def test_land_order_exports_day(spark, sf01, raw):
    ds = "2026-01-03"
    out = pipeline.land_order_exports_day(spark, sf01, ds=ds, batch_id="b-test",
                                          ingested_at=dt.datetime(2026, 1, 3, 1, 2, 3)).toPandas()
    lines = spark.read.parquet(f"{sf01}/order_lines.parquet").toPandas()
    kept = lines[~lines.order_ts.str.startswith(ds)]
    new = out[out._batch_id == "b-test"]
    assert len(out) == len(kept) + len(new)
    expected_items = 0
    for f in raw["order_exports"]:
        canon, seen, ok = walk(f.pages)
        for n in seen:
            for o in canon[n].data or []:
                if o.order_ts is not None and o.order_ts[:10] == ds and o.items is not None:
                    expected_items += max(1, len(o.items))
    assert len(new) == expected_items
    assert (new.order_ts.str[:10] == ds).all()
    assert pd.Series(out[out._batch_id != "b-test"].order_ts.str[:10] != ds).all()


def test_partition_raw_orders_round_trip(spark, sf01):
    out = pipeline.partition_raw_orders(spark, sf01)
    raw_lines = spark.read.parquet(f"{sf01}/order_lines.parquet")
    assert out.count() == raw_lines.count()
    cols = [c for c in raw_lines.columns]
    assert sorted(map(repr, out.select(*cols).collect())) == sorted(map(repr, raw_lines.collect()))
    day = out.where("order_date = '2025-11-15'").drop("order_date")
    assert sorted(map(repr, day.collect())) == sorted(
        map(repr, raw_lines.where(raw_lines.order_ts.startswith("2025-11-15")).collect()))
