"""Jobs that write the lake. Each runs in a fresh lake folder under the shared
work folder (`spark.checkpoint.dir`), reads the raw tables of `tables_dir`,
performs its writes and returns what the job reports."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.jobs.context import RetailTables
from bazaar.plans import checks, deliveries, gold, history, reports, silver
from bazaar.plans.landing import FileSpec, land_files, landed_profile
from bazaar.plans.pipeline import (
    DEFAULT_SPECS, RATES_TABLE, RAW_ORDER_COLUMNS, DailyLoad, LandingSpec, check_specs, days_between,
    days_with_orders, export_rows_of_days,
    land_extract, local_now, stamped, wall_clock, with_order_date,
)
from bazaar.plans.stored_reports import StoredReports
from bazaar.sinks.lake import DAY, FACT, RAW_ORDERS, SILVER_ORDERS, Lake
from bazaar.session import materialize, new_work_dir


def _load(spark, tables_dir, label) -> DailyLoad:
    return DailyLoad(spark, tables_dir, new_work_dir(spark, label))


def _newest_day(spark, tables_dir):
    return RetailTables(spark, tables_dir).last_extract_date


def _first_day(spark, tables_dir):
    return RetailTables(spark, tables_dir).customer_extracts.agg(F.min("extract_date")).first()[0]


def land_customer_extract(spark: SparkSession, tables_dir: str, ds=None, batch_id=None, ingested_at=None,
                          source_name=None) -> DataFrame:
    """Land day ds's customer file in the raw customer table, replacing it."""
    load = _load(spark, tables_dir, "land-customers")
    ds = ds or _newest_day(spark, tables_dir)
    rows = land_extract(load.tables.customer_extracts, silver.CUSTOMER_FILE_COLUMNS, ds, batch_id or str(uuid.uuid4()),
                        ingested_at or local_now(), source_name or f"customer_extracts/{ds}")
    load.lake.replace("raw_customers", rows, required=f"no customer file for {ds}")
    return load.lake.read("raw_customers")


def land_product_extract(spark: SparkSession, tables_dir: str, ds=None, batch_id=None, ingested_at=None,
                         source_name=None) -> DataFrame:
    """Land day ds's product file in the raw product table, replacing it."""
    load = _load(spark, tables_dir, "land-products")
    ds = ds or _newest_day(spark, tables_dir)
    rows = land_extract(load.tables.product_extracts, silver.PRODUCT_FILE_COLUMNS, ds, batch_id or str(uuid.uuid4()),
                        ingested_at or local_now(), source_name or f"product_extracts/{ds}")
    load.lake.replace("raw_products", rows, required=f"no product file for {ds}")
    return load.lake.read("raw_products")


def land_fx_rates(spark: SparkSession, tables_dir: str, batch_id=None, ingested_at=None) -> DataFrame:
    """Land the newest rate response as one row per currency in the rates table, replacing it."""
    load = _load(spark, tables_dir, "land-rates")
    load.land_rates(batch_id or str(uuid.uuid4()), ingested_at or local_now())
    return load.lake.read(RATES_TABLE)


def partition_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw order lines as one folder per order day and read them back."""
    lake = Lake(spark, new_work_dir(spark, "raw-orders"))
    lines = RetailTables(spark, tables_dir).order_lines
    lake.replace(RAW_ORDERS, with_order_date(lines), DAY)
    return lake.read(RAW_ORDERS).select(*RAW_ORDER_COLUMNS, DAY)


def land_order_exports_day(spark: SparkSession, tables_dir: str, ds=None, batch_id=None,
                           ingested_at=None) -> DataFrame:
    """Replace day ds of the raw order table (starting as order_lines) with the
    items of day ds's orders from every export file."""
    load = _load(spark, tables_dir, "land-orders")
    ds = ds or _newest_day(spark, tables_dir)
    load.lake.replace(RAW_ORDERS, with_order_date(load.tables.order_lines), DAY)
    new = export_rows_of_days(load.tables.order_exports, [ds], batch_id or str(uuid.uuid4()),
                              ingested_at or local_now())
    load.lake.replace_days(RAW_ORDERS, with_order_date(new))
    return load.lake.read(RAW_ORDERS).select(*RAW_ORDER_COLUMNS)


def land_all_sources(spark: SparkSession, tables_dir: str, ds=None, specs=DEFAULT_SPECS) -> DataFrame:
    """Land customer and product files, order exports and then rates for day ds; rows landed per target."""
    specs = [s if isinstance(s, LandingSpec) else LandingSpec(**s) for s in specs]
    check_specs(specs)
    load = _load(spark, tables_dir, "land-all")
    ds = ds or _newest_day(spark, tables_dir)
    load.lake.replace(RAW_ORDERS, with_order_date(load.tables.order_lines), DAY)
    return load.land_all(ds, specs)


def land_listed_files(spark: SparkSession, specs: Iterable[FileSpec], ds, lake_root: str | None = None) -> DataFrame:
    """Land every listed file, whatever its columns, in the raw table its spec names (in the lake
    at `lake_root`, else in a new one); one row per landed column with its rows, filled and distinct values."""
    lake, specs = Lake(spark, lake_root or new_work_dir(spark, "land-files")), list(specs)
    land_files(lake, specs, ds)
    return landed_profile(lake, specs)


def _clean_file(spark, tables_dir, ds, name, source, clean, columns) -> DataFrame:
    load = _load(spark, tables_dir, f"silver-{name}")
    ds = ds or load.tables.last_extract_date
    rows = land_extract(load.tables.raw(source), columns[0], ds, str(uuid.uuid4()), local_now(), f"{source}/{ds}")
    load.lake.replace(f"raw_{name}", rows)
    return load.clean_file(name, clean, columns[1])


def silver_customers_table(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Land day ds's customer file and replace the clean customer table with its clean rows,
    stamped with the run time and the time of landing."""
    columns = silver.CUSTOMER_FILE_COLUMNS, silver.CUSTOMER_COLUMNS
    return _clean_file(spark, tables_dir, ds, "customers", "customer_extracts", silver.silver_customers, columns)


def silver_products_table(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Land day ds's product file and replace the clean product table with its clean rows, stamped likewise."""
    columns = silver.PRODUCT_FILE_COLUMNS, silver.PRODUCT_COLUMNS
    return _clean_file(spark, tables_dir, ds, "products", "product_extracts", silver.silver_products, columns)


def silver_orders_all_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean order table for every day and write it partitioned by day."""
    lake = Lake(spark, new_work_dir(spark, "silver-orders"))
    run_ts = dt.datetime.now(dt.timezone.utc)
    clean = RetailTables(spark, tables_dir).silver_orders_by_day
    lake.replace(SILVER_ORDERS, stamped(clean, "_ingested_silver", run_ts), DAY, clustered=True)
    return lake.read(SILVER_ORDERS).select(*silver.ORDER_COLUMNS)


def fact_order_items_all_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the order item fact for every day and write it partitioned by order date."""
    lake = Lake(spark, new_work_dir(spark, "fact"))
    run_ts = dt.datetime.now(dt.timezone.utc)
    fact = RetailTables(spark, tables_dir).fact_by_day
    lake.replace(FACT, stamped(fact, "_ingested_gold", run_ts), DAY, clustered=True)
    return lake.read(FACT).select(*gold.FACT_COLUMNS)


def fact_newest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact from each order's newest delivery only, so that a corrected order
    does not count once more, and write it partitioned by order date."""
    t = RetailTables(spark, tables_dir)
    lake = Lake(spark, new_work_dir(spark, "fact-newest"))
    items = deliveries.newest_items(t.order_lines, t.order_exports, t.order_reexports)
    lake.replace(FACT, gold.fact_order_items(items, t.rates, "delivered_in"), DAY)
    return lake.read(FACT).select(*gold.FACT_COLUMNS, "delivered_in")


def silver_orders_day(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Clean day ds's raw order items and upsert them into the clean order table
    (holding every day's clean items before the run); returns the day's batch."""
    t = RetailTables(spark, tables_dir)
    ds = str(ds or t.last_extract_date)
    lake = Lake(spark, new_work_dir(spark, "silver-day"))
    run_ts = dt.datetime.now(dt.timezone.utc)
    lake.replace(SILVER_ORDERS, stamped(t.silver_orders_by_day, "_ingested_silver", run_ts), DAY, clustered=True)
    batch = stamped(silver.silver_orders(t.order_lines, ds), "_ingested_silver", run_ts)
    lake.upsert_days(SILVER_ORDERS, batch, "order_item_key", [ds])
    stored = lake.read_days(SILVER_ORDERS, [ds])
    return stored.join(batch.select("order_item_key"), "order_item_key", "left_semi").select(*silver.ORDER_COLUMNS)


def fact_order_items_day(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Convert day ds's clean items to AZN and upsert them into the fact table
    (holding every day's items before the run); returns the day's batch."""
    t = RetailTables(spark, tables_dir)
    ds = str(ds or t.last_extract_date)
    lake = Lake(spark, new_work_dir(spark, "fact-day"))
    run_ts = dt.datetime.now(dt.timezone.utc)
    lake.replace(FACT, stamped(t.fact_by_day, "_ingested_gold", run_ts), DAY, clustered=True)
    batch = stamped(gold.fact_order_items(silver.silver_orders(t.order_lines, ds), t.rates), "_ingested_gold", run_ts)
    lake.upsert_days(FACT, batch, "order_item_key", [ds])
    stored = lake.read_days(FACT, [ds])
    return stored.join(batch.select("order_item_key"), "order_item_key", "left_semi").select(*gold.FACT_COLUMNS)


def daily_run(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Run day ds end to end on a lake holding the state before ds; returns the
    fact rows of day ds afterwards."""
    ds = str(ds or _newest_day(spark, tables_dir))
    load = _load(spark, tables_dir, "daily")
    load.adopt_existing(history_before=ds)
    return load.run(ds).select(*gold.FACT_COLUMNS)


def backfill_range(spark: SparkSession, tables_dir: str, start=None, end=None, lake_root: str | None = None) -> DataFrame:
    """Load start..end (default: the first to the last extract day); returns the fact rows of
    those days. On a lake at `lake_root` that an earlier call left at any point, the rest is done."""
    start = str(start or _first_day(spark, tables_dir))
    end = str(end or _newest_day(spark, tables_dir))
    load = DailyLoad(spark, tables_dir, lake_root or new_work_dir(spark, "backfill"))
    load.adopt_existing(history_before=start)
    return load.run(start, end).select(*gold.FACT_COLUMNS)


def resume_backfill(spark: SparkSession, tables_dir: str, start=None, end=None, lake_root: str | None = None) -> DataFrame:
    """Finish a backfill on the lake at `lake_root` that ended early; without one, on a new lake
    on which a first call loads only the first day."""
    if lake_root is None:
        lake_root, start = new_work_dir(spark, "resume"), start or _first_day(spark, tables_dir)
        backfill_range(spark, tables_dir, start, start, lake_root)
    return backfill_range(spark, tables_dir, start, end, lake_root)


def lake_daily_reports(spark: SparkSession, tables_dir: str, start="2026-01-01", end="2026-01-05",
                       lake_root: str | None = None) -> DataFrame:
    """Run days in turn on one lake and report monthly revenue from its stored fact after
    each; `lake_root` names a lake that an earlier call left, else a new one is made.

    A day's report is written once, so later runs leave it as it is."""
    load = DailyLoad(spark, tables_dir, lake_root or new_work_dir(spark, "daily-reports"))
    lake, name = load.lake, "monthly_revenue_reports"
    days = [day for day in days_between(start, end) if day not in lake.versions(name)]
    if days:
        load.read_ahead(days)
    for day in days:
        load.run(day)
        wide = gold.fact_with_current_dims(lake.read(FACT), lake.read("dim_customer"), lake.read("dim_product"))
        lake.write_version(name, day, reports.monthly_revenue(wide))
    return lake.read(name).where(F.col("as_of").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).select(
        F.col("as_of").cast("date").alias("run_date"), "order_month", "category", "country_code", "total_revenue_azn", "total_orders")


def reload_corrected_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a backfill, run those of its days again for which later export files bring
    orders; returns the fact rows of these days and whether the reload added them."""
    load = _load(spark, tables_dir, "reload")
    start, end = str(_first_day(spark, tables_dir)), str(_newest_day(spark, tables_dir))
    load.adopt_existing(history_before=start)
    load.run(start, end)
    late = load.tables.order_reexports
    days = days_with_orders(late, days_between(start, end))
    return load.reload(days, load.tables.order_exports.unionByName(late)).select(*gold.FACT_COLUMNS, "added")


def renew_stored_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the four reports as stored tables and renew them with each day's correction files,
    counting every order as last delivered; all stored states of monthly revenue."""
    t, lake = RetailTables(spark, tables_dir), Lake(spark, new_work_dir(spark, "stored-reports"))
    for name, table in (("dim_customer", t.dim_customer), ("dim_product", t.dim_product), (RATES_TABLE, t.rates)):
        lake.replace(name, table)
    stored = StoredReports(lake, lake.read(RATES_TABLE), lake.read("dim_customer"), lake.read("dim_product"))
    landed = deliveries.landed_lines(t.order_lines).unionByName(deliveries.file_lines(t.order_exports))
    stored.start(deliveries.last_delivered_lines(landed, t.order_lines.count()))
    stored.store_reports(0)
    arrival = F.col("exported_at").cast("date")
    days = sorted(r[0] for r in t.order_reexports.select(arrival).distinct().collect())
    for number, day in enumerate(days, 1):
        stored.renew(deliveries.last_delivered_lines(deliveries.lines_of_files(t.order_reexports.where(arrival == F.lit(day)), 2)))
        stored.store_reports(number, day)
    return lake.read("monthly_revenue_reports").select(
        F.col("as_of").cast("int").alias("report_no"), "arrived_on", "order_month", "category", "country_code", "total_revenue_azn", "total_orders")


def _snapshot_step(spark, tables_dir, ds, name) -> DataFrame:
    """Log the changes of the extract days before ds, then those of day ds; the whole history."""
    load = _load(spark, tables_dir, f"snap-{name}")
    log, states = {"customers": (load.customer_log, load.tables.silver_customers_by_day),
                   "products": (load.product_log, load.tables.silver_products_by_day)}[name]
    day = F.lit(str(ds or load.tables.last_extract_date)).cast("date")
    log.add(states.where(F.col("extract_date") < day))
    log.add(states.where(F.col("extract_date") == day))
    return log.read()


def snapshot_customers_step(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Apply day ds's clean customers to the stored customer history."""
    return _snapshot_step(spark, tables_dir, ds, "customers")


def snapshot_products_step(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Apply day ds's clean products to the stored product history."""
    return _snapshot_step(spark, tables_dir, ds, "products")


def dim_customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the customer dimension table from the full customer history."""
    lake = Lake(spark, new_work_dir(spark, "dim-customer"))
    lake.replace("dim_customer", RetailTables(spark, tables_dir).dim_customer)
    return lake.read("dim_customer")


def dim_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the product dimension table from the full product history."""
    lake = Lake(spark, new_work_dir(spark, "dim-product"))
    lake.replace("dim_product", RetailTables(spark, tables_dir).dim_product)
    return lake.read("dim_product")


def data_checks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the six fact checks and write the report; the fact stays published
    whatever the outcome."""
    t = RetailTables(spark, tables_dir)
    lake = Lake(spark, new_work_dir(spark, "checks"))
    lake.replace("check_report", checks.check_report(t.fact, materialize(t.dim_customer.select("customer_id"))))
    return lake.read("check_report")


def rejected_order_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine of refused raw order items, one folder per order day."""
    lake = Lake(spark, new_work_dir(spark, "quarantine"))
    rejected = silver.rejected_order_lines(RetailTables(spark, tables_dir).order_lines)
    lake.replace("rejected_order_lines", rejected, "order_day")
    stored = lake.read("rejected_order_lines")
    return stored.select(*(stored[f.name].cast(f.dataType).alias(f.name) for f in rejected.schema))
