"""Daily loads of the lake: landing, cleaning, snapshots, publishing and checks.

`DailyLoad` runs one day or an inclusive range of days. The export files are read once for
the whole range; then each day's orders are put in place, one day after the other. Tables that
hold the state of one day only (raw and clean customers and products, dimensions, the check
report) are written for the last day of a range, since later days replace them.

The journal records every finished step of a day, and the day once all are done. Each step
gives the same tables when it runs again, and the lake finishes writes that were stopped
half-way, so a run that ended at any point continues where it stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.cleaning import day_text
from bazaar.jobs.context import RetailTables
from bazaar.plans import checks, gold, history, silver
from bazaar.sinks.history_log import HistoryLog
from bazaar.sinks.lake import DAY, FACT, RAW_ORDERS, SILVER_ORDERS, Lake
from bazaar.session import materialize
from bazaar.sources import exports as X

LINEAGE_COLUMNS = ("_batch_id", "_ingested_at", "_source_name")
RAW_ORDER_COLUMNS = (*LINEAGE_COLUMNS, "order_id", "customer_id", "order_ts", "status",
                     "currency", "product_id", "quantity", "unit_price")
LOCAL_ZONE = "Asia/Baku"


@dataclass(frozen=True)
class LandingSpec:
    file_type: str        # csv or json
    source: str           # one of SOURCES[file_type]
    target_table: str


RATES_TABLE = "raw_rates"
VIOLATIONS = "fact_violations"
SOURCES = {"csv": ("customer_extracts", "product_extracts"), "json": ("order_exports",)}
DEFAULT_SPECS = (
    LandingSpec("csv", "customer_extracts", "raw_customers"),
    LandingSpec("csv", "product_extracts", "raw_products"),
    LandingSpec("json", "order_exports", RAW_ORDERS),
)


def check_specs(specs) -> None:
    """Reject a landing list with an unknown file type or source before anything is written."""
    for s in specs:
        if s.file_type not in SOURCES:
            raise ValueError(f"unknown file_type {s.file_type!r} for {s.target_table}")
        if s.source not in SOURCES[s.file_type]:
            raise FileNotFoundError(f"no {s.file_type} source {s.source!r} for {s.target_table}")


def local_now() -> dt.datetime:
    """Wall-clock time in the lake's local zone, without the zone (lineage stamps)."""
    return dt.datetime.now(ZoneInfo(LOCAL_ZONE)).replace(tzinfo=None, microsecond=0)


def wall_clock(value) -> Column:
    """A zoneless timestamp literal from a naive datetime or its text, passed as
    text so that neither the Python nor the session time zone shifts it."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def lineage(df: DataFrame, batch_id: str, ingested_at, source) -> DataFrame:
    """Prepend _batch_id, _ingested_at and _source_name (a literal or a column)."""
    src = source if not isinstance(source, str) else F.lit(source)
    return df.select(F.lit(batch_id).alias("_batch_id"), wall_clock(ingested_at).alias("_ingested_at"),
                     src.alias("_source_name"), *df.columns)


def days_between(start, end) -> list[str]:
    a, b = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    return [str(a + dt.timedelta(days=i)) for i in range((b - a).days + 1)]


# -- landing ---------------------------------------------------------------------

def land_extract(extracts: DataFrame, columns, ds, batch_id, ingested_at, source_name) -> DataFrame:
    rows = silver.file_rows(extracts, columns, ds).drop("extract_date")
    return lineage(rows, batch_id, ingested_at, source_name)


def export_rows_of_days(exports: DataFrame, days, batch_id, ingested_at) -> DataFrame:
    """Items of the orders of `days` (by the first ten characters of order_ts) in
    every export file, with lineage; _source_name is the export file."""
    orders = X.export_orders(exports).where(day_text("order_ts").isin([str(d) for d in days]))
    items = X.flatten_items(orders)
    return lineage(items.select(*RAW_ORDER_COLUMNS[3:], F.col("export_file").alias("_src")),
                   batch_id, ingested_at, F.col("_src")).drop("_src")


def days_with_orders(exports: DataFrame, days) -> list[str]:
    """Those of `days` for which the export files hold an order."""
    found = X.export_orders(exports).select(day_text("order_ts").alias("day")).where(F.col("day").isin(days)).distinct()
    return sorted(r.day for r in found.collect())


def with_order_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn(DAY, day_text("order_ts").cast("date"))


def stamped(df: DataFrame, name: str, run_ts) -> DataFrame:
    return df.withColumn(name, F.lit(run_ts).cast("timestamp"))


class DailyLoad:
    """Loads days from raw tables (a tables folder or a RetailTables, e.g. one
    built over delivered files) into the lake at `lake_root`."""

    def __init__(self, spark: SparkSession, tables: str | RetailTables, lake_root: str):
        self.spark = spark
        self.tables = tables if isinstance(tables, RetailTables) else RetailTables(spark, tables)
        self.lake = Lake(spark, lake_root)
        self.lake.recover()
        self._days_ahead = frozenset()
        self.customer_log = HistoryLog(self.lake, "snap_customers", "customer_id", history.CUSTOMER_CHECKED)
        self.product_log = HistoryLog(self.lake, "snap_products", "product_id", history.PRODUCT_CHECKED)

    # -- prior state ------------------------------------------------------------
    def adopt_existing(self, history_before) -> None:
        """Start a lake from existing raw order lines: the raw order table becomes
        one folder per order day and its clean and fact layers are built for
        every day; histories are replayed over the extract days before
        `history_before`. A lake that was started this way before stays as it is."""
        if self.lake.noted("start", "adopted"):
            return
        t, lake = self.tables, self.lake
        run_ts = dt.datetime.now(dt.timezone.utc)
        lake.replace_as_stored(RAW_ORDERS, with_order_date(t.order_lines))
        raw = lake.read(RAW_ORDERS)
        clean = silver.silver_orders(raw.drop(DAY), by_day=True, count=raw.count())
        lake.replace(SILVER_ORDERS, stamped(clean, "_ingested_silver", run_ts), DAY, clustered=True)
        fact = gold.fact_order_items(lake.read(SILVER_ORDERS).select(*silver.ORDER_COLUMNS), t.rates)
        lake.replace_as_stored(FACT, stamped(fact, "_ingested_gold", run_ts))
        before = F.col("extract_date") < F.lit(str(history_before)).cast("date")
        self.customer_log.add(t.silver_customers_by_day.where(before))
        self.product_log.add(t.silver_products_by_day.where(before))
        lake.note("start", "adopted")

    # -- the run ----------------------------------------------------------------
    def land_all(self, ds, specs=DEFAULT_SPECS) -> DataFrame:
        """Land every spec for day ds, then the rates; one row per target with the
        rows landed. An unknown file type or source fails before anything is written."""
        check_specs(specs)
        counts = [(s.target_table, s.file_type, self._land(s, [ds], str(uuid.uuid4()), local_now())) for s in specs]
        counts.append((RATES_TABLE, "json", self.land_rates(str(uuid.uuid4()), local_now())))
        return self.spark.createDataFrame(counts, "target_table string, file_type string, rows_landed bigint")

    def _land(self, spec: LandingSpec, days, batch_id, at) -> int:
        t, lake, ds = self.tables, self.lake, days[-1]
        if spec.file_type == "csv":
            columns = {"customer_extracts": silver.CUSTOMER_FILE_COLUMNS, "product_extracts": silver.PRODUCT_FILE_COLUMNS}
            rows = land_extract(t.raw(spec.source), columns[spec.source], ds, batch_id, at, f"{spec.source}/{ds}")
            lake.replace(spec.target_table, rows, required=f"no {spec.source} file for {ds}")
            return lake.read(spec.target_table).count()
        new = export_rows_of_days(t.order_exports, days, batch_id, at)
        staged = with_order_date(new)
        # a day with new rows is replaced; a day without any keeps its rows
        lake.replace_days(spec.target_table, staged)
        return lake.read_days(spec.target_table, days).where(F.col("_batch_id") == batch_id).count()

    def land_rates(self, batch_id, at) -> int:
        rates = self.tables.rates.select(
            F.lit(batch_id).alias("_batch_id"), wall_clock(at).alias("_ingested_at"),
            "_source_name", "currency_code", "rate_from_azn", "rate_to_azn")
        self.lake.replace(RATES_TABLE, rates, required="the newest rates response holds no rate")
        return self.lake.read(RATES_TABLE).count()

    def run(self, start, end=None) -> DataFrame:
        """Load days start..end (inclusive) but for those recorded as done; returns the fact rows of
        all these days."""
        days = days_between(start, end or start)
        published = self.lake.last_noted("checked") >= days[-1]  # else the last day's own tables are still missing
        pending = [d for d in days if not (self.lake.noted(d) and (published or d != days[-1]))]
        if pending:
            orders = self._orders_ahead if self._days_ahead.issuperset(pending) else self._exported(pending)
            for day in pending:
                self._run_day(day, orders, last=day == pending[-1])
        return self.lake.read_days(FACT, days)

    def read_ahead(self, days) -> None:
        """Read the export files once for all runs of `days` that follow."""
        self._orders_ahead, self._days_ahead = self._exported(days), frozenset(days)

    def _exported(self, days) -> DataFrame:
        rows = export_rows_of_days(self.tables.order_exports, days, str(uuid.uuid4()), local_now())
        return materialize(with_order_date(rows))

    def _run_day(self, day: str, orders: DataFrame, last: bool) -> None:
        """The steps of a day that the journal does not hold yet, in order."""
        day_orders = orders.where(F.col(DAY) == F.lit(day).cast("date"))
        steps = [
            ("files", lambda: self._land_files(day), last),
            ("orders", lambda: self.lake.replace_days(RAW_ORDERS, day_orders), True),  # without orders the day keeps its rows
            ("rates", lambda: self.land_rates(str(uuid.uuid4()), local_now()), last or not self.lake.exists(RATES_TABLE)),
            ("clean_files", self._clean_files, last),
            ("clean_orders", lambda: self._clean_day(day), True),
            ("snapshots", lambda: self._add_snapshots(day), True),
            ("dimensions", self._publish_dimensions, last),
            ("fact", lambda: self._publish_fact(day), True),
            ("violations", lambda: self._find_violations([day]), last or self.lake.exists("dim_customer")),
            ("checked", self._report_checks, last),
        ]
        for name, step, due in steps:
            if due and not self.lake.noted(day, name):
                step()
                self.lake.note(day, name)
        self.lake.note(day)

    def _land_files(self, day) -> None:
        for spec in DEFAULT_SPECS[:2]:
            self._land(spec, [day], str(uuid.uuid4()), local_now())

    def _clean_orders(self, days) -> DataFrame:
        lines = self.lake.read_days(RAW_ORDERS, days).drop(DAY)
        return silver.silver_orders(lines, count=lines.count())

    def _clean_files(self) -> None:
        self.clean_file("customers", silver.silver_customers, silver.CUSTOMER_COLUMNS)
        self.clean_file("products", silver.silver_products, silver.PRODUCT_COLUMNS)

    def clean_file(self, name: str, clean, columns) -> DataFrame:
        """Replace a clean table by what its raw table gives, stamped with the time of this run and
        that at which the raw file was landed."""
        raw = self.lake.read(f"raw_{name}")
        rows = stamped(clean(raw, by=()).select(*columns), "_ingested_silver", dt.datetime.now(dt.timezone.utc))
        self.lake.replace(f"silver_{name}", rows.withColumn("bronze_ingested_at", wall_clock(raw.select(F.max("_ingested_at")).first()[0])))
        return self.lake.read(f"silver_{name}").select(*columns)

    def _clean_day(self, *days) -> None:
        clean = stamped(self._clean_orders(days), "_ingested_silver", dt.datetime.now(dt.timezone.utc))
        self.lake.upsert_days(SILVER_ORDERS, clean, "order_item_key", days)

    def _add_snapshots(self, day) -> None:
        """Log the day's customers and products, and what stored later days changed after them."""
        for log, states in ((self.customer_log, self.tables.silver_customers_by_day), (self.product_log, self.tables.silver_products_by_day)):
            days = [day, *(d for d in log.days() if d > day)]
            log.add(states.where(F.col("extract_date").isin([F.lit(d).cast("date") for d in days])))

    def _publish_dimensions(self) -> None:
        self.lake.replace("dim_customer", history.dim_customer(self.customer_log.read()))
        self.lake.replace("dim_product", history.dim_product(self.product_log.read()))

    def _publish_fact(self, *days) -> None:
        """Convert the clean items that the days' raw orders give, and upsert them by key."""
        fact = gold.fact_order_items(self._clean_orders(days), self.lake.read(RATES_TABLE))
        self.lake.upsert_days(FACT, stamped(fact, "_ingested_gold", dt.datetime.now(dt.timezone.utc)), "order_item_key", days)

    def _find_violations(self, days) -> None:
        """Check the fact rows of `days`, and of all others that no check has seen."""
        lake = self.lake
        unseen = set(lake.stored_days(FACT)) - set(lake.stored_days(VIOLATIONS))
        fact = lake.read_days(FACT, sorted(unseen.union(days)), undated=True)
        lake.replace_days(VIOLATIONS, checks.day_violations(fact, lake.read("dim_customer")))

    def _report_checks(self) -> None:
        """A failing check is reported; the fact stays published."""
        self.lake.replace("check_report", checks.report_of(self.lake.read(VIOLATIONS), self.lake.read("dim_customer")))

    def reload(self, days, exports: DataFrame) -> DataFrame:
        """Run the order steps of finished days again from `exports`; other days stay
        untouched. Returns the fact rows of `days`; `added` marks keys that are new."""
        lake = self.lake
        known = materialize(lake.read_days(FACT, days).select("order_item_key"))
        lake.replace_days(RAW_ORDERS, with_order_date(export_rows_of_days(exports, days, str(uuid.uuid4()), local_now())))
        self._clean_day(*days)
        self._publish_fact(*days)
        self._find_violations(days)
        self._report_checks()
        return lake.read_days(FACT, days).join(known.withColumn("_known", F.lit(True)), "order_item_key", "left").withColumn(
            "added", F.col("_known").isNull()).drop("_known")
