"""Streaming order loads.

Sources are file streams: every new export file (or landed order-line file)
is picked up once, and the stream's checkpoint records which files were
processed. Micro-batches are applied with `foreachBatch` as keyed upserts
into day-partitioned lake tables; an upsert is idempotent, so a batch that is
replayed after a failure leaves the same tables and nothing is counted twice.
Late orders land in their own order day, however late they arrive; there is
no watermark because an item key may legitimately arrive at any time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.functions.cleaning import day_text
from bazaar.functions.money import line_value, revenue_sum
from bazaar.plans import gold, profiling, silver
from bazaar.session import is_folder, materialize
from bazaar.sinks.lake import DAY, FACT, SILVER_ORDERS, Lake
from bazaar.sources import exports as X

ORDER_LINES_SCHEMA = (
    "_batch_id string, _ingested_at timestamp_ntz, _source_name string, order_id string, customer_id string, "
    "order_ts string, status string, currency string, product_id string, quantity string, unit_price string"
)
DAILY_REVENUE = "daily_revenue"


@dataclass(frozen=True)
class FileSource:
    """A folder of arriving files; `pattern` selects file names, or names a folder
    of part files within it, and `files_per_batch` bounds how many new files one micro-batch takes."""
    folder: str
    pattern: str | None = None
    files_per_batch: int | None = None


def _file_stream(spark: SparkSession, schema: str, source: FileSource) -> DataFrame:
    reader = spark.readStream.schema(schema)
    folder = source.folder
    if source.pattern and is_folder(spark, f"{folder}/{source.pattern}"):
        folder = f"{folder}/{source.pattern}"
    elif source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    if source.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", source.files_per_batch)
    return reader.parquet(folder)


def export_stream(spark: SparkSession, source: FileSource) -> DataFrame:
    return _file_stream(spark, X.EXPORT_SCHEMA, source)


def order_line_stream(spark: SparkSession, source: FileSource) -> DataFrame:
    return _file_stream(spark, ORDER_LINES_SCHEMA, source)


def _touched_days(batch: DataFrame) -> list:
    # one value per order day present in the micro-batch (bounded by the calendar)
    return [r[0] for r in batch.select(DAY).distinct().collect()]


def _upsert(lake: Lake, table: str, batch: DataFrame) -> list:
    """Upsert items by key; returns the days they belong to. A key fixes every column of
    an item but one: a missing and a blank status share a key, and the blank one stays,
    whichever comes first. All other known keys are left as they are stored.

    `batch` has one row per key and its days together. The first batch becomes the table in one
    write; only later ones are kept beside it until they are worked in."""
    if not lake.exists(table):
        lake.replace(table, batch, DAY, clustered=True)
        return _touched_days(lake.read(table))
    with lake.passing(batch) as rows:
        days = _touched_days(rows)
        if not days:
            return days
        blank = rows.where("order_status = ''")
        if not blank.isEmpty():
            missing = lake.read_days(table, days, undated=None in days).where("order_status IS NULL").select("order_item_key")
            mended = materialize(blank.join(missing, "order_item_key", "left_semi"))
            if not mended.isEmpty():
                lake.upsert_days(table, mended, "order_item_key", _touched_days(mended))
        lake.insert_new_keys(table, rows, "order_item_key", days)
    return days


def upsert_clean_items(lake: Lake, items: DataFrame) -> list:
    """Clean raw items (no day filter) and upsert them by key; returns the days they belong to."""
    return _upsert(lake, SILVER_ORDERS, silver.silver_orders(items, by_day=True))


def _stored(lake: Lake, table: str, empty: DataFrame) -> DataFrame:
    """A table of the lake, or `empty` as long as no item came in."""
    if not lake.exists(table):
        return empty
    # a table without any dated row does not tell the type of its day
    return lake.read(table).select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in empty.schema))


def _no_items(spark: SparkSession) -> DataFrame:
    return silver.silver_orders(spark.createDataFrame([], ORDER_LINES_SCHEMA))


def _day_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
        revenue_sum(line_value()).alias("revenue_azn"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def exports_to_silver(spark: SparkSession, exports_source: FileSource, lake: Lake, checkpoint: str) -> DataFrame:
    """Upsert the clean items of every newly arrived export file; returns the clean
    order table once all available files are processed."""
    def apply(batch: DataFrame, _batch_id: int) -> None:
        upsert_clean_items(lake, X.flatten_items(X.export_orders(batch)))

    q = (export_stream(spark, exports_source).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return _stored(lake, SILVER_ORDERS, _no_items(spark))


def order_lines_to_fact(spark: SparkSession, lines_source: FileSource, rates: DataFrame, lake: Lake, checkpoint: str,
                        ) -> DataFrame:
    """Clean, convert and upsert newly landed raw order items into the fact."""
    def apply(batch: DataFrame, _batch_id: int) -> None:
        _upsert(lake, FACT, gold.fact_order_items(silver.silver_orders(batch, by_day=True), rates))

    q = (order_line_stream(spark, lines_source).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return _stored(lake, FACT, gold.fact_order_items(_no_items(spark), rates))


def daily_revenue_from_exports(spark: SparkSession, exports_source: FileSource, rates: DataFrame, lake: Lake,
                               checkpoint: str) -> DataFrame:
    """Keep daily AZN revenue current. Each batch adds its items to the clean order table,
    where an item key counts once, and sums the days it touches anew from there. A batch
    that is replayed after a stop, between its two writes too, gives the same totals."""
    def apply(batch: DataFrame, _batch_id: int) -> None:
        days = upsert_clean_items(lake, X.flatten_items(X.export_orders(batch)))
        if not days:
            return
        stored = lake.read_days(SILVER_ORDERS, days, undated=None in days).select(*silver.ORDER_COLUMNS)
        lake.replace_days(DAILY_REVENUE, _day_totals(gold.fact_order_items(stored, rates)))

    q = (export_stream(spark, exports_source).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return _stored(lake, DAILY_REVENUE, _day_totals(gold.fact_order_items(_no_items(spark), rates)))


def late_orders_from_exports(spark: SparkSession, exports_source: FileSource, out_path: str,
                             checkpoint: str) -> DataFrame:
    """Append one row per late order entry to a Parquet file sink (exactly once
    through the sink's log), then count per (export day, order day)."""
    entries = X.export_orders(export_stream(spark, exports_source)).select(
        X.export_day(F.col("export_file")).alias("export_day"),
        day_text("order_ts").cast("date").alias("order_day"),
        "order_id", F.coalesce(F.size("items"), F.lit(0)).alias("_items"),
    ).where(F.col("order_day") != F.col("export_day"))
    q = (entries.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return profiling.late_order_counts(spark.read.parquet(out_path))


def status_counts_from_lines(spark: SparkSession, lines_source: FileSource, out_path: str,
                             checkpoint: str) -> DataFrame:
    """Distinct orders per clean status, kept in the stream's state store: each
    (status, order) pair is remembered once, so re-arriving orders are not
    counted again. The complete result replaces the output table each batch."""
    clean = silver.keyed_items(order_line_stream(spark, lines_source)).select(
        "order_status", "order_id")
    counts = clean.dropDuplicates(["order_status", "order_id"]).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("unique_orders"))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    q = (counts.writeStream.outputMode("complete").foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(out_path)
