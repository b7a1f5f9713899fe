"""Paged JSON order exports.

An export file holds `pages`; each page has a number, the number of the next
page (NULL on the last) and `data`, a list of orders with nested `items`.
Which pages count is decided per file by following `next_page` from page 1,
where the first entry of a repeated page number is the page. The walk runs
inside each row with higher-order functions, so files are processed in
parallel and no file is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_FIELDS = ("order_id", "customer_id", "order_ts", "status", "currency")
ITEM_FIELDS = ("product_id", "quantity", "unit_price")

EXPORT_SCHEMA = (
    "export_file string, exported_at timestamp_ntz, pages array<struct<page:bigint, "
    "next_page:bigint, data:array<struct<order_id:string, customer_id:string, "
    "order_ts:string, status:string, currency:string, items:array<struct<"
    "product_id:string, quantity:string, unit_price:string>>>>>>"
)


def read_order_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON documents ({"pages": [...]}) as one row per file.

    A multi-line document is parsed by one task, so scale comes from many files.
    """
    schema = EXPORT_SCHEMA.split(", ", 2)[2]
    return (
        spark.read.schema(schema).json(path, multiLine=True)
        .select(
            F.col("_metadata.file_path").alias("export_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
            "pages",
        )
    )


def _walk(canon: Column) -> Column:
    """Follow next_page from page 1 over the canonical pages.

    Returns struct(visited array<bigint>, ok boolean): the pages reached in chain
    order, and whether the chain ended cleanly (no missing page 1, no link to an
    absent number, no page reached twice).
    """
    nums = F.transform(canon, lambda p: p["page"])
    nxt = F.map_from_arrays(nums, F.transform(canon, lambda p: p["next_page"]))
    start = F.struct(
        F.when(F.size(canon) > 0, F.lit(1).cast("bigint")).alias("cur"),
        F.array().cast("array<bigint>").alias("visited"),
        F.lit(True).alias("ok"),
    )

    def step(acc, _):
        cur = acc["cur"]
        known = F.coalesce(F.array_contains(nums, cur), F.lit(False))
        seen = F.coalesce(F.array_contains(acc["visited"], cur), F.lit(False))
        fault = F.struct(
            F.lit(None).cast("bigint").alias("cur"), acc["visited"].alias("visited"),
            F.lit(False).alias("ok"),
        )
        advance = F.struct(
            F.try_element_at(nxt, cur).alias("cur"),
            F.array_append(acc["visited"], cur).alias("visited"),
            F.lit(True).alias("ok"),
        )
        return F.when(cur.isNull(), acc).when(~known | seen, fault).otherwise(advance)

    walked = F.aggregate(F.sequence(F.lit(0), F.size(canon)), start, step)
    return F.struct(walked["visited"].alias("visited"), walked["ok"].alias("ok"))


def with_page_chain(exports: DataFrame) -> DataFrame:
    """Adds `canon` (first entry of each page number, in file order) and `chain`."""
    nums_all = F.transform("pages", lambda p: p["page"])
    canon = F.coalesce(
        F.filter("pages", lambda p, i: F.coalesce(F.array_position(nums_all, p["page"]) == i + 1, F.lit(False))),
        F.array().cast("array<struct<page:bigint,next_page:bigint,data:array<struct<order_id:string,"
                       "customer_id:string,order_ts:string,status:string,currency:string,items:array<"
                       "struct<product_id:string,quantity:string,unit_price:string>>>>>>"),
    )
    return exports.withColumn("canon", canon).withColumn("chain", _walk(F.col("canon")))


def reached_pages(exports: DataFrame, strict: bool = True) -> DataFrame:
    """One row per reached page: export_file, exported_at, page, its place on the page chain, data.

    strict: a broken or looping chain fails the job.
    """
    chained = with_page_chain(exports)
    if strict:
        chained = chained.withColumn(
            "chain",
            F.when(~F.col("chain.ok"), F.raise_error(F.concat(
                F.lit("broken or looping page chain in "), F.col("export_file"))))
            .otherwise(F.col("chain")),
        )
    reached = F.filter("canon", lambda p: F.array_contains(F.col("chain.visited"), p["page"]))
    return (
        chained.select("export_file", "exported_at", "chain.visited", F.explode(reached).alias("p"))
        .select("export_file", "exported_at", F.col("p.page").alias("page"),
                F.array_position("visited", F.col("p.page")).alias("page_place"), F.col("p.data").alias("data"))
    )


def export_orders(exports: DataFrame, strict: bool = True, skip_null_ts: bool = True) -> DataFrame:
    """One row per order entry of a reached page (repeats kept), with `items`."""
    orders = (
        reached_pages(exports, strict)
        .select("export_file", "exported_at", "page", F.explode("data").alias("o"))
        .select("export_file", "exported_at", "page", *[F.col(f"o.{c}").alias(c) for c in ORDER_FIELDS],
                F.col("o.items").alias("items"))
    )
    if skip_null_ts:
        orders = orders.where(F.col("order_ts").isNotNull())
    return orders


def delivered_items(exports: DataFrame) -> DataFrame:
    """One row per item of every reached order with a time, and where the file delivers the
    order: the page's place on its chain and the order's place on the page."""
    orders = (
        reached_pages(exports)
        .select("export_file", "exported_at", "page_place", F.posexplode("data").alias("order_place", "o"))
        .select("export_file", "exported_at", "page_place", "order_place",
                *[F.col(f"o.{c}").alias(c) for c in ORDER_FIELDS], F.col("o.items").alias("items"))
    )
    return flatten_items(orders.where(F.col("order_ts").isNotNull()))


def flatten_items(orders: DataFrame) -> DataFrame:
    """One row per item with the order fields repeated. NULL items give no row; an
    empty list gives one row with NULL item fields."""
    return (
        orders.where(F.col("items").isNotNull())
        .select(*[c for c in orders.columns if c != "items"], F.explode_outer("items").alias("it"))
        .select(*[c for c in orders.columns if c != "items"], *[F.col(f"it.{c}").alias(c) for c in ITEM_FIELDS])
    )


def flatten_all_exports(exports: DataFrame) -> DataFrame:
    """Every reachable order of every export file flattened to items, all days at once."""
    return flatten_items(export_orders(exports)).select(
        "export_file", "page", *ORDER_FIELDS, *ITEM_FIELDS
    )


def export_day(export_file: Column) -> Column:
    """The yyyy-MM-dd date that is a directory in an export file path."""
    return F.regexp_extract(export_file, r"/(\d{4}-\d{2}-\d{2})/", 1).cast("date")


def export_page_audit(exports: DataFrame) -> DataFrame:
    """Per export file: page totals, chain reach, repeats, empty pages, chain health."""
    chained = with_page_chain(exports)
    pages = F.coalesce(F.col("pages"), F.array())
    nums_all = F.transform(pages, lambda p: p["page"])
    reached = F.filter("canon", lambda p: F.array_contains(F.col("chain.visited"), p["page"]))
    distinct_nums = F.array_distinct(F.filter(nums_all, lambda n: n.isNotNull()))
    repeated = F.filter(distinct_nums, lambda n: F.size(F.filter(nums_all, lambda m: m == n)) > 1)
    return chained.select(
        "export_file",
        F.size(pages).cast("int").alias("pages_total"),
        F.size(F.array_distinct("chain.visited")).cast("int").alias("pages_reached"),
        (F.size(pages) - F.size(reached)).cast("int").alias("pages_unreached"),
        F.size(repeated).cast("int").alias("repeated_numbers"),
        F.size(F.filter(reached, lambda p: p["data"].isNull())).cast("int").alias("pages_without_data"),
        F.aggregate(reached, F.lit(0).cast("bigint"),
                    lambda acc, p: acc + F.coalesce(F.size(p["data"]), F.lit(0)).cast("bigint"))
        .alias("orders_reached"),
        F.col("chain.ok").alias("chain_ok"),
    )
