"""The clean (silver) layer: customers, products and order items.

Customer and product files are cleaned per extract day and reduced to one row
per id; order lines are validated, keyed by a hash of their content, typed and
reduced to one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.cleaning import (
    MONEY, as_decimal, clean_code, clean_id, clean_text, day_text, normalize_country,
    nullify_tokens, parse_mixed_date, parse_order_ts, to_money, to_quantity,
)
from bazaar.functions.keys import order_item_key
from bazaar.operators.dedup import desc_nulls_first, keep_first

CUSTOMER_FILE_COLUMNS = ("customer_id", "full_name", "country", "segment", "signup_date")
PRODUCT_FILE_COLUMNS = ("product_id", "product_name", "category", "unit_price", "currency")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "country_code", "customer_segment", "signup_date_ts")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_price", "currency_code")
ORDER_COLUMNS = ("order_item_key", "order_id", "customer_id", "product_id", "order_date", "order_ts",
                 "order_status", "currency_code", "quantity", "unit_price")
#: The columns of raw order lines that clean items are made of.
ORDER_LINE_COLUMNS = ("order_id", "customer_id", "order_ts", "status", "currency", "product_id", "quantity", "unit_price")
PLACEHOLDER_NAME = "DUPLICATE ROW"
#: Parts into which the orders of a day are dealt, so that no task holds a whole large day.
LOTS_A_DAY = 8
#: A task de-duplicates this many lines in a few hundred MB of memory.
LINES_A_TASK = 500_000


def file_rows(extracts: DataFrame, columns, ds=None) -> DataFrame:
    """Rows of a daily extract as a CSV reader delivers them: missing-value tokens
    become NULL. With ds, only that extract_date; otherwise every date."""
    rows = extracts if ds is None else extracts.where(F.col("extract_date") == F.lit(ds).cast("date"))
    return rows.select("extract_date", *[nullify_tokens(c).alias(c) for c in columns])


def clean_customers(raw: DataFrame) -> DataFrame:
    keep = [c for c in raw.columns if c not in CUSTOMER_FILE_COLUMNS]
    return raw.select(
        *keep,
        clean_id("customer_id").alias("customer_id"),
        clean_text("full_name").alias("customer_name"),
        normalize_country("country").alias("country_code"),
        clean_code("segment").alias("customer_segment"),
        parse_mixed_date("signup_date").alias("signup_date_ts"),
    )


def silver_customers(raw: DataFrame, by=("extract_date",)) -> DataFrame:
    """One clean row per customer id (per `by`): latest signup wins, NULL signup
    beating any date; ties by greatest name, country, segment (NULL first).
    Rows with NULL ids are dropped."""
    clean = clean_customers(raw).where(F.col("customer_id").isNotNull())
    order = [*desc_nulls_first("signup_date_ts"), *desc_nulls_first("customer_name"),
             *desc_nulls_first("country_code"), *desc_nulls_first("customer_segment")]
    cols = [*by, *CUSTOMER_COLUMNS]
    return keep_first(clean.select(*cols), [*by, "customer_id"], order).select(*cols)


def clean_products(raw: DataFrame) -> DataFrame:
    keep = [c for c in raw.columns if c not in PRODUCT_FILE_COLUMNS]
    return raw.select(
        *keep,
        clean_id("product_id").alias("product_id"),
        clean_text("product_name").alias("product_name"),
        clean_text("category").alias("category"),
        to_money("unit_price").alias("unit_price"),
        clean_code("currency").alias("currency_code"),
    )


def is_placeholder(name: Column) -> Column:
    return F.coalesce(F.upper(name) == F.lit(PLACEHOLDER_NAME), F.lit(False))


def silver_products(raw: DataFrame, by=("extract_date",)) -> DataFrame:
    """One valid clean row per product id (per `by`): placeholder rows lose to any
    other; then greatest name, category, price, currency (NULL first). Products
    whose winner has no positive price are dropped after the choice."""
    clean = clean_products(raw).where(F.col("product_id").isNotNull())
    order = [~is_placeholder(F.col("product_name")), *desc_nulls_first("product_name"),
             *desc_nulls_first("category"), *desc_nulls_first("unit_price"),
             *desc_nulls_first("currency_code")]
    cols = [*by, *PRODUCT_COLUMNS]
    winners = keep_first(clean.select(*cols), [*by, "product_id"], order).select(*cols)
    return winners.where(F.col("unit_price") > 0)


# -- order items -------------------------------------------------------------

def _q():
    return as_decimal("quantity")


def _p():
    return as_decimal("unit_price")


def rejection_reason() -> Column:
    """The first validity rule a raw order line breaks, NULL when it passes."""
    return (
        F.when(F.coalesce(_q() <= 0, F.lit(True)), F.lit("quantity"))
        .when(F.coalesce(_p() <= 0, F.lit(True)), F.lit("unit_price"))
        .when(F.col("order_id").isNull(), F.lit("order_id"))
        .when(F.col("product_id").isNull(), F.lit("product_id"))
        .when(F.col("customer_id").isNull(), F.lit("customer_id"))
        .when(clean_code("currency").isNull(), F.lit("currency"))
    )


def is_valid_line() -> Column:
    """Raw quantity and price above 0, order, product, customer and currency present."""
    return (
        (_q() > 0) & (_p() > 0) & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("customer_id").isNotNull() & clean_code("currency").isNotNull()
    )


def lines_of_day(lines: DataFrame, ds) -> DataFrame:
    """Raw lines whose order_ts text starts with day ds.

    The prefix test is bracketed by the string range [ds, next day), which holds
    every text starting with ds; Parquet can use that range against row-group
    statistics, so files grouped by day are read only where the day lies."""
    day = dt.date.fromisoformat(str(ds))
    nxt = str(day + dt.timedelta(days=1))
    ts = F.col("order_ts")
    return lines.where((ts >= F.lit(str(day))) & (ts < F.lit(nxt)) & (day_text("order_ts") == F.lit(str(day))))


def keyed_items(lines: DataFrame, *extra: str) -> DataFrame:
    """Valid raw lines keyed and typed (one row per raw line, repeats kept)."""
    valid = lines.where(is_valid_line())
    ts = parse_order_ts("order_ts")
    return valid.select(
        order_item_key("order_id", "customer_id", "order_ts", "status", "currency", "product_id",
                       _q(), _p()).alias("order_item_key"),
        clean_id("order_id").alias("order_id"),
        clean_id("customer_id").alias("customer_id"),
        clean_id("product_id").alias("product_id"),
        ts.cast("date").alias("order_date"),
        ts.alias("order_ts"),
        clean_code("status").alias("order_status"),
        clean_code("currency").alias("currency_code"),
        to_quantity("quantity").alias("quantity"),
        F.round(_p(), 2).cast(MONEY).alias("unit_price"),
        *extra,
    )


def spread(lines: DataFrame, count: int | None, *by) -> DataFrame:
    """`lines` hash-partitioned by the given columns. Of many lines (`count`, if known) no task gets much more than
    LINES_A_TASK, however well they compress."""
    tasks = -(-(count or 0) // LINES_A_TASK)
    return lines.repartition(tasks, *by) if tasks > lines.sparkSession.sparkContext.defaultParallelism else lines.repartition(*by)


def silver_orders(lines: DataFrame, ds=None, by_day: bool = False, count: int | None = None) -> DataFrame:
    """Clean order items, one row per order_item_key.

    Raw lines are hash-partitioned by order_id first and keyed after that, since keys hardly compress in
    a shuffle. That distribution satisfies the de-duplication (order_id is one of its keys) and
    every later per-order aggregate (order totals, distinct orders per group), so those need no
    shuffle of their own. Orders are small groups, so this never skews.

    With `by_day` rows are partitioned by order date and a share of its orders instead, for
    tables with a folder per day: these can be written as they are, without a second shuffle.
    Give the `count` of lines for large tables (see `spread`).
    """
    rows = (lines if ds is None else lines_of_day(lines, ds)).select(*ORDER_LINE_COLUMNS)
    if not by_day:
        return with_text_key(one_row_per_key(with_short_key(keyed_items(spread(rows, count, clean_id("order_id"))))))
    return clean_dealt(deal_by_day(rows.where(is_valid_line()), count))


def deal_by_day(lines: DataFrame, count: int | None = None) -> DataFrame:
    """Raw lines partitioned by order date (`_day`) and a share of its orders (`_lot`)."""
    lot = F.pmod(F.hash(clean_id("order_id")), F.lit(LOTS_A_DAY))
    return spread(lines.withColumns({"_day": parse_order_ts("order_ts").cast("date"), "_lot": lot}), count, "_day", "_lot")


def clean_dealt(dealt: DataFrame) -> DataFrame:
    """Clean items, one row per key, of lines that `deal_by_day` has placed; they stay where they are."""
    return with_text_key(one_row_per_key(with_short_key(keyed_items(dealt, "_day", "_lot")), "_day", "_lot").drop("_day", "_lot"))


def with_short_key(items: DataFrame) -> DataFrame:
    """Items with their key as 16 bytes: its 32 hex digits hardly compress in a shuffle."""
    return items.withColumn("order_item_key", F.unhex("order_item_key"))


def with_text_key(items: DataFrame) -> DataFrame:
    return items.withColumn("order_item_key", F.lower(F.hex("order_item_key")))


def one_row_per_key(items: DataFrame, *extra: str) -> DataFrame:
    """Clean items without repeats. Rows that share a key can differ only in a missing and
    a blank status; the blank one stays."""
    status = F.coalesce("order_status", F.lit("")).alias("_status")
    merged = items.groupBy(*(c for c in ORDER_COLUMNS if c != "order_status"), *extra, status).agg(
        F.max(F.col("order_status").isNotNull()).alias("_present"))
    return merged.withColumn("order_status", F.when(F.col("_present"), F.col("_status"))).select(*ORDER_COLUMNS, *extra)


def rejected_order_lines(lines: DataFrame) -> DataFrame:
    """Raw lines the clean layer refuses, repeats kept, with the first broken rule."""
    return (
        lines.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("_batch_id", day_text("order_ts").cast("date").alias("order_day"), "order_id",
                "customer_id", "order_ts", "product_id", "currency", "quantity", "unit_price", "reason")
    )
