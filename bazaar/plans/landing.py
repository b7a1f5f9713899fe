"""Landing of any delivered file that a configuration lists, and a profile of what landed.

The raw table takes its columns from the file's own header, so files need not be known
beforehand. Every file is looked at before the first table is written: a run with an unknown
file type, a missing file or an unusable header changes nothing."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.plans.pipeline import LINEAGE_COLUMNS, RAW_ORDER_COLUMNS, export_rows_of_days, lineage, local_now, with_order_date
from bazaar.sinks.lake import Lake
from bazaar.sources.files import read_csv_with_header, read_order_pages

FILE_TYPES = ("csv", "json")


@dataclass(frozen=True)
class FileSpec:
    """One entry of the configuration. `file_name` is the path of a file, or of a folder or pattern
    of files that share a header."""

    file_type: str
    file_name: str
    target_table: str


def land_files(lake: Lake, specs: Iterable[FileSpec], ds) -> None:
    """Land every listed file in its raw table, lineage columns first.

    csv: a file with a header; its rows replace the table. json: paged order files, of which the
    orders of day ds replace that day in the table; without any the table stays as it is."""
    specs = list(specs)
    for spec in specs:
        if spec.file_type not in FILE_TYPES:
            raise ValueError(f"unknown file_type {spec.file_type!r} for {spec.target_table}")
    readers = {"csv": read_csv_with_header, "json": read_order_pages}
    files = [readers[spec.file_type](lake.spark, spec.file_name) for spec in specs]
    for spec, rows in zip(specs, files):
        taken = {c.lower() for c in rows.columns}.intersection(LINEAGE_COLUMNS)
        if taken:
            raise ValueError(f"{spec.file_name} has columns of its own named {', '.join(sorted(taken))}")
    for spec, rows in zip(specs, files):
        batch_id, at = str(uuid.uuid4()), local_now()
        if spec.file_type == "csv":
            lake.replace(spec.target_table, lineage(rows, batch_id, at, spec.file_name))
        else:
            lake.replace_days(spec.target_table, with_order_date(export_rows_of_days(rows, [ds], batch_id, at)))


def column_profile(table: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """column_name, position (from 1), rows, filled (values that are not NULL) and distinct_values
    of each column, from one pass over the table. Values are compared as text.

    Equal values are counted together before anything is shuffled, so neither a frequent
    value nor a wide table gathers in one task."""
    columns = list(columns or table.columns)
    values = F.array(*(F.col(f"`{c}`").cast("string") for c in columns))
    counted = table.select(F.posexplode(values).alias("place", "value")).groupBy("place", "value").agg(F.count("*").alias("n"))
    found = counted.groupBy("place").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values"))
    named = table.sparkSession.createDataFrame(list(enumerate(columns)), "place int, column_name string")
    return named.join(found, "place", "left").select(
        "column_name", (F.col("place") + 1).alias("position"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "filled", "distinct_values")))


def landed_profile(lake: Lake, specs: Iterable[FileSpec]) -> DataFrame:
    """`column_profile` of every target of `specs`, without lineage. Order tables without rows give none."""
    parts = []
    for spec in {s.target_table: s for s in specs}.values():
        table = lake.read(spec.target_table)
        own = RAW_ORDER_COLUMNS if spec.file_type == "json" else table.columns
        profile = column_profile(table, [c for c in own if c not in LINEAGE_COLUMNS])
        parts.append(profile.where(F.lit(spec.file_type == "csv") | (F.col("rows") > 0)).select(F.lit(spec.target_table).alias("target_table"), "*"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
