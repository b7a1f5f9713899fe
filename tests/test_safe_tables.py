"""Table writes that fail, empty tables, and results on awkward rows."""

import pytest
from pyspark.sql import functions as F

from bazaar.functions.money import rounded_ratio
from bazaar.plans import silver
from bazaar.sinks.lake import Lake
from bazaar.streaming.orders import FileSource, order_line_stream


def test_a_failing_or_empty_write_leaves_the_old_table(spark, scratch):
    lake = Lake(spark, scratch)
    lake.replace("t", spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        lake.replace("t", spark.range(3).select(F.raise_error(F.lit("broken row")).cast("long").alias("id")))
    with pytest.raises(FileNotFoundError, match="no file"):
        lake.replace("t", spark.range(0), required="no file")
    assert lake.read("t").count() == 3


def test_an_empty_partitioned_table_can_be_read(spark, scratch):
    lake = Lake(spark, scratch)
    lake.replace("t", spark.range(0).withColumn("day", F.current_date()), "day")
    assert lake.read("t").columns == ["id", "day"] and lake.read("t").isEmpty()


def test_percentages_of_small_prices(spark):
    rows = spark.createDataFrame([("0.88", "1.09"), ("0.40", "0.50"), ("0.03", "0.01")], "old string, new string").select(
        *(F.col(c).cast("decimal(18,2)").alias(c) for c in ("old", "new")))
    found = rows.select(rounded_ratio((F.col("new") - F.col("old")) * 100, F.col("old")).cast("string")).collect()
    assert [r[0] for r in found] == ["23.86", "25.00", "-66.67"]


def test_missing_and_blank_status_share_one_row(spark):
    line = {"_batch_id": "b", "_source_name": "s", "order_id": "O1", "customer_id": "C1", "order_ts": "2026-01-01T10:00:00",
            "currency": "AZN", "product_id": "P1", "quantity": "1", "unit_price": "2.50"}
    schema = ", ".join(f"{c} string" for c in [*line, "status"])
    lines = spark.createDataFrame([[*line.values(), s] for s in (None, "", " ")], schema).withColumn("_ingested_at", F.current_timestamp())
    assert silver.silver_orders(lines).count() == 1


def test_streams_read_a_table_of_part_files(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/order_lines.parquet")
    query = order_line_stream(spark, FileSource(scratch, "order_lines.parquet")).writeStream.format("memory").queryName("parts").trigger(
        availableNow=True).option("checkpointLocation", f"{scratch}/checkpoint").start()
    query.awaitTermination()
    assert spark.table("parts").count() == lines.count()
