"""Corpus jobs: each takes (spark, folder of the corpus tables) and returns a DataFrame."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.llm import (
    chat, contamination, exact_dedup, infilling, licenses, near_copies, packing, quality, repeats, sharding, token_store, warc, whitening)
from bazaar.llm.tokens import default_tokenizer
from bazaar.session import new_work_dir


def token_store_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of all documents and read every document back: its place in
    the stream of ids, its length and the crc32 of its ids."""
    path = new_work_dir(spark, "token-store")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    token_store.write_token_store(docs, path, default_tokenizer())
    return token_store.read_documents(spark, path, zlib.crc32, "long").withColumnRenamed("value", "ids_crc32")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048 ids."""
    return pack_texts(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))


def pack_texts(spark: SparkSession, docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    path = f"{new_work_dir(spark, 'packing')}/pieces"
    packing.token_pieces(docs, default_tokenizer(), capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    return packing.pack(pieces, capacity, pieces.count())


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return copies_of(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))


def copies_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = f"{new_work_dir(spark, 'exact-copies')}/digests"
    exact_dedup.text_digests(docs).write.parquet(path)
    return exact_dedup.mark_copies(spark.read.parquet(path))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its slot there; shards have nearly equal bytes.
    Another number of shards would move documents between all of them, so grown_shard is null."""
    path = f"{new_work_dir(spark, 'shards')}/measured"
    sharding.measured(spark.read.parquet(f"{tables_dir}/documents.parquet")).write.parquet(path)
    rows = spark.read.parquet(path)
    placed = rows.withColumn("shard", sharding.kd_shards(rows, ["by_lang", "by_length"], shards))
    return sharding.numbered(placed, rows.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_labels(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_of(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir)


def quality_of(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'quality')}/features"
    quality.features(docs).write.parquet(path)
    return quality.score_quality(spark.read.parquet(path), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return contamination.contained_items(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_copies.near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "near-copies"))


def formatted_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Format all conversations, store them, and describe what the stored text holds."""
    path = f"{new_work_dir(spark, 'chat')}/formatted"
    chat.format_conversations(turns).write.parquet(path)
    back = chat.read_conversations(spark.read.parquet(path))
    turn_lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(turn_lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and describe every record read back from it."""
    folder = new_work_dir(spark, "archive")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    warc.page_digests(pages).write.parquet(f"{folder}/digests")
    warc.write_archive(pages, spark.read.parquet(f"{folder}/digests"), f"{folder}/records")
    records = warc.read_archive(spark, f"{folder}/records")
    revisit = F.col("record_type") == "revisit"  # holds no payload, only what is stated of it
    payload = F.col("payload").cast("binary")
    return records.select(
        "page_id", F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(warc.sha1_base32(payload)).alias("payload_digest"), "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every usable embedding on each of the eight directions in which embeddings vary
    most, scaled to variance 1. `deviation` is null where it does not fit a long."""
    vectors = whitening.usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    fitted = whitening.fit(vectors)
    rows = whitening.whiten(vectors, fitted)
    error = whitening.identity_error(rows, len(fitted.variances))
    explained = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"))


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every document in three at ends of lines and put its middle last; digests of the output
    and of the text restored from it."""
    made = infilling.fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    back = infilling.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", F.length("prefix").cast("long").alias("prefix_chars"), F.length("middle").cast("long").alias("middle_chars"),
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return repeats.without_repeats(docs, new_work_dir(spark, "repeats")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
