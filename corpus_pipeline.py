"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the corpus tables); its result is stored
and read again as the next stage's documents.

Documents without a doc_id are judged like all others, each text for itself. Rows that
repeat a doc_id and its text are copies, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bazaar.llm import jobs
from bazaar.llm.contamination import contained_items
from bazaar.llm.exact_dedup import text_digest
from bazaar.llm.near_copies import near_copies
from bazaar.session import new_work_dir


def _name() -> Column:
    """The doc_id, or a number of 2**62 or more made from the text of a row without one."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _name())


def _chosen(docs: DataFrame, names: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `docs` whose name is among the doc_id of `names`, or is not (left_anti)."""
    names = names.select(F.col("doc_id").alias("chosen_name"))
    return docs.join(names, _name() == F.col("chosen_name"), how)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scores accept."""
    return _chosen(docs, jobs.quality_of(spark, _named(docs), sf_dir).where("predicted = 1"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, also if its doc_id is repeated or null."""
    kept = jobs.copies_of(spark, _named(docs)).where("kept").select(F.col("doc_id").alias("kept_name"), F.col("text_sha256").alias("kept_sha256"))
    marked = docs.withColumns({"kept_name": _name(), "kept_sha256": text_digest()})
    return marked.join(kept, ["kept_name", "kept_sha256"], "left_semi").dropDuplicates(["kept_name", "kept_sha256"]).select(docs.columns)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, that with the smallest doc_id."""
    groups = near_copies(_named(docs), new_work_dir(spark, "near-copies"))
    return _chosen(docs, groups.where(F.col("doc_id") == F.col("component_id")))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contained_items(_named(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _chosen(docs, leaks, "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return jobs.pack_texts(spark, docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", unlike_documents),
    ("benchmark decontamination", clean_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table `documents`."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
