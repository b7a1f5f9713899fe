"""Exact de-duplication of texts with a split between frequent and other digests."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

#: Digests treated as frequent at most, and counters of the Misra-Gries summary that finds them.
FREQUENT, COUNTERS = 1_000, 10_000


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_digest() -> Column:
    """The SHA-256 of the normalised column `text`; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("binary"), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the digest of each text."""
    return docs.select("doc_id", text_digest().alias("text_sha256"))


def mark_copies(digests: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of `digests`.

    Of equal digests the largest doc_id stays; rows that repeat a doc_id as well share
    its outcome. `digests` is read several times, so pass a stored table. Digests that a
    Misra-Gries summary reports as frequent are counted exactly, at most `FREQUENT` of
    them, and their winners are broadcast: those rows are decided where they lie. Each of
    the remaining groups is small and is decided after an ordinary shuffle.
    """
    summary = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top"))
    frequent = summary.select(F.explode("top.item").alias("text_sha256"))
    winners = (digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256")
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    decided = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumns({"keep_id": F.max("doc_id").over(group), "group_size": F.count("*").over(group)}))
    return decided.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
