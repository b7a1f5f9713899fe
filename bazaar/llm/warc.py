"""Web archives: pages written as WARC records, and records read back by verified boundaries.

Spark's text files hold the archives: one record is one row, and the two line ends that
close a record are the row separator. So any file system that Spark knows can hold them,
and uncompressed archives of any size are read in parallel splits.

A page may itself contain the words that open a record. Each occurrence is therefore only
a candidate: it names its successor, the place where its stated length ends. Pointer
jumping from the start of each file then finds the candidates that a reader going from
record to record would reach; text between two of them belongs to the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from bazaar.session import new_work_dir

MAGIC, END = "WARC/1.0\r\n", "\r\n\r\n"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a binary value in base 32, as archives state it."""
    digest = F.sha1(data)
    return F.translate(F.concat(*(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5))), _HEX32, _BASE32)


def _digested(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return pages.withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": sha1_base32(payload.cast("binary"))})


def page_digests(pages: DataFrame) -> DataFrame:
    """page_id, payload_bytes and payload_digest of each page's html in UTF-8; null is empty."""
    return _digested(pages).select("page_id", "payload_bytes", "payload_digest")


def write_archive(pages: DataFrame, digests: DataFrame, path: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """One record per row of `pages` (page_id, url, html), also if its id is null or repeated. Of equal payloads of at least
    `least_bytes`, the page with the smallest id is a response; the others revisit it
    and hold no payload. `digests` is the stored result of `page_digests`."""
    first = (digests.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Stored, its size is known: if it is small it is sent to the pages, which then stay where they are.
    stored = new_work_dir(pages.sparkSession, "repeated-payloads")
    first.write.parquet(stored)
    first = pages.sparkSession.read.parquet(stored)
    decided = _digested(pages.select("page_id", "url", "html")).join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.coalesce(F.col("html").cast("string"), F.lit("")))
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\x00-\x20\x7F]", "%20")
    fields = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
              ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
              ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
              ("WARC-Target-URI", url), ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), ("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
              ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length(body).cast("string"))]
    header = F.concat(F.lit(MAGIC), *(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields), F.lit("\r\n"))
    decided.select(F.concat(header, body)).write.options(
        lineSep=END, compression=compression).text(path)


def _fragments(spark: SparkSession, path: str) -> DataFrame:
    """The archive's text between candidates: file, block (start of the split), row and text."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"))


def _reachable(start: np.ndarray, successor: np.ndarray, end: int) -> np.ndarray:
    """Which candidates a reader meets who starts at 0 and goes from record to record."""
    n = len(start)
    jump = np.searchsorted(start, successor)
    jump = np.where((jump < n) & (start[np.minimum(jump, n - 1)] == successor), jump, n)
    met = np.zeros(n + 1, bool)
    met[0] = start[0] == 0
    jump = np.append(jump, n)
    last = jump.copy()
    for _ in range(n.bit_length()):  # after k jumps, everything within 2**k records is met
        met[jump[met]] = True
        jump = jump[jump]
    met = met[:n]
    if not met.any() or successor[met].max() != end:
        raise ValueError(f"the chain of records breaks after byte {successor[met].max() if met.any() else 0} of {end}")
    return met


def _records(fragments: DataFrame) -> DataFrame:
    """file and row of each fragment, the row of the record it belongs to, and that record's number of fragments."""
    head = F.instr("text", END)
    length = F.regexp_extract(F.substring_index("text", END, 1), r"(?im)^Content-Length: *(\d{1,18})\r?$", 1)
    measured = fragments.select(
        "file", "block", "row", F.octet_length("text").cast("long").alias("size"),
        F.when((head > 0) & (length != ""), F.octet_length(F.substring_index("text", END, 1)) + 2 * len(END) + length.cast("long")).alias("reach"))
    before = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = measured.withColumn("start", F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(before), F.lit(0)))

    def chain(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("start", kind="stable")
        end = int(rows["start"].iloc[-1] + rows["size"].iloc[-1])
        rows = rows.iloc[1:]  # what stands before the first candidate is empty
        if not len(rows):
            return pd.DataFrame({"file": [], "row": [], "record": [], "pieces": []})
        start = rows["start"].to_numpy() - len(MAGIC)
        successor = np.where(rows["reach"].isna(), -1, start + len(MAGIC) + rows["reach"].fillna(0).to_numpy().astype(np.int64))
        record = np.cumsum(_reachable(start, successor, end)) - 1
        met = np.flatnonzero(np.diff(record, prepend=-1))
        return pd.DataFrame({"file": rows["file"], "row": rows["row"], "record": rows["row"].to_numpy()[met][record], "pieces": np.bincount(record)[record]})

    return placed.groupBy("file").applyInPandas(chain, "file string, row long, record long, pieces long")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, record_type, refers_to, url, stated_digest, stated_bytes and payload.

    A file whose chain of records does not end at its last byte fails the job."""
    fragments = _fragments(spark, path)
    placed = fragments.select("row", "text").join(_records(fragments), "row")
    whole = placed.where("pieces = 1").select("text")
    pieces = F.array_sort(F.collect_list(F.struct("row", "text")))
    joined = placed.where("pieces > 1").groupBy("record").agg(F.array_join(pieces["text"], MAGIC).alias("text")).select("text")
    header = F.substring_index("text", END, 1)

    def stated(name: str, pattern: str = r"([^\r\n]*)") -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?im)^{name}: *{pattern}\r?$", 1), F.lit(""))

    # The separator that closes a record is cut off with the row only at the end of a file.
    records = whole.unionByName(joined).select(header.alias("header"), F.expr(f"substring(text, instr(text, '{END}') + {len(END)})").alias("rest"))
    size = F.regexp_extract("header", r"(?im)^Content-Length: *(\d+)\r?$", 1).cast("int")
    return records.select(
        stated("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"), stated("WARC-Type").alias("record_type"),
        stated("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"), stated("WARC-Target-URI").alias("url"),
        stated("WARC-Payload-Digest", r"sha1:([A-Z2-7]+)").alias("stated_digest"), stated("WARC-Payload-Length", r"(\d+)").cast("long").alias("stated_bytes"),
        F.substring(F.col("rest").cast("binary"), F.lit(1), size).cast("string").alias("payload"))
