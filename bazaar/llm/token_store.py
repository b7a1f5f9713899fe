"""A compressed store of token ids: documents in doc_id order, coded in blocks.

A store is a folder with three Parquet tables, so any file system that Spark writes
to can hold it and a failed task leaves nothing behind:

* `tokens`: the ids of each document as the tokenizer gave them, from which the blocks are made;
* `symbols`: each token id with its count over all documents, the shared frequency table;
* `blocks`: runs of whole documents, each coded on its own (see `rans`) with its
  documents' lengths, checkpoints and a crc32 of its ids. `part` and `block` give the order.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.window import Window

from bazaar.llm import rans
from bazaar.llm.tokens import piece_encoder

#: Ids after which a block ends with the current document.
BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = """part int, block int, start_in_part long, n_ids long, doc_ids array<long>, counts array<int>,
words binary, states binary, offsets array<long>, crc32 long"""


def _squeeze(ids: np.ndarray) -> bytes:
    """Ids of one document in few bytes: first all low bytes, then all higher ones."""
    return zstandard.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unsqueeze(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """doc_id and its squeezed ids, `end_id` last; a null text counts as empty. Each task
    adds one row without ids, whose `uses` says how often it wrote id 0, 1 and so on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        uses = np.zeros(max(encoder.vocabulary_size, end_id + 1), np.int64)
        for batch in batches:
            ids, counts = encoder.encode_ended(batch.column(1), end_id)
            uses += np.bincount(ids, minlength=len(uses))
            squeezed = [_squeeze(x) for x in np.split(ids, np.cumsum(counts)[:-1])] if len(counts) else []
            none = pa.nulls(len(batch), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(squeezed, pa.binary()), none], names)
        last = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([uses], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(last, names)

    names = ["doc_id", "ids", "uses"]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids binary, uses array<long>")


def _symbol_counts(tokens: DataFrame) -> DataFrame:
    """Each id that occurs, with its count over all documents."""
    uses = tokens.where("uses IS NOT NULL").select(F.posexplode("uses").alias("id", "n")).where("n > 0")
    return uses.groupBy(F.col("id").cast("long").alias("id")).agg(F.sum("n").alias("n"))


def frequency_table(spark: SparkSession, path: str) -> rans.FrequencyTable:
    """The store's shared table: at most one row for each id of the vocabulary."""
    rows = spark.read.parquet(f"{path}/symbols").toPandas()
    return rans.FrequencyTable.from_counts(rows["id"].to_numpy(), rows["n"].to_numpy())


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode the texts of `docs` (doc_id, text; other columns are ignored) and store
    their ids in ascending order of doc_id, a null doc_id first. Repeated doc_ids stay."""
    spark = docs.sparkSession
    tokenized(docs, tokenizer, end_id).write.option("compression", "none").parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")
    _symbol_counts(tokens).coalesce(1).write.parquet(f"{path}/symbols")
    table = frequency_table(spark, path)

    def run(batches):
        part, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, found, size = [], [], 0

        def coded():
            ids = np.concatenate(found)
            c = rans.encode(ids, table)
            row = [part, block, start, size, doc_ids, list(map(len, found)), c.words.astype("<u4").tobytes(),
                   c.states.astype("<u8").tobytes(), c.offsets.tolist(), zlib.crc32(ids.astype("<u4"))]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("words", pa.binary()),
                            ("states", pa.binary()), ("offsets", pa.list_(pa.int64())), ("crc32", pa.int64())])
        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                found.append(_unsqueeze(data.as_py()))
                size += len(found[-1])
                if size >= BLOCK_IDS:
                    yield coded()
                    start, block, doc_ids, found, size = start + size, block + 1, [], [], 0
        if found:
            yield coded()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.where("ids IS NOT NULL").select("doc_id", "ids").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")


def _coded(row: dict) -> rans.Coded:
    return rans.Coded(row["n_ids"], np.frombuffer(row["words"], "<u4"), np.frombuffer(row["states"], "<u8").reshape(-1, rans.LANES),
                      np.array(row["offsets"], np.int64))


def read_documents(spark: SparkSession, path: str, value: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it),
    n_tokens, and `value` of its ids, of the SQL type `kind`. Blocks are decoded
    independently; one whose ids differ from its checksum fails the job."""
    table = frequency_table(spark, path)
    schema = T._parse_datatype_string(f"part int, doc_id long, start long, n_tokens long, value {kind}")

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        names = to_arrow_schema(schema)
        for batch in batches:
            for row in batch.to_pylist():
                ids = rans.decode(_coded(row), table).astype("<u4", copy=False)
                if zlib.crc32(ids) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                values = [value(ids[a:b]) for a, b in zip(ends - counts, ends)]
                columns = [np.full(len(counts), row["part"], np.int32), row["doc_ids"], ends - counts + row["start_in_part"], counts, values]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, names)], schema=names)

    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids")).select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    return (blocks.mapInArrow(run, schema).join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens", "value"))


def read_slice(spark: SparkSession, path: str, part: int, block: int, first: int, last: int) -> np.ndarray:
    """Ids first to last - 1 of one block, decoded from the nearest checkpoint."""
    row = spark.read.parquet(f"{path}/blocks").where((F.col("part") == part) & (F.col("block") == block)).first()
    return rans.decode(_coded(row.asDict()), frequency_table(spark, path), first, last)
