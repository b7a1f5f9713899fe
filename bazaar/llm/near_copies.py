"""Near-copies: an exact Jaccard join of shingle sets with a token-group matrix.

Two documents link if they share at least 80 % of the union of their five-word
shingles. Equal sets are collapsed first. Each remaining document gives its rarest
shingles, as many as two linked documents cannot avoid sharing (its *tokens*); a fixed
table of counts over all documents defines what is rare, so that passages which many
documents share come last.

1. Groups: documents are compared with a few others drawn from those they share common
   tokens with, in two turns. Linked ones form a group, so a large family of copies
   collapses into few groups without comparing all its pairs.
2. Matrix: each group's union of tokens, one row per token and group.
3. Bound: a document's overlap with a group's union limits its overlap with any member.
   Only groups that could hold a linked document are opened. An opened group is searched
   through an index of its members' shingles, in blocks of a bounded size, and one link
   to each document is enough, since a group hangs together already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from bazaar.llm.batches import small_batches
from bazaar.llm.components import connected_components
from bazaar.llm.shingles import doc_shingles

#: log2 of the number of shingle counters, and rows they are summed in.
COUNTER_BITS, CHUNKS = 22, 64
#: log2 of the bits that tell which documents' texts are needed.
FILTER_BITS = 26
#: Groups are formed in so many turns, in each of which a document is compared with so many
#: others; tokens that only a few documents have are left to the exact step. None of this
#: changes the result.
TURNS, DRAWN, FEW = 2, 4, 8
#: Shingles of a group's members, or of the documents that ask for it, in one block.
BLOCK = 1 << 17


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall on each of 2**COUNTER_BITS counters."""
    schema = "chunk int, counts binary"

    def emit(total: np.ndarray, chunks) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(chunks, pa.int32()), pa.array([c.tobytes() for c in total], pa.binary())], ["chunk", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in small_batches(batches):
            shingles, _ = doc_shingles(batch.column(1), short=True)
            total += np.bincount((shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        yield emit(np.minimum(total, 2**32 - 1).astype(np.uint32).reshape(CHUNKS, -1), range(CHUNKS))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(counts, np.uint32)
                totals[chunk] = np.minimum(totals.get(chunk, np.uint64(0)) + part.astype(np.uint64), np.uint64(2**32 - 1))
        yield emit(np.array([t.astype(np.uint32) for t in totals.values()]), list(totals))

    rows = _texts(docs).mapInArrow(count, schema).repartition(CHUNKS, "chunk").mapInArrow(add, schema).orderBy("chunk").collect()
    return np.concatenate([np.frombuffer(r.counts, np.uint32) for r in rows]) if rows else np.zeros(1 << COUNTER_BITS, np.uint32)


def signatures(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, a digest of the set (null if empty) and its tokens, the rarest shingles."""
    counts = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, ends = doc_shingles(batch.column(1), short=True)
            sizes, digests, tokens = [], [], []
            for a, b in zip(ends - np.diff(ends, prepend=0), ends):
                own = np.unique(shingles[a:b])
                n = len(own)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if n else None)
                kept = n - (4 * n + 4) // 5 + 1 if n else 0
                if kept < n:
                    rank = (counts.value[own >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(32)) | (own & np.uint64(2**32 - 1))
                    own = own[np.argsort(rank, kind="stable")[:kept]]  # equal ranks stay in the order of their hashes, for all documents alike
                tokens.append(own.view(np.int64))
            flat = np.concatenate([np.zeros(0, np.int64), *tokens])
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, tokens)]).astype(np.int32), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
                                             ["doc_id", "n_shingles", "digest", "tokens"])

    return _texts(docs).mapInArrow(run, "doc_id long, n_shingles long, digest binary, tokens array<long>")


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """`texts` without most documents that are not among `ids`, before any of it is shuffled.
    The ids set bits of a table of a fixed size; a document whose bit is not set can go.
    Spark counts the places of a bitmap from 1."""
    slot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    rows = (ids.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row.bits, np.uint8)
        table[(row.bucket - 1) * len(part) :][: len(part)] = part
    table = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy(zero_copy_only=False)
            yield batch.select([0, 1]).filter(pa.array((table.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))

    return texts.withColumn("slot", slot).mapInArrow(run, "doc_id long, text string")


def linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs (a, b) of documents whose shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            sides = []
            for column in (2, 3):
                shingles, ends = doc_shingles(batch.column(column), short=True)
                sides.append(np.split(shingles, ends[:-1]) if len(ends) else [])
            keep = []
            for x, y in zip(*sides):
                x, y = np.unique(x), np.unique(y)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= 80 * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = _only(_texts(docs), pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    a, b = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def searches(opened: DataFrame, members: DataFrame) -> DataFrame:
    """Who meets whom: `opened` (doc_id, n, group) asks for links to the `members`
    (doc_id, n, group) of its groups. Both sides of a group are dealt into blocks of about
    `BLOCK` shingles; a *meeting* holds one block of each side, so every two of them meet once.
    Gives doc_id, n, asks and meeting."""
    blocks = F.ceil(F.sum("n") / BLOCK).cast("int")
    asking = opened.groupBy("group").agg(blocks.alias("asking_blocks"))
    sides = members.join(asking, "group", "left_semi").groupBy("group").agg(blocks.alias("held_blocks")).join(asking, "group")

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("doc_id"), F.col(f"{own}_blocks")).cast("int")
        met = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        both = ("place", "met") if asks else ("met", "place")
        return (rows.join(sides, "group").select("doc_id", "n", "group", place.alias("place"), met.alias("met"))
                .select("doc_id", "n", F.lit(asks).alias("asks"), F.xxhash64("group", *both).alias("meeting")))

    return dealt(opened, "asking", "held", True).unionByName(dealt(members, "held", "asking", False))


def found_links(meetings: DataFrame, docs: DataFrame) -> DataFrame:
    """A link (a, b) of each asking document to one document it meets, where there is one.
    Small meetings share a task's call; their shingles are kept apart by the meeting's hash."""

    def run(table: pa.Table) -> pa.Table:
        keys, ids, asks = [], [], []
        for batch in small_batches(table.select(["doc_id", "text", "asks", "meeting"]).combine_chunks().to_batches()):
            shingles, ends = doc_shingles(batch.column(1), short=True)
            meeting = batch.column(3).to_numpy().view(np.uint64)
            keys += [np.unique(own) ^ m for own, m in zip(np.split(shingles, ends[:-1]), meeting)]
            ids.append(batch.column(0).to_numpy())
            asks.append(batch.column(2).to_numpy(zero_copy_only=False))
        ids, asks, sizes = np.concatenate(ids), np.concatenate(asks), np.fromiter(map(len, keys), np.int64, len(keys))
        held = np.flatnonzero(~asks)
        index = np.concatenate([np.zeros(0, np.uint64), *(keys[i] for i in held)])
        order = np.argsort(index)
        index, holder = index[order], np.repeat(np.arange(len(held)), sizes[held])[order]
        pairs = []
        for i in np.flatnonzero(asks):
            first = np.searchsorted(index, keys[i])
            n = np.searchsorted(index, keys[i], "right") - first
            shared = np.bincount(holder[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())], minlength=len(held))
            near = held[(shared > 0) & (100 * shared >= 80 * (sizes[i] + sizes[held] - shared))]
            if len(near):
                pairs.append((ids[i], ids[near].min()))
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    calls = max(1, -(-(meetings.agg(F.sum("n")).first()[0] or 0) // BLOCK))
    return (meetings.join(_only(_texts(docs), meetings), "doc_id").withColumn("call", F.pmod("meeting", F.lit(calls)))
            .groupBy("call").applyInArrow(run, "a long, b long"))


def near_copies(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_shingles and component_id: the least doc_id reachable by links, for every
    row of `docs` (doc_id, text; read several times). Texts without words, and null ones,
    have no shingle and link with nothing. Intermediate tables go to `folder`."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(docs, shingle_counts(docs)), "signatures")
    first = stored(signed.where("digest is not null").groupBy("digest").agg(F.min_by(F.struct("doc_id", "n_shingles", "tokens"), "doc_id").alias("d")).select("digest", "d.*"), "distinct")
    same_token = Window.partitionBy("token")
    entries = stored(first.select("doc_id", F.col("n_shingles").alias("n"), F.explode("tokens").alias("token"))
                     .withColumn("documents", F.count("*").over(same_token)).where("documents > 1")
                     .withColumn("typical", F.round(F.count("*").over(Window.partitionBy("doc_id")) / F.col("n"), 2)), "entries")

    grouped, groups = entries.withColumn("group", F.col("doc_id")), spark.createDataFrame([], "node long, component long")
    for turn in range(TURNS):
        # Copies with few changes of their own are the most likely to link with many others.
        draw = F.max(F.struct("typical", F.xxhash64("token", "doc_id", F.lit(turn)).alias("by"), "doc_id", "group")).over(same_token)
        drawn = (grouped.where(F.col("documents") > FEW).withColumn("drawn", draw).where("group <> drawn.group")
                 .groupBy("doc_id", F.col("drawn.doc_id").alias("other")).agg(F.count("*").alias("shared")))
        best = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("shared"), F.xxhash64("doc_id", "other")))
        tried = drawn.withColumn("place", best).where(F.col("place") <= DRAWN).select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b"))
        links = stored(linked(stored(tried.distinct(), f"tried_{turn}"), docs), f"links_{turn}")
        groups = connected_components(links.union(groups))
        peers = groups.groupBy("component").agg(F.count("*").alias("peers"))
        grouped = stored(entries.join(groups.join(peers, "component").withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "doc_id", "n", "token", "documents", "typical", F.coalesce("component", "doc_id").alias("group"), F.coalesce("peers", F.lit(1)).alias("peers")), f"grouped_{turn}")

    # The documents of the smaller group ask for the larger one, never the other way round.
    matrix = grouped.groupBy("token", "group", "peers").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    query = grouped.select("doc_id", "n", "token", F.struct("peers", "group").alias("own"))
    overlap = (query.join(matrix, "token").where("own < struct(peers, group) and 5 * most >= 4 * n and 4 * least <= 5 * n")
               .groupBy("doc_id", "n", "group").agg(F.count("*").alias("overlap"), F.min("least").alias("least"), F.max("most").alias("most")))
    # A link needs 4/9 of both sizes in common, of which 4/5 of the larger set may lie beyond the tokens.
    low, high = F.greatest("least", F.col("n") * 0.8), F.least("most", F.col("n") * 1.25)
    needed = F.least(*((F.col("n") + m) * (4 / 9) - F.greatest(F.col("n"), m) * 0.8 for m in (low, high)))
    opened = stored(overlap.where(F.col("overlap") >= needed - 1e-6).select("doc_id", "n", "group"), "opened")
    members = stored(grouped.select("doc_id", "n", "group").distinct(), "members")
    meetings = stored(searches(opened, members), "meetings")
    more = stored(found_links(meetings, docs), "more_links")

    components = connected_components(more.union(groups)).select(F.col("node").alias("first_id"), "component")
    named = first.select("digest", F.col("doc_id").alias("first_id")).join(components, "first_id", "left")
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
