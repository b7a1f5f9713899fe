"""K-d tree partitioning of documents into shards of nearly equal bytes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

#: Bits of a sort key, and of those examined in one pass of the median search.
KEY_BITS, PASS_BITS = 60, 15
#: Rows numbered by one task.
NUMBERED = 100_000


@dataclass
class Node:
    """A box of the metadata space that gets the shards `first` to `first + shards - 1`."""

    first: int
    shards: int
    dimension: str = ""
    median: int = 0
    halves: tuple[Node, Node] | None = None

    def column(self) -> Column:
        """The first shard of the innermost box that a row lies in."""
        if not self.halves:
            return F.lit(self.first)
        low, high = self.halves
        return F.when(F.col(self.dimension) < self.median, low.column()).otherwise(high.column())


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes and eight more), text_crc32 and the two dimensions:
    language and text length. A null text is an empty one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.crc32(text.cast("binary"))
    # Below the dimension's 30 bits, the text and then the document break ties: copies stay next to each other.
    tie = F.shiftright(digest, 17) * (1 << 15) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 15))
    lang = F.shiftright(F.crc32(F.coalesce(F.col("lang").cast("string"), F.lit("")).cast("binary")), 2)
    length = (F.log2(F.length(text) + F.lit(1.0)) * (1 << 25)).cast("long")
    return docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), digest.alias("text_crc32"),
                       (lang * (1 << 30) + tie).alias("by_lang"), (length * (1 << 30) + tie).alias("by_length"))


def _medians(rows: DataFrame, targets: dict[int, int]) -> dict[int, int]:
    """For each node the sort key at which the bytes below it come nearest to its target.
    `rows` has node, key and size. Each pass sums bytes by the next bits of the keys,
    until the target lies within one row or one key."""
    leading = dict.fromkeys(targets, 0)
    missing, medians = dict(targets), {}
    for shift in range(KEY_BITS - PASS_BITS, -1, -PASS_BITS):
        prefix = F.coalesce(*(F.when(F.col("node") == n, bits) for n, bits in leading.items()))
        inside = rows.where(F.shiftright("key", shift + PASS_BITS) == prefix)
        sums = inside.groupBy("node", F.shiftright("key", shift).alias("bits")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("bits"))  # at most 2**PASS_BITS rows a node
        needed = F.coalesce(*(F.when(F.col("node") == n, m) for n, m in missing.items()))
        crossing = sums.withColumn("upto", upto).where(F.col("upto") >= needed).groupBy("node").agg(F.min(F.struct("bits", "size", "n", "upto")).alias("c"))
        for node, (bits, size, n, end) in crossing.collect():
            missing[node] -= end - size
            leading[node] = bits
            if n == 1 or shift == 0:
                medians[node] = (bits + (2 * missing[node] >= size)) << shift
                del missing[node], leading[node]
        if not missing:
            break
    return medians


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int) -> Column:
    """The shard of each row of `rows` (size and one sort key of KEY_BITS bits for each
    dimension), as a column over them.

    All boxes of a level are split together: each along its widest dimension, at the
    weighted median that gives either side bytes in proportion to its shards, until
    every box is one shard. The driver only sees a few numbers for each box.
    """
    tree = Node(0, shards)
    level = {0: tree} if shards > 1 else {}
    while level:
        boxes = rows.withColumn("node", tree.column()).where(F.col("node").isin(*level))
        widths = boxes.groupBy("node").agg(F.sum("size").alias("size"), *((F.max(d) - F.min(d)).alias(d) for d in dimensions)).collect()
        for box in widths:
            level[box.node].dimension = max(dimensions, key=lambda d: box[d])
        key = F.coalesce(*(F.when(F.col("node") == r.node, F.col(level[r.node].dimension)) for r in widths), F.lit(None))
        targets = {r.node: r["size"] * (level[r.node].shards // 2) // level[r.node].shards for r in widths}
        halves = []
        for first, median in (_medians(boxes.select("node", "size", key.alias("key")), targets) if targets else {}).items():
            node, low = level[first], level[first].shards // 2
            node.median, node.halves = median, (Node(first, low), Node(first + low, node.shards - low))
            halves += node.halves
        level = {n.first: n for n in halves if n.shards > 1}
    return tree.column()


def numbered(rows: DataFrame, n_rows: int) -> DataFrame:
    """`rows` with slot: 0, 1, 2 ... within each shard. Rows are numbered in bins of a
    bounded size, and each bin starts where the one before it ends."""
    bins = max(1, n_rows // NUMBERED)
    binned = rows.withColumn("bin", F.pmod(F.xxhash64("doc_id"), F.lit(bins)))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = binned.groupBy("shard", "bin").count().select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("doc_id")) - 1
    return binned.withColumn("place", place).join(starts, ["shard", "bin"]).withColumn("slot", F.col("start") + F.col("place")).drop("bin", "place", "start")
