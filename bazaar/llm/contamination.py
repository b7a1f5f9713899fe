"""Short test items inside long documents: MinHash containment search, then an exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.batches import small_batches
from bazaar.llm.shingles import doc_shingles

#: Share of an item's shingles that a document must hold; hash functions; items searched for at once.
CONTAINMENT, HASHES, BLOCK = 0.8, 64, 20_000
#: Shingles in half a window, for items of up to as many; longer items use multiples of the last.
SMALLEST = 8

_FACTORS = np.random.default_rng(11).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Items by size class, each with its MinHash signature and its set of shingles."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        shingles, ends = doc_shingles(pa.array(texts, pa.string()), short=False)
        self.sets = [np.unique(x) for x in np.split(shingles, ends[:-1])] if len(ends) else []
        self.item_ids = item_ids
        self.classes: dict[int, np.ndarray] = {}
        sizes = np.array([len(s) for s in self.sets], np.int64)
        #: Items of one shingle, by that shingle; they are looked up directly.
        self.single: dict[int, list[int]] = {}
        for j in np.flatnonzero(sizes == 1):
            self.single.setdefault(int(self.sets[j][0]), []).append(int(j))
        sizes[sizes == 1] = 0
        width = SMALLEST
        while (sizes > width // 2 * (width > SMALLEST)).any():
            chosen = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > SMALLEST else 0)))
            if len(chosen):
                self.classes[width] = chosen
            width *= 2
        self.signatures = np.array([[(s * f).min() for f in _FACTORS] if len(s) else [0] * HASHES for s in self.sets], np.uint64).reshape(-1, HASHES)

    def search(self, shingles: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(document number, item number, containment) of all pairs that qualify.

        Documents are cut into windows of twice the size class, each overlapping the next
        by half, so that an item always lies in a window of a similar size: at least a
        fifth of their union is shared, and all hash functions miss it once in a million.
        An item of a single shingle would be missed more often, so it is looked up directly."""
        if not len(shingles):
            return
        widest = max(self.classes, default=0)
        starts = ends - np.diff(ends, prepend=0)
        blocks = -(-np.diff(ends, prepend=0) // SMALLEST)
        doc = np.repeat(np.arange(len(ends)), blocks)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        cuts = starts[doc] + number * SMALLEST
        pairs: set[tuple[int, int]] = set()
        if self.single:
            for i in np.flatnonzero(np.isin(shingles, np.fromiter(self.single, np.uint64, len(self.single)))):
                pairs |= {(int(np.searchsorted(ends, i, "right")), j) for j in self.single[int(shingles[i])]}
        for h, factor in enumerate(_FACTORS if self.classes else ()):
            lowest, of, width = np.minimum.reduceat(shingles * factor, cuts), doc, SMALLEST
            order = number
            while width <= widest:
                if (items := self.classes.get(width)) is not None:
                    # A window's minimum is that of one of its halves.
                    known = self.signatures[items, h]
                    for i in np.flatnonzero(np.isin(lowest, known)):
                        pairs |= {(int(of[i]), int(j)) for j in items[known == lowest[i]]}
                left = np.flatnonzero(order % 2 == 0)
                after = np.minimum(left + 1, len(order) - 1)
                paired = (of[after] == of[left]) & (after > left)
                lowest = np.where(paired, np.minimum(lowest[left], lowest[after]), lowest[left])
                of, order, width = of[left], order[left] // 2, width * 2
        held: tuple[int, np.ndarray] = (-1, shingles[:0])
        for d, j in sorted(pairs):
            if held[0] != d:
                held = (d, np.unique(shingles[starts[d] : ends[d]]))
            containment = np.isin(self.sets[j], held[1], assume_unique=True).mean()
            if containment >= CONTAINMENT:
                yield d, j, float(containment)


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id and containment of each item of which a document holds at least
    `CONTAINMENT` of the distinct five-word shingles.

    `items` (item_id, text) are searched for in blocks of `BLOCK`, each small enough to
    send to every task. Null texts count as empty; an item under five words has no
    shingle and is in no document. Rows that repeat an id and its text are found once."""

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = list(index.search(*doc_shingles(batch.column(1), short=False)))
                doc = batch.column(0).take(pa.array([f[0] for f in found], pa.int64()))
                item = pa.array([index.item_ids[f[1]] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays([doc, item, pa.array([f[2] for f in found], pa.float64())], ["doc_id", "item_id", "containment"])

        return run

    schema = "doc_id long, item_id long, containment double"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks, block, result = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator(), [], None
    for row in blocks:
        block.append(row)
        if len(block) == BLOCK:
            part = texts.mapInArrow(search(ItemIndex(*map(list, zip(*block)))), schema)
            result, block = part if result is None else result.unionByName(part), []
    if block or result is None:
        ids, words = map(list, zip(*block)) if block else ([], [])
        part = texts.mapInArrow(search(ItemIndex(ids, words)), schema)
        result = part if result is None else result.unionByName(part)
    return result.distinct()
