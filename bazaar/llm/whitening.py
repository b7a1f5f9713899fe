"""Whitening of embeddings with an exact covariance from squares alone.

Entries become whole numbers, so sums have no rounding and do not depend on how rows are
dealt to tasks. Three passes over the vectors:

1. their number and the sum of every dimension;
2. centred at the nearest whole mean, the sum of squares of every dimension and of the sum of
   every two dimensions. By polarisation, cov(a, b) = (var(a + b) - var(a) - var(b)) / 2;
3. the projection on the leading eigenvectors, each scaled to variance 1.

Only sums for pairs of dimensions reach the driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Steps of an entry per unit, and what is added to make usual entries positive.
STEPS, SHIFT = 1024, 100_000
#: Rows worked on at once, and the size below which sums over them fit 64 bits.
ROWS, SMALL = 4096, 1 << 23
#: Sums are carried in two parts, of which the lower has so many bits.
LOW_BITS = 60


@dataclass
class Whitening:
    """A fitted transformation. `mean` is rounded; `rest` is what n values differ from it in all."""

    n: int
    mean: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array<double>) of the rows whose vector has entries that are all finite
    and fit a long once scaled. Vectors of another length than most are left out (of equally
    frequent lengths, the greatest counts)."""
    entry = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", entry.alias("embedding")).where(
        F.forall("embedding", lambda c: F.coalesce(F.abs(c) < 2.0**53 - 2**10, F.lit(False))) & (F.size("embedding") > 0))
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (usual["size"] if usual else 0))


def _whole(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batch with their entries as whole numbers."""
    for at in range(0, len(batch), ROWS):
        part = batch.slice(at, ROWS)
        entries = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
        yield part, np.floor(entries * STEPS).astype(np.int64) + SHIFT


def _centred(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """x less the whole means, as Python's unbounded numbers where 64 bits could overflow."""
    if max(np.abs(x).max(), np.abs(mean).max()) < SMALL:
        return x - mean
    return x.astype(object) - mean.astype(object)


def _sums(vectors: DataFrame, of_slice) -> dict[int, int]:
    """Exact totals over all rows of the arrays that `of_slice` gives for a slice, by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, x in _whole(batch):
                total = total + of_slice(x).astype(object)
        if not isinstance(total, int):
            parts = [divmod(int(t), 1 << LOW_BITS) for t in total]
            high, low = (pa.array([p[i] for p in parts], pa.decimal128(38, 0)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), high, low], ["place", "high", "low"])

    rows = vectors.mapInArrow(run, "place int, high decimal(38,0), low decimal(38,0)").groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return {r.place: (int(r.high) << LOW_BITS) + int(r.low) for r in rows.collect()}


def _squares(centred: np.ndarray) -> np.ndarray:
    """Sums over rows: every dimension, its square, and the squares of its sums with later ones."""
    by_dimension = np.ascontiguousarray(centred.T)
    found = [by_dimension.sum(1), (by_dimension * by_dimension).sum(1)]
    for i in range(len(by_dimension) - 1):
        both = by_dimension[i + 1 :] + by_dimension[i]
        found.append((both * both).sum(1))
    return np.concatenate(found)


def fit(vectors: DataFrame, components: int = 8) -> Whitening:
    """Fit to all rows of `vectors` (as `usable` gives them). Directions without variance are
    left out, so there may be fewer components than asked for, and none for one or no row."""
    first = _sums(vectors, lambda x: np.append(x.astype(object).sum(0) if np.abs(x).max() >= SMALL else x.sum(0), len(x)))
    if not first:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    *sums, n = (first[i] for i in range(len(first)))
    size = len(sums)
    mean = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    found = _sums(vectors, lambda x: _squares(_centred(x, mean)))
    rest = [found[i] for i in range(size)]
    spread = [n * found[size + i] - rest[i] ** 2 for i in range(size)]  # n * n times the variance
    covariance, place = np.zeros((size, size)), 2 * size
    for i in range(size):
        covariance[i, i] = spread[i] / n**2
        for j in range(i + 1, size):
            both = n * found[place] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
            place += 1
    variances, axes = np.linalg.eigh(covariance)
    leading = np.argsort(-variances)[:components]
    leading = leading[variances[leading] > size * np.finfo(float).eps * max(variances.max(), 0)]
    return Whitening(n, mean, np.array(rest, object), axes[:, leading], variances[leading], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, deviation (the squared distance of n times the vector from the sum of all n, exact;
    null if it has over 38 digits) and whitened (array<double>) of each row of `vectors`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _whole(batch):
                centred = _centred(x, fitted.mean)
                apart = centred.astype(object) * fitted.n - fitted.rest
                deviation = [d if d < 10**38 else None for d in (apart * apart).sum(1)]
                scores = (centred.astype(float) - fitted.rest.astype(float) / fitted.n) @ fitted.axes / np.sqrt(fitted.variances)
                ends = np.arange(len(part) + 1, dtype=np.int32) * scores.shape[1]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))],
                                                 ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    found = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
