"""Document quality from pairwise preferences (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from bazaar.llm.batches import small_batches

#: Labelled documents, and pairs of a good and a bad one, that the scores are learned from at most.
LABELLED, PAIRS = 40_000, 200_000
#: Places that the quantile of all labelled scores tells apart.
RANKS = 1_000_000
#: Score from which a document counts as good.
CUT = 0.3
N_FEATURES = 14

_CLASS = np.zeros(256, np.uint8)  # 1 upper case, 2 lower case, 3 digit, 4 white space, 5 other sign, 6 non-ASCII
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 6
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_CLASS[_CLASS == 0] = 5


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[np.concatenate([[0], ends])]).astype(np.float64)


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text: its size, and how much of it is shouted, made of
    signs, or said again. A null text is an empty one."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    sizes, ends = np.diff(offsets), offsets[1:] - offsets[0]
    kind = _CLASS[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    same = np.zeros(len(kind), bool)
    same[1:] = kind[1:] == kind[:-1]
    counts = [_sums(kind == k, ends) for k in range(1, 7)]
    upper_runs, sign_runs = _sums(same & (kind == 1), ends), _sums(same & (kind == 5), ends)
    alone = np.zeros(len(kind), bool)
    alone[1:-1] = (kind[1:-1] == 5) & (kind[:-2] == 4) & (kind[2:] == 4)
    lists = pc.ascii_split_whitespace(texts)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    word = lists.values.dictionary_encode().indices.to_numpy()
    first, n_words = np.zeros(len(word) + 1, bool), np.diff(bounds)
    first[bounds[:-1]] = True
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & ~first[1:-1]
    twice = np.zeros(len(word), bool)
    twice[2:] = (word[2:] == word[:-2]) & ~first[1:-2] & ~first[2:-1]
    n, w = np.maximum(sizes, 1), np.maximum(n_words, 1)
    parts = [upper_runs / n, sign_runs / n, counts[4] / n, counts[2] / n, _sums(alone, ends) / w, _sums(again, bounds[1:]) / w, _sums(twice, bounds[1:]) / w]
    letters = counts[0] + counts[1] + counts[5]
    return np.column_stack([np.log1p(50 * np.array(p)) for p in parts]
                           + [np.sqrt(parts[0]), np.sqrt(parts[1]), np.log1p(sizes), np.log1p(n_words), sizes / w / 10, letters / n, sizes == 0]).astype(np.float32)


def features(docs: DataFrame) -> DataFrame:
    """doc_id and the features of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = text_features(batch.column(1))
            rows = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * N_FEATURES, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, features array<float>")


@dataclass
class Ranking:
    """score = chance that a document lies above the cut, a quantile of the labelled scores."""

    weights: list[float]
    cut: float

    def score(self, features: Column) -> Column:
        """Between 0 and 1, and CUT for a document at the cut."""
        return 1 / (1 + F.exp(F.lit(self.cut) - strength(features, self.weights)) * ((1 - CUT) / CUT))


def strength(features: Column, weights: list[float]) -> Column:
    products = F.zip_with(features, F.array(*map(F.lit, weights)), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda a, b: a + b)


def learn_weights(good: np.ndarray, bad: np.ndarray, seed: int = 7) -> list[float]:
    """Bradley-Terry strengths: weights under which good documents beat bad ones, by
    logistic loss on the pairs' feature differences."""
    everything = np.vstack([good, bad]).astype(np.float64)
    scale = np.maximum(everything.std(axis=0), 1e-6)
    draw = np.random.default_rng(seed)
    differences = (good[draw.integers(len(good), size=PAIRS)].astype(np.float64) - bad[draw.integers(len(bad), size=PAIRS)]) / scale
    weights = np.zeros(everything.shape[1])
    for _ in range(30):  # Newton steps
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        slope = differences.T @ lost / PAIRS - 1e-3 * weights
        curve = (differences * (lost * (1 - lost))[:, None]).T @ differences / PAIRS + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return (weights / scale).tolist()


def learn_ranking(labelled: DataFrame) -> Ranking:
    """Weights from a sample of `labelled` (doc_id, quality, features), and as the cut the
    quantile of all its rows' strengths that parts off the share of bad ones. If either kind
    is missing, nothing can be learned and every document lies above the cut."""
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).select("quality", "features").toPandas()
    good, bad = (np.array(sample.loc[sample.quality == q, "features"].tolist(), np.float32).reshape(-1, N_FEATURES) for q in (1, 0))
    if not len(good) or not len(bad):
        return Ranking([0.0] * N_FEATURES, -2.0)
    weights = learn_weights(good, bad)
    n, n_bad = labelled.agg(F.count("*"), F.count_if(F.col("quality") == 0)).first()
    # The strengths on either side of the cut; exact up to half of RANKS rows, then to n / RANKS places.
    sides = [(n_bad - 0.5) / n, (n_bad + 0.5) / n]
    below, above = labelled.agg(F.percentile_approx(strength(F.col("features"), weights), sides, RANKS)).first()[0]
    return Ranking(weights, (below + above) / 2)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the crc32 of its id; its label is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_quality(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of `scored`, a stored table of `features`.

    `labels` has doc_id and quality (1 good, 0 bad). At most `LABELLED` labelled
    documents, chosen by hash, reach the driver; the cut is taken over all of them."""
    learned = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    score = learn_ranking(scored.join(learned, "doc_id")).score(F.col("features"))
    return (scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))
