"""Whitened embeddings against NumPy on exact whole numbers."""

import math

import numpy as np
import pytest

from bazaar.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def whitened(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder + "/embeddings.parquet")
    return jobs.whitened_embeddings(spark, folder).collect()


def test_agrees_with_numpy_and_leaves_out_unusable_vectors(spark, scratch):
    values = np.random.default_rng(5).normal(size=(300, 12)).astype(np.float32) @ np.diag(range(1, 13)).astype(np.float32)
    good = [(i, v.tolist(), "x") for i, v in enumerate(values)] + [(None, values[0].tolist(), None), (7, values[7].tolist(), None)]
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1e30] * 12]
    found = whitened(spark, good + [(1000 + i, v, None) for i, v in enumerate(odd)], scratch)
    x = np.floor(1024 * np.array([v for _, v, _ in good], float)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - total / n) @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    by_row = {}
    for r in found:
        by_row.setdefault((r.vec_id, r.component), []).append(r)
    assert len(found) == n * 8 and {r.n for r in found} == {n}
    assert all(r.identity_error < 1e-9 for r in found)
    for component in range(8):
        sign = np.sign(by_row[3, component + 1][0].whitened * expected[3, component])
        for (vec_id, _, _), row, e in zip(good, x, expected):
            r = by_row[vec_id, component + 1][0]
            assert r.whitened * sign == pytest.approx(e[component], abs=1e-9)
            assert r.deviation == int(((n * row - total) ** 2).sum())
            assert r.explained == pytest.approx(variances[-1 - component] / variances.sum())


def test_huge_entries_stay_exact(spark):
    vectors = whitening.usable(spark.createDataFrame([(1, [2.0**52, 0.0], ""), (2, [-(2.0**52), 1.0], ""), (3, [0.0, 5.0], "")], SCHEMA))
    fitted = whitening.fit(vectors)
    assert fitted.total_variance == pytest.approx(2 / 3 * 2.0**124)
    assert whitening.whiten(vectors, fitted).where("vec_id = 3").first().deviation == (3 * 5 - 6) ** 2 * 1024**2


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, None, "")]])
def test_without_variance_there_are_no_components(spark, scratch, rows):
    assert whitened(spark, rows, scratch) == []
