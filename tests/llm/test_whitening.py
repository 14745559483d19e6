"""Whitened vectors against a plain eigendecomposition over all rows."""

import numpy as np
import pytest

from strata.llm.whitening import whiten, whitened_embeddings


def _expected(x, weights=None):
    weights = np.ones(len(x)) if weights is None else weights
    n, sums = int(weights.sum()), (weights.astype(int)[:, None] * x).sum(0)
    apart = (n * x - sums) / n
    values, vectors = np.linalg.eigh((apart * weights[:, None]).T @ apart / n)
    order = np.argsort(-values)
    return n, sums, apart @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def _check(rows, ids, x, expected, components):
    n, sums, white, explained = expected
    found = {}
    for r in rows:
        found.setdefault(r.component, {})[r.vec_id] = r
    assert sorted(found) == list(range(1, components + 1))
    for c, by_id in found.items():
        assert len(by_id) == len(ids)
        got = np.array([by_id[i].whitened for i in ids])
        sign = np.sign(got @ white[:, c - 1])
        assert np.abs(got * sign - white[:, c - 1]).max() < 1e-8
        assert all(r.n == n and r.explained == pytest.approx(explained[c - 1], rel=1e-9)
                   and r.identity_error < 1e-9 for r in by_id.values())
    deviations = ((n * x - sums) ** 2).sum(1)
    assert [found[1][i].deviation for i in ids] == deviations.tolist()


def test_embeddings_equal_a_plain_fit(spark, scratch_dir):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 12)) * np.arange(1, 13)).astype(np.float32)
    vectors[100:230] = vectors[100]  # a third of the rows is one vector
    rows = [(i, v.tolist(), "c") for i, v in enumerate(vectors)]
    rows += [(900, None, "c"), (901, [float("nan")] * 12, "c"), (902, [None] * 12, "c"),
             (903, [float("-inf")] * 12, "c")]
    (spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies string")
     .repartition(5).write.parquet(f"{scratch_dir}/embeddings.parquet"))
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    _check(whitened_embeddings(spark, scratch_dir).collect(), range(400), x, _expected(x), 8)


def test_copies_can_count_once(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (60, 3))
    x[30:] = x[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                  "vec_id long, x array<long>")
    weights = np.zeros(60)
    weights[np.unique(x, axis=0, return_index=True)[1]] = 1
    _check([r for r in whiten(table, weighted=False).collect()], range(60), x,
           _expected(x, weights), 3)


def test_odd_tables(spark):
    schema = "vec_id long, x array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [2, 3]), (2, [2, 3]), (3, [])], schema)).count() == 0
    # Variance in one direction only; a null id and another length beside it.
    mixed = spark.createDataFrame(
        [(1, [0, 5]), (None, [2, 5]), (3, [0, 5]), (3, [2, 5]), (4, [7]), (5, [9])], schema)
    found = whiten(mixed).collect()
    assert sorted((r.vec_id or 0, r.component, abs(round(r.whitened, 9)), r.n) for r in found) == [
        (0, 1, 1, 4), (1, 1, 1, 4), (3, 1, 1, 4), (3, 1, 1, 4), (4, 1, 1, 2), (5, 1, 1, 2)]
    huge = spark.createDataFrame([(1, [0]), (2, [1 << 40])], schema)
    assert [r.deviation for r in whiten(huge).collect()] == [None, None]
