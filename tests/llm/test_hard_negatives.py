"""Strassen products and mined hard negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives as mining
from strata.llm.hard_negatives import embedding_hard_negatives, hard_negatives
from strata.llm.strassen import multiply

SCHEMA = "vec_id long, label int, x array<long>, tile string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 64, 33), (40, 35, 51), (70, 17, 128), (3, 0, 4)])
def test_products_are_exact(shape):
    rows, inner, columns = shape
    rng = np.random.default_rng(rows)
    a = rng.integers(-1 << 28, 1 << 28, (rows, inner))
    b = rng.integers(-1 << 28, 1 << 28, (inner, columns))
    assert (multiply(a, b) == a @ b).all() and multiply(a, b).shape == (rows, columns)


def _brute_force(rows, is_anchor, positives=5, negatives=3):
    out = []
    for anchor, label, x in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [r for r in ranked if r[2] != label
                      and 50 * -score <= 100 * -r[0] <= 95 * -score][:negatives]
            out += [(anchor, positive, n + 1, i, -score, -s)
                    for n, (s, i, _) in enumerate(inside)]
    return sorted(out)


def test_negatives_equal_brute_force_in_any_tiles(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.integers(-6, 20, (300, 6))
    x[40:90] = x[40]  # copies, hence ties
    labels = np.where(np.arange(300) % 3 == 0, 1, rng.integers(0, 6, 300))
    rows = [(i, int(labels[i]), x[i].tolist()) for i in range(300)]
    odd = [(900, None, [1] * 6), (910, 1, None), (920, 1, [None] * 6), (None, 1, [1] * 6),
           (930, 77, [1] * 6), (940, 1, [3, 4]), (950, 1, [])]
    table = spark.createDataFrame([(*r, "t") for r in rows + rows[:5] + odd], SCHEMA)
    expected = _brute_force(rows, lambda i: i % 10 == 0)
    for size in (4_096, 37):
        monkeypatch.setattr(mining, "CANDIDATES", size)
        monkeypatch.setattr(mining, "ANCHORS", max(size // 4, 1))
        monkeypatch.setattr(mining, "STRIP", max(size // 8, 1))
        found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
        known = [tuple(r) for r in found if r.anchor_id < 900]
        # One more row of another label may be a negative: it is part of the input.
        assert sorted(known) == sorted(
            r for r in _brute_force(rows + [(930, 77, [1] * 6)], lambda i: i % 10 == 0)
            if r[0] < 900)
    assert expected
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_embedding_job_scales_and_relabels(spark, scratch_dir):
    rng = np.random.default_rng(9)
    vectors = rng.normal(0.1, 0.2, (220, 8)).astype(np.float32)
    rows = [(i, vectors[i].tolist(), i % 4) for i in range(220)]
    rows += [(350, [float("nan")] * 8, 1), (351, None, 2), (400, [float("inf")] * 8, 1)]
    (spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
     .write.parquet(f"{scratch_dir}/embeddings.parquet"))
    plain = [(i, (i % 4 + 1) % 10 if i % 7 == 0 else i % 4,
              np.floor(vectors[i].astype(float) * 256).astype(int)) for i in range(220)]
    found = sorted(map(tuple, embedding_hard_negatives(spark, scratch_dir).collect()))
    assert found == _brute_force(plain, lambda i: i % 50 == 0) and found
