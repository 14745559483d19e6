"""Distributed window operators equal brute-force answers on random small inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.windows import positions, range_counts, range_counts_then_max, range_max

events = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 4000),
                            st.booleans()), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(events, st.sampled_from([0, 7, 30, 450]), st.sampled_from(["frame", "blocks"]))
def test_range_counts_equal_brute_force(spark, rows, half, method):
    df = spark.createDataFrame(rows, "k string, t long, c boolean")
    got = {(r.k, r.t): r.n for r in
           range_counts(df, "t", F.col("c"), half, "n", by=["k"], method=method).collect()}
    want = {(k, t): sum(1 for k2, t2, c2 in rows if k2 == k and abs(t2 - t) <= half and c2)
            for k, t, _ in rows}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(events)
def test_count_then_max_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long, c boolean")
    got = {r.t: (r.m, r.x) for r in
           range_counts_then_max(df, "t", F.col("c"), 30, 450, "m", "x").collect()}
    minute = {t: sum(1 for _, t2, c2 in rows if abs(t2 - t) <= 30 and c2) for _, t, _ in rows}
    want = {t: (minute[t], max(minute[t2] for t2 in minute if abs(t2 - t) <= 450)) for t in minute}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(events)
def test_positions_equal_sorted_order(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long, c boolean").repartition(3)
    got = positions(df, ["k"], [F.col("t"), F.col("c")], partitions=4).collect()
    for key in {k for k, _, _ in rows}:
        mine = sorted((r.position, r.t, r.c) for r in got if r.k == key)
        assert [p for p, _, _ in mine] == list(range(1, len(mine) + 1))
        assert [(t, c) for _, t, c in mine] == sorted((t, c) for k, t, c in rows if k == key)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-500, 3000), st.integers(0, 50)), min_size=1, max_size=60),
       st.sampled_from([0, 1, 7, 450]))
def test_range_max_equal_brute_force(spark, rows, half):
    df = spark.createDataFrame(rows, "t long, v long")
    got = {r.t: r.m for r in range_max(df, "t", "v", half, "m").collect()}
    want = {t: max(v2 for t2, v2 in rows if abs(t2 - t) <= half) for t, _ in rows}
    assert got == want
