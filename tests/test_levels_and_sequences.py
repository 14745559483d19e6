"""Reach by levels, outages, availability and closures against plain loops."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import reach
from strata.plans import incidents, service_states
from strata.session import table
from tests.compare import assert_same_rows, duck
from tests.conftest import tables
from tests.test_capture import UTC, _log_rows


def _by_walk(direct, key_of, edges, first):
    """Fewest steps from each root to each node, one root at a time."""
    out = {}
    for root, nodes in direct.items():
        level, found = first, {n: first for n in nodes}
        newest = set(nodes)
        while newest:
            level += 1
            newest = {n for node in newest for n in edges.get(key_of(node), ())} - set(found)
            found |= dict.fromkeys(newest, level)
        out |= {(root, n): steps for n, steps in found.items()}
    return out


def test_rounds_of_a_search_hold_numbers_only(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(reach, "work_dir", lambda spark, name: f"{scratch_dir}/{name}")
    key = F.col("node.name")
    ways = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", None)], "key string, name string")
    start = spark.createDataFrame([(1, "a"), (2, None)], "root long, name string")
    found = reach.reachable(start.select("root", F.struct("name").alias("node")),
                            ways.select("key", F.struct("name").alias("node")), lambda node: node["name"])
    assert sorted(found.select("root", key, "level").collect(), key=str) == [
        (1, "a", 0), (1, "b", 1), (1, "c", 2), (1, None, 3), (2, None, 0)]
    assert {t for _, t in spark.read.parquet(f"{scratch_dir}/reachable/reached").dtypes} == {"bigint", "int"}


def test_outages_and_availability_equal_reference(spark):
    for scale in ("sf0.01", "odd"):
        con = duck(tables(scale))
        assert_same_rows(service_states.state_outages(spark, tables(scale)), con,
                         service_states.OUTAGES_SQL)
        assert_same_rows(service_states.state_availability(spark, tables(scale)), con,
                         service_states.AVAILABILITY_SQL)


def test_states_last_over_empty_months(spark):
    log = _log_rows(spark, [("1", "s", "2024-01-31 23:59:50"), ("2", "s", "2024-04-01 00:00:00"),
                            ("3", "s", "2024-01-31 23:59:50"), ("4", "s", "no time")])
    log = log.withColumn("state", F.when(F.col("state_history_id") == "3", "2").otherwise("0"))
    rows = service_states.availability(log, dt.datetime(2024, 4, 1, 0, 0, 5, tzinfo=UTC)).collect()
    day = 86_400
    assert sorted((r.month, r.observed_seconds, r.down_seconds) for r in rows) == [
        ("2024-01", 10, 10), ("2024-02", 29 * day, 29 * day), ("2024-03", 31 * day, 31 * day),
        ("2024-04", 5, 0)]
    found = service_states.outages(log).collect()
    assert [(str(r.started), str(r.ended), r.worst_state) for r in found] == [
        ("2024-01-31 23:59:50", "2024-04-01 00:00:00", "2")]
    assert service_states.outages(log.where("false")).count() == 0


def test_closures_equal_reference(spark):
    for scale in ("sf0.01", "odd"):
        assert_same_rows(incidents.incident_mass_closures(spark, tables(scale)),
                         duck(tables(scale)), incidents.MASS_CLOSURES_SQL)
    start = dt.datetime(2024, 1, 1, 23, 50, tzinfo=UTC)
    # Invented incidents; most share one note and lie on both sides of midnight.
    seconds = [0, 450, 900, 1351, 1351, 90_000, 180_000]
    rows = [(f"N{i % 6}", start + dt.timedelta(seconds=s, microseconds=i), None, True)
            for i, s in enumerate(seconds)] + [("N9", start, "other", False)]
    found = incidents.mass_closures(spark.createDataFrame(
        rows, "number string, time_opened timestamp, close_notes string, label boolean")).collect()
    assert sorted((r.first_opened.second, r.incidents, r.numbers) for r in found) == [
        (0, 1, 1), (0, 1, 1), (0, 3, 3), (31, 2, 2)]
    assert {r.note for r in found} == {"no notes"}
