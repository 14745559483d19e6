"""Vector search against brute force, and chat repair on invented conversations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import chat
from strata.llm.chat import repair_conversations
from strata.llm.vector_search import nearest_neighbours


@pytest.mark.parametrize("shard_vectors", [10_000, 60])
def test_neighbours_equal_brute_force(spark, shard_vectors):
    vectors = np.random.default_rng(2).normal(size=(400, 8)).round(3)
    vectors[100:140] = vectors[100]  # a group of copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"),
             (903, [None] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5, shard_vectors).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        order = np.lexsort((np.arange(400), -(unit @ unit[query]).round(12)))
        hits += len({r.vec_id for r in own} & set(order[order != query][:5].tolist()))
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
    assert hits >= 0.95 * 40
    assert nearest_neighbours(table.where("false"), table).count() == 0


def test_conversations_become_legal(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "Assistant ", "c"),
             (2, 0, "system", None), (2, 1, "user", "q"), (2, 2, "bot", "r"),
             (3, 0, "assistant", "x"), (3, 0, "assistant", "x"), (None, 0, None, None)]
    turns += [(4, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(700)]
    rows = repair_conversations(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()
    text = {}
    for r in sorted(rows, key=lambda r: (r.conv_id or 0, r.position, r.part)):
        text[r.conv_id] = text.get(r.conv_id, "") + r.rendered
    assert text[1] == "<|user|>\na\nb<|end|>\n<|assistant|>\nc<|end|>\n"
    assert text[2] == "<|system|>\n<|end|>\n<|user|>\nq<|end|>\n<|assistant|>\nr<|end|>\n"
    assert text[3].startswith("<|user|>\n") and text[3].count("x") == 2
    assert text[None] == "<|user|>\n<|end|>\n" or text[None].startswith("<|system|>")
    assert text[4].count("<|end|>") == 700 and len(rows) >= len(turns)
    assert repair_conversations(spark.createDataFrame(
        [], "conv_id long, turn long, role string, text string")).count() == 0


def test_pieces_are_repaired_like_whole_conversations():
    # Made-up roles, "" for unknown ones.
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 7, 40, 90) * 12:
        roles = rng.choice(["", "system", "user", "assistant"], n, p=rng.dirichlet([1] * 4)).tolist()
        whole = chat.Repair(None, roles)
        path = whole.path(chat._cheapest(whole.costs))
        expected = list(chat._turns(1, roles, path, -1, 0, False))
        cuts = [0, *sorted(set(rng.integers(1, n + 1, 5).tolist()) - {n}), n]
        pieces = [roles[a:b] for a, b in zip(cuts, cuts[1:])]
        found = []
        for piece, (start, end, position, part) in zip(
                pieces, chat._combined(map(chat.piece_table, pieces))):
            found += chat._turns(1, piece, chat.Repair(start, piece).path(end), position, part, False)
        assert found == expected


def test_long_conversations_are_shared_by_tasks(spark):
    # Made-up turns: one long conversation without usable roles, equal rows, and short ones.
    turns = [(1, i, None, str(i)) for i in range(12_000)] + [(None, None, "user", "same")] * 3_000
    turns += [(2 + i // 3, i % 3, "user", "x") for i in range(300)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        rows = repair_conversations(spark.createDataFrame(
            turns, "conv_id long, turn long, role string, text string")).withColumn(
                "task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, "true")
    found = sorted((r for r in rows if r.conv_id == 1), key=lambda r: (r.position, r.part))
    assert len({r.task for r in found}) > 1
    assert [r.text for r in found if r.action != "insert"] == [str(i) for i in range(12_000)]
    assert [r.position for r in found] == list(range(12_000))
    assert all(a.role != b.role for a, b in zip(found, found[1:]))
    assert found[-1].rendered.endswith("<|end|>\n")
    assert sum(r.conv_id is None and r.text == "same" for r in rows) == 3_000
    assert sum(r.rendered.endswith("<|end|>\n") and r.action != "insert" for r in rows) == 102
