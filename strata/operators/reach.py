"""Everything reachable from a start, with the fewest steps, by rounds of joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import work_dir


def reachable(start: DataFrame, edges: DataFrame, key_of: Callable[[Column], Column],
              first_level: int = 0) -> DataFrame:
    """``root, node, level`` for every node that each root of ``start`` (root, node) reaches.

    ``edges`` (key, node) lists where a step leads; ``key_of(node)`` is the key under which
    a reached node is looked up, null if no step leaves it. ``level`` counts the fewest
    steps, ``first_level`` for the start. Roots, nodes and keys may be structs; nulls inside
    them are equal.

    Each round joins only what the last one found, drops what was reached before, and is
    stored, so loops end and a lost executor repeats one round at most. There are as many
    rounds as the longest of the shortest ways. Since every round shuffles all that was
    reached, nodes and keys are numbered first and their names are put back in the end.
    """
    spark = start.sparkSession
    folder = work_dir(spark, "reachable")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    edges = stored(edges.where("key IS NOT NULL").distinct(), "edges")
    keys = stored(edges.select("key").distinct()
                  .withColumn("key_id", F.monotonically_increasing_id()), "keys")
    nodes = stored(start.select("node").union(edges.select("node")).distinct()
                   .withColumn("node_id", F.monotonically_increasing_id()), "nodes")
    # Nodes that no step leaves have no key_id.
    nodes = stored(nodes.withColumn("key", key_of(F.col("node"))).join(keys, "key", "left")
                   .select("node", "node_id", "key_id"), "numbered-nodes")

    def numbered(df: DataFrame, *others: str) -> DataFrame:
        named = nodes.withColumnRenamed("node", "_node").withColumnRenamed("key_id", "next_id")
        return df.join(named, F.col("node").eqNullSafe(F.col("_node"))).select(
            *others, "node_id", "next_id")

    steps = stored(numbered(edges.join(keys, "key"), "key_id"), "steps")
    newest, level = numbered(start.select("root", "node").distinct(), "root"), first_level
    while True:
        newest = stored(newest, f"reached/level={level}")
        reached = spark.read.schema(T.StructType(
            [*newest.schema.fields, T.StructField("level", T.IntegerType())])).parquet(f"{folder}/reached")
        if newest.isEmpty():
            return reached.join(nodes, "node_id").select("root", "node", "level")
        newest = (newest.where("next_id IS NOT NULL")
                  .select("root", F.col("next_id").alias("key_id")).distinct()
                  .join(steps, "key_id").select("root", "node_id", "next_id").distinct()
                  .join(reached.select("root", "node_id"), ["root", "node_id"], "left_anti"))
        level += 1
