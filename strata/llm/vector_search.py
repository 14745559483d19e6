"""Approximate nearest neighbours: a small-world graph per shard, results merged.

Equal vectors are indexed once. Of each group of equal vectors a search can
return at most the ``k`` smallest ids besides the query's own, so these are all
that the merge looks up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.hnsw import SmallWorld
from strata.session import table, work_dir

#: Every query searches every shard, at a cost that hardly depends on the shard's size.
SHARD_VECTORS = 10_000
QUERY_BLOCK = 10_000

_INDEX = ("size int, shard long, nodes binary, vectors binary, layers int, links binary, "
          "entry int")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that have a direction: finite, complete, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", "embedding")
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(finite & F.exists("embedding", lambda x: x != 0)))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, path: str, shard_vectors: int = SHARD_VECTORS) -> None:
    """Write a graph for every shard of ``vectors`` (node, embedding), a row each, to ``path``.

    A shard takes about ``shard_vectors`` vectors of one dimension. Its row holds
    their ids, the vectors as doubles, and the neighbour arrays of all layers.
    """
    shards = max(1, -(-vectors.count() // shard_vectors))

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        original = _matrix(rows["embedding"])
        world = SmallWorld.build(_unit(original))
        return pd.DataFrame({
            "size": [original.shape[1]], "shard": [int(rows["shard"].iloc[0])],
            "nodes": [rows["node"].to_numpy("<i8").tobytes()],
            "vectors": [original.astype("<f8").tobytes()], "layers": [len(world.links)],
            "links": [b"".join(x.astype("<i4").tobytes() for x in world.links)],
            "entry": [world.entry]})

    (vectors.select("node", "embedding", F.size("embedding").alias("size"),
                    F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"))
     .groupBy("size", "shard").applyInPandas(graph, _INDEX).write.parquet(path))


def search_index(spark: SparkSession, path: str, queries: DataFrame, count: int,
                 degree: int = 16) -> DataFrame:
    """For ``queries`` (query_id, embedding): the ``count`` nearest nodes found in each shard.

    Returns query_id, node and score, the cosine in double precision. Queries
    meet every shard of their dimension in blocks of about ``QUERY_BLOCK``.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    index = spark.read.schema(_INDEX).parquet(path)
    places = spark.read.schema(_INDEX).parquet(path).select("size", "shard")
    blocked = queries.select("query_id", "embedding", F.size("embedding").alias("size"),
                             F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
    numbers = F.sequence(*[F.lit(n).cast("long") for n in (0, blocks - 1)])
    copies = index.withColumn("block", F.explode(numbers))

    def nearest(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(shard) and len(asked):
            row = shard.iloc[0]
            nodes = np.frombuffer(row["nodes"], "<i8")
            original = np.frombuffer(row["vectors"], "<f8").reshape(len(nodes), -1)
            flat = np.frombuffer(row["links"], "<i4")
            lowest = len(nodes) * 2 * degree
            links = [flat[:lowest].reshape(len(nodes), -1),
                     *flat[lowest:].reshape(row["layers"] - 1, len(nodes), degree)]
            world = SmallWorld(_unit(original), links, int(row["entry"]))
            lengths = np.linalg.norm(original, axis=1)
            wanted = _matrix(asked["embedding"])
            for query, vector, unit in zip(asked["query_id"], wanted, _unit(wanted)):
                found = world.nearest(unit, count)
                scores = original[found] @ vector / (lengths[found] * np.linalg.norm(vector))
                out += zip([query] * len(found), nodes[found].tolist(), scores.tolist())
        return pd.DataFrame(out, columns=["query_id", "node", "score"])

    asked = blocked.join(places, "size")
    keys = ["size", "shard", "block"]
    return (copies.groupBy(*keys).cogroup(asked.groupBy(*keys))
            .applyInPandas(nearest, "query_id long, node long, score double"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5,
                       shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest ``vectors`` (vec_id, embedding) of each query, by cosine.

    ``queries`` has the same columns; a query never finds its own vec_id. Returns
    query_id, rank from 1, vec_id and score, ties by the smaller vec_id. Vectors that
    are null, zero, incomplete or not finite take no part, and vectors of another
    dimension are never compared.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = (usable.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
             .withColumn("node", F.first("vec_id").over(order)))
    path = work_dir(spark, "vector-copies")
    first.write.parquet(path)
    copies = spark.read.parquet(path)
    index = work_dir(spark, "vector-index")
    build_index(copies.where("copy = 1").select("node", "embedding"), index, shard_vectors)
    asked = usable_vectors(queries).withColumnRenamed("vec_id", "query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (search_index(spark, index, asked, k + 1)
            .join(copies.select("node", "vec_id"), "node").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """Nearest neighbours in ``embeddings`` of the rows whose vec_id is divisible by ``every``."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
