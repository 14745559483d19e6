"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors meet all candidates in tiles, whose integer scores are one Strassen product.
Each tile keeps a short list per anchor: first of the best rows of the anchor's label,
then, once these are known, of the best other rows within the score window that each
positive sets. The lists of all tiles are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.strassen import multiply
from strata.session import table, work_dir

CANDIDATES = 4_096
ANCHORS = 4_096
#: Anchors multiplied at once within a tile; bounds the memory for scores.
STRIP = 256

_LOWEST = np.iinfo(np.int64).min


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` greatest allowed scores of each row, ties by column."""
    masked = np.where(allowed, scores, _LOWEST)
    if masked.shape[1] > count:
        least = np.partition(masked, -count, axis=1)[:, -count]
        allowed = allowed & (masked >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _tiles(anchors: DataFrame, candidates: DataFrame, keys: list[str], listed, schema: str
           ) -> DataFrame:
    """``listed(anchor rows, candidate rows, scores)`` for every tile, within equal ``keys``.

    Groups are cut into tiles of about ``CANDIDATES`` rows and ``ANCHORS`` anchors by the
    hashes of their ids, so that a group of any size is spread over many tasks.
    """
    sizes = (candidates.groupBy(*keys).agg(F.ceil(F.count("*") / CANDIDATES).alias("tiles"))
             .join(anchors.groupBy(*keys).agg(F.ceil(F.count("*") / ANCHORS).alias("blocks")),
                   keys))

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def own(key: str, count: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count))

    right = candidates.join(sizes, keys).select(
        "*", own("vec_id", "tiles").alias("tile"), numbers("blocks").alias("block"))
    left = anchors.join(sizes, keys).select(
        "*", own("anchor_id", "blocks").alias("block"), numbers("tiles").alias("tile"))

    def scored(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(rows):
            rows = rows.sort_values("vec_id")
            wide = np.stack(rows["x"].to_list()).astype(np.int64).T
            for start in range(0, len(asked), STRIP):
                strip = asked.iloc[start:start + STRIP]
                scores = multiply(np.stack(strip["x"].to_list()).astype(np.int64), wide)
                parts += listed(strip, rows, scores)
        return pd.concat(parts) if parts else pd.DataFrame(columns=names)

    names = [field.split()[0] for field in schema.split(", ")]
    where = [*keys, "tile", "block"]
    left = left.toDF(*left.columns)  # both sides may come from one table: tell their columns apart
    return left.groupBy(*where).cogroup(right.groupBy(*where)).applyInPandas(scored, schema)


def best_positives(anchors: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """anchor_id, positive_id and positive_score of the best ``count`` rows of each anchor's label."""
    def listed(asked, found, scores):
        ids = found["vec_id"].to_numpy()
        row, column = _first(scores, asked["anchor_id"].to_numpy()[:, None] != ids, count)
        return [pd.DataFrame({"anchor_id": asked["anchor_id"].to_numpy()[row],
                              "positive_id": ids[column], "positive_score": scores[row, column]})]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return (_tiles(anchors, rows, ["size", "label"], listed,
                   "anchor_id long, positive_id long, positive_score long")
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= count).drop("n"))


def negatives_in_windows(anchors: DataFrame, rows: DataFrame, count: int, low: int, high: int
                         ) -> DataFrame:
    """The best ``count`` rows of other labels for each anchor and each of its ``bounds``.

    A bound is a positive's score; a negative's is from ``low`` to ``high`` percent of it.
    """
    def listed(asked, found, scores):
        ids, labels = found["vec_id"].to_numpy(), found["label"].to_numpy()
        other = asked["label"].to_numpy()[:, None] != labels
        bounds = asked["bounds"].to_list()
        out = []
        for i in range(max(map(len, bounds))):
            has = np.array([len(b) > i for b in bounds])
            bound = np.array([b[i] if len(b) > i else 0 for b in bounds], np.int64)
            least, most = -(-low * bound // 100), high * bound // 100
            inside = (other & has[:, None] & (scores >= least[:, None])
                      & (scores <= most[:, None]))
            row, column = _first(scores, inside, count)
            out.append(pd.DataFrame({
                "anchor_id": asked["anchor_id"].to_numpy()[row], "positive_score": bound[row],
                "negative_id": ids[column], "negative_score": scores[row, column]}))
        return out

    best = (Window.partitionBy("anchor_id", "positive_score")
            .orderBy(F.desc("negative_score"), "negative_id"))
    return (_tiles(anchors, rows, ["size"], listed, "anchor_id long, positive_score long, "
                                                    "negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Mine ``vectors`` (vec_id, label, x array<long>) for the rows where ``anchors`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the greatest
    inner products. For each of them, up to ``negatives`` rows of other labels are returned
    whose score is ``low`` to ``high`` percent of the positive's, best first: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go to
    smaller ids; scores are exact as long as they fit a long.

    Rows with a null id, label, vector or entry take no part. A vec_id that is repeated
    counts once, with its smallest label and vector. Vectors of different lengths are never
    compared. Anchors without a positive, or without a row in its window, return nothing,
    and so does an empty table. Other columns are ignored.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "labelled-vectors")
    (vectors.select("vec_id", "label", "x", F.coalesce(anchors, F.lit(False)).alias("anchor"))
     .where("vec_id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL")
     .where(~F.exists("x", lambda e: e.isNull()))
     .groupBy("vec_id").agg(F.min(F.struct("label", "x", "anchor")).alias("row"))
     .select("vec_id", "row.*", F.size("row.x").alias("size")).write.parquet(path))
    rows = spark.read.parquet(path)
    asked = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "x", "size")
    rows = rows.select("vec_id", "label", "x", "size")
    path = work_dir(spark, "positives")
    best_positives(asked, rows, positives).write.parquet(path)
    found = spark.read.parquet(path)
    bounds = found.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("bounds"))
    return (negatives_in_windows(asked.join(bounds, "anchor_id"), rows, negatives, low, high)
            .join(found, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """Hard negatives in ``embeddings`` for the rows whose vec_id is divisible by ``every``.

    Entries are scaled to integers, floor(256 * entry). To try the search on wrong labels
    too, rows whose vec_id is divisible by 7 get the next of the ten labels. Rows with
    null or non-finite entries take no part.
    """
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e)
                      & (F.abs(e) < float("inf")))
    vectors = table(spark, tables_dir, "embeddings").where(finite).select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10)
        .otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda e: F.floor(e.cast("double") * 256)).alias("x"))
    return hard_negatives(vectors, F.col("vec_id") % every == 0)
