"""Connected components of links between numbers, as joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour instead. The
    number of rounds grows with the logarithm of the longest path. Each round's
    links are stored in the checkpoint folder.
    """
    links = reliable_checkpoint(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(least, "a")
        links = reliable_checkpoint(
            near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
