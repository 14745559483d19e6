"""Joins: dimension lookups, outer joins, semi joins and the text-reference join.

How a join runs is left to Spark: it broadcasts a side below its byte threshold,
and otherwise sorts and merges, splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def join_calendar(facts: DataFrame, weeks: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of a fact table to a small calendar dimension."""
    return facts.join(weeks, key, "inner")


def join_back(df: DataFrame, derived: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left join of a table to a frame derived from it (one derived row per key)."""
    return df.join(derived, key, "left")


def left_lookups(df: DataFrame, lookups: Iterable[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Chain of left joins, each on a single or composite key."""
    for lookup, key in lookups:
        df = df.join(lookup, key, "left")
    return df


def left_join_mapped(left: DataFrame, right: DataFrame,
                     key_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Left join on several keys that may be named differently on each side."""
    cond = None
    for a, b in key_pairs:
        c = left[a] == right[b]
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left")


def full_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right, list(keys), "full")


def right_join_distinct(counts: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Right join on ``keys``, then drop the duplicate rows that ties create."""
    return counts.join(df, list(keys), "right").distinct()


def semi_join(df: DataFrame, keys_df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df`` (no keys go through the driver)."""
    return df.join(keys_df, key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    return df.join(keys_df, key, "left_anti")


def _name_finder(names):
    """Function text → set of ``names`` occurring in it."""
    if not names:
        return lambda text: set()
    auto = ahocorasick.Automaton()
    for n in names:
        auto.add_word(n, n)
    auto.make_automaton()
    return lambda text: {v for _, v in auto.iter(text)}


def _load_names(stage: str, repo, group) -> list[str]:
    """Names of one (repo, group) from the staged Parquet dataset (pruned by partition)."""
    import pyarrow as pa
    import pyarrow.dataset as ds

    from strata.session import arrow_folder

    filesystem, root = arrow_folder(stage)
    keys = ds.partitioning(pa.schema([("repo", pa.string()), ("name_group", pa.int32())]),
                           flavor="hive")
    data = ds.dataset(root, filesystem=filesystem, format="parquet", partitioning=keys)
    table = data.to_table(columns=["name"],
                          filter=(ds.field("repo") == repo) & (ds.field("name_group") == int(group)))
    return [n for n in table.column("name").to_pylist() if n]


def _match_names(batches, stage: str):
    """Per partition: for each file, every name of its (repo, group) that its text contains."""
    import pandas as pd

    cache: dict = {}
    for pdf in batches:
        rows = []
        for repo, group, path, text in zip(pdf["repo"], pdf["_group"], pdf["path"], pdf["text"]):
            if text is None:
                continue
            finder = cache.get((repo, group))
            if finder is None:
                if len(cache) > 64:
                    cache.clear()
                finder = _name_finder(_load_names(stage, repo, group))
                cache[(repo, group)] = finder
            for name in finder(text):
                rows.append((repo, path, name))
        yield pd.DataFrame(rows, columns=["repo", "path", "name"])


def find_references(names: DataFrame, corpus: DataFrame, names_per_scan: int = 20_000,
                    stage: str | None = None) -> DataFrame:
    """For each ``(repo, name)``, the greatest ``path`` that mentions it, as ``ref_path``.

    See :func:`name_mentions`. Names without a referring file get no row.
    """
    return (name_mentions(names, corpus, names_per_scan, stage)
            .groupBy("repo", "name").agg(F.max("path").alias("ref_path")))


def name_mentions(names: DataFrame, corpus: DataFrame, names_per_scan: int = 20_000,
                  stage: str | None = None) -> DataFrame:
    """``repo, path, name`` for each ``(repo, name)`` and each file of ``corpus`` in that repo
    whose ``text`` contains ``name`` as an exact, case-sensitive substring.

    No pair of (name, file) is formed and no name list travels with the rows:
    the distinct names are staged once (partitioned by repo and by a hash group
    of about ``names_per_scan`` names), each file row carries only its repo's
    group numbers, and each task loads a group's names from the staged table
    once and scans its files with an Aho-Corasick automaton (linear in the text).
    """
    from strata.session import work_dir

    spark = names.sparkSession
    stage = stage or work_dir(spark, "reference-names")
    distinct = names.select("repo", "name") \
        .where(F.col("repo").isNotNull() & F.col("name").isNotNull() & (F.col("name") != "")) \
        .distinct()
    per_repo = distinct.groupBy("repo").agg(F.count("*").alias("_n"))
    # Partition folders must not start with "_": readers skip such paths.
    grouped = distinct.join(per_repo, "repo").withColumn(
        "name_group",
        F.pmod(F.xxhash64("name"), F.ceil(F.col("_n") / F.lit(names_per_scan))).cast("int"))
    grouped.select("repo", "name_group", "name").write.mode("overwrite") \
        .partitionBy("repo", "name_group").parquet(stage)
    groups = spark.read.parquet(stage) \
        .select("repo", F.col("name_group").cast("int").alias("_group")).distinct()
    files = corpus.select("repo", "path", "text").where(F.col("text").isNotNull())
    pairs = files.join(groups, "repo").sortWithinPartitions("repo", "_group")
    schema = T.StructType([
        T.StructField("repo", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
    ])
    return pairs.mapInPandas(lambda it: _match_names(it, stage), schema)


def equal_or_both_null(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)
