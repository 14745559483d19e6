"""Maintenance of partitioned datasets: file statistics, compaction, deduplication, merge.

Rewrites are staged: the new partition contents are first written completely
to a staging folder made by the same run, and only then swapped in with a
dynamic partition overwrite, so the input is never deleted before its
replacement exists. Partitions not being rewritten keep their files. The swap
of a partition at job commit is not atomic, so the staging folder is removed
only after the swap succeeded: if a commit is interrupted, the staged copy
still holds the complete partition contents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import work_dir
from strata.sinks.files import (balanced, overwrite_partitions, overwrite_table,
                                unsorted_writes)

# Rows that one task compares at a time when whole-row duplicates are dropped.
ROWS_PER_TASK = 500_000


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output); never call on user paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def partition_values(spark: SparkSession, path: str, key: str) -> list:
    """Values of the ``key=value`` directories directly under ``path`` (one listing call).

    Only the directory names are read; the null partition comes back as ``None``.
    """
    from urllib.parse import unquote

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    values = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(key + "="):
            value = unquote(name[len(key) + 1:])
            values.append(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
    return values


def newest_partitions(spark: SparkSession, path: str, key: str, n: int) -> list:
    """The ``n`` greatest non-null partition values of a dataset, from its directory names."""
    return sorted((v for v in partition_values(spark, path, key) if v is not None),
                  reverse=True)[:n]


def in_partitions(key: str, values: Iterable) -> Column:
    """Whether ``key`` is one of ``values``, null included."""
    values = list(values)
    found = F.col(key).isin([v for v in values if v is not None])
    return F.when(F.col(key).isNull(), F.lit(None in values)).otherwise(found)


def partition_file_stats(spark: SparkSession, path: str, keys: Sequence[str],
                         fmt: str = "parquet") -> DataFrame:
    """Per partition: data files, rows and bytes, from file metadata.

    Only the ``_metadata`` columns are read, so no data pages are decoded; the
    work is spread over the scan tasks.
    """
    df = spark.read.format(fmt).load(path)
    per_file = df.groupBy(*keys, F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_size").alias("file_size")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*keys).agg(
        F.count("file_path").alias("files"),
        F.sum("rows").alias("rows"),
        F.sum("file_size").alias("bytes"),
    )


def fragmented_values(spark: SparkSession, path: str, key: str, min_files: int = 2,
                      values: Iterable | None = None) -> list:
    """Values of ``key`` whose partition holds at least ``min_files`` files (metadata)."""
    stats = partition_file_stats(spark, path, [key])
    if values is not None:
        stats = stats.where(in_partitions(key, values))
    return [r[0] for r in stats.where(F.col("files") >= min_files).select(key).collect()]


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` without whole-row duplicates.

    The number of tasks follows the number of rows, so that a task's memory does not.
    Rows are dealt out before they are compared: a task that reads a file would otherwise
    first keep all of its distinct rows. ``df`` is counted, so it should be read from files.
    """
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return df.repartition(df.count() // ROWS_PER_TASK + 1, *columns).dropDuplicates()


def _swap_in(spark: SparkSession, staged_df: DataFrame, path: str, key: str,
             stage: str, one_file: bool) -> None:
    with unsorted_writes(spark):
        balanced(staged_df, [key]).write.mode("overwrite").partitionBy(key).parquet(stage)
    staged = spark.read.schema(staged_df.schema).parquet(stage)
    if one_file:
        overwrite_partitions(staged.repartition(key), path, [key], balance=False)
    else:
        overwrite_partitions(staged, path, [key])
    remove_own_folder(spark, stage)


def compact_partitions(spark: SparkSession, path: str, key: str,
                       values: Iterable | None = None) -> list:
    """Rewrite every partition of ``key`` that holds more than one file into one file.

    Single-file partitions are not touched. Returns the rewritten values.
    """
    targets = fragmented_values(spark, path, key, 2, values)
    if not targets:
        return []
    src = spark.read.parquet(path).where(in_partitions(key, targets))
    _swap_in(spark, src, path, key, work_dir(spark, "compact-stage"), True)
    return targets


def dedup_partitions(spark: SparkSession, src: str, dst: str, key: str,
                     values: Iterable | None = None, fragmented_only: bool = False) -> DataFrame:
    """Copy partitions of ``src`` to ``dst`` without whole-row duplicates.

    Every partition is processed unless ``fragmented_only`` (only partitions with
    more than one file) or ``values`` narrow it. Only the partitions written are
    replaced in ``dst``. Running it again on its own output changes nothing.
    """
    df = spark.read.parquet(src)
    chosen = list(values) if values is not None else None
    if fragmented_only:
        chosen = fragmented_values(spark, src, key, 2, chosen)
    if chosen is not None:
        df = df.where(in_partitions(key, chosen))
    clean = distinct_rows(df)
    if same_path(src, dst):
        _swap_in(spark, clean, dst, key, work_dir(spark, "dedup-stage"), False)
    else:
        overwrite_partitions(clean, dst, [key])
    return spark.read.parquet(dst)


def merge_partitions(spark: SparkSession, path: str, new_rows: DataFrame, key: str) -> list:
    """Upsert ``new_rows``: each touched partition becomes the distinct union of its
    stored rows and the new rows; other partitions keep their files. Idempotent.
    """
    touched = [r[0] for r in new_rows.select(key).distinct().collect()]
    if not touched:
        return []
    stored = spark.read.parquet(path)
    existing = stored.where(in_partitions(key, touched))
    merged = distinct_rows(existing.unionByName(new_rows.select(*stored.columns)))
    _swap_in(spark, merged, path, key, work_dir(spark, "merge-stage"), False)
    return touched


def same_path(a: str, b: str) -> bool:
    from strata.sinks.files import _norm

    return _norm(a) == _norm(b)


def csv_to_parquet(spark: SparkSession, files: DataFrame, dst: str, infer: bool = True) -> list:
    """One typed Parquet dataset per CSV file, named by the file's stem.

    ``files`` has columns ``path`` and ``name``; the list of tables is metadata.
    """
    written = []
    for row in files.select("path", "name").distinct().collect():
        df = spark.read.csv(row["path"], header=True, inferSchema=infer)
        target = f"{dst.rstrip('/')}/{row['name']}"
        overwrite_table(df, target, sources=[row["path"]])
        written.append((row["name"], target))
    return written
