"""File sinks: partitioned appends and overwrites, CSV, text lines, JSON Lines, documents."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    return os.path.normpath(p) if "://" not in p else p.rstrip("/")


def same_or_nested(a: str, b: str) -> bool:
    """True when one path is, or lies inside, the other."""
    a, b = _norm(a), _norm(b)
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def balanced(df: DataFrame, keys: Sequence[str], balance: bool = True) -> DataFrame:
    """Rows grouped by partition key before a partitioned write (``REBALANCE`` hint).

    Without it every task writes a file into every partition it holds. Adaptive
    execution sizes the rebalanced partitions: small ones are merged, and a hot
    key is split over several tasks (and files) instead of one.
    """
    return df.hint("rebalance", *keys) if keys and balance else df


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 4) -> Iterator[None]:
    """Let a task write up to ``open_files`` partitions at a time, in the order its rows come.

    Otherwise Spark first sorts a task's rows by partition, which for a large partition
    takes as much memory as there is.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def append_partitioned(df: DataFrame, path: str, keys: Sequence[str] = (), fmt: str = "parquet",
                       balance: bool = True) -> None:
    """Add files under ``key=value`` directories; existing files stay."""
    with unsorted_writes(df.sparkSession):
        balanced(df, keys, balance).write.mode("append").format(fmt).partitionBy(*keys).save(path)


def overwrite_partitions(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet",
                         balance: bool = True) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files.

    Spark writes the new files to a staging folder and swaps each touched
    partition at job commit, so a failed job leaves the dataset as it was.
    """
    with unsorted_writes(df.sparkSession):
        (balanced(df, keys, balance).write.mode("overwrite").format(fmt)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).save(path))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", keys: Sequence[str] = (),
                    sources: Sequence[str] = (), balance: bool = True) -> None:
    """Replace a whole dataset, optionally partitioned.

    Refuses when ``path`` is one of ``sources`` (or nested with one): a static
    overwrite deletes the destination before the job reads it.
    """
    for src in sources:
        if same_or_nested(path, src):
            raise ValueError(f"refusing to overwrite {path!r}, which is also being read")
    (balanced(df, keys, balance).write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "static")
     .partitionBy(*keys).save(path))


def write_csv(df: DataFrame, path: str, single: bool = False, order: Sequence = ()) -> None:
    """Headered CSV. With ``single``, one file: upstream work stays parallel and only
    the final, already reduced rows are gathered into one writing task."""
    out = df
    if single:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.orderBy(*order)
    out.write.mode("overwrite").option("header", True).csv(path)


def delimited_line(cols: Sequence[str], sep: str = ",") -> F.Column:
    """Unquoted joined fields; a null field is skipped together with its separator."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])


def write_delimited(df: DataFrame, path: str, cols: Sequence[str], sep: str = ",",
                    single: bool = True) -> DataFrame:
    """Unquoted delimited lines without a header, as text files. Returns the lines."""
    lines = df.select(delimited_line(cols, sep).alias("line"))
    out = lines.repartition(1) if single else lines
    out.write.mode("overwrite").text(path)
    return lines


JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON record per line; null fields are written as ``null``, not left out.

    Times keep their microseconds (Spark's default JSON format stops at milliseconds).
    """
    (df.write.mode("overwrite").option("ignoreNullFields", False)
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))


def _write_batch(batches, directory: str, name_col: str, body_col: str, suffix: str):
    """Write each row's body to ``directory/<name><suffix>``; yield the manifest rows."""
    import uuid

    import pandas as pd
    from pyarrow import fs as pafs

    filesystem, root = pafs.FileSystem.from_uri(directory if "://" in directory
                                                else "file://" + os.path.abspath(directory))
    filesystem.create_dir(root, recursive=True)
    for pdf in batches:
        paths = []
        for name, body in zip(pdf[name_col], pdf[body_col]):
            target = f"{root}/{name}{suffix}"
            temp = f"{root}/.{name}{suffix}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp) as out:
                out.write((body or "").encode("utf-8"))
            filesystem.move(temp, target)
            paths.append(f"{directory.rstrip('/')}/{name}{suffix}")
        yield pd.DataFrame({name_col: pdf[name_col], "path": paths})


def write_documents(df: DataFrame, directory: str, name_col: str, body_col: str,
                    suffix: str = ".xml") -> DataFrame:
    """One file per row, written by the executors; returns the manifest ``(name, path)``.

    Each file is written to a temporary name and renamed into place, so a retried
    task rewrites the same file and readers never see a partial document. The
    returned frame is lazy: write it (or count it) once to perform the writes.
    """
    schema = T.StructType([T.StructField(name_col, T.StringType()),
                           T.StructField("path", T.StringType())])
    rows = df.select(F.col(name_col).cast("string").alias(name_col), F.col(body_col))
    return rows.mapInPandas(
        lambda it: _write_batch(it, directory, name_col, body_col, suffix), schema)
