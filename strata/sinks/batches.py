"""Batches added to a partitioned dataset exactly once, whatever fails on the way.

A batch is first written completely beside the data, then claimed by its name with one
rename, then its files are moved into their partitions one by one. A repeated batch finds
the name taken and only moves what is still waiting. The dataset stays an ordinary folder
of Parquet files: older files stay readable, and it can be compacted afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.sinks.files import balanced, unsorted_writes

#: Readers skip folders whose names begin with an underscore.
CLAIMED, STAGED = "_batches", "_staged"


def _file_system(spark: SparkSession, path: str):
    """``(file system, path object maker)`` of the storage that holds ``path``."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job finished writing ``path``."""
    fs, make = _file_system(spark, path)
    return fs.exists(make(f"{path}/_SUCCESS"))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, in order; none if it does not exist."""
    fs, make = _file_system(spark, path)
    if not fs.exists(make(path)):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(make(path)) if s.isDirectory())


def publish_batch(df: DataFrame, path: str, keys: Sequence[str], name: str) -> None:
    """Add ``df`` to the dataset at ``path``, partitioned by ``keys``, once per ``name``.

    If a batch of that name was written before, ``df`` is not even computed. Files
    carry the name of their batch. One writer at a time may use a name. Moving a file
    is one rename, which object stores carry out as a copy.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    fs, make = _file_system(spark, path)
    claimed = make(f"{path}/{CLAIMED}/{name}")
    if not fs.exists(claimed):
        staged = f"{path}/{STAGED}/{uuid.uuid4().hex}"
        with unsorted_writes(spark):
            balanced(df, keys).write.partitionBy(*keys).parquet(staged)
        fs.mkdirs(claimed.getParent())
        if not fs.rename(make(staged), claimed):
            raise OSError(f"cannot claim batch {name!r} in {path}")
    _move_files(fs, make, claimed, make(path), name)


def _move_files(fs, make, source, target, name: str) -> None:
    """Move all data files below ``source`` to the same partitions of ``target``."""
    for status in fs.listStatus(source):
        found = status.getPath()
        if status.isDirectory():
            _move_files(fs, make, found, make(target, found.getName()), name)
        elif not found.getName().startswith(("_", ".")):
            fs.mkdirs(target)
            if not fs.rename(found, make(target, f"{name}-{found.getName()}")):
                raise OSError(f"cannot move {found} to {target}")
