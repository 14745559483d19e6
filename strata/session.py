"""Session set-up, table loading and the shared work folder.

Jobs that must write intermediate results (staged replies, rewritten
partitions, saved models) write them under the session's checkpoint folder,
which on a cluster is a shared file system path. The folder is read from the
session; it is never invented here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_parent: ContextVar[str | None] = ContextVar("parent", default=None)


def build_session(master: str = "local[*]", app: str = "strata", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, conf: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = found.get() if found.isDefined() else None
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a shared folder")
    return root.rstrip("/") if root else None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, under the checkpoint folder."""
    return f"{_parent.get() or checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folders(spark: SparkSession, name: str) -> Iterator[None]:
    """Every ``work_dir`` asked for inside lies in one new folder, which is removed at the end.

    What is to stay must be written elsewhere before that.
    """
    from strata.sinks.maintenance import remove_own_folder

    folder = work_dir(spark, name)
    before = _parent.set(folder)
    try:
        yield
    finally:
        _parent.reset(before)
        remove_own_folder(spark, folder)


def arrow_folder(path: str):
    """``(filesystem, path)`` with which pyarrow opens a folder that Spark wrote, in any task."""
    from pyarrow import fs as pafs

    if not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing to the checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
