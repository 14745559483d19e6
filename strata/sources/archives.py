"""CSV members of zip archives, read in parallel by member.

Spark has no zip reader, and a member cannot be split, so the work is spread
by member: a first pass lists the CSV members of every archive (reading only
the zip directories), the member list is spread over tasks, and a second pass
streams each member through pandas' CSV parser in bounded chunks. Archive
bytes are never loaded whole, and nothing passes through the driver except,
when no column list is given, the header line of one member.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHUNK_ROWS = 100_000


def _open(path: str):
    """Seekable binary handle for a local ``file:`` path or any URI pyarrow can open."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _list_members(batches, suffix: str):
    import pandas as pd

    for pdf in batches:
        out = []
        for path in pdf["path"]:
            with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                for info in archive.infolist():
                    if not info.is_dir() and info.filename.lower().endswith(suffix):
                        out.append((path, info.filename, info.file_size))
        yield pd.DataFrame(out, columns=["path", "member", "size"])


def _read_members(batches, columns: Sequence[str], encoding: str, chunk_rows: int):
    import pandas as pd

    for pdf in batches:
        for path, member in zip(pdf["path"], pdf["member"]):
            with _open(path) as handle, zipfile.ZipFile(handle) as archive, \
                    archive.open(member) as raw:
                text = io.TextIOWrapper(raw, encoding=encoding, newline="")
                reader = pd.read_csv(text, dtype=str, keep_default_na=False, na_values=[""],
                                     chunksize=chunk_rows)
                for chunk in reader:
                    if list(chunk.columns) != list(columns):
                        raise ValueError(f"{path}!{member}: header {list(chunk.columns)} "
                                         f"differs from {list(columns)}")
                    chunk = chunk.astype(object).where(chunk.notna(), None)
                    chunk["source_file"] = f"{path}!{member}"
                    yield chunk


def header_of_first_member(spark: SparkSession, root: str, encoding: str = "utf-8") -> list[str]:
    """Column names from the header line of one CSV member (read on the driver)."""
    members = list_members(spark, root).limit(1).collect()
    if not members:
        raise ValueError(f"no CSV members in archives under {root}")
    with _open(members[0]["path"]) as handle, zipfile.ZipFile(handle) as archive, \
            archive.open(members[0]["member"]) as raw:
        first = io.TextIOWrapper(raw, encoding=encoding, newline="").readline()
    import csv

    return next(csv.reader([first]))


def list_members(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """``(path, member, size)`` for every member with ``suffix`` in the ``*.zip`` files below ``root``."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                .option("recursiveFileLookup", True).load(root).select("path"))
    schema = "path string, member string, size long"
    return archives.mapInPandas(lambda it: _list_members(it, suffix), schema)


def read_zipped_csv(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
                    partitions: int | None = None, encoding: str = "utf-8",
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """All-text rows of every headered CSV member of every zip archive below ``root``.

    Empty fields are null. Adds ``source_file`` (``archive!member``). Members are
    spread over ``partitions`` tasks (default: the shuffle partition count);
    repartition the result for downstream parallelism if members are few and large.
    """
    cols = list(columns) if columns else header_of_first_member(spark, root, encoding)
    members = list_members(spark, root)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = members.repartition(n, "path", "member")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols] +
                          [T.StructField("source_file", T.StringType())])
    return members.mapInPandas(lambda it: _read_members(it, cols, encoding, chunk_rows), schema)
