"""Session catalog: external tables over partitioned files, saved tables, views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_external(spark: SparkSession, name: str, path: str, schema_ddl: str,
                      keys: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Expose existing (partitioned) files as a table and discover its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    part = f" PARTITIONED BY ({', '.join(_q(k) for k in keys)})" if keys else ""
    spark.sql(f"CREATE TABLE {_q(name)} ({schema_ddl}) USING {fmt}{part} LOCATION '{path}'")
    if keys:
        spark.sql(f"ALTER TABLE {_q(name)} RECOVER PARTITIONS")
    return spark.table(name)


def replace_table_as(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet",
                     keys: Sequence[str] = ()) -> DataFrame:
    """Materialise a query as a table, replacing it; ``path`` makes it an external table."""
    writer = df.write.mode("overwrite").format(fmt).partitionBy(*keys)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for reuse in SQL (session scoped)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def reset_database(spark: SparkSession, name: str, location: str | None = None,
                   tables: Sequence[str] = ()) -> None:
    """Drop the named tables, then (re)create their database."""
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_q(name)}.{_q(t)}")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(name)}{loc}")
