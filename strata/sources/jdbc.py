"""Relational database source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Result of ``query`` on a database, read in parallel slices.

    With ``partition_column`` (numeric, date or timestamp in the query's output)
    and its bounds, Spark issues ``num_partitions`` range queries, one per task;
    filters and projections on the result are pushed into the SQL it sends.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) q").option("fetchsize", fetch_size))
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("partitioned reads need lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
