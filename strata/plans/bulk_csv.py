"""Bulk CSV: zipped all-text CSV → rows bucketed by the digits of an id → partitioned Parquet.

Large respondent extracts arrive as zip archives of CSV files. Every field is
loaded as text (no inference, so leading zeros and odd values survive); each
row is assigned to one of ``n`` buckets from the digits of its respondent id,
and the rows are written partitioned by bucket. The per-bucket counts are
reconciled with the number of rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import digit_bucket
from strata.operators.aggregates import partition_counts
from strata.sinks.files import overwrite_table
from strata.sources.archives import read_zipped_csv

BUCKETS = 10
KEY = "partition_key"


def bucket_rows(df: DataFrame, id_col: str, n: int = BUCKETS) -> DataFrame:
    """Add ``partition_key``: digits of ``id_col`` as a 64-bit integer, modulo ``n``."""
    return df.withColumn(KEY, digit_bucket(id_col, n))


def load_buckets(spark: SparkSession, archives: str, dst: str, id_col: str,
                 n: int = BUCKETS) -> DataFrame:
    """Read every CSV member of the archives, bucket the rows and write them by bucket.

    Returns the stored rows (read back from ``dst``).
    """
    rows = bucket_rows(read_zipped_csv(spark, archives), id_col, n).drop("source_file")
    overwrite_table(rows, dst, keys=[KEY], sources=[archives])
    return spark.read.parquet(dst)


def bucket_counts(stored: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Rows per bucket (null its own group); fails if they do not add up to ``expected_rows``."""
    counts = partition_counts(stored, KEY).withColumn(KEY, F.col(KEY).cast("int"))
    if expected_rows is not None:
        total = counts.agg(F.sum("rows")).first()[0] or 0
        if total != expected_rows:
            raise RuntimeError(f"bucketed rows {total} do not reconcile with {expected_rows} read")
    return counts
