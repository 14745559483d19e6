"""Aggregations. All are hash aggregates with a partial (map-side) stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(df: DataFrame, predicate: Column | None = None, name: str = "rows") -> DataFrame:
    """Filtered row count as a one-row frame."""
    src = df if predicate is None else df.where(predicate)
    return src.agg(F.count(F.lit(1)).alias(name))


def grouped_share(df: DataFrame, keys: Sequence[str], total: str, num: str, den: str,
                  total_name: str = "total", share_name: str = "share",
                  total_places: int = 1, share_places: int = 3) -> DataFrame:
    """Per group: ``sum(total)`` rounded half up, and ``sum(num) / sum(den)`` rounded half up.

    The ratio is exact: with ``s = 10^share_places`` it is
    ``sign(n*d) * ((2*s*|n| + |d|) div (2*|d|)) / s`` in integer division, so
    no intermediate quotient is rounded. It is null when the divisor sum is
    zero or null. Values are cast to double last.
    """
    agg = df.groupBy(*keys).agg(
        F.sum(total).alias("_t"), F.sum(num).alias("_n"), F.sum(den).alias("_d"))
    scale = 10 ** share_places
    units = F.expr(f"(2 * {scale} * abs(_n) + abs(_d)) div (2 * abs(_d))")
    negative = (F.col("_n") < 0) != (F.col("_d") < 0)
    signed = F.when(negative, -units).otherwise(units)
    share = F.when(F.col("_d").isNull() | (F.col("_d") == 0) | F.col("_n").isNull(),
                   F.lit(None)).otherwise(signed.cast(f"decimal(38,{share_places})")
                                          / F.lit(scale))
    return agg.select(
        *keys,
        F.round(F.col("_t"), total_places).cast("double").alias(total_name),
        F.round(share, share_places).cast("double").alias(share_name),
    )


def mean_of_sums(df: DataFrame, outer: Sequence[str], inner: Sequence[str], amount: str,
                 period: str | None = None, places: int | None = None,
                 name: str = "mean") -> DataFrame:
    """Sum ``amount`` per ``outer + inner`` group, then the mean of those sums per ``outer``.

    Absent inner groups do not count as zero; null sums are ignored by the mean.
    When ``period`` is given, its greatest value per outer group is carried along.
    """
    inner_aggs = [F.sum(amount).alias("_sum")]
    if period:
        inner_aggs.append(F.max(period).alias("_per"))
    sums = df.groupBy(*outer, *inner).agg(*inner_aggs)
    mean = F.avg("_sum")
    if places is not None:
        mean = F.round(mean, places)
    outer_aggs = [mean.alias(name)]
    if period:
        outer_aggs.append(F.max("_per").alias(period))
    return sums.groupBy(*outer).agg(*outer_aggs)


def high_water_mark(df: DataFrame, ts, by: Sequence[str] = (), name: str = "mark") -> DataFrame:
    """Latest non-null time per group (or overall); groups without one get no row."""
    src = df.where(_col(ts).isNotNull())
    return src.groupBy(*by).agg(F.max(_col(ts)).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; nulls compare equal."""
    return df.dropDuplicates()


def partition_counts(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Rows per value of ``key`` (null its own group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def column_moments(df: DataFrame, col, ddof: int = 1) -> DataFrame:
    """One row: ``n``, ``mean`` and standard deviation (``ddof`` 1 sample, 0 population)."""
    std = F.stddev_samp(col) if ddof == 1 else F.stddev_pop(col)
    return df.agg(F.count(_col(col)).alias("n"), F.avg(_col(col)).alias("mean"),
                  std.alias("std"))
