"""Row filters and predicates, all pushed down by Catalyst where the source allows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Conjunction of equalities ``col == value``."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_in(df: DataFrame, col, values: Iterable) -> DataFrame:
    return df.where(_col(col).isin(list(values)))


def between(expr, lo=None, hi=None) -> Column:
    """Inclusive bounds, either optional."""
    c = _col(expr)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def filter_between(df: DataFrame, expr, lo=None, hi=None) -> DataFrame:
    return df.where(between(expr, lo, hi))


def not_prefixed(col, prefixes: Iterable[str]) -> Column:
    """True unless the value starts with one of ``prefixes`` (case-sensitive)."""
    cond = F.lit(True)
    for p in prefixes:
        cond = cond & ~_col(col).startswith(p)
    return cond


def exclude_prefixes(df: DataFrame, col, prefixes: Iterable[str] = ("M", "N")) -> DataFrame:
    return df.where(not_prefixed(col, prefixes))


def since_anchor(df: DataFrame, ts, anchor, days: int) -> DataFrame:
    """Rows with ``ts >= anchor - days``; no upper bound."""
    lower = F.lit(anchor).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return df.where(_col(ts) >= lower)


def trailing_days(df: DataFrame, ts, days: int) -> DataFrame:
    """Rows with ``ts >= max(ts) - days``, the maximum taken as a scalar subquery."""
    latest = df.agg(F.max(_col(ts))).scalar()
    return df.where(_col(ts) >= latest - F.make_dt_interval(F.lit(days)))


def tag_source_month(df: DataFrame, source: str | Column, ts_text, name: str = "ym") -> DataFrame:
    """Add the source name and a ``yyyy-MM`` key from the first 7 characters of the time text."""
    src = source if isinstance(source, Column) else F.lit(source)
    return df.withColumns({"source": src, name: F.substring(_col(ts_text), 1, 7)})


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Parameterised SQL (named ``:markers``; ``IDENTIFIER(:name)`` for table names)."""
    return spark.sql(text, args=params or None)
