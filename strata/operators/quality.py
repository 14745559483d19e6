"""Input checks: schema shape and per-batch size and width gates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaCheckError(ValueError):
    """Raised when an input does not have the expected shape."""


def check_schema(df: DataFrame, n_cols: int, last: str) -> DataFrame:
    """Fail unless ``df`` has ``n_cols`` columns and the last is named ``last``."""
    cols = df.columns
    if len(cols) != n_cols or (cols and cols[-1] != last):
        raise SchemaCheckError(
            f"expected {n_cols} columns ending in {last!r}, got {len(cols)} ending in "
            f"{cols[-1] if cols else None!r}")
    return df


def batch_verdicts(batches: DataFrame, keys: Sequence[str], max_rows: int = 100_000,
                   n_cols: int = 16) -> DataFrame:
    """Verdict per batch from its ``rows`` and ``columns``.

    ``too_many_rows`` when rows >= max_rows, ``wrong_width`` when columns != n_cols,
    else ``ok``. Batches with no rows are skipped.
    """
    verdict = (F.when(F.col("rows") >= max_rows, F.lit("too_many_rows"))
               .when(F.col("columns") != n_cols, F.lit("wrong_width"))
               .otherwise(F.lit("ok")))
    return batches.where(F.col("rows") > 0).select(*keys, "rows", "columns",
                                                    verdict.alias("verdict"))


def gate_batches(rows: DataFrame, verdicts: DataFrame, keys: Sequence[str],
                 mode: str = "warn") -> tuple[DataFrame, DataFrame]:
    """Split rows by their batch verdict.

    ``warn`` keeps every row; ``reject`` drops the rows of batches whose verdict
    is not ``ok``. Returns ``(kept_rows, violations)``.
    """
    violations = verdicts.where(F.col("verdict") != "ok")
    if mode == "reject":
        kept = rows.join(violations.select(*keys), list(keys), "left_anti")
    elif mode == "warn":
        kept = rows
    else:
        raise ValueError(f"unknown gate mode {mode!r}")
    return kept, violations


def row_fingerprint(df: DataFrame) -> tuple[int, int]:
    """``(rows, sum of 64-bit row hashes)``: an order-independent fingerprint of a multiset.

    One aggregate pass, no shuffle of the rows; the sum is taken as a 38-digit
    decimal, so it cannot overflow.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return int(r["n"]), int(r["h"] or 0)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows (as multisets, columns by name)."""
    return row_fingerprint(a) == row_fingerprint(b.select(*a.columns))
