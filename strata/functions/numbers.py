"""Numeric Column helpers: labels, fiscal periods, packed keys, padding, ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_label(count, k: int = 15) -> Column:
    """``count >= k``; a null count is false."""
    return F.coalesce(_col(count) >= F.lit(k), F.lit(False))


def roll_period(yr_per) -> Column:
    """Fiscal period text ``YYYYPP``: period 13 becomes period 01 of the next year."""
    p = _col(yr_per)
    year = F.substring(p, F.lit(1), F.length(p) - F.lit(2)).try_cast("int")
    return F.when(F.right(p, F.lit(2)) == F.lit("13"),
                  F.concat((year + F.lit(1)).cast("string"), F.lit("01"))).otherwise(p)


def split_packed_key(n) -> tuple[Column, Column, Column]:
    """``corp * 10^7 + store * 1000 + dept`` → zero-padded (corp, store, dept) texts."""
    key = _col(n).cast("decimal(20,0)")
    corp = F.floor(key / F.lit(10_000_000)).cast("long")
    store = F.pmod(F.floor(key / F.lit(1000)).cast("long"), F.lit(10_000))
    dept = F.pmod(key.cast("long"), F.lit(1000))
    corp, store, dept = (F.lpad(corp.cast("string"), 3, "0"), F.lpad(store.cast("string"), 4, "0"),
                         F.lpad(dept.cast("string"), 3, "0"))
    return corp, store, dept


def pad_amount(x, width: int = 8) -> Column:
    """``floor(|x|)`` as text, zero-padded to ``width`` and cut to ``width`` if longer.

    The sign is lost, as in the fixed-field file layout this serves.
    """
    return F.lpad(F.floor(F.abs(_col(x))).cast("string"), width, "0")


def rounded_ratio(a, b, places: int = 3) -> Column:
    """``round(a / b, places)`` half up; null on a zero or null divisor."""
    return F.round(F.try_divide(_col(a), _col(b)), places)


def log_count(x) -> Column:
    """Natural log of ``x + 1``."""
    return F.log1p(_col(x).cast("double"))


def interaction(flag, x) -> Column:
    """``x`` times a boolean flag taken as 0 or 1."""
    return _col(flag).cast("int").cast("double") * _col(x)


def digit_bucket(identifier, n: int = 10) -> Column:
    """Digits of ``identifier`` read as a 64-bit integer, modulo ``n`` (non-negative).

    Null when the text has no digits or the number does not fit in 64 bits.
    """
    digits = F.regexp_replace(_col(identifier), r"[^0-9]", "")
    return F.pmod(digits.try_cast("long"), F.lit(n)).cast("int")
