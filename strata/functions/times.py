"""Time Column helpers: parsing, formatting, epochs and back-fill slices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or a bare date) read as a UTC instant; null if unreadable.

    The zone is fixed in the text, so the result does not depend on the session zone.
    """
    t = F.trim(_col(text))
    full = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    day = F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00 +0000")),
                             F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.coalesce(full, day)


_STYLES = {
    "month": "yyyy-MM",
    "iso": "yyyy-MM-dd'T'HH:mm:ss",
    "compact": "yyyyMMddHHmmss",
    "display": "yyyy-MM-dd HH:mm:ss",
}


def format_time(ts, style: str = "iso") -> Column:
    """Render a timestamp as a month key, ISO 8601, a compact stamp or a display stamp (UTC)."""
    utc = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(utc, _STYLES.get(style, style))


def to_epoch(ts) -> Column:
    """Timestamp → whole epoch seconds (rounded down)."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def to_epoch_micros(ts) -> Column:
    """Timestamp → epoch microseconds."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def from_epoch_ms(n) -> Column:
    """Epoch milliseconds → timestamp."""
    return F.timestamp_millis(_col(n).cast("long"))


def backfill_windows(mark, now, step_seconds: int) -> Column:
    """Array of ``(slice_start, slice_end)`` stepping back from ``now`` to ``mark``.

    Slice k ends at ``now - k*step`` and starts at ``max(now - (k+1)*step, mark)``;
    slices continue while ``now - k*step >= mark``, so neighbours share end points
    and a gap of whole steps ends with the empty slice ``[mark, mark]``. A mark
    later than ``now`` (or null) gives an empty array.
    """
    m = _col(mark).cast("timestamp")
    n = _col(now).cast("timestamp")
    m_s, n_s = F.unix_micros(m), F.unix_micros(n)
    step = F.lit(int(step_seconds) * 1_000_000)
    last = F.floor((n_s - m_s) / step).cast("long")
    ks = F.when(n_s >= m_s, F.sequence(F.lit(0).cast("long"), last)) \
        .otherwise(F.array().cast("array<bigint>"))
    return F.transform(
        ks,
        lambda k: F.struct(
            F.timestamp_micros(F.greatest(n_s - (k + 1) * step, m_s)).alias("slice_start"),
            F.timestamp_micros(n_s - k * step).alias("slice_end"),
        ),
    )


def run_id(ts) -> Column:
    """SHA-1 of the compact stamp of ``ts``: an identifier for one run."""
    return F.sha1(format_time(ts, "compact"))
