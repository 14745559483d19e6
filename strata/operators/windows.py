"""Window operators that stay distributed.

Centred range windows over the whole table would run in one partition if written
as ``Window.orderBy(t).rangeBetween(-h, h)``. Here rows are first reduced to a
histogram of distinct times (a partial aggregate, so a burst of rows at one
time shrinks map-side). Counts then run as range frames per time bucket: each
histogram row is copied into the one or two buckets within ``h`` of it and the
frame runs per bucket. Maxima (and, on request, sums) are built from running
aggregates within blocks of width ``2h + 1`` (see :func:`_block_range`), which
stays linear where a range frame, re-aggregating its frame for every row, would
not.

Ranking over a whole table or a hot group uses :func:`positions`, which ranks by
range partitioning instead of funnelling a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import reliable_checkpoint


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replicate(hist: DataFrame, t: str, half: int, bucket: int) -> DataFrame:
    """Copy each row into every bucket of width ``bucket`` within ``half`` of ``t``."""
    lo = F.floor((F.col(t) - F.lit(half)) / F.lit(bucket))
    hi = F.floor((F.col(t) + F.lit(half)) / F.lit(bucket))
    return hist.withColumn("_b", F.explode(F.sequence(lo, hi)))


def range_aggregate(hist: DataFrame, t: str, value: str, half: int, how: str = "sum",
                    by: Sequence[str] = (), bucket: int | None = None,
                    name: str = "value") -> DataFrame:
    """For each row of ``hist`` (one per distinct ``by + t``), aggregate ``value`` over
    the rows of the same ``by`` whose ``t`` lies within ``half``, both ends included.

    ``how`` is ``sum`` or ``max``. Returns ``by + [t, name]``.
    """
    bucket = bucket or max(8 * half, 1)
    copies = _replicate(hist, t, half, bucket)
    w = Window.partitionBy(*by, "_b").orderBy(F.col(t)).rangeBetween(-half, half)
    fn = {"sum": F.sum, "max": F.max}[how]
    out = copies.withColumn(name, fn(F.col(value)).over(w))
    own = F.floor(F.col(t) / F.lit(bucket)) == F.col("_b")
    return out.where(own).select(*by, t, name)


def _block_range(rows: DataFrame, t: str, value: str, half: int, how: str, name: str,
                 by: Sequence[str] = ()) -> DataFrame:
    """``by + [t, name]`` per distinct ``by + t`` (integer ``t``): the sum or the maximum
    of ``value`` over rows of the same ``by`` whose ``t`` lies within ±half.

    Block decomposition: with blocks of width ``w = 2*half + 1`` on the integer
    axis, ``[t - half, t + half]`` is either exactly one block, or the tail of one
    block (from ``t - half``) plus the head of the next (up to ``t + half``). Each
    part is a running aggregate over the block's values merged with the query
    points, which Spark computes incrementally; the parts are then combined
    (the head is left out when both ends fall in the same block). The cost is
    linear in the rows whatever their density, unlike a sliding range frame,
    which re-aggregates its frame for every row.
    """
    w = 2 * half + 1
    fn = {"sum": F.sum, "max": F.max}[how]
    data = rows.select(*by, F.col(t).cast("long").alias("_k"), F.col(value).alias("_v"),
                       F.lit(None).cast("long").alias("_q"))
    vtype = data.schema["_v"].dataType
    parts = []
    for shift, ascending, part in ((-half, False, "tail"), (half, True, "head")):
        queries = rows.select(*by, (F.col(t) + F.lit(shift)).cast("long").alias("_k"),
                              F.lit(None).cast(vtype).alias("_v"),
                              F.col(t).cast("long").alias("_q"))
        merged = data.unionByName(queries).withColumn("_blk", F.floor(F.col("_k") / F.lit(w)))
        key = F.col("_k").asc() if ascending else F.col("_k").desc()
        running = (Window.partitionBy(*by, "_blk").orderBy(key, F.col("_q").isNotNull())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = merged.withColumn("_m", fn("_v").over(running)).where(F.col("_q").isNotNull())
        if part == "head":
            same_block = F.floor((F.col("_q") - F.lit(half)) / F.lit(w)) == F.col("_blk")
            out = out.where(~same_block)
        parts.append(out.select(*by, "_q", "_m"))
    both = parts[0].unionByName(parts[1])
    agg = F.coalesce(F.sum("_m"), F.lit(0)) if how == "sum" else F.max("_m")
    return both.groupBy(*by, F.col("_q").alias(t)).agg(agg.alias(name))


def range_max(rows: DataFrame, t: str, value: str, half: int, name: str = "value",
              by: Sequence[str] = ()) -> DataFrame:
    """``by + [t, name]``: greatest ``value`` within ±half of each distinct ``t`` (see
    :func:`_block_range`)."""
    return _block_range(rows, t, value, half, "max", name, by)


def range_sum(rows: DataFrame, t: str, value: str, half: int, name: str = "value",
              by: Sequence[str] = ()) -> DataFrame:
    """``by + [t, name]``: sum of ``value`` within ±half of each distinct ``t``."""
    return _block_range(rows, t, value, half, "sum", name, by)


def range_counts(df: DataFrame, t: str, counted: Column, half: int, name: str,
                 by: Sequence[str] = (), method: str = "frame") -> DataFrame:
    """``by + [t, name]``, one row per distinct ``by + t`` of ``df``: rows with
    ``counted`` true and the same ``by`` whose ``t`` lies within ±half (ends included).

    ``method`` ``frame`` runs a range frame per time bucket (fast while few
    distinct times fall within ±half); ``blocks`` uses :func:`range_sum`, linear
    however dense the times are.
    """
    hist = df.groupBy(*by, t).agg(F.sum(counted.cast("long")).alias("_n"))
    if method == "blocks":
        out = range_sum(hist, t, "_n", half, name, by)
    else:
        out = range_aggregate(hist, t, "_n", half, "sum", by=by, name=name)
    return out.withColumn(name, F.col(name).cast("long"))


def range_counts_then_max(df: DataFrame, t: str, counted: Column, count_half: int,
                          max_half: int, count_name: str, max_name: str,
                          method: str = "frame") -> DataFrame:
    """``[t, count_name, max_name]`` per distinct ``t``: the whole-table ±count_half count,
    and the greatest such count among distinct times within ±max_half."""
    counts = range_counts(df, t, counted, count_half, count_name, method=method)
    maxes = range_max(counts, t, count_name, max_half, max_name)
    return counts.join(maxes, [t])


def rolling_count_by(df: DataFrame, t: str, by: str | Column, counted: Column, half: int,
                     name: str) -> DataFrame:
    """Add ``name``: rows with ``counted`` true, the same ``by`` value and ``t`` within ±half."""
    base = df.withColumn("_key", _col(by))
    counts = range_counts(base, t, counted, half, name, by=["_key"])
    return base.join(counts, ["_key", t], "left").drop("_key")


def rolling_count(df: DataFrame, t: str, counted: Column, half: int, name: str) -> DataFrame:
    """Add ``name``: rows with ``counted`` true whose ``t`` is within ±half, over the whole table."""
    return df.join(range_counts(df, t, counted, half, name), [t], "left")


def rolling_count_then_max(df: DataFrame, t: str, counted: Column, count_half: int,
                           max_half: int, count_name: str, max_name: str) -> DataFrame:
    """Add a whole-table ±count_half count, and the greatest such count within ±max_half."""
    both = range_counts_then_max(df, t, counted, count_half, max_half, count_name, max_name)
    return df.join(both, [t], "left")


def standard_scale(x, mean, std) -> Column:
    """``(x - mean) / std``; 0 when the deviation is zero or null."""
    s = _col(std) if not isinstance(std, (int, float)) else F.lit(std)
    m = _col(mean) if not isinstance(mean, (int, float)) else F.lit(mean)
    return F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((_col(x) - m) / s)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  cols: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order`` (ascending, nulls first per element).

    Written as ``min(struct(order..., cols...))``: a hash aggregate whose partial
    stage keeps one row per key per task, so a hot key never gathers in one task.
    Put ``isnull(c)`` before ``c`` in ``order`` for nulls-last keys.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in cols])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
              name: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based row number within ``keys`` by ``order``, without a single-task group.

    Rows are range-partitioned on ``keys + order + a unique tie-break``, so even
    one key holding a third of all rows is spread over many tasks. Each task
    numbers its rows locally; per (task, key) counts, at most one row per key and
    task, give the offset of each task's run of a key. Rows equal in every
    ordering column are interchangeable and receive consecutive numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("_tb", F.monotonically_increasing_id())
    sort_cols = [*[F.col(k) for k in keys], *order, F.col("_tb")]
    ranged = (
        tagged.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    runs = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"),
                                             F.min("_idx").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    runs = runs.select(*[F.col(c).alias(f"_r{c}") for c in ["_pid", *keys]],
                       "_first", "_before")
    if not keys:
        runs = F.broadcast(runs)  # one row per range partition: bounded by the partition count
    cond = [F.col(c).eqNullSafe(F.col(f"_r{c}")) for c in ["_pid", *keys]]
    out = ranged.join(runs, cond, "inner").select(
        *df.columns,
        (F.col("_before") + (F.col("_idx") - F.col("_first")) + F.lit(1)).cast("long").alias(name),
    )
    return out


def sequential_split(df: DataFrame, order: Sequence[Column], eval_fraction: float = 0.25,
                     name: str = "is_eval") -> DataFrame:
    """Hold out the last ``floor(n * eval_fraction)`` rows by ``order`` (``name`` true)."""
    ranked = positions(df, [], order, name="_pos")
    n = ranked.count()
    n_eval = int(n * eval_fraction)
    return ranked.withColumn(name, F.col("_pos") > F.lit(n - n_eval)).drop("_pos")
