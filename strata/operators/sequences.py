"""Rows of one key in order of time: the nearest marked rows before and after each of them.

A window over a key would bring all of its rows into one task, however many there are.
Here a key is cut into blocks of time. Windows run within a block, whose distinct times
are bounded by its length, and over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEFORE, UP_TO, AFTER = "before", "up to", "after"


def nearest_marks(rows: DataFrame, by: str, t: str, marks: Mapping[str, tuple[Column, str]],
                  block: int = 86_400) -> DataFrame:
    """Add a column per mark: the time of the nearest row of the same ``by`` where it holds.

    ``rows`` has one row per ``by`` and whole number ``t``. A mark is a condition and where
    to look: ``BEFORE`` or ``AFTER`` a row's own time, or ``UP_TO`` it, itself included.
    Null if there is none. ``by`` may be a struct; nulls inside it are equal.
    """
    def nearest(name: str, value: Column, where: str, *keys: str, own: bool) -> Column:
        """The running latest (or earliest) value over the rows before (or after) each row."""
        *groups, order = keys
        sort = F.desc(order) if where == AFTER else F.asc(order)
        window = Window.partitionBy(*groups).orderBy(sort).rowsBetween(
            Window.unboundedPreceding, 0 if own else -1)
        return (F.min(value) if where == AFTER else F.max(value)).over(window).alias(name)

    cut = rows.withColumn("_block", F.floor(F.col(t) / F.lit(block)))
    times = {name: F.when(holds, F.col(t)) for name, (holds, _) in marks.items()}
    blocks = cut.groupBy(by, "_block").agg(*[
        (F.min if where == AFTER else F.max)(times[name]).alias(name)
        for name, (_, where) in marks.items()])
    others = blocks.select(by, "_block", *[
        nearest(f"_{name}", F.col(name), where, by, "_block", own=False)
        for name, (_, where) in marks.items()])
    within = cut.select("*", *[
        nearest(name, times[name], where, by, "_block", t, own=where == UP_TO)
        for name, (_, where) in marks.items()])
    return within.join(others, [by, "_block"]).select(
        *rows.columns, *[F.coalesce(name, f"_{name}").alias(name) for name in marks])
