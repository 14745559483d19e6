"""Capture runs with a stored ledger, so that no failed request leaves a hole in the archive.

A server's mark moves past a failed slice as soon as newer ones are stored, so the marks
alone would never ask for it again. The ledger keeps a folder per run with the slices it
asks for (written before the first request), the replies, and in the end the slices that
are still open. The next run asks for those again. If a run ends halfway, the next one
finishes it: replies that were stored are added to the archive without new requests,
otherwise all of its slices are open.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.capture import (BATCH_KEYS, DAY_S, MONTH, NOW, CaptureRun, capture,
                                  high_water_marks_at)
from strata.sinks.batches import folder_names, is_complete, publish_batch

OPEN_COLUMNS = (*BATCH_KEYS, "error")


def _close(spark: SparkSession, archive_path: str, ledger_path: str, run: str) -> None:
    """Add a run's rows to the archive and write down which of its slices stay open."""
    folder = f"{ledger_path}/{run}"
    publish_batch(spark.read.parquet(f"{folder}/run"), archive_path, [MONTH], run)
    spark.read.parquet(f"{folder}/outcomes").where("error IS NOT NULL") \
        .select(*OPEN_COLUMNS).write.mode("overwrite").parquet(f"{folder}/open")


def open_slices(spark: SparkSession, archive_path: str, ledger_path: str) -> DataFrame | None:
    """Slices that no run has stored yet, with the last error; finishes an interrupted run.

    ``None`` if the ledger has no run yet.
    """
    for run in reversed(folder_names(spark, ledger_path)):
        folder = f"{ledger_path}/{run}"
        if is_complete(spark, f"{folder}/run") and not is_complete(spark, f"{folder}/open"):
            _close(spark, archive_path, ledger_path, run)
        if is_complete(spark, f"{folder}/open"):
            return spark.read.parquet(f"{folder}/open")
        if is_complete(spark, f"{folder}/slices"):
            return spark.read.parquet(f"{folder}/slices").withColumn(
                "error", F.lit("the run was interrupted"))
    return None


def capture_with_ledger(spark: SparkSession, archive_path: str, ledger_path: str, fetch: Callable,
                        now: dt.datetime = NOW, step_seconds: int = DAY_S, mode: str = "warn",
                        marks: Callable[[], DataFrame] | None = None) -> CaptureRun:
    """One capture run: new slices back to each server's mark, and all slices still open.

    Each slice is requested once per run. Slices whose request fails, and in mode
    ``reject`` those whose batch breaks the limits, are recorded in ``ledger_path`` with
    their error. Rows are added to the archive exactly once per run. ``marks`` finds the
    marks after an interrupted run has been finished; the default reads them from the
    newest months of the archive. One run at a time may use a ledger.
    """
    ledger_path = ledger_path.rstrip("/")
    still_open = open_slices(spark, archive_path, ledger_path)
    run = f"run-{len(folder_names(spark, ledger_path)):08d}-{uuid.uuid4().hex[:8]}"
    found = marks() if marks else high_water_marks_at(spark, archive_path)
    done = capture(spark, archive_path, fetch, found, now, step_seconds, mode, commit=None,
                   folder=f"{ledger_path}/{run}", retry=still_open)
    _close(spark, archive_path, ledger_path, run)
    return done
