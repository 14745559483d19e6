"""State capture: incremental pulls of monitoring state history into a month-partitioned archive.

Each monitoring server reports state changes. A capture run finds the latest
captured time per server (its *mark*) in the newest months of the archive,
plans time slices stepping back from ``now`` to the mark, fetches every
``(server, slice)``, checks each fetched batch against size and width limits,
tags the rows with their month and adds them to the archive in one write.
Replies are stored once before they are used, so no request is repeated, and
the archive is written once per run, so a crash leaves no hole.

Clean-up jobs deduplicate, compact and merge month partitions (see
:mod:`strata.sinks.maintenance`). Entries that arrive after their server's
mark has passed them are never fetched; :func:`missed_entries` finds them.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.records import explode_entries
from strata.functions.times import backfill_windows
from strata.operators.joins import anti_join
from strata.operators.ordering import latest_partitions
from strata.operators.quality import batch_verdicts, gate_batches
from strata.session import work_dir
from strata.sinks.files import append_partitioned
from strata.sinks.maintenance import (
    compact_partitions, dedup_partitions, merge_partitions, newest_partitions,
    partition_file_stats,
)
from strata.sources.http import fetch_windows

# The fourteen fields of one entry of a state-history reply, in reply order.
REPLY_FIELDS = ("state_history_id", "instance_id", "state_time", "object_id", "objecttype_id",
                "host_name", "service_description", "state_change", "state", "state_type",
                "current_check_attempt", "max_check_attempts", "last_state", "output")
SERVER = "nagios_server"
MONTH = "ym_state_time"
LOG_COLUMNS = (REPLY_FIELDS[0], SERVER, *REPLY_FIELDS[1:])
ARCHIVE_COLUMNS = (*LOG_COLUMNS, MONTH)
BATCH_KEYS = (SERVER, "slice_start", "slice_end")
NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DAY_S = 86_400
HOUR_S = 3_600
MAX_ROWS = 100_000
WIDTH = len(REPLY_FIELDS) + 2
REPLY_LIST = "stateentry"
HISTORY_PATH = "/nagios/api/v1/objects/statehistory"
# Replies can be megabytes long, and a reader takes a row group's first 4,096 at once. Parquet
# would look at a row group's size only after 100 of them.
REPLY_FILES = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1,
               "parquet.page.size.row.check.min": 1}


def state_instant(text: Column | str = "state_time") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; anything else is null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def month_tag(text: Column | str = "state_time") -> Column:
    """``yyyy-MM`` partition key: the first 7 characters of the time text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.substring(c, 1, 7)


def tag_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, month_tag()).select(*ARCHIVE_COLUMNS)


# Marks and slices ----------------------------------------------------------------


def high_water_marks(archive: DataFrame, months: int = 2) -> DataFrame:
    """Latest parsed state time per server within the ``months`` newest partitions."""
    recent = latest_partitions(archive, MONTH, months, columns=[SERVER, "state_time"])
    return (recent.select(SERVER, state_instant().alias("mark")).where(F.col("mark").isNotNull())
            .groupBy(SERVER).agg(F.max("mark").alias("mark")))


def high_water_marks_at(spark: SparkSession, archive_path: str, months: int = 2) -> DataFrame:
    """Marks of a stored archive; the newest months are found from its folder names,
    so only those partitions are scanned."""
    newest = newest_partitions(spark, archive_path, MONTH, months)
    recent = spark.read.parquet(archive_path).where(F.col(MONTH).isin(newest)) \
        .select(SERVER, "state_time")
    return (recent.select(SERVER, state_instant().alias("mark")).where(F.col("mark").isNotNull())
            .groupBy(SERVER).agg(F.max("mark").alias("mark")))


def overall_mark(archive: DataFrame) -> DataFrame:
    """One row: the latest parsed state time within the newest month partition."""
    newest = latest_partitions(archive, MONTH, 1, columns=["state_time"])
    return newest.select(F.max(state_instant()).alias("mark"))


def plan_slices(marks: DataFrame, now: dt.datetime = NOW, step_seconds: int = DAY_S
                ) -> tuple[DataFrame, DataFrame]:
    """``(slices, future)``: slices back from ``now`` to each server's mark, and the
    servers whose mark is later than ``now`` (they get no slices)."""
    now_c = F.lit(now).cast("timestamp")
    ok = marks.where(F.col("mark") <= now_c)
    slices = ok.select(SERVER, F.inline(backfill_windows("mark", now_c, step_seconds)))
    future = marks.where(F.col("mark") > now_c).select(
        SERVER, "mark", F.lit("mark is later than now").alias("error"))
    return slices, future


def every_server_marks(servers: DataFrame, mark: DataFrame) -> DataFrame:
    """One overall mark (a single value, read on the driver) given to every server."""
    first = mark.first()
    value = first[0] if first is not None else None
    marks = servers.select(SERVER).distinct().withColumn("mark", F.lit(value).cast("timestamp"))
    return marks.where(F.col("mark").isNotNull())


def every_server_slices(servers: DataFrame, mark: DataFrame, now: dt.datetime = NOW,
                        step_seconds: int = HOUR_S) -> tuple[DataFrame, DataFrame]:
    """Slices of one overall mark for every server."""
    return plan_slices(every_server_marks(servers, mark), now, step_seconds)


def history_requests(slices: DataFrame, domain: str = "web.example.com") -> DataFrame:
    """The request for each slice: address, bounds in epoch seconds, and reply format.

    The server's key is not part of it; :func:`strata.sources.http.query_transport` adds it
    when the request is sent.
    """
    address = F.concat(F.lit("https://"), F.col(SERVER), F.lit(f".{domain}{HISTORY_PATH}"))
    return slices.select(SERVER, address.alias("address"),
                         F.unix_seconds("slice_start").alias("starttime"),
                         F.unix_seconds("slice_end").alias("endtime"), F.lit("json").alias("format"))


def history_address(server: str, domain: str = "web.example.com") -> str:
    """Where a server's state-history service answers."""
    return f"https://{server}.{domain}{HISTORY_PATH}"


# Fetchers: each returns (entry rows, one row per request) -------------------------


def table_fetcher(log: DataFrame) -> Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]:
    """Fetch from a table mirroring the service: entries of the slice's server whose
    parsed time lies in ``[slice_start, slice_end]``; null times are never returned.

    Written as a range join bucketed by the slice step: each slice is copied into
    the (at most three) step-wide buckets it touches and joined on
    ``(server, bucket)``, so no server's rows are paired with all its slices.
    """
    width = len([c for c in REPLY_FIELDS if c in log.columns]) + 2

    def fetch(slices: DataFrame, step_seconds: int) -> tuple[DataFrame, DataFrame]:
        step = F.lit(step_seconds)
        entries = (log.select(*LOG_COLUMNS).withColumn("_t", state_instant())
                   .where(F.col("_t").isNotNull())
                   .withColumn("_b", F.floor(F.unix_seconds("_t") / step)))
        buckets = slices.withColumn("_b", F.explode(F.sequence(
            F.floor(F.unix_seconds("slice_start") / step),
            F.floor(F.unix_seconds("slice_end") / step))))
        joined = entries.join(buckets, [SERVER, "_b"]) \
            .where(F.col("_t").between(F.col("slice_start"), F.col("slice_end")))
        rows = joined.select(*BATCH_KEYS, *REPLY_FIELDS, F.lit(width).alias("_width"))
        requests = slices.select(*BATCH_KEYS, F.lit(None).cast("long").alias("duration_ms"),
                                 F.lit(None).cast("string").alias("error"))
        return rows, requests

    return fetch


def explode_replies(replies: DataFrame, source: str = SERVER) -> DataFrame:
    """Rows of the entries of JSON reply bodies ``{"stateentry": [...]}``.

    Entries are read as maps, so the width of each entry (its number of fields,
    plus the server and month tags) is known; fields come out as text.
    """
    entry_type = T.MapType(T.StringType(), T.StringType())
    entries = explode_entries("body", REPLY_LIST, entry_type)
    exploded = replies.select("*", F.explode(entries).alias("_e"))
    return exploded.select(
        *[c for c in replies.columns if c not in ("body", "duration_ms", "error")],
        *[F.col("_e")[f].alias(f) for f in REPLY_FIELDS],
        (F.size("_e") + F.lit(2)).alias("_width"))


def http_fetcher(transport_factory: Callable, fail_on_error: bool = False
                 ) -> Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]:
    """Fetch over HTTP with an injected transport (see :mod:`strata.sources.http`).

    Replies are stored before rows and requests are derived from them, so each
    slice is requested once.
    """

    def fetch(slices: DataFrame, step_seconds: int) -> tuple[DataFrame, DataFrame]:
        folder = work_dir(slices.sparkSession, "http-replies")
        fetch_windows(slices, transport_factory, SERVER, fail_on_error) \
            .withColumnRenamed("source", SERVER).write.options(**REPLY_FILES).parquet(folder)
        replies = slices.sparkSession.read.parquet(folder)
        rows = explode_replies(replies.where(F.col("error").isNull()))
        requests = replies.select(*BATCH_KEYS, "duration_ms", "error")
        return rows, requests

    return fetch


# A capture run ---------------------------------------------------------------------


@dataclass
class CaptureRun:
    rows: DataFrame          # rows added by the run (archive columns)
    verdicts: DataFrame      # one row per non-empty batch
    ingest_log: DataFrame    # one row per request: rows, columns, duration, error
    folder: str              # where the run stored its replies, logs and rows

    @property
    def failed(self) -> DataFrame:
        """Slices whose request failed: give them to the next run as ``retry``."""
        return self.ingest_log.where("error IS NOT NULL").select(*BATCH_KEYS)


def capture(spark: SparkSession, archive_path: str, fetch: Callable, marks: DataFrame,
            now: dt.datetime, step_seconds: int, mode: str = "warn",
            commit: str | None = "append", folder: str | None = None,
            retry: DataFrame | None = None) -> CaptureRun:
    """Fetch every slice back to each server's mark, gate the batches and add the
    accepted rows to the archive.

    ``mode`` ``warn`` keeps oversize or wrong-width batches and writes warnings;
    ``reject`` drops them and writes them to an error log. ``commit`` is
    ``append`` (new files in the month partitions), ``merge`` (distinct union
    per touched month, see :func:`merge_partitions`) or ``None``. The marks are
    stored first, so the archive is scanned for them once.

    ``retry`` takes the slices that failed in an earlier run (``CaptureRun.failed``).
    Marks move past a failed slice once newer ones are stored, so without it the
    archive would keep a hole. :mod:`strata.plans.capture_ledger` stores them between runs.
    """
    folder = folder or work_dir(spark, "capture")
    marks.write.mode("overwrite").parquet(f"{folder}/marks")
    slices, future = plan_slices(spark.read.parquet(f"{folder}/marks"), now, step_seconds)
    future.write.mode("overwrite").parquet(f"{folder}/future_marks")
    slices = slices.select(*BATCH_KEYS)
    if retry is not None:
        slices = slices.union(retry.select(*BATCH_KEYS)).distinct()
    slices.write.mode("overwrite").parquet(f"{folder}/slices")
    rows, requests = fetch(spark.read.parquet(f"{folder}/slices"), step_seconds)
    began = time.monotonic()
    rows.write.mode("overwrite").parquet(f"{folder}/replies")
    requests.write.mode("overwrite").parquet(f"{folder}/requests")
    fetch_ms = int((time.monotonic() - began) * 1000)
    rows = spark.read.parquet(f"{folder}/replies")
    requests = spark.read.parquet(f"{folder}/requests")

    stats = rows.groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("_width").cast("int").alias("columns"))
    verdicts = batch_verdicts(stats, BATCH_KEYS, MAX_ROWS, WIDTH)
    kept, violations = gate_batches(rows, verdicts, BATCH_KEYS, mode)
    violations.write.mode("overwrite").parquet(
        f"{folder}/{'warnings' if mode == 'warn' else 'rejected'}")

    log = requests.join(stats, list(BATCH_KEYS), "left").select(
        *BATCH_KEYS, F.coalesce("rows", F.lit(0)).alias("rows"), "columns", "duration_ms", "error")
    log.write.mode("overwrite").parquet(f"{folder}/ingest_log")
    (spark.read.parquet(f"{folder}/ingest_log").groupBy(SERVER)
     .agg(F.count(F.lit(1)).alias("requests"), F.sum("rows").alias("rows"),
          F.sum("duration_ms").alias("request_ms"))
     .withColumn("run_fetch_ms", F.lit(fetch_ms))
     .write.mode("overwrite").parquet(f"{folder}/fetch_times"))

    rejected = F.lit(mode == "reject") & (F.col("verdict") != "ok")
    (log.select(*BATCH_KEYS, "error").join(verdicts.select(*BATCH_KEYS, "verdict"),
                                           list(BATCH_KEYS), "left")
     .select(*BATCH_KEYS, F.coalesce("error", F.when(rejected, F.col("verdict"))).alias("error"))
     .write.mode("overwrite").parquet(f"{folder}/outcomes"))

    tag_rows(kept).write.mode("overwrite").parquet(f"{folder}/run")
    run = spark.read.parquet(f"{folder}/run")
    if commit == "append":
        append_partitioned(run, archive_path, [MONTH])
    elif commit == "merge":
        merge_partitions(spark, archive_path, run, MONTH)
    elif commit is not None:
        raise ValueError(f"unknown commit {commit!r}")
    return CaptureRun(run, verdicts, spark.read.parquet(f"{folder}/ingest_log"), folder)


def capture_daily(spark: SparkSession, archive_path: str, fetch: Callable,
                  now: dt.datetime = NOW, commit: str | None = "append",
                  servers: DataFrame | None = None,
                  default_start: dt.datetime | None = None,
                  retry: DataFrame | None = None) -> CaptureRun:
    """Per-server marks, daily slices, warnings only.

    Servers with no entries in the newest months have no mark and are not
    polled; give ``servers`` and ``default_start`` to poll such servers from
    that time.
    """
    marks = high_water_marks_at(spark, archive_path)
    if servers is not None and default_start is not None:
        new = (servers.select(SERVER).distinct().join(marks.select(SERVER), SERVER, "left_anti")
               .withColumn("mark", F.lit(default_start).cast("timestamp")))
        marks = marks.unionByName(new)
    return capture(spark, archive_path, fetch, marks, now, DAY_S, "warn", commit, retry=retry)


def capture_hourly(spark: SparkSession, archive_path: str, servers: DataFrame, fetch: Callable,
                   now: dt.datetime = NOW, commit: str | None = "append") -> CaptureRun:
    """One overall mark, hourly slices for every server, oversize batches rejected."""
    newest = newest_partitions(spark, archive_path, MONTH, 1)
    archive = spark.read.parquet(archive_path).where(F.col(MONTH).isin(newest))
    return capture(spark, archive_path, fetch, every_server_marks(servers, overall_mark(archive)),
                   now, HOUR_S, "reject", commit)


def missed_entries(log: DataFrame, archive: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Log entries at or before their server's mark whose id is absent from the archive."""
    marks = marks if marks is not None else high_water_marks(archive)
    older = (log.select(*LOG_COLUMNS).join(marks, SERVER)
             .where(state_instant() <= F.col("mark")))
    ids = archive.select("state_history_id").distinct()
    return anti_join(older, ids, "state_history_id").select(*LOG_COLUMNS)


def month_counts(archive: DataFrame) -> DataFrame:
    return archive.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"))


def archive_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def dedup_archive(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Whole-row deduplicated copy, every month partition, written to ``dst``."""
    return dedup_partitions(spark, src, dst, MONTH).select(*ARCHIVE_COLUMNS)


def compact_archive(spark: SparkSession, path: str) -> DataFrame:
    """Compact fragmented months in place; returns the archive as stored afterwards."""
    compact_partitions(spark, path, MONTH)
    return archive_rows(spark, path)


def archive_file_stats(spark: SparkSession, path: str) -> DataFrame:
    return partition_file_stats(spark, path, [MONTH])


# Jobs that stream the state history of a folder of tables ---------------------------


def _log_source(spark: SparkSession, tables_dir: str):
    from strata.streaming.state import single_file_source

    path = f"{tables_dir.rstrip('/')}/state_log.parquet"
    return single_file_source(path), spark.read.parquet(path).schema


def state_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the state log into a month-partitioned folder; run twice (a restart
    adds nothing) and return the folder's rows."""
    from strata.streaming.state import ingest_stream

    source, schema = _log_source(spark, tables_dir)
    folder = work_dir(spark, "state-stream")
    for _ in range(2):
        ingest_stream(spark, source, f"{folder}/archive", f"{folder}/checkpoint", schema)
    return spark.read.parquet(f"{folder}/archive").select(*ARCHIVE_COLUMNS)


def state_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.streaming.state import dedup_to_folder

    source, schema = _log_source(spark, tables_dir)
    folder = work_dir(spark, "state-dedup-stream")
    dedup_to_folder(spark, source, f"{folder}/out", f"{folder}/checkpoint", schema)
    return spark.read.schema(T.StructType([schema[c] for c in LOG_COLUMNS])) \
        .parquet(f"{folder}/out").select(*LOG_COLUMNS)


def state_stream_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.streaming.state import month_counts_stream

    source, schema = _log_source(spark, tables_dir)
    folder = work_dir(spark, "state-count-stream")
    for _ in range(2):
        month_counts_stream(spark, source, f"{folder}/counts", f"{folder}/checkpoint", schema)
    return spark.read.parquet(f"{folder}/counts").select(SERVER, MONTH, "entries")


# Reference SQL (DuckDB) for the stream jobs ------------------------------------------

STREAM_INGEST_SQL = f"""
SELECT {', '.join(LOG_COLUMNS)}, left(state_time, 7) AS ym_state_time FROM state_log
"""

STREAM_MONTH_COUNTS_SQL = """
SELECT nagios_server, left(state_time, 7) AS ym_state_time, count(*) AS entries
FROM state_log GROUP BY nagios_server, left(state_time, 7)
"""
