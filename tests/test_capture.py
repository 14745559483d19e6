import datetime as dt
import glob
import json
import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.functions.times import backfill_windows
from strata.plans import capture as cap
from strata.sinks import maintenance
from strata.sinks.maintenance import partition_file_stats
from strata.streaming.state import ingest_stream, month_counts_stream

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 7, 1, tzinfo=UTC)


def _log_rows(spark, items):
    # Made-up state entries: (id, server, state_time text).
    rows = []
    for sid, server, t in items:
        rec = {c: None for c in cap.LOG_COLUMNS}
        rec.update(state_history_id=sid, nagios_server=server, state_time=t, host_name="h",
                   object_id="1", state="0")
        rows.append(tuple(rec[c] for c in cap.LOG_COLUMNS))
    schema = ", ".join(f"{c} string" for c in cap.LOG_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_slices_edges(spark):
    marks = spark.createDataFrame(
        [("a", dt.datetime(2024, 6, 29, tzinfo=UTC)), ("b", dt.datetime(2024, 6, 30, 12, tzinfo=UTC)),
         ("c", dt.datetime(2024, 7, 2, tzinfo=UTC))], "nagios_server string, mark timestamp")
    slices, future = cap.plan_slices(marks, NOW, cap.DAY_S)
    got = sorted((r.nagios_server, r.slice_start, r.slice_end) for r in slices.collect())
    d = lambda *a: dt.datetime(*a)  # naive UTC as collected in a UTC session
    assert got == [
        ("a", d(2024, 6, 29), d(2024, 6, 29)), ("a", d(2024, 6, 29), d(2024, 6, 30)),
        ("a", d(2024, 6, 30), d(2024, 7, 1)),
        ("b", d(2024, 6, 30, 12), d(2024, 7, 1)),
    ]
    assert [r.nagios_server for r in future.collect()] == ["c"]


def test_backfill_windows_null_mark(spark):
    df = spark.createDataFrame([(None,)], "m timestamp")
    assert df.select(F.size(backfill_windows("m", F.lit(NOW), 3600))).first()[0] == 0


def test_table_fetch_shared_end_twice_and_reject(spark):
    log = _log_rows(spark, [("1", "s", "2024-06-30 00:00:00"), ("2", "s", "2024-06-30 05:00:00"),
                            ("3", "s", None), ("4", "t", "2024-06-30 05:00:00")])
    slices = spark.createDataFrame(
        [("s", dt.datetime(2024, 6, 29, tzinfo=UTC), dt.datetime(2024, 6, 30, tzinfo=UTC)),
         ("s", dt.datetime(2024, 6, 30, tzinfo=UTC), dt.datetime(2024, 7, 1, tzinfo=UTC))],
        "nagios_server string, slice_start timestamp, slice_end timestamp")
    rows, _ = cap.table_fetcher(log)(slices, cap.DAY_S)
    ids = sorted(r.state_history_id for r in rows.collect())
    assert ids == ["1", "1", "2"]


def _archive(spark, path, parts):
    for items in parts:
        _log_rows(spark, items).withColumn(cap.MONTH, cap.month_tag()).coalesce(1) \
            .write.mode("append").partitionBy(cap.MONTH).parquet(path)


def test_compaction_rewrites_only_fragmented(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    _archive(spark, path, [[("1", "s", "2024-05-01 00:00:00"), ("2", "s", "2024-06-01 00:00:00")],
                           [("3", "s", "2024-06-02 00:00:00"), ("3", "s", "2024-06-02 00:00:00")]])
    may = glob.glob(f"{path}/{cap.MONTH}=2024-05/*.parquet")
    before = {f: os.path.getmtime(f) for f in may}
    rows_before = sorted(map(tuple, cap.archive_rows(spark, path).collect()))
    out = cap.compact_archive(spark, path)
    assert sorted(map(tuple, out.collect())) == rows_before
    stats = {r[cap.MONTH]: r.files for r in partition_file_stats(spark, path, [cap.MONTH]).collect()}
    assert stats == {"2024-05": 1, "2024-06": 1}
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{path}/{cap.MONTH}=2024-05/*.parquet")} == before


def test_dedup_idempotent_and_merge_twice(spark, scratch_dir):
    path, clean = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "clean")
    _archive(spark, path, [[("1", "s", "2024-05-01 00:00:00"), ("1", "s", "2024-05-01 00:00:00"),
                            ("1", "s", "2024-05-01 00:00:00 ")]])
    once = sorted(map(tuple, cap.dedup_archive(spark, path, clean).collect()))
    assert len(once) == 2
    twice = sorted(map(tuple, cap.dedup_archive(spark, clean, clean).collect()))
    assert once == twice
    new = _log_rows(spark, [("9", "s", "2024-05-03 00:00:00")]) \
        .withColumn(cap.MONTH, cap.month_tag())
    from strata.sinks.maintenance import merge_partitions
    merge_partitions(spark, path, new, cap.MONTH)
    first = sorted(map(tuple, cap.archive_rows(spark, path).collect()))
    merge_partitions(spark, path, new, cap.MONTH)
    assert sorted(map(tuple, cap.archive_rows(spark, path).collect())) == first
    assert len(first) == 3


def test_stream_restart_adds_nothing_twice(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    batches = [[("1", "s", "2024-05-01 00:00:00"), ("2", "s", "2024-05-31 23:59:59")],
               [("3", "s", "2024-04-30 00:00:00")],  # arrives late, older than the rows before
               [("4", "t", None)]]
    schema = _log_rows(spark, batches[0]).schema
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    counts, ck2 = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck2")
    for i, items in enumerate(batches):
        _log_rows(spark, items).coalesce(1).write.parquet(f"{landing}/batch={i}")
        src = f"{landing}/*"
        ingest_stream(spark, src, out, ck, schema, max_files_per_trigger=1)
        month_counts_stream(spark, src, counts, ck2, schema, max_files_per_trigger=1)
    ingest_stream(spark, f"{landing}/*", out, ck, schema)
    got = spark.read.parquet(out)
    assert sorted(r.state_history_id for r in got.collect()) == ["1", "2", "3", "4"]
    months = {r.state_history_id: r[cap.MONTH] for r in got.collect()}
    assert months == {"1": "2024-05", "2": "2024-05", "3": "2024-04", "4": None}
    c = {(r.nagios_server, r[cap.MONTH]): r.entries for r in spark.read.parquet(counts).collect()}
    assert c == {("s", "2024-05"): 2, ("s", "2024-04"): 1, ("t", None): 1}


def test_explode_replies_width_and_empty(spark):
    full = {f: "x" for f in cap.REPLY_FIELDS}
    short = {f: "y" for f in cap.REPLY_FIELDS[:10]}
    bodies = [("s", json.dumps({"stateentry": [full, short]})), ("t", json.dumps({"stateentry": []}))]
    replies = spark.createDataFrame(bodies, "nagios_server string, body string")
    rows = cap.explode_replies(replies).collect()
    assert len(rows) == 2
    assert sorted(r._width for r in rows) == [12, 16]


def test_http_fetch_logs_errors(spark):
    def factory():
        def call(server, start, end):
            if server == "bad":
                raise ConnectionError("refused")
            return json.dumps({"stateentry": [{"state_history_id": f"{server}-{start}",
                                               "state_time": "2024-06-30 00:00:00"}]})
        return call

    slices = spark.createDataFrame(
        [("good", NOW - dt.timedelta(days=1), NOW), ("bad", NOW - dt.timedelta(days=1), NOW)],
        "nagios_server string, slice_start timestamp, slice_end timestamp")
    rows, requests = cap.http_fetcher(factory)(slices, cap.DAY_S)
    assert [r.nagios_server for r in rows.collect()] == ["good"]
    errors = {r.nagios_server: r.error for r in requests.collect()}
    assert errors["good"] is None and "refused" in errors["bad"]


def test_reject_mode_drops_wide_batches(spark, scratch_dir):
    from strata.operators.quality import batch_verdicts, gate_batches

    stats = spark.createDataFrame([("a", 5, 16), ("b", 100000, 16), ("c", 3, 15), ("d", 0, 16)],
                                  "k string, rows long, columns int")
    v = {r.k: r.verdict for r in batch_verdicts(stats, ["k"]).collect()}
    assert v == {"a": "ok", "b": "too_many_rows", "c": "wrong_width"}
    rows = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    kept, bad = gate_batches(rows, batch_verdicts(stats, ["k"]), ["k"], "reject")
    assert [r.k for r in kept.collect()] == ["a"]
    kept, _ = gate_batches(rows, batch_verdicts(stats, ["k"]), ["k"], "warn")
    assert kept.count() == 3


def test_stream_dedup_within_delay(spark, scratch_dir):
    from strata.streaming.state import dedup_to_folder

    landing = os.path.join(scratch_dir, "landing")
    first = [("1", "s", "2024-05-01 10:00:00"), ("2", "s", "2024-05-01 10:05:00"),
             ("9", "s", None)]
    again = [("1", "s", "2024-05-01 10:00:00"), ("3", "s", "2024-05-01 10:20:00"),
             ("9", "s", None)]
    schema = _log_rows(spark, first).schema
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i, items in enumerate([first, again]):
        _log_rows(spark, items).coalesce(1).write.parquet(f"{landing}/batch={i}")
        dedup_to_folder(spark, f"{landing}/*", out, ck, schema, max_files_per_trigger=1)
    ids = sorted(r.state_history_id for r in spark.read.parquet(out).collect())
    assert ids == ["1", "2", "3", "9"]


def test_new_server_polled_from_default_start(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    _archive(spark, path, [[("1", "old", "2024-06-30 12:00:00")]])
    log = _log_rows(spark, [("2", "old", "2024-06-30 18:00:00"), ("3", "new", "2024-06-30 06:00:00"),
                            ("4", "new", "2024-06-20 00:00:00")])
    servers = spark.createDataFrame([("old",), ("new",)], "nagios_server string")
    run = cap.capture_daily(spark, path, cap.table_fetcher(log), commit=None, servers=servers,
                            default_start=dt.datetime(2024, 6, 29, tzinfo=UTC))
    assert sorted(r.state_history_id for r in run.rows.collect()) == ["2", "3"]
    plain = cap.capture_daily(spark, path, cap.table_fetcher(log), commit=None)
    assert sorted(r.state_history_id for r in plain.rows.collect()) == ["2"]


def test_null_month_is_compacted_and_merged(spark, scratch_dir):
    from strata.sinks.maintenance import compact_partitions, merge_partitions

    path = os.path.join(scratch_dir, "archive")
    for i in (1, 2):
        spark.createDataFrame([(i, None), (i, "2024-01")], "id int, m string").coalesce(1) \
            .write.mode("append").partitionBy("m").parquet(path)
    assert None in compact_partitions(spark, path, "m")
    assert {r.files for r in partition_file_stats(spark, path, ["m"]).collect()} == {1}
    merge_partitions(spark, path, spark.createDataFrame([(3, None)], "id int, m string"), "m")
    assert sorted(r.id for r in spark.read.parquet(path).where("m IS NULL").collect()) == [1, 2, 3]


def test_stream_keeps_late_entries_and_drops_repeated_ones(spark, scratch_dir):
    from strata.streaming.state import dedup_to_folder

    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    batches = [[("1", "s", "2024-06-30 00:00:00"), ("1", "s", "2024-06-30 00:00:00")],
               [("1", "s", "2024-06-30 00:00:00"), ("2", "s", "2024-01-01 00:00:00")],
               [("3", "s", "2023-12-31 00:00:00"), ("2", "s", "2024-01-01 00:00:00")]]
    for items in batches:
        rows = _log_rows(spark, items)
        rows.coalesce(1).write.mode("append").parquet(source)
        dedup_to_folder(spark, source, out, os.path.join(scratch_dir, "cp"), rows.schema)
    assert sorted(r.state_history_id for r in spark.read.parquet(out).collect()) == ["1", "2", "3"]


def test_failed_slice_is_asked_once_and_again_in_the_next_run(spark, scratch_dir):
    calls = os.path.join(scratch_dir, "calls")
    archive = os.path.join(scratch_dir, "archive")
    cap.tag_rows(_log_rows(spark, [("0", "s", "2024-06-28 00:00:00")])).write.partitionBy(
        cap.MONTH).parquet(archive)
    os.makedirs(calls)

    def service(fail):
        def factory():
            def transport(server, *epochs):
                start, end = (dt.datetime.fromtimestamp(e, UTC) for e in epochs)
                with open(os.path.join(calls, f"{fail}-{start.day}-{end.day}"), "a") as file:
                    file.write("x")
                if fail and start.day == 29 and end.day == 30:
                    raise OSError("made-up failure")
                entry = dict.fromkeys(cap.REPLY_FIELDS, "1") | {
                    "state_time": start.strftime("%Y-%m-%d %H:%M:%S")}
                return json.dumps({cap.REPLY_LIST: [entry]})
            return transport
        return cap.http_fetcher(factory)

    first = cap.capture_daily(spark, archive, service(True), NOW)
    assert [r.slice_start.day for r in first.failed.collect()] == [29]
    assert {open(p).read() for p in glob.glob(calls + "/*")} == {"x"}
    second = cap.capture_daily(spark, archive, service(False), NOW, retry=first.failed)
    assert "2024-06-29 00:00:00" in {r.state_time for r in second.rows.collect()}


def test_replies_are_handed_on_one_by_one():
    from strata.sources.http import _call_batches

    asked = []
    slices = pd.DataFrame({"source": ["a", "b"], "slice_start": [NOW, NOW], "slice_end": [NOW, NOW],
                           "start_epoch": [1, 1], "end_epoch": [2, 2]})
    replies = _call_batches([slices], lambda: lambda source, *_: asked.append(source) or source, False)
    assert next(replies)["body"].tolist() == ["a"] and asked == ["a"]
    assert next(replies)["body"].tolist() == ["b"] and next(replies, None) is None


def test_long_replies_are_stored_in_small_row_groups(spark, scratch_dir):
    path = os.path.join(scratch_dir, "replies")
    # Made-up replies of 3 MB that don't compress.
    bodies = spark.range(0, 20, 1, 1).select(F.concat_ws("", F.transform(
        F.sequence(F.lit(1), F.lit(50_000)), lambda i: F.sha2(F.concat("id", i), 256))).alias("body"))
    bodies.write.options(**cap.REPLY_FILES).parquet(path)
    file, = glob.glob(f"{path}/*.parquet")
    assert pq.ParquetFile(file).metadata.num_row_groups >= 3


def test_compacting_a_month_does_not_sort_it(spark, scratch_dir):
    from strata.sinks import maintenance

    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with maintenance.unsorted_writes(spark):
        assert int(spark.conf.get(name)) > 0
        spark.range(10).withColumn("m", F.col("id") % 7).coalesce(1).write.partitionBy("m").parquet(
            f"{scratch_dir}/many")
    assert spark.conf.get(name) == before
    assert sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/many").collect()) == list(range(10))


def test_more_rows_are_compared_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(maintenance, "ROWS_PER_TASK", 10)
    (spark.range(60).select((F.col("id") % 40).alias("a.b"), F.lit(None).cast("string").alias("c"))
     .write.parquet(f"{scratch_dir}/rows"))
    distinct = maintenance.distinct_rows(spark.read.parquet(f"{scratch_dir}/rows"))
    assert distinct.rdd.getNumPartitions() == 7
    assert sorted(r[0] for r in distinct.collect()) == list(range(40))


def test_partitioned_writes_do_not_sort_a_task_s_rows_first(spark, scratch_dir, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from strata.sinks.batches import publish_batch
    from strata.sinks.files import append_partitioned, overwrite_partitions

    name, found = "spark.sql.maxConcurrentOutputFileWriters", []
    for method in ("save", "parquet"):
        def noted(self, *args, write=getattr(DataFrameWriter, method), **kwargs):
            found.append(int(spark.conf.get(name)))
            return write(self, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, noted)
    before = spark.conf.get(name)
    rows = cap.tag_rows(_log_rows(spark, [("1", "a", "2024-05-01 00:00:00"),
                                          ("2", "a", "2024-06-01 00:00:00")]))
    path = f"{scratch_dir}/archive"
    append_partitioned(rows, path, [cap.MONTH])
    overwrite_partitions(rows, path, [cap.MONTH])
    publish_batch(rows, path, [cap.MONTH], "run")
    assert len(found) >= 3 and min(found) > 0
    assert spark.conf.get(name) == before
    assert spark.read.parquet(path).count() == 4
