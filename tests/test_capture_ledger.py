"""Capture runs that fail or stop anywhere, batches added once, and requests as they are sent."""

import datetime as dt
import io
import json

import pytest

from strata.plans import capture as cap
from strata.plans import capture_ledger
from strata.plans.capture_ledger import capture_with_ledger
from strata.sinks import batches
from strata.sinks.maintenance import compact_partitions
from strata.sources.http import query_transport
from strata.streaming.state import archive_stream
from tests.test_capture import UTC, _log_rows

NOW = dt.datetime(2024, 7, 1, tzinfo=UTC)


def _start(spark, path):
    cap.tag_rows(_log_rows(spark, [("0", "s", "2024-06-26 00:00:00"),
                                   ("0", "t", "2024-06-28 00:00:00")])
                 ).write.partitionBy(cap.MONTH).parquet(path)


def _service(failing_days=()):
    """A made-up service with one entry an hour."""
    def factory():
        def call(server, start, end):
            if (server, dt.datetime.fromtimestamp(end, UTC).day) in failing_days:
                raise OSError("made-up failure")
            times = range(-(-start // 3600) * 3600, end + 1, 3600)
            return json.dumps({cap.REPLY_LIST: [
                dict.fromkeys(cap.REPLY_FIELDS, "1") | {
                    "state_history_id": f"{server}{t}",
                    "state_time": dt.datetime.fromtimestamp(t, UTC).strftime("%Y-%m-%d %H:%M:%S")}
                for t in times]})
        return call
    return cap.http_fetcher(factory)


def _ids(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("state_history_id").collect()}


@pytest.fixture()
def expected(spark, scratch_dir):
    _start(spark, f"{scratch_dir}/whole")
    cap.capture_daily(spark, f"{scratch_dir}/whole", _service(), NOW)
    return _ids(spark, f"{scratch_dir}/whole")


def test_next_run_closes_the_gaps(spark, scratch_dir, expected):
    path, ledger = f"{scratch_dir}/archive", f"{scratch_dir}/ledger"
    _start(spark, path)
    first = capture_with_ledger(spark, path, ledger, _service({("s", 28), ("s", 1), ("t", 30)}), NOW)
    assert _ids(spark, path) < expected
    still = capture_ledger.open_slices(spark, path, ledger).collect()
    assert {(r.nagios_server, r.slice_end.day, r.error) for r in still} == {
        ("s", 28, "OSError: made-up failure"), ("s", 1, "OSError: made-up failure"),
        ("t", 30, "OSError: made-up failure")}
    second = capture_with_ledger(spark, path, ledger, _service({("t", 30)}), NOW)
    assert capture_ledger.open_slices(spark, path, ledger).count() == 1
    capture_with_ledger(spark, path, ledger, _service(), NOW)
    assert _ids(spark, path) == expected
    capture_with_ledger(spark, path, ledger, _service(), NOW)
    assert _ids(spark, path) == expected
    assert capture_ledger.open_slices(spark, path, ledger).count() == 0
    for run in (first, second):
        asked = [tuple(r)[:3] for r in run.ingest_log.collect()]
        assert len(asked) == len(set(asked))


@pytest.mark.parametrize("step", ["capture", "publish_batch", "_move_files"])
def test_interrupted_runs_are_finished_once(spark, scratch_dir, expected, monkeypatch, step):
    path, ledger = f"{scratch_dir}/archive", f"{scratch_dir}/ledger"
    _start(spark, path)
    stored = spark.read.parquet(path).count()

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if step == "capture":  # the service hangs until the run is stopped
            patch.setattr(cap, "batch_verdicts", stop)
        else:
            patch.setattr(batches if step == "_move_files" else capture_ledger, step, stop)
        with pytest.raises(KeyboardInterrupt):
            capture_with_ledger(spark, path, ledger, _service(), NOW)
    assert spark.read.parquet(path).count() == stored
    still = capture_ledger.open_slices(spark, path, ledger)
    assert still.count() == (10 if step == "capture" else 0)
    if step != "capture":  # finished from the stored replies, without a request
        assert _ids(spark, path) == expected
    capture_with_ledger(spark, path, ledger, _service(), NOW)
    assert _ids(spark, path) == expected


def test_oversize_batches_stay_open_when_rejected(spark, scratch_dir, monkeypatch):
    path, ledger = f"{scratch_dir}/archive", f"{scratch_dir}/ledger"
    _start(spark, path)
    monkeypatch.setattr(cap, "MAX_ROWS", 5)
    capture_with_ledger(spark, path, ledger, _service(), NOW, mode="reject")
    assert {r.error for r in capture_ledger.open_slices(spark, path, ledger).collect()} == {
        "too_many_rows"}


def test_batches_are_added_once_and_can_be_compacted(spark, scratch_dir):
    path = f"{scratch_dir}/data"
    old = spark.createDataFrame([(1, "a b"), (2, None)], "id int, m string")
    old.write.partitionBy("m").parquet(path)
    new = spark.createDataFrame([(3, "a b"), (4, "c/d"), (5, None)], "id int, m string")
    for name in ("x", "x", "y"):
        batches.publish_batch(new, path, ["m"], name)
    batches.publish_batch(new.where("false"), path, ["m"], "z")
    expected = sorted([1, 2] + [3, 4, 5] * 2)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == expected
    compact_partitions(spark, path, "m")
    batches.publish_batch(new, path, ["m"], "y")
    found = spark.read.parquet(path)
    assert sorted(r.id for r in found.collect()) == expected
    assert {r.id for r in found.where("m = 'c/d'").collect()} == {4}


def test_stream_adds_what_the_archive_lacks(spark, scratch_dir):
    path, source = f"{scratch_dir}/archive", f"{scratch_dir}/in"
    _start(spark, path)
    parts = [[("0", "s", "2024-06-26 00:00:00"), ("1", "s", "2023-01-01 00:00:00"), ("2", "s", None)],
             [("2", "s", None), ("3", "t", "2024-06-26 00:00:00"), ("1", "s", "2023-01-01 00:00:00")]]
    for items in parts:
        rows = _log_rows(spark, items)
        rows.coalesce(1).write.mode("append").parquet(source)
        archive_stream(spark, source, path, f"{scratch_dir}/checkpoint", rows.schema)
    archive_stream(spark, source, path, f"{scratch_dir}/other", rows.schema, same_month=True)
    found = spark.read.parquet(path).select("state_history_id", cap.MONTH).collect()
    assert sorted((r[0], r[1] or "") for r in found) == [
        ("0", "2024-06"), ("0", "2024-06"), ("1", "2023-01"), ("2", ""), ("3", "2024-06")]


def test_requests_carry_the_slice_and_the_key(spark):
    sent = []

    def open_url(address, timeout):
        sent.append(address)
        return io.BytesIO("{\"stateentry\": []}".encode())

    # A made-up key.
    call = query_transport(cap.history_address, {"mon-1": "a key&"}, open_url)()
    assert call("mon-1", 5, 9) == '{"stateentry": []}'
    slices = spark.createDataFrame([("mon-1", dt.datetime(1970, 1, 1, 0, 0, 5, tzinfo=UTC),
                                     dt.datetime(1970, 1, 1, 0, 0, 9, tzinfo=UTC))],
                                   "nagios_server string, slice_start timestamp, slice_end timestamp")
    row = cap.history_requests(slices).first()
    assert sent == [f"{row.address}?apikey=a+key%26&starttime={row.starttime}"
                    f"&endtime={row.endtime}&format={row.format}"]
