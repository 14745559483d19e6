"""Time-sliced requests to an HTTP service, made by the executors.

A transport is injected: ``transport_factory()`` is called once per task and
returns ``call(source, start_epoch, end_epoch) -> str`` (the reply body). The
slices are a DataFrame, so requests run in parallel across tasks; the number
of partitions bounds the number of concurrent connections.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("slice_start", T.TimestampType()),
    T.StructField("slice_end", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("error", T.StringType()),
])


def query_transport(address: Callable[[str], str], keys: Mapping[str, str],
                    open_url: Callable = urlopen, timeout: float = 60.0) -> Callable:
    """A transport factory for services that take the slice as query parameters.

    Sends apikey (the source's own, from ``keys``), starttime, endtime and format to
    ``address(source)`` and returns the reply text. Certificates are verified. Errors
    name the address but not the key.
    """
    def factory() -> Callable[[str, int, int], str]:
        def call(source: str, start: int, end: int) -> str:
            query = urlencode({"apikey": keys[source], "starttime": start, "endtime": end,
                               "format": "json"})
            with open_url(f"{address(source)}?{query}", timeout=timeout) as reply:
                return reply.read().decode("utf-8")

        return call

    return factory


def _call_batches(batches, transport_factory: Callable, fail_on_error: bool):
    import pandas as pd

    call = transport_factory()
    for pdf in batches:
        for i, (source, start, end) in enumerate(
                zip(pdf["source"], pdf["start_epoch"], pdf["end_epoch"])):
            body = error = None
            began = time.monotonic()
            try:
                body = call(source, int(start), int(end))
            except Exception as exc:  # reported per request in the ingest log
                if fail_on_error:
                    raise
                error = f"{type(exc).__name__}: {exc}"
            duration = int((time.monotonic() - began) * 1000)
            # Handed on one by one: a task never holds more than one reply.
            yield pdf[["source", "slice_start", "slice_end"]].iloc[i:i + 1].assign(
                body=pd.Series([body], [pdf.index[i]], dtype=object), duration_ms=duration,
                error=pd.Series([error], [pdf.index[i]], dtype=object))


def fetch_windows(slices: DataFrame, transport_factory: Callable, source: str = "source",
                  fail_on_error: bool = False, partitions: int | None = None) -> DataFrame:
    """One request per ``(source, slice_start, slice_end)``, bounds in epoch seconds.

    Returns ``source, slice_start, slice_end, body, duration_ms, error``. Requests
    are spread over ``partitions`` tasks (default: the shuffle partition count),
    which bounds the number of concurrent connections. Replies should be stored
    once (written) before being used by several actions, so that no request is
    repeated.
    """
    requests = slices.select(
        F.col(source).alias("source"), "slice_start", "slice_end",
        F.unix_seconds("slice_start").alias("start_epoch"),
        F.unix_seconds("slice_end").alias("end_epoch"))
    n = partitions or int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    requests = requests.repartition(n)
    return requests.mapInPandas(
        lambda it: _call_batches(it, transport_factory, fail_on_error), REPLY_SCHEMA)
