"""Physical-plan properties and slice coverage."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import (
    clean_context, digit_bucket, escape_xml, keyword_flag, pad_amount, roll_period,
)
from strata.functions.times import backfill_windows
from strata.plans import energy, incidents
from tests.conftest import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_burst_features_never_use_one_partition(spark):
    df = incidents.burst_features(spark.read.parquet(tables("sf0.01") + "/incidents.parquet"))
    plan = plan_of(df)
    assert "SinglePartition" not in plan
    assert "Window" in plan or "window" in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = energy.share_report(energy.refine_plants(
        spark.read.parquet(tables("sf0.01") + "/plant_fuel.parquet")))
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "DataFilters" in scan and "netgen_" not in scan and "quantity_january" not in scan


def test_column_helpers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("x", "202313", 1.5)], "s string, p string, a double")
    out = df.select(keyword_flag("s", ["x"]), roll_period("p"), pad_amount("a"),
                    digit_bucket("s"), escape_xml("s"), clean_context("s"))
    plan = plan_of(out)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=12, deadline=None)
@given(st.integers(0, 10 * 86400), st.sampled_from([3600, 86400, 7]))
def test_slices_tile_mark_to_now(spark, gap, step):
    now = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    mark = now - dt.timedelta(seconds=gap)
    df = spark.createDataFrame([(mark, now)], "m timestamp, n timestamp")
    slices = df.select(F.inline(backfill_windows("m", "n", step))).collect()
    assert len(slices) == gap // step + 1
    spans = sorted((r.slice_start, r.slice_end) for r in slices)
    assert spans[0][0] == mark.replace(tzinfo=None) and spans[-1][1] == now.replace(tzinfo=None)
    assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert all((e - s).total_seconds() <= step for s, e in spans)
