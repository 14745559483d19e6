"""Checks of orders, services, plants and changes against reference SQL and small invented cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import energy, incidents, service_states
from strata.plans import work_order_checks as checks
from strata.session import table
from tests.compare import assert_same_rows, duck
from tests.conftest import tables
from tests.test_capture import _log_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (checks.work_order_open_buyoffs, checks.OPEN_BUYOFFS_SQL),
    (checks.work_order_limit_check, checks.LIMIT_CHECK_SQL),
    (checks.work_order_closure_check, checks.CLOSURE_CHECK_SQL),
    (checks.work_order_measured_numbers, checks.MEASURED_NUMBERS_SQL),
    (service_states.state_outage_peaks, service_states.OUTAGE_PEAKS_SQL),
    (energy.energy_heat_rates, energy.HEAT_RATES_SQL),
    ])
def test_equal_reference(spark, scale, job, sql):
    assert_same_rows(job(spark, tables(scale)), duck(tables(scale)), sql)


def _time(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def test_latest_signoff_and_value_decide(spark):
    serials = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c")],
                                    "order_id long, serial_no string")
    rows = [  # section, order, step, item, part, flag, serial, buyoff, status, time
        ("buyoffs", 1, 5, None, None, None, None, 7, None, None),
        ("buyoffs", 1, 5, None, None, "Y", None, 8, None, None),
        ("signoffs", 1, 5, None, None, None, "a", 7, "REJECT", _time(1)),
        ("signoffs", 1, 5, None, None, None, "a", 7, "ACCEPT", _time(2)),
        ("signoffs", 1, 5, None, None, None, "b", 7, "ACCEPT", _time(1)),
        ("signoffs", 1, 5, None, None, None, "b", 7, "REJECT", _time(1)),
        ("parts", 1, 5, 70, "p", "N", None, None, None, None),
        ("parts", 1, 6, 71, "p", "Y", None, None, None, None),
        ("installed_items", 1, 5, None, "p", None, "a", None, None, None)]
    sections = spark.createDataFrame(
        rows, "section string, order_id long, step_key long, plnd_item_id long, part_no string, "
              "optional_flag string, serial_id string, buyoff_id long, buyoff_status string, "
              "time_stamp timestamp").withColumns({"oper_no": F.lit("1"), "buyoff_type": F.lit("Q")})
    specs = spark.createDataFrame([(1, 3, "t", 1.0, 2.0), (1, 3, "t", 1.0, 2.0), (9, 4, "u", None, 5.0)],
                                  "order_id long, dat_col_id long, dat_col_title string, "
                                  "lower_limit double, upper_limit double")
    values = spark.createDataFrame(
        [(1, "a", 3, " 0.5", _time(1)), (1, "a", 3, "2. ", _time(2)), (1, "b", 3, "1e0", _time(1)),
         (1, "b", 3, "1.5", None), (1, "b", 4, "+5.01", _time(1)), (1, "b", 4, None, _time(3))],
        "order_id long, serial_id string, dat_col_id long, dcvalue string, time_stamp timestamp")
    operations = spark.createDataFrame(
        [(1, 1, "COMPLETE"), (1, 2, None), (1, 2, "OPEN"), (2, 3, "SKIPPED")],
        "order_id long, oper_key long, oper_status string")

    found = checks.open_buyoffs(serials, sections).collect()
    assert [(r.serial_no, r.buyoff_id, r.last_status) for r in found] == [("b", 7, "REJECT")]
    found = checks.limit_violations(specs, values).collect()
    assert sorted((r.dcvalue, r.verdict) for r in found) == [
        (" 0.5", "low"), ("+5.01", "high"), ("1e0", "unreadable")]
    found = checks.closure_check(serials, operations, sections, specs, values).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, "a", 1, 0, 0, 0, 0, False), (1, "b", 1, 1, 1, 0, 2, False), (2, "c", 0, 0, 0, 0, 0, True)]


def test_numbers_without_data_are_reported(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    with_data = checks.work_order_measured_numbers(spark, tables("odd"), path)
    stored = spark.read.parquet(path)
    numbers = table(spark, tables("odd"), "wo_order").select("order_no").dropna().distinct()
    assert stored.count() == numbers.count()
    assert 0 < with_data.count() == stored.where("measured = 'true'").count() < stored.count()


def test_peaks_across_midnight(spark):
    log = _log_rows(spark, [(str(i), "s", t) for i, t in enumerate([
        "2024-06-27 23:00:00", "2024-06-28 00:00:00", "2024-06-28 00:00:00", "2024-06-29 10:00:00"])])
    # Three services: the first fails and recovers at midnight, as the second fails for good.
    log = log.withColumns({
        "service_description": F.element_at(F.array(*map(F.lit, "aabc")),
                                            F.col("state_history_id").cast("int") + 1),
        "state": F.when(F.col("state_history_id") == "1", "0").otherwise("2")})
    found = service_states.outage_peaks(log).orderBy("day").collect()
    assert [(str(r.day), r.peak_down, str(r.peak_at)) for r in found] == [
        ("2024-06-27", 1, "2024-06-27 23:00:00"), ("2024-06-28", 1, "2024-06-28 00:00:00"),
        ("2024-06-29", 2, "2024-06-29 10:00:00"), ("2024-06-30", 2, "2024-06-30 00:00:00")]
    assert service_states.outage_peaks(log.where("false")).count() == 0


def test_backtest_months(spark):
    found = {r.month: r for r in incidents.incident_model_backtest(spark, tables("sf0.01")).collect()}
    rows = [(r.time_opened.replace(tzinfo=dt.timezone.utc), r.label)
            for r in incidents.incident_features(spark, tables("sf0.01")).collect()]
    assert "2023-01" not in found and len(found) == 6
    for month, r in found.items():
        start = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
        own = [label for t, label in rows if t.strftime("%Y-%m") == month]
        assert (r.test_rows, r.mass_closures) == (len(own), sum(own))
        assert r.training_rows == sum(start - dt.timedelta(days=120) <= t < start for t, _ in rows)
        assert r.hits <= min(r.predicted, r.mass_closures) and (r.auc is None or r.auc > 0.7)
