import datetime as dt
import glob
from decimal import Decimal

import pytest

from strata.plans import budget
from tests.compare import assert_same_rows, duck
from tests.conftest import tables


@pytest.fixture(scope="module")
def con():
    return duck(tables("sf0.01"))


def test_period_weeks(spark, con):
    assert_same_rows(budget.budget_period_weeks(spark, tables("sf0.01")), con,
                     budget.PERIOD_WEEKS_SQL)


def test_budget_and_forecast_files(spark, con):
    assert_same_rows(budget.budget_file(spark, tables("sf0.01")), con, budget.BUDGET_FILE_SQL)
    assert_same_rows(budget.forecast_file(spark, tables("sf0.01")), con, budget.FORECAST_FILE_SQL)


def test_text_lines_and_side_by_side(spark, con):
    assert_same_rows(budget.budget_text_lines(spark, tables("sf0.01")), con,
                     budget.BUDGET_TEXT_LINES_SQL)
    assert_same_rows(budget.budget_vs_forecast(spark, tables("sf0.01")), con,
                     budget.BUDGET_VS_FORECAST_SQL)


def test_odd_tables(spark):
    odd = duck(tables("odd"))
    assert_same_rows(budget.budget_file(spark, tables("odd")), odd, budget.BUDGET_FILE_SQL)
    assert_same_rows(budget.budget_vs_forecast(spark, tables("odd")), odd,
                     budget.BUDGET_VS_FORECAST_SQL)


def test_export_writes_one_csv_and_lines(spark, scratch_dir):
    days = spark.read.parquet(tables("sf0.01") + "/fiscal_days.parquet")
    bud = spark.read.parquet(tables("sf0.01") + "/store_budgets.parquet")
    out = budget.file_layout(budget.weekly_means(days, bud))
    stored = budget.export_file(spark, out, "budget_export_test", scratch_dir)
    assert len(glob.glob(scratch_dir + "/csv/part-*.csv")) == 1
    with open(glob.glob(scratch_dir + "/csv/part-*.csv")[0]) as f:
        assert f.readline().strip() == "CORP,STORE,DEPT,BUD_SLS_AMT,YR_PER"
    lines = glob.glob(scratch_dir + "/lines/part-*")
    assert len(lines) == 1
    assert sum(1 for _ in open(lines[0])) == stored.count()


def _days(spark):
    # Hand-made calendar: 2023 period 13 and 2024 period 01, plus a missing day.
    rows = [(dt.date(2024, 1, 30), dt.date(2024, 2, 2), "202313"),
            (dt.date(2024, 2, 5), dt.date(2024, 2, 9), "202401"),
            (dt.date(2024, 2, 12), dt.date(2024, 2, 16), "202401"),
            (dt.date(2023, 11, 15), dt.date(2023, 11, 17), "202311"),
            (dt.date(2023, 11, 20), dt.date(2023, 11, 24), "202311")]
    return spark.createDataFrame(rows, "eod_dt date, fin_eow_dt date, yr_per string")


def test_period_13_rolls_to_next_year(spark):
    weeks = budget.period_weeks(_days(spark), dt.date(2024, 1, 30)).collect()
    assert sorted((r.fin_eow_dt, r.yr_per) for r in weeks) == [
        (dt.date(2024, 2, 9), "202401"), (dt.date(2024, 2, 16), "202401")]
    assert budget.period_weeks(_days(spark), dt.date(2024, 1, 1)).count() == 0


def test_worked_example_and_edges(spark):
    schema = "dept_store_nbr long, fin_eow_dt date, bud_sls_amt decimal(12,4), bud_ind string, for_ver int"
    w1, w2 = dt.date(2023, 11, 17), dt.date(2023, 11, 24)
    rows = [(120345067, w1, Decimal("100.5"), "BUD", 0), (120345067, w2, Decimal("200.0"), "BUD", 0),
            (120345067, w2, Decimal("999"), "BUD", 1), (120345067, w2, Decimal("999"), "bud", 0),
            (120345067, w2, Decimal("999"), "BUD ", 0),
            (10000001, w1, Decimal("-12.7"), "BUD", 0),
            (10000002, w1, Decimal("60000000"), "BUD", 0),
            (10000002, w1, Decimal("63456789.5"), "BUD", 0),
            (10000003, w1, None, "BUD", 0)]
    bud = spark.createDataFrame(rows, schema)
    out = budget.file_layout(budget.weekly_means(_days(spark), bud, "BUD", dt.date(2023, 11, 15)))
    got = {(r.CORP, r.STORE, r.DEPT): (r.BUD_SLS_AMT, r.YR_PER) for r in out.collect()}
    assert got[("012", "0345", "067")] == ("00000150", "202311")
    assert got[("001", "0000", "001")] == ("00000012", "202311")
    assert got[("001", "0000", "002")] == ("12345678", "202311")
    assert got[("001", "0000", "003")] == (None, "202311")
