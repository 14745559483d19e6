"""Monthly series, budget levels and complete order records against their reference SQL."""

import pytest

from strata.plans import budget, energy
from tests.compare import assert_same_rows, duck
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (energy.energy_monthly_generation, energy.MONTHLY_GENERATION_SQL),
    (budget.budget_rollup, budget.ROLLUP_SQL),
    ])
def test_reports_equal_reference(spark, scale, job, sql):
    assert_same_rows(job(spark, tables(scale)), duck(tables(scale)), sql)


def test_empty_months_and_levels(spark):
    cells = {f"{family}_{month}": "." for family in energy.MONTHLY_FAMILIES for month in energy.MONTHS}
    raw = spark.createDataFrame(
        [("1", " 2020", "AK", *cells.values()), ("Plant Id", "YEAR", "State", *cells.values())],
        ["plant_id", "year", "state", *cells])
    rows = energy.monthly_generation(raw).collect()
    assert sorted(r.month for r in rows) == list(range(1, 13))
    assert {(r.year, r.net_generation) for r in rows} == {(2020, None)}

    days = spark.sql("SELECT DATE'2024-01-01' eod_dt, DATE'2024-01-05' fin_eow_dt, '202413' yr_per")
    budgets = spark.sql("""
        SELECT * FROM VALUES (10020003L, DATE'2024-01-05', 5BD, 'BUD', 0),
          (10020004L, DATE'2024-01-05', 7BD, 'FOR', 1), (10020004L, DATE'2024-01-05', NULL, 'FOR', 2),
          (10020003L, DATE'2024-01-12', 9BD, 'BUD', 0)
        AS t(dept_store_nbr, fin_eow_dt, bud_sls_amt, bud_ind, for_ver)""")
    found = {(r.level, r.dept): (r.budget, r.forecast, r.gap)
             for r in budget.rollup(days, budgets).collect()}
    assert found == {("dept", 3): (5, None, None), ("dept", 4): (None, None, None),
                     ("store", None): (5, None, None), ("corp", None): (5, None, None),
                     ("all", None): (5, None, None)}
