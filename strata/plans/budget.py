"""Budget: weekly store budgets → mean weekly budget per department for a fiscal period.

The fiscal calendar maps each day to the Friday ending its fiscal week and to
a period ``YYYYPP``. The period of the as-of date selects the weeks (period 13
rolls over to next year's period 01, so a period-13 date selects the weeks of
the next year's first period). Version-0 rows of one kind (budget ``BUD`` or
forecast ``FOR``) are summed per department-store and week, averaged per
department-store, and written as fixed-width zero-padded fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import pad_amount, roll_period, split_packed_key
from strata.operators.aggregates import mean_of_sums
from strata.operators.joins import join_calendar, semi_join
from strata.session import table, work_dir
from strata.sinks.catalog import replace_table_as
from strata.sinks.files import write_csv, write_delimited

AS_OF = dt.date(2023, 11, 15)
FILE_COLUMNS = ("CORP", "STORE", "DEPT", "BUD_SLS_AMT", "YR_PER")


def period_weeks(days: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct ``(fin_eow_dt, yr_per)`` of the (rolled) period of ``as_of``."""
    periods = (days.where(F.col("eod_dt") == F.lit(as_of))
               .select(roll_period("yr_per").alias("yr_per")).distinct())
    return semi_join(days, periods, "yr_per").select("fin_eow_dt", "yr_per").distinct()


def weekly_means(days: DataFrame, budgets: DataFrame, kind: str = "BUD",
                 as_of: dt.date = AS_OF, version: int = 0) -> DataFrame:
    """``(dept_store_nbr, mean, yr_per)``: mean of weekly sums of one kind in the period.

    ``bud_ind`` must equal ``kind`` exactly.
    """
    rows = budgets.where((F.col("bud_ind") == F.lit(kind)) & (F.col("for_ver") == F.lit(version)))
    joined = join_calendar(rows.select("dept_store_nbr", "fin_eow_dt", "bud_sls_amt"),
                           period_weeks(days, as_of), "fin_eow_dt")
    return mean_of_sums(joined, ["dept_store_nbr"], ["fin_eow_dt"], "bud_sls_amt",
                        period="yr_per", places=8)


def rollup(days: DataFrame, budgets: DataFrame) -> DataFrame:
    """Budget, latest forecast and their gap per period, for departments up to the company.

    Level ``dept``, ``store``, ``corp`` and ``all`` rows of one period add up. The budget is
    version 0; of the forecasts of a department and week, the greatest version counts. It is
    found in the same aggregation that adds up the rows, so the table is read once.
    """
    budget = (F.col("bud_ind") == "BUD") & (F.col("for_ver") == 0)
    forecast = F.col("bud_ind") == "FOR"
    weekly = (budgets.where(budget | forecast)
              .groupBy("dept_store_nbr", "fin_eow_dt", "bud_ind", "for_ver")
              .agg(F.sum("bud_sls_amt").alias("amount"))
              .groupBy("dept_store_nbr", "fin_eow_dt")
              .agg(F.max(F.when(budget, F.col("amount"))).alias("budget"),
                   F.max_by(F.when(forecast, F.col("amount")),
                            F.when(forecast, F.col("for_ver"))).alias("forecast")))
    periods = days.select("fin_eow_dt", "yr_per").distinct()
    key = F.col("dept_store_nbr")
    rows = weekly.join(periods, "fin_eow_dt").select(
        "yr_per", F.expr("dept_store_nbr div 10000000").alias("corp"),
        F.expr("dept_store_nbr div 1000 % 10000").alias("store"), (key % 1000).alias("dept"),
        "budget", "forecast")
    groups = ["yr_per", "corp", "store", "dept"]
    levels = F.element_at(F.array(*map(F.lit, ("dept", "store", "corp", "all"))),
                          F.grouping("corp") + F.grouping("store") + F.grouping("dept") + 1)
    total = {c: F.sum(c).cast("decimal(22,4)") for c in ("budget", "forecast")}
    return (rows.groupingSets([groups[:n] for n in (4, 3, 2, 1)], *groups)
            .agg(levels.alias("level"), *[v.alias(c) for c, v in total.items()])
            .select("yr_per", "level", *groups[1:], "budget", "forecast",
                    (F.col("forecast") - F.col("budget")).alias("gap")))


def file_layout(means: DataFrame) -> DataFrame:
    """Fixed fields: zero-padded corp, store, dept, amount (sign lost) and period."""
    corp, store, dept = split_packed_key("dept_store_nbr")
    return means.select(
        corp.alias("CORP"), store.alias("STORE"), dept.alias("DEPT"),
        pad_amount("mean").alias("BUD_SLS_AMT"),
        F.col("yr_per").try_cast("int").cast("string").alias("YR_PER"),
    )


def export_file(spark: SparkSession, result: DataFrame, name: str, folder: str) -> DataFrame:
    """Replace the table ``name``, then write one headered CSV file and the text lines
    from the stored table (the query runs once for all three outputs)."""
    stored = replace_table_as(result, name, path=f"{folder}/table")
    write_csv(stored, f"{folder}/csv", single=True, order=list(FILE_COLUMNS[:3]))
    write_delimited(stored, f"{folder}/lines", list(FILE_COLUMNS))
    return stored


def _file(spark: SparkSession, tables_dir: str, kind: str, name: str, as_of: dt.date) -> DataFrame:
    means = weekly_means(table(spark, tables_dir, "fiscal_days"),
                         table(spark, tables_dir, "store_budgets"), kind, as_of)
    return export_file(spark, file_layout(means), name, work_dir(spark, name))


# Jobs over a folder of tables ------------------------------------------------------


def budget_period_weeks(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return period_weeks(table(spark, tables_dir, "fiscal_days"), as_of)


def budget_file(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Version-0 budget file of the period of ``as_of`` (table, CSV file and text lines)."""
    return _file(spark, tables_dir, "BUD", "budget_file", as_of)


def forecast_file(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Version-0 forecast file, in the budget file layout."""
    return _file(spark, tables_dir, "FOR", "forecast_file", as_of)


def budget_text_lines(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The legacy text export: unquoted comma-joined fields, null fields skipped."""
    means = weekly_means(table(spark, tables_dir, "fiscal_days"),
                         table(spark, tables_dir, "store_budgets"), "BUD", as_of)
    folder = work_dir(spark, "budget-lines")
    write_delimited(file_layout(means), folder, list(FILE_COLUMNS))
    return spark.read.text(folder).select(F.col("value").alias("line"))


def budget_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``store_budgets`` rolled up for every period of ``fiscal_days``."""
    return rollup(table(spark, tables_dir, "fiscal_days"), table(spark, tables_dir, "store_budgets"))


def budget_vs_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Mean weekly budget and forecast side by side per packed key (null where absent)."""
    days = table(spark, tables_dir, "fiscal_days")
    budgets = table(spark, tables_dir, "store_budgets")
    bud = weekly_means(days, budgets, "BUD", as_of).select(
        "dept_store_nbr", F.col("mean").alias("bud_mean"), F.col("yr_per").alias("_pb"))
    fc = weekly_means(days, budgets, "FOR", as_of).select(
        "dept_store_nbr", F.col("mean").alias("for_mean"), F.col("yr_per").alias("_pf"))
    both = bud.join(fc, "dept_store_nbr", "full")
    return both.select("dept_store_nbr", "bud_mean", "for_mean",
                       F.greatest("_pb", "_pf").alias("yr_per"))


# Reference SQL (DuckDB) --------------------------------------------------------------

PERIOD_WEEKS_SQL = """
WITH p AS (
  SELECT DISTINCT CASE WHEN right(yr_per, 2) = '13'
                       THEN CAST(CAST(left(yr_per, length(yr_per) - 2) AS INTEGER) + 1 AS VARCHAR) || '01'
                       ELSE yr_per END AS yp
  FROM fiscal_days WHERE eod_dt = DATE '2023-11-15')
SELECT DISTINCT fin_eow_dt, yr_per FROM fiscal_days WHERE yr_per IN (SELECT yp FROM p)
"""

# Mean of weekly sums per key, exact: sums in 1e-4 units, mean rounded half up in 1e-8 units.
_MEANS_SQL = f"""
WITH weeks AS ({PERIOD_WEEKS_SQL}),
s AS (
  SELECT b.dept_store_nbr, b.fin_eow_dt, sum(b.bud_sls_amt) AS amt, max(w.yr_per) AS yp
  FROM store_budgets b JOIN weeks w ON b.fin_eow_dt = w.fin_eow_dt
  WHERE b.bud_ind = '{{kind}}' AND b.for_ver = 0
  GROUP BY b.dept_store_nbr, b.fin_eow_dt),
m AS (
  SELECT dept_store_nbr, CAST(sum(amt) * 10000 AS HUGEINT) AS n4, count(amt) AS c, max(yp) AS yp
  FROM s GROUP BY dept_store_nbr)
SELECT dept_store_nbr, yp,
       CASE WHEN c = 0 THEN NULL
            ELSE sign(n4) * ((2 * abs(n4) * 10000 + c) // (2 * c)) END AS mean8
FROM m
"""

_FILE_SQL = f"""
WITH r AS ({_MEANS_SQL})
SELECT lpad(CAST(dept_store_nbr // 10000000 AS VARCHAR), 3, '0') AS "CORP",
       lpad(CAST((dept_store_nbr // 1000) % 10000 AS VARCHAR), 4, '0') AS "STORE",
       lpad(CAST(dept_store_nbr % 1000 AS VARCHAR), 3, '0') AS "DEPT",
       lpad(CAST(abs(mean8) // 100000000 AS VARCHAR), 8, '0') AS "BUD_SLS_AMT",
       CAST(TRY_CAST(yp AS INTEGER) AS VARCHAR) AS "YR_PER"
FROM r
"""

BUDGET_FILE_SQL = _FILE_SQL.format(kind="BUD")
FORECAST_FILE_SQL = _FILE_SQL.format(kind="FOR")

BUDGET_TEXT_LINES_SQL = f"""
SELECT concat_ws(',', "CORP", "STORE", "DEPT", "BUD_SLS_AMT", "YR_PER") AS line
FROM ({BUDGET_FILE_SQL}) f
"""

BUDGET_VS_FORECAST_SQL = f"""
WITH b AS ({_MEANS_SQL.format(kind="BUD")}), f AS ({_MEANS_SQL.format(kind="FOR")})
SELECT coalesce(b.dept_store_nbr, f.dept_store_nbr) AS dept_store_nbr,
       CAST(CAST(b.mean8 AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(26,8)) AS bud_mean,
       CAST(CAST(f.mean8 AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(26,8)) AS for_mean,
       greatest(b.yp, f.yp) AS yr_per
FROM b FULL OUTER JOIN f ON b.dept_store_nbr = f.dept_store_nbr
"""

ROLLUP_SQL = """
WITH f AS (SELECT *, max(for_ver) OVER (PARTITION BY dept_store_nbr, fin_eow_dt) AS latest
           FROM store_budgets WHERE bud_ind = 'FOR'),
r AS (SELECT dept_store_nbr, fin_eow_dt, bud_sls_amt AS b, NULL AS f FROM store_budgets
      WHERE bud_ind = 'BUD' AND for_ver = 0
      UNION ALL SELECT dept_store_nbr, fin_eow_dt, NULL, bud_sls_amt FROM f WHERE for_ver = latest),
k AS (SELECT yr_per, dept_store_nbr // 10000000 AS corp, dept_store_nbr // 1000 % 10000 AS store,
             dept_store_nbr % 1000 AS dept, b, f
      FROM r JOIN (SELECT DISTINCT fin_eow_dt, yr_per FROM fiscal_days) USING (fin_eow_dt))
SELECT yr_per, CASE grouping(corp, store, dept) WHEN 0 THEN 'dept' WHEN 1 THEN 'store'
                                                WHEN 3 THEN 'corp' ELSE 'all' END AS level,
       corp, store, dept, sum(b) AS budget, sum(f) AS forecast, sum(f) - sum(b) AS gap
FROM k GROUP BY GROUPING SETS ((yr_per, corp, store, dept), (yr_per, corp, store), (yr_per, corp),
                               (yr_per))
"""
