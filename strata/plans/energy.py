"""Energy: yearly plant fuel records → typed silver table → electric share report.

The raw table arrives all text, 97 columns ending in ``year``, with header lines
of the yearly files read as data. The silver layer keeps rows whose plant id
reads as an integer, drops the monthly column families, and types the keys and
totals; it is stored partitioned by year. The report sums generation and fuel
per year and state and keeps the states whose electric share of fuel lies in
a band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.aggregates import grouped_share
from strata.operators.columns import drop_columns, normalize_names
from strata.operators.filters import between, not_prefixed
from strata.operators.quality import SchemaCheckError, check_schema
from strata.session import table, work_dir
from strata.sinks.catalog import replace_table_as
from strata.sinks.files import overwrite_partitions, overwrite_table
from strata.sources.files import first_lines, read_csv_like

RAW_COLUMNS = 97
RAW_LAST = "year"
# Column families of the raw file that the silver table leaves out (prefix match).
DROPPED_PREFIXES = ("reserved", "netgen_", "elec_mmbtu", "tot_mmbtu", "mmbtuper_unit_",
                    "elec_quantity_", "quantity_")
DROPPED_COLUMNS = ("operator_id",)
INTEGER_COLUMNS = ("plant_id", "nuclear_unit_id", "naics_code", "eia_sector_number", "year")
AMOUNT_COLUMNS = ("total_fuel_consumption_quantity", "electric_fuel_consumption_quantity",
                  "total_fuel_consumption_mmbtu", "elec_fuel_consumption_mmbtu",
                  "net_generation_megawatthours")
AMOUNT_TYPE = "decimal(18,3)"
SKIP_PREFIXES = ("M", "N")


def _as_int(c: str):
    return F.trim(F.col(c)).try_cast("int")


def has_plant_id(raw: DataFrame) -> F.Column:
    """The trimmed plant id reads as an integer (header lines and blank ids do not)."""
    return _as_int("plant_id").isNotNull()


def refine_plants(raw: DataFrame) -> DataFrame:
    """Silver rows of the raw yearly records (lazy; no checks, no writes)."""
    kept = drop_columns(raw.where(has_plant_id(raw)), DROPPED_COLUMNS, DROPPED_PREFIXES)
    typed = {c: _as_int(c) for c in INTEGER_COLUMNS}
    typed.update({c: F.trim(F.col(c)).try_cast(AMOUNT_TYPE) for c in AMOUNT_COLUMNS})
    out = kept.withColumns(typed)
    return out.select(*[c for c in out.columns if c != "year"], "year")


def write_silver(raw: DataFrame, dst: str, sources: Sequence[str] = ()) -> None:
    """Check the raw shape, refine and replace the whole silver table, partitioned by year."""
    check_schema(raw, RAW_COLUMNS, RAW_LAST)
    overwrite_table(refine_plants(raw), dst, keys=["year"], sources=sources)


RAW_CSV_OPTIONS = {"nullValue": "\\N", "emptyValue": ""}


def silver_from_yearly_files(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows from a folder of yearly raw CSV files.

    Every file's own first line is checked in one distributed pass (97 fields,
    the last ``year``); one file's header gives the column names, imposed by
    position on every file with all columns read as text. Header lines inside
    the files are read as data and dropped by the plant id filter.
    """
    headers = first_lines(spark, root)
    fields = F.split(F.col("line"), ",", -1)
    bad = headers.where((F.size(fields) != RAW_COLUMNS) |
                        (F.lower(F.trim(F.get(fields, RAW_COLUMNS - 1))) != RAW_LAST)) \
        .select("file", F.size(fields).alias("fields")).limit(20).collect()
    if bad:
        raise SchemaCheckError(
            f"files without {RAW_COLUMNS} fields ending in {RAW_LAST!r}: "
            + ", ".join(f"{r.file} ({r.fields})" for r in bad))
    sample = headers.select(F.min("file")).first()[0]
    if sample is None:
        raise ValueError(f"no CSV files below {root}")
    raw = read_csv_like(spark, root, sample, infer=False, options=RAW_CSV_OPTIONS,
                        recursive=True)
    return refine_plants(normalize_names(raw))


def refresh_years(spark: SparkSession, redelivery: DataFrame, silver_path: str) -> DataFrame:
    """Replace only the year partitions present in a re-delivery; other years keep their files."""
    check_schema(redelivery, RAW_COLUMNS, RAW_LAST)
    overwrite_partitions(refine_plants(redelivery), silver_path, ["year"])
    return read_silver(spark, silver_path, redelivery)


def share_report(silver: DataFrame, lo: float = 0.1, hi: float = 0.9,
                 skip_prefixes: Sequence[str] = ()) -> DataFrame:
    """Net generation and electric share of fuel per (year, state), within ``[lo, hi]``."""
    rows = silver.where(F.col("state").isNotNull() & F.col("year").isNotNull())
    if skip_prefixes:
        rows = rows.where(not_prefixed("state", skip_prefixes))
    report = grouped_share(
        rows, ["year", "state"], "net_generation_megawatthours",
        "electric_fuel_consumption_quantity", "total_fuel_consumption_quantity",
        total_name="Net_Generation", share_name="Percent_Electric_Consumption")
    report = report.where(between("Percent_Electric_Consumption", lo, hi))
    return report.select(F.col("year").alias("Year"), F.col("state").alias("State"),
                         "Net_Generation", "Percent_Electric_Consumption")


def state_list(silver: DataFrame, skip_prefixes: Sequence[str] = SKIP_PREFIXES) -> DataFrame:
    """Distinct non-null states not starting with any of ``skip_prefixes``."""
    return (silver.select("state").where(F.col("state").isNotNull())
            .where(not_prefixed("state", skip_prefixes)).distinct())


MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december")
#: Monthly column families of the raw file, and the series each becomes.
MONTHLY_FAMILIES = {"netgen": "net_generation", "tot_mmbtu": "total_mmbtu",
                    "elec_mmbtu": "electric_mmbtu"}


def monthly_generation(raw: DataFrame) -> DataFrame:
    """Generation and fuel use per year, month and state from the monthly columns.

    All monthly columns are summed per year and state in one pass; only those few rows
    are turned into twelve each. Cells that are no numbers count as null, and a month in
    which all are null keeps its row.
    """
    def cell(family: str, month: str) -> F.Column:
        return F.sum(F.trim(F.col(f"{family}_{month}")).try_cast(AMOUNT_TYPE))

    rows = raw.where(has_plant_id(raw) & _as_int("year").isNotNull() & F.col("state").isNotNull())
    sums = rows.groupBy(_as_int("year").alias("year"), "state").agg(*[
        F.struct(F.lit(n).alias("month"), *[cell(family, month).alias(name)
                                            for family, name in MONTHLY_FAMILIES.items()])
        .alias(month) for n, month in enumerate(MONTHS, 1)])
    return sums.select("year", "state", F.explode(F.array(*MONTHS)).alias("m")).select(
        "year", "m.month", "state", *[f"m.{name}" for name in MONTHLY_FAMILIES.values()])


def year_counts(raw: DataFrame) -> DataFrame:
    """Raw, kept and dropped rows per trimmed raw year cell."""
    kept = has_plant_id(raw).cast("long")
    return (raw.groupBy(F.trim(F.col("year")).alias("year_text"))
            .agg(F.count(F.lit(1)).alias("raw_rows"), F.sum(kept).alias("kept_rows"))
            .withColumn("dropped_rows", F.col("raw_rows") - F.col("kept_rows")))


# Jobs over a folder of tables ------------------------------------------------------


def energy_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the silver table (partitioned by year) and return it as stored."""
    dst = work_dir(spark, "energy-silver")
    raw = table(spark, tables_dir, "plant_fuel")
    write_silver(raw, dst, sources=[f"{tables_dir}/plant_fuel.parquet"])
    return read_silver(spark, dst, raw)


def read_silver(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """The stored silver table, with the silver schema (year typed from the folders)."""
    return spark.read.schema(refine_plants(raw).schema).parquet(path)


def energy_share(spark: SparkSession, tables_dir: str, lo: float = 0.1,
                 hi: float = 0.9) -> DataFrame:
    """Flagship report, saved as the table ``percent_consumption`` (replaced)."""
    report = share_report(refine_plants(table(spark, tables_dir, "plant_fuel")), lo, hi)
    return replace_table_as(report, "percent_consumption",
                            path=work_dir(spark, "percent-consumption"))


def energy_share_skip_prefixes(spark: SparkSession, tables_dir: str,
                               skip_prefixes: Sequence[str] = SKIP_PREFIXES) -> DataFrame:
    silver = refine_plants(table(spark, tables_dir, "plant_fuel"))
    return share_report(silver, skip_prefixes=skip_prefixes)


def energy_state_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_list(refine_plants(table(spark, tables_dir, "plant_fuel")))


def energy_monthly_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly series of ``plant_fuel``."""
    return monthly_generation(table(spark, tables_dir, "plant_fuel"))


def heat_rates(silver: DataFrame) -> DataFrame:
    """Heat burnt per megawatt-hour by plant, fuel and year, beside the last earlier rate.

    ``previous_year`` is the latest year before in which the plant has a rate for the fuel. A
    plant and fuel have one row per year, so the window over them stays small.
    """
    years = silver.where("year IS NOT NULL").groupBy(
        "plant_id", F.col("reported_fuel_type_code").alias("fuel"), "year").agg(
        F.sum("elec_fuel_consumption_mmbtu").alias("heat_mmbtu"),
        F.sum("net_generation_megawatthours").alias("generation_mwh"))
    rate = F.when(F.col("generation_mwh") > 0,
                  F.col("heat_mmbtu").cast("double") / F.col("generation_mwh").cast("double"))
    rated = years.withColumn("heat_rate", rate)
    earlier = Window.partitionBy("plant_id", "fuel").orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1)
    previous = F.last(F.when(F.col("heat_rate").isNotNull(), F.struct("year", "heat_rate")),
                      ignorenulls=True).over(earlier)
    return rated.withColumn("_last", previous).select(
        *rated.columns, F.col("_last.year").alias("previous_year"),
        F.col("_last.heat_rate").alias("previous_heat_rate"))


def energy_heat_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat rates of every plant in ``plant_fuel``."""
    return heat_rates(refine_plants(table(spark, tables_dir, "plant_fuel")))


def energy_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_counts(table(spark, tables_dir, "plant_fuel"))


# Reference SQL (DuckDB) --------------------------------------------------------------

_SILVER_ROWS_SQL = """
SELECT TRY_CAST(trim(plant_id) AS INTEGER) AS plant_id, state,
       TRY_CAST(trim("year") AS INTEGER) AS yr,
       TRY_CAST(trim(total_fuel_consumption_quantity) AS DECIMAL(18,3)) AS tot,
       TRY_CAST(trim(electric_fuel_consumption_quantity) AS DECIMAL(18,3)) AS elec,
       TRY_CAST(trim(net_generation_megawatthours) AS DECIMAL(18,3)) AS net
FROM plant_fuel
WHERE TRY_CAST(trim(plant_id) AS INTEGER) IS NOT NULL
"""

# Exact half-up rounding of the ratio of two 3-place decimal sums, in thousandths.
_SHARE_BY_STATE_SQL = f"""
WITH silver AS ({_SILVER_ROWS_SQL}),
g AS (
  SELECT yr, state, sum(net) AS net, CAST(sum(elec) * 1000 AS HUGEINT) AS n,
         CAST(sum(tot) * 1000 AS HUGEINT) AS d
  FROM silver WHERE state IS NOT NULL AND yr IS NOT NULL {{extra}}
  GROUP BY yr, state),
r AS (
  SELECT yr, state, net,
         CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
              ELSE sign(n) * sign(d) * ((2000 * abs(n) + abs(d)) // (2 * abs(d))) END AS milli
  FROM g)
SELECT CAST(yr AS INTEGER) AS "Year", state AS "State",
       CAST(round(net, 1) AS DOUBLE) AS "Net_Generation",
       CAST(milli AS DOUBLE) / 1000 AS "Percent_Electric_Consumption"
FROM r WHERE milli BETWEEN 100 AND 900
"""

SHARE_BY_STATE_SQL = _SHARE_BY_STATE_SQL.format(extra="")

SHARE_BY_STATE_WITHOUT_M_N_SQL = _SHARE_BY_STATE_SQL.format(
    extra="AND NOT starts_with(state, 'M') AND NOT starts_with(state, 'N')")

STATES_WITHOUT_M_N_SQL = f"""
SELECT DISTINCT state FROM ({_SILVER_ROWS_SQL}) s
WHERE state IS NOT NULL AND NOT starts_with(state, 'M') AND NOT starts_with(state, 'N')
"""

ROWS_PER_YEAR_CELL_SQL = """
SELECT trim("year") AS year_text, count(*) AS raw_rows,
       CAST(sum(CASE WHEN TRY_CAST(trim(plant_id) AS INTEGER) IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS kept_rows,
       count(*) - CAST(sum(CASE WHEN TRY_CAST(trim(plant_id) AS INTEGER) IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS dropped_rows
FROM plant_fuel GROUP BY trim("year")
"""

SILVER_ROWS_SQL = """
SELECT TRY_CAST(trim(plant_id) AS INTEGER) AS plant_id, combined_heat_and_power_plant,
       TRY_CAST(trim(nuclear_unit_id) AS INTEGER) AS nuclear_unit_id, plant_name, operator_name,
       state, census_region, nerc_region,
       TRY_CAST(trim(naics_code) AS INTEGER) AS naics_code,
       TRY_CAST(trim(eia_sector_number) AS INTEGER) AS eia_sector_number, sector_name,
       reported_prime_mover, reported_fuel_type_code, aer_fuel_type_code, physical_unit_label,
       TRY_CAST(trim(total_fuel_consumption_quantity) AS DECIMAL(18,3)) AS total_fuel_consumption_quantity,
       TRY_CAST(trim(electric_fuel_consumption_quantity) AS DECIMAL(18,3)) AS electric_fuel_consumption_quantity,
       TRY_CAST(trim(total_fuel_consumption_mmbtu) AS DECIMAL(18,3)) AS total_fuel_consumption_mmbtu,
       TRY_CAST(trim(elec_fuel_consumption_mmbtu) AS DECIMAL(18,3)) AS elec_fuel_consumption_mmbtu,
       TRY_CAST(trim(net_generation_megawatthours) AS DECIMAL(18,3)) AS net_generation_megawatthours,
       TRY_CAST(trim("year") AS INTEGER) AS "year"
FROM plant_fuel WHERE TRY_CAST(trim(plant_id) AS INTEGER) IS NOT NULL
"""

_MONTH_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT TRY_CAST(trim(year) AS INT) AS year, {n} AS month, state,
       TRY_CAST(trim(netgen_{month}) AS DECIMAL(18,3)) AS a,
       TRY_CAST(trim(tot_mmbtu_{month}) AS DECIMAL(18,3)) AS b,
       TRY_CAST(trim(elec_mmbtu_{month}) AS DECIMAL(18,3)) AS c
FROM plant_fuel WHERE TRY_CAST(trim(plant_id) AS INT) IS NOT NULL AND state IS NOT NULL
  AND TRY_CAST(trim(year) AS INT) IS NOT NULL
""" for n, month in enumerate(MONTHS, 1))

MONTHLY_GENERATION_SQL = f"""
SELECT year, month, state, CAST(sum(a) AS DECIMAL(28,3)) AS net_generation,
       CAST(sum(b) AS DECIMAL(28,3)) AS total_mmbtu, CAST(sum(c) AS DECIMAL(28,3)) AS electric_mmbtu
FROM ({_MONTH_ROWS_SQL}) m GROUP BY year, month, state
"""

HEAT_RATES_SQL = f"""
WITH g AS (SELECT plant_id, reported_fuel_type_code AS fuel, "year",
                  CAST(sum(elec_fuel_consumption_mmbtu) AS DECIMAL(28,3)) AS heat_mmbtu,
                  CAST(sum(net_generation_megawatthours) AS DECIMAL(28,3)) AS generation_mwh
           FROM ({SILVER_ROWS_SQL}) s WHERE "year" IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CASE WHEN generation_mwh > 0 THEN
                CAST(heat_mmbtu AS DOUBLE) / CAST(generation_mwh AS DOUBLE) END AS heat_rate FROM g)
SELECT r.*, p."year" AS previous_year, p.heat_rate AS previous_heat_rate
FROM r LEFT JOIN r p ON p.plant_id = r.plant_id AND p.fuel IS NOT DISTINCT FROM r.fuel
  AND p."year" = (SELECT max(q."year") FROM r q WHERE q.plant_id = r.plant_id AND q."year" < r."year"
                    AND q.fuel IS NOT DISTINCT FROM r.fuel AND q.heat_rate IS NOT NULL)
"""
