import pytest
from pyspark.sql import functions as F

from strata.operators.quality import SchemaCheckError
from strata.plans import energy
from tests.compare import assert_same_rows, duck
from tests.conftest import tables


@pytest.fixture(scope="module")
def con():
    return duck(tables("sf0.01"))


def test_share_matches_reference(spark, con):
    df = energy.energy_share(spark, tables("sf0.01"))
    assert_same_rows(df, con, energy.SHARE_BY_STATE_SQL)
    assert spark.table("percent_consumption").count() == df.count()


def test_skip_prefixes_matches_reference(spark, con):
    df = energy.energy_share_skip_prefixes(spark, tables("sf0.01"))
    assert_same_rows(df, con, energy.SHARE_BY_STATE_WITHOUT_M_N_SQL)


def test_empty_prefix_list_is_the_plain_report(spark):
    silver = energy.refine_plants(spark.read.parquet(tables("sf0.01") + "/plant_fuel.parquet"))
    a = energy.share_report(silver, skip_prefixes=())
    b = energy.share_report(silver)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_state_list_and_year_counts(spark, con):
    assert_same_rows(energy.energy_state_list(spark, tables("sf0.01")), con,
                     energy.STATES_WITHOUT_M_N_SQL)
    counts = energy.energy_year_counts(spark, tables("sf0.01"))
    assert_same_rows(counts, con, energy.ROWS_PER_YEAR_CELL_SQL)
    total = counts.agg(F.sum("raw_rows")).first()[0]
    assert total == spark.read.parquet(tables("sf0.01") + "/plant_fuel.parquet").count()


def test_silver_written_by_year(spark, con):
    df = energy.energy_silver(spark, tables("sf0.01"))
    assert_same_rows(df, con, energy.SILVER_ROWS_SQL)
    assert dict(df.dtypes)["plant_id"] == "int"
    assert dict(df.dtypes)["net_generation_megawatthours"] == "decimal(18,3)"


def test_odd_rows(spark):
    odd = duck(tables("sf0.01").replace("sf0.01", "odd"))
    assert_same_rows(energy.energy_share(spark, tables("odd")), odd, energy.SHARE_BY_STATE_SQL)
    assert_same_rows(energy.energy_silver(spark, tables("odd")), odd, energy.SILVER_ROWS_SQL)


def test_share_band_edges(spark):
    # Hand-made rows: shares of exactly 0.1 and 0.9, a zero divisor, a header line.
    names = ["plant_id", "state", "total_fuel_consumption_quantity",
             "electric_fuel_consumption_quantity", "net_generation_megawatthours"]
    rows = [("1", "AA", "10", "1", "5.05"), ("2", "BB", "10", "9", "1"),
            ("3", "CC", "0", "0", "1"), ("Plant Id", "State", "x", "y", "z"),
            ("4", "DD", "1000", "0.95", "-2.25"), ("5", "EE", "3", "1.5", ".")]
    raw = spark.createDataFrame(rows, names)
    for c in ["nuclear_unit_id", "naics_code", "eia_sector_number",
              "total_fuel_consumption_mmbtu", "elec_fuel_consumption_mmbtu", "operator_id"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    raw = raw.withColumn("year", F.lit("2020"))
    out = {r["State"]: r for r in energy.share_report(energy.refine_plants(raw)).collect()}
    assert set(out) == {"AA", "BB", "EE"}
    assert out["AA"]["Percent_Electric_Consumption"] == 0.1
    assert out["AA"]["Net_Generation"] == 5.1
    assert out["BB"]["Percent_Electric_Consumption"] == 0.9
    assert out["EE"]["Net_Generation"] is None


def test_schema_check_and_self_overwrite(spark, scratch_dir):
    raw = spark.read.parquet(tables("sf0.001") + "/plant_fuel.parquet")
    with pytest.raises(SchemaCheckError):
        energy.write_silver(raw.drop("netgen_may"), scratch_dir + "/x")
    with pytest.raises(ValueError):
        energy.write_silver(raw, scratch_dir + "/same", sources=[scratch_dir + "/same"])


def test_silver_from_yearly_files(spark, scratch_dir):
    raw = spark.read.parquet(tables("sf0.001") + "/plant_fuel.parquet")
    opts = {"header": True, "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}
    raw.withColumn("_f", F.trim("year")).write.partitionBy("_f").options(**opts) \
        .csv(scratch_dir + "/years")
    silver = energy.silver_from_yearly_files(spark, scratch_dir + "/years")
    want = energy.refine_plants(raw)
    assert silver.count() == want.count()
    assert silver.exceptAll(want).count() == 0 and want.exceptAll(silver).count() == 0
    raw.drop("netgen_may").limit(3).write.options(**opts).csv(scratch_dir + "/years/short")
    with pytest.raises(SchemaCheckError):
        energy.silver_from_yearly_files(spark, scratch_dir + "/years")
