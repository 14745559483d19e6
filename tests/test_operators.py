import datetime as dt
import os

from strata.models import score_rows
from strata.operators import (
    
     run_sql, since_anchor,
    tag_source_month,
)
from strata.operators.quality import same_rows
from strata.sinks import csv_to_parquet, partition_file_stats, register_external, write_csv
from strata.sinks.catalog import reset_database


def test_time_filters_and_tags(spark):
    t0 = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t0 - dt.timedelta(days=120),), (t0 - dt.timedelta(days=121),)],
                               "ts timestamp")
    assert since_anchor(df, "ts", t0, 120).count() == 1
    tagged = tag_source_month(spark.createDataFrame([("2024-05-31 23:59:59",)], "t string"),
                              "srv", "t").first()
    assert (tagged.source, tagged.ym) == ("srv", "2024-05")


def test_sql_with_parameters(spark):
    spark.createDataFrame([(1,), (5,)], "x int").createOrReplaceTempView("numbers_t")
    out = run_sql(spark, "SELECT x FROM IDENTIFIER(:t) WHERE x > :lo", t="numbers_t", lo=2)
    assert [r.x for r in out.collect()] == [5]


def test_catalog_and_conversion(spark, scratch_dir):
    df = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "id int, ym string")
    df.write.partitionBy("ym").parquet(f"{scratch_dir}/t")
    table = register_external(spark, "ext_t", f"{scratch_dir}/t", "id INT, ym STRING", ["ym"])
    assert table.count() == 2
    reset_database(spark, "scratch_db", f"{scratch_dir}/db", tables=["nothing"])
    assert "scratch_db" in [d.name for d in spark.catalog.listDatabases()]
    write_csv(df, f"{scratch_dir}/csv/sheet", single=True)
    files = spark.createDataFrame([(f"{scratch_dir}/csv/sheet", "sheet")], "path string, name string")
    written = csv_to_parquet(spark, files, f"{scratch_dir}/pq")
    assert written == [("sheet", f"{scratch_dir}/pq/sheet")]
    assert dict(spark.read.parquet(f"{scratch_dir}/pq/sheet").dtypes)["id"] == "int"
    stats = partition_file_stats(spark, f"{scratch_dir}/t", ["ym"]).collect()
    assert {r.ym: (r.files, r.rows) for r in stats} == {"2024-01": (1, 1), "2024-02": (1, 1)}
    assert os.path.isdir(f"{scratch_dir}/pq/sheet")


def test_external_scorer_batches(spark):
    rows = spark.createDataFrame([(i, float(i)) for i in range(25)], "id int, x double")

    def factory():
        def call(instances):
            return [["true" if r["x"] > 10 else "false"] for r in instances]
        return call

    out = score_rows(rows.coalesce(1), ["x"], factory, batch_size=10).collect()
    assert {r.id: r.predicted_values[0] for r in out}[11] == "true"
    assert len(out) == 25


def test_same_rows(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    assert same_rows(a, a.orderBy("a").select("b", "a"))
    assert not same_rows(a, a.limit(2))
