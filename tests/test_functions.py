import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import (
    clean_context, digit_bucket, escape_xml, fill_template, keyword_flag,
    pad_amount, parse_time, roll_period, split_packed_key,
)
from strata.functions.text import base_name, name_stem, partition_value


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first().out


def test_roll_period(spark):
    assert one(spark, roll_period("v"), "202313") == "202401"
    assert one(spark, roll_period("v"), "201913") == "202001"
    assert one(spark, roll_period("v"), "202312") == "202312"
    assert one(spark, roll_period("v"), None) is None


def test_packed_key_and_amount(spark):
    df = spark.createDataFrame([(120345067, Decimal("-12.7")), (5, Decimal("123456789.5"))],
                               "k long, a decimal(22,4)")
    corp, store, dept = split_packed_key("k")
    rows = df.select(corp, store, dept, pad_amount("a")).collect()
    assert tuple(rows[0]) == ("012", "0345", "067", "00000012")
    assert tuple(rows[1]) == ("000", "0000", "005", "12345678")


def test_digit_bucket(spark):
    cases = {"Customer#000000001": 1, "12-34": 4, "abc": None, "0000": 0,
             "9" * 20: None, "123456789012345678": 8, None: None}
    for value, want in cases.items():
        assert one(spark, digit_bucket("v"), value) == want, value


def test_keyword_flag(spark):
    flag = keyword_flag("v", ["socket timeout", "NIC redundancy"])
    assert one(spark, flag, "SOCKET TIMEOUT on host") is True
    assert one(spark, flag, "nic Redundancy lost") is True
    assert one(spark, flag, "disk full") is False
    assert one(spark, flag, None) is False


def test_clean_context(spark):
    # Made-up file text with blank, comment and literal backslash-n lines.
    text = ("<a/>\n\n   \n// dropped\n  // kept: not at line start\n  \\n dropped too\n"
            "<!-- one -->x<!-- two\nlines -->y\nlast")
    assert one(spark, clean_context("v"), text) == "<a/>\n  // kept: not at line start\nxy\nlast"
    assert one(spark, clean_context("v", 5), "abcdefgh") == "abcde"
    assert one(spark, clean_context("v", 3), "é€😀x") == "é€😀"


def test_escape_and_template(spark):
    assert one(spark, escape_xml("v"), "a<b>&c") == "a&lt;b&gt;&amp;c"
    t = fill_template("X {a} Y {b}.", a=F.col("v"), b=F.lit("z"))
    assert one(spark, t, "1") == "X 1 Y z."
    assert one(spark, t, None) is None


def test_times_and_paths(spark):
    assert one(spark, parse_time("v"), "2024-06-30 12:00:01") == dt.datetime(2024, 6, 30, 12, 0, 1)
    assert one(spark, parse_time("v"), "2024-06-30") == dt.datetime(2024, 6, 30)
    assert one(spark, parse_time("v"), "30/06/2024") is None
    assert one(spark, base_name("v"), "a/b/c.tar.gz") == "c.tar.gz"
    assert one(spark, name_stem("v"), "a/b/c.tar.gz") == "c"
    assert one(spark, partition_value("v", "ym"), "/x/ym=2024-05/part-0.parquet") == "2024-05"
