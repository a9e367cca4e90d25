"""Text parsing rules: integers in forecast files and dates in text feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.text import parse_integer, parse_text_date


@pytest.mark.parametrize("text, value", [
    ("7", 7), (" 007 ", 7), ("+5", 5), ("-3", -3), ("3.0", 3), ("3.000", 3), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("2.5", None), ("ABC123", None), ("", None), (" ", None), ("1e3", None), (None, None),
])
def test_parse_integer(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_integer(df.t).alias("v")).collect()[0].v == value


@pytest.mark.parametrize("text, value", [
    ("2022-03-04", dt.date(2022, 3, 4)), ("  2022-03-04", dt.date(2022, 3, 4)),
    ("2022-09-12 17:03:00", dt.date(2022, 9, 12)), ("2022-02-30", None), ("2022-13-01", None),
    ("31/12/2022", None), ("2022/12/31", None), ("00000000", None), ("n/a", None), ("", None), (None, None),
])
def test_parse_text_date(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_text_date(df.t).alias("v")).collect()[0].v == value


def test_impossible_times_are_no_dates(spark):
    texts = ["2022-03-04 99:99", "2022-03-04 23:59:60", "2022-03-04 24:00", "2022-03-04 23:59", "2022-03-04 7:05:09.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_text_date(F.col("t")).alias("d")).collect()
    assert [r.d is not None for r in rows] == [False, False, False, True, True]
