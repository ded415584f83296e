"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from almanac.functions.clean import decimal_text, latitude_band, parse_number, recode
from almanac.functions.dates import assemble_date, compact_date, month_number
from almanac.operators.stats import fixed_bin


def test_decimal_text(spark):
    texts = ["78", " 29.92 ", "-0.02", "+0.00", "78s", "M", "*", "T", "0.010.02", "1d", "NaN", "", None, ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_text("t")).collect()]
    assert got == [78.0, 29.92, -0.02, 0.0, None, None, None, None, None, None, None, None, None, 0.5]


def test_parse_number(spark):
    df = spark.createDataFrame([("1,234", "12.50%"), (" 7 ", "3%"), ("x", "%"), (None, None)], "a string, b string")
    got = df.select(parse_number("a"), parse_number("b", strip=(), suffix="%")).collect()
    assert [tuple(r) for r in got] == [(1234.0, 12.5), (7.0, 3.0), (None, None), (None, None)]


def test_recode_keeps_null(spark):
    df = spark.createDataFrame([(7.0,), (9.0,), (3.0,), (None,)], "x double")
    assert [r[0] for r in df.select(recode("x", [7, 9])).collect()] == [0.0, 0.0, 3.0, None]


def test_latitude_band_edges(spark):
    df = spark.createDataFrame([(34.99,), (35.0,), (42.0,), (42.01,), (None,)], "lat double")
    assert [r[0] for r in df.select(latitude_band("lat")).collect()] == ["low", "mid", "mid", "high", None]


def test_dates(spark):
    df = spark.createDataFrame([(20170719,), (20170230,), (2017071,), (None,)], "d int")
    got = [r[0] for r in df.select(compact_date("d")).collect()]
    assert got == [datetime.date(2017, 7, 19), None, None, None]
    assert df.select(F.dayofyear(compact_date("d"))).first()[0] == 200
    storms = spark.createDataFrame([(8, "Sep", 2017), (29, "aug", 2017), (31, "FEB", 2017), (1, "Foo", 2017)],
                                   "d int, m string, y int")
    got = [r[0] for r in storms.select(assemble_date("d", "m", "y")).collect()]
    assert got == [datetime.date(2017, 9, 8), datetime.date(2017, 8, 29), None, None]
    assert storms.select(month_number("m")).first()[0] == 9


def test_fixed_bin_edges_are_exact(spark):
    lo, hi, n = -3.3, 4.1, 20
    width = (hi - lo) / n
    xs = [lo + i * width for i in range(n + 1)] + [lo, hi, 0.0, 1.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for x, b in df.select("x", fixed_bin(F.col("x"), lo, width, n).alias("b")).collect():
        if x >= hi:
            assert b == n
        else:
            assert lo + (b - 1) * width <= x < lo + b * width
