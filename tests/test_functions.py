"""Column functions on small hand-built rows, including malformed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incidentlens.functions import (
    day_period,
    descent_label,
    first_zip,
    hour_of_day,
    is_located,
    money_to_int,
    rounded_km,
    us_date,
    whole_number,
)
from incidentlens.functions.validation import bad_time


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_day_period_boundaries(spark):
    values = [0, 459, 2100, 2359, 500, 575, 1159, 1200, 1659, 1700, 2059, -1, 460, 1160, 2400, None]
    got = one_col(spark, values, "t int", day_period("t"))
    assert got == ["night"] * 4 + ["morning"] * 3 + ["noon"] * 2 + ["evening"] * 2 + [None] * 5


def test_day_period_default_keeps_null_time(spark):
    got = one_col(spark, [2400, -5, 460, None, 700], "t int", day_period("t", default="night"))
    assert got == ["night", "night", "night", None, "morning"]


def test_hour_of_day(spark):
    got = one_col(spark, [0, 59, 60, 930, 2359, 2360, 2400, -1, None], "t int", hour_of_day("t"))
    assert got == [0, 0, None, 9, 23, None, None, None, None]


def test_us_date_accepts_only_exact_form(spark):
    values = ["01/08/2020 12:00:00 AM", "1/8/2020 12:00:00 AM", "01/8/2020 12:00:00 AM",
              "2021-01-17", "", None, "02/30/2020 12:00:00 AM", "12/31/2019 12:00:00 PM",
              "01/08/20201 12:00:00 AM", " 01/08/2020 12:00:00 AM", "x"]
    got = one_col(spark, values, "d string", us_date("d"))
    assert got == [dt.date(2020, 1, 8), None, None, None, None, None, None,
                   dt.date(2019, 12, 31), None, None, None]


def test_whole_number_trims_and_rejects(spark):
    values = ["0930", " 930", "930 ", "2400", "12.5", "", None, "1e3", "abc", "0001"]
    got = one_col(spark, values, "t string", whole_number("t"))
    assert got == [930, 930, 930, 2400, None, None, None, None, None, 1]


def test_bad_time(spark):
    got = one_col(spark, ["0000", "2359", "2400", " 100", None, "x", "-5"], "t string", bad_time("t"))
    assert got == [False, False, True, False, True, True, True]


def test_money_to_int(spark):
    got = one_col(spark, ["$52,300", "$1,000,000", "n/a", None, "$0"], "m string", money_to_int("m"))
    assert got == [52300, 1000000, None, None, 0]


def test_first_zip(spark):
    got = one_col(spark, ["90001-1234", "90001:90002", "N/A", None, "zip 90210"], "z string",
                  first_zip("z"))
    assert got == [90001, 90001, None, None, 90210]


def test_descent_labels_are_exact(spark):
    got = one_col(spark, ["W", "X", "-", "h", "Q", "H", None], "c string", descent_label("c"))
    assert got == ["White", "Unknown", None, None, None, "Hispanic/Latin/Mexican", None]


def test_located(spark):
    rows = [(0.0, 0.0), (0.0, -118.0), (34.0, 0.0), (None, None), (None, -118.0), (34.0, -118.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(is_located("lat", "lon")).collect()]
    assert got == [False, True, True, False, False, True]


@pytest.mark.parametrize(
    "lat2, lon2, plain, swapped",
    [(34.06, -118.25, 1.1119, 0.5263), (34.05, -118.24, 0.9213, 1.1119)],
)
def test_rounded_distance_examples(spark, lat2, lon2, plain, swapped):
    df = spark.createDataFrame([(34.05, -118.25, lat2, lon2)], "a double, b double, c double, d double")
    row = df.select(
        rounded_km("a", "b", "c", "d").alias("plain"),
        rounded_km("a", "b", "c", "d", swap_axes=True).alias("swapped"),
        rounded_km("c", "d", "a", "b").alias("back"),
    ).first()
    assert row.plain == pytest.approx(plain, abs=1e-9)
    assert row.swapped == pytest.approx(swapped, abs=1e-9)
    assert row.back == row.plain


def test_distance_null_argument_is_null(spark):
    df = spark.createDataFrame([(None, -118.0, 34.0, -118.0)], "a double, b double, c double, d double")
    assert df.select(rounded_km("a", "b", "c", "d")).first()[0] is None


def test_distance_sql_function_matches_columns(spark):
    from incidentlens.functions import register_distance_function

    name = register_distance_function(spark, "test_km")
    rows = [(34.05, -118.25, 34.06, -118.25), (33.7, -118.6, 34.3, -118.1), (None, 1.0, 2.0, 3.0),
            (0.0, 0.0, 34.0, -118.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    df.createOrReplaceTempView("pts")
    by_sql = [r[0] for r in spark.sql(f"SELECT {name}(a, b, c, d) FROM pts").collect()]
    by_cols = [r[0] for r in df.select(rounded_km("a", "b", "c", "d")).collect()]
    assert by_sql == by_cols
    assert by_sql[2] is None


def test_exact_match_of_street(spark):
    df = spark.createDataFrame([("STREET",), ("street",), ("STREET CORNER",), (None,), ("STREET ",)],
                               "p string")
    assert df.where(F.col("p") == "STREET").count() == 1
