"""Column functions on small hand-built rows, including the awkward cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snowline.functions import dates as fd
from snowline.functions import numbers as fn
from snowline.functions import text as ft


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_parse_date_formats_and_century(spark):
    df = one_col(spark, ["10/01/85", "10/01/68", " 2020-01-05 ", "2021-02-30", "junk", None, "1/2/20"])
    assert column(df, fd.parse_date("c")) == [
        dt.date(1985, 10, 1),
        dt.date(2068, 10, 1),
        dt.date(2020, 1, 5),
        None,
        None,
        None,
        None,
    ]


def test_parse_year_month(spark):
    df = one_col(spark, ["1980-October", "1980-october", "2013-May", "1980-Oct", "October-1980", None])
    assert column(df, fd.parse_year_month("c")) == [
        dt.date(1980, 10, 1),
        dt.date(1980, 10, 1),
        dt.date(2013, 5, 1),
        None,
        None,
        None,
    ]


def test_water_year(spark):
    df = one_col(spark, [dt.date(2019, 9, 30), dt.date(2019, 10, 1)], "date")
    assert column(df, fd.water_year("c")) == [2019, 2020]
    lo, hi = fd.water_year_bounds(2010, 2020)
    row = df.select(lo, hi).first()
    assert (row[0], row[1]) == (dt.date(2010, 10, 1), dt.date(2020, 9, 30))


def test_split_station_label(spark):
    df = one_col(spark, ["Upper Pine Lake 12", "Summit", "O'Neil Creek 1030"])
    name, ident = ft.split_station_label("c")
    assert [tuple(r) for r in df.select(name, ident).collect()] == [
        ("Upper Pine Lake", "12"),
        ("Summit", "Summit"),
        ("O'Neil Creek", "1030"),
    ]


def test_station_label_round_trip(spark):
    df = spark.createDataFrame([("Señor Peak", 47604)], "n string, i long")
    assert column(df, ft.station_label("n", "i")) == ["Señor Peak 47604"]


def test_zero_pad_never_shortens(spark):
    df = one_col(spark, [1001, 123456, 6661, 53839], "long")
    assert column(df, ft.zero_pad("c")) == ["01001", "123456", "06661", "53839"]


def test_code_from_label(spark):
    df = one_col(spark, ["Hidden County, California<br>6661", "A<br>b<br>53839", "12345", "x<br>"])
    assert column(df, ft.code_from_label("c")) == ["06661", "53839", "12345", ""]


def test_region_label_null_when_part_missing(spark):
    df = spark.createDataFrame([("Oregon", "Twin County"), (None, "X")], "a string, b string")
    assert column(df, ft.region_label("a", "b")) == ["Oregon, Twin County", None]


def test_normalize_name(spark):
    df = one_col(spark, ["Air Temperature Maximum (degF)", " Date ", "Snow Water Equivalent (in) Start of Day Values", "ÉTÉ Á"])
    assert column(df, ft.normalize_name("c")) == [
        "air_temperature_maximum_degf",
        "date",
        "snow_water_equivalent_in_start_of_day_values",
        "été_á",
    ]


def test_plain_number_is_lenient(spark):
    df = one_col(spark, ["4.5", " 12 ", "Suppressed", "17.5 (Unreliable)", "", None, "nan", "inf", "-3", ".5", "1e3"])
    assert column(df, fn.plain_number("c")) == [4.5, 12.0, None, None, None, None, None, None, -3.0, 0.5, None]


def test_strict_number_fails_on_text(spark):
    ok = one_col(spark, ["1.5", "", None, " 2 "])
    assert column(ok, fn.strict_number("c")) == [1.5, None, None, 2.0]
    bad = one_col(spark, ["1.5", "abc"])
    with pytest.raises(PySparkException) as err:
        bad.select(fn.strict_number("c", F.lit("row 2"))).collect()
    assert "abc" in str(err.value)


def test_flagged_to_zero(spark):
    df = one_col(spark, ["UNRELIABLE", "Unreliable", "17.5 (Unreliable)", "Suppressed", "4.5", None])
    assert column(df, fn.flagged_to_zero("c")) == ["0", "0", "0", "Suppressed", "4.5", None]


def test_clip_nonnegative(spark):
    df = one_col(spark, [-1.0, None, 2.0, 0.0], "double")
    assert column(df, fn.clip_nonnegative("c")) == [0.0, None, 2.0, 0.0]


def test_rate_band(spark):
    df = one_col(spark, [0.0, 2.0, 2.1, 4.0, 29.9, 30.0, 30.1, None, -1.0], "double")
    assert column(df, fn.rate_band("c")) == ["0-2", "0-2", "2.1-4", "2.1-4", "28.1-30", "28.1-30", ">30", None, "0-2"]


def test_nan_to_null(spark):
    df = one_col(spark, [float("nan"), 1.0, None], "double")
    assert column(df, fn.nan_to_null("c")) == [None, 1.0, None]
