"""Operators on small hand-built tables with hand-computed answers, and distributed
operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from snowline.operators import additive, aggregates, filters, joins, ordering, series

KEYS = ["state", "site_id", "site_name"]
D = dt.date


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_probability_histogram_fixed_width(spark):
    df = spark.createDataFrame([("A", v) for v in [1.0, 1.0, 2.0, 5.0]], "state string, v double")
    out = aggregates.probability_histogram(df, ["state"], "v", width=2.0).orderBy("bin_start")
    assert rows(out, "bin_start", "n", "probability") == [(0.0, 2, 0.5), (2.0, 1, 0.25), (4.0, 1, 0.25)]


def test_probability_histogram_automatic_width(spark):
    data = [("A", float(v)) for v in range(0, 101)] + [("B", 7.0), ("B", 7.0), ("C", 0.0), ("C", 0.3)]
    df = spark.createDataFrame(data, "state string, v double")
    out = aggregates.probability_histogram(df, ["state"], "v").toPandas()
    widths = out.groupby("state")["width"].first().to_dict()
    assert widths == {"A": 2.0, "B": 1.0, "C": 0.01}
    sums = out.groupby("state")["probability"].sum()
    assert all(abs(s - 1.0) < 1e-12 for s in sums)
    assert out[out.state == "B"].bin_start.tolist() == [7.0]


def test_forecast_error_rounding(spark):
    df = spark.createDataFrame([("A", 0.0, 3.0), ("A", 4.0, 0.0), ("A", None, 1.0)], "state string, actual double, predicted double")
    assert rows(aggregates.forecast_error(df, ["state"]), "n", "mse", "rmse") == [(2, 12.5, 3.54)]


def test_eligible_series_threshold(spark):
    data = [("A", i, 1.0) for i in range(9)] + [("B", i, 1.0) for i in range(10)] + [("B", 10, None)]
    df = spark.createDataFrame(data, "state string, ds int, y double")
    assert rows(aggregates.eligible_series(df, ["state"], 10), "state", "n") == [("B", 10)]


def _series(spark, values, start=D(2020, 1, 1)):
    data = [("S", 1, "x", start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "state string, site_id long, site_name string, ds date, y double")


def test_interpolate_linear(spark):
    df = _series(spark, [None, 1.0, None, None, 4.0, None])
    out = series.interpolate_linear(df).orderBy("ds")
    assert [r.y for r in out.collect()] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_resample_daily_keeps_dates(spark):
    data = [("S", 1, "x", D(2020, 1, 1), 1.0), ("S", 1, "x", D(2020, 1, 4), 4.0), ("T", 2, "y", D(2020, 1, 1), 5.0)]
    df = spark.createDataFrame(data, "state string, site_id long, site_name string, ds date, y double")
    out = series.resample_daily(df).orderBy("state", "ds")
    assert rows(out, "state", "ds", "y") == [
        ("S", D(2020, 1, 1), 1.0),
        ("S", D(2020, 1, 2), None),
        ("S", D(2020, 1, 3), None),
        ("S", D(2020, 1, 4), 4.0),
        ("T", D(2020, 1, 1), 5.0),
    ]


def test_sample_every_counts_from_own_first_day(spark):
    df = _series(spark, [float(i) for i in range(15)], start=D(2020, 1, 3))
    out = series.sample_every(df).orderBy("ds")
    assert [r.y for r in out.collect()] == [0.0, 7.0, 14.0]


def test_seasonal_decompose_components_add_up(spark):
    import math

    values = [10 + 0.01 * i + 3 * math.sin(2 * math.pi * i / 52) for i in range(160)]
    df = _series(spark, values)
    out = series.seasonal_decompose(df, period=52).toPandas().sort_values("ds")
    full = out.dropna(subset=["trend"])
    assert len(out) == 160 and len(full) == 160 - 52
    assert ((full.trend + full.seasonal + full.resid - full.y).abs() < 1e-9).all()
    one_period = out.groupby("phase")["seasonal"].first()
    assert abs(one_period.mean()) < 1e-9
    assert series.seasonal_decompose(_series(spark, values[:103]), period=52).count() == 0


def test_autocorrelation_matches_numpy(spark):
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(60)]
    df = _series(spark, vals).withColumnRenamed("y", "resid")
    got = dict(rows(series.autocorrelation(df, KEYS, 5), "lag", "acf"))
    import numpy as np

    x = np.array(vals) - np.mean(vals)
    want = {k: float(np.sum(x[: len(x) - k] * x[k:]) / np.sum(x * x)) for k in range(6)}
    assert all(abs(got[k] - want[k]) < 1e-12 for k in range(6))


def test_filters_bounds(spark):
    data = [(D(2015, 10, 1),), (D(2016, 1, 1),), (D(2016, 9, 30),), (D(2011, 6, 1),), (D(2012, 1, 1),), (D(2014, 12, 31),), (D(2015, 1, 1),)]
    df = spark.createDataFrame(data, "date date")
    inc = {r.date for r in filters.filter_dates_inclusive(df, "2015-10-01", "2016-09-30").collect()}
    exc = {r.date for r in filters.filter_dates_exclusive(df, "2015-10-01", "2016-09-30").collect()}
    yrs = {r.date for r in filters.filter_years_exclusive(df, 2011, 2015).collect()}
    assert inc == {D(2015, 10, 1), D(2016, 1, 1), D(2016, 9, 30)}
    assert exc == {D(2016, 1, 1)}
    assert yrs == {D(2012, 1, 1), D(2014, 12, 31)}


def test_filter_station_apostrophe_and_case(spark):
    df = spark.createDataFrame([("CO", 1, "O'Neil Creek"), ("co", 1, "O'Neil Creek")], "state string, site_id long, site_name string")
    assert filters.filter_station(df, "CO", "O'Neil Creek", 1).count() == 1
    assert filters.filter_station(df, "Co").count() == 0


def test_filter_positive_drops_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (0.0,), (-0.1,), (99.9,)], "v double")
    assert [r.v for r in filters.filter_positive(df, "v").collect()] == [99.9]


def test_station_options_sort_ids_as_text(spark):
    df = spark.createDataFrame([("CO", 99, "Elk"), ("CO", 100, "Elk"), ("CO", 5, "Aspen"), ("CO", 5, "Aspen")], "state string, site_id long, site_name string")
    out = ordering.station_options(df).orderBy("position")
    assert rows(out, "position", "site_id", "label", "is_default") == [
        (1, 5, "Aspen 5", True),
        (2, 100, "Elk 100", False),
        (3, 99, "Elk 99", False),
    ]


def test_rank_position_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, 1.0, 2.5, 2.5]) if i % 3 else float(rnd.randint(0, 50)) for i in range(400)]
    values += [42.0] * 300  # one hot value holding a large share of the rows
    pdf = pd.DataFrame({"label": [f"r{i}" for i in range(len(values))], "total": values})
    df = spark.createDataFrame(pdf)
    got = dict(rows(ordering.rank_position(df, "total", buckets=5), "label", "position"))
    want = pdf.total.rank(method="min", na_option="bottom").astype(int)
    nulls = pdf.total.isna()
    want[nulls] = int((~nulls).sum()) + 1
    assert all(got[lab] == w for lab, w in zip(pdf.label, want))


def test_locate_stations_matches_brute_force(spark):
    rnd = random.Random(11)
    names = ["Elk Creek", "Elk", "Summit", "O'Neil Butte", "Señor Peak"]
    stations = [("CO", rnd.choice([30, 1030, 7, 101, 5]), rnd.choice(names)) for _ in range(12)]
    stations = list(dict.fromkeys(stations))
    locs = [
        ("CO", f"{rnd.choice(names)} ({rnd.choice([30, 1030, 7, 101, 5, 3010])})", "1", "2", "3")
        for _ in range(25)
    ] + [("CO", "elk creek (30)", "1", "2", "3"), ("WY", "Elk Creek (30)", "1", "2", "3")]
    sdf = spark.createDataFrame(stations, "state string, site_id long, site_name string")
    ldf = spark.createDataFrame(locs, "state string, site_name string, lat string, lon string, elev string")
    got = sorted(rows(joins.locate_stations(sdf, ldf), "state", "site_id", "site_name", "location_name"))
    want = sorted(
        (s, i, n, ln)
        for (s, i, n) in stations
        for (ls, ln, *_rest) in locs
        if s == ls and n in ln and str(i) in ln
    )
    assert got == want


def test_future_frame_weekly_sundays(spark):
    df = _series(spark, [1.0], start=D(2020, 1, 5))
    out = additive.future_frame(df, KEYS, periods=2, freq="W").orderBy("ds")
    assert rows(out, "ds", "is_future") == [(D(2020, 1, 5), False), (D(2020, 1, 12), True), (D(2020, 1, 19), True)]


def test_attach_forecast_keeps_future_dates(spark):
    obs = spark.createDataFrame(
        [("S", 1, "x", D(2020, 1, 1), 1.0), ("S", 1, "x", D(2020, 1, 3), 3.0)],
        "state string, site_id long, site_name string, date date, swe double",
    )
    fc = spark.createDataFrame(
        [("S", 1, "x", D(2020, 1, 3), 2.5), ("S", 1, "x", D(2020, 1, 9), 9.0)],
        "state string, site_id long, site_name string, date date, yhat double",
    )
    out = joins.attach_forecast(obs, fc).orderBy("date")
    assert rows(out, "date", "swe", "yhat") == [
        (D(2020, 1, 1), 1.0, None),
        (D(2020, 1, 3), 3.0, 2.5),
        (D(2020, 1, 9), None, 9.0),
    ]


def test_band_outline_order(spark):
    df = spark.createDataFrame(
        [("S", D(2020, 1, 2), 1.0, 5.0), ("S", D(2020, 1, 1), 0.0, 4.0), ("S", D(2020, 1, 3), 2.0, 6.0)],
        "state string, date date, yhat_lower double, yhat_upper double",
    )
    out = ordering.band_outline(df, ["state"]).orderBy("i")
    assert rows(out, "i", "date", "value") == [
        (1, D(2020, 1, 1), 4.0),
        (2, D(2020, 1, 2), 5.0),
        (3, D(2020, 1, 3), 6.0),
        (4, D(2020, 1, 3), 2.0),
        (5, D(2020, 1, 2), 1.0),
        (6, D(2020, 1, 1), 0.0),
    ]


def test_limit_series_counts_before_cut(spark):
    df = spark.createDataFrame([(f"c{i:03d}", f"L{i % 7}", 2000 + i % 5) for i in range(40)], "code string, label string, first_year int")
    out = ordering.limit_series(df, ["first_year", "label", "code"], 10).toPandas()
    want = df.toPandas().sort_values(["first_year", "label", "code"]).head(10)
    assert list(out.sort_values(["first_year", "label", "code"]).code) == list(want.code)
    assert set(out.n_selected) == {40}


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([(2,)], "id long")
    assert sorted(rows(ordering.union_stations([a, b]), "id", "name")) == [(1, "x"), (2, None)]


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(5)
    vals = [rnd.expovariate(0.2) for _ in range(5000)]
    df = spark.createDataFrame([("A", v) for v in vals], "k string, v double")
    out = aggregates.approx_quantiles(df, ["k"], "v").first()
    s = sorted(vals)
    for p, q in [(0.25, out.q25), (0.5, out.q50), (0.75, out.q75), (0.9, out.q90)]:
        frac = sum(1 for v in s if v <= q) / len(s)
        assert abs(frac - p) <= 0.01
    assert out.n == 5000


def test_location_centroid_ignores_blank(spark):
    df = spark.createDataFrame([("CO", " 40.0 ", "-105"), ("CO", "", "-107"), ("CO", None, None)], "state string, lat string, lon string")
    assert rows(aggregates.location_centroid(df), "state", "centre_lat", "centre_lon") == [("CO", 40.0, -106.0)]


def test_select_regions_never_multiplies(spark):
    panel = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "code long, v string")
    sel = spark.createDataFrame([(1,), (1,), (3,)], "fips long")
    assert sorted(rows(joins.select_regions(panel, sel, "code", "fips"), "code", "v")) == [(1, "a"), (1, "a")]


def test_list_years_first_and_last(spark):
    df = spark.createDataFrame([("S", D(2001, 5, 1)), ("S", D(2003, 1, 1)), ("S", D(2003, 2, 1))], "state string, date date")
    out = aggregates.list_years(df, ["state"]).orderBy("year")
    assert rows(out, "year", "first_year", "last_year") == [(2001, 2001, 2003), (2003, 2001, 2003)]


def test_drop_blank_keeps_space_and_null(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("5",)], "elev string")
    assert sorted(r.elev or "<null>" for r in filters.drop_blank(df, "elev").collect()) == [" ", "5", "<null>"]


def test_first_valid_after_is_strict(spark):
    df = spark.createDataFrame(
        [("S", D(2014, 9, 1), 1.0), ("S", D(2014, 9, 2), None), ("S", D(2014, 9, 3), 2.0)], "state string, date date, v double"
    )
    out = series.first_valid_after(df, ["state"], "2014-09-01", value="v")
    assert rows(out, "first_date") == [(D(2014, 9, 3),)]


def test_daily_series_means_repeats(spark):
    df = spark.createDataFrame(
        [("S", 1, "x", D(2020, 1, 1), 1.0), ("S", 1, "x", D(2020, 1, 1), 3.0), ("S", 1, "x", D(2020, 1, 2), None)],
        "state string, site_id long, site_name string, date date, v double",
    )
    assert rows(series.daily_series(df, value="v"), "ds", "y") == [(D(2020, 1, 1), 2.0)]


def test_value_extent_all_null(spark):
    df = spark.createDataFrame([("S", None), ("S", None)], "state string, v double")
    assert rows(aggregates.value_extent(df, ["state"], "v", "v"), "min_v", "max_v") == [(None, None)]


def test_region_totals_positive_only(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 0.0), ("c", None)], "label string, v double")
    assert rows(aggregates.region_totals(df, "label", "v"), "label", "total") == [("a", 1.0)]


def test_no_python_in_id_candidates(spark):
    df = spark.createDataFrame([("Elk (1030)",)], "n string")
    assert sorted(df.select(F.explode(joins.id_candidates("n"))).toPandas().iloc[:, 0]) == [0, 1, 3, 10, 30, 103, 1030]
