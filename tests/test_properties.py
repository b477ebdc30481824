"""Properties on generated inputs: shares sum to one, filling keeps known values,
positions equal a brute-force rank, column functions follow plain-Python versions of
their rules, and results depend neither on partitioning nor on other stations."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snowline.operators import aggregates, ordering, series

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.floats(min_value=-50, max_value=150, allow_nan=False, width=32)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), values), min_size=1, max_size=60))
def test_histogram_shares_sum_to_one(spark, data):
    df = spark.createDataFrame([(s, float(v)) for s, v in data], "state string, v double")
    out = aggregates.probability_histogram(df, ["state"], "v").toPandas()
    sums = out.groupby("state").probability.sum()
    assert ((sums - 1.0).abs() < 1e-9).all()
    assert out.n.sum() == len(data)
    assert ((out.bin_start <= out.bin_start + out.width)).all()


@SETTINGS
@given(st.lists(st.one_of(st.none(), values), min_size=1, max_size=40))
def test_interpolation_keeps_known_values(spark, ys):
    start = dt.date(2020, 1, 1)
    rows = [("S", 1, "x", start + dt.timedelta(days=i), None if y is None else float(y)) for i, y in enumerate(ys)]
    df = spark.createDataFrame(rows, "state string, site_id long, site_name string, ds date, y double")
    out = series.interpolate_linear(df).orderBy("ds").toPandas()
    known = [i for i, y in enumerate(ys) if y is not None]
    for i in known:
        assert abs(out.y[i] - float(ys[i])) < 1e-6
    if known:
        assert out.y[: known[0]].isna().all()
        assert out.y[known[0]:].notna().all()
        assert (out.y[known[-1]:] == float(ys[known[-1]])).all()


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=5)), min_size=1, max_size=50), st.integers(2, 6))
def test_rank_position_equals_brute_force(spark, totals, buckets):
    pdf = pd.DataFrame({"label": [f"l{i}" for i in range(len(totals))], "total": [None if t is None else float(t) for t in totals]})
    df = spark.createDataFrame(pdf, "label string, total double")
    got = {r.label: r.position for r in ordering.rank_position(df, "total", buckets=buckets).collect()}
    non_null = [t for t in totals if t is not None]
    for lab, t in zip(pdf.label, totals):
        want = len(non_null) + 1 if t is None else 1 + sum(1 for u in non_null if u < t)
        assert got[lab] == want


def test_results_do_not_depend_on_partitioning(spark, odd):
    from snowline.plans import observations as plans

    one = sorted(tuple(r) for r in plans.value_extent(spark, odd).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in plans.value_extent(spark, odd).collect())
        weekly_a = series.weekly_series(spark.read.parquet(f"{odd}/observations.parquet"), partitions=3)
        weekly_b = series.weekly_series(spark.read.parquet(f"{odd}/observations.parquet"), partitions=11)
        assert sorted(map(tuple, weekly_a.collect())) == sorted(map(tuple, weekly_b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == other


def _python_parse_date(text):
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{2}", t):
            yy = int(t[6:8])
            return dt.date(1900 + yy if yy >= 69 else 2000 + yy, int(t[:2]), int(t[3:5]))
    except ValueError:
        return None
    return None


date_texts = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 2999), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y:02d}", st.integers(0, 13), st.integers(0, 32), st.integers(0, 99)),
    st.builds(lambda s: f" {s} ", st.dates().map(lambda d: d.isoformat())),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_parse_date_matches_python_rules(spark, texts):
    from snowline.functions.dates import parse_date

    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(parse_date("c")).collect()]
    assert got == [_python_parse_date(t) for t in texts]


def _python_band(rate):
    import math

    if rate is None:
        return None
    k = min(max(math.ceil(rate / 2), 1), 16)
    return "0-2" if k == 1 else ">30" if k == 16 else f"{2 * (k - 1)}.1-{2 * k}"


def _python_number(text):
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


@SETTINGS
@given(
    st.lists(st.text(alphabet="Ab (x)_.", max_size=14), min_size=1, max_size=20),
    st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+- eUn", max_size=7)), min_size=1, max_size=20),
    st.lists(st.one_of(st.none(), st.floats(min_value=-5, max_value=40, allow_nan=False)), min_size=1, max_size=20),
    st.lists(st.integers(min_value=0, max_value=999999), min_size=1, max_size=20),
)
def test_column_functions_match_python_rules(spark, headers, cells, rates, codes):
    from snowline.functions import numbers as fn
    from snowline.functions import text as ft
    from snowline.operators.clean import normalized_name

    h = spark.createDataFrame([(x,) for x in headers], "c string")
    assert [r[0] for r in h.select(ft.normalize_name("c")).collect()] == [normalized_name(x) for x in headers]
    c = spark.createDataFrame([(x,) for x in cells], "c string")
    assert [r[0] for r in c.select(fn.plain_number("c")).collect()] == [_python_number(x) for x in cells]
    r = spark.createDataFrame([(x,) for x in rates], "c double")
    assert [row[0] for row in r.select(fn.rate_band("c")).collect()] == [_python_band(x) for x in rates]
    z = spark.createDataFrame([(x, f"County, State<br>{x}") for x in codes], "c long, h string")
    got = z.select(ft.zero_pad("c"), ft.code_from_label("h")).collect()
    assert [row[0] for row in got] == [str(x).rjust(5, "0") for x in codes]
    assert [row[1] for row in got] == [("0" + str(x)) if len(str(x)) == 4 else str(x) for x in codes]
