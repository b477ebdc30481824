"""Physical plans: filters reach the scan, scans read only needed columns, per-station
windows are partitioned by station, and no row-at-a-time Python runs in hot paths."""

from __future__ import annotations

import contextlib
import io
import re

from snowline.operators import additive
from snowline.operators import series as ser
from snowline.plans import models, observations, series
from snowline.schemas import STATION_KEYS


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_pushes_filters_and_prunes_columns(spark, small):
    text = plan_text(observations.swe_distribution(spark, small))
    assert "GreaterThanOrEqual(date,2010-10-01)" in text
    assert "LessThanOrEqual(date,2020-09-30)" in text
    assert "GreaterThan(snow_water_equivalent_in_start_of_day_values,0.0)" in text
    assert "ReadSchema: struct<date:date,snow_water_equivalent_in_start_of_day_values:double,state:string>" in text
    assert "partial_count" in text
    assert "Python" not in text


def test_histogram_shuffles_counts_only(spark, small):
    from snowline.operators.aggregates import probability_histogram
    from snowline.schemas import SWE
    from snowline.sources.tables import observations as readings

    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            probability_histogram(readings(spark, small), ["state"], SWE).explain()
    finally:
        spark.conf.unset(limit)
    shuffles = re.split(r"Exchange hashpartitioning", buf.getvalue())[1:]
    assert len(shuffles) >= 3
    assert all("HashAggregate" in below.split("FileScan")[0] for below in shuffles)


def test_year_window_pushes_date_bounds(spark, small):
    text = plan_text(observations.station_series(spark, small))
    assert "GreaterThanOrEqual(date,2001-01-01)" in text and "LessThan(date,2015-01-01)" in text


def test_series_windows_are_partitioned_by_station(spark, small):
    text = plan_text(series.seasonal_decompose(spark, small))
    assert "hashpartitioning(state" in text
    assert "Python" not in text
    for line in text.splitlines():
        if line.startswith("Arguments:") and "windowspecdefinition(" in line:
            assert "windowspecdefinition(state" in line, line


def _query_functions():
    import importlib
    import inspect

    out = []
    for name in ["observations", "series", "reports", "pages", "locations", "forecasts", "counties", "stores", "models"]:
        mod = importlib.import_module(f"snowline.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "root"] and not fname.startswith("_"):
                out.append((name, fname))
    return out


def test_model_jobs_use_grouped_pandas_once(spark, small):
    obs = spark.read.parquet(f"{small}/observations.parquet")
    fit = plan_text(additive.additive_fit(ser.daily_series(obs), STATION_KEYS))
    assert len(re.findall(r"FlatMapGroupsInPandas \(\d+\)", fit)) == 1
    scores = plan_text(models.forecast_rows(obs))  # reads the kept models
    assert "Pandas" not in scores and "BatchEvalPython" not in scores
