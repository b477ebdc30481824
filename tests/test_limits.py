"""Models with many changepoints, one-sided date ranges and labels without an id."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snowline.plans import series as series_plans
from snowline.schemas import OBSERVATIONS
from snowline.sources.merged import current_rows
from snowline.sources.tables import observations as readings
from snowline import session
from snowline.operators.additive import additive_components
from snowline.operators.aggregates import date_extent
from snowline.plans import models, observations, snowpack


def test_trend_sums_every_changepoint(spark):
    day = dt.date(2020, 1, 1)
    model = (1, "ok", 1.0, day, dt.date(2020, 4, 10), 0.0, 0.0, 0.1, [1.0] * 30, [0.0] * 30, [0.0] * 26)
    kind = "site_id long, status string, y_scale double, first_ds date, last_ds date, k double, m double, sigma_obs double, deltas array<double>, changepoints array<double>, betas array<double>"
    frame = spark.createDataFrame([(1, dt.date(2020, 4, 10))], "site_id long, ds date")
    found = additive_components(frame, spark.createDataFrame([model], kind), ["site_id"])
    assert found.select("trend").first().trend == pytest.approx(30.0)


def test_date_extent_with_one_bound(spark):
    days = spark.createDataFrame([("a", dt.date(2020, 1, d)) for d in range(1, 10)], "k string, date date")
    assert date_extent(days, ["k"], start=dt.date(2020, 1, 4)).first()[1:] == (dt.date(2020, 1, 4), dt.date(2020, 1, 9))
    assert date_extent(days, ["k"], end=dt.date(2020, 1, 4)).first()[1:] == (dt.date(2020, 1, 1), dt.date(2020, 1, 4))


def test_label_without_id_matches_no_station(spark, small):
    assert observations.station_series(spark, small, state="CO", label="Summit").count() == 0


def test_series_of_large_tables_are_spread_over_more_tasks(spark, small, monkeypatch):
    before = series_plans.interpolate_linear(spark, small)
    monkeypatch.setattr(session, "ROWS_A_TASK", 100, raising=False)
    after = series_plans.interpolate_linear(spark, small)
    assert after.rdd.getNumPartitions() > 8
    assert after.count() == before.count() and before.exceptAll(after).count() == 0


def test_large_loads_are_merged_in_more_tasks(spark, small, monkeypatch):
    rows = readings(spark, small)
    before = current_rows(rows)
    monkeypatch.setattr(session, "ROWS_A_TASK", 100, raising=False)
    after = current_rows(rows)
    assert after.rdd.getNumPartitions() > 8
    assert after.count() == before.count() and before.exceptAll(after).count() == 0


def test_diagnostic_panels_share_one_decomposition(spark, small):
    files = models.residual_diagnostics(spark, small).inputFiles()
    assert files and not any("observations" in f for f in files)


def plan_of(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def test_loads_are_dealt_out_before_they_are_sorted(spark):
    rows = spark.range(100).select(*[F.col("id").cast("string").cast(f.dataType).alias(f.name) for f in OBSERVATIONS.fields])
    plan = plan_of(current_rows(rows))
    assert plan.count("Exchange ") == 1
    assert plan.rindex("Sort ") < plan.index("Exchange ")  # the printed plan starts with the last step


def test_forecasts_are_not_shuffled_after_scoring(spark, small):
    plan = plan_of(models.forecast_rows(readings(spark, small)))
    assert "Join" not in plan and plan.count("Exchange ") == 1
    assert plan.index("Generate") < plan.index("Exchange ")  # the printed plan starts with the last step


@pytest.mark.parametrize("query", [models.sarima_fit, models.sarima_coefficients, models.validate_sarima])
def test_models_of_many_stations_are_fitted_in_more_tasks(spark, small, monkeypatch, query):
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    fit = plan_of(query(spark, small)).split("FlatMapGroupsInPandas")[1]
    dealt = next(line for line in fit.splitlines() if "hashpartitioning" in line)
    assert f", {session.tasks_for(readings(spark, small))})" in dealt


def test_gaps_of_many_stations_are_filled_in_more_tasks(spark, small, monkeypatch):
    def filled() -> dict:
        return {tuple(row[:4]): row.swe for row in snowpack.fill_from_neighbours(spark, small).collect()}

    before = filled()
    monkeypatch.setattr(session, "ROWS_A_TASK", 20)
    assert "REPARTITION_BY_NUM" in plan_of(snowpack.fill_from_neighbours(spark, small))
    assert filled() == {row: pytest.approx(swe, abs=1e-9) for row, swe in before.items()}
