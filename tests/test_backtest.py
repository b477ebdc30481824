"""Hold-out evaluation: nothing leaks from the held-out rows, and bad series don't stop it."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from snowline.operators import additive, backtest

SERIES = "station string, ds date, y double"
STEPS = 30


def weekly_rows(name, values, first=dt.date(2010, 1, 3)):
    return [(name, first + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]


def season(n):
    return [10 + 8 * math.sin(2 * math.pi * i / 52.18) for i in range(n)]


@pytest.fixture(scope="module")
def forecasts(spark):
    rng = np.random.default_rng(3)
    noisy = np.array(season(260)) + rng.normal(0, 0.5, 260)
    rows = weekly_rows("season", noisy) + weekly_rows("changed", [*noisy[:-STEPS], *rng.normal(500, 90, STEPS)])
    rows += weekly_rows("constant", [5.3] * 200) + weekly_rows("short", season(81)) + weekly_rows("just", season(82))

    def broken(days, y, ahead):
        if y[0] == 5.3:
            raise ValueError("made to fail")
        return None if y.size < 60 else np.full(ahead.size, y.max())

    forecasters = {**backtest.WEEKLY_FORECASTERS, "broken": broken}
    found = backtest.hold_out_forecasts(spark.createDataFrame(rows, SERIES), ["station"], STEPS, 82, forecasters).cache()
    return found, rows, list(forecasters)


def test_held_out_rows_change_scores_but_never_forecasts(forecasts):
    found, _, names = forecasts
    paths = {station: [tuple(r[n] for n in names) for r in found.where(f"station = '{station}'").orderBy("ds").collect()] for station in ("season", "changed")}
    assert len(paths["season"]) == STEPS and paths["season"] == paths["changed"]
    errors = {r.station: r for r in backtest.hold_out_errors(found, ["station"], names).collect()}
    assert errors["season"].rmse_additive < 1 < 100 < errors["changed"].rmse_additive
    assert errors["season"].rmse_sarima < 5


def test_last_year_and_errors_by_hand(forecasts):
    found, rows, names = forecasts
    errors = {r.station: r for r in backtest.hold_out_errors(found, ["station"], names).collect()}
    assert errors.keys() == {"season", "changed", "constant", "just"}
    for station, row in errors.items():
        own = [(ds, y) for name, ds, y in rows if name == station]
        squares = [(own[i][1] - own[i - 52][1]) ** 2 for i in range(len(own) - STEPS, len(own))]
        assert row.first_ds == own[-STEPS][0]
        assert row.rmse_last_year == pytest.approx(math.sqrt(sum(squares) / STEPS), abs=1e-6)


def test_a_failing_forecaster_gives_null(forecasts):
    found, _, names = forecasts
    errors = {r.station: r.rmse_broken for r in backtest.hold_out_errors(found, ["station"], names).collect()}
    assert errors["constant"] is None and errors["just"] is None and errors["season"] > 0


def test_kernel_forecast_equals_scoring_of_the_model_table(spark):
    series = spark.createDataFrame(weekly_rows("a", np.array(season(200)) + np.arange(200) ** 1.3), SERIES)
    model = additive.additive_fit(series, ["station"])
    frame = additive.future_frame(series, ["station"], 24, "W")
    scored = additive.additive_predict(frame, model, ["station"]).orderBy("ds").collect()
    row = model.first().asDict()
    day = lambda d: (d - dt.date(1970, 1, 1)).days
    direct = additive.point_forecast(row, day(row["first_ds"]), day(row["last_ds"]), np.array([day(r.ds) for r in scored]))
    assert np.allclose(direct, [r.yhat for r in scored])
