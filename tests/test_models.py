"""Model kernels: known parameters recovered from seeded series, the fast filter path
against the exact filter, forecast laws, and bad series that must not fail a job."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from snowline.operators import additive, arima
from snowline.plans import models as model_plans

KEYS = ["state", "site_id", "site_name"]


def simulate_sarima(n, phi, sphi, theta, s2, seed):
    rng = np.random.default_rng(seed)
    big_a = arima.integrated_ar(phi, sphi)
    e = rng.normal(0, math.sqrt(s2), n + 300)
    y = np.zeros(n + 300)
    for t in range(27, n + 300):
        y[t] = float(big_a @ y[t - 26 : t][::-1]) + e[t] + theta * e[t - 1]
    return y[300:]


def exact_filter(w, phi, sphi, theta):
    a = arima.ar_lags(phi, sphi)
    m = a.size
    tm = np.zeros((m, m))
    tm[:, 0] = a
    tm[:-1, 1:] = np.eye(m - 1)
    r = np.zeros(m)
    r[0], r[1] = 1.0, theta
    q = np.outer(r, r)
    p = np.eye(m) * 1e6
    x = np.zeros(m)
    v, f = np.empty(w.size), np.empty(w.size)
    for t in range(w.size):
        f[t] = p[0, 0]
        v[t] = w[t] - x[0]
        k = tm @ p[:, 0] / f[t]
        x = tm @ x + k * v[t]
        p = tm @ p @ tm.T + q - np.outer(k, k) * f[t]
    return v, f


def test_fast_filter_equals_exact_filter():
    y = simulate_sarima(600, 0.5, -0.3, 0.4, 1.5, seed=1)
    w = arima.difference(y)
    v1, f1, burn = arima.innovations(w, 0.5, -0.3, 0.4)
    v2, f2 = exact_filter(w, 0.5, -0.3, 0.4)
    assert np.max(np.abs(v1[burn:] - v2[burn:])) < 1e-6
    assert np.max(np.abs(f1[burn:] - f2[burn:])) < 1e-6


def test_sarima_recovers_parameters():
    y = simulate_sarima(1500, 0.5, -0.3, 0.4, 2.0, seed=2)
    fit = arima.fit_sarima(y)
    assert fit["status"] == "ok"
    assert abs(fit["phi"] - 0.5) < 0.1 and abs(fit["seasonal_phi"] + 0.3) < 0.1 and abs(fit["theta"] - 0.4) < 0.1
    assert abs(fit["sigma2"] - 2.0) < 0.3
    assert all(s is not None and s > 0 for s in fit["se"])


def test_likelihood_matches_direct_gaussian():
    # With theta = 0 and phi = Phi = 0, w is white noise: the log-likelihood is the
    # plain Gaussian one of the values after the burn-in.
    rng = np.random.default_rng(4)
    w = rng.normal(0, 1.3, 200)
    ll = arima.full_loglik(w, [0.0, 0.0, 0.0, 1.69])
    tail = w[13:]
    direct = float(np.sum(-0.5 * np.log(2 * math.pi * 1.69) - tail * tail / (2 * 1.69)))
    assert abs(ll - direct) < 1e-6


@pytest.mark.parametrize("theta", [-1.0, 0.4, 1.3])
def test_likelihood_equals_the_covariance_form(theta):
    # Given its first 13 values, w less its AR part is an MA(1) process with a known covariance.
    w = np.random.default_rng(3).normal(size=400)
    a = arima.ar_lags(0.5, -0.3)
    z = np.array([w[t] - a @ w[t - 13 : t][::-1] for t in range(13, 400)])
    covariance = 1.7 * ((1 + theta**2) * np.eye(387) + theta * (np.eye(387, k=1) + np.eye(387, k=-1)))
    want = -0.5 * (387 * math.log(2 * math.pi) + np.linalg.slogdet(covariance)[1] + z @ np.linalg.solve(covariance, z))
    assert arima.full_loglik(w, [0.5, -0.3, theta, 1.7]) == pytest.approx(want, abs=1e-8)


def test_one_step_formula_for_ar_model():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=80))
    means, _ = arima.one_step(y, 0.5, -0.3, 0.0)
    w = np.full(80, np.nan)
    w[13:] = y[13:] - y[12:-1] - y[1:-12] + y[:-13]
    t = 40
    want = y[t - 1] + y[t - 12] - y[t - 13] + 0.5 * w[t - 1] - 0.3 * w[t - 12] + 0.15 * w[t - 13]
    assert abs(means[t] - want) < 1e-12
    assert np.all(np.isnan(means[:26])) and np.all(np.isfinite(means[26:]))


@pytest.mark.parametrize("theta", [-1.0, 0.4, 1.3])
def test_predictions_equal_the_filter_for_any_theta(theta):
    # Differencing white noise around a season once more than needed gives theta = -1.
    rng = np.random.default_rng(7)
    y = 5 + np.tile(rng.normal(size=12), 20) + rng.normal(size=240)
    v, f = exact_filter(arima.difference(y), 0.1, -0.3, theta)
    means, variances = arima.one_step(y, 0.1, -0.3, theta)
    assert np.allclose((y - means)[26:], v[13:], atol=1e-6) and np.allclose(variances[26:], f[13:], atol=1e-6)
    assert np.all(np.isnan(means[:26]))
    # The forecast of the next value is the filter's prediction of it, with its variance.
    longer, spread = arima.one_step(np.append(y, 0.0), 0.1, -0.3, theta)
    ahead, se = arima.forecast_path(y, 0.1, -0.3, theta, 2.0, 3)
    assert ahead[0] == pytest.approx(longer[-1], abs=1e-4) and se[0] == pytest.approx(math.sqrt(2 * spread[-1]), abs=1e-4)


def test_search_reports_whether_it_converged():
    bowl = lambda x: float(np.sum((x - 3) ** 2))
    best, _, converged = arima.nelder_mead(bowl, np.zeros(3))
    assert converged and np.allclose(best, 3, atol=1e-5)
    assert not arima.nelder_mead(bowl, np.zeros(3), max_iter=5)[2]


def test_forecast_psi_weights():
    psi = arima.psi_weights(0.5, -0.3, 0.0, 4)
    # (1 - 0.5B)(1 - B) ... gives psi_1 = 1.5, psi_2 = 1.5 * 1.5 - 0.5
    assert np.allclose(psi[:3], [1.0, 1.5, 1.75])
    y = simulate_sarima(100, 0.5, -0.3, 0.0, 1.0, seed=6)
    means, se = arima.forecast_path(y, 0.5, -0.3, 0.0, 1.0, 3)
    assert se[0] == pytest.approx(1.0) and se[1] == pytest.approx(math.sqrt(1 + 1.5**2))
    big_a = arima.integrated_ar(0.5, -0.3)
    assert means[0] == pytest.approx(float(big_a @ y[-26:][::-1]))


def test_bad_series_get_status():
    assert arima.fit_sarima(np.ones(100))["status"] == "failed"
    assert arima.fit_sarima(np.arange(20.0))["status"] == "too_short"
    assert additive.fit_additive(np.array([3]), np.array([1.0]))["status"] == "too_short"
    assert additive.fit_additive(np.arange(30), np.zeros(30))["status"] == "ok"


def test_additive_recovers_trend_and_seasons():
    rng = np.random.default_rng(0)
    days = np.arange(10000, 11500)
    days = days[rng.random(days.size) < 0.6]
    u = days.astype(float)
    t = (days - days[0]) / (days[-1] - days[0])
    truth = 10 + 5 * t + 3 * np.cos(2 * math.pi * u / 365.25) + 0.5 * np.sin(2 * math.pi * u / 7)
    fit = additive.fit_additive(days, truth + rng.normal(0, 0.3, days.size))
    betas = np.array(fit["betas"]) * fit["y_scale"]
    assert fit["status"] == "ok"
    assert abs(betas[1] - 3) < 0.2 and abs(betas[20] - 0.5) < 0.1
    assert abs(fit["sigma_obs"] * fit["y_scale"] - 0.3) < 0.05


def test_additive_fit_is_the_posterior_mode():
    # A made-up snow season with a zero floor: the model is far off, so many slopes change.
    rng = np.random.default_rng(3)
    days = np.arange(9000, 12000)
    y = np.maximum(0, 20 * np.cos(2 * math.pi * days / 365.25) + np.cumsum(rng.normal(0, 0.4, days.size)))
    fit = additive.fit_additive(days, y)
    assert fit["status"] == "ok"
    t = (days - days[0]) / (days[-1] - days[0])
    hinges = np.maximum(t[:, None] - np.array(fit["changepoints"]), 0)
    seasons = np.hstack([additive.fourier(days.astype(float), 365.25, 10), additive.fourier(days.astype(float), 7, 3)])
    deltas, betas, s2 = np.array(fit["deltas"]), np.array(fit["betas"]), fit["sigma_obs"] ** 2
    error = y / fit["y_scale"] - fit["k"] * t - fit["m"] - hinges @ deltas - seasons @ betas
    # At the mode no derivative of the log posterior points anywhere better.
    assert abs(error @ t / s2 - fit["k"] / 25) < 1e-3 and abs(np.sum(error) / s2 - fit["m"] / 25) < 1e-3
    assert np.max(np.abs(seasons.T @ error / s2 - betas / 100)) < 1e-3
    pull = hinges.T @ error / s2
    assert np.all(np.abs(pull[deltas == 0]) <= 20 + 1e-3) and np.any(deltas != 0)
    assert np.allclose(pull[deltas != 0], 20 * np.sign(deltas[deltas != 0]), atol=1e-3)
    assert abs(error @ error / s2**2 - days.size / s2 - 1 / 0.25) < 1e-3 * days.size / s2
    assert additive.fit_additive(days, y, max_iter=1)["status"] == "failed"


def test_trend_sums_every_changepoint(spark):
    day = dt.date(2000, 1, 1)
    model = [("A", "ok", 1.0, day, day + dt.timedelta(days=100), 0.0, 0.0, 0.1, [1.0] * 30, [0.0] * 26, [0.0] * 30)]
    models = spark.createDataFrame(model, "state string, status string, y_scale double, first_ds date, last_ds date, k double, m double, sigma_obs double, deltas array<double>, betas array<double>, changepoints array<double>")
    frame = spark.createDataFrame([("A", day + dt.timedelta(days=100))], "state string, ds date")
    assert additive.additive_components(frame, models, ["state"]).select("trend").first()[0] == pytest.approx(30.0)


def test_spark_fit_statuses(spark):
    rows = []
    for i in range(60):
        rows.append(("A", 1, "wave", dt.date(2000, 1, 2) + dt.timedelta(days=7 * i), math.sin(i / 3.0) + 0.01 * i))
        rows.append(("A", 2, "flat", dt.date(2000, 1, 2) + dt.timedelta(days=7 * i), 1.0))
    for i in range(5):
        rows.append(("A", 3, "short", dt.date(2000, 1, 2) + dt.timedelta(days=7 * i), float(i)))
    df = spark.createDataFrame(rows, "state string, site_id long, site_name string, ds date, y double")
    got = {r.site_name: r.status for r in arima.sarima_fit(df, KEYS).collect()}
    assert got == {"wave": "ok", "flat": "failed", "short": "too_short"}
    coefs = arima.sarima_coefficients(arima.sarima_fit(df, KEYS), KEYS).toPandas()
    assert set(coefs.term) == set(arima.TERMS)
    ok = coefs.dropna(subset=["se"])
    assert np.allclose(ok.z, ok.estimate / ok.se) and np.allclose(ok.upper, ok.estimate + 1.959964 * ok.se)


def test_forecast_laws(spark, small):
    out = model_plans.forecast_rows(spark.read.parquet(f"{small}/observations.parquet")).toPandas()
    assert len(out) > 0
    assert np.allclose(out.yhat, out.trend + out.additive_terms)
    assert np.allclose(out.additive_terms, out.weekly + out.yearly)
    assert (out.multiplicative_terms == 0).all() and (out.weekly_lower == out.weekly).all()
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    assert (out.trend_lower <= out.trend).all() and (out.trend <= out.trend_upper).all()
    out["date"] = pd.to_datetime(out.date)
    last = out.groupby(["state", "site_id", "site_name"]).date.transform("max")
    assert ((last - out.date).dt.days >= 0).all()
    counts = out.groupby(["state", "site_id", "site_name"]).size()
    assert (counts > 100).all()


def test_validate_sarima_rounding(spark, small):
    out = model_plans.validate_sarima(spark, small, cutoff="2014-09-01").toPandas()
    assert (out.rmse >= 0).all()
    assert (out.mse.round(2) == out.mse).all()


def test_fitted_forecasts_follow_the_series(spark, tmp_path):
    # Made-up weekly readings of a process with known parameters.
    from snowline.schemas import OBSERVATIONS, SWE

    y = simulate_sarima(600, 0.5, -0.3, 0.4, 2.0, seed=8)
    rows = [("A", 1, "known", dt.date(2000, 1, 2) + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(y[:570])]
    df = spark.createDataFrame(rows, f"state string, site_id long, site_name string, date date, {SWE} double")
    df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATIONS.fields]).write.parquet(f"{tmp_path}/observations.parquet")
    out = model_plans.forecast_sarima_stations(spark, str(tmp_path)).toPandas().sort_values("h")
    assert list(out.h) == list(range(1, 31)) and out.ds.iloc[0] == rows[-1][3] + dt.timedelta(days=7)
    want, se = arima.forecast_path(y[:570], 0.5, -0.3, 0.4, 2.0, 30)
    assert np.all(np.abs(out["mean"] - want) < se) and np.allclose(out.se, se, rtol=0.3)


def test_forecast_bounds_hold_as_often_as_they_say():
    # The errors along one path hang together, so the share is taken over many series.
    inside = []
    for seed in range(200):
        y = simulate_sarima(130, 0.5, -0.3, 0.4, 2.0, seed=1000 + seed)
        means, se = arima.forecast_path(y[:100], 0.5, -0.3, 0.4, 2.0, 30)
        inside.append(np.abs(y[100:] - means) <= 1.959964 * se)
    assert 0.92 < np.mean(inside) < 0.98


def test_diagnostics_panels(spark, small):
    out = model_plans.residual_diagnostics(spark, small).toPandas()
    assert set(out.panel) == {"standardized", "density", "normal", "qq", "acf"}
    dens = out[out.panel == "density"].groupby(["state", "site_id", "site_name"]).y.sum() * 0.25
    assert np.allclose(dens, 1.0)


def test_sarima_residual_panels(spark, small):
    out = model_plans.sarima_residual_diagnostics(spark, small).toPandas()
    assert set(out.panel) == {"standardized", "density", "normal", "qq", "acf"}
    std = out[out.panel == "standardized"].groupby(["state", "site_id", "site_name"]).y
    assert np.allclose(std.mean(), 0.0, atol=1e-9) and np.allclose(std.std(), 1.0)
    qq = out[out.panel == "qq"].sort_values(["state", "site_id", "site_name", "position"])
    assert (qq.groupby(["state", "site_id", "site_name"]).y.diff().dropna() >= 0).all()


def test_normal_quantile_expression(spark):
    from statistics import NormalDist

    from snowline.operators.diagnostics import normal_quantile

    ps = [0.001, 0.02, 0.3, 0.5, 0.9, 0.99, 0.9995]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    assert all(abs(g - NormalDist().inv_cdf(p)) < 1e-8 for g, p in zip(got, ps))


def test_stations_without_values_get_a_status_row(spark, tmp_path):
    rows = [("A", 1, "full", dt.date(2000, 1, 1) + dt.timedelta(days=i), float(i % 30), dt.datetime(2001, 1, 1)) for i in range(400)]
    rows += [("A", 2, "empty", dt.date(2000, 1, 1) + dt.timedelta(days=i), None, dt.datetime(2001, 1, 1)) for i in range(5)]
    from snowline.schemas import OBSERVATIONS, SWE

    df = spark.createDataFrame(rows, f"state string, site_id long, site_name string, date date, {SWE} double, loaded_at timestamp")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(OBSERVATIONS[c].dataType).alias(c) for c in OBSERVATIONS.names])
    root = str(tmp_path)
    full.write.parquet(f"{root}/observations.parquet")
    add = {r.site_name: (r.n, r.status) for r in model_plans.additive_fit(spark, root).collect()}
    assert add == {"full": (400, "ok"), "empty": (0, "too_short")}
    sar = {r.site_name: (r.n, r.status) for r in model_plans.sarima_fit(spark, root).collect()}
    assert sar["empty"] == (0, "too_short") and sar["full"][1] == "ok"


def test_weekly_additive_forecasts(spark, tmp_path):
    """A known yearly wave, a series of nine weeks and one that never changes."""
    first = dt.date(2012, 1, 2)
    rows = [("wave", first + dt.timedelta(days=i), 20 + 10 * math.sin(2 * math.pi * i / 365.25)) for i in range(6 * 365)]
    rows += [("flat", first + dt.timedelta(days=i), 5.3) for i in range(400)] + [("few", first + dt.timedelta(days=i), 1.0) for i in range(57)]
    obs = spark.createDataFrame([(ds, y, name) for name, ds, y in rows], "date date, snow_water_equivalent_in_start_of_day_values double, site_name string")
    obs = obs.selectExpr("*", "'ID' AS state", "crc32(site_name) AS site_id")
    for name in ("precipitation_accumulation_in_start_of_day_values", "air_temperature_maximum_degf", "air_temperature_minimum_degf", "air_temperature_average_degf", "precipitation_increment_in"):
        obs = obs.withColumn(name, F.lit(None).cast("double"))
    obs.withColumn("loaded_at", F.lit(None).cast("timestamp")).write.parquet(str(tmp_path / "observations.parquet"))
    out = model_plans.forecast_weekly_additive(spark, str(tmp_path)).toPandas().sort_values("ds")
    assert set(out.site_name) == {"wave", "flat"}
    for name, own in out.groupby("site_name"):
        history, ahead = own[~own.is_future], own[own.is_future]
        assert len(ahead) == 24 and all(d.weekday() == 6 for d in ahead.ds) and 0 < (ahead.ds.iloc[0] - history.ds.iloc[-1]).days <= 7
        assert {(b - a).days for a, b in zip(history.ds, history.ds[1:])} == {7}
        assert (own.yhat_lower <= own.yhat).all() and (own.yhat <= own.yhat_upper).all()
        assert np.allclose(own.trend + own.yearly, own.yhat)
        expected = [20 + 10 * math.sin(2 * math.pi * (d - first).days / 365.25) if name == "wave" else 5.3 for d in own.ds]
        assert np.max(np.abs(own.yhat - expected)) < 1
    assert (out[out.site_name == "flat"].yearly == 0).all()


def test_constant_series_have_no_autocorrelation(spark):
    from snowline.operators import series

    rows = [("flat", dt.date(2010, 1, 4) + dt.timedelta(days=7 * i), 5.3) for i in range(160)]
    rows += [("trend", day, 5.3 + i % 7) for i, (_, day, _) in enumerate(rows)]
    parts = series.seasonal_decompose(spark.createDataFrame(rows, "site string, ds date, y double"), ["site"])
    assert {r.site for r in series.autocorrelation(parts, ["site"], source="y").collect()} == {"trend"}
