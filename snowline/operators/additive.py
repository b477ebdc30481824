"""Additive trend-plus-seasonality forecasts for every station in one Spark job.

Model, after Taylor and Letham, "Forecasting at Scale" (2018), with its usual defaults:

    y / S = g(t) + yearly(u) + weekly(u) + noise,   noise ~ N(0, sigma_obs^2)

* ``S`` is the largest |y| (1 when all are 0); ``t`` is time scaled to [0, 1] over the
  history; ``u`` is days since 1970-01-01.
* ``g`` is piecewise linear: ``k t + m + sum_j delta_j (t - s_j)_+`` with up to 25
  changepoints ``s_j`` evenly over the first 80% of rows and Laplace(0, 0.05) priors on
  the slope changes ``delta``; ``k`` and ``m`` have N(0, 5^2) priors.
* yearly: Fourier series of order 10, period 365.25 days, on when the history spans at
  least two years; weekly: order 3, period 7, on when it spans two weeks and readings
  are less than a week apart. Coefficients have N(0, 10^2) priors; ``betas`` holds
  sin/cos pairs, yearly first, with zeros for a disabled seasonality.
* The fit is the posterior mode (sigma_obs has a half-normal(0, 0.5) prior). It
  alternates the exact coefficients for a given noise with the closed-form update of
  sigma_obs until neither moves; a series where that doesn't happen is ``failed``.

Intervals use a normal approximation, so results repeat exactly: the point forecast
plus or minus z times the root of the noise variance and, past the history, the
variance of future slope changes (changepoints at the historical rate with Laplace
scale mean |delta|). Seasonal bounds equal their values; the trend has no uncertainty
inside the history.

Fitting runs one numpy kernel per station with ``applyInPandas``; scoring a model table
over any frame of dates is plain Spark column arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR_DAYS = 365.25
WEEK_DAYS = 7.0
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
N_BETAS = 2 * (YEARLY_ORDER + WEEKLY_ORDER)
# Two-sided 95% standard normal quantile, to six decimals.
Z95 = 1.959964


def interval_z(interval_width: float) -> float:
    """Normal quantile for a two-sided interval of the given width."""
    if abs(interval_width - 0.95) < 1e-12:
        return Z95
    return NormalDist().inv_cdf(0.5 + interval_width / 2.0)


def fourier(u: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        arg = 2.0 * math.pi * i * u / period
        cols.append(np.sin(arg))
        cols.append(np.cos(arg))
    return np.column_stack(cols) if cols else np.empty((u.size, 0))


def changepoint_grid(t: np.ndarray, n_changepoints: int = 25, changepoint_range: float = 0.8) -> np.ndarray:
    hist = int(math.floor(t.size * changepoint_range))
    count = min(n_changepoints, hist - 1)
    if count <= 0:
        return np.empty(0)
    idx = np.linspace(0, hist - 1, count + 1).round().astype(int)[1:]
    return t[idx]


def fit_additive(
    days: np.ndarray,
    y: np.ndarray,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    changepoint_prior: float = 0.05,
    seasonality_prior: float = 10.0,
    trend_prior: float = 5.0,
    sigma_prior: float = 0.5,
    max_iter: int = 1000,
) -> dict:
    """Posterior-mode fit of one series (``days`` since the epoch, sorted, unique)."""
    n = int(y.size)
    out = {"n": n, "status": "too_short", "y_scale": None, "k": None, "m": None, "sigma_obs": None,
           "deltas": None, "betas": None, "changepoints": None}
    if n < 2:
        return out
    try:
        scale = float(np.max(np.abs(y)))
        scale = scale if scale > 0 else 1.0
        ys = y / scale
        span = float(days[-1] - days[0])
        t = (days - days[0]) / span if span > 0 else np.zeros(n)
        cps = changepoint_grid(t, n_changepoints, changepoint_range)
        u = days.astype(float)
        yearly_on = span >= 2 * YEAR_DAYS - 0.5
        weekly_on = span >= 2 * WEEK_DAYS and float(np.min(np.diff(days))) < WEEK_DAYS
        blocks = [t[:, None], np.ones((n, 1))]
        if cps.size:
            blocks.append(np.maximum(t[:, None] - cps[None, :], 0.0))
        n_year = 2 * YEARLY_ORDER if yearly_on else 0
        n_week = 2 * WEEKLY_ORDER if weekly_on else 0
        if n_year:
            blocks.append(fourier(u, YEAR_DAYS, YEARLY_ORDER))
        if n_week:
            blocks.append(fourier(u, WEEK_DAYS, WEEKLY_ORDER))
        x = np.hstack(blocks)
        p = x.shape[1]
        d0, d1 = 2, 2 + cps.size
        ridge = np.full(p, 1.0 / seasonality_prior**2)
        ridge[:2] = 1.0 / trend_prior**2
        ridge[d0:d1] = 0.0
        l1 = 1.0 / changepoint_prior
        gram = x.T @ x
        xty = x.T @ ys
        s2 = max(float(np.var(ys)), 1e-4)
        changes, others = np.arange(d0, d1), np.append(np.arange(d0), np.arange(d1, p))
        coef = np.zeros(p)
        converged = False
        for _ in range(max_iter):
            before = coef, s2
            # The coefficients without a Laplace prior are linear in the slope changes.
            h, g = gram / s2 + np.diag(ridge), xty / s2
            own = np.linalg.solve(h[np.ix_(others, others)], np.column_stack([g[others], h[np.ix_(others, changes)]]))
            cross = h[np.ix_(changes, others)]
            deltas = sparse_minimum(h[np.ix_(changes, changes)] - cross @ own[:, 1:], g[changes] - cross @ own[:, 0], l1, coef[changes])
            coef = np.empty(p)
            coef[changes], coef[others] = deltas, own[:, 0] - own[:, 1:] @ deltas
            resid = ys - x @ coef
            s2 = _sigma2_update(n, float(resid @ resid), sigma_prior)
            if abs(s2 - before[1]) <= 1e-9 * s2 and np.max(np.abs(coef - before[0])) <= 1e-7 * (1 + np.max(np.abs(coef))):
                converged = True
                break
        if not converged or not np.all(np.isfinite(coef)):
            out["status"] = "failed"
            return out
        betas = np.zeros(N_BETAS)
        pos = d1
        if n_year:
            betas[: 2 * YEARLY_ORDER] = coef[pos : pos + n_year]
            pos += n_year
        if n_week:
            betas[2 * YEARLY_ORDER :] = coef[pos : pos + n_week]
        out.update(status="ok", y_scale=scale, k=float(coef[0]), m=float(coef[1]), sigma_obs=math.sqrt(s2),
                   deltas=[float(v) for v in coef[d0:d1]], betas=[float(v) for v in betas],
                   changepoints=[float(v) for v in cps])
    except (ValueError, FloatingPointError, np.linalg.LinAlgError, OverflowError):
        out["status"] = "failed"
    return out


def point_forecast(model: dict, first_day: int, last_day: int, days: np.ndarray) -> np.ndarray:
    """``yhat`` of a model from :func:`fit_additive` at any days; ``first_day`` and
    ``last_day`` are those of the fitted rows. Scoring a model table is
    :func:`additive_predict`'s work; this is for kernels that fit and score at once."""
    t = (days - first_day) / (last_day - first_day) if last_day > first_day else np.zeros(days.size)
    trend = model["k"] * t + model["m"] + np.maximum(t[:, None] - np.array(model["changepoints"])[None, :], 0.0) @ np.array(model["deltas"])
    u = days.astype(float)
    seasons = np.hstack([fourier(u, YEAR_DAYS, YEARLY_ORDER), fourier(u, WEEK_DAYS, WEEKLY_ORDER)])
    return model["y_scale"] * (trend + seasons @ np.array(model["betas"]))


def sparse_minimum(a: np.ndarray, c: np.ndarray, weight: float, x: np.ndarray) -> np.ndarray:
    """The ``x`` that minimizes ``x'ax/2 - c'x + weight * sum|x|`` for a positive definite ``a``.

    An active-set search (Lee et al., "Efficient sparse coding algorithms", 2007): for given
    signs the minimum is a linear solve; the best point on the way there, among those where
    a coefficient turns zero, gives the next signs. Every step lowers the objective, so it
    ends at the minimum.
    """

    def objective(x: np.ndarray) -> float:
        return float(0.5 * x @ a @ x - c @ x + weight * np.sum(np.abs(x)))

    value = objective(x)
    while x.size:
        slope = a @ x - c
        sign = np.sign(x)
        idle = np.where(sign == 0, np.abs(slope), 0.0)
        settled = np.max(np.abs(slope + weight * sign)[sign != 0], initial=0.0) <= 1e-9 * weight
        if settled:
            enters = int(np.argmax(idle))
            if idle[enters] <= weight * (1 + 1e-9):
                break
            sign[enters] = -np.sign(slope[enters])
        on = np.flatnonzero(sign)
        target = np.zeros(x.size)
        target[on] = np.linalg.solve(a[np.ix_(on, on)], c[on] - weight * sign[on])
        crossing = np.flatnonzero(x * target < 0)
        points = [target]
        for i in crossing:
            point = x + (target - x) * (x[i] / (x[i] - target[i]))
            point[i] = 0.0
            points.append(point)
        values = [objective(point) for point in points]
        best = int(np.argmin(values))
        if not values[best] < value:
            break
        x, value = points[best], values[best]
    return x


def _sigma2_update(n: int, rss: float, sigma_prior: float) -> float:
    # Minimizes rss/(2 s2) + n/2 log s2 + s2/(2 sigma_prior^2) over s2.
    c = 1.0 / (sigma_prior**2)
    return max((-n + math.sqrt(n * n + 4.0 * c * rss)) / (2.0 * c), 1e-12)


MODEL_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("first_ds", T.DateType()),
    T.StructField("last_ds", T.DateType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma_obs", T.DoubleType()),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("betas", T.ArrayType(T.DoubleType())),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
]


FITTED = T.StructField("fitted", T.ArrayType(T.IntegerType()))


def additive_fit(
    series: DataFrame,
    keys: Sequence[str],
    time: str = "ds",
    value: str = "y",
    partitions: int | None = None,
    with_dates: bool = False,
) -> DataFrame:
    """One model row per series (see the module docstring). ``series`` has one value per
    key and date; rows without a value are not fitted. ``with_dates`` adds the dates that the
    model was fitted to (``fitted``, in days since 1970-01-01)."""
    keys = list(keys)
    schema = T.StructType([series.schema[k] for k in keys] + MODEL_FIELDS + [FITTED] * with_dates)
    epoch = pd.Timestamp("1970-01-01")

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf[value].notna()].sort_values(time)
        row = {k: pdf[k].iloc[0] for k in keys}
        stamps = pd.to_datetime(pdf[time])
        days = ((stamps - epoch) // pd.Timedelta(days=1)).to_numpy(dtype=np.int64)
        fit = fit_additive(days, pdf[value].to_numpy(dtype=float))
        row.update(fit)
        row["first_ds"] = stamps.iloc[0].date()
        row["last_ds"] = stamps.iloc[-1].date()
        row["fitted"] = days.astype(np.int32)
        return pd.DataFrame([row], columns=schema.names)

    staged = series.select(*keys, time, value).filter(F.col(value).isNotNull())
    n = partitions or int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staged.repartition(n, *keys).groupBy(*keys).applyInPandas(kernel, schema)


def future_frame(
    series: DataFrame, keys: Sequence[str], periods: int = 100, freq: str = "D", time: str = "ds"
) -> DataFrame:
    """History dates of each series plus ``periods`` dates after its last one.

    ``freq`` 'D' gives the following days; 'W' the following Sundays (strictly after
    the last date). ``is_future`` marks the added dates; gaps are not filled.
    """
    keys = list(keys)
    history = series.select(*keys, time).distinct().withColumn("is_future", F.lit(False))
    if periods <= 0:
        return history
    return history.unionByName(future_dates(series.groupBy(*keys).agg(F.max(time).alias("last_ds")), keys, periods, freq, time))


def future_dates(last: DataFrame, keys: Sequence[str], periods: int, freq: str = "D", time: str = "ds") -> DataFrame:
    """The ``periods`` dates after each row's ``last_ds``, which a model table has, too
    (``freq`` as in :func:`future_frame`)."""
    return last.select(*keys, F.explode(_dates_ahead(periods, freq)).alias(time)).withColumn("is_future", F.lit(True))


def _dates_ahead(periods: int, freq: str) -> Column:
    if freq.upper().startswith("W"):
        first = F.next_day(F.col("last_ds"), "Sun")
        return F.transform(F.sequence(F.lit(0), F.lit(periods - 1)), lambda i: F.date_add(first, i * 7))
    return F.sequence(F.date_add(F.col("last_ds"), 1), F.date_add(F.col("last_ds"), periods))


def fitted_frame(models: DataFrame, keys: Sequence[str], periods: int = 100, freq: str = "D", time: str = "ds") -> DataFrame:
    """The rows of :func:`future_frame` for every 'ok' model of a table fitted ``with_dates``.

    They hold their model's columns, so :func:`additive_components` scores them where they
    are: neither the series nor its forecasts are shuffled again.
    """
    dates = F.transform("fitted", lambda day: F.date_from_unix_date(day))
    if periods > 0:
        dates = F.concat(dates, _dates_ahead(periods, freq))
    rows = _model_columns(models.withColumn("_dates", dates), [*keys, "_dates"])
    return rows.withColumn(time, F.explode("_dates")).drop("_dates").withColumn("is_future", F.col(time) > F.col("last_ds"))


def _model_columns(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per 'ok' model with the changepoint count and the mean absolute slope
    change computed once per model (missing arrays as empty ones)."""
    empty = F.array().cast("array<double>")
    deltas = F.coalesce(F.col("deltas"), empty)
    cps = F.coalesce(F.col("changepoints"), empty)
    n_cp = F.size(deltas)
    abs_sum = F.aggregate(deltas, F.lit(0.0), lambda acc, d: acc + F.abs(d))
    return models.filter(F.col("status") == "ok").select(
        *keys,
        "y_scale",
        "first_ds",
        "last_ds",
        "k",
        "m",
        "sigma_obs",
        n_cp.alias("_n_cp"),
        F.when(n_cp > 0, abs_sum / n_cp + 1e-8).otherwise(F.lit(0.0)).alias("_rate"),
        deltas.alias("_deltas"),
        cps.alias("_cps"),
        "betas",
    )


def _fourier_sum(u: Column, offset: int, order: int, period: float) -> Column:
    total = F.lit(0.0)
    for i in range(1, order + 1):
        arg = F.lit(2.0 * math.pi * i / period) * u
        sin_b = F.get(F.col("betas"), offset + 2 * (i - 1))
        cos_b = F.get(F.col("betas"), offset + 2 * (i - 1) + 1)
        total = total + sin_b * F.sin(arg) + cos_b * F.cos(arg)
    return total


def additive_components(
    frame: DataFrame,
    models: DataFrame | None,
    keys: Sequence[str],
    time: str = "ds",
    interval_width: float = 0.95,
) -> DataFrame:
    """Trend, weekly, yearly, additive and multiplicative terms with bounds, and yhat
    with its interval, for every frame row of a series with an 'ok' model.

    Per-model values are computed once on the model table, which is then joined to the
    frame; a :func:`fitted_frame` has them already and needs no ``models``. The trend sums
    every changepoint of a model, however many there are.
    """
    keys = list(keys)
    z = interval_z(interval_width)
    rows = frame if models is None else frame.join(_model_columns(models, keys), keys, "inner")
    span = F.datediff(F.col("last_ds"), F.col("first_ds"))
    t = F.when(span > 0, F.datediff(F.col(time), F.col("first_ds")) / span).otherwise(F.lit(0.0))
    u = F.datediff(F.col(time), F.lit("1970-01-01").cast("date")).cast("double")
    staged = rows.withColumn("_t", t).withColumn("_u", u)
    changes = F.zip_with("_deltas", "_cps", lambda d, c: F.coalesce(d * F.greatest(F.col("_t") - c, F.lit(0.0)), F.lit(0.0)))
    slope_changes = F.aggregate(changes, F.lit(0.0), lambda total, change: total + change)
    ahead = F.greatest(F.col("_t") - 1.0, F.lit(0.0))
    trend_var = F.col("_n_cp") * 2.0 * F.col("_rate") * F.col("_rate") * ahead * ahead * ahead / 3.0
    others = [c for c in frame.columns if c not in keys and c != time] if models is not None else ["is_future"]
    staged = staged.select(
        *keys,
        time,
        *others,
        (F.col("y_scale") * (F.col("k") * F.col("_t") + F.col("m") + slope_changes)).alias("trend"),
        (F.col("y_scale") * _fourier_sum(F.col("_u"), 0, YEARLY_ORDER, YEAR_DAYS)).alias("yearly"),
        (F.col("y_scale") * _fourier_sum(F.col("_u"), 2 * YEARLY_ORDER, WEEKLY_ORDER, WEEK_DAYS)).alias("weekly"),
        (F.col("y_scale") * F.sqrt(trend_var)).alias("_trend_sd"),
        (F.col("y_scale") * F.sqrt(F.col("sigma_obs") * F.col("sigma_obs") + trend_var)).alias("_yhat_sd"),
    )
    zero = F.lit(0.0)
    return staged.select(
        *keys,
        time,
        *others,
        "trend",
        (F.col("trend") - z * F.col("_trend_sd")).alias("trend_lower"),
        (F.col("trend") + z * F.col("_trend_sd")).alias("trend_upper"),
        "weekly",
        F.col("weekly").alias("weekly_lower"),
        F.col("weekly").alias("weekly_upper"),
        "yearly",
        F.col("yearly").alias("yearly_lower"),
        F.col("yearly").alias("yearly_upper"),
        (F.col("weekly") + F.col("yearly")).alias("additive_terms"),
        (F.col("weekly") + F.col("yearly")).alias("additive_terms_lower"),
        (F.col("weekly") + F.col("yearly")).alias("additive_terms_upper"),
        zero.alias("multiplicative_terms"),
        zero.alias("multiplicative_terms_lower"),
        zero.alias("multiplicative_terms_upper"),
        (F.col("trend") + F.col("weekly") + F.col("yearly")).alias("yhat"),
        "_yhat_sd",
    ).withColumn("yhat_lower", F.col("yhat") - z * F.col("_yhat_sd")).withColumn(
        "yhat_upper", F.col("yhat") + z * F.col("_yhat_sd")
    ).drop("_yhat_sd")


def additive_predict(
    frame: DataFrame, models: DataFrame, keys: Sequence[str], time: str = "ds", interval_width: float = 0.95
) -> DataFrame:
    """Point forecast ``yhat`` with its interval at every frame row."""
    comps = additive_components(frame, models, keys, time, interval_width)
    return comps.select(*keys, time, "yhat", "yhat_lower", "yhat_upper")
