"""Seasonal ARIMA (1,1,1)(1,1,0,s) for every station's weekly series in one Spark job.

Model, after Box and Jenkins and Durbin and Koopman:

    (1 - phi B)(1 - Phi B^s)(1 - B)(1 - B^s) y_t = (1 + theta B) e_t,   e_t ~ N(0, sigma2)

with no constant. Fitting maximizes the exact Gaussian likelihood of the differenced
series w_t = (1 - B)(1 - B^s) y_t under its ARMA(s+1, 1) form, from its one-step prediction
errors; sigma2 is concentrated out and (phi, Phi, theta) are found by Nelder-Mead from
conditional least-squares starting values (the search runs first on the conditional
sum-of-squares likelihood, then on the exact one). The start is diffuse, and the
first s+1 differenced values are left out of the likelihood. Stationarity and
invertibility are not enforced. Standard errors come from a numerical Hessian of the full log-likelihood.

The kernels are numpy functions over one series. Spark shuffles the series by station
(an explicit repartition, so adaptive coalescing cannot put all fits in one task) and
runs one kernel call per station with ``applyInPandas``; a series that cannot be fitted
gets a status, never an exception.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEASON = 12
Z95 = 1.959964
MIN_ROWS = 40
DIFFUSE = 1e6  # variance of what nothing is known of, in units of sigma2
TERMS = ["ar.L1", "ar.S.L12", "ma.L1", "sigma2"]


# --- numpy kernels -----------------------------------------------------------------


def ar_lags(phi: float, sphi: float, s: int = SEASON) -> np.ndarray:
    """Coefficients a_1..a_{s+1} of w_t = sum a_k w_{t-k} + e_t + theta e_{t-1}."""
    a = np.zeros(s + 1)
    a[0] += phi
    a[s - 1] += sphi
    a[s] += -phi * sphi
    return a


def difference(y: np.ndarray, s: int = SEASON) -> np.ndarray:
    """w_t = (1 - B)(1 - B^s) y_t for t = s+1 .. n-1."""
    d = np.diff(y)
    return d[s:] - d[:-s]


def ar_errors(w: np.ndarray, a: np.ndarray) -> np.ndarray:
    """w_t - sum a_k w_{t-k}, with values before the first one as zero."""
    u = w.copy()
    for lag in np.flatnonzero(a) + 1:
        u[lag:] -= a[lag - 1] * w[:-lag]
    return u


def recursion(u: np.ndarray, r: float) -> np.ndarray:
    """x_t = u_t + r x_{t-1} from x_{-1} = 0: each step doubles the number of terms summed."""
    x, step = u.copy(), 1
    with np.errstate(over="ignore", invalid="ignore"):
        while step < x.size and abs(r) > 1e-20:
            x[step:] += r * x[:-step]
            r, step = r * r, 2 * step
    return x


def innovations(w: np.ndarray, phi: float, sphi: float, theta: float, s: int = SEASON):
    """One-step prediction errors ``v`` and their variances ``f`` (in units of sigma2)
    of the ARMA form of ``w``, and the number of leading values left out.

    Nothing is assumed known before the first value (their variance is ``DIFFUSE``), so the
    first s+1 values fix where the process stands and are left out of the likelihood. Given
    them, the rest less its AR part is an MA(1) process, whose innovations have a closed form:
    f_t = c_{t+1} / c_t and c_t v_t = c_t u_t - theta c_{t-1} v_{t-1}, with c_t the sum of
    theta^0, theta^2 .. theta^2t. For abs(theta) > 1, 1 / theta gives the same errors and a
    variance smaller by theta^2.
    """
    burn = s + 1
    v, f = ar_errors(w, ar_lags(phi, sphi, s)), np.full(w.size, DIFFUSE)
    if w.size > burn:
        inside = 1.0 / theta if abs(theta) > 1 else theta
        c = np.cumsum(np.power(inside * inside, np.arange(w.size - burn + 1)))
        v[burn:] = recursion(c[:-1] * v[burn:], -inside) / c[:-1]
        f[burn:] = c[1:] / c[:-1] * max(1.0, theta * theta)
    return v, f, burn


def css_loglik(w: np.ndarray, params: Sequence[float], s: int = SEASON) -> float:
    """Concentrated conditional (sum-of-squares) log-likelihood: errors before the first
    full lag window are taken as zero. Cheap; used to find the search region."""
    phi, sphi, theta = params
    a = ar_lags(phi, sphi, s)
    tail = recursion(ar_errors(w, a)[s + 1 :], -theta)
    if tail.size == 0 or not np.all(np.isfinite(tail)):
        return -np.inf
    ssr = float(tail @ tail)
    if not 0 < ssr < np.inf:
        return -np.inf
    n = tail.size
    return -0.5 * n * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0)


def concentrated_loglik(w: np.ndarray, params: Sequence[float]) -> tuple[float, float]:
    """(log-likelihood, sigma2 estimate) with sigma2 concentrated out."""
    phi, sphi, theta = params
    v, f, burn = innovations(w, phi, sphi, theta)
    v, f = v[burn:], f[burn:]
    n = v.size
    if n == 0 or np.any(f <= 0) or not np.all(np.isfinite(v)):
        return -np.inf, np.nan
    s2 = float(np.sum(v * v / f) / n)
    if not s2 > 0:
        return -np.inf, np.nan
    ll = -0.5 * n * (math.log(2 * math.pi) + math.log(s2) + 1.0) - 0.5 * float(np.sum(np.log(f)))
    return ll, s2


def full_loglik(w: np.ndarray, params: Sequence[float]) -> float:
    phi, sphi, theta, s2 = params
    if not s2 > 0:
        return -np.inf
    v, f, burn = innovations(w, phi, sphi, theta)
    v, f = v[burn:], f[burn:]
    return float(-0.5 * np.sum(np.log(2 * math.pi * s2 * f) + v * v / (s2 * f)))


def nelder_mead(fun, x0, step=0.1, max_iter=2000, xtol=1e-7, ftol=1e-10):
    """Minimize ``fun`` from ``x0`` (standard reflection, expansion, contraction, shrink).

    Returns the best point, its value, and whether the simplex shrank to the tolerances.
    """
    x0 = np.asarray(x0, dtype=float)
    dim = x0.size
    pts = [x0] + [x0 + step * np.eye(dim)[i] for i in range(dim)]
    vals = [fun(p) for p in pts]
    converged = False
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= ftol * (1 + abs(vals[0])) and max(
            np.max(np.abs(p - pts[0])) for p in pts[1:]
        ) <= xtol:
            converged = True
            break
        centroid = np.mean(pts[:-1], axis=0)
        worst = pts[-1]
        xr = centroid + (centroid - worst)
        fr = fun(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = fun(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid) if fr >= vals[-1] else centroid + 0.5 * (xr - centroid)
            fc = fun(xc)
            if fc < min(fr, vals[-1]):
                pts[-1], vals[-1] = xc, fc
            else:
                best = pts[0]
                pts = [best] + [best + 0.5 * (p - best) for p in pts[1:]]
                vals = [vals[0]] + [fun(p) for p in pts[1:]]
    i = int(np.argmin(vals))
    return pts[i], vals[i], converged


def css_start(w: np.ndarray, s: int = SEASON) -> np.ndarray:
    """Conditional least-squares start: regress w_t on w_{t-1} and w_{t-s}; theta = 0."""
    if w.size <= s + 5:
        return np.zeros(3)
    target = w[s:]
    design = np.column_stack([w[s - 1 : -1], w[:-s]])
    coef, *_ = np.linalg.lstsq(design, target, rcond=None)
    return np.array([np.clip(coef[0], -0.9, 0.9), np.clip(coef[1], -0.9, 0.9), 0.0])


def numeric_hessian(fun, x: np.ndarray) -> np.ndarray:
    dim = x.size
    h = 1e-4 * np.maximum(1.0, np.abs(x))
    hess = np.empty((dim, dim))
    f0 = fun(x)
    for i in range(dim):
        for j in range(i, dim):
            if i == j:
                e = np.zeros(dim)
                e[i] = h[i]
                val = (fun(x + e) - 2 * f0 + fun(x - e)) / (h[i] ** 2)
            else:
                ei = np.zeros(dim)
                ej = np.zeros(dim)
                ei[i] = h[i]
                ej[j] = h[j]
                val = (fun(x + ei + ej) - fun(x + ei - ej) - fun(x - ei + ej) + fun(x - ei - ej)) / (4 * h[i] * h[j])
            hess[i, j] = hess[j, i] = val
    return hess


def fit_sarima(y: np.ndarray, with_errors: bool = True) -> dict:
    """Fit one weekly series; returns parameters, log-likelihood, status and, with
    ``with_errors``, standard errors and p-values from the numerical Hessian."""
    n = int(y.size)
    out = {"n": n, "phi": None, "seasonal_phi": None, "theta": None, "sigma2": None, "loglik": None,
           "se": None, "p": None, "status": "too_short"}
    if n < MIN_ROWS:
        return out
    try:
        w = difference(np.asarray(y, dtype=float))
        if not np.all(np.isfinite(w)) or float(np.var(w)) == 0.0:
            out["status"] = "failed"
            return out

        def css_objective(x):
            ll = css_loglik(w, x)
            return -ll if np.isfinite(ll) else 1e300

        def objective(x):
            ll, _ = concentrated_loglik(w, x)
            return -ll if np.isfinite(ll) else 1e300

        rough, _, _ = nelder_mead(css_objective, css_start(w), max_iter=400, xtol=1e-5)
        best, _, converged = nelder_mead(objective, rough, step=0.02, xtol=1e-6)
        ll, s2 = concentrated_loglik(w, best)
        if not converged or not np.isfinite(ll):
            out["status"] = "failed"
            return out
        est = np.array([best[0], best[1], best[2], s2])
        se = [None] * 4
        p = [None] * 4
        if with_errors:
            hess = numeric_hessian(lambda x: full_loglik(w, x), est)
            try:
                cov = np.linalg.inv(-hess)
                diag = np.diag(cov)
                for i in range(4):
                    if np.isfinite(diag[i]) and diag[i] > 0:
                        se[i] = float(math.sqrt(diag[i]))
                        p[i] = float(math.erfc(abs(est[i] / se[i]) / math.sqrt(2.0)))
            except np.linalg.LinAlgError:
                pass
        out.update(phi=float(est[0]), seasonal_phi=float(est[1]), theta=float(est[2]), sigma2=float(s2),
                   loglik=float(ll), se=se, p=p, status="ok")
    except (ValueError, FloatingPointError, np.linalg.LinAlgError, OverflowError):
        out["status"] = "failed"
    return out


def one_step(
    y: np.ndarray, phi: float, sphi: float, theta: float, s: int = SEASON, first: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """One-step-ahead predictions of y from row ``first`` on (default 2(s+1), the first
    row whose every lag exists) and their variances in units of sigma2; NaN before.

    With theta = 0 a prediction is the weighted sum of its lags,
    y_{t-1} + y_{t-s} - y_{t-s-1} + sum a_k w_{t-k}. Otherwise it comes from the exact
    innovations over all earlier rows, which hold for every theta: near -1 or 1 a recursion
    that starts from an assumed error would never forget it. With an earlier ``first``,
    lags that do not exist yet count as zero.
    """
    y = np.asarray(y, dtype=float)
    n = y.size
    lag = s + 1
    start = 2 * lag if first is None else max(1, first)
    mean, variance = np.full(n, np.nan), np.full(n, np.nan)
    if n <= start:
        return mean, variance
    variance[start:] = 1.0
    if theta != 0.0:
        mean[1:] = y[:-1]
        if n > lag:
            v, f, _ = innovations(difference(y, s), phi, sphi, theta, s)
            mean[lag:], variance[max(start, lag):] = y[lag:] - v, f[max(start - lag, 0):]
        mean[:start] = np.nan
        return mean, variance
    w = np.zeros(n)
    w[lag:] = y[lag:] - y[lag - 1 : -1] - y[1:-s] + y[:-lag]
    a = ar_lags(phi, sphi, s)
    idx = np.arange(start, n)

    def lagged(values: np.ndarray, k: int) -> np.ndarray:
        pos = idx - k
        return np.where(pos >= 0, values[np.maximum(pos, 0)], 0.0)

    seasonal = np.where(idx >= lag, lagged(y, s) - lagged(y, lag), 0.0)
    mean[start:] = y[idx - 1] + seasonal + a[0] * lagged(w, 1) + a[s - 1] * lagged(w, s) + a[s] * lagged(w, lag)
    return mean, variance


def integrated_ar(phi: float, sphi: float, s: int = SEASON) -> np.ndarray:
    """A_1..A_{2s+2} of y_t = sum A_k y_{t-k} + e_t + theta e_{t-1} (differencing included)."""
    poly = np.array([1.0])
    for factor in ([1.0, -phi], [1.0] + [0.0] * (s - 1) + [-sphi], [1.0, -1.0], [1.0] + [0.0] * (s - 1) + [-1.0]):
        poly = np.convolve(poly, np.array(factor))
    return -poly[1:]


def psi_weights(phi: float, sphi: float, theta: float, count: int, s: int = SEASON) -> np.ndarray:
    big_a = integrated_ar(phi, sphi, s)
    psi = np.zeros(count)
    psi[0] = 1.0
    for j in range(1, count):
        acc = theta if j == 1 else 0.0
        for k in range(1, min(j, big_a.size) + 1):
            acc += big_a[k - 1] * psi[j - k]
        psi[j] = acc
    return psi


def forecast_path(y: np.ndarray, phi: float, sphi: float, theta: float, sigma2: float, steps: int, s: int = SEASON):
    """Means and standard errors of the next ``steps`` values, future errors set to 0.

    The last error isn't observed but estimated: v/f from the last prediction's error v and
    variance f, with 1 - 1/f of its variance left open. That is 0 for theta = 0, and for
    other values once the filter is steady inside (-1, 1).
    """
    y = np.asarray(y, dtype=float)
    big_a = integrated_ar(phi, sphi, s)
    means, variances = one_step(y, phi, sphi, theta, s)
    known = np.isfinite(means[-1])
    last_err = float((y[-1] - means[-1]) / variances[-1]) if known else 0.0
    unknown = max(0.0, 1.0 - 1.0 / float(variances[-1])) if known else 0.0
    hist = list(y)
    out = np.empty(steps)
    for h in range(steps):
        t = len(hist)
        m = sum(big_a[k - 1] * hist[t - k] for k in range(1, big_a.size + 1))
        if h == 0:
            m += theta * last_err
        hist.append(m)
        out[h] = m
    psi = psi_weights(phi, sphi, theta, steps, s)
    carried = theta * psi_weights(phi, sphi, 0.0, steps, s)
    se = np.sqrt(sigma2 * (np.cumsum(psi * psi) + unknown * carried * carried))
    return out, se


# --- Spark jobs --------------------------------------------------------------------

MODEL_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("seasonal_phi", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("se", T.ArrayType(T.DoubleType())),
    T.StructField("p", T.ArrayType(T.DoubleType())),
]


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _by_station(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def sarima_fit(weekly: DataFrame, keys: Sequence[str], time: str = "ds", value: str = "y", partitions: int | None = None) -> DataFrame:
    """One model row per series: n, phi, seasonal_phi, theta, sigma2, loglik, status,
    plus standard errors ``se`` and p-values ``p`` in the order of :data:`TERMS`."""
    keys = list(keys)
    schema = T.StructType(_key_fields(weekly, keys) + MODEL_FIELDS)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(fit_sarima(pdf[value].to_numpy(dtype=float)))
        return pd.DataFrame([row], columns=schema.names)

    return _by_station(weekly.select(*keys, time, value), keys, partitions).groupBy(*keys).applyInPandas(kernel, schema)


def sarima_coefficients(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coefficient table: estimate, se, z = estimate/se, p, and estimate -/+ 1.959964 se."""
    ok = models.filter(F.col("status") == "ok")
    terms = F.array(
        *[
            F.struct(F.lit(name).alias("term"), F.col(col).alias("estimate"), F.col("se")[i].alias("se"), F.col("p")[i].alias("p"))
            for i, (name, col) in enumerate(zip(TERMS, ["phi", "seasonal_phi", "theta", "sigma2"]))
        ]
    )
    table = ok.select(*keys, F.inline(terms))
    return table.select(
        *keys,
        "term",
        "estimate",
        "se",
        (F.col("estimate") / F.col("se")).alias("z"),
        "p",
        (F.col("estimate") - F.lit(Z95) * F.col("se")).alias("lower"),
        (F.col("estimate") + F.lit(Z95) * F.col("se")).alias("upper"),
    )


def _with_models(series: DataFrame, models: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    params = models.filter(F.col("status") == "ok").select(*keys, "phi", "seasonal_phi", "theta", "sigma2")
    return series.select(*keys, time, value).join(params, list(keys), "inner")


def sarima_one_step(
    series: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    start: DataFrame | None = None,
    time: str = "ds",
    value: str = "y",
    partitions: int | None = None,
) -> DataFrame:
    """One-step-ahead predictions with 95% bounds, for rows with 2(s+1) earlier rows and,
    when ``start`` gives a per-series first date (column ``start``), from that date on."""
    keys = list(keys)
    joined = _with_models(series, models, keys, time, value)
    if start is not None:
        joined = joined.join(start.select(*keys, "start"), keys, "inner")
    else:
        joined = joined.withColumn("start", F.lit(None).cast("date"))
    schema = T.StructType(
        _key_fields(series, keys)
        + [series.schema[time], series.schema[value]]
        + [T.StructField(c, T.DoubleType()) for c in ("mean", "lower", "upper")]
    )

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        first = pdf.iloc[0]
        means, variances = one_step(pdf[value].to_numpy(dtype=float), first["phi"], first["seasonal_phi"], first["theta"])
        half = Z95 * np.sqrt(first["sigma2"] * variances)
        out = pdf[keys + [time, value]].copy()
        out["mean"] = means
        out["lower"] = means - half
        out["upper"] = means + half
        keep = np.isfinite(means)
        if first["start"] is not None and not pd.isna(first["start"]):
            keep &= (pdf[time] >= first["start"]).to_numpy()
        return out[keep]

    return _by_station(joined, keys, partitions).groupBy(*keys).applyInPandas(kernel, schema)


def sarima_forecast(
    series: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    steps: int = 30,
    step_days: int = 7,
    time: str = "ds",
    value: str = "y",
    partitions: int | None = None,
) -> DataFrame:
    """Forecasts h = 1..steps past each series' last row, ``step_days`` apart, with
    standard errors from the psi weights and 95% bounds. Series with fewer than
    2(s+1) rows give none."""
    keys = list(keys)
    joined = _with_models(series, models, keys, time, value)
    schema = T.StructType(
        _key_fields(series, keys)
        + [T.StructField("h", T.IntegerType()), T.StructField(time, T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in ("mean", "se", "lower", "upper")]
    )

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        if len(pdf) < 2 * (SEASON + 1):
            return pd.DataFrame(columns=schema.names)
        first = pdf.iloc[0]
        means, se = forecast_path(
            pdf[value].to_numpy(dtype=float), first["phi"], first["seasonal_phi"], first["theta"], first["sigma2"], steps
        )
        last = pd.Timestamp(pdf[time].iloc[-1])
        out = pd.DataFrame({k: [first[k]] * steps for k in keys})
        out["h"] = np.arange(1, steps + 1, dtype=np.int32)
        out[time] = [(last + pd.Timedelta(days=step_days * h)).date() for h in range(1, steps + 1)]
        out["mean"] = means
        out["se"] = se
        out["lower"] = means - Z95 * se
        out["upper"] = means + Z95 * se
        return out

    return _by_station(joined, keys, partitions).groupBy(*keys).applyInPandas(kernel, schema)


def validate_in_sample(
    series: DataFrame,
    keys: Sequence[str],
    cutoff,
    time: str = "ds",
    value: str = "y",
    partitions: int | None = None,
) -> DataFrame:
    """Fit each series and score its one-step predictions from the first row after
    ``cutoff`` on, in one pass per series: ``n`` pairs and the unrounded ``mse``.

    Every row but a series' very first has a prediction (lags that do not exist yet
    count as zero), so a series that starts after the cutoff is scored on all its rows.
    The model is scored on the data it was fitted to (an in-sample check)."""
    import datetime as dt

    keys = list(keys)
    cut = cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff)
    schema = T.StructType(
        _key_fields(series, keys) + [T.StructField("n", T.LongType()), T.StructField("mse", T.DoubleType())]
    )

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        y = pdf[value].to_numpy(dtype=float)
        after = (pdf[time] > cut).to_numpy()
        if not after.any():
            return pd.DataFrame(columns=schema.names)
        model = fit_sarima(y, with_errors=False)
        if model["status"] != "ok":
            return pd.DataFrame(columns=schema.names)
        means, _ = one_step(y, model["phi"], model["seasonal_phi"], model["theta"], first=1)
        first = int(np.argmax(after))
        pick = np.zeros(y.size, dtype=bool)
        pick[first:] = True
        pick &= np.isfinite(means)
        if not pick.any():
            return pd.DataFrame(columns=schema.names)
        err = means[pick] - y[pick]
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(n=int(pick.sum()), mse=float(np.mean(err * err)))
        return pd.DataFrame([row], columns=schema.names)

    return _by_station(series.select(*keys, time, value), keys, partitions).groupBy(*keys).applyInPandas(kernel, schema)
