"""Hold-out evaluation: forecast the end of each series from what came before it.

All series are evaluated in one grouped job. A forecaster sees a series only up to the
split, so its forecasts cannot depend on the rows it is scored on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowline.operators import additive, arima
from snowline.operators.series import by_series

# Days since 1970-01-01 and values of the known rows, and the days to forecast; None if
# the series cannot be forecast.
Forecaster = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray | None]

WEEKS_A_YEAR = 52


def by_sarima(days: np.ndarray, y: np.ndarray, ahead: np.ndarray) -> np.ndarray | None:
    """Seasonal ARIMA; the days ahead must continue the series' spacing."""
    model = arima.fit_sarima(y, with_errors=False)
    if model["status"] != "ok":
        return None
    return arima.forecast_path(y, *(model[name] for name in ("phi", "seasonal_phi", "theta", "sigma2")), ahead.size)[0]


def by_additive(days: np.ndarray, y: np.ndarray, ahead: np.ndarray) -> np.ndarray | None:
    """Additive trend and seasonality."""
    model = additive.fit_additive(days, y)
    return additive.point_forecast(model, days[0], days[-1], ahead) if model["status"] == "ok" else None


def by_last_season(rows: int) -> Forecaster:
    """The value ``rows`` rows earlier; rows further ahead than that repeat the last season."""

    def forecast(days: np.ndarray, y: np.ndarray, ahead: np.ndarray) -> np.ndarray | None:
        return y[y.size - rows + np.arange(ahead.size) % rows] if y.size >= rows else None

    return forecast


WEEKLY_FORECASTERS: Mapping[str, Forecaster] = {"sarima": by_sarima, "additive": by_additive, "last_year": by_last_season(WEEKS_A_YEAR)}


def hold_out_forecasts(
    series: DataFrame, keys: Sequence[str], steps: int, min_rows: int, forecasters: Mapping[str, Forecaster], time: str = "ds", value: str = "y",
    partitions: int | None = None,
) -> DataFrame:
    """The last ``steps`` rows of each series with one forecast column per forecaster.

    Series with fewer than ``min_rows`` rows give none. Every row needs a value (fill gaps
    first). A forecaster that returns None, fails or gives a non-finite value leaves its
    column NULL for the whole series; it never fails the job.
    """
    keys = list(keys)
    fields = [series.schema[c] for c in (*keys, time, value)]
    schema = T.StructType(fields + [T.StructField(name, T.DoubleType()) for name in forecasters])
    epoch = pd.Timestamp("1970-01-01")

    def evaluate(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < max(min_rows, steps + 1):
            return pd.DataFrame(columns=schema.names)
        pdf = pdf.sort_values(time)
        days = ((pd.to_datetime(pdf[time]) - epoch) // pd.Timedelta(days=1)).to_numpy(np.int64)
        known = pdf[value].to_numpy(float)[:-steps]
        out = pdf.iloc[-steps:][[*keys, time, value]].copy()
        for name, forecaster in forecasters.items():
            try:
                path = forecaster(days[:-steps], known.copy(), days[-steps:])
            except (ArithmeticError, ValueError, np.linalg.LinAlgError):
                path = None
            out[name] = path if path is not None and np.isfinite(path).all() else None
        return out.astype(dict.fromkeys(forecasters, float))

    return by_series(series.select(*keys, time, value), keys, partitions).groupBy(*keys).applyInPandas(evaluate, schema)


def hold_out_errors(forecasts: DataFrame, keys: Sequence[str], names: Sequence[str], time: str = "ds", value: str = "y", digits: int = 6) -> DataFrame:
    """Per series, the first held-out date and each forecaster's root mean squared error
    (``rmse_<name>``, NULL without a forecast)."""
    known = lambda name: F.nanvl(F.col(name), F.lit(None).cast("double"))
    errors = [F.round(F.sqrt(F.avg((known(name) - F.col(value)) ** 2)), digits).alias(f"rmse_{name}") for name in names]
    return forecasts.groupBy(*keys).agg(F.min(time).alias(f"first_{time}"), *errors)
