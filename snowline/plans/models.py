"""Model queries: seasonal ARIMA on weekly SWE and additive forecasts on daily SWE,
fitted, scored and stored for every station in one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.functions.numbers import round_half_even
from snowline.operators import additive, arima, backtest, diagnostics
from snowline.operators import series as ser
from snowline.plans.series import weekly_decomposition
from snowline.schemas import FORECAST_STORE, FORECAST_VALUES, STATION_KEYS, SWE
from snowline.session import fresh_dir, kept, spread, tasks_for, tasks_for_rows
from snowline.sources import store
from snowline.sources.tables import observations


def weekly(spark: SparkSession, root: str) -> DataFrame:
    """Each station's weekly SWE: daily means, filled on straight lines, every 7th day."""
    return ser.weekly_series(observations(spark, root))


def daily(spark: SparkSession, root: str) -> DataFrame:
    """Each station's daily SWE: the mean of a day's non-missing readings."""
    return ser.daily_series(observations(spark, root))


def _fit_tasks(spark: SparkSession, root: str) -> int:
    """How many tasks the stations' models are fitted in: as many as the readings need, so that
    a task fits about as many stations however many there are."""
    return tasks_for(observations(spark, root))


# --- seasonal ARIMA ---------------------------------------------------------------------


def every_station(models: DataFrame, obs: DataFrame) -> DataFrame:
    """Model rows for every station of the observations: a station without any value
    has no series to fit and gets ``n = 0`` and status 'too_short'."""
    stations = obs.select(*STATION_KEYS).distinct()
    joined = stations.join(models, STATION_KEYS, "left")
    return joined.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long"))).withColumn(
        "status", F.coalesce(F.col("status"), F.lit("too_short"))
    )


def sarima_fit(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,0,12) fitted to every station's weekly SWE."""
    obs = observations(spark, root)
    models = every_station(arima.sarima_fit(ser.weekly_series(obs), STATION_KEYS, partitions=tasks_for(obs)), obs)
    return models.select(*STATION_KEYS, "n", "phi", "seasonal_phi", "theta", "sigma2", "loglik", "status")


def sarima_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient table of every station's fitted model: estimate, se, z, p, interval."""
    models = arima.sarima_fit(weekly(spark, root), STATION_KEYS, partitions=_fit_tasks(spark, root))
    return arima.sarima_coefficients(models, STATION_KEYS)


def validate_sarima(spark: SparkSession, root: str, cutoff: str = "2014-09-01") -> DataFrame:
    """In-sample one-step error of a seasonal ARIMA per station, from the first weekly
    date after ``cutoff``: pairs, MSE and RMSE (half-even to 2 decimals)."""
    scored = arima.validate_in_sample(weekly(spark, root), STATION_KEYS, cutoff, partitions=_fit_tasks(spark, root))
    return scored.select(
        *STATION_KEYS,
        "n",
        round_half_even("mse", 2).alias("mse"),
        round_half_even(F.sqrt("mse"), 2).alias("rmse"),
    )


BACKTEST_WEEKS = 30


def backtest_forecasts(spark: SparkSession, root: str, weeks: int = BACKTEST_WEEKS) -> DataFrame:
    """How well seasonal ARIMA, the additive model and last year's values foresee each
    station's last ``weeks`` weekly values, as root mean squared errors.

    The models are fitted to the earlier weeks only. A station needs ``weeks`` and a year of
    weekly values; a model that cannot be fitted has no error.
    """
    forecasters = backtest.WEEKLY_FORECASTERS
    min_rows = weeks + backtest.WEEKS_A_YEAR
    held_out = backtest.hold_out_forecasts(weekly(spark, root), STATION_KEYS, weeks, min_rows, forecasters, partitions=_fit_tasks(spark, root))
    return backtest.hold_out_errors(held_out, STATION_KEYS, list(forecasters))


def forecast_sarima_stations(spark: SparkSession, root: str, weeks: int = 30) -> DataFrame:
    """Each station's next ``weeks`` weekly SWE values by its fitted seasonal ARIMA, with
    standard errors and 95% bounds. Stations without a fitted model give no row."""
    series, tasks = weekly(spark, root), _fit_tasks(spark, root)
    fitted = arima.sarima_fit(series, STATION_KEYS, partitions=tasks)
    return arima.sarima_forecast(series, fitted, STATION_KEYS, steps=weeks, partitions=tasks)


def residual_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostic panel data of each station's decomposition residuals."""
    resid = weekly_decomposition(observations(spark, root)).select(*STATION_KEYS, "ds", "resid")
    return diagnostics.residual_diagnostics(spread(kept(resid, "residuals"), STATION_KEYS), STATION_KEYS)


def sarima_residual_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostic panel data of each station's fitted seasonal ARIMA: its one-step
    prediction errors, standardized, with their density, Q-Q points and autocorrelation."""
    series, tasks = weekly(spark, root), _fit_tasks(spark, root)
    fitted = arima.sarima_fit(series, STATION_KEYS, partitions=tasks)
    steps = arima.sarima_one_step(series, fitted, STATION_KEYS, partitions=tasks)
    resid = steps.select(*STATION_KEYS, "ds", (F.col("y") - F.col("mean")).alias("resid"))
    return diagnostics.residual_diagnostics(spread(kept(resid, "residuals"), STATION_KEYS), STATION_KEYS)


# --- additive forecasts -------------------------------------------------------------------


def additive_fit(spark: SparkSession, root: str) -> DataFrame:
    """Additive trend-plus-seasonality model of every station's daily SWE; one row each."""
    obs = observations(spark, root)
    models = every_station(additive.additive_fit(ser.daily_series(obs), STATION_KEYS, partitions=tasks_for(obs)), obs)
    return models.select(
        *STATION_KEYS, "n", "status", "y_scale", "first_ds", "last_ds", "k", "m", "sigma_obs", "deltas", "betas"
    )


def future_frame(spark: SparkSession, root: str, periods: int = 100) -> DataFrame:
    """Each station's history dates plus the ``periods`` days after its last one."""
    return additive.future_frame(daily(spark, root), STATION_KEYS, periods)


def additive_forecasts(
    series: DataFrame, periods: int, freq: str = "D", min_obs: int = 10, interval_width: float = 0.95, partitions: int | None = None
) -> DataFrame:
    """Components, forecast and bounds of every series with at least ``min_obs`` values: at its
    own dates and at the ``periods`` dates after them (``is_future``).

    The fitted models are kept with their dates, so that each series is computed, shuffled and
    fitted once. What is sorted by station afterwards are these few rows, not the many and wide
    ones of the forecasts, which then lie by station, too.
    """
    fits = additive.additive_fit(series, STATION_KEYS, partitions=partitions, with_dates=True)
    models = kept(fits.filter(F.col("n") >= min_obs), "additive-models")
    rows = models.agg(F.sum(F.col("n") + periods)).first()[0] or 0
    models = models.repartitionByRange(tasks_for_rows(series.sparkSession, rows), *STATION_KEYS)
    return additive.additive_components(additive.fitted_frame(models, STATION_KEYS, periods, freq), None, STATION_KEYS, interval_width=interval_width)


def forecast_rows(obs: DataFrame, periods: int = 100, min_obs: int = 10, interval_width: float = 0.95) -> DataFrame:
    """The 22-column forecast table for every eligible station: history dates plus
    ``periods`` days, matched on station and date (never by row position)."""
    tasks = tasks_for(obs)
    series = ser.daily_series(ser.by_series(obs.select(*STATION_KEYS, "date", SWE), STATION_KEYS, tasks))
    comps = additive_forecasts(series, periods, min_obs=min_obs, interval_width=interval_width, partitions=tasks)
    return comps.select(F.col("ds").alias("date"), "site_id", "site_name", "state", *FORECAST_VALUES)


def forecast_weekly_additive(spark: SparkSession, root: str, weeks: int = 24) -> DataFrame:
    """Each station's weekly SWE by the additive model, at its own weeks and at the next
    ``weeks`` Sundays, with 95% bounds. Readings a week apart have no weekly seasonality."""
    found = additive_forecasts(weekly(spark, root), weeks, "W", partitions=_fit_tasks(spark, root))
    return found.select(*STATION_KEYS, "ds", "is_future", "trend", "yearly", "yhat", "yhat_lower", "yhat_upper")


def forecast_all_stations(spark: SparkSession, root: str, periods: int = 100) -> DataFrame:
    """Fit every eligible station and store 100-day forecasts, partitioned by state.

    A series that cannot be fitted gets a status in its model row and no forecast; it
    never fails the job. Returns the stored table.
    """
    path = fresh_dir(spark, "forecasts")
    store.write_state_store(forecast_rows(observations(spark, root), periods), path, clustered=True)
    return store.read_store(spark, path, FORECAST_STORE)
