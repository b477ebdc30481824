"""Queries over stored additive forecasts, alone or beside the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.functions.numbers import clip_nonnegative as clip
from snowline.operators import aggregates as agg
from snowline.operators import clean
from snowline.operators import filters as flt
from snowline.operators import joins
from snowline.operators import ordering
from snowline.schemas import FORECAST_STORE, STATION_KEYS, SWE
from snowline.sources.tables import forecast_store, observations

K = ", ".join(STATION_KEYS)


def relabel_columns(spark: SparkSession, root: str, prefix: str = "SWE_") -> DataFrame:
    """The stored forecasts with every column name prefixed by 'SWE_'."""
    return clean.relabel_columns(forecast_store(spark, root), prefix=prefix)


RELABEL_COLUMNS_SQL = "SELECT " + ", ".join(f'"{c}" AS "SWE_{c}"' for c in FORECAST_STORE.names) + " FROM forecast_store"


def clip_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    """Stored yhat with negatives set to 0; the bounds are left as stored."""
    return forecast_store(spark, root).select(
        *STATION_KEYS, "date", clip("yhat").alias("yhat"), "yhat_lower", "yhat_upper"
    )


CLIP_NONNEGATIVE_SQL = f"""
SELECT {K}, date, CASE WHEN yhat < 0 THEN 0.0 ELSE yhat END AS yhat, yhat_lower, yhat_upper FROM forecast_store
"""


def forecast_view_rows(forecasts: DataFrame, lo: int = 2019, hi: int = 2021) -> DataFrame:
    """Complete stored rows of the years strictly between lo and hi, yhat clipped at 0.

    Stations are told apart by all three keys, so stations sharing a name never mix.
    """
    rows = flt.filter_years_exclusive(flt.drop_incomplete(forecasts), lo, hi)
    return rows.select(*STATION_KEYS, "date", clip("yhat").alias("yhat"), "yhat_lower", "yhat_upper")


def forecast_view(spark: SparkSession, root: str, lo: int = 2019, hi: int = 2021) -> DataFrame:
    """Stored forecasts of each station for the dashboard: clipped yhat and its band."""
    return forecast_view_rows(forecast_store(spark, root), lo, hi)


_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' if c not in ("date", "site_id", "site_name", "state") else f'"{c}" IS NOT NULL' for c in FORECAST_STORE.names)

FORECAST_VIEW_SQL = f"""
SELECT {K}, date, CASE WHEN yhat < 0 THEN 0.0 ELSE yhat END AS yhat, yhat_lower, yhat_upper
FROM forecast_store WHERE {_COMPLETE} AND date >= DATE '2020-01-01' AND date < DATE '2021-01-01'
"""


def band_outline(spark: SparkSession, root: str) -> DataFrame:
    """Outline of each station's 2020 forecast band: upper bounds forward, lower backward."""
    outline = ordering.band_outline(forecast_view(spark, root), STATION_KEYS)
    return outline.select(*STATION_KEYS, "i", "date", "value")


BAND_OUTLINE_SQL = f"""WITH v AS ({FORECAST_VIEW_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY {K} ORDER BY date, yhat_upper, yhat_lower) AS i,
         count(*) OVER (PARTITION BY {K}) AS n FROM v
)
SELECT {K}, CAST(i AS INTEGER) AS i, date, yhat_upper AS value FROM r
UNION ALL
SELECT {K}, CAST(2 * n + 1 - i AS INTEGER) AS i, date, yhat_lower AS value FROM r
"""


def _swe_rows(spark: SparkSession, root: str) -> DataFrame:
    return observations(spark, root).select(*STATION_KEYS, "date", F.col(SWE).alias("swe"))


def attach_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts beside observed SWE by station and date, full outer match."""
    fc = forecast_store(spark, root).select(*STATION_KEYS, "date", "yhat", "yhat_lower", "yhat_upper")
    return joins.attach_forecast(_swe_rows(spark, root), fc).select(
        *STATION_KEYS, "date", "swe", "yhat", "yhat_lower", "yhat_upper"
    )


ATTACH_FORECAST_SQL = f"""
SELECT {K}, date, o.snow_water_equivalent_in_start_of_day_values AS swe, f.yhat, f.yhat_lower, f.yhat_upper
FROM observations o FULL OUTER JOIN forecast_store f USING (state, site_id, site_name, date)
"""


def aligned_predictions(spark: SparkSession, root: str) -> DataFrame:
    actual = _swe_rows(spark, root).withColumnRenamed("swe", "actual")
    predicted = forecast_store(spark, root).select(*STATION_KEYS, "date", F.col("yhat").alias("predicted"))
    return joins.align_predictions(actual, predicted)


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Observed SWE paired with stored predictions by station and date, with the error."""
    return aligned_predictions(spark, root).select(*STATION_KEYS, "date", "actual", "predicted", "error")


ALIGN_PREDICTIONS_SQL = f"""
SELECT {K}, date, o.snow_water_equivalent_in_start_of_day_values AS actual, f.yhat AS predicted,
       f.yhat - o.snow_water_equivalent_in_start_of_day_values AS error
FROM observations o JOIN forecast_store f USING (state, site_id, site_name, date)
"""


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Per station, MSE and RMSE of stored predictions against observed SWE."""
    return agg.forecast_error(aligned_predictions(spark, root), STATION_KEYS)


FORECAST_ERROR_SQL = f"""WITH p AS ({ALIGN_PREDICTIONS_SQL}), e AS (
  SELECT {K}, count(*) AS n, avg(error * error) AS m FROM p
  WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY {K}
)
SELECT {K}, n, round_even(m, 2) AS mse, round_even(sqrt(m), 2) AS rmse FROM e
"""
