"""Per-station time-series queries: daily grids, gap filling, weekly sampling,
decomposition and residual autocorrelation, all over every station at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.operators import aggregates as agg
from snowline.operators import filters as flt
from snowline.operators import series as ser
from snowline.schemas import STATION_KEYS, SWE
from snowline.session import spread
from snowline.sources.tables import observations

K = ", ".join(STATION_KEYS)


def to_series(spark: SparkSession, root: str) -> DataFrame:
    """SWE readings in model input form: station keys, ds, y (NULL kept, repeats kept)."""
    return ser.to_series(observations(spark, root))


TO_SERIES_SQL = f"""
SELECT {K}, date AS ds, snow_water_equivalent_in_start_of_day_values AS y FROM observations
"""


def slice_from(spark: SparkSession, root: str, start: str = "2019-01-01") -> DataFrame:
    """Each station's SWE series from ``start`` on, inclusive."""
    return flt.slice_from(ser.to_series(observations(spark, root)), start)


SLICE_FROM_SQL = TO_SERIES_SQL + " WHERE date >= DATE '2019-01-01'"


def eligible_series(spark: SparkSession, root: str, min_obs: int = 10) -> DataFrame:
    """Stations whose daily SWE series has at least ``min_obs`` values, with the count."""
    return agg.eligible_series(ser.daily_series(observations(spark, root)), STATION_KEYS, min_obs)


# The daily series (mean of a day's non-missing SWE), then the weekly chain.
_DAILY_SQL = f"""daily AS (
  SELECT {K}, date AS ds, avg(snow_water_equivalent_in_start_of_day_values) AS y FROM observations
  WHERE snow_water_equivalent_in_start_of_day_values IS NOT NULL
    AND NOT isnan(snow_water_equivalent_in_start_of_day_values)
  GROUP BY {K}, date
)"""

_RESAMPLED_SQL = f"""{_DAILY_SQL}, ext AS (
  SELECT {K}, min(ds) AS lo, max(ds) AS hi FROM daily GROUP BY {K}
), grid AS (
  SELECT {K}, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM ext
), resampled AS (
  SELECT g.state, g.site_id, g.site_name, g.ds, d.y
  FROM grid g LEFT JOIN daily d USING (state, site_id, site_name, ds)
)"""

_INTERPOLATED_SQL = f"""{_RESAMPLED_SQL}, bounds AS (
  SELECT *,
    last_value(CASE WHEN y IS NOT NULL THEN ds END IGNORE NULLS) OVER fwd AS t0,
    last_value(y IGNORE NULLS) OVER fwd AS y0,
    first_value(CASE WHEN y IS NOT NULL THEN ds END IGNORE NULLS) OVER bwd AS t1,
    first_value(y IGNORE NULLS) OVER bwd AS y1
  FROM resampled
  WINDOW fwd AS (PARTITION BY {K} ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bwd AS (PARTITION BY {K} ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), interpolated AS (
  SELECT {K}, ds,
    CASE WHEN y IS NOT NULL THEN y WHEN t0 IS NULL THEN NULL WHEN t1 IS NULL THEN y0
         ELSE y0 + (y1 - y0) * (datediff('day', t0, ds) / datediff('day', t0, t1)) END AS y
  FROM bounds
)"""

_WEEKLY_SQL = f"""{_INTERPOLATED_SQL}, weekly AS (
  SELECT {K}, ds, y FROM (
    SELECT *, row_number() OVER (PARTITION BY {K} ORDER BY ds) AS rn FROM interpolated
  ) WHERE (rn - 1) % 7 = 0
)"""

_DECOMPOSED_SQL = f"""{_WEEKLY_SQL}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {K} ORDER BY ds) AS rn,
         count(*) OVER (PARTITION BY {K}) AS n FROM weekly
), trended AS (
  SELECT {K}, ds, y, CAST((rn - 1) % 52 AS INTEGER) AS phase,
    (0.5 * lag(y, 26) OVER o
      + sum(y) OVER (PARTITION BY {K} ORDER BY ds ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
      + 0.5 * lead(y, 26) OVER o) / 52 AS trend
  FROM numbered WHERE n >= 104
  WINDOW o AS (PARTITION BY {K} ORDER BY ds)
), phase_means AS (
  SELECT {K}, phase, avg(y - trend) AS mean_k FROM trended GROUP BY {K}, phase
), centres AS (
  SELECT {K}, avg(mean_k) AS centre FROM phase_means GROUP BY {K}
), decomposed AS (
  SELECT t.state, t.site_id, t.site_name, t.ds, t.y, t.trend, m.mean_k - c.centre AS seasonal,
         t.y - t.trend - (m.mean_k - c.centre) AS resid
  FROM trended t JOIN phase_means m USING (state, site_id, site_name, phase)
  JOIN centres c USING (state, site_id, site_name)
)"""

ELIGIBLE_SERIES_SQL = f"""WITH {_DAILY_SQL}
SELECT {K}, count(*) AS n FROM daily GROUP BY {K} HAVING count(*) >= 10
"""


def resample_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each station's daily SWE on every day from its first to its last reading."""
    return ser.resample_daily(ser.daily_series(observations(spark, root)))


RESAMPLE_DAILY_SQL = f"WITH {_RESAMPLED_SQL} SELECT {K}, ds, y FROM resampled"


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    """The daily grid with gaps filled on straight lines (trailing gaps hold the last value)."""
    readings = spread(observations(spark, root).select(*STATION_KEYS, "date", SWE), STATION_KEYS)
    return ser.interpolate_linear(ser.resample_daily(ser.daily_series(readings)))


INTERPOLATE_LINEAR_SQL = f"WITH {_INTERPOLATED_SQL} SELECT {K}, ds, y FROM interpolated"


def sample_every(spark: SparkSession, root: str, step: int = 7) -> DataFrame:
    """Every seventh day of each station's filled daily SWE, from its own first day."""
    return ser.weekly_series(observations(spark, root), step=step)


SAMPLE_EVERY_SQL = f"WITH {_WEEKLY_SQL} SELECT {K}, ds, y FROM weekly"


def first_valid_after(spark: SparkSession, root: str, cutoff: str = "2014-09-01") -> DataFrame:
    """Per station, the first date strictly after ``cutoff`` that has a SWE value."""
    return ser.first_valid_after(observations(spark, root), STATION_KEYS, cutoff)


FIRST_VALID_AFTER_SQL = f"""
SELECT {K}, min(date) AS first_date FROM observations
WHERE date > DATE '2014-09-01' AND snow_water_equivalent_in_start_of_day_values IS NOT NULL
  AND NOT isnan(snow_water_equivalent_in_start_of_day_values)
GROUP BY {K}
"""


def reading_gaps(spark: SparkSession, root: str, min_days: int = 1) -> DataFrame:
    """Per station, each run of days without a SWE reading between two days with one:
    its first and last missing day and its length (the gaps daily filling bridges)."""
    return ser.gaps(ser.daily_series(observations(spark, root)), STATION_KEYS, min_days=min_days)


READING_GAPS_SQL = f"""WITH {_DAILY_SQL}, p AS (
  SELECT {K}, ds, lag(ds) OVER (PARTITION BY {K} ORDER BY ds) AS prev FROM daily
)
SELECT {K}, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(ds - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(datediff('day', prev, ds) - 1 AS INTEGER) AS missing_days
FROM p WHERE datediff('day', prev, ds) - 1 >= 1
"""


def weekly_decomposition(obs: DataFrame, period: int = 52) -> DataFrame:
    return ser.seasonal_decompose(ser.weekly_series(obs), STATION_KEYS, period).select(
        *STATION_KEYS, "ds", "y", "trend", "seasonal", "resid"
    )


def seasonal_decompose(spark: SparkSession, root: str, period: int = 52) -> DataFrame:
    """Classical additive split of each station's weekly SWE (period 52) into trend,
    seasonal and residual; stations with fewer than two periods give no rows."""
    return weekly_decomposition(observations(spark, root), period)


SEASONAL_DECOMPOSE_SQL = f"WITH {_DECOMPOSED_SQL} SELECT {K}, ds, y, trend, seasonal, resid FROM decomposed"


def residual_autocorrelation(spark: SparkSession, root: str, max_lag: int = 10) -> DataFrame:
    """Autocorrelation of each station's decomposition residuals at lags 0..10."""
    acf = ser.autocorrelation(weekly_decomposition(observations(spark, root)), STATION_KEYS, max_lag, source="y")
    return acf.select(*STATION_KEYS, F.col("lag").cast("int").alias("lag"), "acf")


RESIDUAL_AUTOCORRELATION_SQL = f"""WITH {_DECOMPOSED_SQL}, r AS (
  SELECT {K}, ds, y, resid - avg(resid) OVER (PARTITION BY {K}) AS d,
         row_number() OVER (PARTITION BY {K} ORDER BY ds) AS t
  FROM decomposed WHERE resid IS NOT NULL
), s0 AS (
  SELECT {K}, count(*) AS n, sum(d * d) AS s0, max(abs(y)) AS size FROM r GROUP BY {K}
), lags AS (SELECT unnest(range(1, 11)) AS lag), sk AS (
  SELECT a.state, a.site_id, a.site_name, lags.lag, sum(a.d * b.d) AS s
  FROM r a CROSS JOIN lags JOIN r b
    ON a.state = b.state AND a.site_id = b.site_id AND a.site_name = b.site_name AND b.t = a.t + lags.lag
  GROUP BY ALL
)
SELECT {K}, 0 AS lag, 1.0 AS acf FROM s0 WHERE n > 10 AND sqrt(s0 / n) > 1e-12 * size
UNION ALL
SELECT sk.state, sk.site_id, sk.site_name, CAST(sk.lag AS INTEGER) AS lag, sk.s / s0.s0 AS acf
FROM sk JOIN s0 USING (state, site_id, site_name) WHERE n > 10 AND sqrt(s0 / n) > 1e-12 * size
"""
