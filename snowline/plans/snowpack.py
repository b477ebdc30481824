"""Snowpack queries over many years of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowline.operators import snowpack
from snowline.plans.stores import UPSERT_OBSERVATIONS_SQL
from snowline.schemas import MEASURE_COLUMNS, MEASURES
from snowline.session import kept, tasks_for
from snowline.sources.tables import observations, station_locations

_READINGS_SQL = f"""current_rows AS ({UPSERT_OBSERVATIONS_SQL}), readings AS (
  SELECT state, site_id, date, snow_water_equivalent_in_start_of_day_values AS swe FROM current_rows
  WHERE snow_water_equivalent_in_start_of_day_values IS NOT NULL AND NOT isnan(snow_water_equivalent_in_start_of_day_values)
)"""


def snowpack_vs_normal(spark: SparkSession, root: str) -> DataFrame:
    """Each state's daily snowpack as a percentage of what is normal for that calendar day."""
    return snowpack.percent_of_normal(snowpack.current_readings(observations(spark, root)))


SNOWPACK_VS_NORMAL_SQL = f"""WITH {_READINGS_SQL}, normals AS (
  SELECT state, site_id, month(date) AS m, day(date) AS d, median(swe) AS normal FROM readings GROUP BY ALL
), days AS (
  SELECT r.state, r.date, count(*) AS stations, round(sum(r.swe), 6) AS swe, round(sum(n.normal), 6) AS normal
  FROM readings r JOIN normals n ON r.state = n.state AND r.site_id = n.site_id AND month(r.date) = n.m AND day(r.date) = n.d
  GROUP BY r.state, r.date
)
SELECT *, CASE WHEN normal > 0 THEN 100 * swe / normal END AS percent FROM days
"""


def snowpack_trends(spark: SparkSession, root: str) -> DataFrame:
    """Whether each station's snowpack has grown or shrunk over the years, for the first day of every month."""
    return snowpack.first_of_month_trends(snowpack.current_readings(observations(spark, root)))


def similar_seasons(spark: SparkSession, root: str) -> DataFrame:
    """For each station and winter, the five other winters whose snowpack ran most alike."""
    rows = observations(spark, root)
    return snowpack.similar_seasons(snowpack.current_readings(rows), partitions=tasks_for(rows))


SIMILAR_SEASONS_SQL = f"""WITH {_READINGS_SQL}, days AS (
  SELECT state, site_id, CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy,
         month(date) * 100 + day(date) AS d, swe FROM readings
), pairs AS (
  SELECT a.state, a.site_id, a.wy AS water_year, b.wy AS similar_year, count(*) AS days,
         round(sqrt(avg((a.swe - b.swe) * (a.swe - b.swe))), 6) AS distance
  FROM days a JOIN days b ON a.state = b.state AND a.site_id = b.site_id AND a.d = b.d AND a.wy <> b.wy
  GROUP BY ALL HAVING count(*) >= 90
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY state, site_id, water_year ORDER BY distance, similar_year DESC) AS INTEGER) AS rank FROM pairs
)
SELECT state, site_id, water_year, rank, similar_year, days, distance FROM ranked WHERE rank <= 5
"""


def suspect_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings that can't be right, each with the check it fails."""
    return snowpack.suspect_readings(observations(spark, root))


def _known(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


SUSPECT_READINGS_SQL = f"""WITH current_rows AS ({UPSERT_OBSERVATIONS_SQL}), r AS (
  SELECT state, site_id, date, year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS wy,
         {", ".join(f"{_known(column)} AS {name}" for name, column in MEASURES.items())}
  FROM current_rows
), n AS (
  SELECT *, last_value(swe IGNORE NULLS) OVER (PARTITION BY state, site_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         first_value(swe IGNORE NULLS) OVER (PARTITION BY state, site_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after,
         last_value(precip_accum IGNORE NULLS) OVER (PARTITION BY state, site_id, wy ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
  FROM r
)
SELECT state, site_id, date, 'negative' AS "check" FROM n WHERE swe < 0 OR precip_accum < 0 OR precip_incr < 0
UNION ALL SELECT state, site_id, date, 'temperature' FROM n WHERE temp_min > temp_max OR temp_avg < temp_min OR temp_avg > temp_max
UNION ALL SELECT state, site_id, date, 'accumulation' FROM n WHERE precip_accum < so_far
UNION ALL SELECT state, site_id, date, 'spike' FROM n
WHERE (round(swe - before, 6) > 10 AND round(swe - after, 6) > 10) OR (round(swe - before, 6) < -10 AND round(swe - after, 6) < -10)
"""


def observation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that each stored reading has had, and when it was current."""
    return snowpack.reading_history(observations(spark, root))


_VALUES = ["site_name", *MEASURE_COLUMNS]
_LAST_OF_LOAD_SQL = UPSERT_OBSERVATIONS_SQL.replace("PARTITION BY state, site_id, date", "PARTITION BY state, site_id, date, loaded_at")
OBSERVATION_HISTORY_SQL = f"""WITH loads AS ({_LAST_OF_LOAD_SQL}), compared AS (
  SELECT *, row({", ".join(_VALUES)}) AS own, lag(row({", ".join(_VALUES)})) OVER w AS before, row_number() OVER w AS n
  FROM loads WINDOW w AS (PARTITION BY state, site_id, date ORDER BY loaded_at)
)
SELECT state, site_id, date, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY state, site_id, date ORDER BY loaded_at) AS valid_to, {", ".join(_VALUES)}
FROM compared WHERE n = 1 OR own IS DISTINCT FROM before
"""


def fill_from_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Each station's missing snow readings, estimated from the five stations nearest to it."""
    readings = kept(snowpack.current_readings(observations(spark, root)), "current-readings")
    return snowpack.fill_from_neighbours(readings, snowpack.station_places(station_locations(spark, root)))


FILL_FROM_NEIGHBOURS_SQL = f"""WITH {_READINGS_SQL}, named AS (
  SELECT state, TRY_CAST(regexp_extract(site_name, '\\((-?[0-9]+)\\)$', 1) AS BIGINT) AS site_id,
         TRY_CAST(trim(lat) AS DOUBLE) AS lat, TRY_CAST(trim(lon) AS DOUBLE) AS lon FROM station_locations
), spans AS (
  SELECT state, site_id, min(date) AS lo, max(date) AS hi FROM readings GROUP BY ALL
), places AS (
  SELECT state, site_id, min((lat, lon)) AS p FROM named SEMI JOIN spans USING (state, site_id)
  WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
), near AS (
  SELECT * FROM (
    SELECT a.state, a.site_id, b.state AS near_state, b.site_id AS near_id, row_number() OVER (
      PARTITION BY a.state, a.site_id ORDER BY
        pow(sin(radians(b.p[1] - a.p[1]) / 2), 2) + cos(radians(a.p[1])) * cos(radians(b.p[1])) * pow(sin(radians(b.p[2] - a.p[2]) / 2), 2),
        b.site_id, b.state) AS n
    FROM places a JOIN places b ON (a.state, a.site_id) <> (b.state, b.site_id)
  ) WHERE n <= 5
), factors AS (
  SELECT n.state, n.site_id, near_state, near_id, avg(o.swe) / avg(t.swe) AS factor
  FROM near n JOIN readings o ON o.state = n.state AND o.site_id = n.site_id
  JOIN readings t ON t.state = near_state AND t.site_id = near_id AND t.date = o.date
  GROUP BY ALL HAVING avg(t.swe) > 0
), gaps AS (
  SELECT * FROM (SELECT state, site_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
  ANTI JOIN readings USING (state, site_id, date)
)
SELECT g.state, g.site_id, g.date, CAST(count(t.swe) AS INTEGER) AS used,
       CASE WHEN count(t.swe) > 0 THEN greatest(avg(t.swe * f.factor), 0) END AS swe
FROM gaps g LEFT JOIN factors f ON f.state = g.state AND f.site_id = g.site_id
LEFT JOIN readings t ON t.state = f.near_state AND t.site_id = f.near_id AND t.date = g.date
GROUP BY ALL
"""
