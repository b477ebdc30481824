"""Queries over the scraped station location list, alone or matched to observed stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.functions.dates import parse_year_month as parse_year_month_expr
from snowline.functions.numbers import plain_number
from snowline.operators import aggregates as agg
from snowline.operators import clean, joins
from snowline.operators import filters as flt
from snowline.schemas import STATION_KEYS
from snowline.sources.tables import observations, station_locations

K = ", ".join(STATION_KEYS)

# A trimmed plain decimal, else NULL (the SQL twin of ``plain_number``).
def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"


_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"


def _year_month(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[A-Za-z]+') "
        f"AND list_position({_MONTHS}, lower(split_part({c}, '-', 2))) IS NOT NULL "
        f"THEN make_date(CAST(split_part({c}, '-', 1) AS INTEGER), "
        f"list_position({_MONTHS}, lower(split_part({c}, '-', 2))), 1) END"
    )


def clean_locations(spark: SparkSession, root: str) -> DataFrame:
    """Typed station location rows (start as a date, coordinates as numbers, ts dropped)."""
    return clean.clean_locations(station_locations(spark, root))


CLEAN_LOCATIONS_SQL = f"""
SELECT ntwk, state, site_name, {_year_month('start')} AS start, {_num('lat')} AS lat, {_num('lon')} AS lon,
       {_num('elev')} AS elev, county, huc
FROM station_locations
"""


def drop_blank(spark: SparkSession, root: str) -> DataFrame:
    """Location rows whose elevation text is not exactly the empty string."""
    return flt.drop_blank(station_locations(spark, root), "elev")


DROP_BLANK_SQL = "SELECT * FROM station_locations WHERE elev IS NULL OR elev <> ''"


def parse_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Location start text like '1980-October' as the first day of that month."""
    return station_locations(spark, root).select(
        "site_name", F.col("start").alias("text"), parse_year_month_expr("start").alias("date")
    )


PARSE_YEAR_MONTH_SQL = f"SELECT site_name, start AS text, {_year_month('start')} AS date FROM station_locations"


def location_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean latitude and longitude of the station locations of each state."""
    return agg.location_centroid(station_locations(spark, root))


LOCATION_CENTROID_SQL = f"""
SELECT state, avg({_num('lat')}) AS centre_lat, avg({_num('lon')}) AS centre_lon FROM station_locations GROUP BY state
"""


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return observations(spark, root).select(*STATION_KEYS).distinct()


def locate_stations(spark: SparkSession, root: str) -> DataFrame:
    """Observed stations matched to location rows whose name holds both their name and id."""
    return joins.locate_stations(_stations(spark, root), station_locations(spark, root))


_LOCATE_SQL = f"""s AS (SELECT DISTINCT {K} FROM observations), m AS (
  SELECT s.state, s.site_id, s.site_name, l.site_name AS location_name, l.lat, l.lon, l.elev
  FROM s JOIN station_locations l ON s.state = l.state
  WHERE contains(l.site_name, s.site_name) AND contains(l.site_name, CAST(s.site_id AS VARCHAR))
)"""

LOCATE_STATIONS_SQL = f"WITH {_LOCATE_SQL} SELECT * FROM m"


def station_map(spark: SparkSession, root: str) -> DataFrame:
    """For each observed station, its matching location points and its state's centre."""
    locations = station_locations(spark, root)
    matched = joins.locate_stations(_stations(spark, root), locations)
    points = matched.select(
        *STATION_KEYS, "location_name", plain_number("lat").alias("lat"), plain_number("lon").alias("lon")
    )
    return points.join(agg.location_centroid(locations), "state", "left").select(
        *STATION_KEYS, "location_name", "lat", "lon", "centre_lat", "centre_lon"
    )


STATION_MAP_SQL = f"""WITH {_LOCATE_SQL}, c AS ({LOCATION_CENTROID_SQL})
SELECT m.state, m.site_id, m.site_name, m.location_name, {_num('m.lat')} AS lat, {_num('m.lon')} AS lon,
       c.centre_lat, c.centre_lon
FROM m LEFT JOIN c ON m.state = c.state
"""
