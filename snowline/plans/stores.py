"""Jobs that write stores: the state store, typed appends, keyed merges, the station
lookup, and SQL loads over the station tables. Each writes into a fresh folder under
the session's shared checkpoint folder and returns what it stored, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snowline.schemas import OBSERVATIONS
from snowline.session import fresh_dir
from snowline.sources import database, store
from snowline.sources.merged import MergedStore
from snowline.sources.tables import observations

LOOKUP = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("site_name", T.StringType())])


def refresh_state_store(spark: SparkSession, root: str) -> DataFrame:
    """Observations saved by state (re-saving a state replaces only that state), read back."""
    path = fresh_dir(spark, "state-store")
    store.write_state_store(observations(spark, root), path)
    return store.read_store(spark, path, OBSERVATIONS)


def append_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations appended with declared column types to an empty target, read back."""
    path = fresh_dir(spark, "observation-table")
    store.append_table(observations(spark, root), path, OBSERVATIONS)
    return store.read_store(spark, path, OBSERVATIONS)


def upsert_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observation loads merged into a table with one current row per station and day."""
    table = MergedStore(spark, fresh_dir(spark, "current-observations"))
    table.merge(observations(spark, root))
    return table.read()


def rebuild_station_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The station id-to-name lookup, rewritten from the observations."""
    path = fresh_dir(spark, "station-lookup")
    store.replace_station_lookup(observations(spark, root), path)
    return spark.read.schema(LOOKUP).parquet(path)


# The dashboard's station query: one station's readings over a range of water years.
DASHBOARD_QUERY = """
SELECT date, snow_water_equivalent_in_start_of_day_values AS swe, site_id, site_name, state
FROM observations
WHERE state = 'CO' AND date BETWEEN DATE '2010-10-01' AND DATE '2020-09-30'
"""


def load_from_database(spark: SparkSession, root: str, sql: str = DASHBOARD_QUERY) -> DataFrame:
    """The result of a SQL query against the station tables, as a table."""
    return database.load_query(spark, root, sql)


LOAD_FROM_DATABASE_SQL = DASHBOARD_QUERY
REBUILD_STATION_LOOKUP_SQL = "SELECT DISTINCT site_id, site_name FROM observations"
_ALL = ", ".join(OBSERVATIONS.names)
REFRESH_STATE_STORE_SQL = f"SELECT {_ALL} FROM observations"
APPEND_OBSERVATIONS_SQL = f"SELECT {_ALL} FROM observations"
UPSERT_OBSERVATIONS_SQL = """
SELECT state, site_id, date, site_name, snow_water_equivalent_in_start_of_day_values,
       precipitation_accumulation_in_start_of_day_values, air_temperature_maximum_degf,
       air_temperature_minimum_degf, air_temperature_average_degf, precipitation_increment_in, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY state, site_id, date
    ORDER BY loaded_at DESC, snow_water_equivalent_in_start_of_day_values DESC NULLS LAST,
             site_name DESC, precipitation_accumulation_in_start_of_day_values DESC NULLS LAST,
             air_temperature_maximum_degf DESC NULLS LAST, air_temperature_minimum_degf DESC NULLS LAST,
             air_temperature_average_degf DESC NULLS LAST, precipitation_increment_in DESC NULLS LAST) AS rn
  FROM observations
) WHERE rn = 1
"""
