"""Declared schemas and column names of the station tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Measure columns of the observation table, keyed by the short names used in code.
MEASURES = {
    "swe": "snow_water_equivalent_in_start_of_day_values",
    "precip_accum": "precipitation_accumulation_in_start_of_day_values",
    "temp_max": "air_temperature_maximum_degf",
    "temp_min": "air_temperature_minimum_degf",
    "temp_avg": "air_temperature_average_degf",
    "precip_incr": "precipitation_increment_in",
}
SWE = MEASURES["swe"]
MEASURE_COLUMNS = list(MEASURES.values())

# A station is identified by all three keys: names repeat across stations.
STATION_KEYS = ["state", "site_id", "site_name"]

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()

INGESTED_OBSERVATIONS = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, _D) for c in MEASURE_COLUMNS]
    + [
        T.StructField("site_id", _L),
        T.StructField("site_name", _S),
        T.StructField("state", _S),
    ]
)

OBSERVATIONS = T.StructType(
    INGESTED_OBSERVATIONS.fields + [T.StructField("loaded_at", T.TimestampType())]
)

STATION_REPORTS = T.StructType(
    [
        T.StructField("report_id", _L),
        T.StructField("state", _S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", _S),
    ]
)

LOCATION_TEXT_COLUMNS = ["ntwk", "state", "site_name", "start", "lat", "lon", "elev", "county", "huc"]

STATION_LOCATIONS = T.StructType([T.StructField(c, _S) for c in LOCATION_TEXT_COLUMNS + ["ts"]])

LOCATIONS_TYPED = T.StructType(
    [
        T.StructField("ntwk", _S),
        T.StructField("state", _S),
        T.StructField("site_name", _S),
        T.StructField("start", T.DateType()),
        T.StructField("lat", _D),
        T.StructField("lon", _D),
        T.StructField("elev", _D),
        T.StructField("county", _S),
        T.StructField("huc", _S),
    ]
)

FETCHED_PAGES = T.StructType(
    [
        T.StructField("page_id", _L),
        T.StructField("url", _S),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", _S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", _S),
    ]
)

# Value columns of a stored additive forecast, in table order.
FORECAST_VALUES = [
    "trend",
    "yhat",
    "yhat_lower",
    "yhat_upper",
    "trend_lower",
    "trend_upper",
    "additive_terms",
    "additive_terms_lower",
    "additive_terms_upper",
    "weekly",
    "weekly_lower",
    "weekly_upper",
    "yearly",
    "yearly_lower",
    "yearly_upper",
    "multiplicative_terms",
    "multiplicative_terms_lower",
    "multiplicative_terms_upper",
]

FORECAST_STORE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("site_id", _L),
        T.StructField("site_name", _S),
        T.StructField("state", _S),
    ]
    + [T.StructField(c, _D) for c in FORECAST_VALUES]
)

COUNTY_PANEL = T.StructType(
    [
        T.StructField("state_name", _S),
        T.StructField("county", _S),
        T.StructField("county_code", _L),
        T.StructField("year", T.IntegerType()),
        T.StructField("deaths", _S),
        T.StructField("age_adjusted_rate", _S),
    ]
)

COUNTY_POINTS = T.StructType(
    [
        T.StructField("fips", _L),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("hover", _S),
    ]
)

TABLES = {
    "observations": OBSERVATIONS,
    "station_reports": STATION_REPORTS,
    "station_locations": STATION_LOCATIONS,
    "fetched_pages": FETCHED_PAGES,
    "forecast_store": FORECAST_STORE,
    "county_panel": COUNTY_PANEL,
    "county_points": COUNTY_POINTS,
}
