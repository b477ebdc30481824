"""Dashboard and catalogue queries over the daily observation table.

Each query takes ``(spark, root)``, where ``root`` is a folder of Parquet tables, and
returns a lazy DataFrame. Constants ending in ``_SQL`` state the same result in plain
SQL over the tables registered as views under their names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.functions import dates as fd
from snowline.functions import text as ft
from snowline.operators import aggregates as agg
from snowline.operators import filters as flt
from snowline.operators import ordering as order
from snowline.schemas import MEASURES, STATION_KEYS, SWE
from snowline.sources.tables import observations


# --- flagship: distribution of snow water equivalent --------------------------------


def swe_distribution(
    spark: SparkSession,
    root: str,
    first_water_year: int = 2010,
    last_water_year: int = 2020,
    width: float = 2.0,
    state: str | None = None,
) -> DataFrame:
    """Per state, the share of positive SWE readings in each ``width``-inch bin between
    1 October of the first water year and 30 September of the last.

    Plan: a pruned scan with the date range and ``swe > 0`` pushed to Parquet, partial
    counts per (state, bin), one small shuffle, final counts, then shares over the bins.
    """
    start, end = fd.water_year_dates(first_water_year, last_water_year)
    rows = flt.filter_dates_inclusive(observations(spark, root), start, end)
    if state is not None:
        rows = flt.filter_station(rows, state)
    rows = flt.filter_positive(rows, SWE)
    hist = agg.probability_histogram(rows, ["state"], SWE, width=width)
    return hist.select(
        "state",
        "bin_start",
        (F.col("bin_start") + F.lit(float(width))).alias("bin_end"),
        "n",
        "probability",
    )


SWE_DISTRIBUTION_SQL = """
WITH kept AS (
  SELECT state, snow_water_equivalent_in_start_of_day_values AS swe
  FROM observations
  WHERE date BETWEEN DATE '2010-10-01' AND DATE '2020-09-30'
    AND snow_water_equivalent_in_start_of_day_values > 0
    AND NOT isnan(snow_water_equivalent_in_start_of_day_values)
), bins AS (
  SELECT state, floor(swe / 2.0) * 2.0 AS bin_start, count(*) AS n
  FROM kept GROUP BY 1, 2
)
SELECT state, bin_start, bin_start + 2.0 AS bin_end, n,
       n / sum(n) OVER (PARTITION BY state) AS probability
FROM bins
"""


def temperature_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Per state, the share of average-temperature readings per bin, with an automatic
    bin width: (max - min) / 50 rounded up to 1, 2 or 5 times a power of ten."""
    hist = agg.probability_histogram(observations(spark, root), ["state"], MEASURES["temp_avg"], bins=bins)
    return hist.select("state", "width", "bin_start", "n", "probability")


TEMPERATURE_HISTOGRAM_SQL = """
WITH v AS (
  SELECT state, air_temperature_average_degf AS v FROM observations
  WHERE air_temperature_average_degf IS NOT NULL AND NOT isnan(air_temperature_average_degf)
), e AS (
  SELECT state, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS r FROM v GROUP BY state
), w AS (
  SELECT state,
    CASE WHEN hi = lo THEN 1.0
         WHEN pow(10.0, floor(log10(r))) >= r THEN pow(10.0, floor(log10(r)))
         WHEN 2 * pow(10.0, floor(log10(r))) >= r THEN 2 * pow(10.0, floor(log10(r)))
         WHEN 5 * pow(10.0, floor(log10(r))) >= r THEN 5 * pow(10.0, floor(log10(r)))
         ELSE 10 * pow(10.0, floor(log10(r))) END AS width
  FROM e
), b AS (
  SELECT state, width, floor(v / width) * width AS bin_start, count(*) AS n
  FROM v JOIN w USING (state) GROUP BY ALL
)
SELECT state, width, bin_start, n, n / sum(n) OVER (PARTITION BY state) AS probability FROM b
"""


def swe_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of positive SWE per state and water year.

    Mergeable quantile sketches per group; rank error at most n / accuracy.
    """
    rows = flt.filter_positive(observations(spark, root), SWE).select(
        "state", fd.water_year("date").alias("water_year"), F.col(SWE).alias("swe")
    )
    return agg.approx_quantiles(rows, ["state", "water_year"], "swe", accuracy=accuracy)


# --- per-station extents and lists ---------------------------------------------------


def value_extent(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest SWE of each station (glitch values count)."""
    return agg.value_extent(observations(spark, root), STATION_KEYS, SWE, prefix="swe")


VALUE_EXTENT_SQL = """
SELECT state, site_id, site_name,
       min(snow_water_equivalent_in_start_of_day_values) AS min_swe,
       max(snow_water_equivalent_in_start_of_day_values) AS max_swe
FROM observations GROUP BY state, site_id, site_name
"""


def date_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last observation date of each station, whatever the measures hold."""
    return agg.date_extent(observations(spark, root), STATION_KEYS)


DATE_EXTENT_SQL = """
SELECT state, site_id, site_name, min(date) AS first_date, max(date) AS last_date
FROM observations GROUP BY state, site_id, site_name
"""


def date_picker_ranges(spark: SparkSession, root: str) -> DataFrame:
    """For each state and choice of two years, the first and last day with observations
    between 1 October of the first and 30 September of the second."""
    return agg.year_pair_extents(observations(spark, root), ["state"])


DATE_PICKER_RANGES_SQL = """
WITH days AS (SELECT DISTINCT state, date FROM observations), years AS (SELECT DISTINCT state, year(date) AS y FROM days)
SELECT lo.state, CAST(lo.y AS INTEGER) AS lo, CAST(hi.y AS INTEGER) AS hi, min(date) AS first_date, max(date) AS last_date
FROM years lo JOIN years hi ON lo.state = hi.state AND lo.y < hi.y
JOIN days ON days.state = lo.state AND date BETWEEN make_date(lo.y, 10, 1) AND make_date(hi.y, 9, 30)
GROUP BY ALL
"""


def list_states(spark: SparkSession, root: str) -> DataFrame:
    """Distinct states that have observations."""
    return agg.list_states(observations(spark, root))


LIST_STATES_SQL = "SELECT DISTINCT state FROM observations"


def list_stations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stations as (state, site_id, site_name); names compared exactly."""
    return agg.list_stations(observations(spark, root))


LIST_STATIONS_SQL = "SELECT DISTINCT state, site_id, site_name FROM observations"


def list_years(spark: SparkSession, root: str) -> DataFrame:
    """Per station, each calendar year with data and its first and last such year."""
    return agg.list_years(observations(spark, root), STATION_KEYS).select(
        *STATION_KEYS,
        F.col("year").cast("int").alias("year"),
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
    )


LIST_YEARS_SQL = """
WITH y AS (SELECT DISTINCT state, site_id, site_name, CAST(year(date) AS INTEGER) AS year FROM observations)
SELECT state, site_id, site_name, year,
       min(year) OVER (PARTITION BY state, site_id, site_name) AS first_year,
       max(year) OVER (PARTITION BY state, site_id, site_name) AS last_year
FROM y
"""


def station_options(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the station dropdown: by name, then id as text; position 1 is the default."""
    return order.station_options(observations(spark, root)).select(
        "state", F.col("position").cast("int").alias("position"), "site_id", "site_name", "label", "is_default"
    )


STATION_OPTIONS_SQL = """
WITH s AS (SELECT DISTINCT state, site_id, site_name FROM observations)
SELECT state,
       CAST(row_number() OVER (PARTITION BY state ORDER BY site_name COLLATE C, CAST(site_id AS VARCHAR) COLLATE C) AS INTEGER) AS position,
       site_id, site_name, site_name || ' ' || CAST(site_id AS VARCHAR) AS label,
       row_number() OVER (PARTITION BY state ORDER BY site_name COLLATE C, CAST(site_id AS VARCHAR) COLLATE C) = 1 AS is_default
FROM s
"""


def station_label(spark: SparkSession, root: str) -> DataFrame:
    """Display label of each station: name, a space, then the id."""
    stations = agg.list_stations(observations(spark, root))
    return stations.withColumn("label", ft.station_label("site_name", "site_id"))


STATION_LABEL_SQL = """
SELECT DISTINCT state, site_id, site_name, site_name || ' ' || CAST(site_id AS VARCHAR) AS label FROM observations
"""


def split_station_label(spark: SparkSession, root: str) -> DataFrame:
    """Station labels split back into name and id text (the last token is the id)."""
    labels = station_label(spark, root).select("label").distinct()
    name, id_text = ft.split_station_label("label")
    return labels.select("label", name.alias("name"), id_text.alias("id_text"))


SPLIT_STATION_LABEL_SQL = """
WITH l AS (SELECT DISTINCT site_name || ' ' || CAST(site_id AS VARCHAR) AS label FROM observations)
SELECT label,
       CASE WHEN contains(label, ' ') THEN regexp_replace(label, ' [^ ]*$', '') ELSE label END AS name,
       CASE WHEN contains(label, ' ') THEN regexp_extract(label, ' ([^ ]*)$', 1) ELSE label END AS id_text
FROM l
"""


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year and display labels ('MM/dd/yyyy', 'MM/dd') of each observation date."""
    days = observations(spark, root).select("date").distinct()
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        fd.date_label_full("date").alias("label_full"),
        fd.date_label_day("date").alias("label_day"),
    )


DATE_PARTS_SQL = """
SELECT DISTINCT date, CAST(year(date) AS INTEGER) AS year,
       strftime(date, '%m/%d/%Y') AS label_full, strftime(date, '%m/%d') AS label_day
FROM observations
"""


def water_year_bounds(spark: SparkSession, root: str) -> DataFrame:
    """For each calendar year y with data: 1 October of y to 30 September of y + 1."""
    years = observations(spark, root).select(F.year("date").cast("int").alias("year")).distinct()
    start, end = fd.water_year_bounds("year", F.col("year") + 1)
    return years.select("year", start.alias("start"), end.alias("end"))


WATER_YEAR_BOUNDS_SQL = """
SELECT DISTINCT CAST(year(date) AS INTEGER) AS year,
       make_date(CAST(year(date) AS INTEGER), 10, 1) AS start,
       make_date(CAST(year(date) AS INTEGER) + 1, 9, 30) AS "end"
FROM observations
"""


# --- projections and filters ---------------------------------------------------------

_ALL_OBS = """date, snow_water_equivalent_in_start_of_day_values, precipitation_accumulation_in_start_of_day_values,
       air_temperature_maximum_degf, air_temperature_minimum_degf, air_temperature_average_degf,
       precipitation_increment_in, site_id, site_name, state, loaded_at"""


def select_measures(spark: SparkSession, root: str) -> DataFrame:
    """SWE and the three temperatures with the station keys; other measures dropped."""
    return observations(spark, root).select(
        *STATION_KEYS,
        "date",
        F.col(SWE).alias("swe"),
        F.col(MEASURES["temp_max"]).alias("temp_max"),
        F.col(MEASURES["temp_min"]).alias("temp_min"),
        F.col(MEASURES["temp_avg"]).alias("temp_avg"),
    )


SELECT_MEASURES_SQL = """
SELECT state, site_id, site_name, date, snow_water_equivalent_in_start_of_day_values AS swe,
       air_temperature_maximum_degf AS temp_max, air_temperature_minimum_degf AS temp_min,
       air_temperature_average_degf AS temp_avg
FROM observations
"""


def filter_station(spark: SparkSession, root: str, state: str = "CO", site_name: str | None = None, site_id: int | None = None) -> DataFrame:
    """Rows of the stations matching the given keys exactly (default: every station of CO)."""
    return flt.filter_station(observations(spark, root), state, site_name, site_id)


FILTER_STATION_SQL = f"SELECT {_ALL_OBS} FROM observations WHERE state = 'CO'"


def filter_dates_inclusive(spark: SparkSession, root: str, start: str = "2015-10-01", end: str = "2016-09-30") -> DataFrame:
    """Rows dated within [start, end]."""
    return flt.filter_dates_inclusive(observations(spark, root), start, end)


FILTER_DATES_INCLUSIVE_SQL = f"""
SELECT {_ALL_OBS} FROM observations WHERE date >= DATE '2015-10-01' AND date <= DATE '2016-09-30'
"""


def filter_dates_exclusive(spark: SparkSession, root: str, start: str = "2015-10-01", end: str = "2016-09-30") -> DataFrame:
    """Rows dated strictly between start and end."""
    return flt.filter_dates_exclusive(observations(spark, root), start, end)


FILTER_DATES_EXCLUSIVE_SQL = f"""
SELECT {_ALL_OBS} FROM observations WHERE date > DATE '2015-10-01' AND date < DATE '2016-09-30'
"""


def filter_years_exclusive(spark: SparkSession, root: str, lo: int = 2011, hi: int = 2015) -> DataFrame:
    """Rows whose calendar year lies strictly between lo and hi."""
    return flt.filter_years_exclusive(observations(spark, root), lo, hi)


FILTER_YEARS_EXCLUSIVE_SQL = f"""
SELECT {_ALL_OBS} FROM observations WHERE year(date) > 2011 AND year(date) < 2015
"""


def filter_positive(spark: SparkSession, root: str) -> DataFrame:
    """Rows with snow on the ground: SWE above zero."""
    return flt.filter_positive(observations(spark, root), SWE)


FILTER_POSITIVE_SQL = f"""
SELECT {_ALL_OBS} FROM observations
WHERE snow_water_equivalent_in_start_of_day_values > 0 AND NOT isnan(snow_water_equivalent_in_start_of_day_values)
"""


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no missing value in any column."""
    return flt.drop_incomplete(observations(spark, root))


DROP_INCOMPLETE_SQL = f"""
SELECT {_ALL_OBS} FROM observations
WHERE date IS NOT NULL AND site_id IS NOT NULL AND site_name IS NOT NULL AND state IS NOT NULL AND loaded_at IS NOT NULL
  AND snow_water_equivalent_in_start_of_day_values IS NOT NULL AND NOT isnan(snow_water_equivalent_in_start_of_day_values)
  AND precipitation_accumulation_in_start_of_day_values IS NOT NULL AND NOT isnan(precipitation_accumulation_in_start_of_day_values)
  AND air_temperature_maximum_degf IS NOT NULL AND NOT isnan(air_temperature_maximum_degf)
  AND air_temperature_minimum_degf IS NOT NULL AND NOT isnan(air_temperature_minimum_degf)
  AND air_temperature_average_degf IS NOT NULL AND NOT isnan(air_temperature_average_degf)
  AND precipitation_increment_in IS NOT NULL AND NOT isnan(precipitation_increment_in)
"""


def station_series(
    spark: SparkSession,
    root: str,
    lo: int = 2000,
    hi: int = 2015,
    state: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """SWE by date inside a year window that leaves out both end years.

    With ``state`` and a station ``label`` ('Name 123'), only that station, matched on
    all three keys; without them, every station. A label without a numeric id matches none.
    """
    rows = flt.filter_years_exclusive(observations(spark, root), lo, hi)
    if state is not None:
        if label is not None:
            name_text = label.rsplit(" ", 1)[0] if " " in label else label
            id_text = label.rsplit(" ", 1)[-1]
            rows = flt.filter_station(rows, state, name_text, int(id_text)) if id_text.isdecimal() else rows.limit(0)
        else:
            rows = flt.filter_station(rows, state)
    return rows.select(*STATION_KEYS, "date", F.col(SWE).alias("swe"))


STATION_SERIES_SQL = """
SELECT state, site_id, site_name, date, snow_water_equivalent_in_start_of_day_values AS swe
FROM observations WHERE date >= DATE '2001-01-01' AND date < DATE '2015-01-01'
"""


def compare_measures(
    spark: SparkSession,
    root: str,
    measure1: str = SWE,
    measure2: str = MEASURES["temp_avg"],
    start: str = "2005-01-01",
    end: str = "2015-01-01",
) -> DataFrame:
    """Two measures of each station side by side over an open date range, complete days only."""
    rows = flt.filter_dates_exclusive(observations(spark, root), start, end)
    rows = rows.select(*STATION_KEYS, "date", F.col(measure1).alias("value1"), F.col(measure2).alias("value2"))
    return flt.drop_incomplete(rows)


COMPARE_MEASURES_SQL = """
SELECT state, site_id, site_name, date,
       snow_water_equivalent_in_start_of_day_values AS value1, air_temperature_average_degf AS value2
FROM observations
WHERE date > DATE '2005-01-01' AND date < DATE '2015-01-01'
  AND snow_water_equivalent_in_start_of_day_values IS NOT NULL AND NOT isnan(snow_water_equivalent_in_start_of_day_values)
  AND air_temperature_average_degf IS NOT NULL AND NOT isnan(air_temperature_average_degf)
"""


# --- snowpack seasons ------------------------------------------------------------------


def water_year_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per station and water year: readings, the peak SWE and its first date, and the
    first and last day with snow on the ground (SWE above zero).

    One partial-plus-final aggregation: the peak and its earliest date come from a max
    over (swe, -day number), so no second pass or join is needed.
    """
    rows = observations(spark, root).select(
        *STATION_KEYS, "date", fd.water_year("date").alias("water_year"), F.col(SWE).alias("swe")
    ).filter(F.col("swe").isNotNull() & ~F.isnan("swe"))
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    snow = F.when(F.col("swe") > 0, F.col("date"))
    out = rows.groupBy(*STATION_KEYS, "water_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct(F.col("swe"), (-day).alias("neg_day"))).alias("_peak"),
        F.min(snow).alias("first_snow"),
        F.max(snow).alias("last_snow"),
    )
    return out.select(
        *STATION_KEYS,
        "water_year",
        "n",
        F.col("_peak.swe").alias("peak_swe"),
        F.date_add(F.lit("1970-01-01").cast("date"), -F.col("_peak.neg_day")).alias("peak_date"),
        "first_snow",
        "last_snow",
    )


WATER_YEAR_PEAKS_SQL = """
WITH r AS (
  SELECT state, site_id, site_name, date,
         CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year,
         snow_water_equivalent_in_start_of_day_values AS swe
  FROM observations
  WHERE snow_water_equivalent_in_start_of_day_values IS NOT NULL
    AND NOT isnan(snow_water_equivalent_in_start_of_day_values)
)
SELECT state, site_id, site_name, water_year, count(*) AS n, max(swe) AS peak_swe,
       min(date) FILTER (WHERE swe = m) AS peak_date,
       min(date) FILTER (WHERE swe > 0) AS first_snow, max(date) FILTER (WHERE swe > 0) AS last_snow
FROM (SELECT *, max(swe) OVER (PARTITION BY state, site_id, site_name, water_year) AS m FROM r)
GROUP BY state, site_id, site_name, water_year
"""
