"""Queries over the county mortality panel and its map points: codes, labels, rate
bands, the map selection, totals and the per-county rate trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowline.functions import numbers as fn
from snowline.functions import text as ft
from snowline.operators import aggregates as agg
from snowline.operators import joins, ordering
from snowline.sources.files import read_csv_table
from snowline.sources.tables import county_panel, county_points


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"


def _pad(c: str) -> str:
    return f"CASE WHEN length(CAST({c} AS VARCHAR)) >= 5 THEN CAST({c} AS VARCHAR) ELSE lpad(CAST({c} AS VARCHAR), 5, '0') END"


_HOVER_TAIL = "CASE WHEN contains(hover, '<br>') THEN string_split(hover, '<br>')[-1] ELSE hover END"
_HOVER_CODE = f"CASE WHEN length({_HOVER_TAIL}) = 4 THEN '0' || {_HOVER_TAIL} ELSE {_HOVER_TAIL} END"


# Columns of the panel's CSV file by position; its first header cell is blank.
PANEL_CSV = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("state_name", "county")]
    + [T.StructField("county_code", T.LongType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ("deaths", "age_adjusted_rate")]
)


def load_county_panel(spark: SparkSession, path: str) -> DataFrame:
    """The county mortality panel from its CSV file, typed: code, label, year, deaths and rate.

    Every row is kept. Deaths and rates that are no plain number, such as suppressed ones, are NULL.
    """
    return read_csv_table(spark, path, PANEL_CSV).select(
        ft.zero_pad("county_code", 5).alias("code"), ft.region_label("state_name", "county").alias("label"), "year",
        fn.plain_number("deaths").alias("deaths"), fn.plain_number("age_adjusted_rate").alias("rate"),
    )


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and rate text as numbers; anything that is not a plain number is NULL."""
    return county_panel(spark, root).select(
        "county_code", "year", fn.plain_number("deaths").alias("deaths_value"),
        fn.plain_number("age_adjusted_rate").alias("rate_value"),
    )


COERCE_NUMERIC_SQL = f"""
SELECT county_code, year, {_num('deaths')} AS deaths_value, {_num('age_adjusted_rate')} AS rate_value FROM county_panel
"""


def region_label(spark: SparkSession, root: str) -> DataFrame:
    """County label: the panel's state name, a comma and a space, then the county."""
    return county_panel(spark, root).select("county_code", "year", ft.region_label("state_name", "county").alias("label"))


REGION_LABEL_SQL = "SELECT county_code, year, state_name || ', ' || county AS label FROM county_panel"


def code_from_label(spark: SparkSession, root: str) -> DataFrame:
    """County code from each map point's hover text (a lost leading zero put back)."""
    return county_points(spark, root).select("fips", "hover", ft.code_from_label("hover").alias("code"))


CODE_FROM_LABEL_SQL = f"SELECT fips, hover, {_HOVER_CODE} AS code FROM county_points"


def zero_pad(spark: SparkSession, root: str) -> DataFrame:
    """County codes left-padded with zeros to five characters, never shortened."""
    return county_points(spark, root).select("fips", ft.zero_pad("fips", 5).alias("code"))


ZERO_PAD_SQL = f"SELECT fips, {_pad('fips')} AS code FROM county_points"


def flagged_to_zero(spark: SparkSession, root: str) -> DataFrame:
    """Rate cells flagged unreliable (any case, anywhere in the cell) replaced by '0'."""
    return county_panel(spark, root).select("county_code", "year", fn.flagged_to_zero("age_adjusted_rate").alias("rate"))


FLAGGED_TO_ZERO_SQL = """
SELECT county_code, year, CASE WHEN contains(lower(age_adjusted_rate), 'unreliable') THEN '0' ELSE age_adjusted_rate END AS rate
FROM county_panel
"""


def rate_band(spark: SparkSession, root: str) -> DataFrame:
    """Each county-year rate mapped to one of 16 legend bands."""
    rate = fn.plain_number("age_adjusted_rate")
    return county_panel(spark, root).select("county_code", "year", rate.alias("rate"), fn.rate_band(rate).alias("band"))


RATE_BAND_SQL = f"""WITH r AS (SELECT county_code, year, {_num('age_adjusted_rate')} AS rate FROM county_panel),
k AS (SELECT *, least(greatest(CAST(ceil(rate / 2) AS INTEGER), 1), 16) AS k FROM r)
SELECT county_code, year, rate,
       CASE WHEN rate IS NULL THEN NULL WHEN k = 1 THEN '0-2' WHEN k = 16 THEN '>30'
            ELSE CAST(2 * (k - 1) AS VARCHAR) || '.1-' || CAST(2 * k AS VARCHAR) END AS band
FROM k
"""


def select_regions(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows whose county code is one of the map points' codes."""
    return joins.select_regions(county_panel(spark, root), county_points(spark, root), "county_code", "fips")


SELECT_REGIONS_SQL = "SELECT * FROM county_panel WHERE county_code IN (SELECT fips FROM county_points)"


def selected_panel(panel: DataFrame, points: DataFrame) -> DataFrame:
    """Panel rows of the counties selected on the map, with their code and label.

    Point codes come from the hover text; panel codes are the county codes padded to
    five digits; the match is a semi-join, so panel rows are never multiplied.
    """
    coded = panel.withColumn("code", ft.zero_pad("county_code", 5)).withColumn(
        "label", ft.region_label("state_name", "county")
    )
    selection = points.select(ft.code_from_label("hover").alias("sel_code"))
    return joins.select_regions(coded, selection, "code", "sel_code")


_SELECTED_SQL = f"""sel AS (SELECT {_HOVER_CODE} AS code FROM county_points),
panel AS (SELECT *, {_pad('county_code')} AS code, state_name || ', ' || county AS label FROM county_panel
          WHERE {_pad('county_code')} IN (SELECT code FROM sel))"""


def _totals(spark: SparkSession, root: str) -> DataFrame:
    rows = selected_panel(county_panel(spark, root), county_points(spark, root))
    return agg.region_totals(rows.withColumn("deaths_value", fn.plain_number("deaths")), "label", "deaths_value")


def region_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total deaths over all years per selected county label; positive totals kept."""
    return _totals(spark, root).select("label", "total")


REGION_TOTALS_SQL = f"""WITH {_SELECTED_SQL}
SELECT label, sum({_num('deaths')}) AS total FROM panel GROUP BY label HAVING sum({_num('deaths')}) > 0
"""


def county_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and age-adjusted rate of each selected county in each single year: one row per
    measure with a positive total. Rates flagged unreliable count as 0."""
    rows = selected_panel(county_panel(spark, root), county_points(spark, root)).select(
        "label", "year", fn.plain_number("deaths").alias("deaths"), fn.plain_number(fn.flagged_to_zero("age_adjusted_rate")).alias("rate")
    )
    return agg.region_totals(rows.unpivot(["label", "year"], ["deaths", "rate"], "measure", "value"), ["label", "year", "measure"], "value")


_RATE_SQL = "CASE WHEN contains(lower(age_adjusted_rate), 'unreliable') THEN '0' ELSE age_adjusted_rate END"
COUNTY_YEAR_TOTALS_SQL = f"""WITH {_SELECTED_SQL}, measures AS (
  SELECT label, year, 'deaths' AS measure, {_num('deaths')} AS value FROM panel
  UNION ALL SELECT label, year, 'rate', {_num(_RATE_SQL)} FROM panel
)
SELECT label, year, measure, sum(value) AS total FROM measures GROUP BY ALL HAVING sum(value) > 0
"""


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """County death totals ordered from smallest to largest, missing last, as a position."""
    return ordering.rank_position(_totals(spark, root), "total").select(
        "label", "total", F.col("position").cast("long").alias("position")
    )


SORT_ROWS_SQL = f"""WITH t AS ({REGION_TOTALS_SQL})
SELECT label, total, rank() OVER (ORDER BY total ASC NULLS LAST) AS position FROM t
"""


def _county_groups(spark: SparkSession, root: str) -> DataFrame:
    rows = selected_panel(county_panel(spark, root), county_points(spark, root))
    return rows.groupBy("code", "label").agg(F.min("year").alias("first_year"))


def limit_series(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """The first 500 selected counties by first year, then label, then code, with the
    number of counties selected before the cut."""
    kept = ordering.limit_series(_county_groups(spark, root), ["first_year", "label", "code"], n)
    return kept.select("code", "label", F.col("first_year").cast("int").alias("first_year"), "n_selected")


LIMIT_SERIES_SQL = f"""WITH {_SELECTED_SQL}, g AS (
  SELECT code, label, min(year) AS first_year FROM panel GROUP BY code, label
)
SELECT code, label, first_year, (SELECT count(*) FROM g) AS n_selected
FROM g ORDER BY first_year, label COLLATE C, code COLLATE C LIMIT 500
"""


def region_trends(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """Age-adjusted rate by year for the counties selected on the map, at most 500.

    Cells flagged unreliable count as 0; other non-numbers are NULL.
    """
    panel = county_panel(spark, root)
    rows = selected_panel(panel, county_points(spark, root))
    kept = ordering.limit_series(_county_groups(spark, root), ["first_year", "label", "code"], n).select("code", "label")
    trend = rows.join(kept, ["code", "label"], "left_semi")
    return trend.select(
        "code", "label", "year", fn.plain_number(fn.flagged_to_zero("age_adjusted_rate")).alias("rate")
    )


REGION_TRENDS_SQL = f"""WITH {_SELECTED_SQL}, g AS (
  SELECT code, label, min(year) AS first_year FROM panel GROUP BY code, label
), kept AS (SELECT code, label FROM g ORDER BY first_year, label COLLATE C, code COLLATE C LIMIT 500)
SELECT code, label, year,
       {_num(_RATE_SQL)} AS rate
FROM panel WHERE (code, label) IN (SELECT (code, label) FROM kept)
"""
