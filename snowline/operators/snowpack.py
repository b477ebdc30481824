"""Questions about the snowpack of many years, over the current readings of every station.

A station is (state, site_id): its name may change from load to load. All work is grouped by
station, and a station has at most one reading a day.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowline.functions.dates import water_year
from snowline.functions.numbers import nan_to_null, plain_number
from snowline.operators.series import by_series
from snowline.schemas import MEASURE_COLUMNS, MEASURES, SWE
from snowline.session import ROWS_A_TASK, kept, spread, tasks_for
from snowline.sources.merged import MERGE_KEYS, current_rows

STATION = ["state", "site_id"]


def current_readings(observations: DataFrame) -> DataFrame:
    """(state, site_id, date, swe): the reading in force of each day that has one."""
    return current_rows(observations).select(*STATION, "date", nan_to_null(SWE).alias("swe")).where("swe IS NOT NULL")


def percent_of_normal(readings: DataFrame, digits: int = 6) -> DataFrame:
    """Per state and date, the snowpack as a percentage of what is normal for the calendar day.

    A station's normal is the median of its readings on that month and day over all years. Only
    stations with a reading on the date count, on both sides, so that missing ones don't
    lower the percentage. ``percent`` is NULL where nothing is normal.
    """
    calendar_day = Window.partitionBy(*STATION, F.month("date"), F.dayofmonth("date"))
    known = readings.withColumn("normal", F.median("swe").over(calendar_day))
    total = lambda c: F.round(F.sum(c), digits).alias(c)
    days = known.groupBy("state", "date").agg(F.count("*").alias("stations"), total("swe"), total("normal"))
    return days.withColumn("percent", F.when(F.col("normal") > 0, 100 * F.col("swe") / F.col("normal")))


# --- trends over the years -------------------------------------------------------------


def trend_of(years: np.ndarray, values: np.ndarray) -> tuple[float, int, float]:
    """Theil-Sen slope, Mann-Kendall statistic and its two-sided p-value, ties corrected."""
    early, late = np.triu_indices(years.size, 1)
    change = values[late] - values[early]
    s = int(np.sign(change).sum())
    n, ties = years.size, np.unique(values, return_counts=True)[1]
    variance = (n * (n - 1) * (2 * n + 5) - int((ties * (ties - 1) * (2 * ties + 5)).sum())) / 18
    p = math.erfc((abs(s) - 1) / math.sqrt(2 * variance)) if s else 1.0
    return float(np.median(change / (years[late] - years[early]))), s, round(p, 6)


def first_of_month_trends(readings: DataFrame, min_years: int = 10) -> DataFrame:
    """Whether each station's snowpack on the first day of each month has grown or shrunk.

    One value a year; months with fewer than ``min_years`` values give no row. ``slope`` is the
    median change per year over all pairs of years, which single odd years hardly move, and
    ``p_value`` tells how likely a series without a trend shows as many rises or falls.
    """

    def trends(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for month, own in pdf.sort_values("year").groupby("month"):
            if len(own) >= min_years:
                rows.append((*pdf[STATION].iloc[0], month, len(own), *trend_of(own["year"].to_numpy(float), own["swe"].to_numpy())))
        return pd.DataFrame(rows, columns=[*STATION, "month", "years", "slope", "s", "p_value"])

    firsts = readings.where(F.dayofmonth("date") == 1).select(*STATION, F.month("date").alias("month"), F.year("date").alias("year"), "swe")
    schema = "state string, site_id long, month int, years long, slope double, s long, p_value double"
    return by_series(firsts, STATION).groupBy(*STATION).applyInPandas(trends, schema)


# --- seasons that ran alike ---------------------------------------------------------------


def similar_seasons(readings: DataFrame, nearest: int = 5, min_days: int = 90, partitions: int | None = None) -> DataFrame:
    """For each station and water year, the ``nearest`` other water years by the root mean
    squared difference of their readings on the same calendar days.

    Pairs with fewer than ``min_days`` common days don't count. Equal distances (to six
    decimals) put the later year first.
    """

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        seasons = pdf.pivot(index="water_year", columns="day", values="swe").sort_index(ascending=False)
        years, swe, rows = seasons.index.to_numpy(), seasons.to_numpy(), []
        for at, year in enumerate(years):
            gap = swe - swe[at]
            days = np.isfinite(gap).sum(axis=1)
            distance = np.round(np.sqrt(np.nansum(gap * gap, axis=1) / np.maximum(days, 1)), 6)
            others = [i for i in np.argsort(distance, kind="stable") if i != at and days[i] >= min_days][:nearest]
            rows += [(*pdf[STATION].iloc[0], year, rank, years[i], days[i], distance[i]) for rank, i in enumerate(others, 1)]
        return pd.DataFrame(rows, columns=[*STATION, "water_year", "rank", "similar_year", "days", "distance"])

    days = readings.select(*STATION, water_year("date").alias("water_year"), (F.month("date") * 100 + F.dayofmonth("date")).alias("day"), "swe")
    schema = "state string, site_id long, water_year int, rank int, similar_year int, days long, distance double"
    return by_series(days, STATION, partitions).groupBy(*STATION).applyInPandas(compare, schema)


# --- checks and history -------------------------------------------------------------------

SPIKE_INCHES = 10


def suspect_readings(observations: DataFrame) -> DataFrame:
    """(state, site_id, date, check): current readings that can't be right, one row per failed check.

    * ``negative``: snow water equivalent or precipitation below 0;
    * ``temperature``: the minimum above the maximum, or the average outside the two;
    * ``accumulation``: less precipitation so far than earlier in the same water year;
    * ``spike``: snow water equivalent over 10 inches above, or below, both neighbouring readings.

    Missing values never fail a check.
    """
    rows = current_rows(observations).select(*STATION, "date", *[nan_to_null(column).alias(name) for name, column in MEASURES.items()])
    by_day = Window.partitionBy(*STATION).orderBy("date")
    earlier = (Window.unboundedPreceding, -1)
    before = F.last("swe", ignorenulls=True).over(by_day.rowsBetween(*earlier))
    after = F.last("swe", ignorenulls=True).over(Window.partitionBy(*STATION).orderBy(F.desc("date")).rowsBetween(*earlier))
    so_far = F.last("precip_accum", ignorenulls=True).over(Window.partitionBy(*STATION, water_year("date")).orderBy("date").rowsBetween(*earlier))
    rise, fall = (F.round(F.col("swe") - other, 6) for other in (before, after))
    checks = {
        "negative": (F.col("swe") < 0) | (F.col("precip_accum") < 0) | (F.col("precip_incr") < 0),
        "temperature": (F.col("temp_min") > F.col("temp_max")) | (F.col("temp_avg") < F.col("temp_min")) | (F.col("temp_avg") > F.col("temp_max")),
        "accumulation": F.col("precip_accum") < so_far,
        "spike": ((rise > SPIKE_INCHES) & (fall > SPIKE_INCHES)) | ((rise < -SPIKE_INCHES) & (fall < -SPIKE_INCHES)),
    }
    failed = rows.select(*STATION, "date", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in checks.items()])).alias("failed"))
    return failed.select(*STATION, "date", F.explode("failed").alias("check"))


def reading_history(observations: DataFrame) -> DataFrame:
    """Every version of each station day, and from when (``valid_from``, included) to when
    (``valid_to``, excluded; NULL for the current one) it was the one in force.

    Loads that change nothing make no version. Rows in force at any time ``t`` are those with
    ``valid_from <= t`` and no ``valid_to`` up to it.
    """
    values = ["site_name", *MEASURE_COLUMNS]
    loads = Window.partitionBy(*MERGE_KEYS).orderBy("loaded_at")
    loaded = observations.withColumn("valid_from", F.col("loaded_at"))
    versions = current_rows(loaded, [*MERGE_KEYS, "valid_from"]).withColumn("_values", F.struct(*values))
    changed = versions.withColumn("_before", F.lag("_values").over(loads)).where("_before IS NULL OR NOT _before <=> _values")
    return changed.select(*MERGE_KEYS, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(loads).alias("valid_to"), *values)


# --- gaps filled from nearby stations -------------------------------------------------------


def station_places(locations: DataFrame) -> DataFrame:
    """(state, site_id, lat, lon) of the location rows whose name ends in an id in parentheses;
    of several places of a station, the southernmost, then westernmost."""
    site = F.regexp_extract("site_name", r"\((-?[0-9]+)\)$", 1).try_cast("bigint")
    rows = locations.select("state", site.alias("site_id"), plain_number("lat").alias("lat"), plain_number("lon").alias("lon")).dropna()
    place = F.min(F.struct("lat", "lon")).alias("place")
    return rows.groupBy(*STATION).agg(place).select(*STATION, "place.lat", "place.lon")


def nearest_stations(places: DataFrame, nearest: int = 5) -> DataFrame:
    """(state, site_id, rank, near_state, near_id): each place's ``nearest`` others by
    great-circle distance; equal distances go by site id, then state.

    Every task compares its stations with the list of all places, which holds a few dozen
    bytes for each station ever built.
    """
    listed = places.toPandas().sort_values(["site_id", "state"]).reset_index(drop=True)
    north, east = np.radians(listed["lat"].to_numpy(float)), np.radians(listed["lon"].to_numpy(float))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for state, site_id, lat, lon in batch.itertuples(index=False):
                half = np.sin((north - math.radians(lat)) / 2) ** 2 + math.cos(math.radians(lat)) * np.cos(north) * np.sin((east - math.radians(lon)) / 2) ** 2
                order = [i for i in np.argsort(half, kind="stable")[: nearest + 1] if (listed["state"][i], listed["site_id"][i]) != (state, site_id)]
                rows += [(state, site_id, rank, listed["state"][i], listed["site_id"][i]) for rank, i in enumerate(order[:nearest])]
            yield pd.DataFrame(rows, columns=["state", "site_id", "rank", "near_state", "near_id"])

    return places.select(*STATION, "lat", "lon").mapInPandas(find, "state string, site_id long, rank int, near_state string, near_id long")


def fill_from_neighbours(readings: DataFrame, places: DataFrame, nearest: int = 5) -> DataFrame:
    """Estimates for the days without a reading between each station's first and last one.

    Each of the ``nearest`` stations (with readings and a place) has a factor: how much snow
    this station has, on the days when both report, for an inch over there. ``swe`` is the mean
    of their readings of the day, each times its factor, and ``used`` their number; without any
    it is NULL. A day's values are brought together by one shuffle on station and day.
    """
    spans = readings.groupBy(*STATION).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    near = nearest_stations(places.join(spans, STATION, "left_semi"), nearest)
    # A few bytes a station become thousands of days, so adaptive execution must not merge these tasks.
    days = by_series(spans, STATION, tasks_for(readings)).select(*STATION, F.explode(F.sequence("first", "last")).alias("date"))
    own = readings.select(*STATION, "date", F.col("swe").alias("own"))
    theirs = readings.select(F.col("state").alias("near_state"), F.col("site_id").alias("near_id"), "date", "swe")
    theirs = spread(theirs, ["near_state", "near_id"]).join(near, ["near_state", "near_id"])
    together = days.unionByName(own, allowMissingColumns=True).unionByName(theirs.select(*STATION, "date", "rank", "swe"), allowMissingColumns=True)
    together = by_series(together, [*STATION, "date"], tasks_for(readings, ROWS_A_TASK // (nearest + 1)))
    ranks = range(nearest)
    by_day = together.groupBy(*STATION, "date").agg(F.max("own").alias("own"), *[F.max(F.when(F.col("rank") == n, F.col("swe"))).alias(f"near{n}") for n in ranks])
    by_day = kept(by_day, "neighbouring-readings")

    def factor(near: str) -> Column:
        both = F.col("own").isNotNull() & F.col(near).isNotNull()
        theirs = F.avg(F.when(both, F.col(near)))
        return F.when(theirs > 0, F.avg(F.when(both, F.col("own"))) / theirs)

    factors = by_day.groupBy(*STATION).agg(*[factor(f"near{n}").alias(f"factor{n}") for n in ranks])
    estimates = F.array_compact(F.array(*[F.col(f"near{n}") * F.col(f"factor{n}") for n in ranks]))
    gaps = spread(by_day.where("own IS NULL"), STATION).join(factors, STATION).join(spans, STATION).where("date BETWEEN first AND last")
    found = gaps.select(*STATION, "date", estimates.alias("estimates")).withColumn("used", F.size("estimates"))
    mean = F.aggregate("estimates", F.lit(0.0), lambda total, value: total + value) / F.col("used")
    return found.select(*STATION, "date", "used", F.when(F.col("used") > 0, F.greatest(mean, F.lit(0.0))).alias("swe"))
