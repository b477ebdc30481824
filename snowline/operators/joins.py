"""Joins between observations, forecasts, locations and county selections.

No join here enumerates pairs inside a group: the substring match of station ids to
location names is turned into an equi-join on candidate ids taken from each name.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowline.schemas import STATION_KEYS

# Longest decimal text of a 64-bit integer, sign included.
_MAX_ID_CHARS = 20


def attach_forecast(
    obs: DataFrame, forecast: DataFrame, keys: Sequence[str] = STATION_KEYS, time: str = "date"
) -> DataFrame:
    """Forecast columns beside observations, matched on station and date.

    A full outer join: dates only one side has keep their own date (future forecast
    days included), and nothing is matched by row position.
    """
    return obs.join(forecast, [*keys, time], "full")


def align_predictions(
    actual: DataFrame, predicted: DataFrame, keys: Sequence[str] = STATION_KEYS, time: str = "date"
) -> DataFrame:
    """Pairs of truth and prediction on station and date, with ``error = predicted - actual``."""
    paired = actual.join(predicted, [*keys, time], "inner")
    return paired.withColumn("error", F.col("predicted") - F.col("actual"))


def id_candidates(text_col: str) -> F.Column:
    """Every integer whose decimal text occurs in ``text_col``, as an array of longs.

    Each maximal run of digits (with an optional leading minus) contributes all of its
    substrings that read as integers, so the list is bounded by the text's length.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(r"(-?[0-9]+)"), 1)
    pieces = F.flatten(
        F.transform(
            runs,
            lambda r: F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.length(r)),
                    lambda s: F.transform(
                        F.sequence(F.lit(1), F.least(F.lit(_MAX_ID_CHARS), F.length(r) - s + 1)),
                        lambda n: F.substring(r, s, n),
                    ),
                )
            ),
        )
    )
    valid = F.filter(pieces, lambda p: p.rlike(r"^-?(0|[1-9][0-9]*)$"))
    return F.array_distinct(F.transform(valid, lambda p: p.try_cast("bigint")))


def find_differences(reported: DataFrame, stored: DataFrame, keys: Sequence[str], values: Sequence[str], latest: str) -> DataFrame:
    """Reported keys that the stored rows lack (status 'missing') or hold with other values
    ('changed', with the number of ``differing`` values).

    Of each key's stored rows only those with the highest ``latest`` count. Two NULLs agree, as
    do equal numbers. Where several rows share a key, the two that differ least are compared;
    equal rows are reduced to one before the join.
    """
    newest = Window.partitionBy(*keys)
    versions = stored.groupBy(*keys, *values).agg(F.max(latest).alias("_at"))
    versions = versions.withColumn("_newest", F.max("_at").over(newest)).where(F.col("_at").eqNullSafe(F.col("_newest")))
    held = versions.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.struct(*values).alias("_held"))
    same_key = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    pairs = reported.select(*keys, *values).distinct().join(held, same_key, "left")
    unequal = sum((F.when(F.col(v).eqNullSafe(F.col("_held")[v]), 0).otherwise(1) for v in values), F.lit(0))
    found = pairs.groupBy(*keys).agg(F.min(F.when(F.col("_held").isNotNull(), unequal)).alias("differing"))
    status = F.when(F.col("differing").isNull(), "missing").otherwise("changed")
    return found.where("differing IS NULL OR differing > 0").select(*keys, status.alias("status"), "differing")


def locate_stations(
    stations: DataFrame,
    locations: DataFrame,
    location_name: str = "site_name",
    extra: Sequence[str] = ("lat", "lon", "elev"),
) -> DataFrame:
    """Location rows of the same state whose name holds both the station's name and its
    decimal id as literal, case-sensitive substrings.

    Candidate ids are read out of each location name and equi-joined with station ids
    on (state, id); the name test then runs only on those few pairs.
    """
    locs = locations.select(
        "state",
        F.col(location_name).alias("location_name"),
        *extra,
        F.explode(id_candidates(location_name)).alias("_cand"),
    ).filter(F.col("_cand").isNotNull())
    matched = stations.join(
        locs,
        (stations["state"] == locs["state"]) & (stations["site_id"] == locs["_cand"]),
        "inner",
    )
    cond = F.col("location_name").contains(stations["site_name"]) & F.col("location_name").contains(
        stations["site_id"].cast("string")
    )
    return matched.filter(cond).select(
        stations["state"], stations["site_id"], stations["site_name"], "location_name", *extra
    )


def select_regions(panel: DataFrame, selection: DataFrame, panel_code: str, selection_code: str) -> DataFrame:
    """Panel rows whose code is in the selection, each kept as often as in the panel.

    A left semi-join: duplicates in the selection never multiply panel rows.
    """
    sel = selection.select(F.col(selection_code).alias("_code"))
    return panel.join(sel, panel[panel_code] == sel["_code"], "left_semi")
