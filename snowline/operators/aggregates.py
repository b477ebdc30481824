"""Aggregations. Every one runs as partial (map-side) plus final hash aggregation, so
repeated rows and hot keys collapse before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowline.functions.numbers import nan_to_null, plain_number, round_half_even


def list_states(df: DataFrame) -> DataFrame:
    return df.select("state").distinct()


def list_stations(df: DataFrame, keys: Sequence[str] = ("state", "site_id", "site_name")) -> DataFrame:
    return df.select(*keys).distinct()


def list_years(df: DataFrame, keys: Sequence[str], col: str = "date") -> DataFrame:
    """Each year with data per key, with the key's first and last such year.

    The distinct years are at most a few hundred per station, so the window over them
    is small whatever the size of the input.
    """
    years = df.select(*keys, F.year(col).alias("year")).distinct()
    w = Window.partitionBy(*keys)
    return years.withColumn("first_year", F.min("year").over(w)).withColumn(
        "last_year", F.max("year").over(w)
    )


def date_extent(df: DataFrame, keys: Sequence[str], col: str = "date", start=None, end=None) -> DataFrame:
    """First and last date per key, optionally from ``start`` and up to ``end`` (both included)."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("date"))
    return df.groupBy(*keys).agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"))


def year_pair_extents(df: DataFrame, keys: Sequence[str], col: str = "date") -> DataFrame:
    """First and last date per key from 1 October of year ``lo`` to 30 September of year ``hi``,
    for every two calendar years that have dates; pairs without a date in between give no row.

    The table is read once, for the extents of each year's parts before and from October. The
    first date of a pair is then that of its first part that isn't empty, so rows are never
    joined to pairs.
    """
    autumn = F.month(col) >= 10
    parts = {"early": F.when(~autumn, F.col(col)), "late": F.when(autumn, F.col(col))}
    extents = [f(date).alias(f"{part}_{name}") for part, date in parts.items() for name, f in (("first", F.min), ("last", F.max))]
    by_year = df.where(F.col(col).isNotNull()).groupBy(*keys, F.year(col).alias("year")).agg(*extents)
    years = by_year.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("year", *[f"{p}_{n}" for p in parts for n in ("first", "last")]))).alias("years"))
    lows = years.select("*", F.posexplode("years").alias("i", "low"))
    pairs = lows.select("*", F.posexplode("years").alias("j", "high")).where("j > i")
    after, before = F.get("years", F.col("i") + 1), F.get("years", F.col("j") - 1)
    between = F.col("j") > F.col("i") + 1
    first = F.coalesce("low.late_first", F.when(between, F.coalesce(after["early_first"], after["late_first"])), "high.early_first")
    last = F.coalesce("high.early_last", F.when(between, F.coalesce(before["late_last"], before["early_last"])), "low.late_last")
    found = pairs.select(*keys, F.col("low.year").alias("lo"), F.col("high.year").alias("hi"), first.alias("first_date"), last.alias("last_date"))
    return found.where("first_date IS NOT NULL")


def value_extent(df: DataFrame, keys: Sequence[str], col: str, prefix: str = "") -> DataFrame:
    """Smallest and largest value per key (NULL when the key has none)."""
    return df.groupBy(*keys).agg(
        F.min(col).alias(f"min_{prefix}"), F.max(col).alias(f"max_{prefix}")
    )


def location_centroid(locations: DataFrame, keys: Sequence[str] = ("state",)) -> DataFrame:
    """Plain mean of latitude and longitude per key; text coordinates are parsed first."""
    return locations.groupBy(*keys).agg(
        F.avg(plain_number("lat")).alias("centre_lat"),
        F.avg(plain_number("lon")).alias("centre_lon"),
    )


def eligible_series(series: DataFrame, keys: Sequence[str], min_obs: int = 10, value: str = "y") -> DataFrame:
    """Keys whose series has at least ``min_obs`` non-missing values, with that count."""
    counts = series.groupBy(*keys).agg(F.count(value).alias("n"))
    return counts.filter(F.col("n") >= min_obs)


def _nice_width(span_per_bin):
    """Smallest 1, 2 or 5 times a power of ten that is >= the given positive value."""
    e = F.floor(F.log10(span_per_bin))
    base = F.pow(F.lit(10.0), e)
    return (
        F.when(base >= span_per_bin, base)
        .when(base * 2 >= span_per_bin, base * 2)
        .when(base * 5 >= span_per_bin, base * 5)
        .otherwise(base * 10)
    )


def probability_histogram(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    width: float | None = None,
    bins: int = 50,
) -> DataFrame:
    """Share of values per half-open bin ``[k*width, (k+1)*width)``, per key.

    ``n / total`` per bin, so the shares of a key sum to 1 (not a density). Without a
    width, each key gets (max - min) / bins rounded up to 1, 2 or 5 times a power of ten,
    or 1 when all its values are equal.

    Every shuffle carries aggregates only: with an automatic width, equal values are
    counted first, with map-side combining; the extent of a key and then its bins come from
    those counts. The final shares run over the binned counts, whose number per key is
    bounded by the bin count.
    """
    keys = list(keys)
    values = df.select(*keys, nan_to_null(col).alias("v")).filter(F.col("v").isNotNull())
    if width is not None:
        binned = values.groupBy(*keys, (F.floor(F.col("v") / width) * F.lit(float(width))).alias("bin_start")).agg(
            F.count(F.lit(1)).alias("n")
        ).withColumn("width", F.lit(float(width)))
    else:
        counts = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("n"))
        extent = counts.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
        extent = extent.withColumn(
            "width",
            F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(
                _nice_width((F.col("hi") - F.col("lo")) / F.lit(float(bins)))
            ),
        ).select(*keys, "width")
        binned = (
            counts.join(extent, keys)
            .groupBy(*keys, "width", (F.floor(F.col("v") / F.col("width")) * F.col("width")).alias("bin_start"))
            .agg(F.sum("n").alias("n"))
        )
    total = F.sum("n").over(Window.partitionBy(*keys))
    return binned.withColumn("probability", F.col("n") / total)


def forecast_error(aligned: DataFrame, keys: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """MSE and RMSE over pairs where both sides are present, each rounded half-even to
    2 decimals; RMSE is the root of the unrounded MSE."""
    pairs = aligned.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err = F.col(predicted) - F.col(actual)
    raw = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("_mse"))
    return raw.select(
        *keys,
        "n",
        round_half_even("_mse", 2).alias("mse"),
        round_half_even(F.sqrt("_mse"), 2).alias("rmse"),
    )


def region_totals(panel: DataFrame, label: str | Sequence[str], value: str, year: int | None = None) -> DataFrame:
    """Sum of a numeric column per label (or several columns), optionally for one year; totals above 0 kept."""
    if year is not None:
        panel = panel.filter(F.col("year") == F.lit(year))
    labels = [label] if isinstance(label, str) else label
    totals = panel.groupBy(*labels).agg(F.sum(value).alias("total"))
    return totals.filter(F.col("total") > 0)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Exact count plus approximate quantiles per key.

    Greenwald-Khanna sketches merge map-side, so no group is gathered in one place; the
    rank error is at most 1/accuracy of the group size.
    """
    qs = F.percentile_approx(col, list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(F.count(col).alias("n"), qs.alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
