"""Cleaning and projections: names, missing-value tokens, numeric casts, location typing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.functions.dates import parse_year_month
from snowline.functions.numbers import plain_number, strict_number


def normalized_name(raw: str) -> str:
    """Python twin of :func:`snowline.functions.text.normalize_name` for DataFrame columns."""
    return raw.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column: stripped, lower-cased, spaces to '_', parentheses removed."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def sentinels_to_null(c: Column | str, tokens: Iterable[str] = ("nan",)) -> Column:
    """A cell exactly equal to a token (case-sensitive, untrimmed) becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(list(tokens)), c)


def cast_measures(cells: DataFrame, value: str = "value", where: Column | None = None) -> DataFrame:
    """Strict numeric cast of a text column into ``number``: NULL or blank is NULL, and
    any other non-number fails the job with an error naming the cell."""
    return cells.withColumn("number", strict_number(value, where)).drop(value)


def coerce_numeric(df: DataFrame, cols: Sequence[str], suffix: str = "_value") -> DataFrame:
    """Lenient numeric parse of text columns: anything that is not a number is NULL."""
    return df.select("*", *[plain_number(c).alias(f"{c}{suffix}") for c in cols])


def select_measures(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] | None = None,
    keys: Sequence[str] = ("state", "site_id", "site_name", "date"),
) -> DataFrame:
    """Keep the key columns plus only ``keep`` measures, or drop the ``drop`` measures."""
    if keep is not None:
        return df.select(*keys, *keep)
    return df.drop(*(drop or ()))


def relabel_columns(df: DataFrame, prefix: str | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Prefix every column name, or rename some columns (e.g. ``ds`` to ``Date``)."""
    if names:
        df = df.withColumnsRenamed(names)
    if prefix:
        df = df.toDF(*[f"{prefix}{c}" for c in df.columns])
    return df


def clean_locations(locations: DataFrame) -> DataFrame:
    """Typed station locations: ``start`` from 'YYYY-MonthName' to a date, coordinates
    and elevation from trimmed text to numbers (empty is NULL); text columns unchanged,
    NULL kept as NULL; the ``ts`` count column dropped."""
    return locations.select(
        "ntwk",
        "state",
        "site_name",
        parse_year_month("start").alias("start"),
        plain_number("lat").alias("lat"),
        plain_number("lon").alias("lon"),
        plain_number("elev").alias("elev"),
        "county",
        "huc",
    )
