"""Row filters. Bounds are literals, so they reach the Parquet scan as pushed filters.

The three range filters treat their bounds differently on purpose; keep them apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline.functions.dates import year_window


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def filter_station(
    df: DataFrame, state: str, site_name: str | None = None, site_id: int | None = None
) -> DataFrame:
    """Exact, case-sensitive equality on one, two or three station keys.

    Values are literals inside Column expressions, so names holding quotes are ordinary.
    """
    cond = F.col("state") == F.lit(state)
    if site_name is not None:
        cond = cond & (F.col("site_name") == F.lit(site_name))
    if site_id is not None:
        cond = cond & (F.col("site_id") == F.lit(int(site_id)))
    return df.filter(cond)


def filter_dates_inclusive(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    """``start <= date <= end``."""
    return df.filter(F.col(col).between(F.lit(_date(start)), F.lit(_date(end))))


def filter_dates_exclusive(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    """``start < date < end``."""
    return df.filter((F.col(col) > F.lit(_date(start))) & (F.col(col) < F.lit(_date(end))))


def filter_years_exclusive(df: DataFrame, lo: int, hi: int, col: str = "date") -> DataFrame:
    """``lo < year(date) < hi``: both end years are left out.

    Expressed as the date range [lo+1-01-01, hi-01-01) so the bounds push down.
    """
    start, end = year_window(lo, hi)
    return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Values above zero. NULL and NaN are dropped (Spark orders NaN above every number)."""
    c = F.col(col)
    return df.filter((c > 0) & ~F.isnan(c))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a row if any column is NULL (or NaN)."""
    return df.na.drop(how="any")


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is exactly the empty string; NULL is kept."""
    return df.filter(~F.col(col).eqNullSafe(""))


def slice_from(df: DataFrame, start, col: str = "ds") -> DataFrame:
    """Rows from ``start`` on, inclusive."""
    return df.filter(F.col(col) >= F.lit(_date(start)))


def find_station(labels: DataFrame, text: str, keys=("state",), order: str = "report_id", label: str = "label") -> DataFrame:
    """Per key, the first row (smallest ``order``) whose label contains ``text`` as a
    literal, case-sensitive substring, so '30' also matches '1030'.

    A min over (order, label) merges map-side; no group is gathered in one task.
    """
    hits = labels.filter(F.col(label).contains(text))
    first = hits.groupBy(*keys).agg(F.min(F.struct(order, label)).alias("_first"))
    return first.select(*keys, F.col(f"_first.{order}").alias(order), F.col(f"_first.{label}").alias(label))
