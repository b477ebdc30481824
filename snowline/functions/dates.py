"""Column expressions for dates, water years and display labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from snowline.functions.text import _col, strip_ws

# English month names, January first: 'YYYY-MonthName' start dates use them.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

# Two-digit years from this value up mean 19xx; lower values mean 20xx.
CENTURY_PIVOT = 69


def _iso_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), month, F.lit("-"), day)
    return text.try_cast("date")


def parse_date(c: Column | str) -> Column:
    """Report date text: 'YYYY-MM-DD' or 'MM/DD/YY' (69-99 -> 19YY, else 20YY).

    Surrounding white space is ignored; other text or an impossible date gives NULL.
    The shape is checked first, so the cast to a date only sees 'YYYY-MM-DD'.
    """
    text = strip_ws(c)
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    yy = F.substring(text, 7, 2).cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    us = F.when(
        text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"),
        _iso_date(year, F.substring(text, 1, 2), F.substring(text, 4, 2)),
    )
    return F.coalesce(iso, us)


def parse_year_month(c: Column | str) -> Column:
    """'1980-October' (month name in any case) to the first day of that month, else NULL."""
    c = _col(c)
    pattern = r"^([0-9]{4})-([A-Za-z]+)$"
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(F.regexp_extract(c, pattern, 2))
    )
    year = F.regexp_extract(c, pattern, 1).cast("int")
    return F.when(c.rlike(pattern) & (month > 0), _iso_date(year, F.lpad(month.cast("string"), 2, "0"), F.lit("01")))


def water_year(c: Column | str) -> Column:
    """Water year of a date: October to September, named by the year it ends in."""
    c = _col(c)
    return (F.year(c) + F.when(F.month(c) >= 10, 1).otherwise(0)).cast("int")


def water_year_bounds(lo: Column | str | int, hi: Column | str | int) -> tuple[Column, Column]:
    """(1 October of ``lo``, 30 September of ``hi``); equal years give an empty range."""
    lo_c = F.lit(lo) if isinstance(lo, int) else _col(lo)
    hi_c = F.lit(hi) if isinstance(hi, int) else _col(hi)
    return F.make_date(lo_c, F.lit(10), F.lit(1)), F.make_date(hi_c, F.lit(9), F.lit(30))


def water_year_dates(lo: int, hi: int) -> tuple[dt.date, dt.date]:
    """Python twin of :func:`water_year_bounds`, for filters that push down to the scan."""
    return dt.date(lo, 10, 1), dt.date(hi, 9, 30)


def year_window(lo: int, hi: int) -> tuple[dt.date, dt.date]:
    """Half-open date bounds [lo+1-01-01, hi-01-01) for years strictly between lo and hi.

    Date bounds push down to Parquet; ``year(date)`` comparisons do not.
    """
    return dt.date(lo + 1, 1, 1), dt.date(hi, 1, 1)


def date_label_full(c: Column | str) -> Column:
    return F.date_format(_col(c), "MM/dd/yyyy")


def date_label_day(c: Column | str) -> Column:
    return F.date_format(_col(c), "MM/dd")
