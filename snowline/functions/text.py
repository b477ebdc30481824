"""Column expressions for names, labels and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from both ends of cells and names: space, tab, LF, CR, FF, VT.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, CR and LF too, unlike plain ``trim``)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def normalize_name(c: Column | str) -> Column:
    """Header text to a column name: stripped, lower-cased, spaces to ``_``, no parentheses.

    ``Air Temperature Maximum (degF)`` becomes ``air_temperature_maximum_degf``.
    """
    return F.translate(F.lower(strip_ws(c)), " ()", "_")


def station_label(name: Column | str, site_id: Column | str) -> Column:
    """Display label of a station: its name, a space, then its id."""
    return F.concat(_col(name), F.lit(" "), _col(site_id).cast("string"))


def split_station_label(label: Column | str) -> tuple[Column, Column]:
    """Split a label into (name, id text): the last space-separated token is the id.

    A label without a space is both the name and the id.
    """
    label = _col(label)
    has_space = label.contains(" ")
    name = F.when(has_space, F.regexp_replace(label, r" [^ ]*$", "")).otherwise(label)
    id_text = F.when(has_space, F.substring_index(label, " ", -1)).otherwise(label)
    return name, id_text


def zero_pad(c: Column | str, width: int = 5) -> Column:
    """Left-pad a code with zeros to ``width`` characters, never shortening it."""
    text = _col(c).cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def region_label(first: Column | str, second: Column | str) -> Column:
    """County label such as ``Oregon, Twin County``; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(", "), _col(second))


def code_from_label(hover: Column | str) -> Column:
    """County code from map hover text: the text after the last ``<br>``.

    A four-character code lost its leading zero on the way to text, so one is put back.
    """
    tail = F.substring_index(_col(hover), "<br>", -1)
    return F.when(F.length(tail) == 4, F.concat(F.lit("0"), tail)).otherwise(tail)
