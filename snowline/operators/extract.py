"""Extraction from tables of fetched pages and raw station reports.

Everything here is row-local: a page or report is split into arrays with built-in
regular-expression and array functions and exploded, so there is no shuffle and no
Python on the path except entity decoding of short cell texts, and a parser for the few
pages whose tables are nested or lack closing tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.functions.html import table_cells, unescape_cells, unescape_entities
from snowline.functions.text import normalize_name

# --- fetched pages -------------------------------------------------------------------


def keep_html_responses(pages: DataFrame) -> DataFrame:
    """Pages with status 200 whose content type, lower-cased, contains 'html'."""
    return pages.filter((F.col("status") == 200) & F.lower(F.col("content_type")).contains("html"))


_OPTION_TAG = r"(?is)<option\b[^>]*>"
_VALUE_ATTR = r"""(?is)(?:^<option|\s)value\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""


def extract_options(pages: DataFrame) -> DataFrame:
    """Each ``<option>`` value of each page, in page order: ``(page_id, position, value)``.

    Option lists name the states, or one state's stations as 'Name (id)'. Quotes are
    removed and character references decoded.
    """
    tags = F.filter(
        F.regexp_extract_all(F.col("body"), F.lit(_OPTION_TAG), 0),
        lambda t: t.rlike(_VALUE_ATTR),
    )
    exploded = pages.select("page_id", F.posexplode(tags).alias("_pos", "_tag"))
    raw = F.regexp_extract(F.col("_tag"), _VALUE_ATTR, 1)
    quoted = raw.startswith('"') | raw.startswith("'")
    value = F.when(quoted, F.expr("substring(_raw, 2, length(_raw) - 2)")).otherwise(F.col("_raw"))
    return exploded.withColumn("_raw", raw).select(
        "page_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        unescape_entities(value).alias("value"),
    )


def extract_html_table(
    pages: DataFrame,
    columns: Sequence[str],
    index: int = 1,
    drop: Sequence[str] = ("ts",),
) -> DataFrame:
    """Rows of each page's table number ``index`` (0-based; the second by default).

    The table's first ``<tr>`` names the columns; each later ``<tr>`` is one row whose
    ``<td>`` texts (tags removed, trimmed, references decoded, empty -> NULL) are matched
    to the names by position. ``columns`` lists the names to keep, as text; names in
    ``drop`` are never returned. Pages with fewer tables give no rows. Tables count in the
    order of their opening tags, nested ones too, and only a table's own rows are its rows.
    """
    keep = [c for c in columns if c not in set(drop)]
    tables = pages.select("page_id", F.explode(F.array(table_cells(F.col("body"), index))).alias("_table"))
    tables = tables.filter(F.size("_table") > 1)
    header = F.get(F.col("_table"), 0)
    body_rows = F.slice(F.col("_table"), 2, F.size("_table") - 1)
    exploded = tables.select("page_id", header.alias("_header"), F.posexplode(body_rows).alias("_pos", "_cells"))
    with_cells = exploded.select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("row"), "_header", unescape_cells("_cells").alias("_cells")
    )

    def pick(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name))
        return F.when(pos > 0, F.get(F.col("_cells"), (pos - 1).cast("int")))

    return with_cells.select("page_id", "row", *[pick(c).alias(c) for c in keep])


# --- station reports -----------------------------------------------------------------


def report_lines(body: Column | str = "body", remove_tabs: bool = True) -> Column:
    """A report body as an array of lines: split on LF, a trailing CR dropped."""
    text = F.col(body) if isinstance(body, str) else body
    if remove_tabs:
        text = F.translate(text, "\t", "")
    # One split on CR?LF (plus a CR ending the whole text) instead of a regex per line.
    return F.split(F.regexp_replace(text, r"\r\z", ""), "\r?\n", -1)


def with_lines(df: DataFrame, cols: Sequence[str], remove_tabs: bool = True, name: str = "_lines") -> DataFrame:
    """``cols`` plus each report's lines, split exactly once per report.

    The lines are read by several expressions (header search, header, data slice); as a
    plain alias the optimizer may inline the split into each of them. Exploding a
    one-element array makes the lines a generator output, which it never inlines.
    """
    return df.select(*cols, F.explode(F.array(report_lines("body", remove_tabs))).alias(name))


def station_label_expr(lines: Column, state: Column) -> Column:
    """The station label of a report.

    In each line, the longest text that starts at 'SNOWNET' and ends with the report's
    state as a whole word (case-sensitive); the label is that text from the first line
    that has one and whose text holds ' <digits>:'. NULL when no line qualifies.
    """
    pattern = F.concat(F.lit(r"SNOWNET.*\b\Q"), state, F.lit(r"\E\b"))
    # Only lines holding 'SNOWNET' can match, so the regex runs on those alone.
    candidates = F.filter(lines, lambda line: line.contains("SNOWNET"))
    found = F.transform(candidates, lambda line: F.regexp_substr(line, pattern))
    good = F.filter(found, lambda t: t.isNotNull() & t.rlike(r" [0-9]+:"))
    return F.get(good, 0)


def extract_station_label(reports: DataFrame) -> DataFrame:
    """``(report_id, state, fetched_at, label)`` of every report that has a label."""
    # Only lines that name the network are cut out of the body; '\\n' alone ends a line here.
    named = F.regexp_extract_all(F.translate("body", "\t", ""), F.lit(r"(?md)^.*SNOWNET.*$"), F.lit(0))
    label = station_label_expr(named, F.col("state"))
    return reports.select("report_id", "state", "fetched_at", label.alias("label")).filter(
        F.col("label").isNotNull()
    )


def latest_report(labels: DataFrame) -> DataFrame:
    """Per (state, label), the report with the latest fetch; ties go to the larger id.

    A max over (fetched_at, report_id) merges map-side, so a station fetched many times
    costs one small row per partition in the shuffle.
    """
    best = F.max(F.struct("fetched_at", "report_id")).alias("_best")
    return labels.groupBy("state", "label").agg(best).select(
        "state", "label", F.col("_best.report_id").alias("report_id"), F.col("_best.fetched_at").alias("fetched_at")
    )


def site_id_from_label(label: Column | str) -> Column:
    """The second space-separated token before the first colon, as an integer."""
    label = F.col(label) if isinstance(label, str) else label
    before = F.substring_index(label, ":", 1)
    return F.split_part(before, F.lit(" "), F.lit(2)).try_cast("bigint")


def site_name_from_label(label: Column | str) -> Column:
    """Text after the first colon, up to its first comma, trimmed."""
    label = F.col(label) if isinstance(label, str) else label
    after = F.regexp_extract(label, r"^[^:]*:(.*)$", 1)
    return F.regexp_replace(F.substring_index(after, ",", 1), r"^\s+|\s+$", "")


def attach_station_keys(labels: DataFrame) -> DataFrame:
    """``site_id`` and ``site_name`` from each report's label; ``state`` is the report's."""
    return labels.select(
        "report_id",
        site_id_from_label("label").alias("site_id"),
        site_name_from_label("label").alias("site_name"),
        "state",
    )


def header_position(lines: Column) -> Column:
    """1-based index of the last line containing 'Date' (case-sensitive); 0 if none.

    One pass over the reversed lines: the array is never re-read inside a lambda, which
    would let the optimizer re-split the whole body once per line.
    """
    hit = F.array_position(F.transform(F.reverse(lines), lambda line: line.contains("Date")), True)
    return F.when(hit > 0, F.size(lines) - hit + 1).otherwise(F.lit(0))


def report_data_lines(reports: DataFrame, remove_tabs: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per data line of each report that has a header.

    The header is the last line containing 'Date'; data lines are the later non-empty
    lines, numbered from 1. Columns: report_id, kept columns, ``header`` (array of
    header cells), ``line``, ``cells`` (array of comma-separated cells, no quoting).
    """
    staged = with_lines(reports, ["report_id", *keep], remove_tabs).withColumn(
        "_h", header_position(F.col("_lines"))
    )
    staged = staged.filter(F.col("_h") > 0)
    header = F.split(F.get(F.col("_lines"), (F.col("_h") - 1).cast("int")), ",", -1)
    later = F.filter(
        F.slice(F.col("_lines"), F.col("_h") + 1, F.size(F.col("_lines")) - F.col("_h")),
        lambda line: line != "",
    )
    exploded = staged.select(
        "report_id", *keep, header.alias("header"), F.posexplode(later).alias("_pos", "_text")
    )
    return exploded.select(
        "report_id",
        *keep,
        "header",
        (F.col("_pos") + 1).cast("int").alias("line"),
        F.split(F.col("_text"), ",", -1).alias("cells"),
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Long format of every report's data: one row per data line and header position.

    ``column`` is the header cell as written, ``value`` the line's cell at that position
    (empty string kept, NULL when the line is too short), and ``extra`` marks every row
    of a line with more cells than the header.
    """
    lines = report_data_lines(reports)
    exploded = lines.select(
        "report_id",
        "line",
        "cells",
        (F.size("cells") > F.size("header")).alias("extra"),
        F.posexplode("header").alias("_p", "column"),
    )
    return exploded.select(
        "report_id",
        "line",
        (F.col("_p") + 1).cast("int").alias("position"),
        "column",
        F.get(F.col("cells"), F.col("_p")).alias("value"),
        "extra",
    )


def header_names(reports: DataFrame) -> DataFrame:
    """Each report's header cells with their normalized column names."""
    staged = with_lines(reports, ["report_id"], remove_tabs=False).withColumn(
        "_h", header_position(F.col("_lines"))
    )
    staged = staged.filter(F.col("_h") > 0)
    header = F.split(F.get(F.col("_lines"), (F.col("_h") - 1).cast("int")), ",", -1)
    exploded = staged.select("report_id", F.posexplode(header).alias("_p", "raw"))
    return exploded.select(
        "report_id", (F.col("_p") + 1).cast("int").alias("position"), "raw", normalize_name("raw").alias("name")
    )
