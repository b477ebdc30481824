"""Report parsing and typed ingest on hand-made reports, and page extraction against a
standard-library HTML parser."""

from __future__ import annotations

import datetime as dt
import html
import os
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from snowline.operators import extract
from snowline.schemas import STATION_REPORTS

HEADER = (
    "Date,Snow Water Equivalent (in) Start of Day Values,Precipitation Accumulation (in) Start of Day Values,"
    "Air Temperature Maximum (degF),Air Temperature Minimum (degF),Air Temperature Average (degF),"
    "Precipitation Increment (in)"
)

# Made-up report bodies for the tests, in the shape of the station export.
BASIC = "\n".join(
    [
        "# Date of export: 2020-01-05",
        "# SNOWNET 101: Elk Creek, ID",
        HEADER,
        "2020-01-01,8.5,11.0,30,18,24,0.2",
        "2020-01-02,,11.2,28,15,21,0.0",
        "2020-01-03,nan,11.2,27,12,20,0.1",
        "2020-01-04,9.0",
        "",
    ]
)
REORDERED = "\r\n".join(
    [
        "#\t SNOWNET 7: O'Neil Butte, ID",
        "Date,Air Temperature Average (degF),Snow Water Equivalent (in) Start of Day Values",
        "10/01/85,20,1.5",
        "10/02/68,21,2.5",
        "10/03/85,22,3.5,extra",
        "",
    ]
)
NO_LABEL = "\n".join(["# Station not found", HEADER, "2020-01-01,1,1,1,1,1,1"])
NO_HEADER = "\n".join(["# SNOWNET 9: Lost Lake, ID", "# No data available for the requested period."])
OLDER = BASIC.replace("8.5", "1.0")


def reports_frame(spark, rows):
    return spark.createDataFrame(rows, STATION_REPORTS)


@pytest.fixture()
def made_up(spark):
    t = dt.datetime(2020, 1, 6, 12, 0)
    return reports_frame(
        spark,
        [
            (1, "ID", t, BASIC),
            (2, "ID", t, REORDERED),
            (3, "ID", t, NO_LABEL),
            (4, "ID", t, NO_HEADER),
            (5, "ID", t - dt.timedelta(days=3), OLDER),
        ],
    )


def test_labels_and_keys(made_up):
    labels = {r.report_id: r.label for r in extract.extract_station_label(made_up).collect()}
    assert labels == {
        1: "SNOWNET 101: Elk Creek, ID",
        2: "SNOWNET 7: O'Neil Butte, ID",
        4: "SNOWNET 9: Lost Lake, ID",
        5: "SNOWNET 101: Elk Creek, ID",
    }
    keys = {r.report_id: (r.site_id, r.site_name) for r in extract.attach_station_keys(extract.extract_station_label(made_up)).collect()}
    assert keys[2] == (7, "O'Neil Butte")


def test_latest_report_wins(made_up):
    latest = extract.latest_report(extract.extract_station_label(made_up))
    assert {r.label: r.report_id for r in latest.collect()}["SNOWNET 101: Elk Creek, ID"] == 1


def test_parse_reports_long_format(made_up):
    cells = extract.parse_reports(made_up.filter("report_id = 1")).orderBy("line", "position")
    got = [(r.line, r.position, r.value, r.extra) for r in cells.collect()]
    assert got[:2] == [(1, 1, "2020-01-01", False), (1, 2, "8.5", False)]
    assert (4, 2, "9.0", False) in got and (4, 3, None, False) in got
    assert len(got) == 4 * 7


BAD_LINES = {  # made-up lines below the header "Date,Snow Water Equivalent (in) Start of Day Values,Note"
    "2020-01-01,1.5,nothing wrong": None,
    "2020-01-02, 2. ,12/x": None,
    "01/03/20,,": None,
    "2020-01-04,1": "short",
    "2020-01-05,1,a,b": "long",
    "2020-01-06,x,nan": "missing",
    "2020-02-30,1,impossible day": "date",
    ",1,no day": "date",
    "5 Jan,oops,both wrong": "date",
    "2020-01-07,abc,": "number",
    "2020-01-08,NaN,": "number",
    "2020-01-09," + "9" * 400 + ",not finite": "number",
    "2020-01-10,1e3,": "number",
}


def bad_report(spark):
    body = "\r\n".join(["# SNOWNET 1: A, ID", "Date,Snow Water Equivalent (in) Start of Day Values,Note", *BAD_LINES, ""])
    return reports_frame(spark, [(1, "ID", dt.datetime(2020, 1, 1), body), (2, "ID", dt.datetime(2019, 1, 1), body + "2020-01-01,older,")])


class _Tables(HTMLParser):
    """Standard-library reference parser for option values and table cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.options, self.tables, self._cell, self._row = [], [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "option":
            d = dict(attrs)
            if "value" in d:
                self.options.append(d["value"])
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self._row = []
            self.tables[-1].append(self._row)
        elif tag in ("td", "th"):
            self._cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None:
            self._row.append("".join(self._cell).strip())
            self._cell = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def _parse(body):
    p = _Tables()
    p.feed(body)
    return p


FLAT = "<table><tr><td>first</td></tr></table><table><tr><th>state</th><th>ts</th><th>county</th></tr>%s</table>"
PAGES = {  # made-up pages, and the (state, county) rows of their second table
    1: (FLAT % "<tr><td> ID </td><td>1</td><td>Elk &amp; Co</td></tr><tr><td>WA</td><td></td><td>&nbsp;</td></tr>", [("ID", "Elk & Co"), ("WA", "\xa0")]),
    2: (FLAT % "<tr><td>ID</td><td><table><tr><td>9</td></tr><tr><td>8</td></tr></table></td><td>Elk</td></tr><tr><td>WA</td><td>1</td><td>Ash</td></tr>", [("ID", "Elk"), ("WA", "Ash")]),
    3: (FLAT % "<tr><td>ID<td>1<td>Elk &amp; <b>Co</b><tr><td>WA<td>2<td>", [("ID", "Elk & Co"), ("WA", None)]),
    4: ("<!-- <table><tr><td>old</td></tr></table> -->" + FLAT % "<tr><td>ID</td><td>1</td><td>Elk</td></tr>", [("ID", "Elk")]),
    5: ("<table><tr><td><table><tr><th>state</th><th>county</th></tr><tr><td>ID</td><td>Elk</td></tr></table></td></tr></table>", [("ID", "Elk")]),
    6: ("<table><tr><td>only one</td></tr></table>", []),
    7: ("<table><tr><td><table>", []),
    8: ("", []),
    9: (None, []),
}


def test_nested_and_unclosed_tables(spark):
    pages = spark.createDataFrame([(page, body) for page, (body, _) in PAGES.items()], "page_id long, body string")
    found = {page: [] for page in PAGES}
    for row in extract.extract_html_table(pages, ["state", "ts", "county"]).orderBy("page_id", "row").collect():
        found[row.page_id].append((row.state, row.county))
    assert found == {page: rows for page, (_, rows) in PAGES.items()}


def test_header_search_is_linear(spark):
    body = "\n".join(["# SNOWNET 1: A, ID", HEADER] + [f"2020-01-01,{i},1,1,1,1,1" for i in range(20000)])
    df = reports_frame(spark, [(1, "ID", dt.datetime(2020, 1, 1), body)])
    assert extract.parse_reports(df).filter(F.col("position") == 2).count() == 20000
