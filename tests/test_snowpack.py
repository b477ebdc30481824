"""Laws and hand-made answers of the multi-year, reconciliation and crawl queries. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snowline.operators import aggregates, joins, snowpack
from snowline.plans import counties
from snowline.schemas import MEASURE_COLUMNS, OBSERVATIONS, SWE
from snowline.sources.tables import observations

KEYS = ["state", "site_id", "date"]


def readings(spark, rows):
    """Observations from (state, site_id, date, swe, hour loaded)."""
    made = spark.createDataFrame([(s, i, dt.date.fromisoformat(d), v, dt.datetime(2021, 1, 1, h)) for s, i, d, v, h in rows], f"state string, site_id long, date date, {SWE} double, loaded_at timestamp")
    return made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATIONS.fields])


def test_percent_of_normal_by_hand(spark):
    rows = [("ID", 1, f"{year}-03-01", swe, 1) for year, swe in ((2001, 10.0), (2002, 20.0), (2003, 60.0), (2004, 0.0))]
    rows += [("ID", 2, "2001-03-01", 5.0, 1), ("ID", 2, "2003-03-01", None, 1), ("ID", 1, "2003-03-01", 30.0, 2), ("WA", 1, "2001-03-01", 0.0, 1), ("WA", 1, "2001-03-02", float("nan"), 1)]
    obs = readings(spark, rows)
    found = {(r.state, r.date.year): tuple(r)[2:] for r in snowpack.percent_of_normal(snowpack.current_readings(obs.union(obs))).collect()}
    assert found == {
        ("ID", 2001): (2, 15.0, 20.0, 75.0), ("ID", 2002): (1, 20.0, 15.0, pytest.approx(400 / 3)), ("ID", 2003): (1, 30.0, 15.0, 200.0),
        ("ID", 2004): (1, 0.0, 15.0, 0.0), ("WA", 2001): (1, 0.0, 0.0, None),
    }


def test_year_pairs_by_hand(spark):
    days = ["2001-02-01", "2001-11-05", "2003-03-03", "2003-12-31", "2004-10-01"]
    obs = readings(spark, [("ID", 1, d, 1.0, 1) for d in days] + [("WA", 1, "2001-05-01", 1.0, 1), ("WA", 1, "2002-12-01", 1.0, 1)])
    found = {(r.state, r.lo, r.hi): (str(r.first_date), str(r.last_date)) for r in aggregates.year_pair_extents(obs, ["state"]).collect()}
    assert found == {  # WA has no day from October 2001 to September 2002
        ("ID", 2001, 2003): ("2001-11-05", "2003-03-03"), ("ID", 2001, 2004): ("2001-11-05", "2003-12-31"), ("ID", 2003, 2004): ("2003-12-31", "2003-12-31"),
    }


def test_year_pairs_read_the_table_once(spark, small):
    plan = aggregates.year_pair_extents(observations(spark, small), ["state"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_the_closest_rows_of_a_key_are_compared(spark):
    stored = readings(spark, [("ID", 1, "2001-01-01", 1.0, 2), ("ID", 1, "2001-01-01", 2.0, 2), ("ID", 1, "2001-01-01", 3.0, 1), ("ID", 2, "2001-01-01", None, 1)])
    reported = readings(spark, [("ID", 1, "2001-01-01", 2.0, 1), ("ID", 1, "2001-01-01", 9.0, 1), ("ID", 2, "2001-01-01", 0.0, 1), ("ID", 3, "2001-01-01", None, 1)])
    found = joins.find_differences(reported, stored, KEYS, MEASURE_COLUMNS, "loaded_at").collect()
    assert sorted((r.site_id, r.status, r.differing) for r in found) == [(2, "changed", 1), (3, "missing", None)]


def test_yearly_deaths_add_up_to_the_totals(spark, small):
    by_label = counties.county_year_totals(spark, small).where("measure = 'deaths'").groupBy("label").agg(F.sum("total").alias("total"))
    assert by_label.exceptAll(counties.region_totals(spark, small)).count() == 0 == counties.region_totals(spark, small).exceptAll(by_label).count()


def test_trends_against_all_pairs_of_years(spark):
    import itertools
    import math
    import random
    import statistics

    rng = random.Random(2)
    series = {1: {y: 2.0 * y + rng.random() for y in range(1990, 2010)}, 2: {y: float(rng.randint(0, 3)) for y in range(1980, 2015) if y % 5}, 3: {y: 1.0 for y in range(12)}}
    rows = [("ID", site, f"{year if year > 99 else year + 1990}-02-01", value, 1) for site, own in series.items() for year, value in own.items()]
    rows += [("ID", 1, "1990-02-02", 99.0, 1)] + [("ID", 4, f"{y}-02-01", 1.0, 1) for y in range(1990, 1999)]
    found = {r.site_id: r for r in snowpack.first_of_month_trends(snowpack.current_readings(readings(spark, rows))).collect()}
    assert found.keys() == series.keys()
    for site, own in series.items():
        pairs = list(itertools.combinations(sorted(own.items()), 2))
        s = sum((b > a) - (b < a) for (_, a), (_, b) in pairs)
        n, ties = len(own), [list(own.values()).count(v) for v in set(own.values())]
        variance = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18
        p = 2 * (1 - statistics.NormalDist().cdf((abs(s) - 1) / math.sqrt(variance))) if s else 1
        assert (found[site].month, found[site].years, found[site].s) == (2, n, s)
        assert found[site].slope == pytest.approx(statistics.median((b - a) / (y - x) for (x, a), (y, b) in pairs))
        assert found[site].p_value == pytest.approx(p, abs=1e-6)


def test_history_keeps_changes_and_returns_only(spark):
    values = [(1, 1.0), (2, 1.0), (3, 2.0), (4, 1.0), (4, 0.5)]
    obs = readings(spark, [("ID", 1, "2001-01-01", value, hour) for hour, value in values])
    found = snowpack.reading_history(obs.union(obs)).orderBy("valid_from").collect()
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r[SWE]) for r in found] == [(1, 3, 1.0), (3, 4, 2.0), (4, None, 1.0)]


def test_gaps_from_neighbours_by_hand(spark):
    # Station 2 always has twice the snow of station 1; station 3 has no place.
    rows = [("ID", 1, f"2001-01-{d:02d}", float(d), 1) for d in (1, 2, 5)] + [("WA", 2, f"2001-01-{d:02d}", 2.0 * d, 1) for d in (1, 2, 3, 5, 6)]
    rows += [("ID", 3, "2001-01-01", 1.0, 1), ("ID", 3, "2001-01-03", 1.0, 1)]
    places = spark.createDataFrame([("ID", "A (1)", "45.0", " -110 "), ("WA", "B (2)", "46", "-111"), ("WA", "C (9)", "46", "-111"), ("ID", "D (3)", "", "-111")], "state string, site_name string, lat string, lon string")
    found = snowpack.fill_from_neighbours(snowpack.current_readings(readings(spark, rows)), snowpack.station_places(places)).collect()
    assert sorted((r.state, r.site_id, r.date.day, r.used, r.swe) for r in found) == [("ID", 1, 3, 1, 3.0), ("ID", 1, 4, 0, None), ("ID", 3, 2, 0, None), ("WA", 2, 4, 0, None)]
