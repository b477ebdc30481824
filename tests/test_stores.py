"""Stores: state partitions replaced alone, plain appends, idempotent keyed merges,
the lookup rewrite, and landed report files read back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from snowline.plans import stores as store_plans
from snowline.schemas import OBSERVATIONS, SWE
from snowline.sources import files, store
from snowline.sources.merged import MergedStore
from snowline.sources.tables import observations


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_state_store_replaces_only_written_states(spark, odd, tmp_path):
    path = str(tmp_path / "by_state")
    obs = observations(spark, odd)
    store.write_state_store(obs, path)
    assert store.read_store(spark, path, OBSERVATIONS).count() == obs.count()
    changed = obs.filter(F.col("state") == "CO").limit(5).withColumn(SWE, F.lit(-1.0))
    store.write_state_store(changed, path)
    back = store.read_store(spark, path, OBSERVATIONS)
    assert back.filter(F.col("state") == "CO").count() == 5
    assert back.filter(F.col("state") != "CO").count() == obs.filter(F.col("state") != "CO").count()


def test_append_is_plain(spark, small, tmp_path):
    path = str(tmp_path / "appended")
    obs = observations(spark, small)
    store.append_table(obs, path, OBSERVATIONS)
    store.append_table(obs, path, OBSERVATIONS)
    back = store.read_store(spark, path, OBSERVATIONS)
    assert back.count() == 2 * obs.count()
    assert back.schema == OBSERVATIONS


def test_merge_is_order_free_and_idempotent(spark, odd, tmp_path):
    obs = observations(spark, odd)
    whole, parts = MergedStore(spark, str(tmp_path / "whole")), MergedStore(spark, str(tmp_path / "parts"))
    whole.merge(obs)
    bucket = F.abs(F.hash("site_id", "date", "loaded_at")) % 3
    for b in (2, 0, 1):
        parts.merge(obs.filter(bucket == b))
    before = multiset(whole.read())
    assert before == multiset(parts.read())
    whole.merge(obs)
    assert multiset(whole.read()) == before
    assert_same_rows(whole.read(), store_plans.UPSERT_OBSERVATIONS_SQL, odd)


def test_interrupted_merge_loses_nothing(spark, odd, tmp_path, monkeypatch):
    obs = observations(spark, odd)
    early, late = obs.filter(F.col("site_id") % 2 == 0), obs.filter((F.col("site_id") % 2 != 0) | F.col("site_id").isNull())
    table = MergedStore(spark, str(tmp_path / "table"))
    table.merge(early)
    before = multiset(table.read())

    def stop(*_):
        raise RuntimeError("stopped between writing and publishing")

    for step in (lambda: table.merge(late), table.compact):
        with monkeypatch.context() as patch:
            patch.setattr(MergedStore, "_publish", stop)
            with pytest.raises(RuntimeError):
                step()
        assert before and multiset(table.read()) == before
        table.merge(late)  # two merges in force, so that there is something to compact
        before = multiset(table.read())
    assert_same_rows(table.read(), store_plans.UPSERT_OBSERVATIONS_SQL, odd)
    table.merge(early.limit(0))
    assert_same_rows(table.read(), store_plans.UPSERT_OBSERVATIONS_SQL, odd)


def test_compaction_bounds_the_folder_and_disturbs_nobody(spark, small, tmp_path):
    obs = observations(spark, small)
    path = tmp_path / "table"
    table = MergedStore(spark, str(path))
    size = lambda: sum(f.stat().st_size for f in path.rglob("*") if f.is_file())
    sizes = []
    for turn in range(4):
        for half in (0, 1):
            table.merge(obs.filter(F.year("date") % 2 == half))
        reader = table.read()
        expected = multiset(reader) if turn == 0 else expected
        table.compact()
        table.remove_replaced()  # too early for a reader that has just started
        assert multiset(reader) == expected == multiset(table.read())
        snapshots = len(list(path.glob("snapshots/*")))
        table.compact()
        assert len(list(path.glob("snapshots/*"))) == snapshots  # nothing left to do
        table.remove_replaced(after=0)
        assert len(list(path.glob("rows/*"))) == len(list(path.glob("snapshots/*"))) == 1
        sizes.append(size())
    assert max(sizes) < 1.02 * min(sizes)
    assert multiset(table.read()) == expected


def test_versions_are_kept_while_readers_may_use_them(spark, tmp_path, monkeypatch):
    from snowline.sources import merged

    row = spark.range(1).select(F.lit("ID").alias("state"), F.lit("2020-01-01").cast("date").alias("date"))
    row = row.select(*[F.col(f.name) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATIONS.fields])
    table, clock = MergedStore(spark, str(tmp_path / "table")), [0.0]
    monkeypatch.setattr(merged.time, "monotonic", lambda: clock[0])
    for clock[0] in (0.0, 100.0, 200.0):  # the first version is replaced at 100, the second at 200
        table.merge(row)
    clock[0] = 260.0
    table.remove_replaced(after=150)
    assert len(list((tmp_path / "table/rows").glob("merge=*"))) == 2
    clock[0] = 400.0
    table.remove_replaced(after=150)
    assert len(list((tmp_path / "table/rows").glob("merge=*"))) == 1 and table.read().count() == 1


def test_only_own_versions_are_removed(spark, small, tmp_path):
    obs = observations(spark, small)
    earlier = MergedStore(spark, str(tmp_path / "table"))
    earlier.merge(obs)
    later = MergedStore(spark, str(tmp_path / "table"))
    later.merge(obs)
    later.merge(obs)
    later.remove_replaced(after=0)
    assert len(list((tmp_path / "table/rows").glob("merge=*"))) == 2  # the first run's and the one in force


def test_hot_state_year_is_written_by_several_tasks(spark, tmp_path):
    # Made-up readings of one state and year.
    day = F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 366).cast("int"))
    rows = spark.range(200_000).select(F.lit("CO").alias("state"), F.col("id").alias("site_id"), day.alias("date"), F.rand(1).alias(SWE))
    rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATIONS.fields])
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    table = MergedStore(spark, str(tmp_path / "hot"))
    spark.conf.set(size, "256k")
    try:
        table.merge(rows)
    finally:
        spark.conf.unset(size)
    assert len(table.read().inputFiles()) > 1
    assert table.read().count() == 200_000


def test_lookup_is_overwritten(spark, small, tmp_path):
    path = str(tmp_path / "lookup")
    obs = observations(spark, small)
    store.replace_station_lookup(obs, path)
    store.replace_station_lookup(obs, path)
    back = spark.read.parquet(path)
    assert back.count() == obs.select("site_id", "site_name").distinct().count()


def test_landed_reports_round_trip(spark, tmp_path):
    # Made-up bodies: both kinds of line end, none at all, tabs, blank lines, other letters, nothing.
    bodies = ["a\r\nb\r\n", "a\n\n\tb", "\n", "", None, "Ünï 日本", " x "]
    rows = [(n, ["ID", "CO", "WA"][n % 3], body) for n, body in enumerate(bodies)] + [(-5, "ID", ""), (2**62, "ID", "last")]
    reports = spark.createDataFrame(rows, "report_id long, state string, body string").repartition(4)
    root = str(tmp_path / "landed")
    files.land_reports(reports, root)
    files.land_reports(reports.limit(3), root)
    assert sorted(os.listdir(root)) == ["CO", "ID", "WA"]
    back = files.read_reports(spark, root).collect()
    assert sorted((r.report_id, r.state, r.body) for r in back) == sorted((i, s, b or "") for i, s, b in rows)
    assert all(r.fetched_at for r in back)
    only = files.read_reports(spark, root, states=["co", "zz"]).collect()
    assert sorted(r.report_id for r in only) == [1, 4]
    assert files.read_reports(spark, root, states=["zz"]).count() == 0


def test_reports_landed_by_others(spark, tmp_path):
    for name, body in {"state=ID/report.txt": "no number", "state=ID/2020-17.log": "x", "state=ID/_part.txt": "not a report"}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    found = {r.body: (r.report_id, r.state) for r in files.read_reports(spark, str(tmp_path)).collect()}
    assert found.keys() == {"no number", "x"} and found["x"] == (-17, "ID")


def test_csv_table_keeps_header_names(spark, tmp_path):
    from snowline.operators.clean import normalize_columns

    path = tmp_path / "panel.csv"
    # A made-up county panel: blank first header and names ending in a space.
    path.write_text(",County,County Code ,Deaths\nOregon,Twin County,41125,31\nOhio,Pine County,39619,Suppressed\n")
    df = files.read_csv_table(spark, str(path))
    assert df.columns[1:] == ["County", "County Code ", "Deaths"]
    assert df.count() == 2
    assert normalize_columns(df).columns[1:] == ["county", "county_code", "deaths"]


def test_county_panel_from_csv(spark, tmp_path):
    from snowline.plans.counties import load_county_panel

    # Made-up counties with quotes, commas, line breaks and outer spaces in their names.
    names = [("New, York", 'The "Elk"'), ("A\nB", " outer "), ("Ünï", "c\r\nd"), ("back\\slash", 'ends in "'), ("", "x")]
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    lines = [f"{quoted(state)},{quoted(county)},{n * 1000 + 7},2001,{deaths},{rate}" for n, ((state, county), deaths, rate) in enumerate(zip(names, ["5", "Suppressed", "", " 7 ", "nan"], ["1.5", "17.5 (Unreliable)", '""', "inf", "2"]))]
    (tmp_path / "panel.csv").write_bytes("\n".join([",County,County Code,Year,Deaths,Age Adjusted Rate", *lines, lines[0]]).encode())
    found = [tuple(r) for r in load_county_panel(spark, str(tmp_path / "panel.csv")).collect()]
    values = [(5.0, 1.5), (None, None), (None, None), (7.0, None), (None, 2.0)]
    expected = [(f"{n * 1000 + 7:05d}", f"{state}, {county}", 2001, *values[n]) for n, (state, county) in enumerate(names)]
    assert sorted(map(str, found)) == sorted(map(str, [*expected, expected[0]]))


def test_select_measures_keep_or_drop(spark, small):
    from snowline.operators.clean import select_measures

    obs = observations(spark, small)
    kept = select_measures(obs, keep=[SWE])
    assert kept.columns == ["state", "site_id", "site_name", "date", SWE]
    dropped = select_measures(obs, drop=["loaded_at"])
    assert "loaded_at" not in dropped.columns and SWE in dropped.columns


def test_command_line_runner_writes_query_result(spark, small, tmp_path):
    from snowline.__main__ import main

    out = str(tmp_path / "swe")
    main(["observations.swe_distribution", small, out, "--partition-by", "state"])
    back = spark.read.parquet(out)
    assert back.count() > 0 and set(back.columns) == {"state", "bin_start", "bin_end", "n", "probability"}
