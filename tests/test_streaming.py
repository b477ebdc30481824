"""Streams fed in several batches, stopped and restarted, end where the batch jobs end."""

from __future__ import annotations

from pyspark.sql import functions as F
from snowline.sources.merged import MergedStore
from snowline.sources.tables import observations
from snowline.streaming import ingest, upsert


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_report_stream_goes_on_after_a_bad_cell(spark, tmp_path):
    header = "# SNOWNET 1: Elk, ID\nDate,Snow Water Equivalent (in) Start of Day Values\n"  # made-up reports
    rows = [(1, "2020-01-01,1\n2020-01-02,abc\n"), (2, "2020-01-01,1\n2020-01-02,2\n"), (3, "2020-01-01,oops\n")]
    for report, lines in rows:
        body = header.replace(" 1:", f" {report % 2 + 1}:") + lines
        one = spark.createDataFrame([(report, "ID", body)], "report_id long, state string, body string")
        one.selectExpr("report_id", "state", "timestamp_seconds(report_id) AS fetched_at", "body").write.mode("append").parquet(str(tmp_path / "landing"))
        args = [str(tmp_path / name) for name in ("landing", "store", "checkpoint")]
        ingest.start_report_ingest(spark, *args, available_now=True).awaitTermination()
    store = str(tmp_path / "store")
    assert sorted((r.site_id, r.date.day) for r in ingest.current_observations(spark, store).collect()) == [(1, 1), (1, 2)]
    assert [(r.report_id, r.reason) for r in ingest.current_rejects(spark, store).collect()] == [(3, "number")]


def test_upsert_stream_with_late_rows(spark, odd, tmp_path):
    obs = observations(spark, odd)
    src = str(tmp_path / "loads")
    cut = obs.agg(F.expr("percentile_approx(unix_seconds(loaded_at), 0.5)")).first()[0]
    late = F.unix_seconds("loaded_at") <= cut
    obs.filter(~late).repartition(2).write.parquet(src)
    target, ck = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    q = upsert.start_observation_upsert(spark, src, target, ck, max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    obs.filter(late).repartition(2).write.mode("append").parquet(src)
    q = upsert.start_observation_upsert(spark, src, target, ck, max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    want = str(tmp_path / "batch")
    batch = MergedStore(spark, want)
    batch.merge(obs)
    assert multiset(upsert.current_observations(spark, target)) == multiset(batch.read())
