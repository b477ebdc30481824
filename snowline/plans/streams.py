"""Streaming queries run to completion over the tables as they stand.

Each starts its stream with an available-now trigger (every file present is processed,
in as many micro-batches as the source options give), waits for it, and returns the
maintained table. Each call uses a fresh folder under the shared checkpoint folder;
a long-running job calls ``snowline.streaming.ingest.start_report_ingest`` or
``snowline.streaming.upsert.start_observation_upsert`` with fixed store and checkpoint
folders instead, and a restart on those folders resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowline.session import fresh_dir
from snowline.streaming import ingest, upsert


def table_glob(root: str, name: str) -> str:
    """A path pattern that matches exactly one table file (file streams need a folder or glob)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_ingest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Station reports ingested as a stream into the typed, state-partitioned table."""
    base = fresh_dir(spark, "report-stream")
    query = ingest.start_report_ingest(
        spark, table_glob(root, "station_reports"), f"{base}/store", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return ingest.current_observations(spark, f"{base}/store")


def stream_upsert_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observation loads streamed into a table holding one current row per station and day."""
    base = fresh_dir(spark, "upsert-stream")
    query = upsert.start_observation_upsert(
        spark, table_glob(root, "observations"), f"{base}/table", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return upsert.current_observations(spark, f"{base}/table")
