"""Continuous ingest of station reports as they land.

Each micro-batch labels its reports and parses their data lines exactly as the batch
ingest does, then writes three things under the store folder, each into a folder named
by the batch id (overwritten if the batch is replayed, so a restart never duplicates):

* ``registry/batch=<id>``: one row per labelled report (state, label, report id, fetch time);
* ``rows/batch=<id>/state=<ST>``: the typed rows of those reports, tagged with the report id;
* ``rejected/batch=<id>``: their lines that can't be loaded, with the reason. No line stops the stream.

Progress lives in the stream's checkpoint. The current observation table is read as the
rows of the latest report per (state, label) across all batches, so a later fetch of a
station replaces the earlier one's rows whatever order or batching the reports arrive in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snowline.operators.extract import extract_station_label, latest_report
from snowline.operators.ingest import REJECTED, data_lines, loaded_rows, rejected_lines
from snowline.schemas import INGESTED_OBSERVATIONS, STATION_REPORTS

REGISTRY = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
    ]
)

LANDED_ROWS = T.StructType(INGESTED_OBSERVATIONS.fields + [T.StructField("report_id", T.LongType())])


def ingest_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Parse one micro-batch of reports into the row and registry folders of ``store``.

    Rows land first: a report counts once the registry names it, so readers never see a
    report win whose rows are still missing.
    """
    tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = batch.repartition(tasks, "report_id").persist()
    try:
        labels = extract_station_label(spread)
        lines = data_lines(spread.join(labels.select("report_id", "label"), "report_id"))
        loaded_rows(lines, keep=["report_id"]).write.mode("overwrite").partitionBy("state").parquet(f"{store}/rows/batch={batch_id}")
        rejected_lines(lines).write.mode("overwrite").parquet(f"{store}/rejected/batch={batch_id}")
        labels.write.mode("overwrite").parquet(f"{store}/registry/batch={batch_id}")
    finally:
        spread.unpersist()


def start_report_ingest(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream: reports (declared schema) from ``source`` into ``store``."""
    reader = spark.readStream.schema(STATION_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, store))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _of_latest_reports(spark: SparkSession, store: str, part: str, schema: T.StructType) -> DataFrame:
    """Rows of one part of the store that stem from the latest report per (state, label)."""
    try:
        registry = spark.read.schema(REGISTRY).parquet(f"{store}/registry")
        rows = spark.read.schema(schema).parquet(f"{store}/{part}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return rows.join(latest_report(registry).select("report_id"), "report_id", "left_semi")


def current_observations(spark: SparkSession, store: str) -> DataFrame:
    """The ingested table now: rows of the latest report per (state, label)."""
    return _of_latest_reports(spark, store, "rows", LANDED_ROWS).select(*INGESTED_OBSERVATIONS.names)


def current_rejects(spark: SparkSession, store: str) -> DataFrame:
    """The lines of those same reports that could not be loaded, with their reasons."""
    return _of_latest_reports(spark, store, "rejected", REJECTED).select(*REJECTED.names)
