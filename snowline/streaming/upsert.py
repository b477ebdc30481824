"""Continuous upsert of observation loads into a table with one current row per station
and day.

Each micro-batch is merged into a :class:`snowline.sources.merged.MergedStore`, which writes new versions of the (state, year) partitions the batch touches and then puts
them in force, so a crash at any point loses no row. Rows of any age are accepted (there is no watermark: a reading a year late still replaces an older load).
Because a merge of rows already merged changes nothing, replaying a batch after a
restart is harmless, and the result does not depend on how the loads were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snowline.schemas import OBSERVATIONS
from snowline.sources.merged import READERS_TAKE, MergedStore


def start_observation_upsert(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    compact_every: int = 100,
    readers_take: float = READERS_TAKE,
) -> StreamingQuery:
    """Start the stream: observation files (declared schema) from ``source`` merged into ``target``.

    The store is compacted after every ``compact_every`` batches, and versions that the stream
    replaced more than ``readers_take`` seconds ago are removed.
    """
    reader = spark.readStream.schema(OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    table = MergedStore(spark, target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)
        if batch_id % compact_every == compact_every - 1:
            table.compact()
        table.remove_replaced(readers_take)

    writer = reader.parquet(source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_observations(spark: SparkSession, target: str) -> DataFrame:
    return MergedStore(spark, target).read()
