"""Session settings and the shared working folder for stores and checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_A_TASK = 500_000  # of readings, which a task sorts in about a hundred megabytes

# Settings every snowline job expects: adaptive execution (runtime coalescing,
# broadcast conversion after a size check, skew-join splitting), UTC dates and
# Arrow transfer for the grouped pandas model kernels.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "snowline",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Stores, stream checkpoints and lineage cuts must live where every executor can
    reach them. Only a session with a local master may leave the folder unnamed: it then
    uses the warehouse folder, and ``checkpoint()`` is pointed at it too.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def kept(table: DataFrame, label: str) -> DataFrame:
    """``table`` written to a new folder under the shared checkpoint folder and read back, so
    that several readers share one computation and a lost executor repeats none of it."""
    path = fresh_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def tasks_for(table: DataFrame, rows: int | None = None) -> int:
    """How many tasks ``table`` needs for about ``rows`` rows each (default ``ROWS_A_TASK``), at least
    the session's shuffle partitions. Counts the rows: of stored tables, that reads only file footers."""
    return tasks_for_rows(table.sparkSession, table.count(), rows)


def tasks_for_rows(spark: SparkSession, count: int, rows: int | None = None) -> int:
    """:func:`tasks_for` a table of ``count`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // (rows or ROWS_A_TASK)))


def spread(table: DataFrame, keys: Sequence[str], always: bool = False) -> DataFrame:
    """``table`` dealt out by ``keys``, so that what a task sorts or groups doesn't grow with the table.

    Where the session's shuffle partitions are enough, it stays as it is; with ``always`` it is dealt
    out into these, for steps that would otherwise sort the files' large splits before any shuffle.
    """
    tasks = tasks_for(table)
    if tasks > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return table.repartition(tasks, *keys)
    return table.repartition(*keys) if always else table


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/snowline/{label}-{uuid.uuid4().hex}"
