"""Landed files: raw report text files in per-state folders, and CSV tables with headers.

Report files may lie on any file system that both Spark and ``pyarrow.fs`` can open.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from snowline.schemas import STATION_REPORTS

_LANDED = "state string, report_id long, body string"
_PATH_STATE = r"/(?:state=)?([^/=]+)/[^/]+$"
_NAME_ID = r"(-?[0-9]+)[^/0-9]*$"


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _report_folders(root: str, states: Sequence[str] | None) -> list[str]:
    """The folders below ``root`` that hold the (upper-cased) states' reports, or all of them."""
    wanted = states and {prefix + s.upper() for s in states for prefix in ("", "state=")}
    system, base = open_path(root)
    found = system.get_file_info(fs.FileSelector(base, allow_not_found=True))
    folders = [f.base_name for f in found if f.type == fs.FileType.Directory and not f.base_name.startswith((".", "_"))]
    return sorted(f"{root.rstrip('/')}/{name}" for name in folders if not wanted or name in wanted)


def _empty_files(folders: DataFrame) -> DataFrame:
    """(path, modified) of the files without content, which Spark's readers pass over."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                system, base = open_path(folder)
                empty = [f for f in system.get_file_info(fs.FileSelector(base)) if f.type == fs.FileType.File and f.size == 0 and not f.base_name.startswith((".", "_"))]
                paths = pa.array([f"{folder}/{f.base_name}" for f in empty], pa.string())
                yield pa.RecordBatch.from_arrays([paths, pa.array([f.mtime for f in empty], pa.timestamp("us", "UTC"))], ["path", "modified"])

    return folders.mapInArrow(listed, "path string, modified timestamp")


def read_reports(spark: SparkSession, root: str, states: Sequence[str] | None = None) -> DataFrame:
    """Every landed report under ``root/<STATE>/``, one row per file, as the station
    report table: ``(report_id, state, fetched_at, body)``.

    The folder (``ID`` or ``state=ID``) names the state; requested states may be in any
    case. ``report_id`` is the last number in the file's name, or a 64-bit hash of its path
    if there is none; ``fetched_at`` is the file's modification time. A body is the whole
    text of its file, line ends included; an empty file gives empty text. Files are read as
    single values, so a report is never split across rows. Without folders there are no rows.
    """
    folders = _report_folders(root, states)
    if not folders:
        return spark.createDataFrame([], STATION_REPORTS)
    full = spark.read.text(folders, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"), F.col("value").alias("body")
    )
    empty = _empty_files(spark.createDataFrame([(f,) for f in folders], "folder string").repartition(len(folders)))
    found = full.unionByName(empty.withColumn("body", F.lit("")))
    number = F.regexp_extract("path", _NAME_ID, 1)
    columns = {
        "report_id": F.when(number != "", number.try_cast("bigint")).otherwise(F.xxhash64("path")),
        "state": F.regexp_extract("path", _PATH_STATE, 1),
        "fetched_at": F.col("modified"),
        "body": F.col("body"),
    }
    return found.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in STATION_REPORTS.fields])


class _ReportWriter(DataSourceWriter):
    """Writes each row to a file of its own; a file appears under its name when it is complete."""

    def __init__(self, root: str):
        self.root = root

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        system, base = open_path(self.root)
        made = set()
        for state, report_id, body in iterator:
            folder = f"{base.rstrip('/')}/{state}"
            if folder not in made:
                system.create_dir(folder)
                made.add(folder)
            part = f"{folder}/.{report_id}-{uuid.uuid4().hex}"
            with system.open_output_stream(part) as out:
                out.write((body or "").encode())
            system.move(part, f"{folder}/{report_id}.txt")
        return WriterCommitMessage()


class ReportFiles(DataSource):
    """Write-only source ``report_files``: text files named ``<path>/<state>/<report_id>.txt``."""

    @classmethod
    def name(cls) -> str:
        return "report_files"

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceWriter:
        return _ReportWriter(self.options["path"])


def land_reports(reports: DataFrame, root: str) -> None:
    """Write every report's body to ``root/<state>/<report_id>.txt`` as UTF-8, unchanged.

    The inverse of :func:`read_reports` up to fetch times. Landing a report again, as a
    retried task does, replaces its file.
    """
    reports.sparkSession.dataSource.register(ReportFiles)
    columns = [F.col(name).cast(kind) for name, kind in map(str.split, _LANDED.split(", "))]
    reports.select(*columns).write.format("report_files").mode("append").option("path", root).save()


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV file, or a folder of them, with a header row each.

    Cells may be quoted; inside quotes, commas, line breaks and doubled quotes belong to the
    cell, and spaces always do. An unquoted empty cell is NULL. Column names are kept as
    written (they may be blank or end in a space). ``schema`` declares the columns by
    position; without one every column is text.
    """
    # Naming a text that no cell holds as the null value keeps quoted empty cells apart from missing ones.
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', nullValue="\0", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
