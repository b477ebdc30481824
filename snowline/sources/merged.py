"""A store with one current row per station and day, which loads are merged into.

Nothing in force is ever overwritten. A merge writes new versions of the state-years that it
touches, and then publishes a snapshot: one small file that lists the version in force of every
state-year. Readers see either the old snapshot or the new one, and an interruption at any
point leaves the last published one. The folder holds:

* ``rows/merge=<name>/state=<ST>/year=<YYYY>``: versions of state-years;
* ``snapshots/number=<N>``: the published lists, the highest number in force.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowline.schemas import OBSERVATIONS, SWE
from snowline.session import spread
from snowline.sources.store import conform

MERGE_KEYS = ["state", "site_id", "date"]
_OTHER = [f.name for f in OBSERVATIONS.fields if f.name not in MERGE_KEYS + ["loaded_at", SWE]]

UPSERT_SCHEMA = T.StructType(
    [OBSERVATIONS[k] for k in MERGE_KEYS]
    + [OBSERVATIONS["site_name"]]
    + [f for f in OBSERVATIONS.fields if f.name not in MERGE_KEYS + ["site_name", "loaded_at"]]
    + [OBSERVATIONS["loaded_at"]]
)
_STORED = T.StructType(UPSERT_SCHEMA.fields + [T.StructField("year", T.IntegerType()), T.StructField("merge", T.StringType())])
_VERSION = T.StructType([OBSERVATIONS["state"], T.StructField("year", T.IntegerType()), T.StructField("merge", T.StringType())])
_SNAPSHOT = T.StructType(_VERSION.fields + [T.StructField("number", T.LongType())])

READERS_TAKE = 24 * 3600.0  # seconds after which no reader is expected to use a replaced version


def current_rows(rows: DataFrame, keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """One row per (state, site_id, date), or per other ``keys`` that include these: the latest ``loaded_at`` wins; among equal
    load times the larger SWE wins (NULL lowest), then the remaining columns decide, so
    the result never depends on arrival order or partitioning.

    A max over an ordered struct keeps one row per key, however many loads repeat it. Rows are
    spread by key first: this max sorts its input, and a split of a well compressed file can
    hold many millions of rows.
    """
    ranked = F.struct(
        F.col("loaded_at").alias("_t"),
        F.col(SWE).isNotNull().alias("_has"),
        F.col(SWE).alias("_swe"),
        *[F.col(c).alias(c) for c in _OTHER],
        F.col(SWE).alias(SWE),
        F.col("loaded_at").alias("loaded_at"),
    )
    best = spread(rows, keys, always=True).groupBy(*keys).agg(F.max(ranked).alias("_w"))
    return best.select(*MERGE_KEYS, *[F.col(f"_w.{c}").alias(c) for c in _OTHER + [SWE, "loaded_at"]]).select(
        *[f.name for f in UPSERT_SCHEMA.fields]
    )


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.coalesce(F.year("date"), F.lit(0)))


class MergedStore:
    """The store in one folder. One merge or compaction may run at a time; any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        # Folders that this object wrote, and when they were last in force. Only these are
        # ever removed; what earlier runs left behind is for the folder's owner to clear.
        self._made: dict[str, float] = {}
        self._in_force: set[str] = set()  # folders of the snapshot seen last

    def read(self) -> DataFrame:
        """The current row of every (state, site_id, date)."""
        return self._rows_of(self._versions()[1])

    def merge(self, incoming: DataFrame) -> None:
        """Merge observation loads.

        Only the (state, year) partitions that the incoming rows touch are read, resolved with
        :func:`current_rows` and written anew. Merging the same rows again changes nothing.
        """
        incoming = conform(incoming, OBSERVATIONS)
        number, versions = self._versions()
        touched = {tuple(r) for r in _with_year(incoming).select("state", "year").distinct().collect()}
        if not touched:
            return
        replaced = [v for v in versions if v[:2] in touched]
        merge = self._write(current_rows(incoming.unionByName(self._rows_of(replaced)) if replaced else incoming))
        self._publish(number + 1, [v for v in versions if v[:2] not in touched] + [(*key, merge) for key in touched])

    def compact(self) -> None:
        """Rewrite the current rows side by side if they stem from several merges.

        No row changes. The rewritten rows are published before anything is removed, and
        readers that have started go on with the versions they know.
        """
        number, versions = self._versions()
        if len({merge for _, _, merge in versions}) > 1:
            merge = self._write(self._rows_of(versions))
            self._publish(number + 1, [(state, year, merge) for state, year, _ in versions])

    def remove_replaced(self, after: float = READERS_TAKE) -> None:
        """Remove what this object wrote and has been out of force for ``after`` seconds,
        replaced versions and those of interrupted merges alike."""
        self._versions()
        now = time.monotonic()
        for folder in [f for f, used in self._made.items() if f not in self._in_force and now - used >= after]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            del self._made[folder]

    def _versions(self) -> tuple[int, list[tuple[str | None, int, str]]]:
        """The snapshot in force: its number and, for each state-year, the merge that wrote it."""
        try:
            listed = self.spark.read.schema(_SNAPSHOT).parquet(f"{self.path}/snapshots")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return 0, []
            raise
        number = listed.agg(F.max("number")).first()[0] or 0
        versions = [tuple(r) for r in listed.where(F.col("number") == number).select(*_VERSION.names).collect()]
        self._in_force = {f"snapshots/number={number}", *(f"rows/merge={merge}" for _, _, merge in versions)}
        return number, versions

    def _write(self, rows: DataFrame) -> str:
        """Write versions beside those in force; returns the merge's name."""
        merge = uuid.uuid4().hex
        self._made[f"rows/merge={merge}"] = time.monotonic()
        rows = _with_year(rows)
        rows.hint("rebalance", F.col("state"), F.col("year")).write.partitionBy("state", "year").parquet(f"{self.path}/rows/merge={merge}")
        return merge

    def _publish(self, number: int, versions: Sequence[tuple]) -> None:
        """Put versions in force, all at once: a single new file lists them. Fails if another
        merge has published this number in the meantime."""
        folder = f"snapshots/number={number}"
        self.spark.createDataFrame(list(versions), _VERSION).coalesce(1).write.parquet(f"{self.path}/{folder}")
        self._made.update(dict.fromkeys([*(self._in_force & self._made.keys()), folder], time.monotonic()))

    def _rows_of(self, versions: Sequence[tuple]) -> DataFrame:
        """The rows of some versions; only their merges' folders are listed and read."""
        if not versions:
            return self.spark.createDataFrame([], UPSERT_SCHEMA)
        years: dict[tuple[str, str | None], list[int]] = defaultdict(list)
        for state, year, merge in versions:
            years[merge, state].append(year)
        wanted = F.lit(False)
        for (merge, state), own in years.items():
            wanted = wanted | ((F.col("merge") == merge) & F.col("state").eqNullSafe(F.lit(state)) & F.col("year").isin(own))
        rows = f"{self.path}/rows"
        folders = sorted({f"{rows}/merge={merge}" for merge, _ in years})
        return conform(self.spark.read.schema(_STORED).option("basePath", rows).parquet(*folders).where(wanted), UPSERT_SCHEMA)
