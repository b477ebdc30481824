"""Stores the jobs write: a state-partitioned observation store, plain typed appends and
the station lookup.

Stores are Parquet folders. Saving some states again uses dynamic partition overwrite, which
replaces exactly those partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_state_store(df: DataFrame, path: str, partition_cols: Sequence[str] = ("state",), clustered: bool = False) -> None:
    """Save rows partitioned by state; saving a state again replaces only that state.

    Rows are clustered by folder first, so that a folder gets few files; adaptive execution
    splits folders that are too large for one task. Rows that are ``clustered`` already, each
    task holding few folders, are written as they lie.
    """
    (
        (df if clustered else df.hint("rebalance", *map(F.col, partition_cols)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a store back with its declared schema and columns in schema order."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def append_table(df: DataFrame, path: str, schema: T.StructType, partition_cols: Sequence[str] = ()) -> None:
    """Append rows with declared column types. Appending is plain: nothing is
    deduplicated, so appending a batch twice stores it twice."""
    writer = conform(df, schema).write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, schema: T.StructType, properties: dict[str, str] | None = None) -> None:
    """Append to a database table, creating it with declared column types if needed."""
    type_names = {
        T.DateType(): "DATE",
        T.DoubleType(): "DOUBLE PRECISION",
        T.LongType(): "BIGINT",
        T.IntegerType(): "INTEGER",
        T.StringType(): "VARCHAR(255)",
        T.TimestampType(): "TIMESTAMP",
    }
    declared = ", ".join(f"{f.name} {type_names[f.dataType]}" for f in schema.fields)
    (
        conform(df, schema)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", declared)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def replace_station_lookup(observations: DataFrame, path: str) -> None:
    """Rewrite the id-to-name lookup from the observations (overwrite, never append)."""
    lookup = observations.select("site_id", "site_name").distinct()
    lookup.write.mode("overwrite").parquet(path)
