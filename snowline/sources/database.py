"""Loading query results as tables: SQL over the station tables, or an external database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snowline.sources.tables import read_table

STATION_TABLES = (
    "observations",
    "station_reports",
    "station_locations",
    "fetched_pages",
    "forecast_store",
    "county_panel",
    "county_points",
)


def register_tables(spark: SparkSession, root: str, names: Sequence[str] = STATION_TABLES) -> None:
    """Expose the station tables under their names as session-scoped views."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def load_query(spark: SparkSession, root: str, sql: str, names: Sequence[str] = STATION_TABLES) -> DataFrame:
    """The result of a SQL query over the station tables, as a DataFrame.

    The tables stay in Parquet; the optimizer pushes the query's filters and column
    choices into the scans, so a query touching one station reads little.
    """
    register_tables(spark, root, names)
    return spark.sql(sql)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table or query as a DataFrame.

    A text starting with SELECT is sent as a query; anything else is a table name. With
    a numeric partition column and bounds, the read is split into parallel range scans.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column and num_partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.options(**(properties or {})).load()
