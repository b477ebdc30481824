"""Reading the station tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowline.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the named station tables from a folder of Parquet tables.

    The schema is declared, never inferred, so a drifted file fails loudly and the
    scan reads only the columns and row groups a query needs (pruning and pushdown).
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def station_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_reports")


def station_locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_locations")


def fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetched_pages")


def forecast_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_store")


def county_panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_panel")


def county_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_points")
