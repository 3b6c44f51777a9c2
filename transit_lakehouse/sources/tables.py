"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def bronze_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_updates")


def trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_messages")


def stop_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_event_messages")


def feed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_snapshots")


def feed_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_vehicle_positions")


def feed_sources(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_sources")


def silver_stop_state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_stop_state")
