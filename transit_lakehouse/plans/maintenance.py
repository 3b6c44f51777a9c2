"""Whole-table maintenance jobs: silver rebuild, bronze retention, route layout.

These jobs rewrite a table in one batch. They write a complete new version
(``sources.versions``) so readers see the old or the new table, never a mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import event_time_text
from ..schemas import BRONZE_UPDATES
from ..sources import versions
from ..streaming.silver import SILVER_STOPS_STORED
from .bronze import DEFAULT_RETENTION_CUTOFF, retained_rows
from .silver import LATEST_STOPS_SQL, SILVER_STOP_COLUMNS, latest_stop_rows


def silver_stop_rows(bronze: DataFrame, processing_ts=None) -> DataFrame:
    """Stored per-stop silver rows (with ordering columns) from a whole history."""
    stamp = F.current_timestamp() if processing_ts is None else F.lit(processing_ts)
    rows = latest_stop_rows(bronze)
    return rows.select(
        "trip_id", "stop_id", event_time_text("timestamp").alias("event_time"),
        "arrival_delay", "stop_arrival_time",
        stamp.cast("timestamp").alias("processing_timestamp"),
        "timestamp", "seq", "pos", "route_id")


def state_as_stored(state: DataFrame) -> DataFrame:
    """An existing per-stop table in the stored silver shape, ready for upserts.

    The version is recovered from ``event_time`` (UTC text) and the stored
    row carries no ``seq`` or ``pos``: under the stored ordering (version,
    then seq, then position, NULL last) an incoming prediction of the same
    version replaces it, and an older one does not.
    """
    return state.select(
        "trip_id", "stop_id", "event_time", "arrival_delay", "stop_arrival_time",
        "processing_timestamp",
        F.unix_timestamp("event_time", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("int").alias("pos"),
        F.when(F.col("route_id") != "", F.col("route_id")).alias("route_id"))


def rebuild_silver(bronze: DataFrame, table_root: str) -> str:
    """Recompute the per-stop silver table from the full history as a new version."""
    return versions.write_version(silver_stop_rows(bronze), table_root, partition_by="route_id")


def read_silver_version(spark: SparkSession, table_root: str) -> DataFrame:
    current = versions.read_current(spark, table_root, SILVER_STOPS_STORED)
    return current.select(*SILVER_STOP_COLUMNS)


def apply_retention(spark: SparkSession, history_root: str,
                    cutoff: dt.datetime = DEFAULT_RETENTION_CUTOFF) -> str:
    """Shrink the current bronze history version to the retained rows, as a new version."""
    current = versions.read_current(spark, history_root, BRONZE_UPDATES)
    return versions.write_version(retained_rows(current, cutoff), history_root)


ROUTE_PARTITIONED_STOPS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("arrival_delay", T.IntegerType()),
    T.StructField("stop_arrival_time", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("route_id", T.StringType()),
])


def write_route_partitions(latest: DataFrame, path: str) -> DataFrame:
    """Write per-stop rows with one folder per route, read them back, count per route.

    The read passes the declared schema, so folder values stay text: ``7``
    and ``07`` remain two routes. ``""`` and NULL share Spark's default
    partition folder and read back as NULL.
    """
    latest.select(*[f.name for f in ROUTE_PARTITIONED_STOPS.fields]) \
          .hint("rebalance", "route_id").write.mode("errorifexists").partitionBy("route_id").parquet(path)
    back = latest.sparkSession.read.schema(ROUTE_PARTITIONED_STOPS).parquet(path)
    return back.groupBy("route_id").agg(F.count(F.lit(1)).alias("n_rows"))


# --- expected results as SQL (DuckDB, over the stored tables as views) -----------

ROUTE_PARTITION_COUNTS_SQL = f"""
WITH latest AS ({LATEST_STOPS_SQL})
SELECT route_id, count(*) AS n_rows FROM latest GROUP BY route_id
"""
