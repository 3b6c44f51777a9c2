"""Declared schemas of every table and payload the library reads or writes.

Readers always pass a schema: route ids such as ``"7"`` and ``"07"`` are text,
and inference would turn partition folders of that kind into integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- trip-update payload (message value, bronze columns) --------------------

STOP_TIME_UPDATE = T.StructType([
    T.StructField("stop_id", T.StringType()),
    T.StructField("arrival_delay", T.IntegerType()),
    T.StructField("arrival_time", T.LongType()),
])

TRIP_UPDATE_FIELDS = [
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("stop_time_updates", T.ArrayType(STOP_TIME_UPDATE)),
]

TRIP_UPDATE = T.StructType(TRIP_UPDATE_FIELDS)

CORRUPT_COLUMN = "corrupt_record"

TRIP_UPDATE_WITH_CORRUPT = T.StructType(
    TRIP_UPDATE_FIELDS + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# --- arrival-and-departure event payload -------------------------------------

STOP_EVENT = T.StructType([
    T.StructField("stop_sequence", T.LongType()),
    T.StructField("arrival_time", T.LongType()),
    T.StructField("departure_time", T.LongType()),
])

STOP_EVENT_FIELDS = [
    T.StructField("entity_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("stop_time_updates", T.ArrayType(STOP_EVENT)),
]

STOP_EVENT_UPDATE = T.StructType(STOP_EVENT_FIELDS)

STOP_EVENT_WITH_CORRUPT = T.StructType(
    STOP_EVENT_FIELDS + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# --- message log envelope (the columns a Kafka source delivers) -------------

MESSAGE_ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# --- feed polling --------------------------------------------------------------

FEED_SOURCES = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("routes", T.ArrayType(T.StringType())),
    T.StructField("poll_interval_s", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
])

FEED_SNAPSHOTS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

FEED_VEHICLE_POSITIONS = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

# --- bronze and silver ---------------------------------------------------------

BRONZE_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    *TRIP_UPDATE_FIELDS,
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

SILVER_STOPS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("arrival_delay", T.IntegerType()),
    T.StructField("stop_arrival_time", T.LongType()),
    T.StructField("processing_timestamp", T.TimestampType()),
])

# Stored tables by name, as the readers in ``sources.tables`` load them.
TABLES = {
    "feed_sources": FEED_SOURCES,
    "feed_snapshots": FEED_SNAPSHOTS,
    "feed_vehicle_positions": FEED_VEHICLE_POSITIONS,
    "trip_messages": MESSAGE_ENVELOPE,
    "stop_event_messages": MESSAGE_ENVELOPE,
    "bronze_updates": BRONZE_UPDATES,
    "silver_stop_state": SILVER_STOPS,
}
