"""Publishing: landed feed snapshots decoded and sent on as trip-update messages.

Polling lands raw responses first (``sources.feed_poll``). The streams here read
that archive, so a restart decodes the same bodies again and never asks a feed
twice. Messages and unusable snapshots are two streams with a checkpoint each;
either can be stopped, restarted or rebuilt alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..plans.feed import snapshot_fetch_errors, trip_message_log
from ..plans.feed_contents import vehicle_positions
from ..sources.message_log import for_topic, topic_options


def _triggered(rows: DataFrame, checkpoint_path: str, every: str | None) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return rows.writeStream.option("checkpointLocation", checkpoint_path).trigger(**trigger)


def from_active_feeds(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Snapshots of the feeds that the configuration marks active."""
    return snapshots.join(sources.where("active").select("source_id").distinct(), "source_id", "left_semi")


def start_message_files(snapshots: DataFrame, path: str, checkpoint_path: str,
                        every: str | None = None) -> StreamingQuery:
    """Append a message for each trip update in ``snapshots`` to a message-log folder, once each."""
    return _triggered(trip_message_log(snapshots), checkpoint_path, every).format("parquet").start(path)


def start_message_topic(snapshots: DataFrame, bootstrap_servers: str, topic: str, checkpoint_path: str,
                        every: str | None = None, **options: str) -> StreamingQuery:
    """Send the messages to a Kafka topic, at least once each (needs the Spark Kafka connector)."""
    return (_triggered(for_topic(trip_message_log(snapshots, topic)), checkpoint_path, every).format("kafka")
            .options(**topic_options(bootstrap_servers, topic, **options)).start())


def start_quarantine(snapshots: DataFrame, path: str, checkpoint_path: str,
                     every: str | None = None) -> StreamingQuery:
    """Append the snapshots that could not be fetched or decoded, with the reason."""
    return _triggered(snapshot_fetch_errors(snapshots), checkpoint_path, every).format("parquet").start(path)


def start_position_history(snapshots: DataFrame, path: str, checkpoint_path: str,
                           every: str | None = None) -> StreamingQuery:
    """Append the vehicle positions in ``snapshots`` to a history folder, once each."""
    return _triggered(vehicle_positions(snapshots), checkpoint_path, every).format("parquet").start(path)
