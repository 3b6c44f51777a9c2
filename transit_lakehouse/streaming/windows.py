"""Windowed streaming reports over the message log.

* Route delay windows: event time is the update's version time; a
  10-minute watermark bounds the state and drops rows that arrive later
  than that, and each 5-minute window is emitted once, when final (append
  mode).
* Ingest rate: messages, distinct keys and empty values per arrival minute
  and log partition. Each micro-batch adds its own counts, which readers sum
  up, so partitions may lag behind each other by any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import has_text
from ..operators.stops import explode_positions
from ..plans.messages import parse_messages

ROUTE_DELAY_WINDOWS = T.StructType([
    T.StructField("route_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("avg_delay_s", T.DoubleType()),
])


def route_delay_windows(messages: DataFrame, window: str = "5 minutes",
                        watermark: str = "10 minutes") -> DataFrame:
    """Average reported delay per route and event-time window (stream or batch)."""
    parsed = parse_messages(messages).where(has_text("trip_id") & (F.col("timestamp") > 0))
    stops = explode_positions(parsed, "stop_time_updates", element="s", pos="pos")
    stops = stops.where(F.col("s.arrival_time").isNotNull() & (F.col("s.arrival_time") != 0))
    timed = stops.select("route_id", F.timestamp_seconds("timestamp").alias("event_time"),
                         F.col("s.arrival_delay").alias("arrival_delay"))
    return (timed.withWatermark("event_time", watermark)
                 .groupBy("route_id", F.window("event_time", window).alias("w"))
                 .agg(F.count(F.lit(1)).alias("n"), F.avg("arrival_delay").alias("avg_delay_s"))
                 .select("route_id", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "n", "avg_delay_s"))


def run_route_delay_windows(messages: DataFrame, out_path: str, checkpoint_path: str) -> None:
    """Append every finalised window to ``out_path``, processing what is available now."""
    query = (route_delay_windows(messages).writeStream
             .format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(out_path))
    query.awaitTermination()
    if query.exception():
        raise query.exception()


MINUTE_COUNTS = ("window_start timestamp, partition int, key binary, n_messages long, n_null_value long, "
                 "batch long")


def _per_key(messages: DataFrame) -> DataFrame:
    """Messages and empty values per arrival minute, partition and key."""
    empty = F.col("value").isNull() | (F.length("value") == 0)
    return (messages.groupBy(F.window("timestamp", "1 minute")["start"].alias("window_start"), "partition", "key")
            .agg(F.count("*").alias("n_messages"), F.count_if(empty).alias("n_null_value")))


def _per_minute(counts: DataFrame) -> DataFrame:
    by_key = (counts.groupBy("window_start", "partition", "key")
              .agg(F.sum("n_messages").alias("n_messages"), F.sum("n_null_value").alias("n_null_value")))
    return (by_key.groupBy("window_start", "partition")
            .agg(F.sum("n_messages").alias("n_messages"), F.count("key").alias("n_keys"),
                 F.sum("n_null_value").alias("n_null_value"))
            .select("window_start", "partition", "n_messages", "n_keys", "n_null_value"))


def messages_per_minute(messages: DataFrame) -> DataFrame:
    """Per arrival minute and partition: messages, distinct non-NULL keys, empty values."""
    return _per_minute(_per_key(messages))


def _write_counts(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # a batch that is run again replaces its own counts
        (_per_key(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(path))
    return write


def run_messages_per_minute(messages: DataFrame, out_path: str, checkpoint_path: str) -> None:
    """Add the counts of each micro-batch to the table at ``out_path``.

    Readers sum them up, so a message counts however late it comes, and the
    stream keeps no state.
    """
    query = (messages.writeStream.foreachBatch(_write_counts(out_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_messages_per_minute(spark: SparkSession, path: str) -> DataFrame:
    return _per_minute(spark.read.schema(MINUTE_COUNTS).parquet(path))
