"""Bronze ingestion: the message log, parsed, appended to the bronze history.

The job reads the message log as a stream from its earliest offset, parses
each value with the fixed payload schema, and appends one history row per
message, partitioned by route. Spark's file sink commits each micro-batch
through its metadata log, and the checkpoint records the source progress,
so a job stopped after any batch and restarted on the same checkpoint
neither loses nor repeats a message.

Offline, a folder of Parquet files with the Kafka envelope columns stands in
for the topic (``message_log_stream``); with a broker, pass the DataFrame of
``spark.readStream.format("kafka")`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.messages import PAYLOAD_COLUMNS, parse_messages
from ..schemas import MESSAGE_ENVELOPE, TRIP_UPDATE_WITH_CORRUPT
from ..sources import storage

# The history keeps route_id exactly as sent inside the files and partitions
# by a copy of it, so "" and NULL stay distinct in the rows themselves.
HISTORY_PARTITION = "route_partition"

BRONZE_HISTORY = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("arrived_at", T.TimestampType())]
    + list(TRIP_UPDATE_WITH_CORRUPT.fields)
    + [T.StructField(HISTORY_PARTITION, T.StringType())])


def message_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream the message-log files of ``folder`` (Kafka envelope columns); it may also be a single file."""
    reader = spark.readStream.schema(MESSAGE_ENVELOPE)
    if storage.is_file(spark, folder):
        # Spark streams folders only
        parent, _, file_glob = folder.rpartition("/")
        folder = parent or "."
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         **options: str) -> DataFrame:
    """The same envelope straight from a Kafka topic, from the earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def history_rows(messages: DataFrame) -> DataFrame:
    """Parsed history rows with the arrival time and the route partition column."""
    return (parse_messages(messages)
            .select("partition", "offset", "arrived_at", *PAYLOAD_COLUMNS)
            .withColumn(HISTORY_PARTITION, F.col("route_id")))


BATCHED_HISTORY = T.StructType(
    [f for f in BRONZE_HISTORY.fields if f.name != HISTORY_PARTITION]
    + [T.StructField("committed_at", T.TimestampType()),
       T.StructField("batch_id", T.LongType()),
       T.StructField(HISTORY_PARTITION, T.StringType())])


class _BatchStampedWriter:
    """``foreachBatch`` body: the batch's rows with its id and commit time.

    Each micro-batch lands in its own ``batch_id=`` folders, replaced with
    dynamic partition overwrite, so a batch retried after a failure replaces
    its own files and the history stays exactly once without a sink log.
    """

    def __init__(self, history_path: str):
        self.history_path = history_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("committed_at", F.current_timestamp())
                     .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        (rows.select(*[f.name for f in BATCHED_HISTORY.fields])
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id", HISTORY_PARTITION).parquet(self.history_path))


#: tasks that share the rows of one route, and so its files per micro-batch
ROUTE_TASKS = 8


def _by_route(rows: DataFrame) -> DataFrame:
    """Rows of a route brought together in a few tasks, so that a micro-batch writes few files."""
    return rows.repartition(F.col(HISTORY_PARTITION), F.pmod(F.xxhash64("partition", "offset"), F.lit(ROUTE_TASKS)))


def start_bronze_ingest(messages: DataFrame, history_path: str, checkpoint_path: str,
                        available_now: bool = True, processing_time: str | None = None,
                        stamp_batches: bool = False):
    """Start the append-only ingest; returns the StreamingQuery.

    By default Spark's file sink appends the rows, partitioned by route, and
    commits through its metadata log. With ``stamp_batches`` every row also
    carries its micro-batch id and commit time (the history then lands under
    ``batch_id=``/route folders), which commit-order upserts need.
    """
    if stamp_batches:
        writer = (_by_route(history_rows(messages)).writeStream
                  .foreachBatch(_BatchStampedWriter(history_path))
                  .option("checkpointLocation", checkpoint_path))
    else:
        writer = (_by_route(history_rows(messages)).writeStream
                  .format("parquet")
                  .outputMode("append")
                  .partitionBy(HISTORY_PARTITION)
                  .option("checkpointLocation", checkpoint_path))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(history_path)


def run_bronze_ingest(messages: DataFrame, history_path: str, checkpoint_path: str,
                      stamp_batches: bool = False) -> None:
    """Ingest everything available now, then stop."""
    query = start_bronze_ingest(messages, history_path, checkpoint_path, available_now=True,
                                stamp_batches=stamp_batches)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_history(spark: SparkSession, history_path: str, stamped: bool = False) -> DataFrame:
    """The committed bronze history (only files the sink's log committed).

    ``stamped`` reads a history written with ``stamp_batches`` and keeps its
    ``batch_id`` and ``committed_at`` columns.
    """
    if stamped:
        return (spark.read.schema(BATCHED_HISTORY).parquet(history_path)
                .select("partition", "offset", *PAYLOAD_COLUMNS, "arrived_at", "batch_id",
                        "committed_at"))
    return (spark.read.schema(BRONZE_HISTORY).parquet(history_path)
            .select("partition", "offset", *PAYLOAD_COLUMNS))


def history_stream(spark: SparkSession, history_path: str, stamped: bool = False) -> DataFrame:
    """The bronze history folder (output of ``start_bronze_ingest``) as a stream."""
    return spark.readStream.schema(BATCHED_HISTORY if stamped else BRONZE_HISTORY) \
        .parquet(history_path)


def history_as_updates(history: DataFrame) -> DataFrame:
    """History rows in the bronze-updates shape the silver jobs read.

    ``seq`` is the log offset: every message of a trip sits in one log
    partition, so offsets order the versions of a trip.
    """
    stamped = "batch_id" in history.columns
    batch_id = F.col("batch_id") if stamped else F.lit(None).cast("bigint")
    committed_at = F.col("committed_at") if stamped else F.lit(None).cast("timestamp")
    return history.select(F.col("offset").alias("seq"), batch_id.alias("batch_id"),
                          committed_at.alias("committed_at"),
                          "trip_id", "route_id", "timestamp", "stop_time_updates", "corrupt_record",
                          "arrived_at", "partition", "offset")
