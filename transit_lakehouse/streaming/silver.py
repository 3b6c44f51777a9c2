"""Silver maintenance: bronze history in, route-partitioned silver tables out.

Two grains are kept, both as idempotent keyed upserts (``KeyedUpsert``):

* per stop: key (route_id, trip_id, stop_id), the latest prediction of every
  stop, so a stop missing from a newer update keeps its last prediction;
* per trip: key (route_id, trip_id), the latest whole update.

The stored tables keep the ordering columns (``timestamp``, ``seq``,
``pos``) next to the values; later batches need them to decide whether an
incoming row is newer. ``read_silver_stops`` / ``read_silver_trips`` hide
them. ``processing_timestamp`` is stamped once per micro-batch. Rows without
a usable trip id are appended to a rejects folder instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import blank_to_null, has_text
from ..functions.time import event_time_text
from ..operators.latest import newest_first
from ..operators.stops import explode_positions
from ..schemas import BRONZE_UPDATES, STOP_TIME_UPDATE
from .upsert import KeyedUpsert

SEQ_TIEBREAK = (("seq", T.LongType()),)

# Message-log order when no bronze seq exists: arrival time, then log
# partition, then offset.
MESSAGE_TIEBREAK = (("arrived_at", T.TimestampType()), ("partition", T.IntegerType()),
                    ("offset", T.LongType()))


def stored_stops_schema(tiebreak=SEQ_TIEBREAK) -> T.StructType:
    """Stored per-stop silver: visible columns, ordering columns, route partition."""
    return T.StructType([
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("arrival_delay", T.IntegerType()),
        T.StructField("stop_arrival_time", T.LongType()),
        T.StructField("processing_timestamp", T.TimestampType()),
        T.StructField("timestamp", T.LongType()),
        *[T.StructField(name, dtype) for name, dtype in tiebreak],
        T.StructField("pos", T.IntegerType()),
        T.StructField("route_id", T.StringType()),
    ])


def stored_trips_schema(tiebreak=SEQ_TIEBREAK) -> T.StructType:
    """Stored per-trip silver: visible columns, ordering columns, route partition."""
    return T.StructType([
        T.StructField("trip_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("stop_time_updates", T.ArrayType(STOP_TIME_UPDATE)),
        T.StructField("processing_timestamp", T.TimestampType()),
        *[T.StructField(name, dtype) for name, dtype in tiebreak],
        T.StructField("route_id", T.StringType()),
    ])


#: Parts of each route's folder, with trips spread over them by a hash. A batch rewrites the parts that
#: it touches, so a large table wants more of them. All writers of a table must use one number.
ROUTE_PARTS = 4

#: Under commit order the batch that wrote a row comes before its version.
COMMIT_TIEBREAK = (("batch_id", T.LongType()), *SEQ_TIEBREAK)

SILVER_STOPS_STORED = stored_stops_schema()
SILVER_TRIPS_STORED = stored_trips_schema()


def bronze_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream bronze history files (bronze_updates columns) from ``folder``."""
    reader = spark.readStream.schema(BRONZE_UPDATES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def rejected_updates(batch: DataFrame) -> DataFrame:
    """Rows that cannot enter keyed tables: NULL or empty trip id."""
    return batch.where(~has_text("trip_id"))


def stop_rows(batch: DataFrame, processing_ts, tiebreak=SEQ_TIEBREAK) -> DataFrame:
    """Stored per-stop rows of one batch of bronze updates."""
    keyed = batch.where(has_text("trip_id")).withColumn("route_id", blank_to_null("route_id"))
    stops = explode_positions(keyed, "stop_time_updates", element="s", pos="pos")
    return stops.select(
        "trip_id", F.col("s.stop_id").alias("stop_id"),
        event_time_text("timestamp").alias("event_time"),
        F.col("s.arrival_delay").alias("arrival_delay"),
        F.col("s.arrival_time").alias("stop_arrival_time"),
        F.lit(processing_ts).cast("timestamp").alias("processing_timestamp"),
        "timestamp", *[name for name, _ in tiebreak], "pos", "route_id")


def trip_rows(batch: DataFrame, processing_ts, tiebreak=SEQ_TIEBREAK) -> DataFrame:
    """Stored per-trip rows of one batch of bronze updates."""
    keyed = batch.where(has_text("trip_id")).withColumn("route_id", blank_to_null("route_id"))
    return keyed.select(
        "trip_id", "timestamp", event_time_text("timestamp").alias("event_time"),
        "stop_time_updates",
        F.lit(processing_ts).cast("timestamp").alias("processing_timestamp"),
        *[name for name, _ in tiebreak], "route_id")


class SilverSink:
    """``foreachBatch`` body: rejects appended, keyed rows upserted per route.

    ``tiebreak`` names the columns that order two updates of the same
    version (default the bronze ``seq``; ``MESSAGE_TIEBREAK`` for rows that
    come straight from the message log).

    ``ordering`` is ``event`` (the greatest version wins, whenever it arrives) or
    ``commit`` (rows of a later bronze ``batch_id`` always win, and versions only
    decide within one; use ``COMMIT_TIEBREAK``). Since each stored row keeps its
    ``batch_id``, an old batch delivered again changes nothing.
    """

    def __init__(self, silver_path: str, rejects_path: str | None, grain: str = "stop",
                 tiebreak=SEQ_TIEBREAK, ordering: str = "event", route_parts: int = ROUTE_PARTS):
        if grain not in ("stop", "trip"):
            raise ValueError("grain must be 'stop' or 'trip'")
        if ordering not in ("event", "commit"):
            raise ValueError("ordering must be 'event' or 'commit'")
        self.grain = grain
        self.rejects_path = rejects_path
        self.tiebreak = tuple(tiebreak)
        names = ["timestamp", *[name for name, _ in self.tiebreak if name != "batch_id"]]
        if ordering == "commit":
            names = ["batch_id", *names]
        if grain == "stop":
            schema, keys, names = stored_stops_schema(self.tiebreak), ["route_id", "trip_id", "stop_id"], [*names, "pos"]
        else:
            schema, keys = stored_trips_schema(self.tiebreak), ["route_id", "trip_id"]
        self.upsert = KeyedUpsert(silver_path, schema, keys, newest_first(*names), "route_id", "trip_id",
                                  route_parts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stamp = dt.datetime.now(dt.timezone.utc)
        # the batch feeds the rejects, the touched-route list and the merge:
        # read it from the source once
        batch = batch.persist()
        try:
            if self.rejects_path:
                # one folder per batch, replaced on a retry of the same batch
                (rejected_updates(batch).withColumn("rejected_batch", F.lit(batch_id))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("rejected_batch").parquet(self.rejects_path))
            rows = (stop_rows(batch, stamp, self.tiebreak) if self.grain == "stop"
                    else trip_rows(batch, stamp, self.tiebreak))
            self.upsert.merge(rows)
        finally:
            batch.unpersist()


def start_silver(bronze: DataFrame, silver_path: str, checkpoint_path: str,
                 rejects_path: str | None = None, grain: str = "stop",
                 available_now: bool = True, processing_time: str | None = None,
                 tiebreak=SEQ_TIEBREAK, ordering: str = "event", route_parts: int = ROUTE_PARTS):
    """Start the silver upsert stream over a bronze stream; returns the query."""
    sink = SilverSink(silver_path, rejects_path, grain, tiebreak, ordering, route_parts)
    writer = (bronze.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint_path))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_silver(bronze: DataFrame, silver_path: str, checkpoint_path: str,
               rejects_path: str | None = None, grain: str = "stop",
               tiebreak=SEQ_TIEBREAK, ordering: str = "event", route_parts: int = ROUTE_PARTS) -> None:
    """Apply everything available now, then stop."""
    query = start_silver(bronze, silver_path, checkpoint_path, rejects_path, grain,
                         tiebreak=tiebreak, ordering=ordering, route_parts=route_parts)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_silver_stops(spark: SparkSession, silver_path: str, tiebreak=SEQ_TIEBREAK) -> DataFrame:
    """The per-stop silver table as readers see it (ordering columns hidden)."""
    return (spark.read.schema(stored_stops_schema(tiebreak)).parquet(silver_path)
            .select("route_id", "trip_id", "stop_id", "event_time", "arrival_delay",
                    "stop_arrival_time", "processing_timestamp"))


def read_silver_trips(spark: SparkSession, silver_path: str, tiebreak=SEQ_TIEBREAK) -> DataFrame:
    """The per-trip silver table as readers see it."""
    return (spark.read.schema(stored_trips_schema(tiebreak)).parquet(silver_path)
            .select("route_id", "trip_id", "timestamp", "event_time", "stop_time_updates",
                    "processing_timestamp"))


def load_silver(rows: DataFrame, silver_path: str, grain: str = "stop", tiebreak=SEQ_TIEBREAK,
                route_parts: int = ROUTE_PARTS) -> None:
    """Start a silver table with existing rows in the stored shape; streams then upsert into it.

    Ordering columns that ``rows`` lack are NULL, so any incoming row of the same version wins.
    """
    sink = SilverSink(silver_path, None, grain, tiebreak, route_parts=route_parts)
    absent = {name: F.lit(None).cast(kind) for name, kind in sink.tiebreak if name not in rows.columns}
    sink.upsert.create(rows.withColumns(absent))


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Rows the silver stream set aside, once per bronze ``seq``.

    A row delivered again in a later micro-batch is rejected again; the
    first batch that rejected it is kept.
    """
    rejects = spark.read.parquet(rejects_path)
    first = F.min(F.struct("rejected_batch", "batch_id", "trip_id", "route_id", "timestamp",
                           "corrupt_record"))
    return (rejects.groupBy("seq").agg(first.alias("r"))
                   .select("seq", F.col("r.rejected_batch").cast("bigint").alias("rejected_batch"),
                           "r.batch_id", "r.trip_id", "r.route_id", "r.timestamp",
                           "r.corrupt_record"))
