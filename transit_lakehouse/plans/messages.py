"""Jobs and reports over the trip-update message log.

Messages arrive as a Kafka source delivers them: binary ``key`` (the UTF-8
trip id) and ``value`` (JSON text), plus ``topic``, ``partition``, ``offset``
and the arrival ``timestamp``. Values are decoded as UTF-8 with invalid bytes
replaced and parsed permissively against the fixed payload schema (see
``functions.payload``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import (blank_to_null, has_text, parse_trip_update, utf8_text)
from ..functions.time import event_time_text, whole_epoch_seconds
from ..operators.latest import keep_first
from ..operators.sequence import with_max_before
from ..operators.stops import explode_positions
from ..session import use_utc
from ..sources.tables import trip_messages

PAYLOAD_COLUMNS = ["trip_id", "route_id", "timestamp", "stop_time_updates", "corrupt_record"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """One typed row per delivered message, with its source position.

    The parse is a single projection over the scan (no shuffle); the raw
    value text is kept only in ``corrupt_record`` when some part failed.
    """
    parsed = messages.select(
        "partition", "offset", F.col("timestamp").alias("arrived_at"),
        parse_trip_update(utf8_text("value")).alias("p"))
    return parsed.select("partition", "offset", "arrived_at",
                         *[F.col(f"p.{c}").alias(c) for c in PAYLOAD_COLUMNS])


def messages_to_bronze_rows(messages: DataFrame) -> DataFrame:
    """Bronze history rows: every message, parsed, keyed by (partition, offset)."""
    return parse_messages(messages).select("partition", "offset", *PAYLOAD_COLUMNS)


def usable_messages(messages: DataFrame) -> DataFrame:
    """Parsed messages with a non-empty trip id and a version greater than 0."""
    return parse_messages(messages).where(has_text("trip_id") & (F.col("timestamp") > 0))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot enter the keyed tables, with the reason.

    'unparseable': corrupt text and no field recovered; 'empty': NULL or
    empty value or an object without any member; 'no_trip_id': anything else
    without a usable trip id, such as members with other names or NULL values.
    """
    text = utf8_text("value")
    parsed = messages.select("partition", "offset", text.alias("value_text"),
                             parse_trip_update(text).alias("p"))
    all_null = (F.col("p.trip_id").isNull() & F.col("p.route_id").isNull() &
                F.col("p.timestamp").isNull() & F.col("p.stop_time_updates").isNull())
    reason = (F.when(F.col("p.corrupt_record").isNotNull() & all_null, F.lit("unparseable"))
              .when(all_null & (F.coalesce(F.size(F.json_object_keys("value_text")), F.lit(0)) <= 0), F.lit("empty"))
              .otherwise(F.lit("no_trip_id")))
    return (parsed.where(~has_text("p.trip_id"))
                  .select("partition", "offset", reason.alias("reason"), "value_text"))


# Shadow schema: every member as raw text, to tell "absent" from "failed to parse".
_PRESENCE_SCHEMA = "timestamp string, stop_time_updates array<struct<arrival_delay:string>>"


def partly_corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages with a usable trip id that parsed only in part, and what was lost."""
    text = utf8_text("value")
    parsed = messages.select("partition", "offset", parse_trip_update(text).alias("p"),
                             F.from_json(text, _PRESENCE_SCHEMA).alias("raw"),
                             F.json_object_keys(text).alias("members"))
    rows = parsed.where(has_text("p.trip_id") & F.col("p.corrupt_record").isNotNull())
    # an explicit null is a member, too
    has_timestamp = (F.col("raw.timestamp").isNotNull()
                     | F.coalesce(F.array_contains("members", "timestamp"), F.lit(False)))
    timestamp_lost = has_timestamp & F.col("p.timestamp").isNull()
    raw_delays = F.col("raw.stop_time_updates")
    parsed_stops = F.col("p.stop_time_updates")
    lost = F.zip_with(raw_delays, parsed_stops,
                      lambda r, s: r["arrival_delay"].isNotNull() & s["arrival_delay"].isNull())
    n_lost = F.coalesce(F.array_size(F.filter(lost, lambda x: x)),
                        F.array_size(F.filter(raw_delays,
                                              lambda r: r["arrival_delay"].isNotNull())),
                        F.lit(0)).cast("int")
    return rows.select("partition", "offset", F.col("p.trip_id").alias("trip_id"),
                       timestamp_lost.alias("timestamp_lost"), n_lost.alias("n_stops_delay_lost"))


def dedup_redelivered(messages: DataFrame) -> DataFrame:
    """One row per distinct (key, value) bytes: the earliest copy and the copy count.

    Values are grouped by their SHA-256 digest and length rather than by the
    bytes themselves, so the shuffle carries a few dozen bytes per message
    instead of every message body; two different bodies would have to
    collide in SHA-256 to be merged. A NULL value groups with NULL values
    only (its digest is NULL), and an empty value with empty values.
    """
    first = F.struct("timestamp", "partition", "offset")
    digests = messages.select("key", "timestamp", "partition", "offset",
                              F.sha2(F.col("value"), 256).alias("value_sha256"),
                              F.length("value").alias("value_length"))
    grouped = digests.groupBy("key", "value_sha256", "value_length").agg(
        F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(F.col("first.partition").alias("partition"),
                          F.col("first.offset").alias("offset"), "copies")


def key_payload_mismatch(messages: DataFrame) -> DataFrame:
    """Messages whose key text differs (NULL-safe, byte-exact) from the payload trip id."""
    rows = messages.select("partition", "offset", utf8_text("key").alias("key_text"),
                           parse_trip_update(utf8_text("value"))["trip_id"].alias("trip_id"))
    return rows.where(~F.col("key_text").eqNullSafe(F.col("trip_id")))


def late_messages(messages: DataFrame, chunk_hours: int = 1) -> DataFrame:
    """Messages that arrived after a newer version of the same trip had arrived.

    The running maximum per (route, trip) is computed in hour chunks of
    arrival time (see ``operators.sequence``), so the hot shuttle trip is
    scanned by many tasks.
    """
    rows = (parse_messages(messages)
            .where(has_text("trip_id") & F.col("timestamp").isNotNull())
            .select("partition", "offset", "arrived_at", "route_id", "trip_id", "timestamp"))
    chunk = F.floor(whole_epoch_seconds("arrived_at") / (3600 * chunk_hours))
    scanned = with_max_before(rows, ["route_id", "trip_id"], ["arrived_at", "partition", "offset"],
                              "timestamp", chunk=chunk, out="newest_seen")
    return (scanned.where(F.col("newest_seen") > F.col("timestamp"))
                   .select("partition", "offset", "route_id", "trip_id", "timestamp",
                           "newest_seen", (F.col("newest_seen") - F.col("timestamp"))
                           .alias("behind_s")))


def message_arrival_lag(messages: DataFrame, slow_s: int = 300) -> DataFrame:
    """Per route and version hour: how long after its version time a message arrived."""
    rows = usable_messages(messages)
    lag = whole_epoch_seconds("arrived_at") - F.col("timestamp")
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600)
    return (rows.select(blank_to_null("route_id").alias("route_id"), hour.alias("hour"),
                        lag.alias("lag_s"))
                .groupBy("route_id", "hour")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("lag_s").alias("avg_lag_s"),
                     F.max("lag_s").alias("max_lag_s"),
                     F.count_if(F.col("lag_s") > slow_s).alias("n_over_300")))


def trip_lifecycle(messages: DataFrame) -> DataFrame:
    """First and last sighting, counts and outcome of every trip id in the log.

    ``ended`` is true when the latest version (greatest timestamp, then
    arrival) has an empty stop list. All of it is one aggregation per trip.
    """
    no_stops = F.coalesce(F.array_size("stop_time_updates") == 0, F.lit(False))
    # the distinct counts repeat each row: what they carry along has to be small
    rows = (parse_messages(messages).where(has_text("trip_id"))
            .select("trip_id", "route_id", "timestamp", "arrived_at", "partition", "offset",
                    no_stops.alias("no_stops")))
    latest = F.struct(F.col("timestamp"), F.col("arrived_at"), F.col("partition"), F.col("offset"))
    return rows.groupBy("trip_id").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("timestamp").alias("n_versions"),
        F.countDistinct("route_id").alias("n_routes"),
        F.max_by("no_stops", latest).alias("ended"))


def stale_trips(messages: DataFrame, stale_s: int = 1200) -> DataFrame:
    """Trips silent for over ``stale_s`` relative to the newest update, stops still pending.

    ``now`` is the greatest version in the log, taken as a scalar subquery.
    """
    rows = usable_messages(messages)
    rows = rows.withColumn("now", rows.agg(F.max("timestamp")).scalar())
    latest = keep_first(rows, ["route_id", "trip_id"],
                        [F.col("timestamp").desc(), F.col("arrived_at").desc(),
                         F.col("partition").desc(), F.col("offset").desc()])
    pending = F.exists("stop_time_updates", lambda s: s["arrival_time"] > F.col("now"))
    age = F.col("now") - F.col("timestamp")
    return (latest.where((age > stale_s) & F.coalesce(pending, F.lit(False)))
                  .select("route_id", "trip_id", F.col("timestamp").alias("last_timestamp"),
                          age.alias("age_s")))


def trip_activity_sessions(messages: DataFrame, gap_s: int = 1800,
                           chunk_hours: int = 6) -> DataFrame:
    """Sessions of each trip's updates, split where more than ``gap_s`` passes.

    Sessions are first built per (trip, chunk of version time) with Spark's
    ``session_window``, so a long-running trip is cut into parallel pieces;
    the partial sessions (a few per chunk) are then stitched across chunk
    borders whenever the gap between them is at most ``gap_s``.
    """
    text = utf8_text("value")
    rows = (messages.select(F.sha2(text, 256).alias("value_sha256"),
                            parse_trip_update(text).alias("p"))
            .select(F.col("p.trip_id").alias("trip_id"), F.col("p.timestamp").alias("timestamp"),
                    "value_sha256")
            .where(has_text("trip_id") & (F.col("timestamp") > 0)))
    # redeliveries count once: the value is compared by digest, so the
    # de-duplication shuffles a few dozen bytes per message, not the body
    distinct_updates = rows.dropDuplicates(["trip_id", "timestamp", "value_sha256"])
    ts = F.timestamp_seconds("timestamp")
    partial = (distinct_updates
               .withColumn("chunk", F.floor(F.col("timestamp") / (3600 * chunk_hours)))
               .groupBy("trip_id", "chunk",
                        F.session_window(ts, f"{gap_s} seconds").alias("sw"))
               .agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end"),
                    F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("trip_id").orderBy("start")
    stitched = (partial
                .withColumn("new_session",
                            F.coalesce(F.col("start") - F.lag("end").over(w) > gap_s, F.lit(True)))
                .withColumn("session", F.sum(F.col("new_session").cast("int")).over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (stitched.groupBy("trip_id", "session")
                    .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                         F.sum("n").alias("n_updates"))
                    .select("trip_id", "session_start", "session_end", "n_updates"))


def active_trips_sliding(messages: DataFrame, size_s: int = 900, slide_s: int = 300) -> DataFrame:
    """Distinct active trips per route in sliding windows of version time."""
    rows = usable_messages(messages)
    win = F.window(F.timestamp_seconds("timestamp"), f"{size_s} seconds", f"{slide_s} seconds")
    return (rows.groupBy("route_id", win.alias("w"))
                .agg(F.countDistinct("trip_id").alias("n_trips"),
                     F.count(F.lit(1)).alias("n_updates"))
                .select("route_id", F.col("w.start").alias("window_start"), "n_trips",
                        "n_updates"))


def approx_distinct_trips_per_route(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trips per route and UTC day."""
    rows = usable_messages(messages)
    day = F.to_date(F.timestamp_seconds("timestamp"))
    return (rows.groupBy("route_id", day.alias("day"))
                .agg(F.approx_count_distinct("trip_id", rsd).alias("approx_trips")))


def latest_stops_from_messages(messages: DataFrame) -> DataFrame:
    """Latest prediction per (route, trip, stop) straight from the message log.

    Winner: greatest version (NULL loses), then the later message (arrival
    timestamp, partition, offset), then the later list position.
    Redelivered copies tie and carry the same values.
    """
    rows = parse_messages(messages).where(has_text("trip_id"))
    rows = rows.withColumn("route_id", blank_to_null("route_id"))
    stops = explode_positions(rows, "stop_time_updates", element="stop", pos="pos")
    stops = stops.select("route_id", "trip_id", F.col("stop.stop_id").alias("stop_id"),
                         "timestamp", "arrived_at", "partition", "offset", "pos",
                         F.col("stop.arrival_delay").alias("arrival_delay"),
                         F.col("stop.arrival_time").alias("stop_arrival_time"))
    order = [F.col("timestamp").desc_nulls_last(), F.col("arrived_at").desc(),
             F.col("partition").desc(), F.col("offset").desc(), F.col("pos").desc()]
    winners = keep_first(stops, ["route_id", "trip_id", "stop_id"], order)
    return winners.select("route_id", "trip_id", "stop_id",
                          event_time_text("timestamp").alias("event_time"),
                          "arrival_delay", "stop_arrival_time")


# --- runners -----------------------------------------------------------------

def _runner(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        use_utc(spark)
        return fn(trip_messages(spark, folder))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_parse_messages = _runner(parse_messages)
run_messages_to_bronze_rows = _runner(messages_to_bronze_rows)
run_rejected_messages = _runner(rejected_messages)
run_partly_corrupt_messages = _runner(partly_corrupt_messages)
run_dedup_redelivered = _runner(dedup_redelivered)
run_key_payload_mismatch = _runner(key_payload_mismatch)
run_late_messages = _runner(late_messages)
run_message_arrival_lag = _runner(message_arrival_lag)
run_trip_lifecycle = _runner(trip_lifecycle)
run_stale_trips = _runner(stale_trips)
run_trip_activity_sessions = _runner(trip_activity_sessions)
run_active_trips_sliding = _runner(active_trips_sliding)
run_approx_distinct_trips_per_route = _runner(approx_distinct_trips_per_route)
run_latest_stops_from_messages = _runner(latest_stops_from_messages)
