"""Jobs and reports over fetched GTFS-Realtime feed snapshots.

Snapshot bodies are decoded once per job on the executors
(``functions.protobuf.decode_snapshots``); everything after the decode is
DataFrame work on the nested ``header`` and ``entity`` columns. A snapshot is
decodable when the fetch returned 200 and the body is a complete
FeedMessage; other snapshots keep their row with a ``decode_error``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import blank_to_null, encode_json, utf8_bytes
from ..functions.protobuf import decode_snapshots
from ..functions.time import event_time_text, whole_epoch_seconds
from ..operators.latest import keep_first
from ..operators.sequence import with_max_before, with_previous
from ..session import use_utc
from ..sources import message_log
from ..sources.tables import feed_snapshots, feed_sources

# --- decoding and profiling ------------------------------------------------------


def decoded(snapshots: DataFrame, kinds: Sequence[str] | None = ("trip_update",)) -> DataFrame:
    """Snapshot rows with ``decode_error``, ``header``, ``n_entities`` and ``entity`` columns.

    Every function here on headers or trip updates accepts raw snapshots or the
    output of this function, so a job that derives several outputs can decode
    once and reuse it. With ``kinds`` None, entities are checked and counted only.
    """
    if "decode_error" in snapshots.columns:
        return snapshots
    return decode_snapshots(snapshots, kinds)


def decodable(snapshots: DataFrame, kinds: Sequence[str] | None = ("trip_update",)) -> DataFrame:
    return decoded(snapshots, kinds).where(F.col("decode_error").isNull())


def _count(arr: Column, pred) -> Column:
    return F.array_size(F.filter(arr, pred))


def decode_feed(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot: decode error or header fields and entity counts."""
    d = decoded(snapshots)
    ent = F.col("entity")
    tus = F.filter(ent, lambda e: e["trip_update"].isNotNull())
    stops = F.flatten(F.transform(tus, lambda e: e["trip_update"]["stop_time_update"]))
    return d.select(
        "fetch_id", "decode_error",
        F.col("header.gtfs_realtime_version").alias("version"),
        F.col("header.timestamp").alias("header_ts"),
        F.array_size(ent).alias("n_entities"),
        F.array_size(tus).alias("n_trip_updates"),
        _count(ent, lambda e: e["has_vehicle"]).alias("n_vehicles"),
        _count(ent, lambda e: e["has_alert"]).alias("n_alerts"),
        F.array_size(stops).alias("n_stops"),
        _count(stops, lambda s: s["arrival"].isNull()).alias("n_stops_no_arrival"))


def feed_summary(snapshots: DataFrame) -> DataFrame:
    """Spec version, header time and entity count of every decodable snapshot."""
    return decodable(snapshots, None).select(
        "fetch_id", "source_id", "fetched_at",
        F.col("header.gtfs_realtime_version").alias("version"),
        F.col("header.timestamp").alias("header_ts"),
        "n_entities")


# (field path, parent kind, presence test) for the presence profile.
def _presence_columns(e: Column) -> list[tuple[str, Column, Column]]:
    tu = e["trip_update"]
    trip = tu["trip"]
    stops = F.coalesce(tu["stop_time_update"], F.array())
    arrivals = F.filter(F.transform(stops, lambda s: s["arrival"]), lambda a: a.isNotNull())
    one = F.lit(1)
    is_tu = tu.isNotNull().cast("int")
    has_trip = trip.isNotNull().cast("int")
    return [
        ("entity.id", one, e["id"].isNotNull().cast("int")),
        ("entity.trip_update", one, is_tu),
        ("entity.vehicle", one, e["has_vehicle"].cast("int")),
        ("entity.alert", one, e["has_alert"].cast("int")),
        ("trip_update.trip", is_tu, has_trip),
        ("trip.trip_id", has_trip, trip["trip_id"].isNotNull().cast("int")),
        ("trip.route_id", has_trip, trip["route_id"].isNotNull().cast("int")),
        ("trip_update.timestamp", is_tu, tu["timestamp"].isNotNull().cast("int")),
        ("trip_update.stop_time_update", is_tu, (F.array_size(stops) > 0).cast("int")),
        ("stop_time_update.stop_sequence", F.array_size(stops),
         _count(stops, lambda s: s["stop_sequence"].isNotNull())),
        ("stop_time_update.stop_id", F.array_size(stops),
         _count(stops, lambda s: s["stop_id"].isNotNull())),
        ("stop_time_update.arrival", F.array_size(stops),
         _count(stops, lambda s: s["arrival"].isNotNull())),
        ("stop_time_update.departure", F.array_size(stops),
         _count(stops, lambda s: s["departure"].isNotNull())),
        ("arrival.delay", F.array_size(arrivals),
         _count(arrivals, lambda a: a["delay"].isNotNull())),
        ("arrival.time", F.array_size(arrivals), _count(arrivals, lambda a: a["time"].isNotNull())),
    ]


def field_presence(snapshots: DataFrame) -> DataFrame:
    """How often each field path is set, over all entities of decodable snapshots.

    One pass: entities are exploded, every presence count is summed in a
    single global aggregate (partial sums on each task), and the one result
    row is unpivoted into one row per field path.
    """
    entities = decodable(snapshots).select(F.explode("entity").alias("e"))
    cols = _presence_columns(F.col("e"))
    sums = entities.agg(*[agg for i, (_, total, present) in enumerate(cols)
                          for agg in (F.sum(total).cast("bigint").alias(f"t{i}"),
                                      F.sum(present).cast("bigint").alias(f"p{i}"))])
    stack = ", ".join(f"'{name}', p{i}, t{i}" for i, (name, _, _) in enumerate(cols))
    return sums.select(F.expr(f"stack({len(cols)}, {stack}) AS (field, n_present, n_total)")) \
               .select("field", F.coalesce("n_present", F.lit(0)).alias("n_present"),
                       F.coalesce("n_total", F.lit(0)).alias("n_total"))


def nonempty_snapshots(snapshots: DataFrame) -> DataFrame:
    """Decodable snapshots holding at least one entity, with their entity count."""
    return (decodable(snapshots, None).where("n_entities > 0")
            .select("fetch_id", "source_id", "fetched_at", "n_entities"))


def _kind(e: Column) -> Column:
    return (F.when(e["trip_update"].isNotNull(), F.lit("trip_update"))
             .when(e["has_vehicle"], F.lit("vehicle"))
             .when(e["has_alert"], F.lit("alert"))
             .otherwise(F.lit("other")))


def first_entity(snapshots: DataFrame) -> DataFrame:
    """The entity at position 0 of each non-empty decodable snapshot, and its kind."""
    rows = decodable(snapshots).where(F.array_size("entity") > 0) \
        .select("fetch_id", F.get(F.col("entity"), 0).alias("e"))
    return rows.select("fetch_id", F.col("e.id").alias("entity_id"),
                       _kind(F.col("e")).alias("kind"),
                       F.col("e.trip_update.trip.trip_id").alias("trip_id"))


def entities(snapshots: DataFrame) -> DataFrame:
    """One row per entity of decodable snapshots with its 0-based ``entity_index``."""
    d = decodable(snapshots)
    keep = [c for c in d.columns if c != "entity"]
    return d.select(*keep, F.posexplode("entity").alias("entity_index", "e")) \
            .withColumn("entity_index", F.col("entity_index").cast("int"))


def trip_update_entities(snapshots: DataFrame) -> DataFrame:
    """Entities carrying a trip update, fields as decoded (NULL when absent)."""
    rows = entities(snapshots).where(F.col("e.trip_update").isNotNull())
    tu = F.col("e.trip_update")
    return rows.select("fetch_id", "entity_index", F.col("e.id").alias("entity_id"),
                       tu["trip"]["trip_id"].alias("trip_id"),
                       tu["trip"]["route_id"].alias("route_id"),
                       tu["timestamp"].alias("timestamp"),
                       F.coalesce(F.array_size(tu["stop_time_update"]), F.lit(0)).alias("n_stops"))


def _event_time(ev: Column) -> Column:
    """Time of an arrival or departure: NULL when absent, 0 when present without time."""
    return F.when(ev.isNotNull(), F.coalesce(ev["time"], F.lit(0).cast("bigint")))


def payload_stops(stops: Column) -> Column:
    """Stop list in the message payload shape, with the producer's defaults."""
    return F.transform(F.coalesce(stops, F.array()), lambda s: F.struct(
        F.coalesce(s["stop_id"], F.lit("")).alias("stop_id"),
        F.when(s["arrival"].isNotNull(), F.coalesce(s["arrival"]["delay"], F.lit(0)))
         .otherwise(F.lit(0)).cast("int").alias("arrival_delay"),
        _event_time(s["arrival"]).cast("bigint").alias("arrival_time")))


def event_stops(stops: Column) -> Column:
    """Stop list in the arrival-and-departure event shape."""
    return F.transform(F.coalesce(stops, F.array()), lambda s: F.struct(
        F.coalesce(s["stop_sequence"], F.lit(0).cast("bigint")).alias("stop_sequence"),
        _event_time(s["arrival"]).cast("bigint").alias("arrival_time"),
        _event_time(s["departure"]).cast("bigint").alias("departure_time")))


def trip_payloads(snapshots: DataFrame, header_time_fallback: bool = False) -> DataFrame:
    """Trip-update entities shaped as message payloads (absent text "", version 0).

    With ``header_time_fallback`` a trip update without its own timestamp
    takes the feed header time instead of 0, so its versions no longer tie.
    """
    rows = entities(snapshots).where(F.col("e.trip_update").isNotNull())
    tu = F.col("e.trip_update")
    version = [tu["timestamp"]]
    if header_time_fallback:
        version.append(F.col("header.timestamp"))
    return rows.select(
        "fetch_id", "entity_index", "source_id", "fetched_at",
        F.coalesce(tu["trip"]["trip_id"], F.lit("")).alias("trip_id"),
        F.coalesce(tu["trip"]["route_id"], F.lit("")).alias("route_id"),
        F.coalesce(*version, F.lit(0).cast("bigint")).alias("timestamp"),
        payload_stops(tu["stop_time_update"]).alias("stop_time_updates"))


def departure_payloads(snapshots: DataFrame) -> DataFrame:
    """Trip-update entities as arrival-and-departure events stamped with the header time."""
    rows = entities(snapshots).where(F.col("e.trip_update").isNotNull())
    tu = F.col("e.trip_update")
    return rows.select(
        "fetch_id", "entity_index", "fetched_at", F.col("e.id").alias("entity_id"),
        F.coalesce(tu["trip"]["trip_id"], F.lit("")).alias("trip_id"),
        F.coalesce(tu["trip"]["route_id"], F.lit("")).alias("route_id"),
        F.coalesce(F.col("header.timestamp"), F.lit(0).cast("bigint")).alias("timestamp"),
        event_stops(tu["stop_time_update"]).alias("stop_time_updates"))


def snapshot_fetch_errors(snapshots: DataFrame) -> DataFrame:
    """Quarantine of unusable snapshots with the reason ('fetch' or 'decode')."""
    bad = decoded(snapshots, None).where(F.col("decode_error").isNotNull())
    fetch_failed = (F.col("error").isNotNull() | F.col("status").isNull() |
                    (F.col("status") != 200))
    return bad.select("fetch_id", "source_id", "fetched_at", "status", "error",
                      F.when(fetch_failed, F.lit("fetch")).otherwise(F.lit("decode"))
                      .alias("reason"))


def duplicate_snapshots(snapshots: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Snapshots byte-identical to the previous non-empty fetch of the same feed.

    Bodies are compared by length and SHA-256 digest along the per-feed fetch
    order (an ordered scan in day chunks), so they never leave their scan task.
    Needs the raw snapshots (with ``content``), not decoded ones.
    """
    bodies = snapshots.where(F.col("content").isNotNull() & (F.length("content") > 0))
    digests = bodies.select("fetch_id", "source_id", "fetched_at",
                            F.struct(F.length("content").alias("length"),
                                     F.sha2(F.col("content"), 256).alias("sha256")).alias("digest"))
    chunk = F.floor(whole_epoch_seconds("fetched_at") / (86400 * chunk_days))
    scanned = with_previous(digests, ["source_id"], ["fetched_at", "fetch_id"],
                            ["fetch_id", "digest"], chunk=chunk)
    return (scanned.where(F.col("digest") == F.col("prev_digest"))
            .select("fetch_id", "source_id", F.col("prev_fetch_id").alias("previous_fetch_id")))


# --- publishing -------------------------------------------------------------------

def feed_to_messages(snapshots: DataFrame) -> DataFrame:
    """One keyed JSON trip-update message per trip-update entity, all entities kept."""
    p = trip_payloads(snapshots)
    return p.select("fetch_id", "entity_index",
                    utf8_bytes("trip_id").alias("key"),
                    encode_json("trip_id", "route_id", "timestamp", "stop_time_updates")
                    .alias("value"))


def feed_to_messages_first_entity(snapshots: DataFrame) -> DataFrame:
    """The single-entity producer: only entity 0, and only when it is a trip update."""
    p = trip_payloads(snapshots).where(F.col("entity_index") == 0)
    return p.select("fetch_id", utf8_bytes("trip_id").alias("key"),
                    encode_json("trip_id", "route_id", "timestamp", "stop_time_updates")
                    .alias("value"))


def stop_events_to_messages(snapshots: DataFrame) -> DataFrame:
    """Unkeyed arrival-and-departure event messages, one per trip-update entity."""
    p = departure_payloads(snapshots).drop("fetched_at")
    return p.select("fetch_id", "entity_index",
                    encode_json("entity_id", "trip_id", "route_id", "timestamp",
                                "stop_time_updates").alias("value"))


def feed_to_silver(snapshots: DataFrame) -> DataFrame:
    """Per-stop silver straight from archived snapshots.

    Trip payloads (producer defaults) are ordered by (fetched_at, fetch_id,
    entity index) as their message order; trip id ``""`` is dropped, route
    ``""`` is NULL, and the per-stop latest rule picks one row per key.
    """
    p = trip_payloads(snapshots).where(F.col("trip_id") != "") \
        .withColumn("route_id", blank_to_null("route_id"))
    stops = p.select("route_id", "trip_id", "timestamp", "fetched_at", "fetch_id", "entity_index",
                     F.posexplode("stop_time_updates").alias("pos", "s"))
    stops = stops.select("route_id", "trip_id", F.col("s.stop_id").alias("stop_id"), "timestamp",
                         "fetched_at", "fetch_id", "entity_index", "pos",
                         F.col("s.arrival_delay").alias("arrival_delay"),
                         F.col("s.arrival_time").alias("stop_arrival_time"))
    order = [F.col("timestamp").desc_nulls_last(), F.col("fetched_at").desc(),
             F.col("fetch_id").desc(), F.col("entity_index").desc(), F.col("pos").desc()]
    winners = keep_first(stops, ["route_id", "trip_id", "stop_id"], order)
    return winners.select("route_id", "trip_id", "stop_id",
                          event_time_text("timestamp").alias("event_time"),
                          "arrival_delay", "stop_arrival_time")


# --- feed health ---------------------------------------------------------------------

def first_entity_loss(sources: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per feed: decodable snapshots, all trip payloads, and first-entity-only payloads."""
    d = decodable(snapshots)
    per_source = d.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(F.array_size(F.filter("entity", lambda e: e["trip_update"].isNotNull())))
         .cast("bigint").alias("all_payloads"),
        F.count_if(F.get(F.col("entity"), 0)["trip_update"].isNotNull()).alias("first_payloads"))
    joined = sources.select("source_id").join(per_source, "source_id", "left")
    return joined.select("source_id",
                         *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                           for c in ["snapshots", "all_payloads", "first_payloads"]])


def snapshot_header_regressions(snapshots: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Snapshots whose header time is older than one already fetched from the feed."""
    rows = decodable(snapshots, None).where(F.col("header.timestamp").isNotNull()) \
        .select("fetch_id", "source_id", "fetched_at",
                F.col("header.timestamp").alias("header_ts"))
    chunk = F.floor(whole_epoch_seconds("fetched_at") / (86400 * chunk_days))
    scanned = with_max_before(rows, ["source_id"], ["fetched_at", "fetch_id"], "header_ts",
                              chunk=chunk, out="max_before")
    return scanned.where(F.col("header_ts") < F.col("max_before")) \
                  .select("fetch_id", "source_id", "header_ts", "max_before")


def feed_error_rate_daily(sources: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per feed and UTC day present in the snapshots: fetches, failures, stale repeats.

    The day list is a scalar subquery (one entry per day, bounded by the
    calendar), attached to every feed with ``explode``; the counts are one
    aggregation joined on (feed, day).
    """
    d = decoded(snapshots, None).withColumn("day", F.to_date("fetched_at"))
    fetch_failed = (F.col("error").isNotNull() | F.col("status").isNull() |
                    (F.col("status") != 200))
    repeats = duplicate_snapshots(snapshots).select("fetch_id", F.lit(1).alias("is_repeat"))
    counts = (d.join(repeats, "fetch_id", "left").groupBy("source_id", "day").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("decode_error").isNotNull() & fetch_failed).alias("n_fetch_errors"),
        F.count_if(F.col("decode_error").isNotNull() & ~fetch_failed).alias("n_decode_errors"),
        F.count_if(F.col("is_repeat") == 1).alias("n_stale_repeats")))
    days = snapshots.select(F.to_date("fetched_at").alias("day")).agg(
        F.array_sort(F.collect_set("day"))).scalar()
    grid = sources.select("source_id", F.explode(days).alias("day"))
    joined = grid.join(counts, ["source_id", "day"], "left")
    return joined.select("source_id", "day",
                         *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                           for c in ["n_fetches", "n_fetch_errors", "n_decode_errors",
                                     "n_stale_repeats"]])


def feed_freshness(sources: DataFrame, snapshots: DataFrame, stale_s: int = 300) -> DataFrame:
    """Per feed and UTC hour of fetch: how old the header time was when fetched."""
    rows = decodable(snapshots, None).where(F.col("header.timestamp").isNotNull())
    age = whole_epoch_seconds("fetched_at") - F.col("header.timestamp")
    per_hour = (rows.select("source_id", F.date_trunc("hour", "fetched_at").alias("hour"),
                            age.alias("age_s"))
                .groupBy("source_id", "hour")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("age_s").alias("avg_age_s"),
                     F.max("age_s").alias("max_age_s"),
                     F.count_if(F.col("age_s") > stale_s).alias("n_stale")))
    names = sources.select("source_id", "feed_name")
    return per_hour.join(names, "source_id", "left").select(
        "source_id", "feed_name", "hour", "n", "avg_age_s", "max_age_s", "n_stale")


def feed_entity_mix_daily(snapshots: DataFrame) -> DataFrame:
    """Per feed and UTC day: what the decodable snapshots carried.

    Counts snapshots, entities by kind, trip updates without a trip id or a
    version, and stop updates without an arrival, so a change in what a feed
    sends shows up the day it happens. One aggregation over per-snapshot
    counts taken with array functions (no explode).
    """
    d = decodable(snapshots)
    ent = F.col("entity")
    tus = F.filter(ent, lambda e: e["trip_update"].isNotNull())
    stops = F.flatten(F.transform(tus, lambda e: F.coalesce(e["trip_update"]["stop_time_update"],
                                                            F.array())))
    per_snapshot = d.select(
        "source_id", F.to_date("fetched_at").alias("day"),
        F.array_size(ent).alias("entities"), F.array_size(tus).alias("trip_updates"),
        _count(ent, lambda e: e["has_vehicle"]).alias("vehicles"),
        _count(ent, lambda e: e["has_alert"]).alias("alerts"),
        _count(tus, lambda e: e["trip_update"]["trip"]["trip_id"].isNull()).alias("no_trip_id"),
        _count(tus, lambda e: e["trip_update"]["timestamp"].isNull()).alias("no_version"),
        F.array_size(stops).alias("stops"),
        _count(stops, lambda s: s["arrival"].isNull()).alias("stops_no_arrival"))
    sums = ["entities", "trip_updates", "vehicles", "alerts", "no_trip_id", "no_version", "stops",
            "stops_no_arrival"]
    return per_snapshot.groupBy("source_id", "day").agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.sum(c).cast("bigint").alias(f"n_{c}") for c in sums])


# --- runners -------------------------------------------------------------------------

def _runner(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        use_utc(spark)
        return fn(feed_snapshots(spark, folder))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


def _runner_with_sources(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        use_utc(spark)
        return fn(feed_sources(spark, folder), feed_snapshots(spark, folder))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_decode_feed = _runner(decode_feed)
run_feed_summary = _runner(feed_summary)
run_field_presence = _runner(field_presence)
run_nonempty_snapshots = _runner(nonempty_snapshots)
run_first_entity = _runner(first_entity)
run_trip_update_entities = _runner(trip_update_entities)
run_snapshot_fetch_errors = _runner(snapshot_fetch_errors)
run_duplicate_snapshots = _runner(duplicate_snapshots)
run_feed_to_messages = _runner(feed_to_messages)
run_feed_to_messages_first_entity = _runner(feed_to_messages_first_entity)
run_stop_events_to_messages = _runner(stop_events_to_messages)
run_feed_to_silver = _runner(feed_to_silver)
run_snapshot_header_regressions = _runner(snapshot_header_regressions)
run_feed_entity_mix_daily = _runner(feed_entity_mix_daily)
run_first_entity_loss = _runner_with_sources(first_entity_loss)
run_feed_error_rate_daily = _runner_with_sources(feed_error_rate_daily)
run_feed_freshness = _runner_with_sources(feed_freshness)


def run_trip_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-update entities shaped as message payloads."""
    use_utc(spark)
    return trip_payloads(feed_snapshots(spark, folder)).drop("source_id", "fetched_at")


def run_departure_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-update entities shaped as arrival-and-departure events."""
    use_utc(spark)
    return departure_payloads(feed_snapshots(spark, folder)).drop("fetched_at")


#: low bits of a message's position that tell the entities of a snapshot apart
ENTITY_BITS = 16


def _position() -> Column:
    """Order of messages fetched at the same time, from the snapshot's id and the entity's place."""
    return F.shiftleft(F.col("fetch_id"), ENTITY_BITS).bitwiseOR(F.col("entity_index").cast("bigint"))


def trip_message_log(snapshots: DataFrame, topic: str = "trip_updates",
                     n_partitions: int = 12) -> DataFrame:
    """Trip-update messages as Kafka records, for a batch or a stream of snapshots.

    Keyed by trip id (so a trip stays in one log partition) and timestamped
    with the fetch time. Time, then offset, order the messages of a trip by
    (fetched_at, fetch_id, entity index). The snapshot and entity travel in the
    ``fetch_id`` and ``entity_index`` headers.
    """
    msgs = trip_payloads(snapshots).select(
        "fetch_id", "entity_index", "fetched_at", utf8_bytes("trip_id").alias("key"),
        encode_json("trip_id", "route_id", "timestamp", "stop_time_updates").alias("value"))
    return message_log.to_log(
        msgs, topic, _position(), n_partitions,
        {"fetch_id": F.col("fetch_id"), "entity_index": F.col("entity_index")},
        arrival=F.col("fetched_at"))


def first_entity_message_log(snapshots: DataFrame, topic: str = "trip_updates",
                             n_partitions: int = 12) -> DataFrame:
    """The single-entity producer's messages as Kafka records (``fetch_id`` header)."""
    msgs = trip_payloads(snapshots).where(F.col("entity_index") == 0).select(
        "fetch_id", "entity_index", "fetched_at", utf8_bytes("trip_id").alias("key"),
        encode_json("trip_id", "route_id", "timestamp", "stop_time_updates").alias("value"))
    return message_log.to_log(msgs, topic, _position(), n_partitions, {"fetch_id": F.col("fetch_id")},
                              arrival=F.col("fetched_at"))


def stop_event_message_log(snapshots: DataFrame, topic: str = "stop_events",
                           n_partitions: int = 6) -> DataFrame:
    """Unkeyed arrival-and-departure messages as Kafka records."""
    msgs = departure_payloads(snapshots).select(
        "fetch_id", "entity_index", "fetched_at",
        encode_json("entity_id", "trip_id", "route_id", "timestamp", "stop_time_updates").alias("value"))
    return message_log.to_log(
        msgs, topic, _position(), n_partitions,
        {"fetch_id": F.col("fetch_id"), "entity_index": F.col("entity_index")},
        arrival=F.col("fetched_at"))


def publish_trip_messages(snapshots: DataFrame, messages_path: str, quarantine_path: str,
                          topic: str = "trip_updates", n_partitions: int = 12) -> None:
    """Append the trip-update messages of ``snapshots`` to a message folder, and the
    snapshots that could not be used, with their reason, to a quarantine.

    Each of the two writes decodes the snapshots anew: that is cheaper than
    keeping all decoded entities.
    """
    message_log.write_message_log(trip_message_log(snapshots, topic, n_partitions), messages_path)
    snapshot_fetch_errors(snapshots).write.mode("append").parquet(quarantine_path)
