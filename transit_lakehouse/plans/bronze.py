"""Jobs and reports over the bronze history of parsed trip updates.

The bronze history is append-only: every delivered message is one row with
its source position ``seq``, its micro-batch ``batch_id`` and the parsed
payload. The current bronze view is derived from it with the record-key and
precombine rule: per ``(route_id, trip_id)`` the greatest ``timestamp`` wins,
then the greatest ``seq``. Route ``""`` and NULL are one key value (shown
NULL), rows without a trip id have no current row, and a NULL version loses
to any value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import blank_to_null, encode_json, has_text, utf8_bytes
from ..operators.latest import keep_first, newest_first
from ..session import use_utc
from ..sources import message_log
from ..sources.tables import bronze_updates

TRIP_KEY = ["route_id", "trip_id"]


def keyed_updates(bronze: DataFrame) -> DataFrame:
    """Rows that can enter keyed tables: non-empty trip id, route ``""`` as NULL."""
    return (bronze.where(has_text("trip_id"))
                  .withColumn("route_id", blank_to_null("route_id")))


def latest_trips(bronze: DataFrame) -> DataFrame:
    """Current row per (route, trip): greatest version, then greatest seq."""
    winners = keep_first(keyed_updates(bronze), TRIP_KEY, newest_first("timestamp", "seq"))
    return winners.select("route_id", "trip_id", "seq", "timestamp", "stop_time_updates")


def upsert_event_order(bronze: DataFrame) -> DataFrame:
    """Batches applied in order where the greatest (version, seq) always wins.

    Folding batches one by one with "replace when greater" equals one
    arg-max over all rows, so the result ignores batch boundaries, batch
    order and repeated batches; Spark computes it as one partial+final
    top-1 per key.
    """
    winners = keep_first(keyed_updates(bronze), TRIP_KEY, newest_first("timestamp", "seq"))
    return winners.select("route_id", "trip_id", "seq", "timestamp")


def upsert_commit_order(bronze: DataFrame) -> DataFrame:
    """Batches applied in order where a later batch always overwrites its keys.

    The version field only picks the winner inside one batch, so the winner
    of a key comes from the greatest batch holding it.
    """
    winners = keep_first(keyed_updates(bronze), TRIP_KEY,
                         newest_first("batch_id", "timestamp", "seq"))
    return winners.select("route_id", "trip_id", "seq", "timestamp", "batch_id")


def order_disagreements(bronze: DataFrame) -> DataFrame:
    """Trips whose current row differs between event and commit ordering.

    Both winners come out of one aggregation (one shuffle, combined on the
    map side); struct ordering puts NULL versions lowest.
    """
    row = F.struct("seq", "timestamp")
    both = (keyed_updates(bronze).groupBy(*TRIP_KEY).agg(
        F.max_by(row, F.struct("timestamp", "seq")).alias("event"),
        F.max_by(row, F.struct("batch_id", "timestamp", "seq")).alias("commit")))
    return (both.where(F.col("event.seq") != F.col("commit.seq"))
                .select(*TRIP_KEY,
                        F.col("event.seq").alias("event_seq"),
                        F.col("event.timestamp").alias("event_timestamp"),
                        F.col("commit.seq").alias("commit_seq"),
                        F.col("commit.timestamp").alias("commit_timestamp")))


def route_changes(bronze: DataFrame) -> DataFrame:
    """Trips seen under two or more routes (exact text), with their last route."""
    rows = bronze.where(has_text("trip_id") & has_text("route_id"))
    per_trip = rows.groupBy("trip_id").agg(
        F.array_sort(F.collect_set("route_id")).alias("routes"),
        F.count(F.lit(1)).alias("n_updates"),
        F.max_by("route_id", F.struct("timestamp", "seq")).alias("last_route"))
    return (per_trip.where(F.array_size("routes") >= 2)
                    .select("trip_id", "routes", "n_updates", "last_route"))


def zero_timestamp_ties(bronze: DataFrame) -> DataFrame:
    """Keys with two or more unversioned (timestamp 0) rows; arrival order decides."""
    per_key = keyed_updates(bronze).groupBy(*TRIP_KEY).agg(
        F.count_if(F.col("timestamp") == 0).alias("n_zero"),
        F.count_if(F.col("timestamp") != 0).alias("n_other"),
        F.max(F.when(F.col("timestamp") == 0, F.col("seq"))).alias("winner_seq"))
    return (per_key.where(F.col("n_zero") >= 2)
                   .select(*TRIP_KEY, "n_zero", (F.col("n_other") == 0).alias("all_zero"),
                           "winner_seq"))


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per micro-batch data-quality counts of the bronze history.

    A repeated version is a row whose (trip_id, route_id, timestamp, stop
    list) equals an earlier row (by seq) anywhere in the table; it counts in
    the batch where the extra copy landed. Rows are first counted per version
    and batch, on the map side too, so the window that finds repeats meets one
    row per batch even for the version of all corrupt rows, which is NULL
    throughout. Stop lists are compared by a SHA-256 digest of their JSON text
    (equal lists give equal text) and never shuffled.
    """
    stops = F.col("stop_time_updates")
    per_row = bronze.select(
        "batch_id", "seq", "trip_id", "route_id", "timestamp",
        F.sha2(F.to_json(stops), 256).alias("stops_sha256"),
        F.col("corrupt_record").isNotNull().alias("corrupt"),
        (~has_text("trip_id")).alias("no_trip"),
        (~has_text("route_id")).alias("no_route"),
        (stops.isNull() | (F.array_size(stops) == 0)).alias("no_stops"),
        F.coalesce(F.array_size(F.filter(stops, lambda s: s["arrival_time"].isNull())),
                   F.lit(0)).alias("stops_no_arrival"))
    version = ["trip_id", "route_id", "timestamp", "stops_sha256"]
    counted = per_row.groupBy(*version, "batch_id").agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("corrupt").alias("n_corrupt"),
        F.count_if("no_trip").alias("n_no_trip"),
        F.count_if("no_route").alias("n_no_route"),
        F.count_if(F.col("timestamp").isNull()).alias("n_ts_null"),
        F.count_if(F.col("timestamp") == 0).alias("n_ts_zero"),
        F.count_if("no_stops").alias("n_no_stops"),
        F.sum("stops_no_arrival").cast("bigint").alias("n_stops_no_arrival"))
    place = F.row_number().over(Window.partitionBy(*version).orderBy("first_seq", "batch_id"))
    sums = [c for c in counted.columns if c.startswith("n_")]
    return (counted.withColumn("n_dup_versions", F.col("n_rows") - F.when(place == 1, 1).otherwise(0))
            .groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in [*sums, "n_dup_versions"]]))


def changes_since(bronze: DataFrame, last_batch: int | None = None) -> DataFrame:
    """Bronze rows committed after ``last_batch``, as an incremental consumer reads them.

    Without ``last_batch`` the cut is the median batch of the table (the lower
    middle value for an even row count), computed as a scalar subquery so the
    whole read stays one plan.
    """
    if last_batch is None:
        cut = bronze.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).scalar()
    else:
        cut = F.lit(last_batch)
    return (bronze.where(F.col("batch_id") > cut)
                  .select("seq", "batch_id", "trip_id", "route_id", "timestamp", "corrupt_record"))


DEFAULT_RETENTION_CUTOFF = dt.datetime(2026, 3, 6, 0, 0, 0, tzinfo=dt.timezone.utc)


def retained_rows(bronze: DataFrame, cutoff: dt.datetime = DEFAULT_RETENTION_CUTOFF) -> DataFrame:
    """Rows kept by retention: committed at or after ``cutoff``, or still current.

    Current rows are found with the per-trip top-1 (one row per key leaves
    each map task), then matched back on ``seq``; adaptive execution
    broadcasts that side when its measured size allows.
    """
    current = (keep_first(keyed_updates(bronze), TRIP_KEY, newest_first("timestamp", "seq"))
               .select("seq", F.lit(True).alias("is_current")))
    marked = bronze.join(current, "seq", "left")
    return (marked.where((F.col("committed_at") >= F.lit(cutoff)) | F.col("is_current"))
                  .drop("is_current"))


def encode_messages(bronze: DataFrame) -> DataFrame:
    """Keyed JSON messages for the clean bronze rows, NULLs written out."""
    clean = bronze.where(F.col("corrupt_record").isNull())
    return clean.select(
        "seq",
        utf8_bytes("trip_id").alias("key"),
        encode_json("trip_id", "route_id", "timestamp", "stop_time_updates").alias("value"))


def bronze_message_log(bronze: DataFrame, topic: str = "trip_updates",
                       n_partitions: int = 12) -> DataFrame:
    """Re-encoded bronze rows as Kafka records, the ``seq`` as offset and in a header."""
    return message_log.to_log(encode_messages(bronze), topic, F.col("seq"), n_partitions,
                              {"seq": F.col("seq")})


# --- runners over a folder of stored tables ------------------------------------

def _runner(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        use_utc(spark)
        return fn(bronze_updates(spark, folder))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_latest_trips = _runner(latest_trips)
run_upsert_event_order = _runner(upsert_event_order)
run_upsert_commit_order = _runner(upsert_commit_order)
run_order_disagreements = _runner(order_disagreements)
run_route_changes = _runner(route_changes)
run_zero_timestamp_ties = _runner(zero_timestamp_ties)
run_quality_report = _runner(quality_report)
run_changes_since = _runner(changes_since)
run_encode_messages = _runner(encode_messages)


def run_retained_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by retention at the default cutoff, with the history's key columns."""
    use_utc(spark)
    kept = retained_rows(bronze_updates(spark, folder))
    return kept.select("seq", "batch_id", "committed_at", "trip_id", "route_id", "timestamp")


# --- expected results as SQL (DuckDB, over the stored tables as views) -----------
# Each statement states the result of the function of the same name, row for
# row; the test suite runs both and compares them.

KEYED_UPDATES_CTE = """
keyed AS (
  SELECT seq, batch_id, committed_at, trip_id, NULLIF(route_id, '') AS route_id, timestamp,
         stop_time_updates
  FROM bronze_updates WHERE trip_id IS NOT NULL AND trip_id <> '')
"""

LATEST_TRIPS_SQL = f"""
WITH {KEYED_UPDATES_CTE}
SELECT route_id, trip_id, seq, timestamp, stop_time_updates FROM keyed
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id
                           ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1
"""

UPSERT_EVENT_ORDER_SQL = f"""
WITH {KEYED_UPDATES_CTE}
SELECT route_id, trip_id, seq, timestamp FROM keyed
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id
                           ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1
"""

UPSERT_COMMIT_ORDER_SQL = f"""
WITH {KEYED_UPDATES_CTE}
SELECT route_id, trip_id, seq, timestamp, batch_id FROM keyed
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id
                           ORDER BY batch_id DESC, timestamp DESC NULLS LAST, seq DESC) = 1
"""

ORDER_DISAGREEMENTS_SQL = f"""
WITH {KEYED_UPDATES_CTE},
ev AS (SELECT route_id, trip_id, seq, timestamp FROM keyed
       QUALIFY row_number() OVER (PARTITION BY route_id, trip_id
                                  ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1),
co AS (SELECT route_id, trip_id, seq, timestamp FROM keyed
       QUALIFY row_number() OVER (PARTITION BY route_id, trip_id
                                  ORDER BY batch_id DESC, timestamp DESC NULLS LAST, seq DESC) = 1)
SELECT ev.route_id, ev.trip_id, ev.seq AS event_seq, ev.timestamp AS event_timestamp,
       co.seq AS commit_seq, co.timestamp AS commit_timestamp
FROM ev JOIN co ON ev.route_id IS NOT DISTINCT FROM co.route_id AND ev.trip_id = co.trip_id
WHERE ev.seq <> co.seq
"""

ROUTE_CHANGES_SQL = """
SELECT trip_id, list_sort(list_distinct(list(route_id))) AS routes, count(*) AS n_updates,
       arg_max(route_id, (COALESCE(timestamp IS NOT NULL, false), timestamp, seq)) AS last_route
FROM bronze_updates
WHERE trip_id IS NOT NULL AND trip_id <> '' AND route_id IS NOT NULL AND route_id <> ''
GROUP BY trip_id HAVING count(DISTINCT route_id) >= 2
"""

ZERO_TIMESTAMP_TIES_SQL = f"""
WITH {KEYED_UPDATES_CTE}
SELECT route_id, trip_id, count(*) FILTER (WHERE timestamp = 0) AS n_zero,
       count(*) FILTER (WHERE timestamp <> 0) = 0 AS all_zero,
       max(seq) FILTER (WHERE timestamp = 0) AS winner_seq
FROM keyed GROUP BY route_id, trip_id
HAVING count(*) FILTER (WHERE timestamp = 0) >= 2
"""

QUALITY_REPORT_SQL = """
WITH marked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, route_id, timestamp, stop_time_updates
                               ORDER BY seq) > 1 AS is_dup
  FROM bronze_updates)
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS n_corrupt,
       count(*) FILTER (WHERE trip_id IS NULL OR trip_id = '') AS n_no_trip,
       count(*) FILTER (WHERE route_id IS NULL OR route_id = '') AS n_no_route,
       count(*) FILTER (WHERE timestamp IS NULL) AS n_ts_null,
       count(*) FILTER (WHERE timestamp = 0) AS n_ts_zero,
       count(*) FILTER (WHERE stop_time_updates IS NULL OR len(stop_time_updates) = 0) AS n_no_stops,
       CAST(COALESCE(sum(len(list_filter(stop_time_updates, lambda s: s.arrival_time IS NULL))), 0)
            AS BIGINT) AS n_stops_no_arrival,
       count(*) FILTER (WHERE is_dup) AS n_dup_versions
FROM marked GROUP BY batch_id
"""

CHANGES_SINCE_SQL = """
SELECT seq, batch_id, trip_id, route_id, timestamp, corrupt_record FROM bronze_updates
WHERE batch_id > (SELECT quantile_disc(batch_id, 0.5) FROM bronze_updates)
"""

RETAINED_ROWS_SQL = f"""
WITH {KEYED_UPDATES_CTE},
current AS (SELECT seq FROM keyed
            QUALIFY row_number() OVER (PARTITION BY route_id, trip_id
                                       ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1)
SELECT seq, batch_id, committed_at, trip_id, route_id, timestamp FROM bronze_updates
WHERE committed_at >= TIMESTAMPTZ '2026-03-06 00:00:00+00' OR seq IN (SELECT seq FROM current)
"""
