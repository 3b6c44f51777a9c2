"""Silver tables derived from the bronze history.

The per-stop silver table holds, for every (route_id, trip_id, stop_id), the
latest prediction: the stop element with the greatest version ``timestamp``
(NULL loses), then the greatest bronze ``seq``, then the later position in
the stop list. A stop missing from a newer update keeps its last prediction.
``event_time`` is the winning version as ``yyyy-MM-dd HH:mm:ss`` UTC text.
Route ``""`` and NULL are one key value, a NULL ``stop_id`` is an ordinary
key value, and text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import blank_to_null
from ..functions.time import event_time_epoch, event_time_text
from ..operators.latest import keep_first, newest_first
from ..operators.stops import explode_positions
from ..session import use_utc
from ..sources.tables import bronze_updates, silver_stop_state
from .bronze import keyed_updates

STOP_KEY = ["route_id", "trip_id", "stop_id"]
SILVER_STOP_COLUMNS = ["route_id", "trip_id", "stop_id", "event_time", "arrival_delay",
                       "stop_arrival_time"]


def stop_predictions(updates: DataFrame) -> DataFrame:
    """One row per stop element: the update's columns plus ``pos`` and the stop fields."""
    exploded = explode_positions(updates, "stop_time_updates", element="stop", pos="pos")
    return (exploded
            .withColumn("stop_id", F.col("stop.stop_id"))
            .withColumn("arrival_delay", F.col("stop.arrival_delay"))
            .withColumn("stop_arrival_time", F.col("stop.arrival_time"))
            .drop("stop"))


def explode_stops(bronze: DataFrame) -> DataFrame:
    """Every stop prediction of every bronze row with a trip id, silver-shaped."""
    rows = bronze.where(F.col("trip_id").isNotNull())
    stops = stop_predictions(rows)
    return stops.select("seq", "pos", "trip_id", "route_id",
                        event_time_text("timestamp").alias("event_time"),
                        "stop_id", "arrival_delay", "stop_arrival_time")


def latest_stop_rows(bronze: DataFrame) -> DataFrame:
    """Winning stop element per (route, trip, stop) with its ordering columns."""
    stops = stop_predictions(keyed_updates(bronze))
    return keep_first(stops, STOP_KEY, newest_first("timestamp", "seq", "pos"))


def latest_stops(bronze: DataFrame) -> DataFrame:
    """The per-stop silver view over the whole bronze history."""
    return latest_stop_rows(bronze).select(
        "route_id", "trip_id", "stop_id", event_time_text("timestamp").alias("event_time"),
        "arrival_delay", "stop_arrival_time", "seq", "pos")


def silver_stops(bronze: DataFrame) -> DataFrame:
    """The per-stop silver table's columns (the rebuild and stream result)."""
    return latest_stops(bronze).select(*SILVER_STOP_COLUMNS)


def silver_trips(bronze: DataFrame, processing_time=None) -> DataFrame:
    """Per-trip enrichment of every bronze row whose trip id is not NULL.

    ``processing_timestamp`` is one value per batch: ``current_timestamp()``
    is folded to a single constant when the plan runs.
    """
    stamp = F.current_timestamp() if processing_time is None else F.lit(processing_time)
    rows = bronze.where(F.col("trip_id").isNotNull())
    return rows.select("seq", "trip_id", "route_id", "timestamp",
                       event_time_text("timestamp").alias("event_time"),
                       stamp.cast("timestamp").alias("processing_timestamp"))


def latest_trip_rows(bronze: DataFrame) -> DataFrame:
    """Per-trip silver: the latest whole update per (route, trip) with its event time."""
    winners = keep_first(keyed_updates(bronze), ["route_id", "trip_id"],
                         newest_first("timestamp", "seq"))
    return winners.select("route_id", "trip_id", "timestamp",
                          event_time_text("timestamp").alias("event_time"),
                          "stop_time_updates")


def commit_order_stops(bronze: DataFrame) -> DataFrame:
    """Per-stop silver where a later batch always overwrites earlier ones."""
    stops = stop_predictions(keyed_updates(bronze))
    winners = keep_first(stops, STOP_KEY, newest_first("batch_id", "timestamp", "seq", "pos"))
    return winners.select("route_id", "trip_id", "stop_id", "batch_id",
                          event_time_text("timestamp").alias("event_time"),
                          "arrival_delay", "stop_arrival_time")


def commit_order_into_state(state: DataFrame, bronze: DataFrame) -> DataFrame:
    """An existing per-stop table after all batches of ``bronze``, where the later one always overwrites.

    ``batch_id`` is NULL for rows that no batch has touched.
    """
    stored = state.withColumns({"route_id": blank_to_null("route_id"), "batch_id": F.lit(None).cast("bigint")})
    columns = [*SILVER_STOP_COLUMNS, "batch_id"]
    both = stored.select(columns).unionByName(commit_order_stops(bronze).select(columns))
    return keep_first(both, STOP_KEY, newest_first("batch_id"))


def upsert_into_state(state: DataFrame, bronze: DataFrame) -> DataFrame:
    """Merge the bronze stop predictions into an existing per-stop table.

    The newer event time wins (compared as a UTC instant); on equal times the
    incoming row beats the stored one, and among incoming rows the greater
    seq, then the later position. Keys only in the state keep their row.
    """
    incoming = stop_predictions(keyed_updates(bronze)).select(
        *STOP_KEY, event_time_text("timestamp").alias("event_time"),
        "arrival_delay", "stop_arrival_time",
        F.col("timestamp").alias("_t"), F.lit(1).alias("_src"), "seq", "pos")
    stored = state.select(
        F.when(F.col("route_id") != "", F.col("route_id")).alias("route_id"),
        "trip_id", "stop_id", "event_time", "arrival_delay", "stop_arrival_time",
        event_time_epoch("event_time").alias("_t"), F.lit(0).alias("_src"),
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("int").alias("pos"))
    merged = keep_first(stored.unionByName(incoming), STOP_KEY,
                        newest_first("_t", "_src", "seq", "pos"))
    return merged.select(*SILVER_STOP_COLUMNS)


def change_log(bronze: DataFrame) -> DataFrame:
    """Per bronze batch, the per-stop keys inserted or updated when it was applied.

    Each key's rows first reduce to one best element per batch (map-side
    combined), so the ordered scan over batches runs on one row per key and
    batch rather than one per update.
    """
    stops = stop_predictions(keyed_updates(bronze))
    values = F.struct(event_time_text("timestamp").alias("event_time"),
                      F.col("arrival_delay"), F.col("stop_arrival_time"))
    order = F.struct("timestamp", "seq", "pos")
    per_batch = stops.groupBy(*STOP_KEY, "batch_id").agg(
        F.max_by(F.struct(order.alias("o"), values.alias("v")), order).alias("best"))
    w = Window.partitionBy(*STOP_KEY).orderBy("batch_id")
    running = per_batch.withColumn(
        "winner", F.max_by("best", F.col("best.o")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    with_prev = running.withColumn("prev", F.lag("winner").over(w))
    changed = with_prev.where(F.col("prev").isNull() |
                              ~F.col("prev.v").eqNullSafe(F.col("winner.v")))
    return changed.select("batch_id", *STOP_KEY,
                          F.when(F.col("prev").isNull(), F.lit("insert"))
                          .otherwise(F.lit("update")).alias("change"))


# --- runners -----------------------------------------------------------------

def _runner(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        use_utc(spark)
        return fn(bronze_updates(spark, folder))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_explode_stops = _runner(explode_stops)
run_latest_stops = _runner(latest_stops)
run_silver_stops = _runner(silver_stops)
run_silver_trips = _runner(silver_trips)
run_latest_trip_rows = _runner(latest_trip_rows)
run_commit_order_stops = _runner(commit_order_stops)
run_change_log = _runner(change_log)


def run_upsert_into_state(spark: SparkSession, folder: str) -> DataFrame:
    """The stored per-stop table merged with every stop prediction of the bronze history."""
    use_utc(spark)
    return upsert_into_state(silver_stop_state(spark, folder), bronze_updates(spark, folder))


# --- expected results as SQL (DuckDB, over the stored tables as views) -----------

EVENT_TIME_SQL = "strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S')"

STOP_ROWS_CTE = """
stop_rows AS (
  SELECT seq, batch_id, trip_id, NULLIF(route_id, '') AS route_id, timestamp,
         s.stop_id AS stop_id, s.arrival_delay AS arrival_delay,
         s.arrival_time AS stop_arrival_time, pos
  FROM (SELECT *, unnest(stop_time_updates) AS s,
               CAST(generate_subscripts(stop_time_updates, 1) AS INTEGER) AS pos
        FROM bronze_updates WHERE trip_id IS NOT NULL AND trip_id <> ''))
"""

LATEST_STOPS_SQL = f"""
WITH {STOP_ROWS_CTE}
SELECT route_id, trip_id, stop_id, {EVENT_TIME_SQL} AS event_time, arrival_delay,
       stop_arrival_time, seq, pos
FROM stop_rows
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id, stop_id
                           ORDER BY timestamp DESC NULLS LAST, seq DESC, pos DESC) = 1
"""

SILVER_STOPS_SQL = f"""
WITH {STOP_ROWS_CTE}
SELECT route_id, trip_id, stop_id, {EVENT_TIME_SQL} AS event_time, arrival_delay,
       stop_arrival_time
FROM stop_rows
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id, stop_id
                           ORDER BY timestamp DESC NULLS LAST, seq DESC, pos DESC) = 1
"""

EXPLODE_STOPS_SQL = f"""
SELECT seq, pos, trip_id, route_id, {EVENT_TIME_SQL} AS event_time, s.stop_id AS stop_id,
       s.arrival_delay AS arrival_delay, s.arrival_time AS stop_arrival_time
FROM (SELECT *, unnest(stop_time_updates) AS s,
             CAST(generate_subscripts(stop_time_updates, 1) AS INTEGER) AS pos
      FROM bronze_updates WHERE trip_id IS NOT NULL)
"""

LATEST_TRIP_ROWS_SQL = f"""
SELECT rk AS route_id, trip_id, timestamp, {EVENT_TIME_SQL} AS event_time, stop_time_updates
FROM (SELECT *, NULLIF(route_id, '') AS rk FROM bronze_updates
      WHERE trip_id IS NOT NULL AND trip_id <> '')
QUALIFY row_number() OVER (PARTITION BY rk, trip_id
                           ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1
"""

COMMIT_ORDER_STOPS_SQL = f"""
WITH {STOP_ROWS_CTE}
SELECT route_id, trip_id, stop_id, batch_id, {EVENT_TIME_SQL} AS event_time, arrival_delay,
       stop_arrival_time
FROM stop_rows
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id, stop_id
                           ORDER BY batch_id DESC, timestamp DESC NULLS LAST, seq DESC,
                                    pos DESC) = 1
"""

UPSERT_INTO_STATE_SQL = f"""
WITH {STOP_ROWS_CTE},
candidates AS (
  SELECT route_id, trip_id, stop_id, {EVENT_TIME_SQL} AS event_time, arrival_delay,
         stop_arrival_time, timestamp AS t, 1 AS src, seq, pos FROM stop_rows
  UNION ALL
  SELECT NULLIF(route_id, ''), trip_id, stop_id, event_time, arrival_delay, stop_arrival_time,
         epoch(strptime(event_time, '%Y-%m-%d %H:%M:%S'))::BIGINT, 0, NULL, NULL
  FROM silver_stop_state)
SELECT route_id, trip_id, stop_id, event_time, arrival_delay, stop_arrival_time FROM candidates
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id, stop_id
                           ORDER BY t DESC NULLS LAST, src DESC, seq DESC NULLS LAST,
                                    pos DESC NULLS LAST) = 1
"""

COMMIT_ORDER_INTO_STATE_SQL = f"""
WITH {STOP_ROWS_CTE},
candidates AS (
  SELECT route_id, trip_id, stop_id, {EVENT_TIME_SQL} AS event_time, arrival_delay,
         stop_arrival_time, batch_id, timestamp AS t, seq, pos FROM stop_rows
  UNION ALL
  SELECT NULLIF(route_id, ''), trip_id, stop_id, event_time, arrival_delay, stop_arrival_time,
         NULL, NULL, NULL, NULL
  FROM silver_stop_state)
SELECT route_id, trip_id, stop_id, event_time, arrival_delay, stop_arrival_time, batch_id FROM candidates
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id, stop_id
                           ORDER BY batch_id DESC NULLS LAST, t DESC NULLS LAST, seq DESC, pos DESC) = 1
"""

CHANGE_LOG_SQL = f"""
WITH {STOP_ROWS_CTE},
batches AS (SELECT DISTINCT batch_id FROM bronze_updates),
keys AS (SELECT DISTINCT route_id, trip_id, stop_id FROM stop_rows),
per_batch AS (
  SELECT route_id, trip_id, stop_id, batch_id,
         arg_max(({EVENT_TIME_SQL}, arrival_delay, stop_arrival_time),
                 (timestamp IS NOT NULL, timestamp, seq, pos)) AS v,
         max((timestamp IS NOT NULL, timestamp, seq, pos)) AS o
  FROM stop_rows GROUP BY ALL),
running AS (
  SELECT *, arg_max(v, o) OVER (PARTITION BY route_id, trip_id, stop_id ORDER BY batch_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS winner
  FROM per_batch),
lagged AS (
  SELECT *, lag(winner) OVER (PARTITION BY route_id, trip_id, stop_id ORDER BY batch_id) AS prev
  FROM running)
SELECT batch_id, route_id, trip_id, stop_id,
       CASE WHEN prev IS NULL THEN 'insert' ELSE 'update' END AS change
FROM lagged WHERE prev IS NULL OR prev IS DISTINCT FROM winner
"""
