"""Delay and schedule analytics over the bronze history and its silver views.

"Current" reports start from the per-stop silver view (latest prediction per
route, trip and stop). A stop counts as predicted only when its arrival time
is set and not 0: the payload writes "no arrival" as delay 0, which means
unknown rather than on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import has_text
from ..functions.time import hour_start
from ..operators.latest import keep_top
from ..operators.sequence import hour_chunk, with_previous
from ..operators.stops import adjacent_pairs, count_where
from ..session import use_utc
from ..sources.tables import bronze_updates
from .silver import LATEST_STOPS_SQL, latest_stop_rows, latest_stops, stop_predictions


def _arrived(col: str = "stop_arrival_time"):
    return F.col(col).isNotNull() & (F.col(col) != 0)


def predicted_stops(bronze: DataFrame) -> DataFrame:
    """Current per-stop predictions that carry an arrival time."""
    return latest_stops(bronze).where(_arrived())


def route_delay_summary(bronze: DataFrame) -> DataFrame:
    """Per route: predicted stops, trips, mean, largest and smallest current delay."""
    return predicted_stops(bronze).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.countDistinct("trip_id").alias("n_trips"),
        F.avg("arrival_delay").alias("avg_delay_s"),
        F.max("arrival_delay").alias("max_delay_s"),
        F.min("arrival_delay").alias("min_delay_s"))


def stop_delay_summary(bronze: DataFrame) -> DataFrame:
    """Per stop id (exact text): current predictions, routes, mean and largest delay."""
    rows = predicted_stops(bronze).where(F.col("stop_id").isNotNull())
    return rows.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.countDistinct(F.struct("route_id")).alias("n_routes"),
        F.avg("arrival_delay").alias("avg_delay_s"),
        F.max("arrival_delay").alias("max_delay_s"))


def on_time_share(bronze: DataFrame, early_s: int = 60, late_s: int = 300) -> DataFrame:
    """Per route: share of current predictions between ``early_s`` early and ``late_s`` late."""
    on_time = F.col("arrival_delay").between(-early_s, late_s)
    per_route = predicted_stops(bronze).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(on_time).alias("n_on_time"))
    return per_route.withColumn("share", F.col("n_on_time") / F.col("n"))


def delay_histogram(bronze: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Per route: current predictions counted in ``bucket_s``-second delay buckets."""
    bucket = F.floor(F.col("arrival_delay") / bucket_s).cast("int")
    return (predicted_stops(bronze).groupBy("route_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def delay_anomalies(bronze: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Current predictions more than ``threshold`` population deviations from their route mean.

    Route statistics are an aggregate (one row per route) joined back on the
    route, rather than a window that would gather a whole route in one task.
    """
    rows = predicted_stops(bronze)
    stats = rows.groupBy("route_id").agg(F.avg("arrival_delay").alias("mean"),
                                         F.stddev_pop("arrival_delay").alias("sd"))
    joined = (rows.join(stats, rows["route_id"].eqNullSafe(stats["route_id"]))
              .drop(stats["route_id"]))
    z = (F.col("arrival_delay") - F.col("mean")) / F.col("sd")
    return (joined.where((F.col("sd") > 0) &
                         (F.abs(F.col("arrival_delay") - F.col("mean")) > threshold * F.col("sd")))
                  .select("route_id", "trip_id", "stop_id", "arrival_delay", z.alias("z")))


def top_delayed_trips(bronze: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` trips with the largest current delay.

    The global order-and-limit plans as a per-partition top-n followed by a
    merge of those small lists, so no task sorts the whole input.
    """
    per_trip = predicted_stops(bronze).groupBy("route_id", "trip_id").agg(
        F.max("arrival_delay").alias("max_delay_s"))
    order = [F.col("max_delay_s").desc(), F.col("trip_id").asc_nulls_first(),
             F.col("route_id").asc_nulls_first()]
    top = per_trip.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "route_id", "trip_id", "max_delay_s")


def stop_arrival_board(bronze: DataFrame, at: int = 1772712000, n: int = 3) -> DataFrame:
    """Next ``n`` predicted arrivals per stop at or after epoch second ``at``."""
    candidates = latest_stops(bronze).where(F.col("stop_id").isNotNull() &
                                            (F.col("stop_arrival_time") >= at))
    order = [F.col("stop_arrival_time").asc(), F.col("route_id").asc_nulls_first(),
             F.col("trip_id").asc_nulls_first()]
    board = keep_top(candidates, ["stop_id"], order, n, rank_col="rank")
    return board.select("stop_id", F.col("rank").cast("int").alias("rank"), "route_id", "trip_id",
                        "stop_arrival_time", "arrival_delay")


def _headway_rows(bronze: DataFrame) -> DataFrame:
    return latest_stops(bronze).where(F.col("stop_id").isNotNull() & _arrived())


def headways(bronze: DataFrame, chunk_hours: int = 1) -> DataFrame:
    """Predicted gap to the previous trip of the same route at the same stop.

    The ordered scan per (route, stop) runs in hour chunks of arrival time,
    so a busy stop is spread over many tasks.
    """
    rows = _headway_rows(bronze).select("route_id", "stop_id", "trip_id", "stop_arrival_time")
    scanned = with_previous(rows, ["route_id", "stop_id"], ["stop_arrival_time", "trip_id"],
                            ["trip_id", "stop_arrival_time"],
                            chunk=hour_chunk("stop_arrival_time", chunk_hours))
    return (scanned.where(F.col("prev_trip_id").isNotNull())
                   .select("route_id", "stop_id", "trip_id", "stop_arrival_time", "prev_trip_id",
                           (F.col("stop_arrival_time") - F.col("prev_stop_arrival_time"))
                           .alias("headway_s")))


def bunching_pairs(bronze: DataFrame, gap_s: int = 60) -> DataFrame:
    """Pairs of trips of one route reaching one stop within ``gap_s`` seconds.

    A band join: arrivals fall in ``gap_s`` wide buckets, each row meets the
    rows of its own bucket and of the bucket before, which holds every pair
    within the gap and nothing far apart. Each unordered pair is produced once.
    """
    rows = _headway_rows(bronze).select("route_id", "stop_id", "trip_id", "stop_arrival_time")
    rows = rows.withColumn("bucket", F.floor(F.col("stop_arrival_time") / gap_s))
    a = rows.alias("a")
    b = (rows.withColumn("probe", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)))
             .alias("b"))
    cond = [F.col("a.route_id").eqNullSafe(F.col("b.route_id")),
            F.col("a.stop_id") == F.col("b.stop_id"),
            F.col("a.bucket") == F.col("b.probe")]
    joined = a.join(b, cond)
    same_bucket = F.col("a.bucket") == F.col("b.bucket")
    keep = ((same_bucket & (F.col("a.trip_id") < F.col("b.trip_id"))) | ~same_bucket)
    diff = F.abs(F.col("a.stop_arrival_time") - F.col("b.stop_arrival_time"))
    pairs = joined.where(keep & (diff <= gap_s))
    return pairs.select(
        F.col("a.route_id").alias("route_id"), F.col("a.stop_id").alias("stop_id"),
        F.least("a.trip_id", "b.trip_id").alias("trip_a"),
        F.greatest("a.trip_id", "b.trip_id").alias("trip_b"),
        diff.alias("gap_s"))


def hourly_route_delay(bronze: DataFrame, late_s: int = 300) -> DataFrame:
    """Tumbling UTC-hour windows of reported delay per route over all versions."""
    rows = (stop_predictions(bronze.where(has_text("trip_id") & (F.col("timestamp") > 0)))
            .where(_arrived()))
    return rows.groupBy("route_id", hour_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("arrival_delay").alias("avg_delay_s"),
        (F.count_if(F.col("arrival_delay") > late_s) / F.count(F.lit(1))).alias("p_late"))


def trip_delay_progression(bronze: DataFrame, chunk_hours: int = 6) -> DataFrame:
    """Change of a trip's first-stop delay from one version to the next."""
    rows = bronze.where(has_text("trip_id") & (F.col("timestamp") > 0) &
                        (F.array_size("stop_time_updates") > 0))
    rows = rows.select("seq", "route_id", "trip_id", "timestamp",
                       F.col("stop_time_updates")[0]["arrival_delay"].alias("delay"))
    scanned = with_previous(rows, ["route_id", "trip_id"], ["timestamp", "seq"], ["delay"],
                            chunk=hour_chunk("timestamp", chunk_hours))
    return scanned.select("seq", "route_id", "trip_id", "timestamp", "delay",
                          F.col("prev_delay"),
                          (F.col("delay") - F.col("prev_delay")).alias("change_s"))


def _revision_rows(bronze: DataFrame) -> DataFrame:
    rows = stop_predictions(bronze.where(has_text("trip_id")))
    return rows.where(F.col("stop_arrival_time").isNotNull() & (F.col("stop_arrival_time") != 0))


def prediction_revisions(bronze: DataFrame, chunk_hours: int = 6) -> DataFrame:
    """Per stop of a trip: versions, revisions of the arrival, first and last arrival."""
    rows = _revision_rows(bronze).select("route_id", "trip_id", "stop_id", "timestamp", "seq",
                                         "pos", "stop_arrival_time")
    scanned = with_previous(rows, ["route_id", "trip_id", "stop_id"], ["timestamp", "seq", "pos"],
                            ["stop_arrival_time"], chunk=hour_chunk("timestamp", chunk_hours))
    order = F.struct(F.col("timestamp"), F.col("seq"), F.col("pos"))
    revised = (F.col("prev_stop_arrival_time").isNotNull() &
               (F.col("prev_stop_arrival_time") != F.col("stop_arrival_time")))
    per_key = scanned.groupBy("route_id", "trip_id", "stop_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(revised).alias("n_revisions"),
        F.min_by("stop_arrival_time", order).alias("first_arrival"),
        F.max_by("stop_arrival_time", order).alias("last_arrival"))
    return per_key.withColumn("drift_s", F.col("last_arrival") - F.col("first_arrival"))


HORIZON_BUCKETS = [(0, 5, "0-5"), (5, 15, "5-15"), (15, 30, "15-30"), (30, 60, "30-60"),
                   (60, None, "60+")]


def prediction_error_by_horizon(bronze: DataFrame) -> DataFrame:
    """Error of earlier predictions against the last one, by minutes before arrival."""
    rows = _revision_rows(bronze).select("route_id", "trip_id", "stop_id", "timestamp", "seq",
                                         "pos", "stop_arrival_time")
    key = ["route_id", "trip_id", "stop_id"]
    order = F.struct(F.col("timestamp"), F.col("seq"), F.col("pos"))
    final = rows.groupBy(*key).agg(F.max_by("stop_arrival_time", order).alias("last_arrival"),
                                   F.max(order).alias("last_order"))
    cond = [rows[k].eqNullSafe(final[k]) for k in key]
    joined = rows.join(final, cond).select(rows["*"], "last_arrival", "last_order")
    earlier = joined.where((F.struct("timestamp", "seq", "pos") < F.col("last_order")) &
                           (F.col("timestamp") > 0))
    horizon = F.col("last_arrival") - F.col("timestamp")
    label = F.lit(None).cast("string")
    for lo, hi, name in reversed(HORIZON_BUCKETS):
        cond_b = horizon >= lo * 60 if hi is None else (horizon >= lo * 60) & (horizon < hi * 60)
        label = F.when(cond_b, F.lit(name)).otherwise(label)
    error = F.col("stop_arrival_time") - F.col("last_arrival")
    return (earlier.where(horizon >= 0).withColumn("horizon", label).withColumn("error", error)
            .groupBy("horizon").agg(F.count(F.lit(1)).alias("n"),
                                    F.avg(F.abs("error")).alias("mean_abs_error_s"),
                                    F.avg("error").alias("mean_error_s")))


def _valid_arrival(x):
    return x["arrival_time"].isNotNull() & (x["arrival_time"] != 0)


def segment_run_times(bronze: DataFrame) -> DataFrame:
    """Predicted running time between neighbouring stops, per route segment."""
    rows = bronze.where(has_text("trip_id"))
    pairs = F.filter(adjacent_pairs("stop_time_updates"),
                     lambda p: p["a"]["stop_id"].isNotNull() & p["b"]["stop_id"].isNotNull() &
                     _valid_arrival(p["a"]) & _valid_arrival(p["b"]))
    seg = rows.select("route_id", F.explode(pairs).alias("p"))
    seg = seg.select("route_id", F.col("p.a.stop_id").alias("from_stop"),
                     F.col("p.b.stop_id").alias("to_stop"),
                     (F.col("p.b.arrival_time") - F.col("p.a.arrival_time")).alias("run_s"))
    return seg.groupBy("route_id", "from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("n"), F.avg("run_s").alias("avg_run_s"),
        F.min("run_s").alias("min_run_s"), F.max("run_s").alias("max_run_s"))


def arrival_order_violations(bronze: DataFrame) -> DataFrame:
    """Updates whose predicted arrivals go backwards between neighbouring stops."""
    rows = bronze.where(has_text("trip_id"))
    n_bad = count_where(adjacent_pairs("stop_time_updates"),
                        lambda p: _valid_arrival(p["a"]) & _valid_arrival(p["b"]) &
                        (p["b"]["arrival_time"] < p["a"]["arrival_time"]))
    flagged = rows.select("seq", "trip_id", "route_id", n_bad.alias("n_violations"))
    return flagged.where(F.col("n_violations") > 0)


def approx_delay_quantiles(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of reported delay per route (rank error 1/accuracy)."""
    rows = stop_predictions(bronze.where(has_text("trip_id"))).where(_arrived())
    q = F.percentile_approx("arrival_delay", [0.5, 0.9, 0.99], accuracy)
    per_route = rows.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_route.select("route_id", "n", F.col("q")[0].cast("int").alias("p50"),
                            F.col("q")[1].cast("int").alias("p90"),
                            F.col("q")[2].cast("int").alias("p99"))


def stop_prediction_age(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How old the current per-stop predictions are, per route.

    Age is the newest version time in the whole history minus the version
    of each current prediction (stops with an arrival only). A silver table
    whose predictions are hours old means its feed stopped updating them.
    The newest version is a scalar subquery; quantiles are approximate with
    rank error ``1/accuracy``.
    """
    rows = latest_stop_rows(bronze).where(_arrived())
    newest = bronze.where(has_text("trip_id")).agg(F.max("timestamp")).scalar()
    aged = rows.select("route_id", (newest - F.col("timestamp")).alias("age_s"))
    q = F.percentile_approx("age_s", [0.5, 0.9], accuracy)
    return (aged.groupBy("route_id")
                .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("age_s").alias("max_age_s"),
                     F.count_if(F.col("age_s") > 3600).alias("n_older_1h"))
                .select("route_id", "n", F.col("q")[0].alias("p50_age_s"),
                        F.col("q")[1].alias("p90_age_s"), "max_age_s", "n_older_1h"))


def busiest_stops(bronze: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Heavy hitters: stops named in at least ``min_share`` of all stop predictions.

    The default lists every stop with a share of 1% or more and nothing
    below 0.75%.
    Counts are exact: a grouped count is combined on the map side and its
    state is one counter per distinct stop, which stays small however many
    updates there are, so no sketch is needed to bound memory.
    """
    stops = bronze.select(F.explode("stop_time_updates").alias("s"))
    counts = (stops.where(F.col("s").isNotNull())
                   .groupBy(F.col("s.stop_id").alias("stop_id"))
                   .agg(F.count(F.lit(1)).alias("approx_count")))
    total = stops.where(F.col("s").isNotNull()).agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("stop_id").isNotNull() &
                         (F.col("approx_count") >= total * F.lit(min_share)))
                  .select("stop_id", "approx_count"))


# --- runners -----------------------------------------------------------------

def _runner(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        use_utc(spark)
        return fn(bronze_updates(spark, folder))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_route_delay_summary = _runner(route_delay_summary)
run_stop_delay_summary = _runner(stop_delay_summary)
run_on_time_share = _runner(on_time_share)
run_delay_histogram = _runner(delay_histogram)
run_delay_anomalies = _runner(delay_anomalies)
run_top_delayed_trips = _runner(top_delayed_trips)
run_stop_arrival_board = _runner(stop_arrival_board)
run_headways = _runner(headways)
run_bunching_pairs = _runner(bunching_pairs)
run_hourly_route_delay = _runner(hourly_route_delay)
run_trip_delay_progression = _runner(trip_delay_progression)
run_prediction_revisions = _runner(prediction_revisions)
run_prediction_error_by_horizon = _runner(prediction_error_by_horizon)
run_segment_run_times = _runner(segment_run_times)
run_arrival_order_violations = _runner(arrival_order_violations)
run_approx_delay_quantiles = _runner(approx_delay_quantiles)
run_busiest_stops = _runner(busiest_stops)
run_stop_prediction_age = _runner(stop_prediction_age)


# --- expected results as SQL (DuckDB, over the stored tables as views) -----------

PREDICTED_CTE = f"""
latest AS ({LATEST_STOPS_SQL}),
predicted AS (SELECT * FROM latest WHERE stop_arrival_time IS NOT NULL AND stop_arrival_time <> 0)
"""

ROUTE_DELAY_SUMMARY_SQL = f"""
WITH {PREDICTED_CTE}
SELECT route_id, count(*) AS n_stops, count(DISTINCT trip_id) AS n_trips,
       avg(arrival_delay) AS avg_delay_s, max(arrival_delay) AS max_delay_s,
       min(arrival_delay) AS min_delay_s
FROM predicted GROUP BY route_id
"""

STOP_DELAY_SUMMARY_SQL = f"""
WITH {PREDICTED_CTE}
SELECT stop_id, count(*) AS n_predictions, count(DISTINCT COALESCE(route_id, chr(0))) AS n_routes,
       avg(arrival_delay) AS avg_delay_s, max(arrival_delay) AS max_delay_s
FROM predicted WHERE stop_id IS NOT NULL GROUP BY stop_id
"""

ON_TIME_SHARE_SQL = f"""
WITH {PREDICTED_CTE}
SELECT route_id, count(*) AS n,
       count(*) FILTER (WHERE arrival_delay BETWEEN -60 AND 300) AS n_on_time,
       count(*) FILTER (WHERE arrival_delay BETWEEN -60 AND 300) / count(*) AS share
FROM predicted GROUP BY route_id
"""

DELAY_HISTOGRAM_SQL = f"""
WITH {PREDICTED_CTE}
SELECT route_id, CAST(floor(arrival_delay / 60.0) AS INTEGER) AS bucket, count(*) AS n
FROM predicted GROUP BY ALL
"""

DELAY_ANOMALIES_SQL = f"""
WITH {PREDICTED_CTE},
stats AS (SELECT route_id, avg(arrival_delay) AS m, stddev_pop(arrival_delay) AS sd
          FROM predicted GROUP BY route_id)
SELECT p.route_id, p.trip_id, p.stop_id, p.arrival_delay, (p.arrival_delay - m) / sd AS z
FROM predicted p JOIN stats s ON p.route_id IS NOT DISTINCT FROM s.route_id
WHERE sd > 0 AND abs(p.arrival_delay - m) > 3 * sd
"""

TOP_DELAYED_TRIPS_SQL = f"""
WITH {PREDICTED_CTE},
per_trip AS (SELECT route_id, trip_id, max(arrival_delay) AS max_delay_s
             FROM predicted GROUP BY route_id, trip_id)
SELECT CAST(row_number() OVER (ORDER BY max_delay_s DESC, trip_id ASC NULLS FIRST,
                               route_id ASC NULLS FIRST) AS INTEGER) AS rank,
       route_id, trip_id, max_delay_s
FROM per_trip ORDER BY rank LIMIT 10
"""

STOP_ARRIVAL_BOARD_SQL = f"""
WITH latest AS ({LATEST_STOPS_SQL})
SELECT stop_id, CAST(row_number() OVER w AS INTEGER) AS rank, route_id, trip_id,
       stop_arrival_time, arrival_delay
FROM latest WHERE stop_id IS NOT NULL AND stop_arrival_time >= 1772712000
WINDOW w AS (PARTITION BY stop_id ORDER BY stop_arrival_time, route_id ASC NULLS FIRST,
             trip_id ASC NULLS FIRST)
QUALIFY row_number() OVER w <= 3
"""

HEADWAYS_SQL = f"""
WITH {PREDICTED_CTE},
ordered AS (
  SELECT route_id, stop_id, trip_id, stop_arrival_time,
         lag(trip_id) OVER w AS prev_trip_id, lag(stop_arrival_time) OVER w AS prev_arrival
  FROM predicted WHERE stop_id IS NOT NULL
  WINDOW w AS (PARTITION BY route_id, stop_id ORDER BY stop_arrival_time, trip_id))
SELECT route_id, stop_id, trip_id, stop_arrival_time, prev_trip_id,
       stop_arrival_time - prev_arrival AS headway_s
FROM ordered WHERE prev_trip_id IS NOT NULL
"""

BUNCHING_PAIRS_SQL = f"""
WITH {PREDICTED_CTE},
r AS (SELECT * FROM predicted WHERE stop_id IS NOT NULL)
SELECT a.route_id, a.stop_id, a.trip_id AS trip_a, b.trip_id AS trip_b,
       abs(a.stop_arrival_time - b.stop_arrival_time) AS gap_s
FROM r a JOIN r b ON a.route_id IS NOT DISTINCT FROM b.route_id AND a.stop_id = b.stop_id
     AND a.trip_id < b.trip_id AND abs(a.stop_arrival_time - b.stop_arrival_time) <= 60
"""

HOURLY_ROUTE_DELAY_SQL = """
SELECT route_id, to_timestamp((timestamp // 3600) * 3600) AS window_start, count(*) AS n,
       avg(s.arrival_delay) AS avg_delay_s,
       avg(CASE WHEN s.arrival_delay > 300 THEN 1.0 ELSE 0.0 END) AS p_late
FROM (SELECT *, unnest(stop_time_updates) AS s FROM bronze_updates
      WHERE trip_id IS NOT NULL AND trip_id <> '' AND timestamp > 0)
WHERE s.arrival_time IS NOT NULL AND s.arrival_time <> 0
GROUP BY ALL
"""

TRIP_DELAY_PROGRESSION_SQL = """
WITH r AS (
  SELECT seq, route_id, trip_id, timestamp, stop_time_updates[1].arrival_delay AS delay
  FROM bronze_updates
  WHERE trip_id IS NOT NULL AND trip_id <> '' AND timestamp > 0 AND len(stop_time_updates) > 0)
SELECT seq, route_id, trip_id, timestamp, delay,
       lag(delay) OVER w AS prev_delay, delay - lag(delay) OVER w AS change_s
FROM r WINDOW w AS (PARTITION BY route_id, trip_id ORDER BY timestamp, seq)
"""

REVISION_ROWS_CTE = """
rev AS (
  SELECT route_id, trip_id, s.stop_id AS stop_id, timestamp, seq, pos,
         s.arrival_time AS arrival
  FROM (SELECT *, unnest(stop_time_updates) AS s,
               generate_subscripts(stop_time_updates, 1) AS pos
        FROM bronze_updates WHERE trip_id IS NOT NULL AND trip_id <> '')
  WHERE s.arrival_time IS NOT NULL AND s.arrival_time <> 0)
"""

PREDICTION_REVISIONS_SQL = f"""
WITH {REVISION_ROWS_CTE},
o AS (SELECT *, lag(arrival) OVER (PARTITION BY route_id, trip_id, stop_id
                                   ORDER BY timestamp NULLS FIRST, seq, pos) AS prev,
             row_number() OVER (PARTITION BY route_id, trip_id, stop_id
                                ORDER BY timestamp NULLS FIRST, seq, pos) AS rn_asc,
             row_number() OVER (PARTITION BY route_id, trip_id, stop_id
                                ORDER BY timestamp DESC NULLS LAST, seq DESC, pos DESC) AS rn_desc
      FROM rev)
SELECT route_id, trip_id, stop_id, count(*) AS n_versions,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> arrival) AS n_revisions,
       max(arrival) FILTER (WHERE rn_asc = 1) AS first_arrival,
       max(arrival) FILTER (WHERE rn_desc = 1) AS last_arrival,
       max(arrival) FILTER (WHERE rn_desc = 1) - max(arrival) FILTER (WHERE rn_asc = 1) AS drift_s
FROM o GROUP BY route_id, trip_id, stop_id
"""

PREDICTION_ERROR_BY_HORIZON_SQL = f"""
WITH {REVISION_ROWS_CTE},
o AS (SELECT *, first_value(arrival) OVER w AS last_arrival, row_number() OVER w AS rn
      FROM rev
      WINDOW w AS (PARTITION BY route_id, trip_id, stop_id
                   ORDER BY timestamp DESC NULLS LAST, seq DESC, pos DESC)),
e AS (SELECT last_arrival - timestamp AS horizon, arrival - last_arrival AS err
      FROM o WHERE rn > 1 AND timestamp > 0 AND last_arrival - timestamp >= 0)
SELECT CASE WHEN horizon < 300 THEN '0-5' WHEN horizon < 900 THEN '5-15'
            WHEN horizon < 1800 THEN '15-30' WHEN horizon < 3600 THEN '30-60' ELSE '60+' END
         AS horizon,
       count(*) AS n, avg(abs(err)) AS mean_abs_error_s, avg(err) AS mean_error_s
FROM e GROUP BY 1
"""

PAIRS_CTE = """
pairs AS (
  SELECT seq, trip_id, route_id, stop_time_updates[i] AS a, stop_time_updates[i + 1] AS b
  FROM (SELECT *, unnest(range(1, len(stop_time_updates))) AS i FROM bronze_updates
        WHERE trip_id IS NOT NULL AND trip_id <> '' AND len(stop_time_updates) >= 2))
"""

SEGMENT_RUN_TIMES_SQL = f"""
WITH {PAIRS_CTE}
SELECT route_id, a.stop_id AS from_stop, b.stop_id AS to_stop, count(*) AS n,
       avg(b.arrival_time - a.arrival_time) AS avg_run_s,
       min(b.arrival_time - a.arrival_time) AS min_run_s,
       max(b.arrival_time - a.arrival_time) AS max_run_s
FROM pairs
WHERE a.stop_id IS NOT NULL AND b.stop_id IS NOT NULL AND a.arrival_time IS NOT NULL
  AND a.arrival_time <> 0 AND b.arrival_time IS NOT NULL AND b.arrival_time <> 0
GROUP BY ALL
"""

ARRIVAL_ORDER_VIOLATIONS_SQL = f"""
WITH {PAIRS_CTE}
SELECT seq, trip_id, route_id, CAST(count(*) AS INTEGER) AS n_violations
FROM pairs
WHERE a.arrival_time IS NOT NULL AND a.arrival_time <> 0 AND b.arrival_time IS NOT NULL
  AND b.arrival_time <> 0 AND b.arrival_time < a.arrival_time
GROUP BY ALL
"""

STOP_PREDICTION_AGE_COUNTS_SQL = f"""
WITH {PREDICTED_CTE},
newest AS (SELECT max(timestamp) AS t FROM bronze_updates WHERE trip_id <> '')
SELECT route_id, count(*) AS n,
       max((SELECT t FROM newest) - epoch(strptime(event_time, '%Y-%m-%d %H:%M:%S'))::BIGINT) AS max_age_s,
       count(*) FILTER (WHERE (SELECT t FROM newest)
                        - epoch(strptime(event_time, '%Y-%m-%d %H:%M:%S'))::BIGINT > 3600) AS n_older_1h
FROM predicted GROUP BY route_id
"""

BUSIEST_STOPS_SQL = """
WITH s AS (SELECT unnest(stop_time_updates) AS e FROM bronze_updates),
n AS (SELECT count(*) AS total FROM s WHERE e IS NOT NULL)
SELECT e.stop_id AS stop_id, count(*) AS approx_count
FROM s WHERE e IS NOT NULL AND e.stop_id IS NOT NULL
GROUP BY e.stop_id
HAVING count(*) >= (SELECT total FROM n) * 0.0075
"""
