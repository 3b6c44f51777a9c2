"""Predictions held against the arrivals that vehicles really made.

A vehicle arrived at a stop of its trip when it was first reported as stopped
there. Later reports and repeats of the same one change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import blank_to_null, has_text
from ..session import use_utc
from ..sources.tables import bronze_updates, feed_vehicle_positions
from .silver import LATEST_STOPS_SQL, latest_stops, stop_predictions

#: upper ends of the horizons in minutes, and their labels
HORIZONS = ((5, "0-5"), (15, "5-15"), (30, "15-30"), (60, "30-60"))
LAST_HORIZON = "60+"
#: seconds by which an arrival on time may be early or late
EARLY_S, LATE_S = 60, 300


def observed_arrivals(positions: DataFrame) -> DataFrame:
    """``trip_id, stop_id, observed``: first time a vehicle of the trip stood at the stop."""
    stopped = ((F.col("current_status") == "STOPPED_AT") & (F.col("timestamp") > 0)
               & has_text("trip_id") & F.col("stop_id").isNotNull())
    return positions.where(stopped).groupBy("trip_id", "stop_id").agg(F.min("timestamp").alias("observed"))


def prediction_accuracy(bronze: DataFrame, positions: DataFrame) -> DataFrame:
    """Per route and time ahead: how far predicted arrivals were from observed ones.

    Every version of a prediction counts, so a trip that runs all day has many
    rows for each stop; adaptive execution splits a join partition that grows too large.
    """
    predictions = (stop_predictions(bronze.where(has_text("trip_id") & (F.col("timestamp") > 0)))
                   .where(F.col("stop_id").isNotNull() & (F.col("stop_arrival_time") != 0))
                   .select(blank_to_null("route_id").alias("route_id"), "trip_id", "stop_id", "timestamp",
                           "stop_arrival_time"))
    ahead = F.col("observed") - F.col("timestamp")
    horizon = F.lit(LAST_HORIZON)
    for minutes, label in reversed(HORIZONS):
        horizon = F.when(ahead < 60 * minutes, label).otherwise(horizon)
    error = F.col("stop_arrival_time") - F.col("observed")
    return (predictions.join(observed_arrivals(positions), ["trip_id", "stop_id"]).where(ahead >= 0)
            .select("route_id", horizon.alias("horizon"), error.alias("error"))
            .groupBy("route_id", "horizon")
            .agg(F.count("*").alias("n"), F.avg("error").alias("mean_error_s"),
                 F.avg(F.abs("error")).alias("mean_abs_error_s")))


def route_service_daily(bronze: DataFrame, positions: DataFrame) -> DataFrame:
    """Per route and scheduled UTC day: punctuality at the stops, and trips that nobody saw.

    Compares the current prediction of every stop. Counts are first taken per
    trip, which leaves no distinct count over stops.
    """
    observed = observed_arrivals(positions)
    predicted = (latest_stops(bronze)
                 .where(F.col("stop_id").isNotNull() & F.col("arrival_delay").isNotNull()
                        & (F.col("stop_arrival_time") != 0))
                 .select("route_id", "trip_id", "stop_id",
                         (F.col("stop_arrival_time") - F.col("arrival_delay")).alias("scheduled")))
    late = F.col("observed") - F.col("scheduled")
    per_trip = (predicted.join(observed, ["trip_id", "stop_id"], "left")
                .groupBy("route_id", F.to_date(F.timestamp_seconds("scheduled")).alias("service_date"), "trip_id")
                .agg(F.count("*").alias("n_stops"), F.count("observed").alias("n_observed"),
                     F.count_if(late.between(-EARLY_S, LATE_S)).alias("n_on_time"), F.sum(late).alias("late_s")))
    seen = observed.select("trip_id").distinct().withColumn("seen", F.lit(True))
    return (per_trip.join(seen, "trip_id", "left").groupBy("route_id", "service_date")
            .agg(F.sum("n_stops").alias("n_stops"), F.sum("n_observed").alias("n_observed"),
                 F.sum("n_on_time").alias("n_on_time"),
                 F.try_divide(F.sum("late_s"), F.sum("n_observed")).alias("mean_delay_s"),
                 F.count("*").alias("n_trips"), F.count_if(F.col("seen").isNull()).alias("n_unseen_trips")))


def run_prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return prediction_accuracy(bronze_updates(spark, folder), feed_vehicle_positions(spark, folder))


def run_route_service_daily(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return route_service_daily(bronze_updates(spark, folder), feed_vehicle_positions(spark, folder))


# --- expected results as SQL (DuckDB, over the stored tables as views) -----------

OBSERVED_CTE = """
observed AS (
  SELECT trip_id, stop_id, min(timestamp) AS observed FROM feed_vehicle_positions
  WHERE current_status = 'STOPPED_AT' AND timestamp > 0 AND trip_id <> '' AND stop_id IS NOT NULL
  GROUP BY trip_id, stop_id)
"""

PREDICTION_ACCURACY_SQL = f"""
WITH {OBSERVED_CTE},
stops AS (SELECT NULLIF(route_id, '') AS route_id, trip_id, timestamp, unnest(stop_time_updates) AS s
          FROM bronze_updates WHERE trip_id <> '' AND timestamp > 0),
matched AS (SELECT route_id, s.arrival_time - observed AS error, observed - timestamp AS ahead
            FROM stops JOIN observed ON stops.trip_id = observed.trip_id AND s.stop_id = observed.stop_id
            WHERE s.arrival_time <> 0)
SELECT route_id, CASE WHEN ahead < 300 THEN '0-5' WHEN ahead < 900 THEN '5-15' WHEN ahead < 1800 THEN '15-30'
                      WHEN ahead < 3600 THEN '30-60' ELSE '60+' END AS horizon,
       count(*) AS n, avg(error) AS mean_error_s, avg(abs(error)) AS mean_abs_error_s
FROM matched WHERE ahead >= 0 GROUP BY ALL
"""

ROUTE_SERVICE_DAILY_SQL = f"""
WITH {OBSERVED_CTE},
latest AS ({LATEST_STOPS_SQL}),
predicted AS (SELECT route_id, latest.trip_id, stop_arrival_time - arrival_delay AS scheduled, observed
              FROM latest LEFT JOIN observed ON latest.trip_id = observed.trip_id AND latest.stop_id = observed.stop_id
              WHERE latest.stop_id IS NOT NULL AND arrival_delay IS NOT NULL AND stop_arrival_time <> 0)
SELECT route_id, CAST(make_timestamp(scheduled * 1000000) AS DATE) AS service_date, count(*) AS n_stops,
       count(observed) AS n_observed, count(*) FILTER (WHERE observed - scheduled BETWEEN -60 AND 300) AS n_on_time,
       avg(observed - scheduled) AS mean_delay_s, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT trip_id) FILTER (WHERE trip_id NOT IN (SELECT trip_id FROM observed)) AS n_unseen_trips
FROM predicted GROUP BY ALL
"""
