"""Correcting predicted arrivals by how earlier predictions went wrong.

Predictions are off by more the further they look ahead, and by different
amounts on each route. The model is a table of the median error for each route
and time ahead. It learns only from what was known before a cutoff and corrects
the predictions made since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import has_text
from ..session import checkpoint_root, use_utc
from ..sources.tables import bronze_updates, feed_vehicle_positions
from .punctuality import observed_arrivals
from .silver import stop_predictions

#: 2026-03-07 00:00:00 UTC
CUTOFF = 1_772_841_600
#: seconds ahead in one step of the model, and its last step, which holds all that is further ahead
STEP_S, LAST_STEP = 300, 24
#: arrivals that a route needs in a step to have a correction of its own
LEAST_ARRIVALS = 50
OUTPUT = ["seq", "pos", "route_id", "trip_id", "stop_id", "arrival_time"]


def arrival_predictions(bronze: DataFrame) -> DataFrame:
    """Every prediction of an arrival, with its place in the stop list and the ``step`` it looks ahead."""
    ahead = F.floor((F.col("arrival_time") - F.col("timestamp")) / STEP_S)
    return (stop_predictions(bronze.where(has_text("trip_id") & (F.col("timestamp") > 0)))
            .withColumnRenamed("stop_arrival_time", "arrival_time")
            .where(F.col("stop_id").isNotNull() & (F.col("arrival_time") != 0))
            .select(*OUTPUT, "timestamp", F.greatest(F.lit(0), F.least(F.lit(LAST_STEP), ahead)).cast("int").alias("step")))


def with_observed(predictions: DataFrame, positions: DataFrame) -> DataFrame:
    """Predictions whose vehicle was ``observed`` at the stop, not before they were made.

    All versions of a prediction meet one arrival; adaptive execution splits a join partition that grows too large.
    """
    return predictions.join(observed_arrivals(positions), ["trip_id", "stop_id"]).where("observed >= timestamp")


def _route_key() -> Column:
    """Predictions without a route are one route."""
    return F.coalesce("route_id", F.lit(""))


def learn_corrections(bronze: DataFrame, positions: DataFrame, cutoff: int = CUTOFF,
                      least_arrivals: int = LEAST_ARRIVALS) -> DataFrame:
    """``route, step, correction_s, n`` from predictions and arrivals before ``cutoff``.

    The row with a NULL ``route`` holds for routes with fewer than ``least_arrivals`` in that step.
    """
    known = with_observed(arrival_predictions(bronze.where(F.col("timestamp") < cutoff)),
                          positions.where(F.col("timestamp") < cutoff))
    errors = known.select("step", _route_key().alias("route"), (F.col("observed") - F.col("arrival_time")).alias("error"))
    return (errors.rollup("step", "route")
            .agg(F.percentile_approx("error", 0.5).alias("correction_s"), F.count("*").alias("n"))
            .where((F.col("n") >= least_arrivals) & F.col("step").isNotNull())
            .select("route", "step", "correction_s", "n"))


def corrected_arrivals(bronze: DataFrame, model: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Every prediction made since ``cutoff`` with its ``corrected_arrival_time``.

    Where the model knows nothing, the arrival stays as predicted.
    """
    predictions = (arrival_predictions(bronze.where(F.col("timestamp") >= cutoff))
                   .withColumn("route", _route_key()))
    of_route = model.where("route IS NOT NULL").select("route", "step", F.col("correction_s").alias("of_route"))
    # one row per step, LAST_STEP + 1 at most
    of_all = F.broadcast(model.where("route IS NULL").select("step", F.col("correction_s").alias("of_all")))
    correction = F.coalesce("of_route", "of_all", F.lit(0))
    return (predictions.join(of_route, ["route", "step"], "left").join(of_all, "step", "left")
            .select(*OUTPUT, "timestamp", (F.col("arrival_time") + correction).alias("corrected_arrival_time")))


def correction_errors(corrected: DataFrame, positions: DataFrame) -> DataFrame:
    """One row: mean absolute error of the arrivals as predicted and as corrected, where one was observed."""
    found = with_observed(corrected, positions)
    return found.agg(F.count("*").alias("n"),
                     F.avg(F.abs(F.col("arrival_time") - F.col("observed"))).alias("mean_abs_error_s"),
                     F.avg(F.abs(F.col("corrected_arrival_time") - F.col("observed"))).alias("corrected_abs_error_s"))


def correct_arrivals(bronze: DataFrame, positions: DataFrame, path: str, cutoff: int = CUTOFF) -> DataFrame:
    """Learn, correct and report: ``path/model`` keeps the model for later runs, ``path/errors`` the error
    before and after correction. Returns the corrected predictions."""
    learn_corrections(bronze, positions, cutoff).write.parquet(f"{path}/model")
    corrected = corrected_arrivals(bronze, bronze.sparkSession.read.parquet(f"{path}/model"), cutoff)
    correction_errors(corrected, positions).write.parquet(f"{path}/errors")
    return corrected.drop("timestamp")


def run_arrival_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival predictions corrected by a model of earlier errors, which is saved with its report."""
    use_utc(spark)
    return correct_arrivals(bronze_updates(spark, folder), feed_vehicle_positions(spark, folder),
                            f"{checkpoint_root(spark)}/arrival-corrections-{uuid.uuid4().hex}")
