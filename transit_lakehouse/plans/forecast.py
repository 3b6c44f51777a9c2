"""Forecasting a stop's final reported delay from an earlier prediction.

Training rows come from the bronze history: for every (route, trip, stop)
the last reported arrival delay is the target, and each earlier prediction
of that stop gives one example with its reported delay, its horizon (how
long before the final arrival it was made) and the route. Trips are split
into training and held-out sets by a hash of the trip id, so no trip
contributes to both. A Spark ML gradient-boosted tree regressor learns the
*change* still to come (final minus reported delay) from the reported delay,
the horizon and the route; the forecast is the reported delay plus that
change, so "no further change" is where the model starts. The report
compares its held-out error with that naive forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import has_text
from ..sources.tables import bronze_updates
from .delays import HORIZON_BUCKETS
from .silver import stop_predictions

#: most training examples in a task, on average
EXAMPLES_PER_TASK = 250_000


def forecast_examples(bronze: DataFrame) -> DataFrame:
    """(route, trip, stop, reported delay, horizon minutes, final delay) examples."""
    rows = stop_predictions(bronze.where(has_text("trip_id") & (F.col("timestamp") > 0)))
    rows = rows.where(F.col("stop_arrival_time").isNotNull() & (F.col("stop_arrival_time") != 0)
                      & F.col("arrival_delay").isNotNull())
    key = ["route_id", "trip_id", "stop_id"]
    order = F.struct("timestamp", "seq", "pos")
    final = rows.groupBy(*key).agg(F.max_by(F.struct("arrival_delay", "stop_arrival_time"), order)
                                    .alias("final"), F.max(order).alias("final_order"))
    cond = [rows[k].eqNullSafe(final[k]) for k in key]
    joined = rows.join(final, cond).select(rows["*"], "final", "final_order")
    earlier = joined.where(F.struct("timestamp", "seq", "pos") < F.col("final_order"))
    horizon_min = (F.col("final.stop_arrival_time") - F.col("timestamp")) / 60.0
    return earlier.where(horizon_min >= 0).select(
        # category labels must be non-empty: "" and NULL routes share "route="
        F.concat(F.lit("route="), F.coalesce(F.col("route_id"), F.lit(""))).alias("route"),
        "trip_id", "stop_id",
        F.col("arrival_delay").cast("double").alias("reported_delay"),
        horizon_min.alias("horizon_min"),
        F.col("final.arrival_delay").cast("double").alias("final_delay")).withColumn(
        "change", F.col("final_delay") - F.col("reported_delay"))


def split_by_trip(examples: DataFrame, holdout_share: float = 0.2):
    bucket = F.abs(F.xxhash64("trip_id")) % 1000
    held = bucket < int(holdout_share * 1000)
    return examples.where(~held), examples.where(held)


def delay_forecast_pipeline(max_iter: int = 20) -> Pipeline:
    """Route encoding, feature vector and a heavily regularised boosted-tree model.

    Each trip contributes many strongly correlated rows (all its stops, all
    its versions), so leaves need hundreds of rows and each tree sees half
    the data; otherwise the trees learn individual trips' swings, which do
    not carry over to other trips.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="route", outputCol="route_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["route_ix"], outputCols=["route_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["reported_delay", "horizon_min", "route_vec"],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="change", predictionCol="change_pred",
                     maxIter=max_iter, maxDepth=3, minInstancesPerNode=300,
                     subsamplingRate=0.5, maxBins=64, seed=7),
    ])


def spread_examples(examples: DataFrame, bronze: DataFrame) -> DataFrame:
    """``examples`` over as many tasks as the stop predictions of ``bronze`` call for; few stay as they are.

    A tree learner keeps its examples as objects, many times larger than the shuffled rows by whose size
    adaptive execution forms partitions.
    """
    stops = bronze.agg(F.sum(F.array_size("stop_time_updates"))).first()[0] or 0
    if stops <= EXAMPLES_PER_TASK:
        return examples
    tasks = max(-(-stops // EXAMPLES_PER_TASK), bronze.sparkSession.sparkContext.defaultParallelism)
    return examples.repartition(tasks, "trip_id", "stop_id", "horizon_min")


def delay_forecast_report(bronze: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Held-out error of the trained model and of the naive forecast, by horizon bucket."""
    examples = forecast_examples(bronze)
    train, held = split_by_trip(examples, holdout_share)
    model = delay_forecast_pipeline().fit(spread_examples(train, bronze))
    scored = model.transform(held)
    label = F.lit(None).cast("string")
    for lo, hi, name in reversed(HORIZON_BUCKETS):
        cond = (F.col("horizon_min") >= lo) if hi is None else \
            (F.col("horizon_min") >= lo) & (F.col("horizon_min") < hi)
        label = F.when(cond, F.lit(name)).otherwise(label)
    err_model = F.col("reported_delay") + F.col("change_pred") - F.col("final_delay")
    err_naive = F.col("reported_delay") - F.col("final_delay")
    return (scored.withColumn("horizon", label).groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n_heldout"),
        F.avg(F.abs(err_model)).alias("mae_model_s"),
        F.avg(F.abs(err_naive)).alias("mae_naive_s"),
        F.sqrt(F.avg(err_model * err_model)).alias("rmse_model_s"),
        F.sqrt(F.avg(err_naive * err_naive)).alias("rmse_naive_s")))


def run_delay_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the bronze history of ``folder`` and report held-out error by horizon."""
    return delay_forecast_report(bronze_updates(spark, folder))
