"""What feeds carry besides trip updates: vehicle positions and service alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import whole_epoch_seconds
from ..operators.sequence import with_max_before, with_previous
from ..session import use_utc
from ..sources.tables import feed_snapshots
from .feed import decodable

VEHICLE_HISTORY = ("fetch_id long, entity_index int, fetched_at timestamp, trip_id string, route_id string, "
                   "stop_id string, stop_sequence int, current_status string, timestamp long")


def vehicle_positions(snapshots: DataFrame) -> DataFrame:
    """One row per vehicle in each decodable snapshot, for a batch or a stream of snapshots.

    ``entity_index`` is the vehicle's place among all entities of its snapshot.
    Fields that the feed leaves out are NULL.
    """
    entities = decodable(snapshots, ["vehicle"]).select(
        "fetch_id", "fetched_at", F.posexplode("entity").alias("entity_index", "e"))
    return (entities.where("e.vehicle IS NOT NULL")
            .select("fetch_id", F.col("entity_index").cast("int").alias("entity_index"), "fetched_at", "e.vehicle.*"))


def alert_periods(snapshots: DataFrame, chunk_days: int = 1) -> DataFrame:
    """When each alert was up: runs of successive snapshots that show it.

    Per ``source_id``, decodable snapshots follow each other by ``fetched_at``
    and ``fetch_id``. An alert is a route and a message; alerts without one have
    NULL there. A run ends with the last snapshot before one that doesn't show the
    alert. Returns one row per run: ``first_fetch_id``, ``first_seen``,
    ``last_seen``, ``n_snapshots``, and ``ended``, which is false while the newest
    snapshot still shows it.

    Snapshots and alerts are scanned in chunks of some days, so neither a busy
    feed nor a lasting alert ends up in one task.
    """
    def or_null(values: str) -> Column:
        return F.when(F.size(values) > 0, F.col(values)).otherwise(F.array(F.lit(None).cast("string")))

    chunk = F.floor(whole_epoch_seconds("fetched_at") / (86400 * chunk_days))
    alerts = F.filter(F.transform("entity", lambda e: e["alert"]), lambda alert: alert.isNotNull())
    rows = decodable(snapshots, ["alert"]).select("source_id", "fetched_at", "fetch_id", alerts.alias("alerts"))
    rows = with_previous(rows, ["source_id"], ["fetched_at", "fetch_id"], ["fetch_id"], chunk)
    shown = (rows.select("*", F.explode("alerts").alias("alert")).select("*", "alert.routes", "alert.messages")
             .select("source_id", "fetched_at", "fetch_id", F.col("prev_fetch_id").alias("before"),
                     F.explode(or_null("routes")).alias("route_id"), "messages")
             .withColumn("message", F.explode(or_null("messages"))).drop("messages").distinct())

    # a run starts where the snapshot before didn't show the alert
    alert = ["source_id", "route_id", "message"]
    order = ["fetched_at", "fetch_id"]
    shown = with_previous(shown, alert, order, ["fetch_id"], chunk, prefix="shown_")
    starts = F.col("shown_fetch_id").isNull() | (F.col("shown_fetch_id") != F.col("before"))
    shown = shown.withColumn("start", F.when(starts, F.struct(*order))).drop("before", "shown_fetch_id")
    shown = with_max_before(shown, alert, order, "start", chunk, "earlier_start")

    newest = rows.groupBy("source_id").agg(F.max(F.struct(*order)).alias("newest"))
    runs = (shown.groupBy(*alert, F.coalesce("start", "earlier_start").alias("first"))
            .agg(F.max(F.struct(*order)).alias("last"), F.count("*").alias("n_snapshots")))
    return runs.join(newest, "source_id").select(
        *alert, F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"), "n_snapshots", (F.col("last") < F.col("newest")).alias("ended"))


def run_alert_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of the service alerts in the stored snapshots."""
    use_utc(spark)
    return alert_periods(feed_snapshots(spark, folder))
