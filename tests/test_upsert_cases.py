"""Hand-built bronze batches: late rows, ties, route changes, repeated stops, NULL keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transit_lakehouse.plans import bronze, silver
from transit_lakehouse.schemas import BRONZE_UPDATES
from transit_lakehouse.session import use_utc

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _stops(text):
    out = []
    for item in text.split():
        stop, rest = item.split(":")
        delay, time = rest.split("@")
        out.append((stop, int(delay), None if time == "NULL" else int(time)))
    return out


# Made-up batches for the test: batch, seq, trip_id, route_id, timestamp, stops ("stop:delay@time")
ROWS = [
    (1, 1, "trip1", "A", 100, "s1:10@700 s2:20@800"),
    (1, 2, "trip1", "A", 200, "s2:25@805"),
    (1, 3, "trip2", "C", 0, "s1:0@NULL"),
    (1, 4, "trip3", "E", 150, ""),
    (2, 5, "trip1", "A", 150, "s2:99@999 s3:5@900"),
    (2, 6, "trip2", "C", 0, "s1:7@710"),
    (2, 7, "trip1", "C", 300, "s9:1@950 s9:2@960"),
    (2, 8, None, "A", 400, "s1:0@NULL"),
]


@pytest.fixture(scope="module")
def updates(spark):
    use_utc(spark)
    data = [(seq, batch, T0 + dt.timedelta(minutes=batch), trip, route, ts, _stops(stops), None)
            for batch, seq, trip, route, ts, stops in ROWS]
    return spark.createDataFrame(data, BRONZE_UPDATES)


def _stop_keys(df):
    return sorted((r.route_id, r.trip_id, r.stop_id, r.arrival_delay, r.stop_arrival_time)
                  for r in df.collect())


def test_per_trip_event_order(updates):
    got = sorted(r.seq for r in bronze.upsert_event_order(updates).collect())
    assert got == [2, 4, 6, 7]


def test_per_trip_commit_order(updates):
    got = sorted(r.seq for r in bronze.upsert_commit_order(updates).collect())
    assert got == [4, 5, 6, 7]


def test_event_order_equals_latest_trips(updates):
    a = bronze.upsert_event_order(updates)
    b = bronze.latest_trips(updates).select("route_id", "trip_id", "seq", "timestamp")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_per_stop_event_order(updates):
    assert _stop_keys(silver.silver_stops(updates)) == [
        ("A", "trip1", "s1", 10, 700), ("A", "trip1", "s2", 25, 805),
        ("A", "trip1", "s3", 5, 900), ("C", "trip1", "s9", 2, 960),
        ("C", "trip2", "s1", 7, 710)]


def test_per_stop_commit_order(updates):
    assert _stop_keys(silver.commit_order_stops(updates)) == [
        ("A", "trip1", "s1", 10, 700), ("A", "trip1", "s2", 99, 999),
        ("A", "trip1", "s3", 5, 900), ("C", "trip1", "s9", 2, 960),
        ("C", "trip2", "s1", 7, 710)]


def test_order_disagreements_lists_the_late_row(updates):
    rows = bronze.order_disagreements(updates).collect()
    assert [(r.trip_id, r.event_seq, r.commit_seq) for r in rows] == [("trip1", 2, 5)]


def test_null_key_is_rejected_from_keyed_tables(updates):
    assert bronze.keyed_updates(updates).where(F.col("seq") == 8).count() == 0


def test_batches_applied_in_any_order_or_twice_give_the_same_table(updates):
    """The event-order fold is an arg-max: batch boundaries, order and repeats do not matter."""
    once = silver.silver_stops(updates)
    shuffled = silver.silver_stops(updates.unionByName(updates.where(F.col("batch_id") == 1)))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_route_changes_and_zero_timestamp_ties(updates):
    changes = bronze.route_changes(updates).collect()
    assert [(r.trip_id, list(r.routes), r.n_updates, r.last_route) for r in changes] == [
        ("trip1", ["A", "C"], 4, "C")]
    ties = bronze.zero_timestamp_ties(updates).collect()
    assert [(r.trip_id, r.n_zero, r.all_zero, r.winner_seq) for r in ties] == [
        ("trip2", 2, True, 6)]


def test_blank_route_is_the_null_route(spark):
    use_utc(spark)
    data = [(1, 1, T0, "t", "", 10, _stops("s1:1@100"), None),
            (2, 1, T0, "t", None, 20, _stops("s1:2@200"), None)]
    df = spark.createDataFrame(data, BRONZE_UPDATES)
    rows = silver.silver_stops(df).collect()
    assert [(r.route_id, r.arrival_delay, r.event_time) for r in rows] == [
        (None, 2, "1970-01-01 00:00:20")]


def test_null_version_loses_and_null_stop_is_a_key(spark):
    use_utc(spark)
    data = [(1, 1, T0, "t", "A", None, [("s1", 5, 50), (None, 1, 10)], "{bad"),
            (2, 1, T0, "t", "A", 0, [("s1", 6, 60)], None)]
    df = spark.createDataFrame(data, BRONZE_UPDATES)
    rows = sorted(silver.latest_stops(df).collect(), key=lambda r: str(r.stop_id))
    assert [(r.stop_id, r.arrival_delay, r.event_time, r.seq) for r in rows] == [
        (None, 1, None, 1), ("s1", 6, "1970-01-01 00:00:00", 2)]
