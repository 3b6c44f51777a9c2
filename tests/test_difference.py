"""Multiset comparison of tables."""

from __future__ import annotations

from collections import Counter

from transit_lakehouse.operators.difference import compare_tables, differing_rows
from transit_lakehouse.plans.silver import commit_order_into_state
from transit_lakehouse.schemas import TRIP_UPDATE_FIELDS

SCHEMA = "row string, n_left long, list array<int>"


def test_repeats_nulls_and_list_order_count(spark, tmp_path):
    a, b, c, d = ("a", 1, [1, 2]), ("a", 1, [2, 1]), (None, None, None), ("d", None, [])
    left, right = [a, a, a, c, d], [a, b, c, d, d]
    frames = [spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_left", "n") for rows in (left, right)]
    rows = differing_rows(frames[0], frames[1].select("list", "n", "row")).collect()
    assert Counter({(r["row"], r.n, tuple(r.list)): r.n_left - r.n_right for r in rows}) == Counter(
        {("a", 1, (1, 2)): 2, ("a", 1, (2, 1)): -1, ("d", None, ()): -1})
    assert tuple(compare_tables(*frames, f"{tmp_path}/differences").first()) == (5, 5, 2, 2)
    assert tuple(compare_tables(frames[0].limit(0), frames[0].limit(0), f"{tmp_path}/none").first()) == (0, 0, 0, 0)


def test_a_later_batch_replaces_newer_state(spark):
    state = spark.createDataFrame(
        [("", "t", "s", "2030-01-01 00:00:00", 1, 1), ("r", "t", None, "2030-01-01 00:00:00", 2, 2)],
        "route_id string, trip_id string, stop_id string, event_time string, arrival_delay int, stop_arrival_time long")
    stops = next(f.dataType for f in TRIP_UPDATE_FIELDS if f.name == "stop_time_updates").simpleString()
    bronze = spark.createDataFrame(
        [(1, 1, None, "t", 60, [("s", 5, 5)]), (2, 2, None, "t", 0, [("s", 6, 6)])],
        f"seq long, batch_id long, route_id string, trip_id string, timestamp long, stop_time_updates {stops}")
    rows = {(r.route_id, r.stop_id): (r.arrival_delay, r.batch_id) for r in commit_order_into_state(state, bronze).collect()}
    assert rows == {(None, "s"): (6, 2), ("r", None): (2, None)}
