"""Vehicle positions and alert periods, on made-up feeds and against plain Python on the stored ones."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from transit_lakehouse.functions.protobuf import VEHICLE_STATUS, decode_body, feed_message_class
from transit_lakehouse.plans import feed_contents
from transit_lakehouse.schemas import FEED_SNAPSHOTS
from transit_lakehouse.session import use_utc
from transit_lakehouse.sources.tables import feed_snapshots

START = dt.datetime(2026, 3, 3, 23, 0, tzinfo=dt.timezone.utc)


def _snapshots(spark, bodies):
    """Made-up fetches: (source, minutes after the start, body)."""
    use_utc(spark)
    rows = [(i, source, "u", START + dt.timedelta(minutes=minute), 200, "application/x-protobuf", body, None)
            for i, (source, minute, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_SNAPSHOTS)


def _message():
    message = feed_message_class()()
    message.header.gtfs_realtime_version = "2.0"
    return message


def test_unset_and_zero_fields_of_vehicles_differ(spark):
    message = _message()
    message.entity.add(id="trip").trip_update.trip.SetInParent()
    message.entity.add(id="bare").vehicle.SetInParent()
    zero = message.entity.add(id="zero").vehicle
    zero.trip.trip_id, zero.trip.route_id, zero.stop_id = b"", b"", b""
    zero.current_stop_sequence = zero.current_status = zero.timestamp = 0
    full = message.entity.add(id="full").vehicle
    full.trip.trip_id, full.stop_id, full.current_status, full.timestamp = "T é".encode(), b" s1 ", 2, 17
    odd = message.entity.add(id="odd").vehicle
    odd.current_status, odd.trip.route_id = 9, b"7"
    rows = feed_contents.vehicle_positions(_snapshots(spark, [(1, 0, message.SerializeToString()), (1, 1, b"<html>")]))
    assert rows.select("entity_index", "trip_id", "route_id", "stop_id", "stop_sequence", "current_status",
                       "timestamp").collect() == [
        (1, None, None, None, None, None, None),
        (2, "", "", "", 0, "INCOMING_AT", 0),
        (3, "T é", None, " s1 ", None, "IN_TRANSIT_TO", 17),
        (4, None, "7", None, None, None, None)]


def _alerts(*alerts):
    message = _message()
    for i, (routes, texts) in enumerate(alerts):
        alert = message.entity.add(id=str(i)).alert
        alert.SetInParent()
        for route in routes:
            alert.informed_entity.add(route_id=route.encode())
        for text in texts:
            alert.header_text.translation.add(text=text.encode())
    return message.SerializeToString()


def test_alert_periods(spark):
    delay, works = (["A", "B"], ["Delays"]), ([], ["Works", "Travaux"])
    fetched = [(1, 0, _alerts(delay, delay)), (1, 30, _alerts(delay)), (1, 35, b"no feed"),
               (1, 70, _alerts(delay)),                      # past midnight: still the same period
               (1, 100, _alerts(works)), (1, 130, _alerts((["A"], ["Delays"]), works)),
               (2, 10, _alerts((["A"], []))), (2, 20, _alerts()), (2, 20, _alerts((["A"], [])))]
    rows = feed_contents.alert_periods(_snapshots(spark, fetched)).collect()
    found = {(r.source_id, r.route_id, r.message, r.first_fetch_id):
             ((r.first_seen - START.replace(tzinfo=None)).seconds // 60,
              (r.last_seen - START.replace(tzinfo=None)).seconds // 60, r.n_snapshots, r.ended) for r in rows}
    assert len(rows) == len(found)
    assert found == {
        (1, "A", "Delays", 0): (0, 70, 3, True), (1, "B", "Delays", 0): (0, 70, 3, True),
        (1, "A", "Delays", 5): (130, 130, 1, False),
        (1, None, "Works", 4): (100, 130, 2, False), (1, None, "Travaux", 4): (100, 130, 2, False),
        (2, "A", None, 6): (10, 10, 1, True), (2, "A", None, 8): (20, 20, 1, False)}


def test_stored_feeds_match_a_plain_scan(spark, sf001, odd):
    use_utc(spark)
    for folder in (sf001, odd):
        positions, periods, current, latest = set(), [], {}, {}
        rows = pq.read_table(f"{folder}/feed_snapshots.parquet").to_pylist()
        for row in sorted(rows, key=lambda r: (r["fetched_at"], r["fetch_id"])):
            error, _, entities = decode_body(row["status"], row["content"], feed_message_class(), ["vehicle", "alert"])
            if error:
                continue
            source, shown = row["source_id"], set()
            for i, e in enumerate(entities):
                if e["vehicle"]:
                    positions.add((row["fetch_id"], i, *e["vehicle"].values()))
                if e["alert"]:
                    shown |= {(source, r, m) for r in e["alert"]["routes"] or [None] for m in e["alert"]["messages"] or [None]}
            for key in shown:
                if key in current and current[key][-1] == latest[source]:
                    current[key].append(row["fetch_id"])
                else:
                    current[key] = [row["fetch_id"]]
                    periods.append((key, current[key]))
            latest[source] = row["fetch_id"]
        stored = feed_snapshots(spark, folder)
        found = feed_contents.vehicle_positions(stored).drop("fetched_at").collect()
        assert len(found) == len(positions) and set(map(tuple, found)) == positions
        assert {p[6] for p in positions} <= {None, *VEHICLE_STATUS.values()}
        found = feed_contents.alert_periods(stored).collect()
        assert len(found) == len(periods)
        assert ({((r.source_id, r.route_id, r.message), r.first_fetch_id, r.n_snapshots, r.ended) for r in found}
                == {(key, ids[0], len(ids), ids[-1] != latest[key[0]]) for key, ids in periods})
