"""Feed decoding and payload shaping on bodies encoded with the same descriptor."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest

from transit_lakehouse.functions.protobuf import decode_body, decode_snapshots, feed_message_class
from transit_lakehouse.plans import feed
from transit_lakehouse.schemas import FEED_SNAPSHOTS, FEED_SOURCES
from transit_lakehouse.session import use_utc

T0 = dt.datetime(2026, 3, 3, 6, 0, tzinfo=dt.timezone.utc)


def _feed(entities, header_ts=1772517600, version="2.0"):
    msg = feed_message_class()()
    msg.header.gtfs_realtime_version = version
    if header_ts is not None:
        msg.header.timestamp = header_ts
    for e in entities:
        ent = msg.entity.add()
        ent.id = e["id"]
        if e.get("vehicle"):
            ent.vehicle.SetInParent()
            continue
        tu = ent.trip_update
        tu.trip.SetInParent()
        if "trip_id" in e:
            tu.trip.trip_id = e["trip_id"]
        if "route_id" in e:
            tu.trip.route_id = e["route_id"]
        if "timestamp" in e:
            tu.timestamp = e["timestamp"]
        for s in e.get("stops", []):
            st = tu.stop_time_update.add()
            if "stop_id" in s:
                st.stop_id = s["stop_id"]
            if "seq" in s:
                st.stop_sequence = s["seq"]
            for kind in ("arrival", "departure"):
                if kind in s:
                    ev = getattr(st, kind)
                    ev.SetInParent()
                    if "delay" in s[kind]:
                        ev.delay = s[kind]["delay"]
                    if "time" in s[kind]:
                        ev.time = s[kind]["time"]
    return msg.SerializeToString()


TRIP_A = {"id": "e1", "trip_id": "TA", "route_id": "A", "timestamp": 1772517500, "stops": [
    {"stop_id": "s1", "seq": 1},
    {"stop_id": "s2", "seq": 2, "arrival": {"time": 1772518000}},
    {"stop_id": "s3", "seq": 3, "arrival": {"delay": -15}, "departure": {"time": 1772518100}},
    {"seq": 4, "arrival": {"delay": 30, "time": 1772518200}},
]}
TRIP_B = {"id": "e2"}  # no trip id, route, timestamp or stops
VEHICLE = {"id": "v1", "vehicle": True}

# Response bodies made up for the test.
BODIES = [
    (200, _feed([TRIP_A, TRIP_B])),
    (200, _feed([VEHICLE, TRIP_A])),
    (200, _feed([])),
    (200, b"<html>busy</html>"),
    (200, b""),
    (503, b"<html>unavailable</html>"),
    (None, None),
    (200, _feed([TRIP_A, TRIP_B])[:-7]),
]


@pytest.fixture(scope="module")
def snapshots(spark):
    use_utc(spark)
    rows = [(i, 1, "http://feed.invalid/a", T0 + dt.timedelta(minutes=i), status,
             None if status is None else "application/x-protobuf", body,
             None if status == 200 else ("timeout" if status is None else f"HTTP {status}"))
            for i, (status, body) in enumerate(BODIES)]
    return spark.createDataFrame(rows, FEED_SNAPSHOTS)


def test_decode_errors_are_rows(snapshots):
    got = {r.fetch_id: r for r in feed.decode_feed(snapshots).collect()}
    assert [i for i, r in sorted(got.items()) if r.decode_error is None] == [0, 1, 2]
    assert got[0].n_entities == 2 and got[0].n_trip_updates == 2 and got[0].n_stops == 4
    assert got[0].n_stops_no_arrival == 1 and got[1].n_vehicles == 1
    assert all(got[i].version is None for i in (3, 4, 5, 6, 7))
    reasons = {r.fetch_id: r.reason for r in feed.snapshot_fetch_errors(snapshots).collect()}
    assert reasons == {3: "decode", 4: "decode", 5: "fetch", 6: "fetch", 7: "decode"}


def test_bodies_with_unstorable_values_are_errors(spark):
    use_utc(spark)
    good = _feed([TRIP_A])
    # corrupted for the test: an entity id that is not UTF-8, and a header time beyond 63 bits
    bad_text = good.replace(b"\x02e1", b"\x02\xff\xfe", 1)
    bad_time = b"\x0a\x10\x0a\x032.0\x18" + b"\xff" * 9 + b"\x01"
    assert bad_text != good
    rows = [(i, 1, "u", T0, 200, "x", body, None) for i, body in enumerate([good, bad_text, bad_time, good])]
    got = {r.fetch_id: r.decode_error for r in feed.decode_feed(spark.createDataFrame(rows, FEED_SNAPSHOTS)).collect()}
    assert got[0] is None and got[3] is None and got[1] and got[2]


def test_trip_payload_defaults(snapshots):
    rows = {(r.fetch_id, r.entity_index): r for r in feed.trip_payloads(snapshots).collect()}
    assert sorted(rows) == [(0, 0), (0, 1), (1, 1)]
    a = rows[(0, 0)]
    assert [(s.stop_id, s.arrival_delay, s.arrival_time) for s in a.stop_time_updates] == [
        ("s1", 0, None), ("s2", 0, 1772518000), ("s3", -15, 0), ("", 30, 1772518200)]
    b = rows[(0, 1)]
    assert (b.trip_id, b.route_id, b.timestamp, list(b.stop_time_updates)) == ("", "", 0, [])


def test_first_entity_rule(snapshots):
    all_msgs = feed.feed_to_messages(snapshots).count()
    first = {r.fetch_id for r in feed.feed_to_messages_first_entity(snapshots).collect()}
    assert all_msgs == 3 and first == {0}
    kinds = {r.fetch_id: r.kind for r in feed.first_entity(snapshots).collect()}
    assert kinds == {0: "trip_update", 1: "vehicle"}


def test_message_values_parse_back(snapshots):
    msgs = {(r.fetch_id, r.entity_index): r for r in feed.feed_to_messages(snapshots).collect()}
    payload = json.loads(msgs[(0, 0)].value)
    assert payload["stop_time_updates"][0] == {"stop_id": "s1", "arrival_delay": 0,
                                               "arrival_time": None}
    assert msgs[(0, 0)].key == b"TA" and msgs[(0, 1)].key == b""


def test_departure_payload(snapshots):
    rows = {(r.fetch_id, r.entity_index): r for r in feed.departure_payloads(snapshots).collect()}
    a = rows[(0, 0)]
    assert a.timestamp == 1772517600
    assert [(s.stop_sequence, s.arrival_time, s.departure_time) for s in a.stop_time_updates] == [
        (1, None, None), (2, 1772518000, None), (3, 0, 1772518100), (4, 1772518200, None)]


def test_field_presence_counts(snapshots):
    got = {r.field: (r.n_present, r.n_total) for r in feed.field_presence(snapshots).collect()}
    assert got["entity.trip_update"] == (3, 4)
    assert got["entity.vehicle"] == (1, 4)
    assert got["trip.trip_id"] == (2, 3)
    assert got["stop_time_update.stop_id"] == (6, 8)
    assert got["arrival.delay"] == (4, 6)
    assert got["arrival.time"] == (4, 6)


def test_duplicate_snapshots_compare_bytes(spark):
    rows = [(i, 1, "u", T0 + dt.timedelta(minutes=i), 200, "x", body, None)
            for i, body in enumerate([b"a", b"a", b"", b"a", b"b", b"a"])]
    snaps = spark.createDataFrame(rows, FEED_SNAPSHOTS)
    got = sorted((r.fetch_id, r.previous_fetch_id) for r in feed.duplicate_snapshots(snaps).collect())
    assert got == [(1, 0), (3, 1)]


def test_first_entity_loss_keeps_feeds_without_snapshots(spark, snapshots):
    sources = spark.createDataFrame(
        [(1, "a", "u", ["A"], 30, True), (2, "b", "u", ["B"], 30, False)], FEED_SOURCES)
    got = {r.source_id: (r.snapshots, r.all_payloads, r.first_payloads)
           for r in feed.first_entity_loss(sources, snapshots).collect()}
    assert got == {1: (3, 3, 1), 2: (0, 0, 0)}


def test_decode_body_flags_missing_header():
    err, header, ents = decode_body(200, b"\x12\x04\x0a\x02id", feed_message_class())
    assert err is not None and header is None


def test_entity_mix_matches_a_direct_decode(spark, odd):
    import collections

    import pyarrow.parquet as pq

    from transit_lakehouse.sources.tables import feed_snapshots

    use_utc(spark)
    want = collections.defaultdict(lambda: [0] * 9)
    cls = feed_message_class()
    for r in pq.read_table(f"{odd}/feed_snapshots.parquet").to_pylist():
        err, header, ents = decode_body(r["status"], r["content"], cls)
        if err is not None:
            continue
        w = want[(r["source_id"], r["fetched_at"].astimezone(dt.timezone.utc).date())]
        tus = [e["trip_update"] for e in ents if e["trip_update"] is not None]
        stops = [s for t in tus for s in t["stop_time_update"]]
        for i, v in enumerate([1, len(ents), len(tus), sum(e["has_vehicle"] for e in ents),
                               sum(e["has_alert"] for e in ents),
                               sum(t["trip"]["trip_id"] is None for t in tus),
                               sum(t["timestamp"] is None for t in tus), len(stops),
                               sum(s["arrival"] is None for s in stops)]):
            w[i] += v
    got = {(r.source_id, r.day): list(r)[2:]
           for r in feed.feed_entity_mix_daily(feed_snapshots(spark, odd)).collect()}
    assert got == dict(want)


def test_archived_snapshot_files_decode(spark, tmp_path):
    from transit_lakehouse.sources.feed_poll import snapshot_files

    (tmp_path / "a.pb").write_bytes(_feed([TRIP_A, TRIP_B]))
    (tmp_path / "b.pb").write_bytes(b"<html>oops</html>")
    (tmp_path / "notes.txt").write_text("not a snapshot")
    files = snapshot_files(spark, str(tmp_path))
    got = sorted((r.url.rsplit("/", 1)[-1], r.decode_error is None, r.n_entities)
                 for r in feed.decode_feed(files).join(files.select("fetch_id", "url"), "fetch_id")
                 .collect())
    assert got == [("a.pb", True, 2), ("b.pb", False, None)]


def test_header_time_fallback(snapshots):
    rows = {(r.fetch_id, r.entity_index): r.timestamp
            for r in feed.trip_payloads(snapshots, header_time_fallback=True).collect()}
    assert rows[(0, 0)] == 1772517500 and rows[(0, 1)] == 1772517600


def _payloads_from_python(folder):
    import pyarrow.parquet as pq

    cls = feed_message_class()
    trips, events = {}, {}
    for r in pq.read_table(f"{folder}/feed_snapshots.parquet").to_pylist():
        err, header, ents = decode_body(r["status"], r["content"], cls)
        if err is not None:
            continue
        for i, e in enumerate(ents):
            tu = e["trip_update"]
            if tu is None:
                continue
            trip = tu["trip"] or {}

            def when(ev):
                return None if ev is None else (ev["time"] if ev["time"] is not None else 0)

            trips[(r["fetch_id"], i)] = {
                "trip_id": trip.get("trip_id") or "", "route_id": trip.get("route_id") or "",
                "timestamp": tu["timestamp"] or 0,
                "stop_time_updates": [{
                    "stop_id": s["stop_id"] if s["stop_id"] is not None else "",
                    "arrival_delay": (s["arrival"]["delay"] or 0) if s["arrival"] else 0,
                    "arrival_time": when(s["arrival"])} for s in tu["stop_time_update"]]}
            events[(r["fetch_id"], i)] = {
                "entity_id": e["id"], "trip_id": trip.get("trip_id") or "",
                "route_id": trip.get("route_id") or "", "timestamp": header["timestamp"] or 0,
                "stop_time_updates": [{
                    "stop_sequence": s["stop_sequence"] or 0,
                    "arrival_time": when(s["arrival"]),
                    "departure_time": when(s["departure"])} for s in tu["stop_time_update"]]}
    return trips, events


def test_published_messages_match_a_direct_decode(spark, odd):
    from transit_lakehouse.sources.tables import feed_snapshots

    trips, events = _payloads_from_python(odd)
    snaps = feed_snapshots(spark, odd)
    got = {(r.fetch_id, r.entity_index): (r.key, json.loads(r.value))
           for r in feed.feed_to_messages(snaps).collect()}
    assert got == {k: (v["trip_id"].encode(), v) for k, v in trips.items()}
    got_events = {(r.fetch_id, r.entity_index): json.loads(r.value)
                  for r in feed.stop_events_to_messages(snaps).collect()}
    assert got_events == events


def test_message_log_round_trip_keeps_provenance(spark, snapshots, tmp_path):
    from transit_lakehouse.sources import message_log

    path = str(tmp_path / "log")
    message_log.write_message_log(feed.trip_message_log(snapshots), path)
    back = message_log.read_message_log(spark, path)
    got = sorted((int(r.fid), int(r.idx), r.key, r.value, r.partition, r.offset) for r in back.select(
        message_log.header("fetch_id").alias("fid"), message_log.header("entity_index").alias("idx"),
        "key", "value", "partition", "offset").collect())
    want = sorted((r.fetch_id, r.entity_index, r.key, r.value)
                  for r in feed.feed_to_messages(snapshots).collect())
    assert [g[:4] for g in got] == want
    by_key = {}
    for fid, idx, key, _, part, off in got:
        by_key.setdefault(key, set()).add(part)
    assert all(len(parts) == 1 for parts in by_key.values())
    offsets = [g[5] for g in sorted(got)]
    assert offsets == sorted(offsets) and len(set(offsets)) == len(offsets)


def test_logs_of_two_publishes_keep_their_order(spark, tmp_path):
    from transit_lakehouse.streaming import bronze, silver

    def snapshot(fetch_id, minute, delay):
        trip = {"id": "e", "trip_id": "T", "route_id": "R", "timestamp": 1772517500,
                "stops": [{"stop_id": "s", "arrival": {"delay": delay, "time": 1772518000}}]}
        return (fetch_id, 1, "u", T0 + dt.timedelta(minutes=minute), 200, None, bytearray(_feed([trip])), None)

    use_utc(spark)
    log, quarantine = str(tmp_path / "log"), str(tmp_path / "unusable")
    newer, older = [snapshot(3, 2, 30), snapshot(4, 2, 40)], [snapshot(1, 0, 10), snapshot(2, 1, 20)]
    for rows in (newer, older):
        feed.publish_trip_messages(spark.createDataFrame(rows, FEED_SNAPSHOTS), log, quarantine)
    written = message_log_positions(spark, log)
    assert len(written) == len(set(written)) == 4
    history, table = str(tmp_path / "history"), str(tmp_path / "silver")
    bronze.run_bronze_ingest(bronze.message_log_stream(spark, log), history, str(tmp_path / "c1"))
    silver.run_silver(bronze.history_as_updates(bronze.history_stream(spark, history)), table,
                      str(tmp_path / "c2"), tiebreak=silver.MESSAGE_TIEBREAK)
    # all four have the same version: the last message of the latest fetch time wins
    assert [r.arrival_delay for r in silver.read_silver_stops(spark, table, silver.MESSAGE_TIEBREAK).collect()] == [40]


def message_log_positions(spark, path):
    from transit_lakehouse.sources import message_log

    return [(r.partition, r.offset) for r in message_log.read_message_log(spark, path).collect()]


def test_decoded_bodies_leave_a_task_in_small_parts():
    class Table:
        schema = FEED_SNAPSHOTS

        def mapInArrow(self, decode, schema):
            return decode

    # made-up bodies of 600 KB, one of which is missing
    bodies = [bytes(600_000), None, bytes(600_000), bytes(600_000)]
    values = {f.name: pa.nulls(4) for f in FEED_SNAPSHOTS.fields}
    values |= {"fetch_id": pa.array(range(4)), "status": pa.array([200] * 4), "content": pa.array(bodies, pa.binary())}
    parts = [*decode_snapshots(Table())(iter([pa.RecordBatch.from_pydict(values)]))]
    assert [part.column("fetch_id").to_pylist() for part in parts] == [[0, 1], [2], [3]]
