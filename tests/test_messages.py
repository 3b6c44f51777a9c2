"""Message parsing, rejects, partial corruption and the encode/parse round trip."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from transit_lakehouse.plans import bronze, messages
from transit_lakehouse.schemas import MESSAGE_ENVELOPE
from transit_lakehouse.session import use_utc
from transit_lakehouse.sources.tables import bronze_updates, trip_messages
from transit_lakehouse.functions.payload import parse_trip_update, utf8_text

T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)

# Message values made up for the test, each one a delivery case.
VALUES = [
    b'{"trip_id": "T1", "route_id": "A", "timestamp": 100, "stop_time_updates": '
    b'[{"stop_id": "s1", "arrival_delay": 5, "arrival_time": 700}]}',
    b'{bad',
    b'',
    None,
    b'{}',
    b'[{"trip_id": "T1"}]',
    b'{"trip_id": 7, "timestamp": "12"}',
    b'{"trip_id": "T2", "stop_time_updates": [{"stop_id": "s", "arrival_delay": 3000000000}]}',
    b'{"trip_id": "T\xff3", "extra": 1}',
    b'{"trip_id": "", "route_id": "A"}',
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(None if v is None else b"key", v, "trips", 0, i, T0 + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)


def test_parse_cases(log):
    got = {r.offset: r for r in messages.parse_messages(log).collect()}
    assert got[0].trip_id == "T1" and got[0].stop_time_updates[0].arrival_time == 700
    assert got[0].corrupt_record is None
    for off in (1, 5):
        assert got[off].trip_id is None and got[off].corrupt_record is not None
    for off in (2, 3, 4):
        assert got[off].trip_id is None and got[off].corrupt_record is None
    assert got[6].trip_id == "7" and got[6].timestamp is None and got[6].corrupt_record
    assert got[7].stop_time_updates[0].arrival_delay is None
    assert got[7].stop_time_updates[0].stop_id == "s"
    assert got[8].trip_id == "T�3" and got[8].corrupt_record is None


def test_rejects_and_reasons(log):
    got = {r.offset: r.reason for r in messages.rejected_messages(log).collect()}
    assert got == {1: "unparseable", 2: "empty", 3: "empty", 4: "empty", 5: "unparseable",
                   9: "no_trip_id"}


def test_partly_corrupt(log):
    got = {r.offset: (r.timestamp_lost, r.n_stops_delay_lost)
           for r in messages.partly_corrupt_messages(log).collect()}
    assert got == {6: (True, 0), 7: (False, 1)}


def test_key_payload_mismatch_is_null_safe(log):
    got = {r.offset for r in messages.key_payload_mismatch(log).collect()}
    # keys are "key" except offset 3 (NULL key, NULL payload): equal under null-safe compare
    assert 3 not in got and 0 in got


def test_encode_then_parse_returns_the_row(spark, sf001):
    b = bronze_updates(spark, sf001)
    enc = bronze.encode_messages(b)
    back = enc.select("seq", parse_trip_update(utf8_text("value")).alias("p")).select(
        "seq", "p.trip_id", "p.route_id", "p.timestamp", "p.stop_time_updates")
    want = b.where(F.col("corrupt_record").isNull()).select(
        "seq", "trip_id", "route_id", "timestamp", "stop_time_updates")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    sample = enc.where(F.col("key").isNotNull()).first()
    payload = json.loads(sample.value.decode("utf-8"))
    assert set(payload) == {"trip_id", "route_id", "timestamp", "stop_time_updates"}


def test_late_messages_match_a_direct_scan(spark, odd):
    use_utc(spark)
    rows = (messages.parse_messages(trip_messages(spark, odd))
            .where((F.col("trip_id") != "") & F.col("timestamp").isNotNull())
            .select("partition", "offset", "arrived_at", "route_id", "trip_id", "timestamp")
            .toPandas())
    rows = rows.sort_values(["arrived_at", "partition", "offset"])
    want = {}
    seen = {}
    for r in rows.itertuples():
        k = (r.route_id, r.trip_id)
        best = seen.get(k)
        if best is not None and best > r.timestamp:
            want[(r.partition, r.offset)] = (best, best - r.timestamp)
        seen[k] = r.timestamp if best is None else max(best, r.timestamp)
    got = {(r.partition, r.offset): (r.newest_seen, r.behind_s)
           for r in messages.late_messages(trip_messages(spark, odd)).collect()}
    assert got == want and len(want) > 0


def test_sessions_match_a_direct_scan(spark, odd):
    use_utc(spark)
    df = trip_messages(spark, odd)
    parsed = df.select(utf8_text("value").alias("v"), parse_trip_update(utf8_text("value")).alias("p")) \
               .select("v", "p.trip_id", "p.timestamp") \
               .where((F.col("trip_id") != "") & (F.col("timestamp") > 0)).distinct().toPandas()
    want = set()
    for trip, g in parsed.groupby("trip_id"):
        ts = sorted(g["timestamp"])
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > 1800:
                want.add((trip, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.add((trip, start, prev, n))
    got = {(r.trip_id, r.session_start, r.session_end, r.n_updates)
           for r in messages.trip_activity_sessions(df).collect()}
    assert got == want


def test_a_session_ends_after_more_than_the_gap(spark):
    use_utc(spark)
    # invented updates of two trips, 1800 and 1801 seconds apart
    rows = [(f'{{"trip_id": "{trip}", "timestamp": {at}}}'.encode(),)
            for trip, gap in (("stays", 1800), ("splits", 1801)) for at in (90_000, 90_000 + gap)]
    got = messages.trip_activity_sessions(spark.createDataFrame(rows, "value binary")).groupBy("trip_id").count()
    assert dict(map(tuple, got.collect())) == {"stays": 1, "splits": 2}


def test_redeliveries_collapse_like_byte_grouping(spark, odd):
    import duckdb

    want = duckdb.connect().execute(f"""
        SELECT arg_min(partition, (timestamp, partition, "offset")) AS p,
               arg_min("offset", (timestamp, partition, "offset")) AS o, count(*) AS copies
        FROM '{odd}/trip_messages.parquet' GROUP BY key, value""").fetchall()
    got = [(r.partition, r.offset, r.copies)
           for r in messages.dedup_redelivered(trip_messages(spark, odd)).collect()]
    assert sorted(got) == sorted(want) and any(c > 1 for _, _, c in got)


def test_members_count_even_if_null_or_unknown(spark):
    """Made-up payloads whose members are null or have other names."""
    values = [b'{"foo": 1}', b'{"trip_id": null}', b"{}", b" ", None, b'{"trip_id": "T", "timestamp": null, "route_id": [',
              b'{"trip_id": "T", "timestamp": null, "stop_time_updates": [{"arrival_delay": "x"}]}',
              b'{"trip_id": "T", "stop_time_updates": [{"arrival_delay": "x"}]}']
    rows = [(b"k", v, "trips", 0, i, dt.datetime(2026, 3, 4), 0) for i, v in enumerate(values)]
    made_up = spark.createDataFrame(rows, MESSAGE_ENVELOPE)
    reasons = {r.offset: r.reason for r in messages.rejected_messages(made_up).collect()}
    assert {i: reasons[i] for i in range(5)} == {0: "no_trip_id", 1: "no_trip_id", 2: "empty", 3: "empty", 4: "empty"}
    lost = {r.offset: r.timestamp_lost for r in messages.partly_corrupt_messages(made_up).collect()}
    assert lost[6] and not lost[7]
