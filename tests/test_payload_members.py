"""Members of message payloads, on invented messages."""

from __future__ import annotations

import datetime as dt

from transit_lakehouse.plans.payload_members import declared_paths, members, payload_members
from transit_lakehouse.schemas import MESSAGE_ENVELOPE, TRIP_UPDATE


def _messages(spark, values):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(b"k", value, "t", 0, offset, start + dt.timedelta(minutes=offset), 0) for offset, value in values]
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)


def test_null_members_differ_from_absent_ones(spark):
    log = [(0, b'{"trip_id": "a", "x": {"y": [1, 2.5, "z"]}}'), (0, b'{"trip_id": "a", "x": {"y": [1, 2.5, "z"]}}'),
           (1, b'{"trip_id": null}'), (2, b'{"trip_id": NaN}'), (3, None), (4, b""), (5, b"{}"), (6, b'{"trip_id": "\xff"}')]
    found = {(r.path, r.type): (r.declared, r.n_values, r.n_messages, r.first_seen.minute, r.last_seen.minute)
             for r in payload_members(_messages(spark, log), TRIP_UPDATE).collect()}
    assert found == {
        ("$", "object"): (True, 4, 4, 0, 6), ("$.trip_id", "string"): (True, 2, 2, 0, 6),
        ("$.trip_id", "null"): (True, 1, 1, 1, 1), ("$.x", "object"): (False, 1, 1, 0, 0),
        ("$.x.y", "array"): (False, 1, 1, 0, 0), ("$.x.y[]", "number"): (False, 2, 1, 0, 0),
        ("$.x.y[]", "string"): (False, 1, 1, 0, 0)}
    assert payload_members(_messages(spark, []), TRIP_UPDATE).isEmpty()


def test_only_whole_documents_count():
    assert members('{"a": 1, "a": true}') == {("$", "object"): 1, ("$.a", "boolean"): 1}
    assert members("1" * 5000) == {("$", "number"): 1}
    for text in ("{", "{} {}", "Infinity", "{'a': 1}", '"\t"', "01", "﻿{}"):
        assert not members(text)


def test_declared_paths_name_every_value():
    assert "$.stop_time_updates[].stop_id" in declared_paths(TRIP_UPDATE) and "$" in declared_paths(TRIP_UPDATE)
