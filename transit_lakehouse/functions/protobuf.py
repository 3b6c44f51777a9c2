"""GTFS-Realtime protobuf decoding on executors.

Spark's ``from_protobuf`` needs an extra jar and a compiled descriptor file,
so the feed body is decoded with the stock protobuf runtime inside
``mapInArrow``: each task parses the bodies of its own partition and returns
Arrow columns, and everything after that is plain DataFrame work.

Only the fields the pipeline reads are declared. The runtime checks a whole body
when it parses it, text encoding included, so entities are built only for the
kinds that a job asks for, and reports on headers build none. Text of vehicles
and alerts is declared as bytes: a fault in it never costs the trip updates.
Absent optional fields decode to NULL, so ``0`` and "not set" stay distinct.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The decoder runs in Python workers; shipping this module's functions by
# value means executors need only pyarrow and protobuf, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field numbers of the public GTFS-Realtime specification (proto2) for the
# messages and fields read here: (message, field, number, label, type, type name).
GTFS_RT_FIELDS = [
    ("FeedMessage", "header", 1, "required", "message", "FeedHeader"),
    ("FeedMessage", "entity", 2, "repeated", "message", "FeedEntity"),
    ("FeedHeader", "gtfs_realtime_version", 1, "required", "string", None),
    ("FeedHeader", "timestamp", 3, "optional", "uint64", None),
    ("FeedEntity", "id", 1, "required", "string", None),
    ("FeedEntity", "trip_update", 3, "optional", "message", "TripUpdate"),
    ("FeedEntity", "vehicle", 4, "optional", "message", "VehiclePosition"),
    ("FeedEntity", "alert", 5, "optional", "message", "Alert"),
    ("TripUpdate", "trip", 1, "required", "message", "TripDescriptor"),
    ("TripUpdate", "stop_time_update", 2, "repeated", "message", "StopTimeUpdate"),
    ("TripUpdate", "timestamp", 4, "optional", "uint64", None),
    ("TripDescriptor", "trip_id", 1, "optional", "string", None),
    ("TripDescriptor", "route_id", 5, "optional", "string", None),
    ("StopTimeUpdate", "stop_sequence", 1, "optional", "uint32", None),
    ("StopTimeUpdate", "arrival", 2, "optional", "message", "StopTimeEvent"),
    ("StopTimeUpdate", "departure", 3, "optional", "message", "StopTimeEvent"),
    ("StopTimeUpdate", "stop_id", 4, "optional", "string", None),
    ("StopTimeEvent", "delay", 1, "optional", "int32", None),
    ("StopTimeEvent", "time", 2, "optional", "int64", None),
    ("VehiclePosition", "trip", 1, "optional", "message", "VehicleTrip"),
    ("VehiclePosition", "current_stop_sequence", 3, "optional", "uint32", None),
    ("VehiclePosition", "current_status", 4, "optional", "int32", None),
    ("VehiclePosition", "timestamp", 5, "optional", "int64", None),
    ("VehiclePosition", "stop_id", 7, "optional", "bytes", None),
    ("VehicleTrip", "trip_id", 1, "optional", "bytes", None),
    ("VehicleTrip", "route_id", 5, "optional", "bytes", None),
    ("Alert", "informed_entity", 5, "repeated", "message", "EntitySelector"),
    ("Alert", "header_text", 10, "optional", "message", "TranslatedString"),
    ("EntitySelector", "route_id", 2, "optional", "bytes", None),
    ("TranslatedString", "translation", 1, "repeated", "message", "Translation"),
    ("Translation", "text", 1, "optional", "bytes", None),
]

GTFS_RT_MESSAGES = ["FeedMessage", "FeedHeader", "FeedEntity", "TripUpdate", "TripDescriptor",
                    "StopTimeUpdate", "StopTimeEvent", "VehiclePosition", "VehicleTrip", "Alert",
                    "EntitySelector", "TranslatedString", "Translation"]

# Names of the public VehicleStopStatus values.
VEHICLE_STATUS = {0: "INCOMING_AT", 1: "STOPPED_AT", 2: "IN_TRANSIT_TO"}

_PACKAGE = "transit_realtime"

#: bytes of bodies whose decoded rows are held at once in a Python worker; decoded, they take many times that
DECODED_TOGETHER = 1 << 20

#: greatest time that a 64-bit column holds
LAST_SECOND = (1 << 63) - 1

# --- Spark types of the decoded columns ----------------------------------------

STOP_TIME_EVENT_TYPE = T.StructType([
    T.StructField("delay", T.IntegerType()),
    T.StructField("time", T.LongType()),
])

DECODED_STOP_TYPE = T.StructType([
    T.StructField("stop_sequence", T.LongType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("arrival", STOP_TIME_EVENT_TYPE),
    T.StructField("departure", STOP_TIME_EVENT_TYPE),
])

DECODED_TRIP_UPDATE_TYPE = T.StructType([
    T.StructField("trip", T.StructType([
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
    ])),
    T.StructField("timestamp", T.LongType()),
    T.StructField("stop_time_update", T.ArrayType(DECODED_STOP_TYPE)),
])

DECODED_VEHICLE_TYPE = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

DECODED_ALERT_TYPE = T.StructType([
    T.StructField("routes", T.ArrayType(T.StringType())),
    T.StructField("messages", T.ArrayType(T.StringType())),
])

#: contents of an entity by its kind
ENTITY_KINDS = {"trip_update": DECODED_TRIP_UPDATE_TYPE, "vehicle": DECODED_VEHICLE_TYPE,
                "alert": DECODED_ALERT_TYPE}


def decoded_entity_type(kinds: Sequence[str]) -> T.StructType:
    """An entity with the contents of ``kinds``; of the others only their presence is told."""
    return T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("has_vehicle", T.BooleanType()),
        T.StructField("has_alert", T.BooleanType()),
        *[T.StructField(kind, ENTITY_KINDS[kind]) for kind in kinds],
    ])


DECODED_HEADER_TYPE = T.StructType([
    T.StructField("gtfs_realtime_version", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])


def build_feed_message_class():
    """Build the FeedMessage class from a descriptor (a fresh pool each call)."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    labels = {
        "optional": descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL,
        "required": descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL,
        "repeated": descriptor_pb2.FieldDescriptorProto.LABEL_REPEATED,
    }
    types = {
        "message": descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE,
        "string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
        "uint64": descriptor_pb2.FieldDescriptorProto.TYPE_UINT64,
        "uint32": descriptor_pb2.FieldDescriptorProto.TYPE_UINT32,
        "int64": descriptor_pb2.FieldDescriptorProto.TYPE_INT64,
        "int32": descriptor_pb2.FieldDescriptorProto.TYPE_INT32,
        "bytes": descriptor_pb2.FieldDescriptorProto.TYPE_BYTES,
    }
    # since this edition the parser itself checks that text is UTF-8
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="transit_lakehouse_gtfs_realtime.proto", package=_PACKAGE, syntax="editions",
        edition=descriptor_pb2.EDITION_2023)
    messages = {name: file_proto.message_type.add(name=name) for name in GTFS_RT_MESSAGES}
    for message, field, number, label, kind, type_name in GTFS_RT_FIELDS:
        proto = messages[message].field.add(name=field, number=number,
                                             label=labels[label], type=types[kind])
        if label == "required":
            proto.options.features.field_presence = descriptor_pb2.FeatureSet.LEGACY_REQUIRED
        if type_name:
            proto.type_name = f".{_PACKAGE}.{type_name}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.FeedMessage"))


_driver_classes: dict = {}


def feed_message_class():
    """The FeedMessage class for use outside tasks (built once per process)."""
    if "FeedMessage" not in _driver_classes:
        _driver_classes["FeedMessage"] = build_feed_message_class()
    return _driver_classes["FeedMessage"]


def _event(ev) -> dict:
    return {
        "delay": ev.delay if ev.HasField("delay") else None,
        "time": ev.time if ev.HasField("time") else None,
    }


def _stop(u) -> dict:
    return {
        "stop_sequence": u.stop_sequence if u.HasField("stop_sequence") else None,
        "stop_id": u.stop_id if u.HasField("stop_id") else None,
        "arrival": _event(u.arrival) if u.HasField("arrival") else None,
        "departure": _event(u.departure) if u.HasField("departure") else None,
    }


def _trip_update(t) -> dict:
    trip = None
    if t.HasField("trip"):
        trip = {
            "trip_id": t.trip.trip_id if t.trip.HasField("trip_id") else None,
            "route_id": t.trip.route_id if t.trip.HasField("route_id") else None,
        }
    return {
        "trip": trip,
        "timestamp": t.timestamp if t.HasField("timestamp") else None,
        "stop_time_update": [_stop(u) for u in t.stop_time_update],
    }


def _text(message, field: str) -> str | None:
    return getattr(message, field).decode("utf-8", "replace") if message.HasField(field) else None


def _vehicle(v) -> dict:
    sequence = v.current_stop_sequence if v.HasField("current_stop_sequence") else None
    return {
        "trip_id": _text(v.trip, "trip_id"),
        "route_id": _text(v.trip, "route_id"),
        "stop_id": _text(v, "stop_id"),
        # no stop list is that long, and the column holds 31 bits
        "stop_sequence": None if sequence is None or sequence >> 31 else sequence,
        # a status that the specification doesn't know counts as not set
        "current_status": VEHICLE_STATUS.get(v.current_status) if v.HasField("current_status") else None,
        "timestamp": v.timestamp if v.HasField("timestamp") else None,
    }


def _alert(a) -> dict:
    return {
        "routes": [_text(e, "route_id") for e in a.informed_entity if e.HasField("route_id")],
        "messages": [_text(t, "text") for t in a.header_text.translation if t.HasField("text")],
    }


_CONTENTS = {"trip_update": _trip_update, "vehicle": _vehicle, "alert": _alert}


def _entity(e, kinds: Sequence[str]) -> dict:
    entity = {
        "id": e.id if e.HasField("id") else None,
        "has_vehicle": e.HasField("vehicle"),
        "has_alert": e.HasField("alert"),
    }
    for kind in kinds:
        entity[kind] = _CONTENTS[kind](getattr(e, kind)) if e.HasField(kind) else None
    return entity


def decode_body(status, body, message_class, kinds: Sequence[str] | None = ("trip_update",)) -> tuple:
    """Decode one response body; returns (error, header, entities).

    A body is a feed when the fetch returned 200 and the bytes parse as a
    complete FeedMessage whose header carries its required version. With
    ``kinds`` None the entities are checked, but only counted.
    """
    if status is None:
        return "fetch failed: no status", None, None
    if status != 200:
        return f"fetch failed: HTTP {status}", None, None
    if body is None or len(body) == 0:
        return "empty body", None, None
    feed = message_class()
    try:
        feed.ParseFromString(body)
        entities = len(feed.entity) if kinds is None else [_entity(e, kinds) for e in feed.entity]
    except Exception as exc:  # protobuf raises DecodeError or RuntimeWarning subclasses
        return f"not a FeedMessage: {type(exc).__name__}: {exc}", None, None
    if not feed.HasField("header") or not feed.header.HasField("gtfs_realtime_version"):
        return "not a FeedMessage: header version missing", None, None
    if max([feed.header.timestamp, *(e.trip_update.timestamp for e in feed.entity)]) > LAST_SECOND:
        return "not a FeedMessage: number out of range", None, None
    header = {
        "gtfs_realtime_version": feed.header.gtfs_realtime_version,
        "timestamp": feed.header.timestamp if feed.header.HasField("timestamp") else None,
    }
    return None, header, entities


def _arrow_type(spark_type):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(spark_type)


def parts_by_size(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch``, in order, each with up to ``most`` bytes in ``column`` or a single row."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if i > start and size + (length or 0) > most:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def decode_snapshots(snapshots: DataFrame, kinds: Sequence[str] | None = ("trip_update",)) -> DataFrame:
    """Add ``decode_error``, ``header``, ``n_entities`` and ``entity`` columns to snapshot rows.

    ``snapshots`` needs ``status`` and ``content``; every other column is
    carried through unchanged and ``content`` is dropped. Undecodable bodies
    keep their row with a non-NULL ``decode_error`` and NULL decoded columns,
    so failures are reported rather than stopping the job.

    ``kinds`` names the entity kinds whose contents are wanted, of
    ``trip_update``, ``vehicle`` and ``alert``. With None there is no ``entity``
    column, which is several times faster; the same bodies are decodable.

    A Python worker gets an Arrow batch of bodies at a time (see
    ``spark.sql.execution.arrow.maxBytesPerBatch``) and returns it in parts of about
    ``DECODED_TOGETHER`` bytes, so its memory does not grow with the table.
    """
    passthrough = [f for f in snapshots.schema.fields if f.name != "content"]
    added = [T.StructField("decode_error", T.StringType()), T.StructField("header", DECODED_HEADER_TYPE),
             T.StructField("n_entities", T.IntegerType())]
    if kinds is not None:
        added.append(T.StructField("entity", T.ArrayType(decoded_entity_type(kinds))))
    types = [_arrow_type(f.dataType) for f in added]
    keep = [f.name for f in passthrough]
    names = keep + [f.name for f in added]

    def decode_batches(batches):
        message_class = build_feed_message_class()
        for batch in batches:
            for part in parts_by_size(batch, "content", DECODED_TOGETHER):
                found = []
                for status, body in zip(part.column("status").to_pylist(), part.column("content")):
                    error, header, entities = decode_body(status, body.as_py(), message_class, kinds)
                    size = entities if kinds is None or entities is None else len(entities)
                    found.append((error, header, size, entities))
                decoded = [pa.array([row[i] for row in found], type=kind) for i, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays([part.column(name) for name in keep] + decoded, names=names)

    return snapshots.mapInArrow(decode_batches, T.StructType(passthrough + added))
