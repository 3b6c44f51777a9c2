"""Which members the JSON payloads of the message logs really carry.

Shows when a producer starts or stops sending a member or changes its type,
also for members that no schema here declares.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import utf8_text
from ..schemas import STOP_EVENT_UPDATE, TRIP_UPDATE
from ..session import use_utc
from ..sources.tables import stop_event_messages, trip_messages

MEMBERS = "path string, type string, n_values long, n_messages long, first_seen timestamp, last_seen timestamp"
TYPE_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def declared_paths(schema: T.DataType, path: str = "$") -> list[str]:
    """The path of every value that a schema describes, such as ``$.stop_time_updates[].stop_id``."""
    if isinstance(schema, T.StructType):
        return [path, *[p for f in schema.fields for p in declared_paths(f.dataType, f"{path}.{f.name}")]]
    if isinstance(schema, T.ArrayType):
        return [path, *declared_paths(schema.elementType, f"{path}[]")]
    return [path]


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: numbers stay text, as only their type counts and they may have any length
DECODER = json.JSONDecoder(parse_constant=_not_json, parse_int=lambda _: 0, parse_float=lambda _: 0)


def members(text: str) -> Counter[tuple[str, str]]:
    """How often each path and type occurs in a JSON document; nothing if the text isn't one.

    A document nested so deeply that the parser refuses it gives nothing, too.
    """
    found: Counter[tuple[str, str]] = Counter()
    try:
        todo = [("$", DECODER.decode(text))]
    except (ValueError, RecursionError):
        return found
    while todo:
        path, value = todo.pop()
        found[path, TYPE_NAMES.get(type(value), "number")] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return found


def payload_members(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per path and type of the values in a message log.

    Returns ``path, type, declared, n_values, n_messages, first_seen,
    last_seen``. Rows repeated exactly count once. Of members that repeat a
    name within an object, the last one counts. Each task sums up its own
    messages, so little is shuffled after the repeats are gone.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, str], list] = {}
            for text, at in zip(batch.column(0), batch.column(1).cast(pa.int64()).to_pylist()):
                for key, n in members(text.as_py()).items():
                    so_far = sums.setdefault(key, [0, 0, at, at])
                    so_far[:] = so_far[0] + n, so_far[1] + 1, min(so_far[2], at), max(so_far[3], at)
            rows = [(path.encode("utf-8", "replace").decode(), kind, *values) for (path, kind), values in sums.items()]
            types = [pa.string(), pa.string(), *[pa.int64()] * 2, *[pa.timestamp("us", "UTC")] * 2]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)],
                                             [part.split()[0] for part in MEMBERS.split(", ")])

    # exact repeats share partition and offset, so rows are compared by these and a digest of their content
    once = messages.withColumn("digest", F.sha2("value", 256)).dropDuplicates(
        [c for c in messages.columns if c != "value"] + ["digest"])
    values = once.where("value IS NOT NULL").select(utf8_text("value").alias("text"), "timestamp")
    return (values.mapInArrow(of_batches, MEMBERS).groupBy("path", "type")
            .agg(F.sum("n_values").alias("n_values"), F.sum("n_messages").alias("n_messages"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .select("path", "type", F.col("path").isin(declared_paths(schema)).alias("declared"), "n_values",
                    "n_messages", "first_seen", "last_seen"))


def run_payload_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the trip-update and stop-event payloads, with their types and the time they were seen."""
    use_utc(spark)
    logs = (("trip_messages", trip_messages, TRIP_UPDATE), ("stop_event_messages", stop_event_messages, STOP_EVENT_UPDATE))
    trips, stops = (payload_members(read(spark, folder), schema).select(F.lit(name).alias("log"), "*")
                    for name, read, schema in logs)
    return trips.unionByName(stops)
