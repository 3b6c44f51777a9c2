"""Message logs: the Kafka record shape, written to a topic or to a folder.

A published message is a Kafka record: ``key`` and ``value`` bytes, the
``topic``, the log ``partition`` and ``offset``, the ``timestamp`` and
``timestampType``, and optional ``headers``. Offline the same columns are
stored as Parquet in a folder, which the streaming jobs read like a topic.

Provenance that is not part of the payload (which snapshot and entity a
message came from, which bronze row it re-encodes) travels in record
headers, as Kafka producers do; ``header`` reads one back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MESSAGE_ENVELOPE

HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

MESSAGE_LOG = T.StructType(list(MESSAGE_ENVELOPE.fields) + [T.StructField("headers", HEADERS_TYPE)])


def headers(values: Mapping[str, Column]) -> Column:
    """Record headers from named columns, each value as UTF-8 text bytes."""
    return F.array(*[F.struct(F.lit(name).alias("key"),
                              F.encode(col.cast("string"), "UTF-8").alias("value"))
                     for name, col in values.items()])


def header(name: str, headers_col: str = "headers") -> Column:
    """The text of header ``name`` (NULL when absent)."""
    found = F.filter(F.col(headers_col), lambda h: h["key"] == F.lit(name))
    return F.decode(F.get(found, 0)["value"], "UTF-8")


#: delivery that survives broker failures: all replicas confirm, lost sends are repeated
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5", "kafka.compression.type": "gzip"}


def to_log(messages: DataFrame, topic: str, position: Column, n_partitions: int = 12,
           header_columns: Mapping[str, Column] | None = None,
           arrival: Column | None = None) -> DataFrame:
    """Envelope rows for ``messages`` (``value`` and optionally ``key``).

    Keyed messages go to the partition a hash of the key picks, so all
    messages of a trip share one partition; unkeyed ones are spread by a hash
    of the value. ``position`` becomes the offset. It has to follow from the
    message itself, differ between messages, and be greater for the later of
    two messages that arrive at the same time. So messages need no sorting, a
    retry gives them the same offsets, and logs can be appended to.
    """
    keyed = "key" in messages.columns
    key = F.col("key") if keyed else F.lit(None).cast("binary")
    partition_of = F.col("key") if keyed else F.col("value")
    staged = messages.select(
        key.alias("key"), "value", F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(partition_of), F.lit(n_partitions)).cast("int").alias("partition"),
        (arrival if arrival is not None else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        headers(header_columns or {}).cast(HEADERS_TYPE).alias("headers"),
        position.cast("bigint").alias("offset"))
    return staged.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers")


def write_message_log(log: DataFrame, path: str) -> None:
    """Append envelope rows to a message-log folder (the offline stand-in for a topic)."""
    log.write.mode("append").parquet(path)


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_LOG).parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                     **options: str) -> None:
    """Publish rows to a Kafka topic (needs the Spark Kafka connector).

    Rows without a ``key`` column are published unkeyed, as the stop-event
    messages are; a ``headers`` column is sent as record headers. ``options``
    add to :data:`PRODUCER_OPTIONS` or replace them.
    """
    (for_topic(messages).write.format("kafka")
     .options(**topic_options(bootstrap_servers, topic, **options)).save())


def for_topic(messages: DataFrame) -> DataFrame:
    """The columns that a producer sends; the broker gives the others."""
    return messages.select(*[c for c in ("key", "value", "headers") if c in messages.columns])


def topic_options(bootstrap_servers: str, topic: str, **options: str) -> dict[str, str]:
    return PRODUCER_OPTIONS | {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
                               "includeHeaders": "true"} | options
