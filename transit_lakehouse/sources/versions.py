"""Tables replaced whole: each rewrite is a new version folder.

A versioned table lives under one root folder as ``v00000001``,
``v00000002``, ... A writer always writes a complete new version; Spark's
job commit writes the ``_SUCCESS`` marker last, and readers pick the highest
version that has it. A reader therefore sees either the previous table or
the new one, never a half-written mix, on any file system. Older versions
stay in place for readers that already planned against them; remove them
with the storage's own retention once no reader needs them.

One writer per table at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .storage import filesystem

_VERSION = re.compile(r"^v(\d{8})$")


def _versions(spark: SparkSession, root: str, committed_only: bool) -> list[int]:
    fs, hroot, jvm = filesystem(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if not m or not status.isDirectory():
            continue
        if committed_only and not fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(m.group(1)))
    return sorted(found)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed."""
    return _versions(spark, root, committed_only=True)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v{versions[-1]:08d}" if versions else None


def write_version(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its path.

    The number follows every existing version folder, committed or not, so a
    rewrite that died part-way is never written over; readers skip it.
    """
    spark = df.sparkSession
    existing = _versions(spark, root, committed_only=False)
    path = f"{root.rstrip('/')}/v{(existing[-1] + 1 if existing else 1):08d}"
    if partition_by:
        # one or a few files for each folder, and several tasks for a large one
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    writer.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The latest committed version of the table at ``root``."""
    path = current_version_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
