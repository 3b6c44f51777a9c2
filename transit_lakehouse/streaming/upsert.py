"""Keyed upsert into a partitioned Parquet table, one micro-batch at a time.

Used as a ``foreachBatch`` sink. For every batch:

1. the partitions the batch touches are listed and only those of the current
   table are read, with NULL matched null-safely. A partition is a route, or one
   of a fixed number of parts of it by a hash of the key, so a batch for a few
   trips rewrites a fraction of their routes;
2. current and incoming rows are reduced to one winner per key
   (``row_number() == 1``) and written beside the table, to a hidden folder;
3. the touched partitions are replaced from that copy. Untouched ones are never
   rewritten.

Spark deletes an old partition before it moves the new one in. A failure
between the two loses nothing, as the copy is complete before any partition is
replaced: the next batch, or the same one replayed, first finishes what was
begun. Because "keep the winner" is idempotent and ignores arrival order,
applying a batch twice leaves the same table. Run one writer per table.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.latest import keep_first
from ..sources import storage

#: hidden folder of merged rows, and the file that marks a copy the table has taken over
MERGED = "_merged"
REPLACED = "_REPLACED"
#: folder column that splits a partition by key
PART = "key_part"


def partition_filter(col: str, values: list) -> Column:
    """Null-safe membership test over partition values (prunes folders)."""
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


class KeyedUpsert:
    """Upsert micro-batches into ``path`` keyed by ``keys``, winner by ``order``.

    ``order`` lists Column orderings (first = best). ``partition_col`` is the
    folder column; ``schema`` is the stored schema including it, used for
    every read so partition values stay text (``"7"`` and ``"07"`` differ).
    With ``parts`` above 1, each partition is split into that many by a hash of
    the key column ``part_by``; a table keeps the number it was made with.
    """

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[Column], partition_col: str, part_by: str | None = None, parts: int = 1):
        self.path = path
        self.columns = [f.name for f in schema.fields]
        self.keys = list(keys)
        self.order = list(order)
        self.partition_col = partition_col
        self.part = F.pmod(F.xxhash64(part_by), F.lit(parts)).cast("int") if part_by and parts > 1 else None
        self.folders = [partition_col] if self.part is None else [partition_col, PART]
        self.schema = schema if self.part is None else T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def _placed(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self.columns)
        return rows if self.part is None else rows.withColumn(PART, self.part)

    def create(self, rows: DataFrame) -> None:
        """Start the table with ``rows``, which hold each key once."""
        self._by_partition(self._placed(rows)).parquet(self.path)

    def _touched(self, rows: DataFrame) -> Column | None:
        """Condition on the table's partitions that ``rows`` belong to; None without rows."""
        values = defaultdict(list)
        for value, *part in rows.select(*self.folders).distinct().collect():
            values[tuple(part)].append(value)
        conditions = [reduce(Column.__and__, [F.col(PART) == number for number in part],
                             partition_filter(self.partition_col, found)) for part, found in values.items()]
        return reduce(Column.__or__, conditions) if conditions else None

    def merge(self, batch: DataFrame) -> None:
        spark = batch.sparkSession
        self.finish_begun(spark)
        rows = self._placed(batch)
        touched = self._touched(rows)
        if touched is None:
            return
        if storage.exists(spark, self.path):
            rows = self.read(spark).where(touched).unionByName(rows)
        copy = f"{self.path}/{MERGED}/{uuid.uuid4().hex}"
        keep_first(rows, self.keys, self.order).write.parquet(copy)
        self._replace(spark, copy)
        storage.delete(spark, copy)

    def finish_begun(self, spark: SparkSession) -> None:
        """Replace partitions from whole copies that a failed run left behind."""
        for copy in storage.folders(spark, f"{self.path}/{MERGED}"):
            if storage.exists(spark, f"{copy}/_SUCCESS") and not storage.exists(spark, f"{copy}/{REPLACED}"):
                self._replace(spark, copy)

    def _replace(self, spark: SparkSession, copy: str) -> None:
        (self._by_partition(spark.read.schema(self.schema).parquet(copy)).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))
        storage.touch(spark, f"{copy}/{REPLACED}")

    def _by_partition(self, rows: DataFrame) -> DataFrameWriter:
        # a busy partition is split over several tasks, small ones share one
        return rows.hint("rebalance", *self.folders).write.partitionBy(*self.folders)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch)
