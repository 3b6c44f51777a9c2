"""Exact deduplication of documents by their whole normalised text.

Copies are combined in three steps, so that no task ever meets all copies of a
popular text: every map task first combines its own rows, the survivors of a
digest are merged under a salt, and the salt winners are merged last. Each step
groups by the text itself beside its digest, so two texts with equal digests
stay apart. Text moves only through those two merges; documents find their
group again by digest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tables import documents

SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    """Whitespace runs (space, tab to carriage return) become one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                     salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The smallest
    ``doc_id`` of a group stays. NULL and blank texts are texts like any other.
    Rows that repeat a ``doc_id`` count as copies and are marked alike. A group
    in which every ``doc_id`` is NULL keeps NULL. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("content")).withColumn("digest", digest(F.col("content")))
    salted = (rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "content")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n")))
    merged = (salted.groupBy("digest", "content")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    groups = (merged.groupBy("digest")
              .agg(F.count("*").alias("contents"), F.min("keep_id").alias("keep_id"),
                   F.sum("group_size").alias("group_size"))
              .checkpoint())
    clashing = groups.where(F.col("contents") > 1).select("digest")
    found = rows.select("doc_id", "digest").join(
        groups.where(F.col("contents") == 1).drop("contents"), "digest")
    if not clashing.isEmpty():
        # different texts under one digest: these documents are matched by text
        found = found.unionByName(
            rows.join(clashing, "digest", "left_semi").join(merged, ["digest", "content"]).drop("content"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts.

    Rows are told apart by ``doc_id`` and text, so a text stays even if its
    ``doc_id`` is also that of a copy. Of rows that are equal in both, any one
    stays; a NULL ``doc_id`` equals NULL.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    decided = (duplicate_groups(docs).groupBy(F.col("text_sha256").alias("digest"), F.col("doc_id").alias("id"))
               .agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
               .where("not kept OR n > 1").checkpoint())
    same = docs["doc_id"].eqNullSafe(decided["id"]) & (sha256(normalised(docs["text"])) == decided["digest"])
    single = docs.join(decided, same, "left_anti")
    repeated = decided.where("kept")
    if repeated.isEmpty():
        return single
    # whole rows in one column, so that no name of theirs can clash with the digest
    once = (docs.join(repeated, same, "left_semi")
            .select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                    sha256(normalised(F.col("text"))).alias("digest"))
            .dropDuplicates(["id", "digest"]).select("row.*"))
    return single.unionByName(once)


def run_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_groups(documents(spark, folder))


DUPLICATE_GROUPS_SQL = r"""
WITH rows AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY content) AS kept,
       sha256(content) AS text_sha256
FROM rows
"""
