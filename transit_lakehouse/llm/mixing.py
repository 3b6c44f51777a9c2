"""Mixing sources to target weights.

Every source gets a budget of words. Its documents are put in a random order
that only depends on their ids, and are taken in that order until the budget is
used up; a source whose budget exceeds its size starts over. The order is cut
into key ranges, so that running totals are summed inside each range and the
ranges are then offset against each other: no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tables import documents

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
KEY_BITS = 63
RANGE_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"


def _source_key(source: Column) -> Column:
    """A key that is never NULL, for joins and grouping."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row ``source, source_size`` for each source. Sources in
    order of their names (NULL last) get the weights in turn and share
    ``share`` times all words. None gives more than ``most`` times its size;
    what is above that goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * F.lit(float(most))
    # Filling all sources at an equal level per weight, those with the lowest
    # cap per weight fill up first. The level after each of them rises until the
    # last one that fills up and falls from there, so the highest one is right.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    full = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(full, F.lit(0.0))) / open_weight
    return (sizes.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
            .select("source", "source_size", "target"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            most: float = MOST_EPOCHS, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id, size, source_size, target, taken``, one row per row of
    ``docs``: words of the document and of its source, words wanted from the
    source, and words taken from the document, repeats counted. The words taken
    from a source add up to its rounded target. A NULL text has no words; NULL
    is a source of its own. Equal rows are ordered as neighbours, so the result
    is the same in every run. Other columns are ignored.
    """
    return _taken(docs, weights, share, most, seed).drop("text_key")


def _text_key() -> Column:
    """Tells rows apart that share a ``doc_id``."""
    return F.xxhash64("text", "source")


def _taken(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
           most: float = MOST_EPOCHS, seed: int = 7) -> DataFrame:
    """The rows of :func:`mixture` with their ``text_key``."""
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - KEY_BITS)
    sized = (docs.select("doc_id", "source", _text_key().alias("text_key"),
                         F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
             .select("doc_id", "text_key", "source", "size", _source_key(F.col("source")).alias("source_key"),
                     key.alias("key"))
             .withColumn("range", F.shiftright("key", KEY_BITS - RANGE_BITS))
             .checkpoint())
    ranges = (sized.groupBy("source_key", "range")
              .agg(F.sum("size").alias("range_size"), F.first("source").alias("source")))
    targets = source_targets(ranges.groupBy("source_key")
                             .agg(F.first("source").alias("source"), F.sum("range_size").alias("source_size"))
                             .drop("source_key"), weights, share, most)
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
               .join(targets.withColumn("source_key", _source_key(F.col("source"))).drop("source"), "source_key")
               .select("source_key", "range", "range_start", "source_size", "target"))
    in_range = (Window.partitionBy("source_key", "range").orderBy("key", "doc_id", "size", "text_key")
                .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start")
    return (sized.withColumn("before", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
            .join(offsets, ["source_key", "range"])
            .withColumn("start", F.col("range_start") + F.col("before"))
            .select("doc_id", "text_key", "size", "source_size", "target",
                    (epochs * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size")))
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with rows repeated, cut or left out as taken.

    A document taken twice is there twice. Of the one document per source at
    which the budget ends, the first words are there. ``n_chars`` follows the
    text where ``docs`` has it.
    """
    taken = (_taken(docs, **options).where("taken > 0")
             .groupBy(F.col("doc_id").alias("id"), "text_key", "size").agg(F.max("taken").alias("taken")))
    # whole rows in one column, so that no name of theirs can clash with one of these
    rows = docs.select(F.struct("*").alias("row"), _text_key().alias("row_key"))
    parts = F.transform(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1),
                        lambda i: F.least(F.col("taken") - i * F.col("size"), F.col("size")))
    rows = (rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("id"))
                      & (F.col("row_key") == F.col("text_key")))
            .select("row", "size", F.explode(parts).alias("part")))
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), 0), 1,
                               F.col("part").cast("int")), " ")
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns}
    columns["text"] = F.when(F.col("part") == F.col("size"), F.col("row.text")).otherwise(cut)
    if "n_chars" in columns:
        columns["n_chars"] = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[value.alias(name) for name, value in columns.items()])


def run_mixture(spark: SparkSession, folder: str) -> DataFrame:
    return mixture(documents(spark, folder))
