"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A MinHash signature usually takes one permutation of all shingles per
coordinate. Here two permutations make all of them: the first shuffles the
shingles, the second is applied again and again, each time shifted by one place
around its circle (Li and Li, "C-MinHash", 2022). Bands of coordinates bring
similar documents together, and every link is confirmed on the full sets.

Documents with equal sets are one class and take part once. A bucket that holds
many near copies of one text is not compared pair by pair: members are first
compared with one pivot per bucket, which connects nearly all of them, and only
members that are still apart are compared with one another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir
from .tables import documents

SHINGLE_WORDS = 4
PERCENT = 80

# Two documents as alike as PERCENT share no band in 1 of 300,000 cases.
BANDS, ROWS = 42, 6
COORDINATES = 256
# So alike documents agree in the last two bits of 218 coordinates on average, and in fewer than 190 in 1 of 300,000 cases.
LEAST_AGREEING = 190
SKETCH = [f"{bit}_{i}" for bit in ("last", "second") for i in range(COORDINATES // 64)]

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
FOLD = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 14
KNOWN_WORDS = 1 << 20


class WordCodes(dict):
    """64-bit hashes of words, kept once computed."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def shingle_set(text: str | None, codes: WordCodes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, one without words has none."""
    words = WORDS.findall((text or "").encode().translate(LOWER))
    found = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    size = min(len(words), shingle_words)
    if not size:
        return found
    # a shorter text starts from another number, so it equals no part of a longer one
    shingles = np.full(len(words) - size + 1, 0 if size == shingle_words else size, np.uint64)
    for i in range(size):
        shingles = (shingles ^ found[i:len(found) - size + 1 + i]) * FOLD
    return np.unique(shingles)


def _permute(values: np.ndarray, spare: np.ndarray, first: int, second: int) -> None:
    """One permutation of the 32-bit numbers, in place; the odd factors choose which."""
    for shift, factor in ((16, first), (15, second)):
        np.right_shift(values, np.uint32(shift), out=spare)
        np.bitwise_xor(values, spare, out=values)
        np.multiply(values, np.uint32(factor), out=values)
    np.right_shift(values, np.uint32(16), out=spare)
    np.bitwise_xor(values, spare, out=values)


def signatures(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """One row of coordinates for each set; no set may be empty."""
    result = np.full((len(sets), coordinates), 0xFFFFFFFF, np.uint32)
    if not sets:
        return result
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shuffled = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    _permute(shuffled, np.empty_like(shuffled), 0x85EBCA6B, 0xC2B2AE35)
    for start in range(0, len(shuffled), BLOCK):
        block, owner = shuffled[start:start + BLOCK], owners[start:start + BLOCK]
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        rows = owner[firsts]
        values, spare = np.empty_like(block), np.empty_like(block)
        least = np.empty((coordinates, len(rows)), np.uint32)
        for shift in range(coordinates):
            np.add(block, np.uint32(shift), out=values)
            _permute(values, spare, 0x7FEB352D, 0x846CA68B)
            np.minimum.reduceat(values, firsts, out=least[shift])
        result[rows] = np.minimum(result[rows], least.T)
    return result


def _described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n, digest, sketch, buckets``: size and digest of each document's set, signature bits and band hashes."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingle_set(text.as_py(), codes, shingle_words) for text in batch.column(1)]
                filled = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
                found = signatures([sets[i] for i in filled])
                bands = np.zeros((len(sets), BANDS), np.uint64)
                sketch = np.zeros((len(sets), len(SKETCH)), np.int64)
                for i in range(ROWS):
                    bands[filled] = (bands[filled] ^ found[:, i:BANDS * ROWS:ROWS]) * FOLD
                bands = (bands ^ np.arange(BANDS, dtype=np.uint64)) * FOLD
                last_bits = np.hstack((found & 1, found >> 1 & 1)).astype(np.uint8)
                sketch[filled] = np.packbits(last_bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                     *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(sketch.shape[1])),
                     pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
                     .cast(pa.list_(pa.int64()))],
                    ["doc_id", "n", "digest", *SKETCH, "buckets"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketch = ", ".join(f"{name} long" for name in SKETCH)
    return rows.mapInArrow(describe, f"doc_id {id_type}, n long, digest binary, {sketch}, buckets array<long>")


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``u, v`` whose set sizes and signature bits allow a link."""
    half = len(SKETCH) // 2
    differing = " + ".join(f"bit_count((a.{last} ^ b.{last}) | (a.{second} ^ b.{second}))"
                           for last, second in zip(SKETCH[:half], SKETCH[half:]))
    sizes = classes.select("id", "n", *SKETCH)
    return (pairs.join(sizes.alias("a"), F.col("u") == F.col("a.id")).join(sizes.alias("b"), F.col("v") == F.col("b.id"))
            .where(f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n) "
                   f"AND {differing} <= {COORDINATES - LEAST_AGREEING}").select("u", "v"))


def _some_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` that may have a ``doc_id`` in ``ids``, found without moving texts.

    The hashes of the ids make a bitmap of at most 2**19 words. A few other rows may pass.
    """
    def slot(unit: int) -> Column:
        return F.shiftrightunsigned(F.xxhash64("doc_id"), 39 + 6 * unit)

    bit = F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")
    bitmap = (ids.select(slot(0).alias("slot"), slot(1).alias("place"))
              .groupBy("place").agg(F.bit_or(bit).alias("bits")))
    return (docs.select("*", slot(0).alias("slot"), slot(1).alias("place")).join(F.broadcast(bitmap), "place")
            .where(F.col("bits").bitwiseAND(bit) != 0).select(*docs.columns))


def _sets_of(docs: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """``id, shingles``: the full set of each class in ``classes``, read from one document of it."""
    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingle_set(text.as_py(), codes, shingle_words) for text in batch.column(1)]
                offsets = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))],
                    ["doc_id", "digest", "shingles"])

    wanted = classes.select("id", "digest", F.col("first_id").alias("doc_id"))
    texts = _some_of(docs.select("doc_id", F.col("text").cast("string").alias("text")), wanted)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    # rows may repeat, and one doc_id may have several texts
    return (texts.mapInArrow(collect_sets, f"doc_id {id_type}, digest binary, shingles array<long>")
            .groupBy("doc_id", "digest").agg(F.first("shingles").alias("shingles"))
            .join(wanted, ["doc_id", "digest"]).select("id", "shingles").checkpoint())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``u, v`` whose full sets are alike."""
    return (pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v")
            .withColumn("shared", F.size(F.array_intersect("a", "b")))
            .where(100 * F.col("shared") >= percent * (F.size("a") + F.size("b") - F.col("shared")))
            .select("u", "v").checkpoint())


def _with_pivots(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u, v`` that may be alike, of each class with the pivots of its buckets.

    Each bucket draws its own pivot. So a class in a large group meets many
    members of that group, but never all of them.
    """
    members = classes.select("id", F.explode("buckets").alias("bucket"))
    drawn = F.min_by("id", F.xxhash64("id", "bucket"))
    pivots = (members.groupBy("bucket").agg(drawn.alias("pivot"), F.count("*").alias("size"))
              .where("size > 1").select("bucket", "pivot"))
    pairs = (members.join(pivots, "bucket").where("id != pivot")
             .select(F.least("id", "pivot").alias("u"), F.greatest("id", "pivot").alias("v")).distinct())
    return _promising(pairs, classes, percent)


def _still_apart(classes: DataFrame) -> DataFrame:
    """``id, component`` of the classes in buckets that hold more than one component."""
    members = classes.select("id", "component", F.explode("buckets").alias("bucket"))
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    return members.join(mixed, "bucket").select("id", "component").distinct()


def _across(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u, v`` of ``members`` that may be alike and are in different components.

    Variants of one text share most of their shingles, so these can't tell who is
    alike. Each set is ordered by how few members have a shingle. Two sets that
    are alike share one of the first shingles of both, and whatever comes before
    the first that they share is in only one of them, which limits how much they
    can have in common. So a text that was edited a lot meets only those members
    that share its edits.
    """
    owned = sets.select("id", F.explode("shingles").alias("shingle"))
    owners = owned.groupBy("shingle").agg(F.count("*").alias("owners"))
    order = Window.partitionBy("id").orderBy("owners", "shingle")
    first = (owned.join(owners, "shingle").withColumn("before", F.row_number().over(order) - 1)
             .join(members.join(classes.select("id", "n"), "id"), "id").drop("owners")
             .where(f"100 * (n - before) >= {percent} * n").checkpoint())
    pairs = (first.alias("a").join(first.alias("b"), F.expr(f"""
                a.shingle = b.shingle AND a.component < b.component
                AND (100 + {percent}) * least(a.n - a.before, b.n - b.before) >= {percent} * (a.n + b.n)"""))
             .select(F.col("a.id").alias("u"), F.col("b.id").alias("v")).distinct())
    return _promising(pairs, classes, percent)


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component`` after ``links`` between components; only the components that they touch are worked on."""
    edges = (links.join(components.toDF("u", "from"), "u").join(components.toDF("v", "to"), "v")
             .select(F.col("from").alias("u"), F.col("to").alias("v")).distinct().checkpoint())
    touched = edges.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    renamed = connected_components(touched, edges).toDF("component", "whole")
    return (components.join(renamed, "component", "left")
            .select("id", F.coalesce("whole", "component").alias("component")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by sets of word shingles that are ``percent`` per cent alike.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per row of
    ``docs``: the number of distinct shingles, the smallest ``doc_id`` that can be
    reached over links, and whether that is the row's own. Texts are lower-cased
    in A-Z; one of fewer words than a shingle is one shingle. Documents without
    words, NULL included, are linked with nothing. Rows without a ``doc_id`` have
    the component of an equal set, if there is one, and are not kept. Repeated
    rows are all returned; of two texts with one ``doc_id``, each has its own
    links. Shingles are compared by 64-bit hashes. Other columns are ignored.

    ``percent`` must be at least 80, which the bands are made for.
    """
    if percent < PERCENT:
        raise ValueError(f"percent must be at least {PERCENT}")
    ensure_checkpoint_dir(docs.sparkSession)
    described = _described(docs, shingle_words).checkpoint()
    classes = (described.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"),
                    *(F.first(bits).alias(bits) for bits in SKETCH), F.first("buckets").alias("buckets"))
               .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    ids = classes.select("id")

    pairs = _with_pivots(classes, percent).checkpoint()
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    links = _confirmed(pairs, _sets_of(docs, classes.join(wanted, "id"), shingle_words), percent)
    components = connected_components(ids, links).checkpoint()

    members = _still_apart(classes.join(components, "id")).checkpoint()
    if not members.isEmpty():
        sets = _sets_of(docs, classes.join(members.select("id"), "id"), shingle_words)
        more = _confirmed(_across(members, classes, sets, percent), sets, percent)
        if not more.isEmpty():
            components = _merged(components, more)

    named = classes.select("id", "digest", "first_id").join(components, "id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "component").select("digest", "component_id")
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (described.select("doc_id", "n", "digest").join(found, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(documents(spark, folder))
