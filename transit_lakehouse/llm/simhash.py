"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where more than half of the hashes of the text's
word shingles have it set. Two fingerprints that differ in few bits agree
almost everywhere in at least one of their segments. Each segment has a table
of the values that occur in it; a fingerprint looks up its own value and those
one bit away, and every match is verified over all 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir
from .tables import documents

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK = 1 << 16
WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; 0 if it has no words."""
    words = WORDS.findall((text or "").encode().translate(LOWER))
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    ends = ends[shingle_words - 1:] if len(words) > shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    counts, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(line[s:e - 1], HASH_SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > total).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: each row's fingerprint as a signed 64-bit number."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "bits"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {id_type}, bits long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Offset and width of so many segments that one of them differs in at most one bit."""
    n = max(2, max_bits // 2 + 1)
    edges = [64 * i // n for i in range(n + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def similar_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of different ``bits`` that differ in at most ``max_bits`` bits.

    Of two segment values that are one bit apart, one has a bit more; clearing
    it gives the other. So a lookup only clears bits, which halves the lookups
    and finds every pair.
    """
    def segment(low: int, width: int) -> Column:
        return F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << width) - 1))

    def entry(place: int, value: Column) -> Column:
        return F.struct(F.lit(place).alias("segment"), value.alias("value"))

    def cleared(place: int, value: Column, width: int) -> Column:
        ones = F.filter(F.array(*[F.lit(1 << b) for b in range(width)]),
                        lambda bit: value.bitwiseAND(bit) != 0)
        return F.transform(ones, lambda bit: entry(place, value - bit))

    parts = [(place, segment(*part), part[1]) for place, part in enumerate(_segments(max_bits))]
    values = F.array(*[entry(place, value) for place, value, _ in parts])
    lookups = F.concat(values, *[cleared(*part) for part in parts])
    table = prints.select(F.col("bits").alias("b"), F.inline(values))
    wanted = prints.select(F.col("bits").alias("a"), F.inline(lookups))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return wanted.join(table, ["segment", "value"]).where(near & (F.col("a") != F.col("b"))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents that are linked through similar fingerprints.

    Returns ``doc_id, fingerprint, component_id``, one row per row of ``docs``:
    the fingerprint as 16 hex digits and the smallest ``doc_id`` that can be
    reached over links. Texts are lower-cased in A-Z; one of fewer words than a
    shingle is one shingle. Texts without words, NULL included, have the
    fingerprint zero and are linked like others. Rows without a ``doc_id`` have
    no component of their own, but that of an equal fingerprint. Other columns
    are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = (prints.where("doc_id IS NOT NULL").groupBy("bits")
                .agg(F.min("doc_id").alias("first_id")).checkpoint())
    # fingerprints are linked, not documents, as two texts may share a doc_id
    links = similar_pairs(distinct.select("bits"), max_bits).toDF("u", "v")
    grouped = (connected_components(distinct.select(F.col("bits").alias("id")), links)
               .withColumnRenamed("id", "bits").join(distinct, "bits").checkpoint())
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(grouped.join(smallest, "component").select("bits", "component_id"), "bits", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` left of each group of near duplicates.

    Rows are told apart by ``doc_id`` and text, so texts that share a ``doc_id``
    are judged one by one. A NULL ``doc_id`` comes before all others.
    """
    key = F.xxhash64("text")
    rows = docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text")
    dropped = (near_duplicates(rows, shingle_words, max_bits).where("doc_id != component_id")
               .select(F.col("doc_id.doc_id").alias("dropped_id"), F.col("doc_id.key").alias("dropped_key")))
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (key == F.col("dropped_key")),
                     "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(documents(spark, folder))
