"""Phrases whose words stand together more often than chance would have it.

Phrases are counted in three passes over the texts: single words, pairs, and all
longer ones. A phrase can only be frequent if each of its parts is, so the later
passes count only phrases whose parts may be frequent by the pass before.

The counts are then kept as two sorted streams. In prefix order each phrase
follows its own beginnings, so one walk down the stream knows the count of every
left part. The other stream sorts the phrases by their reversed words, which puts
each phrase behind its own endings. Merged with one another, the streams give the
left, right and extension counts of each phrase without any table of phrases in
memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tables import documents

MOST_WORDS = 5
LEAST_COUNT = 100
REPORTED = 2000
ABSORBED_PERCENT = 100

BREAKS = b".,;:!?\n\v\f\r"
TOKENS = re.compile(rb"[.,;:!?\x0A-\x0D]|[^\x20\x09.,;:!?\x0A-\x0D]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK_BYTES = 8 << 20
FILTER_BITS = 25
FOLD = np.uint64(0x9E3779B97F4A7C15)


def _folded(codes: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases, given the codes of their first, second, ... words."""
    folded = np.zeros(len(codes[0]), np.uint64)
    for code in codes:
        folded = (folded ^ code) * FOLD
    return folded


def _slots(codes: list[np.ndarray]) -> np.ndarray:
    """Places of phrases in the filter."""
    return _folded(codes) >> np.uint64(64 - FILTER_BITS)


def _word_codes(language: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(language.encode())
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to blocks of some megabytes, with breaks between texts.

    A text longer than a block is cut at its own breaks.
    """
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            start = 0
            while len(text) - start > BLOCK_BYTES:
                end = max(text.rfind(bytes([b]), start + 1, start + BLOCK_BYTES) for b in BREAKS)
                if end < 0:
                    break
                yield language, text[start:end]
                start = end
            waiting[language].append(text[start:] if start else text)
            sizes[language] += len(text) - start
            if sizes[language] > BLOCK_BYTES:
                yield language, b"\n".join(waiting.pop(language))
                del sizes[language]
    for language, texts in waiting.items():
        yield language, b"\n".join(texts)


def _numbered(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The distinct tokens of a block and the number of each token; breaks come first."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    for b in BREAKS:
        numbers[bytes([b])]
    tokens = TOKENS.findall(text.translate(LOWER))
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    return list(numbers), ids


def _phrases(language: str, text: bytes, shortest: int, longest: int,
             parts: np.ndarray | None) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Distinct phrases of a block, their counts and hashes, one length after the other.

    With ``parts``, only phrases count whose parts of ``shortest - 1`` words are all in that filter.
    """
    words, ids = _numbered(text)
    is_word = ids >= len(BREAKS)
    size = shortest - 1
    codes = _word_codes(language, words)[ids]
    if parts is None:
        at = np.flatnonzero(is_word)
    else:
        last = max(len(ids) - size + 1, 0)
        slots = _slots([codes[i:last + i] for i in range(size)])
        usable = (parts[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        for i in range(size):
            usable &= is_word[i:last + i]
        usable = np.concatenate((usable, np.zeros(longest + 1, bool)))
        at = np.flatnonzero(usable[:-1] & usable[1:])
    table = np.array(words, object)
    group = ids[at]
    for i in range(1, shortest):
        group = np.unique(group * len(words) + ids[at + i], return_inverse=True)[1]
    for length in range(shortest, longest + 1):
        _, first, counts = np.unique(group, return_index=True, return_counts=True)
        places = [at[first] + i for i in range(length)]
        phrases = map(b" ".join, zip(*(table[ids[place]] for place in places)))
        yield list(phrases), counts, _folded([codes[place] for place in places])
        if length < longest:
            longer = usable[at + length - size + 1]
            at, group = at[longer], group[longer]
            group = np.unique(group * len(words) + ids[at + length], return_inverse=True)[1]


def _count(texts: DataFrame, shortest: int, longest: int, least: int,
           parts: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, n`` of the phrases with at least ``least`` occurrences.

    When single words are counted, one more row per language, with an empty phrase, counts them all.
    Each block sends its distinct phrases in packs, one for each share of all phrases by their hash.
    That takes a fraction of the room that a row for each phrase would.
    """
    spark = texts.sparkSession
    shared = None if parts is None else spark.sparkContext.broadcast(parts)
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if shared is None else shared.value
        for language, text in _blocks(batches):
            for phrases, counts, hashes in _phrases(language, text, shortest, longest, known):
                if shortest == 1:
                    phrases, counts, hashes = [*phrases, b""], np.append(counts, counts.sum()), np.append(hashes, np.uint64(0))
                share = (hashes >> np.uint64(20)).astype(np.int64) % shares
                order = np.argsort(share, kind="stable")
                starts = np.flatnonzero(np.diff(share[order], prepend=-1))
                ends = np.append(starts[1:], len(order))
                phrases = np.array(phrases, object)[order]
                packs = [b"\n".join(phrases[i:j]) for i, j in zip(starts, ends)]
                offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(share[order][starts]), pa.array([language] * len(packs), pa.string()),
                     pa.array(packs, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(counts[order]))],
                    ["share", "lang", "phrases", "counts"])

    packs = (texts.mapInArrow(count_blocks, "share long, lang string, phrases binary, counts array<long>")
             .repartition(shares, "share"))
    split = F.split(F.col("phrases").cast("string"), "\n")
    return (packs.select("share", "lang", "counts", F.posexplode(split).alias("place", "phrase"))
            .groupBy("share", "lang", "phrase").agg(F.sum(F.get("counts", F.col("place"))).alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "n").checkpoint())


def _filter_of(counts: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (4 MB) that holds the hashes of all these phrases.

    It only saves counting. A phrase that is in it by chance is counted like any other and then dropped.
    """
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int(_slots([code[None] for code in _word_codes(language, phrase.split(b" "))])[0])
                     for language, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["slot"])

    places = (counts.where("phrase != ''").select("lang", F.col("phrase").cast("binary")).mapInArrow(slots, "slot long")
              .groupBy(F.shiftright("slot", 6).alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[places["place"].to_numpy()] = places["bits"].to_numpy()
    return bitmap.view(np.uint8)


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to ``most_words`` words, and a row with an empty phrase per language."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    found = _count(texts, 1, 1, least)
    last = found
    for shortest, longest in ((2, min(2, most_words)), (3, most_words)):
        if longest >= shortest:
            last = _count(texts, shortest, longest, least, _filter_of(last))
            found = found.unionByName(last)
    return found


def with_beginnings(counts: DataFrame, words: Column, longest: int) -> DataFrame:
    """``lang, phrase, n, parts``: the counts of the first 1, 2, ... of ``words``, the phrase itself left out.

    Sorted by language and words, a phrase stands behind its own beginnings, and
    whatever lies between starts with them, too. So the last phrase of k words
    before it is the one that its first k words make. What a partition still
    needs from those before it is one count per length.
    """
    stream = (counts.select("lang", words.alias("words"), "phrase", "n")
              .repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
              .select("lang", "phrase", "n", F.size("words").alias("length")).checkpoint())

    def last_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [None] * longest
        for batch in batches:
            lengths, n = batch.column(1).to_numpy(), batch.column(0).to_numpy()
            for k in range(longest):
                at = np.flatnonzero(lengths == k + 1)
                last[k] = int(n[at[-1]]) if len(at) else last[k]
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()]), pa.array([last], pa.list_(pa.int64()))],
            ["partition", "last"])

    before: dict[int, list[int]] = {}
    running = [0] * longest
    ends = stream.select("n", "length").mapInArrow(last_counts, "partition long, last array<long>").collect()
    for partition, last in sorted(ends, key=lambda end: end[0]):
        before[partition] = running
        running = [old if new is None else new for old, new in zip(running, last)]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = list(before[TaskContext.get().partitionId()])
        for batch in batches:
            n, lengths = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            latest = np.empty((len(n), longest), np.int64)
            for k in range(longest):
                seen = np.maximum.accumulate(np.where(lengths == k + 1, np.arange(len(n)), -1))
                latest[:, k] = np.where(seen < 0, last[k], n[seen])
            if len(n):
                last = latest[-1].tolist()
            offsets = np.concatenate(([0], np.cumsum(lengths - 1))).astype(np.int32)
            parts = latest[np.arange(longest) < (lengths - 1)[:, None]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts))],
                ["lang", "phrase", "n", "parts"])

    return stream.mapInArrow(walk, "lang string, phrase string, n long, parts array<long>")


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT,
                 reported: int = REPORTED, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The strongest collocations of each language.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``reported``
    phrases of 2 to ``most_words`` words with at least ``least`` occurrences.
    ``a`` counts the phrase, ``n`` all words of its language. The phrase is cut in
    two where it holds together least: ``l`` and ``r`` count the two parts, and
    ``score`` is ``1000 * a * n / (l * r)``, rounded down. Of equal cuts the first
    counts. Equal scores are ranked by ``a``, then by the phrase's bytes. A phrase
    is left out if a longer one that contains it has at least
    ``absorbed_percent`` per cent of its occurrences.

    Words are lower-cased in A-Z; punctuation and line ends part phrases. A NULL
    text is empty, a NULL language is ``und``. Repeated rows count each time;
    other columns are ignored; an empty table gives no rows.
    """
    found = frequent_phrases(docs, most_words, least)
    totals = found.where("phrase = ''").select("lang", F.col("n").alias("total"))
    counts = found.where("phrase != ''")
    words = F.split("phrase", " ")
    left = with_beginnings(counts, words, most_words).withColumnRenamed("parts", "lefts")
    right = with_beginnings(counts, F.reverse(words), most_words).select("lang", "phrase", F.col("parts").alias("rights"))
    phrases = (left.join(right.hint("merge"), ["lang", "phrase"]).where(F.size("lefts") > 0)
               .select("*", words.alias("words")).checkpoint())

    def absorbed(parts: str, start: int) -> DataFrame:
        inner = F.array_join(F.slice("words", F.lit(start), F.size(parts)), " ")
        swallowed = 100 * F.col("n") >= absorbed_percent * F.element_at(parts, -1)
        return phrases.where((F.size(parts) > 1) & swallowed).select("lang", inner.alias("phrase"))

    kept = phrases.join(absorbed("lefts", 1).unionByName(absorbed("rights", 2)).hint("merge"),
                        ["lang", "phrase"], "left_anti")

    def exact(value: Column) -> Column:
        return value.cast("decimal(18,0)")

    def cut(l: Column, k: Column) -> Column:
        r = F.element_at("rights", -(k + 1))
        score = F.call_function("div", 1000 * exact(F.col("n")) * exact(F.col("total")), exact(l) * exact(r))
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    best = F.array_min(F.transform("lefts", cut))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.join(totals, "lang").select("lang", "phrase", F.col("n").alias("a"), "total", best.alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations(documents(spark, folder))
