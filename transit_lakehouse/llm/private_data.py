"""Finding personal data by format and by context.

E-mail addresses, IP addresses, card and phone numbers in their usual formats
are found first and serve as seeds. The words around them become patterns.
Patterns and the identifier-like strings that they occur with form a graph, on
which Spark scores both in turn: a pattern is trusted if nearly all known
strings that it occurs with are of one kind and few others look different, and
a string that trusted patterns surround and that looks like that kind is of it,
too. Such strings vouch for further patterns, until no new one is found. An
identifier in another format is marked only where it is introduced like known
ones: the same number elsewhere stays a number.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, ensure_checkpoint_dir
from .tables import documents

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a match never begins inside a run of digits, so only the start of each run is tried
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
SPACE = re.compile(r"\s")
#: characters around an identifier in which its context words are looked for, and what stands for a longer word
CONTEXT, LONG = 256, "\N{HORIZONTAL ELLIPSIS}"
#: an unknown string needs so many digits to be an identifier
LEAST_DIGITS = 4
#: a group with so many digits is a number of its own, and groups are joined up to so many
WHOLE_NUMBER, MOST_DIGITS = 7, 19
MARKS = "\"'[]<>,;.:!?"
GROUP = re.compile(r"\(?[0-9]+(?:[()./-]{1,2}[0-9]+)*\)?")
AT = re.compile(r"\x20?[(\[]\x20?at\x20?[)\]]\x20?|\x20at\x20|@", re.IGNORECASE)
HOST = re.compile(r"[A-Za-z0-9-]+((?:(?:\.|\x20?[(\[]\x20?dot\x20?[)\]]\x20?|\x20dot\x20)[A-Za-z][A-Za-z0-9-]*)*)",
                  re.IGNORECASE)
#: seeds that a pattern must occur with, and the share of one kind that makes it trusted
LEAST_SEEDS = 5
TRUSTED = 0.8

SPAN = "struct<kind:int,start:int,end:int>"
SCANNED = (f"doc_id long, text_key long, base array<{SPAN}>, "
           "mentions array<struct<kind:int,start:int,end:int,value:string,patterns:array<string>>>")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``EMAIL``, looked for from each @ instead of each letter."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_ip(found: str) -> bool:
    return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in found.split(".")))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all identifiers in their usual formats, by kind and start."""
    spans = [(0, *span) for span in _emails(text)]
    for kind, pattern, valid in ((1, IP, _is_ip), (2, CARD, _is_card), (3, PHONE, _is_phone)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return spans


def _word(word: str) -> str:
    return "#" if any(c.isdigit() for c in word) else word.lower().strip("\"'()[]<>,;")


def _words_before(text: str, end: int) -> list[str]:
    """The words in the ``CONTEXT`` characters before ``end``; one that began earlier is only known to be long."""
    start = max(0, end - CONTEXT)
    words = text[start:end].split()
    if words and start and not text[start - 1].isspace() and not text[start].isspace():
        words[0] = LONG
    return words


def _words_after(text: str, start: int) -> list[str]:
    """The words in the ``CONTEXT`` characters from ``start`` on; one that ends later is only known to be long."""
    end = start + CONTEXT
    words = text[start:end].split()
    if words and end < len(text) and not text[end - 1].isspace() and not text[end].isspace():
        words[-1] = LONG
    return words


def patterns(text: str, start: int, end: int) -> list[str]:
    """The words before and after a span: one before, two before, one on each side."""
    before = ["^", "^", *map(_word, _words_before(text, start))][-2:]
    after = [*map(_word, _words_after(text, end)), "$"][0]
    return [f"{before[1]} _", f"{before[0]} {before[1]} _", f"{before[1]} _ {after}"]


def _bounds(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation around it; brackets stay if they close inside it."""
    opened, closed = text.count("(", start, end), text.count(")", start, end)
    while start < end:
        first, last = text[start], text[end - 1]
        if first in MARKS or first == "(" and closed == (last == ")"):
            start, opened = start + 1, opened - (first == "(")
        elif last in MARKS or last == ")" and opened == (first == "("):
            end, closed = end - 1, closed - (last == ")")
        else:
            break
    return start, end


def written_emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans like ``name@host`` and ``name at host dot org``."""
    end = 0
    for at in AT.finditer(text):
        start = at.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        host = HOST.match(text, at.end())
        if start < at.start() and host and ("@" in at[0] or host[1]):
            end = host.end()
            yield start, end


def number_groups(text: str) -> Iterator[tuple[int, int]]:
    """Spans of strings with digits; short groups of digits with single spaces between them are one."""
    start = end = size = last = reached = 0
    for digits in DIGITS.finditer(text):
        if digits.start() < reached:
            continue
        first = digits.start()
        while first > reached and not text[first - 1].isspace():
            first -= 1
        space = SPACE.search(text, digits.end())
        reached = space.start() if space else len(text)
        word = text[first:reached]
        n = sum(c.isdigit() for c in word)
        joins = (last and first == end + 1 and text[end] == " " and 2 <= n and last < WHOLE_NUMBER
                 and size + n <= MOST_DIGITS and GROUP.fullmatch(word.rstrip(MARKS)))
        if not joins:
            if size >= LEAST_DIGITS:
                yield _bounds(text, start, end)
            start, size = first, 0
        end, size = reached, size + n
        last = n if GROUP.fullmatch(word.lstrip(MARKS)) else 0
    if size >= LEAST_DIGITS:
        yield _bounds(text, start, end)


def other_identifiers(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans that may be identifiers in other formats and touch no known one."""
    known = sorted((start, end) for _, start, end in taken)
    for found in (written_emails(text), number_groups(text)):
        at = 0
        for start, end in found:
            while at < len(known) and known[at][1] <= start:
                at += 1
            if at == len(known) or known[at][0] >= end:
                yield start, end


def scan(docs: DataFrame) -> DataFrame:
    """Known identifiers of each text, and all identifier-like strings with their patterns."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, key in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                base = base_spans(text)
                found = base + [(None, *span) for span in other_identifiers(text, base)]
                rows.append({"doc_id": doc_id, "text_key": key,
                             "base": [dict(zip(("kind", "start", "end"), span)) for span in base],
                             "mentions": [{"kind": kind, "start": start, "end": end, "value": text[start:end],
                                           "patterns": patterns(text, start, end)} for kind, start, end in found]})
            yield pa.RecordBatch.from_pylist(rows, schema=SCANNED_ARROW)

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key")).mapInArrow(of_batches, SCANNED)


_span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
SCANNED_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("base", pa.list_(pa.struct(_span))),
    ("mentions", pa.list_(pa.struct([*_span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])))])


def like_kinds(value: Column) -> Column:
    """The kinds that an unknown string may be of by its looks, as places in ``KINDS``."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    email = value.rlike(r"(?i)@|[\x20(\[]at[\x20)\]]")
    shapes = [email, ~email & value.rlike("^[0-9A-Fa-f]*([.:][0-9A-Fa-f]*){3,}$"),
              ~email & digits.between(12, 19), ~email & digits.between(6, 15)]
    return F.array_compact(F.array(*[F.when(shape, F.lit(k)) for k, shape in enumerate(shapes)]))


def trusted_patterns(mentions: DataFrame, least_seeds: int = LEAST_SEEDS, trusted: float = TRUSTED) -> DataFrame:
    """``pattern, kind, weight`` of the patterns that introduce identifiers of one kind.

    ``mentions`` has ``kind`` (NULL if unknown), ``value`` and ``patterns``.
    Values that trusted patterns surround count as known in the next round; the
    search ends with the first round that adds none.
    """
    ensure_checkpoint_dir(mentions.sparkSession)
    edges = (mentions.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct()
             .withColumn("like", F.when(F.col("kind").isNull(), like_kinds(F.col("value")))).checkpoint())
    unknown = edges.where("kind IS NULL").select("pattern", "value", "like")
    kinds = range(len(KINDS))
    known, before = None, 0
    while True:
        now = edges if known is None else (
            edges.join(known.withColumnRenamed("kind", "found"), "value", "left")
            .withColumn("kind", F.coalesce("kind", "found")))
        counts = now.groupBy("pattern").agg(
            F.count("kind").alias("known"), *[F.count_if(F.col("kind") == k).alias(f"hits{k}") for k in kinds],
            *[F.count_if(F.col("kind").isNull() & ~F.array_contains("like", k)).alias(f"unlike{k}") for k in kinds])
        confident = (counts.select("pattern", F.inline(F.array(*[F.struct(
            F.lit(k).alias("kind"), F.col(f"hits{k}").alias("hits"),
            (F.col(f"hits{k}") / (F.col("known") + F.col(f"unlike{k}") + 1)).alias("confidence")) for k in kinds])))
            .where((F.col("hits") >= least_seeds) & (F.col("confidence") >= trusted))
            .select("pattern", "kind", (-F.log(1 - F.col("confidence"))).alias("weight")).checkpoint())
        surrounded = (unknown.join(confident, "pattern").where(F.array_contains("like", F.col("kind")))
                      .groupBy("value", "kind").agg(F.sum("weight").alias("score"))
                      .groupBy("value").agg(_strongest("score").alias("kind")))
        if known is not None:
            # a value keeps the kind that it was first found with, so the search comes to an end
            surrounded = known.unionByName(surrounded.join(known, "value", "left_anti"))
        known = surrounded.checkpoint()
        found = known.count()
        if found == before:
            return confident
        before = found


def _strongest(score: str) -> Column:
    """The kind with the highest score, the first of them if several have it."""
    return F.max_by("kind", F.struct(score, -F.col("kind")))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind and start."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_spans(docs: DataFrame, path: str) -> DataFrame:
    """Where each text has personal data.

    Returns ``doc_id, base, spans``, one row per row of ``docs``: the
    identifiers in usual formats, and these with the discovered ones, as arrays
    of ``kind`` (place in ``KINDS``), ``start`` and ``end`` in code points. A NULL text has none. Scanned
    texts are kept below ``path``, which must not exist yet.
    """
    scan(docs).write.parquet(path)
    scanned = docs.sparkSession.read.parquet(path)
    mentions = scanned.select("doc_id", "text_key", F.inline("mentions"))
    place = ["doc_id", "text_key", "start", "end"]
    added = (mentions.where("kind IS NULL")
             .select(*place, like_kinds(F.col("value")).alias("like"), F.explode("patterns").alias("pattern"))
             .join(trusted_patterns(mentions), "pattern").where(F.array_contains("like", F.col("kind")))
             .groupBy(*place, "kind").agg(F.sum("weight").alias("score"))
             .groupBy(*place).agg(_strongest("score").alias("kind"))
             .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added")))
    added = added.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "added")
    return (scanned.join(added, scanned["doc_id"].eqNullSafe(added["id"]) & (scanned["text_key"] == added["key"]),
                         "left")
            .select("doc_id", "base", F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))
                    .alias("spans")))


def run_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of identifiers in usual formats, their digest, and all spans, for each document."""
    path = f"{checkpoint_root(spark)}/private-data-{uuid.uuid4().hex}"
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return private_spans(documents(spark, folder), path).select(
        "doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))
