"""Packing documents into training sequences next to documents like them.

Documents are dealt to shards by content: a tree of cuts, learned from a sample
of the whole corpus, halves it again and again along the direction in which its
texts differ most. So related documents meet wherever they are stored. Each task
holds a shard at a time and keeps a BM25 index of it. A sequence starts with a
seed document, and its rest is filled with the unused documents that the index
ranks highest for the seed. The document that reaches
over the end is cut there and is the seed of the next sequence, so only the
last sequence of a shard has padding. Rows that repeat a ``doc_id``, as in a mix
that takes a source twice, are packed as further passes over the shard: each
pass has sequences of its own, so no sequence holds a document twice.

The terms of the index are token ids, so texts are encoded once and no other
words are counted. How many documents have an id is counted over the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tables import documents
from .tokens import id_type, tokenizer_json, with_ids

WINDOW = 2048
END_ID = 1
#: ids in a shard on average; a task that gets twice as many begins another
SHARD_IDS = 4_000_000
#: numbers that sum up the terms of a document, and further ones that part equal documents at random
SKETCH, NOISE = 256, 8
#: documents per shard, in expectation, from which cuts are learned
SAMPLE = 64
#: ids in more than this share of a shard's documents have a weight for every document
COMMON = 1 / 8
K1, B = 1.2, 0.75
#: neighbours ranked at a time
RANKED = 32
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def corpus_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """``id, docs, ids``: documents that have an id, and its occurrences."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, ids, place_of = (np.zeros(1, np.int64) for _ in range(3))
        for batch in batches:
            rows = [np.frombuffer(found.as_py(), kind) for found in batch.column(0)]
            n = np.bincount(np.concatenate(rows)) if rows else ids[:0]
            if len(n) > len(ids):
                docs, ids, place_of = (np.pad(x, (0, len(n) - len(x))) for x in (docs, ids, place_of))
            ids[:len(n)] += n
            for row in rows:
                # one place of each different id, found without sorting
                places = np.arange(len(row))
                place_of[row] = places
                docs[row[place_of[row] == places]] += 1
        seen = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(docs[seen]), pa.array(ids[seen])],
                                         ["id", "docs", "ids"])

    return (tokens.select("ids").mapInArrow(of_batches, "id long, docs long, ids long")
            .groupBy("id").agg(F.sum("docs").alias("docs"), F.sum("ids").alias("ids")))


def piece_rows(pieces: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(values, pa.binary() if i == 3 else pa.int64()) for i, values in enumerate(zip(*pieces))]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in PIECES.split(", ")])


class Sketches:
    """Short vectors of documents, close to each other if the documents share telling terms."""

    def __init__(self, idf: np.ndarray):
        draw = np.random.default_rng(0)
        self.place = draw.integers(0, SKETCH, len(idf))
        self.weight = idf * draw.choice([-1.0, 1.0], len(idf))
        self.odd = draw.integers(0, 2**63, NOISE, np.uint64) * np.uint64(2) + np.uint64(1)

    def of(self, doc_ids: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), SKETCH + NOISE), np.float32)
        for i, row in enumerate(rows):
            terms, n = np.unique(row, return_counts=True)
            sums = np.bincount(self.place[terms], self.weight[terms] * n / (n + K1), minlength=SKETCH)
            out[i, :SKETCH] = sums / max(np.sqrt(sums @ sums), 1e-9)
        mixed = (doc_ids.astype(np.uint64)[:, None] + np.uint64(1)) * self.odd
        mixed = (mixed ^ mixed >> np.uint64(32)) * self.odd
        out[:, SKETCH:] = (mixed >> np.uint64(40)) / 2**24 * 1e-3
        return out


class Cuts:
    """A tree that deals sketches to ``shards`` shards of about equally many ids."""

    def __init__(self, sketches: np.ndarray, sizes: np.ndarray, shards: int):
        self.directions, self.borders, self.children = [], [], []
        self.shards = 0
        self.root = self._cut(sketches, sizes, shards)
        self.directions = np.array(self.directions, np.float32).reshape(-1, SKETCH + NOISE)
        self.borders, self.children = np.array(self.borders), np.array(self.children).reshape(-1, 2)

    def _cut(self, sketches: np.ndarray, sizes: np.ndarray, shards: int) -> int:
        """The number of a new node, or -1 - the number of a new shard."""
        if shards < 2 or len(sketches) < 2:
            self.shards += 1
            return -self.shards
        centred = sketches - sketches.mean(axis=0)
        along = centred[np.argmax((centred ** 2).sum(axis=1))]
        for _ in range(12):  # power iteration
            along = (centred @ along) @ centred
            along = along / max(np.linalg.norm(along), 1e-30)
        values = sketches @ along
        order = np.argsort(values, kind="stable")
        reached = np.cumsum(sizes[order])
        last = min(int(np.searchsorted(reached, reached[-1] * (shards // 2) / shards)), len(order) - 2)
        border = (float(values[order[last]]) + float(values[order[last + 1]])) / 2
        node = len(self.borders)
        self.directions.append(along)
        self.borders.append(border)
        self.children.append((0, 0))
        low, high = order[:last + 1], order[last + 1:]
        self.children[node] = (self._cut(sketches[low], sizes[low], shards // 2),
                               self._cut(sketches[high], sizes[high], shards - shards // 2))
        return node

    def shard_of(self, sketches: np.ndarray) -> np.ndarray:
        at = np.full(len(sketches), self.root)
        while (moving := np.flatnonzero(at >= 0)).size:
            nodes = at[moving]
            values = np.einsum("ij,ij->i", sketches[moving], self.directions[nodes])
            at[moving] = self.children[nodes, (values > self.borders[nodes]).astype(int)]
        return -1 - at


def by_content(tokens: DataFrame, kind: str, idf: np.ndarray, total_docs: int, total_ids: int) -> DataFrame:
    """``tokens`` with related documents in the same partition, in a fixed order."""
    shards = -(-total_ids // SHARD_IDS)
    order = ["doc_id", "ids"]
    if shards < 2:
        return tokens.coalesce(1).sortWithinPartitions(*order)
    shared = tokens.sparkSession.sparkContext.broadcast(idf)

    def sketched(batch: pa.RecordBatch, sketches: Sketches) -> tuple[np.ndarray, list[np.ndarray]]:
        rows = [np.frombuffer(ids.as_py(), kind) for ids in batch.column(1)]
        return sketches.of(batch.column(0).fill_null(0).to_numpy(), rows), rows

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = Sketches(shared.value)
        for batch in batches:
            found, rows = sketched(batch, sketches)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()),
                                              pa.array([len(row) for row in rows], pa.int64())], ["sketch", "size"])

    some = tokens.sample(min(1.0, SAMPLE * shards / total_docs), seed=1) if total_docs > SAMPLE * shards else tokens
    found = some.mapInArrow(sample, "sketch binary, size long").toPandas()
    cuts = Cuts(np.frombuffer(b"".join(found["sketch"]), np.float32).reshape(-1, SKETCH + NOISE),
                found["size"].to_numpy(), shards)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = Sketches(shared.value)
        for batch in batches:
            shard = cuts.shard_of(sketched(batch, sketches)[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard.astype(np.int32))],
                                             ["doc_id", "ids", "shard"])

    return (tokens.mapInArrow(dealt, "doc_id long, ids binary, shard int")
            .repartitionById(cuts.shards, "shard").drop("shard").sortWithinPartitions(*order))


def passes(doc_ids: list[int | None]) -> list[list[int]]:
    """Places in ``doc_ids``, which is sorted, parted so that no part has an id twice; NULL is no id."""
    parts, repeat = [[]], 0
    for place, doc_id in enumerate(doc_ids):
        repeat = repeat + 1 if place and doc_id is not None and doc_id == doc_ids[place - 1] else 0
        if repeat == len(parts):
            parts.append([])
        parts[repeat].append(place)
    return parts


class Shard:
    """A BM25 index of some documents that gives each of them away once."""

    def __init__(self, rows: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.rows = rows
        self.unused = np.ones(len(rows), bool)
        self.next = 0
        found = [np.unique(row, return_counts=True) for row in rows]
        lengths = np.array([len(row) for row in rows])
        sizes = np.array([len(terms) for terms, _ in found])
        terms = np.concatenate([terms for terms, _ in found])
        n = np.concatenate([n for _, n in found])
        owner = np.repeat(np.arange(len(rows)), sizes)
        norm = K1 * (1 - B + B * lengths / mean_length)
        weights = idf[terms] * n * (K1 + 1) / (n + norm[owner])
        self.queries = np.split(terms, np.cumsum(sizes)[:-1])
        docs = np.bincount(terms, minlength=len(idf))
        often = np.flatnonzero(docs > COMMON * len(rows))
        self.row_of = np.full(len(idf), -1)
        self.row_of[often] = np.arange(len(often))
        self.common = np.zeros((len(often), len(rows)))
        self.columns = np.arange(len(rows))
        rows_of = self.row_of[terms]
        dense = rows_of >= 0
        self.common[rows_of[dense], owner[dense]] = weights[dense].astype(np.float32)
        terms, owner, weights = terms[~dense], owner[~dense], weights[~dense]
        order = np.argsort(terms, kind="stable")
        self.owners, self.weights = owner[order], weights[order]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(idf)))))

    def take_next(self) -> int | None:
        """The first unused document."""
        while self.next < len(self.rows) and not self.unused[self.next]:
            self.next += 1
        return self.take(self.next) if self.next < len(self.rows) else None

    def take(self, doc: int) -> int:
        self.unused[doc] = False
        return doc

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every unused document for all terms of ``seed``; used ones may lack some terms."""
        unused = self.unused[self.columns]
        if 5 * np.count_nonzero(unused) < 4 * len(unused):
            self.common, self.columns = self.common.compress(unused, axis=1), self.columns[unused]
        terms = self.queries[seed]
        rows = self.row_of[terms]
        rare = terms[rows < 0]
        parts = [slice(a, b) for a, b in zip(self.starts[rare].tolist(), self.starts[rare + 1].tolist())]
        sums = np.zeros(len(self.columns))
        for row in rows[rows >= 0].tolist():  # without a copy of all these rows
            sums += self.common[row]
        scores = np.zeros(len(self.rows))
        scores[self.columns] = sums
        if parts:
            scores += np.bincount(np.concatenate([self.owners[p] for p in parts]),
                                  np.concatenate([self.weights[p] for p in parts]), minlength=len(self.rows))
        return scores

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share a term with ``seed``, the most similar first."""
        scores = self.scores(seed)
        while True:
            scores *= self.unused
            best = np.argpartition(-scores, RANKED)[:RANKED] if len(scores) > RANKED else np.arange(len(scores))
            best = best[np.argsort(-scores[best], kind="stable")]
            best = best[scores[best] > 0].tolist()
            if not best:
                return
            for doc in best:
                yield self.take(doc)

    def in_order(self, filled: int, window: int) -> Iterator[int]:
        """All documents in the order in which they fill windows, the first of which has ``filled`` ids."""
        seed, room = None, -filled % window
        while True:
            if seed is None:
                seed = self.take_next()
                if seed is None:
                    return
                yield seed
                room = (room - len(self.rows[seed])) % window
            following = None
            if room:
                for doc in self.neighbours(seed):
                    yield doc
                    left = room - len(self.rows[doc])
                    room = left % window
                    if left <= 0:
                        following = doc if left < 0 else None
                        break
            seed = following


def pack(docs: DataFrame, path: str, window: int = WINDOW, end_id: int = END_ID,
         spec: str | None = None) -> DataFrame:
    """Cut all documents into pieces and lay them into sequences of ``window`` ids.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``. ``ids`` are unsigned 32-bit numbers, little-endian;
    each document's end with ``end_id``. Pieces fill a sequence from offset 0
    without gaps. A NULL or empty text has only its end id. Rows that repeat a
    ``doc_id`` never share a sequence. Encoded texts are kept below ``path``,
    which must not exist yet. ``spec`` is the content of a tokenizer file.
    """
    spec = spec or tokenizer_json()
    kind, spark = id_type(spec), docs.sparkSession
    with_ids(docs, end_id, spec).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    counts = corpus_counts(tokens, kind).toPandas()  # one row per id of the vocabulary
    total = int(counts.loc[counts["id"] == end_id, "docs"].sum())
    mean_length = counts["ids"].sum() / max(total, 1)
    idf = np.zeros(int(counts["id"].max() if len(counts) else 0) + 1)
    idf[counts["id"]] = np.log1p((total - counts["docs"] + 0.5) / (counts["docs"] + 0.5))
    shared = spark.sparkContext.broadcast(idf)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, filled = TaskContext.get().partitionId() << 32, 0

        def packed(doc_ids: list, rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal filled
            filled += -filled % window
            shard, pieces = Shard(rows, shared.value, mean_length), []
            for doc in shard.in_order(filled, window):
                row = rows[doc].astype("<u4")
                start = 0
                while start < len(row):
                    length = min(window - filled % window, len(row) - start)
                    pieces.append((doc_ids[doc], start, length, row[start:start + length].tobytes(), len(row),
                                   first + filled // window, filled % window))
                    start, filled = start + length, filled + length
                if len(pieces) >= 2048:
                    yield piece_rows(pieces)
                    pieces = []
            if pieces:
                yield piece_rows(pieces)

        def in_passes(doc_ids: list, rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for part in passes(doc_ids):
                yield from packed([doc_ids[i] for i in part], [rows[i] for i in part])

        doc_ids, rows, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                rows.append(np.frombuffer(ids.as_py(), kind))
                size += len(rows[-1])
                if size >= 2 * SHARD_IDS:
                    yield from in_passes(doc_ids, rows)
                    doc_ids, rows, size = [], [], 0
        if rows:
            yield from in_passes(doc_ids, rows)

    return by_content(tokens, kind, idf, total, int(counts["ids"].sum())).mapInArrow(of_batches, PIECES)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    path = f"{checkpoint_root(docs.sparkSession)}/packing-{uuid.uuid4().hex}"
    return pack(docs, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                   "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    return packed_documents(documents(spark, folder))
