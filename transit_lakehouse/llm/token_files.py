"""Token ids in compact files, read back with numpy.

Ids are numbered anew by how often the corpus has them, so most numbers fit in
one byte. A number takes one to four bytes, and the control bytes that say how
many are kept apart from the data (stream variable-byte coding), so a block is
decoded with a table lookup instead of a loop over its bytes.

The files are Parquet: each row is a block of documents in ascending ``doc_id``
order, with the columns of :data:`BLOCK_SCHEMA`. Besides the blocks, a file
set has a table of ids by rank. Spark writes both, so they can be wherever
Spark can write, and a lost task leaves no half file.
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

END_ID = 2
#: ids after which a block is closed
BLOCK_IDS = 1 << 20
#: parts are in order; ``start`` counts the ids before the block in its part, ``lengths`` those of each document
BLOCK_SCHEMA = "part long, start long, doc_ids array<long>, lengths array<long>, control binary, data binary"
BLOCK_ARROW = pa.schema([("part", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                         ("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
#: bytes of the four numbers that a control byte stands for
WIDTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.uint8)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    spare = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    used = np.arange(4) <= spare[:, None]
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    fours = np.pad(spare, (0, -len(spare) % 4)).reshape(-1, 4)
    return (fours << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    widths = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(widths, dtype=np.int64) - widths
    source = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    numbers = source[starts].astype(np.uint32)
    for k in range(1, int(widths.max(initial=1))):
        longer = np.flatnonzero(widths > k)
        numbers[longer] |= source[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers


def id_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """``id, n``: how often each id occurs in the ``ids`` column."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), kind), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    return tokens.select("ids").mapInArrow(of_batches, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, spec: str | None = None) -> None:
    """Encode every text, each with ``end_id`` behind it, into files below ``path``.

    ``path`` must not exist yet. NULL texts have only the end id. Rows without
    a ``doc_id`` come first; rows that repeat one are neighbours. ``spec`` is
    the content of a tokenizer file.
    """
    spec = spec or tokenizer_json()
    kind, spark = id_type(spec), docs.sparkSession
    with_ids(docs, end_id, spec).write.option("compression", "zstd").parquet(f"{path}/unordered")
    tokens = spark.read.parquet(f"{path}/unordered")
    counts = id_counts(tokens, kind).toPandas().sort_values(["n", "id"], ascending=[False, True])  # one row per id
    by_rank = counts["id"].to_numpy(np.int64)
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "id": by_rank})).write.parquet(f"{path}/ranks")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(ranks)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size, doc_ids, rows = TaskContext.get().partitionId(), 0, 0, [], []

        def block() -> pa.RecordBatch:
            control, data = pack_numbers(shared.value[np.concatenate(rows)])
            return pa.RecordBatch.from_pylist(
                [{"part": part, "start": start, "doc_ids": doc_ids, "lengths": [len(r) for r in rows],
                  "control": control, "data": data}], schema=BLOCK_ARROW)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                rows.append(np.frombuffer(ids.as_py(), kind))
                size += len(rows[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, size, doc_ids, rows = start + size, 0, [], []
        if rows:
            yield block()

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document of the files.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit numbers, little-endian.
    """
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")  # one row per id
    shared = spark.sparkContext.broadcast(ranks["id"].to_numpy(np.uint32))
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("size")).toPandas().sort_values("part")  # one row per file
    before = dict(zip(parts["part"], (parts["size"].cumsum() - parts["size"]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = shared.value[unpack_numbers(row["control"], row["data"], int(lengths.sum()))]
                ends = np.cumsum(lengths)
                starts = before[row["part"]] + row["start"] + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths),
                     pa.array([ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents to files in the shared folder and lists what they hold."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, folder), path)
    return (read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
