"""Hard negatives for embedding training, found with a multiway hyperplane tree.

The tree follows the geometric near-neighbour access tree (Brin, 1995): a node has
several split points, and each vector goes to the nearest. Every split point
keeps the least and greatest distance to the vectors below each of its siblings.
A search for scores within a window is a search within a ring around the anchor,
and a subtree whose stored ranges can't meet that ring is left out.

Only the split points come from a sample. Every vector is placed in a leaf, all
ranges cover all vectors, and leaves are compared in full, so results are exact.
Leaves are compared in blocks: however many vectors are in one leaf, a task holds
one block of them and one of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT = 50
MOST_PERCENT = 95

SAMPLE_ROWS = 4096
SPLIT_POINTS = 8
LEAF_SAMPLE = 128
BLOCK_ROWS = 16384
BLOCK_ANCHORS = 2048
NO_LIMIT = 1 << 62


@dataclass
class Tree:
    """Split points of each node, and what each leads to: another node, or ``-1 - leaf``.

    ``low`` and ``high`` hold, for each node, the distances from point i to what is below point j.
    """

    radius: float
    points: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    low: list[np.ndarray] = field(default_factory=list)
    high: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    result = np.zeros((len(lists), width))
    result[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return result


def _on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """One more coordinate brings all vectors to the same length, so that greater scores mean smaller distances."""
    rest = np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack((vectors, np.sqrt(rest)))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _grow(tree: Tree, sample: np.ndarray) -> int:
    """Add the tree over ``sample``; split points are chosen far from one another."""
    chosen = [0] if len(sample) else []
    nearest = _distances(sample, sample[:1])[:, 0] if len(sample) > LEAF_SAMPLE else np.zeros(0)
    while len(nearest) and len(chosen) < SPLIT_POINTS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    if len(chosen) < 2:
        tree.leaves += 1
        return -tree.leaves
    place = len(tree.points)
    tree.points.append(sample[chosen])
    tree.below.append([])
    parts = _distances(sample, sample[chosen]).argmin(axis=1)
    tree.below[place] = [_grow(tree, sample[parts == j]) for j in range(len(chosen))]
    return place


def _walk(tree: Tree, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, np.ndarray | None]]:
    """Each node or leaf with the rows that reach it and, at nodes, their distances and nearest points."""
    waiting = [(0 if tree.points else -1, np.arange(len(vectors)))]
    while waiting:
        place, rows = waiting.pop()
        if place < 0:
            yield place, rows, None, None
        elif len(rows):
            distances = _distances(vectors[rows], tree.points[place])
            nearest = distances.argmin(axis=1)
            yield place, rows, distances, nearest
            waiting += [(below, rows[nearest == j]) for j, below in enumerate(tree.below[place])]


def _place(rows: DataFrame, width: int, tree: Tree) -> DataFrame:
    """``rows`` with the leaf of each vector."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = np.zeros(batch.num_rows, np.int32)
            for at, found, distances, _ in _walk(tree, _on_sphere(_matrix(batch.column(2), width), tree.radius)):
                if distances is None:
                    leaves[found] = -1 - at
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)],
                                             ["id", "label", "vector", "is_anchor", "leaf"])

    return rows.mapInArrow(place, "id long, label long, vector array<double>, is_anchor boolean, leaf int")


def _measure(rows: DataFrame, width: int, tree: Tree) -> None:
    """Fill the tree's ranges from all vectors; what comes back has the size of the tree."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, _, distances, nearest in _walk(tree, _on_sphere(_matrix(batch.column(0), width), tree.radius)):
                if distances is not None:
                    for j in np.unique(nearest):
                        part = distances[nearest == j]
                        found += zip([at] * part.shape[1], range(part.shape[1]), [int(j)] * part.shape[1],
                                     part.min(axis=0).tolist(), part.max(axis=0).tolist())
            yield pa.RecordBatch.from_pylist([dict(zip(("node", "i", "j", "low", "high"), f)) for f in found], RANGES)

    for points in tree.points:
        tree.low.append(np.full((len(points), len(points)), np.inf))
        tree.high.append(np.full((len(points), len(points)), -np.inf))
    ranges = (rows.select("vector").mapInArrow(measure, "node long, i long, j long, low double, high double")
              .groupBy("node", "i", "j").agg(F.min("low"), F.max("high")))
    for node, i, j, low, high in ranges.collect():
        tree.low[node][i, j], tree.high[node][i, j] = low, high


RANGES = pa.schema([("node", pa.int64()), ("i", pa.int64()), ("j", pa.int64()),
                    ("low", pa.float64()), ("high", pa.float64())])


def _reachable(tree: Tree, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> list[int]:
    """Leaves that may hold a vector whose score with ``anchor`` is within one of the windows."""
    if not tree.points:
        return [0]
    reach = anchor @ anchor + tree.radius ** 2
    slack = 1e-6 * (tree.radius + 1)
    inner = np.sqrt(np.maximum(reach - 2 * highs, 0)) - slack
    outer = np.sqrt(np.maximum(reach - 2 * lows, 0)) + slack
    centre = np.append(anchor, 0.0)[None]
    leaves, waiting = [], [0]
    while waiting:
        place = waiting.pop()
        if place < 0:
            leaves.append(-1 - place)
            continue
        own = _distances(tree.points[place], centre)[:, :, None]
        least = np.maximum(own - outer, inner - own)
        meets = (tree.high[place][:, :, None] >= least) & (tree.low[place][:, :, None] <= own + outer)
        waiting += [tree.below[place][j] for j in np.flatnonzero(meets.all(axis=0).any(axis=1))]
    return leaves


def _route(anchors: DataFrame, width: int, tree: Tree) -> DataFrame:
    """``anchors`` once for each leaf that one of their windows can reach."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(2), width)
            leaves = [_reachable(tree, vector, np.array([w["low"] for w in windows], float),
                                 np.array([w["high"] for w in windows], float))
                      for vector, windows in zip(vectors, batch.column(3).to_pylist())]
            taken = batch.take(pa.array(np.repeat(np.arange(len(leaves)), [len(found) for found in leaves])))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array([leaf for found in leaves for leaf in found], pa.int32())],
                ["id", "label", "vector", "windows", "leaf"])

    return anchors.mapInArrow(route, f"id long, label long, vector array<double>, {WINDOWS}, leaf int")


WINDOWS = "windows array<struct<key: long, low: long, high: long>>"


@dataclass
class Index:
    """Vectors in the leaves and blocks that they are compared in, and the anchors among them."""

    rows: DataFrame
    anchors: DataFrame
    tree: Tree
    width: int
    row_blocks: list[int]
    anchor_blocks: int


def _indexed(rows: DataFrame) -> Index:
    """Index ``id, label, vector, is_anchor``."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, square = rows.agg(F.max(F.size("vector")), F.max(squares)).first()
    width, tree = width or 0, Tree(float(np.sqrt(square or 0)) * (1 + 1e-9))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    _grow(tree, _on_sphere(_matrix(sample, width), tree.radius))
    placed = _place(rows, width, tree).checkpoint()
    _measure(placed, width, tree)

    blocks = [1] * tree.leaves
    for leaf, count in placed.groupBy("leaf").count().collect():
        blocks[leaf] = -(-count // BLOCK_ROWS)
    # of rows that repeat an anchor's id, one is the anchor
    anchors = (placed.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "leaf")).alias("row"))
               .select("id", "row.*").checkpoint())
    return Index(placed.drop("is_anchor"), anchors, tree, width, blocks, -(-anchors.count() // BLOCK_ANCHORS) or 1)


def _best(index: Index, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``id, key, other, score``: for each window of the anchors, the first ``most`` rows of the leaves they are sent to."""
    width = index.width

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
            vectors = _matrix(right["vector"].combine_chunks(), width)
            queries = _matrix(left["vector"].combine_chunks(), width)
            own = list(zip(left["id"].to_pylist(), left["label"].to_pylist(), left["windows"].to_pylist()))
            for start in range(0, len(own), 128):
                scores = np.rint(queries[start:start + 128] @ vectors.T).astype(np.int64)
                for score, (anchor, label, windows) in zip(scores, own[start:start + 128]):
                    usable = np.flatnonzero((labels == label) & (ids != anchor) if same_label else labels != label)
                    score = score[usable]
                    for window in windows:
                        at = np.flatnonzero((score >= window["low"]) & (score <= window["high"]))
                        if len(at) > most:
                            at = at[score[at] >= np.partition(score[at], -most)[-most]]
                        first = at[np.argsort(-score[at], kind="stable")][:most]
                        found += [(anchor, window["key"], int(ids[usable[i]]), int(score[i])) for i in first]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=["id", "key", "other", "score"])

    def numbers(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    blocks = F.element_at(F.lit(index.row_blocks), F.col("leaf") + 1)
    place = ["leaf", "row_block", "anchor_block"]
    # new names for the anchors' columns, since both sides come from one table
    left = (anchors.toDF(*anchors.columns).withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(index.anchor_blocks)).cast("int"))
            .withColumn("row_block", numbers(blocks)))
    right = (index.rows.withColumn("row_block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("anchor_block", numbers(F.lit(index.anchor_blocks))))
    found = (left.groupBy(*place).cogroup(right.groupBy(*place))
             .applyInArrow(compare, "id long, key long, other long, score long"))
    order = Window.partitionBy("id", "key").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search(index: Index, windows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``id, key, other, score, rank``: the first ``most`` rows within each window ``id, key, low, high``.

    The anchor's own leaf is searched first. What it holds narrows the windows, and the narrower ring is searched
    in all leaves that it meets.
    """
    def with_windows(windows: DataFrame) -> DataFrame:
        own = windows.groupBy("id").agg(F.collect_set(F.struct("key", "low", "high")).alias("windows"))
        return index.anchors.join(own, "id").select("id", "label", "vector", "windows", "leaf")

    near = (_best(index, with_windows(windows), same_label, most).where(F.col("rank") == most)
            .select("id", "key", F.col("score").alias("reached")))
    narrower = (windows.join(near, ["id", "key"], "left")
                .select("id", "key", F.greatest("low", "reached").alias("low"), "high"))
    routed = _route(with_windows(narrower).drop("leaf"), index.width, index.tree)
    return _best(index, routed, same_label, most).checkpoint()


def hard_negatives(rows: DataFrame, anchors: Column) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives.

    ``rows`` has ``vec_id, label, embedding``; ``anchors`` is a condition on it.
    Components are scaled by 256 and rounded down, and a score is the inner
    product. An anchor's positives are the 5 best other rows of its label. Each
    positive's negatives are the 3 best rows of other labels whose score is 50 to
    95 per cent of the positive's. Equal scores are ranked by ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, one row per negative; a positive without negatives has none.
    Rows without an id, a label or a vector, or with a component that is NULL or
    not finite, take no part. Shorter vectors count as if they ended in zeros.
    Repeated rows are ranked each by itself, but a repeated anchor counts once.
    Scores are exact below 2**53. Other columns are ignored.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    index = _indexed(rows.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                     .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                             vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).checkpoint())
    anywhere = index.anchors.select("id", F.lit(0).cast("long").alias("key"), F.lit(-NO_LIMIT).alias("low"),
                                    F.lit(NO_LIMIT).alias("high"))
    positives = (_search(index, anywhere, True, POSITIVES).where("score >= 0")
                 .select("id", F.col("other").alias("key"), F.col("score").alias("positive_score")).distinct())
    windows = positives.select("id", "key", F.expr(f"({LEAST_PERCENT} * positive_score + 99) div 100").alias("low"),
                               F.expr(f"{MOST_PERCENT} * positive_score div 100").alias("high")).where("low <= high")
    return (_search(index, windows, False, NEGATIVES).join(positives, ["id", "key"])
            .select(F.col("id").alias("anchor_id"), F.col("key").alias("positive_id"), "rank",
                    F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
