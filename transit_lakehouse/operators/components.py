"""Connected components of an undirected graph held as an edge DataFrame.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is a
grouped ``min`` (combined on the map side) and a join on the vertex, and the
number of rounds grows with log² of the vertex count rather than with the
graph's diameter, so long chains of stops converge quickly. At convergence
every vertex points at the smallest vertex of its component.

Each round's edge set is cut from its lineage with ``checkpoint()`` so plans
stay small however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    flipped = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    both = edges.select("u", "v").unionByName(flipped)
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest vertex of u's neighbourhood."""
    m = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (edges.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(centre).where(F.col("u") != F.col("v"))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has one column ``id``; ``edges`` has columns ``u`` and ``v``.
    Returns ``(id, component)``; isolated vertices are their own component.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    current = _undirected(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        after_large = _undirected(_large_star(current))
        after_small = _undirected(_small_star(after_large)).checkpoint(eager=True)
        changed = (after_small.exceptAll(current)
                   .unionByName(current.exceptAll(after_small)).limit(1).count())
        current = after_small
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (vertices.join(labels, vertices["id"] == labels["u"], "left")
            .select("id", F.coalesce("component", "id").alias("component")))
