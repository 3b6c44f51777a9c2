"""The stop network: which stops are linked by consecutive predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.stops import adjacent_pairs
from ..sources.tables import bronze_updates


def stop_links(bronze: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` between consecutive non-NULL stop ids of each stop list."""
    ids = F.filter(F.transform("stop_time_updates", lambda s: s["stop_id"]),
                   lambda x: x.isNotNull())
    pairs = bronze.select(F.explode(adjacent_pairs(ids)).alias("p"))
    return (pairs.select(F.col("p.a").alias("u"), F.col("p.b").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct())


def stop_stars(bronze: DataFrame) -> DataFrame:
    """Edges from each list's smallest stop id to its other stop ids.

    Consecutive stops of a list are linked, so every list is one connected
    set; a star around its smallest id connects exactly the same set with
    paths of length two instead of up to the list's length, so the component
    rounds converge sooner. Components are unchanged.
    """
    ids = F.filter(F.transform("stop_time_updates", lambda s: s["stop_id"]),
                   lambda x: x.isNotNull())
    lists = bronze.select(ids.alias("ids")).where(F.array_size("ids") >= 2)
    edges = lists.select(F.array_min("ids").alias("u"), F.explode("ids").alias("v"))
    return edges.where(F.col("u") != F.col("v")).distinct()


def stop_ids(bronze: DataFrame) -> DataFrame:
    stops = bronze.select(F.explode("stop_time_updates").alias("s"))
    return stops.select(F.col("s.stop_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def stop_network_components(bronze: DataFrame) -> DataFrame:
    """Each stop with its component (smallest stop id in it) and the component size."""
    labels = connected_components(stop_ids(bronze), stop_stars(bronze))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
                  .select(F.col("id").alias("stop_id"), "component", "size"))


def run_stop_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Stop network components over the bronze history of ``folder``."""
    return stop_network_components(bronze_updates(spark, folder))


# --- expected results as SQL (DuckDB, over the stored tables as views) -----------
# Every stop reachable from every stop: quadratic in a component's size, so a
# statement of the result for small tables, not a way to compute it at scale.

STOP_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE ids AS (
  SELECT list_filter(list_transform(stop_time_updates, lambda s: s.stop_id),
                     lambda x: x IS NOT NULL) AS l
  FROM bronze_updates),
links AS (
  SELECT l[i] AS u, l[i + 1] AS v
  FROM (SELECT l, unnest(range(1, len(l))) AS i FROM ids WHERE len(l) >= 2)
  WHERE l[i] <> l[i + 1]),
edges AS (SELECT u, v FROM links UNION SELECT v, u FROM links),
stops AS (SELECT DISTINCT unnest(l) AS id FROM ids),
reach(id, r) AS (
  SELECT id, id FROM stops
  UNION
  SELECT reach.id, edges.v FROM reach JOIN edges ON reach.r = edges.u),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT id AS stop_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
