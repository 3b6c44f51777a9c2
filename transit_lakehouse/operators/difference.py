"""Comparing two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other, with ``n_left`` and ``n_right``.

    A repeated row needs as many counterparts. NULL equals NULL, and the order
    of lists counts. ``right`` needs the columns of ``left``, in any order. Both
    sides are counted in one shuffle, in which repeats are combined first.
    Columns can't be maps.
    """
    sides = [side.select(F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("row"),
                         F.lit(i).alias("n_left"), F.lit(1 - i).alias("n_right"))
             for side, i in ((left, 1), (right, 0))]
    return (sides[0].unionAll(sides[1]).groupBy("row")
            .agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right"))
            .where("n_left != n_right").select("row.*", "n_left", "n_right"))


def compare_tables(left: DataFrame, right: DataFrame, path: str) -> DataFrame:
    """One row ``n_left, n_right, n_only_left, n_only_right``: sizes, and rows without a counterpart.

    The differing rows are written to ``path``, which must not exist yet.
    """
    differing_rows(left, right).write.parquet(path)
    excess = F.col("n_left") - F.col("n_right")
    only = left.sparkSession.read.parquet(path).agg(
        F.coalesce(F.sum(F.greatest(excess, F.lit(0))), F.lit(0)).alias("n_only_left"),
        F.coalesce(F.sum(F.greatest(-excess, F.lit(0))), F.lit(0)).alias("n_only_right"))
    sizes = [side.agg(F.count("*").alias(name)) for side, name in ((left, "n_left"), (right, "n_right"))]
    # three tables of one row each
    return sizes[0].join(sizes[1]).join(only)
