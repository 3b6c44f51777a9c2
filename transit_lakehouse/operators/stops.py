"""Operators on the nested stop lists of trip updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_positions(df: DataFrame, array_col: str, element: str = "stop",
                      pos: str = "pos") -> DataFrame:
    """One row per list element with its 1-based position.

    A NULL or empty list gives no rows; a NULL element gives a row whose
    element is NULL.
    """
    others = [c for c in df.columns if c != array_col]
    return (df.select(*others, F.posexplode(array_col).alias("__pos0", element))
              .withColumn(pos, (F.col("__pos0") + 1).cast("int"))
              .drop("__pos0"))


def adjacent_pairs(arr: str | Column) -> Column:
    """Array of ``struct(a, b)`` for each pair of neighbouring list elements.

    Built with higher-order functions, so the pairing runs inside the JVM on
    each row without any shuffle. NULL for lists shorter than two.
    """
    a = F.col(arr) if isinstance(arr, str) else arr
    n = F.array_size(a)
    return F.when(n >= 2, F.zip_with(F.slice(a, 1, n - 1), F.slice(a, 2, n - 1),
                                     lambda x, y: F.struct(x.alias("a"), y.alias("b"))))


def count_where(arr: Column, predicate) -> Column:
    """Number of elements of ``arr`` satisfying ``predicate`` (0 for NULL lists)."""
    return F.coalesce(F.array_size(F.filter(arr, predicate)), F.lit(0)).cast("int")
