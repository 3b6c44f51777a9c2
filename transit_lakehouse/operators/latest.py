"""Latest row per key: the record-key plus precombine rule of the tables.

``row_number() == 1`` over a key window plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task forwards at most one row per key and a hot key (a shuttle trip with a
tenth of all updates) does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (ties must be broken by it)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_top(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int,
             rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per key, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def newest_first(version: str, *tiebreaks: str) -> list[Column]:
    """Ordering that puts the greatest version first; a NULL version loses."""
    return [F.col(version).desc_nulls_last()] + [F.col(t).desc_nulls_last() for t in tiebreaks]
