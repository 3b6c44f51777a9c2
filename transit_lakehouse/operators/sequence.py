"""Ordered scans per key that stay parallel when one key is hot.

A plain ``lag`` or running ``max`` over ``Window.partitionBy(key)`` sends every
row of a key to one task. A shuttle trip can hold a large share of all
updates, so these operators split each key into ordered chunks (for example
one hour of version time), scan the chunks in parallel, and carry the state
across chunk borders from a small per-(key, chunk) summary:

1. rows are shuffled once by ``(key, chunk)``; within that partition the
   ordinary window runs on a bounded slice, and a window aggregate over the
   whole slice gives each chunk's summary (its last row or maximum);
2. the summaries, one row per chunk instead of one per update, are ordered
   per key to give the carry-in of every chunk;
3. the carry-in joins back on ``(key, chunk)``, which reuses the partitioning
   of step 1, and fills the first row of each chunk.

The chunk must be monotone in the scan order: rows of a lower chunk come
before rows of a higher chunk. NULL chunks sort first, as NULL orderings do.

The rows and their chunk summaries are two branches over the same input.
Both use the same window partitioning and ordering and the same columns, so
adaptive execution runs the shuffle once and reuses it for the second
branch; pass inputs with just the columns the scan needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "__chunk"
_KEY = "__key"
_FIRST = "__first_in_chunk"
_CARRY = "__carry"
_SUMMARY = "__chunk_summary"


def _staged(df: DataFrame, keys: Sequence[str], chunk: Column) -> DataFrame:
    # One struct key: NULL fields compare equal inside a struct, so the key can
    # be grouped and joined on with plain equality, and the join reuses the
    # (key, chunk) partitioning of the scan instead of shuffling it again. The
    # key columns travel only inside the struct, so the row branch and the
    # summary branch need the same columns and share one shuffle.
    others = [c for c in df.columns if c not in keys]
    return df.withColumn(_CHUNK, chunk).select(F.struct(*keys).alias(_KEY), *others, _CHUNK)


def _unstaged(df: DataFrame, columns: Sequence[str], keys: Sequence[str],
              added: Sequence[str]) -> DataFrame:
    """Back to the caller's columns (keys unpacked) plus the ``added`` ones."""
    return df.select(*[F.col(f"{_KEY}.{c}").alias(c) if c in keys else F.col(c) for c in columns],
                     *added)


def _chunk_summaries(scanned: DataFrame) -> DataFrame:
    """One row per (key, chunk) with its summary."""
    return scanned.groupBy(_KEY, _CHUNK).agg(F.first(_SUMMARY).alias(_SUMMARY))


def _carry_in(scanned: DataFrame, frame_end: int, agg) -> DataFrame:
    """Per (key, chunk): ``agg`` over the summaries of the earlier chunks."""
    earlier = (Window.partitionBy(_KEY).orderBy(F.col(_CHUNK).asc_nulls_first())
               .rowsBetween(frame_end, -1))
    return _chunk_summaries(scanned).select(
        _KEY, _CHUNK, agg(_SUMMARY).over(earlier).alias(_CARRY))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], chunk: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` holding the previous row's ``v`` in ``order`` per key.

    ``order`` columns sort ascending with NULLs first and must break all ties
    within a key; the first row of a key gets NULLs.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    staged = _staged(df, keys, chunk)
    in_chunk = Window.partitionBy(_KEY, _CHUNK).orderBy(*order_cols)
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = staged.select(
        "*",
        *[F.lag(v).over(in_chunk).alias(prefix + v) for v in values],
        (F.row_number().over(in_chunk) == 1).alias(_FIRST),
        F.max_by(F.struct(*values), F.struct(*order)).over(whole_chunk).alias(_SUMMARY))
    carry = _chunk_summaries(scanned).select(
        _KEY, _CHUNK,
        F.lag(_SUMMARY).over(Window.partitionBy(_KEY).orderBy(F.col(_CHUNK).asc_nulls_first()))
        .alias(_CARRY))
    joined = scanned.join(carry, [_KEY, _CHUNK], "left")
    fills = {prefix + v: F.when(F.col(_FIRST), F.col(f"{_CARRY}.{v}")).otherwise(F.col(prefix + v))
             for v in values}
    return _unstaged(joined.withColumns(fills), df.columns, keys, [prefix + v for v in values])


def with_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows before each row per key.

    NULL when no earlier row has a value. ``order`` must break all ties.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    staged = _staged(df, keys, chunk)
    in_chunk = Window.partitionBy(_KEY, _CHUNK).orderBy(*order_cols)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = staged.select(
        "*", F.max(value).over(before).alias("__in_chunk"),
        F.max(value).over(whole_chunk).alias(_SUMMARY))
    carry = _carry_in(scanned, Window.unboundedPreceding, F.max)
    joined = scanned.join(carry, [_KEY, _CHUNK], "left")
    return _unstaged(joined.withColumn(out, F.greatest("__in_chunk", _CARRY)), df.columns, keys,
                     [out])


def hour_chunk(epoch_seconds: str, hours: int = 1) -> Column:
    """Chunk id for an epoch-seconds ordering column."""
    return F.floor(F.col(epoch_seconds) / (3600 * hours))
