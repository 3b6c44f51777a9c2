"""Time expressions. Callers pin the session zone to UTC (``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time_text(epoch_seconds: str | Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss``; 0 is the epoch, NULL stays NULL."""
    return F.from_unixtime(_c(epoch_seconds), EVENT_TIME_FORMAT)


def event_time_epoch(text: str | Column) -> Column:
    """Inverse of :func:`event_time_text`: the text as epoch seconds."""
    return F.unix_timestamp(_c(text), EVENT_TIME_FORMAT)


def whole_epoch_seconds(ts: str | Column) -> Column:
    """A timestamp as whole epoch seconds, fractions dropped."""
    return F.unix_seconds(_c(ts))


def hour_start(epoch_seconds: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a timestamp."""
    return F.timestamp_seconds(F.floor(_c(epoch_seconds) / 3600) * 3600)
