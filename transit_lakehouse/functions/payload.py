"""Column expressions for the JSON message payloads.

Parsing follows Spark's permissive JSON reader: a field whose value does not
fit its declared type becomes NULL while its siblings are kept, a document
that is not a JSON object becomes all NULL, and the raw text is kept in
``corrupt_record`` whenever any part failed. NULL, empty and ``{}`` values are
all NULL without corrupt text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import (CORRUPT_COLUMN, STOP_EVENT_WITH_CORRUPT, TRIP_UPDATE_FIELDS,
                       TRIP_UPDATE_WITH_CORRUPT)

JSON_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}

# Encoding writes NULL fields as ``null`` instead of dropping them.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}

TRIP_UPDATE_COLUMNS = [f.name for f in TRIP_UPDATE_FIELDS]


def utf8_text(col: str | Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def parse_trip_update(text: Column) -> Column:
    """Struct of the trip-update payload fields plus ``corrupt_record``."""
    return F.from_json(text, TRIP_UPDATE_WITH_CORRUPT, JSON_PARSE_OPTIONS)


def parse_stop_event(text: Column) -> Column:
    """Struct of the arrival-and-departure payload fields plus ``corrupt_record``."""
    return F.from_json(text, STOP_EVENT_WITH_CORRUPT, JSON_PARSE_OPTIONS)


def encode_json(*cols: str | Column) -> Column:
    """JSON object text of the given columns, NULLs written out, as UTF-8 bytes."""
    return F.encode(F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS), "UTF-8")


def utf8_bytes(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.encode(c, "UTF-8")


def blank_to_null(col: str | Column) -> Column:
    """``""`` and NULL are the same key value (route ids in keyed tables)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)


def has_text(col: str | Column) -> Column:
    """True for a non-NULL, non-empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")
