"""Spark-native ingestion and analytics for real-time transit feeds.

The package turns GTFS-Realtime feed snapshots into keyed trip-update
messages, lands those messages as an append-only bronze history, and keeps
route-partitioned silver tables with the latest prediction per trip and
stop. Every step is a DataFrame (or Structured Streaming) transformation, so
the same code serves backfills and live streams.

Layout:

* ``functions``  column expressions: payload schemas, JSON, protobuf, time text
* ``sources``    readers for the stored tables, the message log and the feeds
* ``operators``  reusable DataFrame operators (latest-per-key, upserts, ...)
* ``plans``      the named jobs and reports built from those operators
* ``streaming``  Structured Streaming jobs with checkpoints and upsert sinks
"""

__version__ = "0.1.0"
