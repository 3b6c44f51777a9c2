"""Polling the feed URLs on the executors.

Each fetch is one HTTP GET with a timeout. Every response becomes a
snapshot row: status, content type, the raw body, and an error text for
timeouts and HTTP errors; a failed fetch never stops the job. Bodies are
stored raw and decoded later (``plans.feed``), because a live feed cannot
be fetched again to reproduce a result.

* ``poll_feeds``: one poll of every active feed as a batch job, one task
  slice per feed group.
* ``FeedPollDataSource``: a Structured Streaming source; each micro-batch
  fetches the feeds whose poll interval has elapsed, one partition per feed.
* ``scheduled_polls`` and ``recorded_answers``: the same polls over a past
  stretch of time, answered from an archive. New poll intervals or a changed
  pipeline can be tried on it as if the feeds were asked again.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ..operators.sequence import with_previous

# Fetches run in Python workers; ship this module by value so executors need
# no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLLED_SNAPSHOT = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def fetch(url: str, timeout_s: float = 10.0) -> tuple:
    """GET ``url``: (fetched_at, status, content_type, content, error)."""
    fetched_at = dt.datetime.now(dt.timezone.utc)
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            body = resp.read()
            status = getattr(resp, "status", None) or 200
            return fetched_at, status, resp.headers.get("Content-Type"), body, None
    except urllib.error.HTTPError as exc:
        body = exc.read() if exc.fp is not None else None
        return fetched_at, exc.code, exc.headers.get("Content-Type"), body, f"HTTP {exc.code}"
    except TimeoutError:
        return fetched_at, None, None, None, f"timeout: no response within {timeout_s:g} s"
    except Exception as exc:  # DNS, connection and protocol failures become rows
        return fetched_at, None, None, None, f"{type(exc).__name__}: {exc}"


def fetch_id(source_id: int, fetched_at: dt.datetime) -> int:
    """A number for each fetch that grows with its time; a feed is fetched once a second at most."""
    return int(fetched_at.timestamp()) << 15 | source_id % (1 << 15)


def poll_feeds(sources: DataFrame, timeout_s: float = 10.0) -> DataFrame:
    """One poll of every active feed; fetches run inside the executors."""
    active = sources.where(F.col("active")).select("source_id", "url").repartition("source_id")

    def poll(batches):
        for pdf in batches:
            rows = []
            for source_id, url in zip(pdf["source_id"], pdf["url"]):
                fetched_at, status, ctype, body, err = fetch(url, timeout_s)
                rows.append((fetch_id(source_id, fetched_at), source_id, url, fetched_at, status, ctype, body, err))
            yield pd.DataFrame(rows, columns=[f.name for f in POLLED_SNAPSHOT.fields]).astype(
                {"status": "Int32"})

    return active.mapInPandas(poll, POLLED_SNAPSHOT)


class _FeedPartition(InputPartition):
    def __init__(self, source_id: int, url: str, timeout_s: float):
        super().__init__(source_id)
        self.source_id, self.url, self.timeout_s = source_id, url, timeout_s


class FeedPollStreamReader(DataSourceStreamReader):
    """Offsets are wall-clock seconds; a feed is due when its interval boundary passes."""

    def __init__(self, options: dict):
        self.feeds = json.loads(options["feeds"])
        self.timeout_s = float(options.get("timeout", "10"))

    def initialOffset(self) -> dict:
        return {"second": 0}

    def latestOffset(self) -> dict:
        return {"second": int(time.time())}

    def partitions(self, start: dict, end: dict):
        due = []
        for feed in self.feeds:
            interval = max(int(feed.get("poll_interval_s") or 30), 1)
            if end["second"] // interval > start["second"] // interval:
                due.append(_FeedPartition(int(feed["source_id"]), feed["url"], self.timeout_s))
        return due

    def read(self, partition: _FeedPartition):
        fetched_at, status, ctype, body, err = fetch(partition.url, partition.timeout_s)
        yield (fetch_id(partition.source_id, fetched_at), partition.source_id, partition.url, fetched_at, status,
               ctype, body, err)

    def commit(self, end: dict) -> None:
        return None


class FeedPollDataSource(DataSource):
    """``spark.readStream.format("transit_feed_poll").option("feeds", json)``.

    ``feeds`` is a JSON list of ``{"source_id", "url", "poll_interval_s"}``,
    usually built from the active rows of the feed configuration table.
    """

    @classmethod
    def name(cls) -> str:
        return "transit_feed_poll"

    def schema(self):
        return POLLED_SNAPSHOT

    def streamReader(self, schema):
        return FeedPollStreamReader(self.options)


def feed_poll_stream(spark: SparkSession, sources: DataFrame, timeout_s: float = 10.0) -> DataFrame:
    """A streaming DataFrame of snapshots polled from the active feeds of ``sources``.

    The feed list is configuration (one row per feed), read once when the
    stream starts.
    """
    spark.dataSource.register(FeedPollDataSource)
    feeds = [r.asDict() for r in sources.where(F.col("active"))
             .select("source_id", "url", "poll_interval_s").collect()]
    return (spark.readStream.format(FeedPollDataSource.name())
            .option("feeds", json.dumps(feeds)).option("timeout", str(timeout_s)).load())


class PollScheduleReader(DataSourceStreamReader):
    """Offsets are seconds since the schedule began, so a restart goes on with the next poll."""

    def __init__(self, options: dict):
        self.feeds = json.loads(options["feeds"])
        self.until = int(options["until"])

    def initialOffset(self) -> dict:
        return {"second": -1}

    def latestOffset(self) -> dict:
        return {"second": self.until}

    def partitions(self, start: dict, end: dict):
        return [InputPartition((feed, start["second"], end["second"])) for feed in self.feeds]

    def read(self, partition: InputPartition):
        feed, after, until = partition.value
        every = feed["poll_interval_s"]
        for second in range((after // every + 1) * every, until + 1, every):
            yield feed["source_id"], feed["url"], second

    def commit(self, end: dict) -> None:
        return None


class PollScheduleDataSource(DataSource):
    """The polls that are due up to ``until`` seconds after a start."""

    @classmethod
    def name(cls) -> str:
        return "transit_poll_schedule"

    def schema(self):
        return "source_id long, url string, second long"

    def streamReader(self, schema):
        return PollScheduleReader(self.options)


def scheduled_polls(spark: SparkSession, sources: DataFrame, start: dt.datetime, until: dt.datetime) -> DataFrame:
    """Stream ``source_id, url, polled_at``: each active feed at ``start`` and every ``poll_interval_s`` after it.

    The stream ends with the last poll that is not later than ``until``. Started
    again with a later one and the same checkpoint, it goes on from there.
    Feeds without a positive interval are not polled.
    """
    spark.dataSource.register(PollScheduleDataSource)
    feeds = [row.asDict() for row in sources.where("active AND poll_interval_s > 0")
             .select("source_id", "url", "poll_interval_s").collect()]
    seconds = (until - start) // dt.timedelta(seconds=1)
    polls = (spark.readStream.format(PollScheduleDataSource.name())
             .option("feeds", json.dumps(feeds)).option("until", str(seconds)).load())
    polled_at = F.timestamp_micros(F.unix_micros(F.lit(start)) + F.col("second") * 1_000_000)
    return polls.select("source_id", "url", polled_at.alias("polled_at"))


def recorded_answers(polls: DataFrame, recording: DataFrame, until: dt.datetime) -> DataFrame:
    """``polls`` up to ``until`` with what a feed would have answered, by the snapshots in ``recording``.

    That is the last snapshot of the same ``url`` up to ``polled_at``; of several
    at one time, the one with the greatest ``fetch_id``. A poll before the first
    one gets the error ``no response``. ``polls`` may be a stream.

    Each snapshot answers until the next one. These spans are cut at full hours,
    so a poll is only compared with the snapshots of its hour.
    """
    later = recording.select("url", "fetch_id", "fetched_at", (-F.unix_micros("fetched_at")).alias("back"),
                             (-F.col("fetch_id")).alias("back_id"))
    spans = with_previous(later, ["url"], ["back", "back_id"], ["fetched_at"], F.floor(F.col("back") / 86_400_000_000))
    end = F.coalesce("prev_fetched_at", F.greatest("fetched_at", F.lit(until)))
    hours = F.sequence(F.date_trunc("hour", "fetched_at"), F.date_trunc("hour", end), F.expr("INTERVAL 1 HOUR"))
    spans = spans.select(
        F.col("url").alias("span_url"), "fetch_id", "fetched_at", F.col("prev_fetched_at").alias("replaced_at"),
        F.explode(hours).alias("hour"))
    answered = polls.join(spans, (F.col("url") == F.col("span_url")) & (F.date_trunc("hour", "polled_at") == F.col("hour"))
                          & (F.col("fetched_at") <= F.col("polled_at"))
                          & (F.col("replaced_at").isNull() | (F.col("polled_at") < F.col("replaced_at"))), "left")
    answers = recording.select("fetch_id", "status", "content_type", "content", F.col("error").alias("answer_error"))
    return (answered.select("source_id", "url", "polled_at", "fetch_id").join(answers, "fetch_id", "left")
            .withColumn("error", F.when(F.col("fetch_id").isNull(), "no response").otherwise(F.col("answer_error")))
            .drop("answer_error"))


def run_poll_feed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One poll round of the active feeds listed in ``<folder>/feed_sources.parquet``."""
    from .tables import feed_sources
    return poll_feeds(feed_sources(spark, folder)).drop("fetch_id")


def snapshot_files(spark: SparkSession, path: str, glob: str = "*.pb",
                   stream: bool = False) -> DataFrame:
    """Archived response bodies stored as files, in the snapshot shape.

    Each file is one fetched body (``binaryFile`` source): the path stands in
    for the URL, the modification time for the fetch time, and the status is
    200. With ``stream=True`` new files are picked up as they land.
    """
    reader = (spark.readStream.schema("path string, modificationTime timestamp, "
                                      "length bigint, content binary")
              if stream else spark.read)
    files = reader.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("fetch_id"),
        F.lit(None).cast("bigint").alias("source_id"),
        F.col("path").alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("status"),
        F.lit("application/x-protobuf").alias("content_type"),
        "content",
        F.lit(None).cast("string").alias("error"))


def land_snapshots(snapshots: DataFrame, path: str, checkpoint_path: str,
                   processing_time: str | None = "15 seconds"):
    """Append polled snapshots to an archive folder, at an interval or (None) once."""
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (snapshots.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_path).trigger(**trigger).start(path))


def landed_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The archive folder that :func:`land_snapshots` appends to, as a stream."""
    return spark.readStream.schema(POLLED_SNAPSHOT).parquet(path)
