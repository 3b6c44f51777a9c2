"""Feed polling on executors, as a batch poll and as a streaming source."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from transit_lakehouse.__main__ import main
from transit_lakehouse.functions.protobuf import feed_message_class
from transit_lakehouse.plans import feed
from transit_lakehouse.schemas import FEED_SOURCES
from transit_lakehouse.session import use_utc
from transit_lakehouse.sources import feed_poll, message_log


def _body(version: str = "2.0") -> bytes:
    msg = feed_message_class()()
    msg.header.gtfs_realtime_version = version
    msg.header.timestamp = 1772517600
    ent = msg.entity.add()
    ent.id = "e1"
    ent.trip_update.trip.trip_id = "T1"
    return msg.SerializeToString()


def _sources(spark, tmp_path):
    # feeds made up for the test: two files that exist, one that does not, one inactive
    (tmp_path / "a.pb").write_bytes(_body())
    (tmp_path / "b.pb").write_bytes(b"<html>maintenance</html>")
    rows = [(1, "a", (tmp_path / "a.pb").as_uri(), ["A"], 30, True),
            (2, "b", (tmp_path / "b.pb").as_uri(), ["B"], 30, True),
            (3, "c", (tmp_path / "missing.pb").as_uri(), ["C"], 30, True),
            (4, "d", (tmp_path / "a.pb").as_uri(), ["D"], 30, False)]
    return spark.createDataFrame(rows, FEED_SOURCES)


def test_batch_poll_lands_every_active_feed(spark, tmp_path):
    polled = feed_poll.poll_feeds(_sources(spark, tmp_path), timeout_s=2.0)
    got = {r.source_id: r for r in polled.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].status == 200 and got[1].content == _body() and got[1].error is None
    assert got[3].status is None and got[3].content is None and got[3].error
    decoded = {r.source_id: r.decode_error for r in feed.decoded(polled).collect()}
    assert decoded[1] is None and decoded[2] is not None and decoded[3] is not None


def test_stream_source_polls_due_feeds(spark, tmp_path):
    stream = feed_poll.feed_poll_stream(spark, _sources(spark, tmp_path), timeout_s=2.0)
    out, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    query = (stream.writeStream.format("parquet").option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    landed = spark.read.schema(feed_poll.POLLED_SNAPSHOT).parquet(out)
    got = {r.source_id: (r.status, r.error is None) for r in landed.collect()}
    assert got == {1: (200, True), 2: (200, True), 3: (None, False)}


def test_poll_and_publish_commands_across_restarts(spark, tmp_path):
    _sources(spark, tmp_path).write.parquet(str(tmp_path / "feed_sources.parquet"))
    archive, log, unusable = (str(tmp_path / name) for name in ("archive", "log", "unusable"))
    poll = ["poll", "--tables", str(tmp_path), "--archive", archive, "--checkpoint", str(tmp_path / "c1")]
    publish = ["publish", "--archive", archive, "--messages", log, "--quarantine", unusable,
               "--checkpoint", str(tmp_path / "c2")]
    main(poll, spark=spark)
    main(publish, spark=spark)
    main(publish, spark=spark)  # nothing new
    first = message_log.read_message_log(spark, log).collect()
    assert [bytes(r.key) for r in first] == [b"T1"]
    time.sleep(31 - time.time() % 30)  # the feeds are due every 30 seconds
    main(poll, spark=spark)
    main(publish, spark=spark)
    both = message_log.read_message_log(spark, log).collect()
    assert len(both) == 2 and len({(r.partition, r.offset) for r in both}) == 2
    later = max(both, key=lambda r: r.timestamp)
    assert later.offset > first[0].offset
    assert sorted(r.source_id for r in spark.read.parquet(unusable).collect()) == [2, 2, 3, 3]


def test_replayed_polls_get_the_answers_of_their_time(spark, tmp_path):
    """Made-up feeds and answers; the stream stops twice and loses or repeats no poll."""
    use_utc(spark)
    start = dt.datetime(2026, 3, 3, 22, 59, 30, 250_000, tzinfo=dt.timezone.utc)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    sources = [(1, "a", "u1", [], 60, True), (2, "b", "u2", [], 45, True), (3, "c", "U1", [], 4000, True),
               (4, "d", "u1", [], 30, False), (5, "e", "u1", [], 0, True), (6, "f", "u1", [], None, True)]
    recorded = [(10, 1, "u1", at(0), 200, "t", b"one", None), (11, 1, "u1", at(61), None, None, None, "timeout"),
                (13, 1, "u1", at(180), 200, "t", b"", None), (12, 1, "u1", at(180), 200, "t", b"lost", None),
                (14, 9, "u1", at(7300), 200, "t", b"late", None), (15, 2, "u2", at(100), 503, "h", b"busy", "HTTP 503")]
    feeds = spark.createDataFrame(sources, FEED_SOURCES)
    recording = spark.createDataFrame(recorded, feed_poll.POLLED_SNAPSHOT).repartition(3)
    for end in (200, 3700, 8000, 8000):
        polls = feed_poll.scheduled_polls(spark, feeds, start, at(end))
        feed_poll.land_snapshots(feed_poll.recorded_answers(polls, recording, at(end)), str(tmp_path / "archive"),
                                 str(tmp_path / "checkpoint"), None).awaitTermination()

    expected = []
    for source, _, url, _, every, active in sources:
        for second in range(0, 8001, every) if active and every else ():
            answers = [r for r in recorded if r[2] == url and r[3] <= at(second)]
            answer = max(answers, key=lambda r: (r[3], r[0]), default=None)
            expected.append((source, second, *((answer[0], answer[4], answer[6], answer[7]) if answer
                                               else (None, None, None, "no response"))))
    archive = spark.read.parquet(str(tmp_path / "archive"))
    second = (F.unix_micros("polled_at") - F.unix_micros(F.lit(start))) / 1_000_000
    found = archive.select("source_id", second.alias("second"), "fetch_id", "status", "content", "error").collect()
    found = [(*r[:4], None if r.content is None else bytes(r.content), r.error) for r in found]
    assert sorted(found, key=str) == sorted(((a, float(b), *rest) for a, b, *rest in expected), key=str)
