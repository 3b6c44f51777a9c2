"""Streams equal batches: restarts, replays and route partitions."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_lakehouse.operators.latest import newest_first
from transit_lakehouse.plans import maintenance, messages, silver
from transit_lakehouse.schemas import BRONZE_UPDATES, MESSAGE_ENVELOPE
from transit_lakehouse.session import use_utc
from transit_lakehouse.sources.tables import bronze_updates, table_path
from transit_lakehouse.streaming import bronze as bronze_stream
from transit_lakehouse.streaming import silver as silver_stream
from transit_lakehouse.streaming import windows
from transit_lakehouse.streaming.upsert import KeyedUpsert

from .conftest import assert_same_rows, duckdb_query

T0 = dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc)


def _split(df, order, n, out):
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_bronze_ingest_restarts_without_loss_or_repeat(spark, sf001, tmp_path):
    msgs = spark.read.schema(MESSAGE_ENVELOPE).parquet(table_path(sf001, "trip_messages"))
    files = _split(msgs, ["timestamp", "partition", "offset"], 3, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    history, ckpt = str(tmp_path / "history"), str(tmp_path / "ckpt")
    for round_files in ([files[0]], [files[1], files[2]], []):
        for f in round_files:
            shutil.copy(f, landing / os.path.basename(f))
        source = bronze_stream.message_log_stream(spark, str(landing), files_per_batch=1)
        bronze_stream.run_bronze_ingest(source, history, ckpt)
    got = bronze_stream.read_history(spark, history)
    _same(got, messages.messages_to_bronze_rows(msgs))


def test_a_stored_log_streams_from_one_file_or_many(spark, tmp_path):
    rows = spark.range(40).select(F.encode(F.lit("{}"), "UTF-8").alias("value"), F.lit("t").alias("topic"),
                                  F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(T0).alias("timestamp"))
    rows.repartition(3).write.parquet(f"{tmp_path}/many.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_path}/one")
    (single,) = (tmp_path / "one").glob("*.parquet")
    for name, path in (("many", f"{tmp_path}/many.parquet"), ("one", str(single))):
        history = f"{tmp_path}/{name}-history"
        bronze_stream.run_bronze_ingest(bronze_stream.message_log_stream(spark, path), history, f"{tmp_path}/{name}-ckpt")
        assert bronze_stream.read_history(spark, history).count() == 40


def test_silver_stream_with_replayed_batch_equals_rebuild(spark, odd, tmp_path):
    use_utc(spark)
    bronze = spark.read.schema(BRONZE_UPDATES).parquet(table_path(odd, "bronze_updates"))
    files = _split(bronze, ["seq"], 3, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    path, ckpt, rejects = (str(tmp_path / n) for n in ("silver", "ckpt", "rejects"))
    # file 1 is delivered twice, under a second name, after a restart
    for i, f in enumerate([files[1], files[0], files[1], files[2]]):
        shutil.copy(f, landing / f"{i}-{os.path.basename(f)}")
        source = silver_stream.bronze_stream(spark, str(landing), files_per_batch=1)
        silver_stream.run_silver(source, path, ckpt, rejects, grain="stop")
    got = silver_stream.read_silver_stops(spark, path).select(*silver.SILVER_STOP_COLUMNS)
    _same(got, silver.silver_stops(bronze))
    rejected = silver_stream.read_rejects(spark, rejects)
    want = bronze.where(F.col("trip_id").isNull() | (F.col("trip_id") == "")).select("seq")
    assert rejected.count() == want.count()
    assert rejected.select("seq").exceptAll(want).count() == 0


def test_silver_trips_stream_equals_latest_trips(spark, odd, tmp_path):
    use_utc(spark)
    bronze = spark.read.schema(BRONZE_UPDATES).parquet(table_path(odd, "bronze_updates"))
    files = _split(bronze, ["seq"], 2, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for f in files:
        shutil.copy(f, landing / os.path.basename(f))
    path = str(tmp_path / "silver")
    source = silver_stream.bronze_stream(spark, str(landing), files_per_batch=1)
    silver_stream.run_silver(source, path, str(tmp_path / "ckpt"), None, grain="trip")
    got = silver_stream.read_silver_trips(spark, path).drop("processing_timestamp")
    _same(got, silver.latest_trip_rows(bronze))


def test_route_values_survive_partitioned_upserts(spark, tmp_path):
    use_utc(spark)
    stops = [("s1", 10, 100)]
    batch1 = [(1, 1, T0, "t", r, 10, stops, None) for r in ("7", "07", "", None)]
    batch2 = [(2, 2, T0, "t", "07", 20, [("s1", 20, 200)], None)]
    path = str(tmp_path / "silver")
    sink = silver_stream.SilverSink(path, None, grain="stop")
    sink(spark.createDataFrame(batch1, BRONZE_UPDATES), 0)
    sink(spark.createDataFrame(batch2, BRONZE_UPDATES), 1)
    got = sorted(((r.route_id or "<null>"), r.arrival_delay)
                 for r in silver_stream.read_silver_stops(spark, path).collect())
    assert got == [("07", 20), ("7", 10), ("<null>", 10)]


def test_write_route_partitions_reads_back_exact_routes(spark, odd, tmp_path):
    use_utc(spark)
    latest = silver.latest_stops(bronze_updates(spark, odd))
    got = maintenance.write_route_partitions(latest, str(tmp_path / "routes"))
    want = latest.groupBy("route_id").agg(F.count(F.lit(1)).alias("n_rows"))
    _same(got, want)


def test_rate_stream_equals_batch(spark, sf001, tmp_path):
    use_utc(spark)
    msgs = spark.read.schema(MESSAGE_ENVELOPE).parquet(table_path(sf001, "trip_messages"))
    files = _split(msgs, ["timestamp", "partition", "offset"], 3, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "rates"), str(tmp_path / "ckpt")
    for f in files:
        shutil.copy(f, landing / os.path.basename(f))
        windows.run_messages_per_minute(
            bronze_stream.message_log_stream(spark, str(landing), files_per_batch=1), out, ckpt)
    got = windows.read_messages_per_minute(spark, out)
    want = windows.messages_per_minute(msgs).select(
        "window_start", "partition", "n_messages", "n_keys", "n_null_value")
    _same(got, want)


def test_rates_count_a_partition_that_lags_by_hours(spark, tmp_path):
    use_utc(spark)
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "rates")
    # invented messages: the second file is of another partition, five hours earlier
    for partition, hours in ((0, 0), (1, -5)):
        rows = [(b"trip", b"{}", "t", partition, i, start + dt.timedelta(hours=hours, minutes=i), 0) for i in range(6)]
        spark.createDataFrame(rows, MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(landing)
        windows.run_messages_per_minute(bronze_stream.message_log_stream(spark, landing, files_per_batch=1),
                                        out, str(tmp_path / "ckpt"))
    got = windows.read_messages_per_minute(spark, out).groupBy("partition").agg(F.sum("n_messages")).collect()
    assert sorted(map(tuple, got)) == [(0, 6), (1, 6)]


def test_upsert_finishes_a_failed_replacement(spark, tmp_path):
    schema = T.StructType.fromDDL("trip string, version long, route string")
    path = tmp_path / "table"

    def batch(*rows):
        return spark.createDataFrame(rows, schema)

    def table():
        return sorted(map(tuple, upsert.read(spark).collect()))

    upsert = KeyedUpsert(str(path), schema, ["trip"], newest_first("version"), "route")
    upsert.merge(batch(("a", 1, "7"), ("b", 1, "8")))

    def stop_after_delete(spark, copy):  # as if the job died before the new partition was moved in
        shutil.rmtree(path / "route=7")
        raise OSError("stopped")

    failing = KeyedUpsert(str(path), schema, ["trip"], newest_first("version"), "route")
    failing._replace = stop_after_delete
    with pytest.raises(OSError):
        failing.merge(batch(("c", 1, "7")))
    assert table() == [("b", 1, "8")]
    upsert.merge(batch(("c", 1, "7")))
    assert table() == [("a", 1, "7"), ("b", 1, "8"), ("c", 1, "7")]


def test_watermark_drops_only_late_rows(spark, tmp_path):
    use_utc(spark)

    def msg(offset, ts, delay, arrival):
        value = ('{"trip_id": "t%d", "route_id": "A", "timestamp": %d, "stop_time_updates": '
                 '[{"stop_id": "s", "arrival_delay": %d, "arrival_time": %d}]}'
                 % (offset, ts, delay, ts + 60)).encode()
        return (b"k", value, "trips", 0, offset, arrival, 0)

    base = 1772625600  # 2026-03-04 12:00:00 UTC
    first = [msg(0, base, 10, T0), msg(1, base + 3600, 20, T0)]
    late = [msg(2, base + 60, 30, T0), msg(3, base + 3600 + 60, 40, T0)]
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "w"), str(tmp_path / "ckpt")
    for i, rows in enumerate([first, late]):
        spark.createDataFrame(rows, MESSAGE_ENVELOPE).coalesce(1).write.parquet(
            str(landing / f"b{i}"))
    # stream the two deliveries in order: the second arrives after the watermark moved on
    src = tmp_path / "src"
    src.mkdir()
    for i in range(2):
        for f in os.listdir(landing / f"b{i}"):
            if f.endswith(".parquet"):
                shutil.copy(landing / f"b{i}" / f, src / f"{i}-{f}")
        windows.run_route_delay_windows(
            bronze_stream.message_log_stream(spark, str(src), files_per_batch=1), out, ckpt)
    got = {(r.window_start.timestamp() if r.window_start.tzinfo else
            r.window_start.replace(tzinfo=dt.timezone.utc).timestamp(), r.n, r.avg_delay_s)
           for r in spark.read.schema(windows.ROUTE_DELAY_WINDOWS).parquet(out).collect()}
    # the 12:00 window is final and the late 12:01 row was dropped (watermark 12:50);
    # the 13:00 window is still open when the stream stops
    assert got == {(base, 1, 10.0)}


def test_upserts_into_an_existing_table_equal_the_merge(spark, odd, tmp_path):
    from transit_lakehouse.plans.maintenance import state_as_stored
    from transit_lakehouse.sources.tables import silver_stop_state

    use_utc(spark)
    path = str(tmp_path / "silver")
    state = silver_stop_state(spark, odd)
    silver_stream.load_silver(state_as_stored(state), path)
    bronze = spark.read.schema(BRONZE_UPDATES).parquet(table_path(odd, "bronze_updates"))
    sink = silver_stream.SilverSink(path, None, grain="stop")
    for i, part in enumerate(bronze.randomSplit([1.0, 1.0], seed=3)):
        sink(part, i)
    got = silver_stream.read_silver_stops(spark, path).select(*silver.SILVER_STOP_COLUMNS)
    _same(got, silver.upsert_into_state(state, bronze))


def test_retried_batch_does_not_duplicate_rejects(spark, tmp_path):
    use_utc(spark)
    rows = [(1, 1, T0, None, "A", 10, [("s", 1, 100)], None),
            (2, 1, T0, "t", "A", 10, [("s", 1, 100)], None)]
    batch = spark.createDataFrame(rows, BRONZE_UPDATES)
    path, rejects = str(tmp_path / "silver"), str(tmp_path / "rejects")
    sink = silver_stream.SilverSink(path, rejects, grain="stop")
    sink(batch, 7)
    sink(batch, 7)  # the same micro-batch again, as after a failure before its commit
    assert spark.read.parquet(rejects).count() == 1
    assert silver_stream.read_silver_stops(spark, path).count() == 1


def test_batch_stamped_ingest_is_exactly_once_and_feeds_commit_order(spark, sf001, tmp_path):
    msgs = spark.read.schema(MESSAGE_ENVELOPE).parquet(table_path(sf001, "trip_messages"))
    files = _split(msgs, ["timestamp", "partition", "offset"], 3, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    history, ckpt = str(tmp_path / "history"), str(tmp_path / "ckpt")
    for round_files in ([files[0]], [files[1], files[2]], []):
        for f in round_files:
            shutil.copy(f, landing / os.path.basename(f))
        source = bronze_stream.message_log_stream(spark, str(landing), files_per_batch=1)
        bronze_stream.run_bronze_ingest(source, history, ckpt, stamp_batches=True)
    got = bronze_stream.read_history(spark, history, stamped=True)
    _same(got.select("partition", "offset", *messages.PAYLOAD_COLUMNS),
          messages.messages_to_bronze_rows(msgs))
    assert sorted(r.batch_id for r in got.select("batch_id").distinct().collect()) == [0, 1, 2]
    # the stamped history carries what a commit-order upsert needs
    updates = got.withColumn("seq", F.col("offset"))
    assert silver.commit_order_stops(updates).count() > 0


def test_batch_stamped_writer_replaces_a_retried_batch(spark, sf001, tmp_path):
    msgs = spark.read.schema(MESSAGE_ENVELOPE).parquet(table_path(sf001, "trip_messages"))
    rows = bronze_stream.history_rows(msgs.limit(50))
    path = str(tmp_path / "history")
    writer = bronze_stream._BatchStampedWriter(path)
    writer(rows, 4)
    writer(rows, 4)  # the same micro-batch again, as after a failure before its commit
    assert bronze_stream.read_history(spark, path, stamped=True).count() == 50


def test_later_commits_win_and_old_ones_sent_again_change_nothing(spark, sf001, odd, tmp_path):
    from transit_lakehouse.plans.maintenance import state_as_stored
    from transit_lakehouse.sources.tables import silver_stop_state

    use_utc(spark)
    order = silver_stream.COMMIT_TIEBREAK
    for name, folder in (("plain", sf001), ("odd", odd)):
        path = str(tmp_path / name)
        silver_stream.load_silver(state_as_stored(silver_stop_state(spark, folder)), path, tiebreak=order)
        bronze = spark.read.schema(BRONZE_UPDATES).parquet(table_path(folder, "bronze_updates"))
        middle = bronze.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
        early, late = bronze.where(F.col("batch_id") <= middle), bronze.where(F.col("batch_id") > middle)
        sink = silver_stream.SilverSink(path, None, tiebreak=order, ordering="commit")
        for i, part in enumerate([early, late, early]):
            sink(part, i)
        stored = spark.read.schema(silver_stream.stored_stops_schema(order)).parquet(path)
        assert_same_rows(stored, duckdb_query(folder, silver.COMMIT_ORDER_INTO_STATE_SQL))


def test_a_batch_for_one_trip_leaves_most_of_its_route_alone(spark, tmp_path):
    use_utc(spark)

    def updates(trips, version):
        rows = [(i, 1, None, f"trip{i}", "A", version, [("s1", 5, version + 60)], None) for i in trips]
        return spark.createDataFrame(rows, BRONZE_UPDATES)

    def files():
        return {f for f in (tmp_path / "silver").rglob("*.parquet") if "_merged" not in f.parts}

    sink = silver_stream.SilverSink(str(tmp_path / "silver"), None)
    sink(updates(range(200), 1000), 0)
    before = files()
    sink(updates([7], 2000), 1)
    assert len(before) >= silver_stream.ROUTE_PARTS
    assert len(before - files()) == 1 and len(files()) == len(before)
    times = dict(silver_stream.read_silver_stops(spark, str(tmp_path / "silver")).groupBy("event_time").count().collect())
    assert times == {"1970-01-01 00:16:40": 199, "1970-01-01 00:33:20": 1}
