"""Physical plan shapes that the scale design relies on."""

from __future__ import annotations

import contextlib
import io

from transit_lakehouse.plans import bronze, delays, messages, silver
from transit_lakehouse.schemas import BRONZE_UPDATES
from transit_lakehouse.session import use_utc
from transit_lakehouse.sources.tables import bronze_updates, trip_messages
from transit_lakehouse.streaming.silver import SILVER_STOPS_STORED, SilverSink
from transit_lakehouse.streaming.upsert import partition_filter

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_latest_per_stop_is_one_shuffle_with_a_partial_top1(spark, sf001):
    use_utc(spark)
    text = plan_text(silver.latest_stops(bronze_updates(spark, sf001)))
    assert text.count("hashpartitioning(") == 1
    assert text.count("WindowGroupLimit") >= 4  # node lines and details, partial and final
    assert "PushedFilters: [IsNotNull(trip_id), Not(EqualTo(trip_id,))" in text
    assert "batch_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_latest_per_trip_is_one_shuffle(spark, sf001):
    text = plan_text(bronze.latest_trips(bronze_updates(spark, sf001)))
    assert text.count("hashpartitioning(") == 1


def test_reports_stay_in_the_jvm(spark, sf001):
    use_utc(spark)
    b = bronze_updates(spark, sf001)
    m = trip_messages(spark, sf001)
    for df in (silver.latest_stops(b), delays.headways(b), delays.segment_run_times(b),
               messages.late_messages(m), messages.trip_activity_sessions(m),
               messages.parse_messages(m)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_upsert_reads_only_touched_route_partitions(spark, tmp_path):
    use_utc(spark)
    path = str(tmp_path / "silver")
    sink = SilverSink(path, None, grain="stop")
    rows = [(i, 1, None, f"t{i}", r, 10, [("s", 1, 100)], None)
            for i, r in enumerate(["A", "B", "C", None])]
    sink(spark.createDataFrame(rows, BRONZE_UPDATES), 0)
    current = spark.read.schema(SILVER_STOPS_STORED).parquet(path).where(
        partition_filter("route_id", ["A", None]))
    text = plan_text(current)
    assert "PartitionFilters: [" in text and "route_id" in text.split("PartitionFilters: [")[1]
    assert current.select("route_id").distinct().count() == 2


def test_hot_key_scans_split_by_chunk(spark, sf001):
    text = plan_text(messages.late_messages(trip_messages(spark, sf001)))
    assert "hashpartitioning(__key" in text and "__chunk" in text


def test_chunked_scan_shares_one_shuffle(spark, sf001):
    df = messages.late_messages(trip_messages(spark, sf001))
    df.collect()  # finalise the adaptive plan
    text = plan_text(df)
    final_tree = text.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_tree and "hashpartitioning(__key" in text
