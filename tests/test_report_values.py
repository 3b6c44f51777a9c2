"""Message and feed reports against SQL over the parsed messages and decoded snapshots.

Parsing and decoding have tests of their own; here DuckDB gets their output as
the views ``parsed`` and ``decoded`` and states each report from there.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from transit_lakehouse.plans import feed, messages, punctuality, silver
from transit_lakehouse.session import use_utc
from transit_lakehouse.sources.tables import (bronze_updates, feed_snapshots, feed_sources, feed_vehicle_positions,
                                              trip_messages)

from .conftest import assert_same_rows, duckdb_query

USABLE = "usable AS (SELECT * FROM parsed WHERE trip_id <> '' AND timestamp > 0)"
MESSAGE_REPORTS = {
    messages.message_arrival_lag: f"""
        WITH {USABLE}, lags AS (SELECT *, CAST(floor(epoch(arrived_at)) AS BIGINT) - timestamp AS lag FROM usable)
        SELECT NULLIF(route_id, '') AS route_id, to_timestamp(timestamp // 3600 * 3600) AS hour, count(*) AS n,
               avg(lag) AS avg_lag_s, max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 300) AS n_over_300
        FROM lags GROUP BY ALL""",
    messages.trip_lifecycle: """
        WITH last AS (
            SELECT trip_id, coalesce(len(stop_time_updates) = 0, false) AS ended FROM parsed
            QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY timestamp DESC NULLS LAST, arrived_at DESC,
                                       partition DESC, "offset" DESC) = 1)
        SELECT trip_id, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS n_messages,
               count(DISTINCT timestamp) AS n_versions, count(DISTINCT route_id) AS n_routes, any_value(ended) AS ended
        FROM parsed JOIN last USING (trip_id) WHERE trip_id <> '' GROUP BY trip_id""",
    messages.stale_trips: f"""
        WITH {USABLE}, newest AS (SELECT max(timestamp) AS now FROM usable), last AS (
            SELECT * FROM usable
            QUALIFY row_number() OVER (PARTITION BY route_id, trip_id ORDER BY timestamp DESC, arrived_at DESC,
                                       partition DESC, "offset" DESC) = 1)
        SELECT route_id, trip_id, timestamp AS last_timestamp, now - timestamp AS age_s FROM last, newest
        WHERE now - timestamp > 1200 AND len(list_filter(stop_time_updates, lambda s: s.arrival_time > now)) > 0""",
    messages.active_trips_sliding: f"""
        WITH {USABLE}, placed AS (
            SELECT *, unnest([0, 300, 600]) AS back FROM usable)
        SELECT route_id, to_timestamp(timestamp // 300 * 300 - back) AS window_start,
               count(DISTINCT trip_id) AS n_trips, count(*) AS n_updates
        FROM placed GROUP BY ALL""",
}
FEED_REPORTS = {
    feed.feed_summary: """
        SELECT fetch_id, source_id, fetched_at, header.gtfs_realtime_version AS version,
               header.timestamp AS header_ts, len(entity) AS n_entities
        FROM decoded WHERE decode_error IS NULL""",
    feed.nonempty_snapshots: """
        SELECT fetch_id, source_id, fetched_at, len(entity) AS n_entities
        FROM decoded WHERE decode_error IS NULL AND len(entity) > 0""",
    feed.trip_update_entities: """
        WITH entities AS (SELECT fetch_id, unnest(entity) AS e, unnest(range(len(entity))) AS entity_index FROM decoded)
        SELECT fetch_id, entity_index, e.id AS entity_id, e.trip_update.trip.trip_id AS trip_id,
               e.trip_update.trip.route_id AS route_id, e.trip_update.timestamp AS timestamp,
               coalesce(len(e.trip_update.stop_time_update), 0) AS n_stops
        FROM entities WHERE e.trip_update IS NOT NULL""",
    feed.snapshot_header_regressions: """
        WITH headers AS (
            SELECT fetch_id, source_id, header.timestamp AS header_ts,
                   max(header.timestamp) OVER (PARTITION BY source_id ORDER BY fetched_at, fetch_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
            FROM decoded WHERE decode_error IS NULL)
        SELECT * FROM headers WHERE header_ts < max_before""",
}
SOURCE_REPORTS = {
    feed.feed_error_rate_daily: """
        WITH days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS day FROM feed_snapshots),
        bodies AS (
            SELECT fetch_id, content = lag(content) OVER (PARTITION BY source_id ORDER BY fetched_at, fetch_id) AS again
            FROM feed_snapshots WHERE octet_length(content) > 0),
        fetches AS (
            SELECT source_id, CAST(fetched_at AS DATE) AS day, decode_error IS NOT NULL AS bad,
                   error IS NOT NULL OR status IS NULL OR status <> 200 AS failed, coalesce(again, false) AS again
            FROM decoded LEFT JOIN bodies USING (fetch_id))
        SELECT s.source_id, CAST(d.day AS VARCHAR) AS day, count(f.source_id) AS n_fetches,
               count(*) FILTER (WHERE bad AND failed) AS n_fetch_errors,
               count(*) FILTER (WHERE bad AND NOT failed) AS n_decode_errors,
               count(*) FILTER (WHERE again) AS n_stale_repeats
        FROM feed_sources s CROSS JOIN days d LEFT JOIN fetches f ON f.source_id = s.source_id AND f.day = d.day
        GROUP BY ALL""",
    feed.feed_freshness: """
        WITH ages AS (SELECT *, CAST(floor(epoch(fetched_at)) AS BIGINT) - header.timestamp AS age FROM decoded
                      WHERE decode_error IS NULL AND header.timestamp IS NOT NULL)
        SELECT source_id, feed_name, date_trunc('hour', fetched_at) AS hour, count(*) AS n, avg(age) AS avg_age_s,
               max(age) AS max_age_s, count(*) FILTER (WHERE age > 300) AS n_stale
        FROM ages LEFT JOIN feed_sources USING (source_id) GROUP BY ALL""",
}


def _database(folder: str, **views):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feed_sources", "feed_snapshots"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, rows in views.items():
        con.register(name, rows.toArrow())
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_message_reports(spark, request, which):
    folder = request.getfixturevalue(which)
    use_utc(spark)
    log = trip_messages(spark, folder)
    con = _database(folder, parsed=messages.parse_messages(log))
    for report, sql in MESSAGE_REPORTS.items():
        assert_same_rows(report(log), con.execute(sql).df())
    exact = con.execute(f"""
        WITH {USABLE} SELECT route_id, CAST(CAST(to_timestamp(timestamp) AS DATE) AS VARCHAR) AS day,
        count(DISTINCT trip_id) AS n FROM usable GROUP BY ALL""").fetchall()
    estimates = {(r.route_id, str(r.day)): r.approx_trips
                 for r in messages.approx_distinct_trips_per_route(log).collect()}
    assert estimates.keys() == {row[:2] for row in exact}
    errors = sorted(abs(estimates[row[:2]] - row[2]) / row[2] for row in exact)
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05 and errors[-1] <= 0.15


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_reports(spark, request, which):
    folder = request.getfixturevalue(which)
    use_utc(spark)
    snapshots, sources = feed_snapshots(spark, folder), feed_sources(spark, folder)
    con = _database(folder, decoded=feed.decoded(snapshots))
    for report, sql in FEED_REPORTS.items():
        assert_same_rows(report(snapshots), con.execute(sql).df())
    for report, sql in SOURCE_REPORTS.items():
        got = report(sources, snapshots)
        if "day" in got.columns:
            got = got.withColumn("day", F.col("day").cast("string"))
        assert_same_rows(got, con.execute(sql).df())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_silver_trips(spark, request, which):
    folder = request.getfixturevalue(which)
    use_utc(spark)
    got = silver.silver_trips(bronze_updates(spark, folder))
    assert_same_rows(got, duckdb_query(folder, """
        SELECT seq, trip_id, route_id, timestamp, strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S')
               AS event_time FROM bronze_updates WHERE trip_id IS NOT NULL"""))
    assert got.select("processing_timestamp").distinct().count() == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_predictions_against_observed_arrivals(spark, request, which):
    folder = request.getfixturevalue(which)
    use_utc(spark)
    tables = bronze_updates(spark, folder), feed_vehicle_positions(spark, folder)
    assert_same_rows(punctuality.prediction_accuracy(*tables),
                     duckdb_query(folder, punctuality.PREDICTION_ACCURACY_SQL))
    want = duckdb_query(folder, punctuality.ROUTE_SERVICE_DAILY_SQL)
    want["service_date"] = want["service_date"].dt.date
    assert_same_rows(punctuality.route_service_daily(*tables), want)
