"""Each query against SQL stating its expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from transit_lakehouse.plans import bronze, delays, network, silver
from transit_lakehouse.sources.tables import bronze_updates, silver_stop_state
from transit_lakehouse.session import use_utc

from .conftest import assert_same_rows, duckdb_query

BRONZE_CASES = [
    (bronze.latest_trips, bronze.LATEST_TRIPS_SQL),
    (bronze.upsert_event_order, bronze.UPSERT_EVENT_ORDER_SQL),
    (bronze.upsert_commit_order, bronze.UPSERT_COMMIT_ORDER_SQL),
    (bronze.order_disagreements, bronze.ORDER_DISAGREEMENTS_SQL),
    (bronze.route_changes, bronze.ROUTE_CHANGES_SQL),
    (bronze.zero_timestamp_ties, bronze.ZERO_TIMESTAMP_TIES_SQL),
    (bronze.quality_report, bronze.QUALITY_REPORT_SQL),
    (bronze.changes_since, bronze.CHANGES_SINCE_SQL),
    (lambda b: bronze.retained_rows(b).select("seq", "batch_id", "committed_at", "trip_id",
                                              "route_id", "timestamp"),
     bronze.RETAINED_ROWS_SQL),
    (silver.latest_stops, silver.LATEST_STOPS_SQL),
    (silver.silver_stops, silver.SILVER_STOPS_SQL),
    (silver.explode_stops, silver.EXPLODE_STOPS_SQL),
    (silver.latest_trip_rows, silver.LATEST_TRIP_ROWS_SQL),
    (silver.commit_order_stops, silver.COMMIT_ORDER_STOPS_SQL),
    (silver.change_log, silver.CHANGE_LOG_SQL),
    (delays.route_delay_summary, delays.ROUTE_DELAY_SUMMARY_SQL),
    (delays.stop_delay_summary, delays.STOP_DELAY_SUMMARY_SQL),
    (delays.on_time_share, delays.ON_TIME_SHARE_SQL),
    (delays.delay_histogram, delays.DELAY_HISTOGRAM_SQL),
    (delays.delay_anomalies, delays.DELAY_ANOMALIES_SQL),
    (delays.top_delayed_trips, delays.TOP_DELAYED_TRIPS_SQL),
    (delays.stop_arrival_board, delays.STOP_ARRIVAL_BOARD_SQL),
    (delays.headways, delays.HEADWAYS_SQL),
    (delays.bunching_pairs, delays.BUNCHING_PAIRS_SQL),
    (delays.hourly_route_delay, delays.HOURLY_ROUTE_DELAY_SQL),
    (delays.trip_delay_progression, delays.TRIP_DELAY_PROGRESSION_SQL),
    (delays.prediction_revisions, delays.PREDICTION_REVISIONS_SQL),
    (delays.prediction_error_by_horizon, delays.PREDICTION_ERROR_BY_HORIZON_SQL),
    (delays.segment_run_times, delays.SEGMENT_RUN_TIMES_SQL),
    (delays.arrival_order_violations, delays.ARRIVAL_ORDER_VIOLATIONS_SQL),
    (delays.busiest_stops, delays.BUSIEST_STOPS_SQL),
    (network.stop_network_components, network.STOP_NETWORK_COMPONENTS_SQL),
]


def _case_id(case):
    fn, sql = case
    return getattr(fn, "__name__", "fn") if fn.__name__ != "<lambda>" else "retained_rows"


@pytest.mark.parametrize("case", BRONZE_CASES, ids=[_case_id(c) for c in BRONZE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bronze_query_matches_sql(spark, request, which, case):
    folder = request.getfixturevalue(which)
    fn, sql = case
    use_utc(spark)
    got = fn(bronze_updates(spark, folder))
    want = duckdb_query(folder, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_into_state_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    use_utc(spark)
    got = silver.upsert_into_state(silver_stop_state(spark, folder), bronze_updates(spark, folder))
    want = duckdb_query(folder, silver.UPSERT_INTO_STATE_SQL)
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stop_prediction_age(spark, request, which):
    folder = request.getfixturevalue(which)
    use_utc(spark)
    got = delays.stop_prediction_age(bronze_updates(spark, folder))
    want = duckdb_query(folder, delays.STOP_PREDICTION_AGE_COUNTS_SQL)
    assert_same_rows(got.select("route_id", "n", "max_age_s", "n_older_1h"), want)
    ages = duckdb_query(folder, f"""
        WITH {delays.PREDICTED_CTE},
        newest AS (SELECT max(timestamp) AS t FROM bronze_updates WHERE trip_id <> '')
        SELECT route_id, list_sort(list((SELECT t FROM newest)
               - epoch(strptime(event_time, '%Y-%m-%d %H:%M:%S'))::BIGINT)) AS ages
        FROM predicted GROUP BY route_id""")
    exact = {r.route_id: list(r.ages) for r in ages.itertuples()}
    for row in got.collect():
        values = exact[row.route_id if row.route_id == row.route_id else None]
        n = len(values)
        for q, v in ((0.5, row.p50_age_s), (0.9, row.p90_age_s)):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= v <= hi



@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_route_partition_round_trip_matches_sql(spark, request, which, tmp_path):
    from transit_lakehouse.plans import maintenance

    folder = request.getfixturevalue(which)
    use_utc(spark)
    latest = silver.latest_stops(bronze_updates(spark, folder))
    got = maintenance.write_route_partitions(latest, str(tmp_path / "routes"))
    assert_same_rows(got, duckdb_query(folder, maintenance.ROUTE_PARTITION_COUNTS_SQL))
