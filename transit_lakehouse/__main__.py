"""Command line: run a report or a pipeline job with spark-submit or python -m.

    python -m transit_lakehouse report latest_stops --tables /data/transit --out /data/out/latest
    python -m transit_lakehouse poll --tables /data/transit --archive /lake/snapshots \\
        --checkpoint /lake/_chk/poll --every '15 seconds'
    python -m transit_lakehouse publish --archive /lake/snapshots --messages /data/log \\
        --checkpoint /lake/_chk/publish --quarantine /lake/unusable
    python -m transit_lakehouse ingest --messages /data/log --history /lake/bronze \\
        --checkpoint /lake/_chk/bronze
    python -m transit_lakehouse silver --history /lake/bronze --silver /lake/silver \\
        --checkpoint /lake/_chk/silver --rejects /lake/rejects --grain stop
    python -m transit_lakehouse rebuild --tables /data/transit --silver-root /lake/silver_versions

Streaming jobs process what is available and stop unless ``--every`` gives a
trigger interval, in which case they run until stopped. ``publish`` and
``ingest`` take ``--kafka <servers> --topic <name>`` in place of ``--messages``.
"""

from __future__ import annotations

import argparse
import sys

from .plans import (bronze, corrections, delays, feed, forecast, maintenance, messages, network,
                    payload_members, punctuality, silver, stop_events)
from .session import build_session
from .sources import feed_poll
from .sources.tables import bronze_updates, feed_sources
from .streaming import bronze as bronze_stream
from .streaming import publish
from .streaming import silver as silver_stream

# report name -> function of (spark, tables folder)
REPORTS = {
    "latest_trips": bronze.run_latest_trips,
    "upsert_commit_order": bronze.run_upsert_commit_order,
    "order_disagreements": bronze.run_order_disagreements,
    "route_changes": bronze.run_route_changes,
    "zero_timestamp_ties": bronze.run_zero_timestamp_ties,
    "bronze_quality_report": bronze.run_quality_report,
    "bronze_changes_since": bronze.run_changes_since,
    "latest_stops": silver.run_latest_stops,
    "explode_stops": silver.run_explode_stops,
    "silver_trips": silver.run_silver_trips,
    "silver_commit_order_upsert": silver.run_commit_order_stops,
    "silver_upsert_into_state": silver.run_upsert_into_state,
    "silver_change_log": silver.run_change_log,
    "route_delay_summary": delays.run_route_delay_summary,
    "stop_delay_summary": delays.run_stop_delay_summary,
    "on_time_share": delays.run_on_time_share,
    "delay_histogram": delays.run_delay_histogram,
    "delay_anomalies": delays.run_delay_anomalies,
    "top_delayed_trips": delays.run_top_delayed_trips,
    "stop_arrival_board": delays.run_stop_arrival_board,
    "headways": delays.run_headways,
    "bunching_pairs": delays.run_bunching_pairs,
    "hourly_route_delay": delays.run_hourly_route_delay,
    "trip_delay_progression": delays.run_trip_delay_progression,
    "prediction_revisions": delays.run_prediction_revisions,
    "prediction_error_by_horizon": delays.run_prediction_error_by_horizon,
    "segment_run_times": delays.run_segment_run_times,
    "arrival_order_violations": delays.run_arrival_order_violations,
    "approx_delay_quantiles": delays.run_approx_delay_quantiles,
    "approx_busiest_stops": delays.run_busiest_stops,
    "prediction_accuracy": punctuality.run_prediction_accuracy,
    "route_service_daily": punctuality.run_route_service_daily,
    "stop_prediction_age": delays.run_stop_prediction_age,
    "stop_network_components": network.run_stop_network_components,
    "delay_forecast_model": forecast.run_delay_forecast_report,
    "arrival_corrections": corrections.run_arrival_corrections,
    "payload_members": payload_members.run_payload_members,
    "parse_messages": messages.run_parse_messages,
    "rejected_messages": messages.run_rejected_messages,
    "partly_corrupt_messages": messages.run_partly_corrupt_messages,
    "dedup_redelivered_messages": messages.run_dedup_redelivered,
    "key_payload_mismatch": messages.run_key_payload_mismatch,
    "late_messages": messages.run_late_messages,
    "message_arrival_lag": messages.run_message_arrival_lag,
    "trip_lifecycle": messages.run_trip_lifecycle,
    "stale_trips": messages.run_stale_trips,
    "trip_activity_sessions": messages.run_trip_activity_sessions,
    "active_trips_sliding": messages.run_active_trips_sliding,
    "approx_distinct_trips_per_route": messages.run_approx_distinct_trips_per_route,
    "messages_to_silver_stops": messages.run_latest_stops_from_messages,
    "parse_stop_events": stop_events.run_parse_stop_events,
    "explode_stop_events": stop_events.run_explode_stop_events,
    "stop_events_latest": stop_events.run_stop_events_latest,
    "dwell_times": stop_events.run_dwell_times,
    "stop_sequence_gaps": stop_events.run_stop_sequence_gaps,
    "decode_feed": feed.run_decode_feed,
    "feed_summary": feed.run_feed_summary,
    "field_presence": feed.run_field_presence,
    "nonempty_snapshots": feed.run_nonempty_snapshots,
    "first_entity": feed.run_first_entity,
    "trip_update_entities": feed.run_trip_update_entities,
    "trip_payloads": feed.run_trip_payloads,
    "departure_payloads": feed.run_departure_payloads,
    "snapshot_fetch_errors": feed.run_snapshot_fetch_errors,
    "duplicate_snapshots": feed.run_duplicate_snapshots,
    "feed_to_silver": feed.run_feed_to_silver,
    "first_entity_loss": feed.run_first_entity_loss,
    "snapshot_header_regressions": feed.run_snapshot_header_regressions,
    "feed_error_rate_daily": feed.run_feed_error_rate_daily,
    "feed_freshness": feed.run_feed_freshness,
    "feed_entity_mix_daily": feed.run_feed_entity_mix_daily,
}


def _add_log(command: argparse.ArgumentParser) -> None:
    log = command.add_mutually_exclusive_group(required=True)
    log.add_argument("--messages", help="message-log folder (Kafka columns)")
    log.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers of a broker")
    command.add_argument("--topic", default="trip_updates", help="topic on the broker")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m transit_lakehouse", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="compute a report over stored tables and write it")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    r.add_argument("--out", required=True, help="output folder (Parquet)")
    r.add_argument("--mode", default="errorifexists", help="DataFrameWriter save mode")

    f = sub.add_parser("poll", help="active feeds -> archive of raw responses (stream)")
    f.add_argument("--tables", required=True, help="folder holding feed_sources.parquet")
    f.add_argument("--archive", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--every")

    m = sub.add_parser("publish", help="archive of raw responses -> message log (stream)")
    m.add_argument("--archive", required=True, help="archive written by 'poll'")
    _add_log(m)
    m.add_argument("--checkpoint", required=True)
    m.add_argument("--quarantine", help="folder for responses that cannot be used")
    m.add_argument("--every")

    i = sub.add_parser("ingest", help="message log -> bronze history (stream)")
    _add_log(i)
    i.add_argument("--history", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--every", help="trigger interval, e.g. '30 seconds'; default: run once")
    i.add_argument("--stamp-batches", action="store_true",
                   help="store each row's micro-batch id and commit time")

    s = sub.add_parser("silver", help="bronze history -> silver upserts (stream)")
    s.add_argument("--history", required=True, help="bronze history written by 'ingest'")
    s.add_argument("--silver", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--rejects")
    s.add_argument("--grain", choices=["stop", "trip"], default="stop")
    s.add_argument("--every")
    s.add_argument("--stamped", action="store_true",
                   help="history was ingested with --stamp-batches")

    b = sub.add_parser("rebuild", help="rebuild per-stop silver from the bronze table")
    b.add_argument("--tables", required=True)
    b.add_argument("--silver-root", required=True, help="versioned table root")
    return p


def main(argv: list[str] | None = None, spark=None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or build_session(app_name=f"transit-lakehouse-{args.command}")
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode(args.mode).parquet(args.out)
    elif args.command == "poll":
        polled = feed_poll.feed_poll_stream(spark, feed_sources(spark, args.tables))
        feed_poll.land_snapshots(polled, args.archive, args.checkpoint, args.every).awaitTermination()
    elif args.command == "publish":
        landed = feed_poll.landed_snapshots(spark, args.archive)
        checkpoint = f"{args.checkpoint}/messages"
        queries = [publish.start_message_topic(landed, args.kafka, args.topic, checkpoint, args.every)
                   if args.kafka else publish.start_message_files(landed, args.messages, checkpoint, args.every)]
        if args.quarantine:
            queries.append(publish.start_quarantine(landed, args.quarantine, f"{args.checkpoint}/quarantine",
                                                    args.every))
        for query in queries:
            query.awaitTermination()
    elif args.command == "ingest":
        source = (bronze_stream.kafka_message_stream(spark, args.kafka, args.topic) if args.kafka
                  else bronze_stream.message_log_stream(spark, args.messages))
        query = bronze_stream.start_bronze_ingest(source, args.history, args.checkpoint,
                                                  available_now=not args.every,
                                                  processing_time=args.every,
                                                  stamp_batches=args.stamp_batches)
        query.awaitTermination()
    elif args.command == "silver":
        updates = bronze_stream.history_as_updates(
            bronze_stream.history_stream(spark, args.history, stamped=args.stamped))
        query = silver_stream.start_silver(updates, args.silver, args.checkpoint, args.rejects,
                                           grain=args.grain, available_now=not args.every,
                                           processing_time=args.every,
                                           tiebreak=silver_stream.MESSAGE_TIEBREAK)
        query.awaitTermination()
    elif args.command == "rebuild":
        print(maintenance.rebuild_silver(bronze_updates(spark, args.tables), args.silver_root))
    return 0


if __name__ == "__main__":
    sys.exit(main())
