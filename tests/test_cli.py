"""The command line runs reports and the ingest-to-silver chain."""

from __future__ import annotations

import os
import shutil

from transit_lakehouse.__main__ import REPORTS, main
from transit_lakehouse.plans import messages, silver
from transit_lakehouse.session import use_utc
from transit_lakehouse.sources.tables import bronze_updates, table_path, trip_messages
from transit_lakehouse.streaming.silver import MESSAGE_TIEBREAK, read_silver_stops


def test_report_command_writes_the_report(spark, odd, tmp_path):
    out = str(tmp_path / "latest")
    assert main(["report", "latest_stops", "--tables", odd, "--out", out], spark=spark) == 0
    got = spark.read.parquet(out)
    use_utc(spark)
    want = silver.latest_stops(bronze_updates(spark, odd))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert "latest_stops" in REPORTS and len(REPORTS) > 60


def test_ingest_then_silver_commands(spark, odd, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    shutil.copy(table_path(odd, "trip_messages"), log / "part-0.parquet")
    history, silver_path = str(tmp_path / "history"), str(tmp_path / "silver")
    assert main(["ingest", "--messages", str(log), "--history", history,
                 "--checkpoint", str(tmp_path / "c1")], spark=spark) == 0
    assert main(["silver", "--history", history, "--silver", silver_path,
                 "--checkpoint", str(tmp_path / "c2"), "--rejects", str(tmp_path / "rej")],
                spark=spark) == 0
    use_utc(spark)
    got = read_silver_stops(spark, silver_path, MESSAGE_TIEBREAK).select(
        *silver.SILVER_STOP_COLUMNS)
    want = messages.latest_stops_from_messages(trip_messages(spark, odd))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert os.path.isdir(str(tmp_path / "rej"))


def test_stamped_ingest_feeds_the_silver_command(spark, odd, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    shutil.copy(table_path(odd, "trip_messages"), log / "part-0.parquet")
    history, silver_path = str(tmp_path / "history"), str(tmp_path / "silver")
    main(["ingest", "--messages", str(log), "--history", history, "--checkpoint",
          str(tmp_path / "c1"), "--stamp-batches"], spark=spark)
    main(["silver", "--history", history, "--silver", silver_path, "--checkpoint",
          str(tmp_path / "c2"), "--stamped"], spark=spark)
    use_utc(spark)
    got = read_silver_stops(spark, silver_path, MESSAGE_TIEBREAK).select(
        *silver.SILVER_STOP_COLUMNS)
    want = messages.latest_stops_from_messages(trip_messages(spark, odd))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
