"""Table readers: declared schemas."""

from __future__ import annotations

from transit_lakehouse.sources.tables import read_table


def test_route_ids_stay_text(spark, odd):
    routes = {r.route_id for r in read_table(spark, odd, "bronze_updates")
              .select("route_id").distinct().collect()}
    assert {"7", "07", "", None} <= routes
