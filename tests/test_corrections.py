"""Corrected arrivals, on invented trips and on the stored tables."""

from __future__ import annotations

from transit_lakehouse.plans import corrections
from transit_lakehouse.schemas import BRONZE_UPDATES, FEED_VEHICLE_POSITIONS
from transit_lakehouse.sources.tables import bronze_updates, feed_vehicle_positions

CUTOFF = 100_000


def _tables(spark, predictions, arrivals):
    """``predictions``: route, trip, time, arrival; ``arrivals``: trip, time. All at one stop."""
    bronze = [{"seq": i, "route_id": route, "trip_id": trip, "timestamp": at,
               "stop_time_updates": [{"stop_id": None}, {"stop_id": "s", "arrival_delay": 0, "arrival_time": arrival}]}
              for i, (route, trip, at, arrival) in enumerate(predictions)]
    positions = [{"position_id": i, "trip_id": trip, "stop_id": "s", "timestamp": at, "current_status": "STOPPED_AT"}
                 for i, (trip, at) in enumerate(arrivals)]
    frames = []
    for rows, schema in ((bronze, BRONZE_UPDATES), (positions, FEED_VEHICLE_POSITIONS)):
        full = [[row.get(f.name) for f in schema.fields] for row in rows]
        frames.append(spark.createDataFrame(full, _nullable(schema)))
    return frames


def _nullable(schema):
    return type(schema)([type(f)(f.name, f.dataType) for f in schema.fields])


def test_corrections_use_what_was_known_before_the_cutoff(spark):
    early = [("A", f"a{i}", 1000 + i, 1400 + i) for i in range(60)] + [("B", "b", 1000, 1400)]
    # route A runs 90 s late; arrivals after the cutoff are an hour late and must teach nothing
    late = [("A", "new", CUTOFF, CUTOFF + 400), ("C", "c", CUTOFF + 1, CUTOFF + 401), (None, "far", CUTOFF, CUTOFF + 4000)]
    arrivals = [(trip, arrival + 90) for _, trip, _, arrival in early] + [("new", CUTOFF + 4000)]
    bronze, positions = _tables(spark, early + late, arrivals)
    model = corrections.learn_corrections(bronze, positions, CUTOFF)
    assert {(r.route, r.step, r.correction_s, r.n) for r in model.collect()} == {("A", 1, 90, 60), (None, 1, 90, 61)}
    fixed = {r.trip_id: (r.pos, r.corrected_arrival_time - r.arrival_time)
             for r in corrections.corrected_arrivals(bronze, model, CUTOFF).collect()}
    assert fixed == {"new": (2, 90), "c": (2, 90), "far": (2, 0)}


def test_an_arrival_meets_its_predictions_without_copies(spark):
    _, positions = _tables(spark, [("A", "t", 1, 2)], [("t", 5), ("t", 7)])
    predictions = spark.createDataFrame([(i, "t", "s", i) for i in range(10)],
                                        "seq long, trip_id string, stop_id string, timestamp long")
    found = corrections.with_observed(predictions, positions)
    assert sorted(r.seq for r in found.collect()) == [0, 1, 2, 3, 4, 5]
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_nothing_to_learn_from_changes_nothing(spark):
    bronze, positions = _tables(spark, [("A", "t", CUTOFF, CUTOFF + 60)], [])
    model = corrections.learn_corrections(bronze, positions, CUTOFF)
    assert [r.corrected_arrival_time for r in corrections.corrected_arrivals(bronze, model, CUTOFF).collect()] == [CUTOFF + 60]


def test_errors_shrink_on_later_predictions(spark, sf001, tmp_path):
    bronze, positions = bronze_updates(spark, sf001), feed_vehicle_positions(spark, sf001)
    fixed = corrections.correct_arrivals(bronze, positions, f"{tmp_path}/run")
    expected = corrections.arrival_predictions(bronze).where(f"timestamp >= {corrections.CUTOFF}")
    assert fixed.count() == expected.count() and fixed.where("corrected_arrival_time IS NULL").isEmpty()
    errors = spark.read.parquet(f"{tmp_path}/run/errors").first()
    assert errors.n > 1000 and errors.corrected_abs_error_s < 0.95 * errors.mean_abs_error_s
