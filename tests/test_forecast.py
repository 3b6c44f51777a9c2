"""Training examples of the delay forecast."""

from __future__ import annotations

from transit_lakehouse.plans import forecast


def test_tasks_of_the_learner_grow_with_the_examples(spark, monkeypatch):
    monkeypatch.setattr(forecast, "EXAMPLES_PER_TASK", 10)
    examples = spark.range(200).selectExpr("'t' AS trip_id", "id AS stop_id", "id / 2 AS horizon_min").coalesce(1)
    bronze = spark.range(20).selectExpr("sequence(1, 10) AS stop_time_updates")
    spread = forecast.spread_examples(examples, bronze)
    assert spread.rdd.getNumPartitions() == 20 and spread.count() == 200
    assert forecast.spread_examples(examples, bronze.limit(1)) is examples
