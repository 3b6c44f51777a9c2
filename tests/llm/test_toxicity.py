"""Toxic texts are told by a model that all labelled texts have taught."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from transit_lakehouse.llm import toxicity


def test_every_labelled_text_teaches(spark):
    # made-up words; each invented insult stands in two texts only
    letters = np.array([*"abcdefghijklmnopqrstuvwxyz"])
    words = ["".join(w) for w in np.random.default_rng(3).choice(letters, (12_000, 9))]
    texts = [*words[:4_000], *words[:4_000], *words[4_000:]]
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(16_000), "text": texts}))
    judged = docs.select("doc_id", (F.col("doc_id") < 8_000).cast("int").alias("toxic"))
    scores = toxicity.rate(docs, toxicity.learn(docs, judged)).toPandas()
    found = (scores["score"] >= toxicity.THRESHOLD).groupby(scores["doc_id"] < 8_000).mean()
    assert found[True] > 0.9 and found[False] < 0.1


def test_models_sent_follow_the_examples_not_the_partitions(spark, monkeypatch):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), "id").alias("text"))
    for name in ("repartition", "repartitionById"):
        def to_more(frame, number, *by, deal=getattr(type(docs), name)):
            return deal(frame, max(number, 20), *by)
        monkeypatch.setattr(type(docs), name, to_more)
    learners = []

    def changes(examples, numbers, seed):
        learners.append(examples.select(F.spark_partition_id()).distinct().count())
        return np.zeros_like(numbers)

    monkeypatch.setattr(toxicity, "_averaged_changes", changes)
    toxicity.learn(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert learners == [1] * toxicity.EPOCHS
