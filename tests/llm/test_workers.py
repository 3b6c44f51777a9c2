"""Python workers need the third-party packages only, not this one."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from transit_lakehouse.llm import language_id, packing, toxicity
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())

def importable(batches):
    import importlib.util
    import pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("transit_lakehouse") is not None]})

assert not any(r.found for r in spark.range(1).mapInArrow(importable, "found boolean").collect())
rows = [(i, f"grey herons number {i} wait for small fish" + " you blorgish" * (i % 2), "en") for i in range(60)]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
judged = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
assert toxicity.rate(docs, toxicity.learn(docs, judged)).count() == 60
assert language_id.identify(docs, language_id.learn(docs)).where("lang_pred = 'en'").count() == 60
packing.SHARD_IDS = 200
assert packing.pack(docs, sys.argv[2] + "/packed").where("start = 0").count() == 60
"""


def test_operators_run_where_the_package_is_not_installed(tmp_path):
    root = str(Path(__file__).parents[2])
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != root]
    done = subprocess.run([sys.executable, "-c", JOB, root, f"{tmp_path}/checkpoints"], cwd=tmp_path, text=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(paths)}, capture_output=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
