"""Whole-table versions: readers see only committed versions."""

from __future__ import annotations

import os

from transit_lakehouse.sources import versions


def test_readers_ignore_uncommitted_versions(spark, tmp_path):
    root = str(tmp_path / "table")
    schema = spark.range(0).schema
    assert versions.write_version(spark.range(3), root).endswith("v00000001")
    # a rewrite that died before its job commit: files but no _SUCCESS marker
    broken = os.path.join(root, "v00000002")
    spark.range(100).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert versions.committed_versions(spark, root) == [1]
    assert versions.read_current(spark, root, schema).count() == 3
    # the next rewrite goes past the broken folder and becomes current
    assert versions.write_version(spark.range(5), root).endswith("v00000003")
    assert versions.committed_versions(spark, root) == [1, 3]
    assert versions.read_current(spark, root, schema).count() == 5


def test_empty_root_reads_as_empty(spark, tmp_path):
    df = versions.read_current(spark, str(tmp_path / "none"), spark.range(0).schema)
    assert df.count() == 0
