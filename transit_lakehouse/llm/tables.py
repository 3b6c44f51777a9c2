"""Readers for the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``, one row per document."""
    return spark.read.parquet(table_path(folder, "documents"))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, quality, toxic`` for the documents that people have judged."""
    return spark.read.parquet(table_path(folder, "labels"))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, html``, one row per fetched web page."""
    return spark.read.parquet(table_path(folder, "pages"))
