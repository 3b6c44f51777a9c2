"""File-system checks through the session's Hadoop configuration.

The same calls work for local folders, HDFS and object stores, with the
credentials and settings the session already carries.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """(FileSystem, Path, JVM view) for a Hadoop path string."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = filesystem(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """False for folders, patterns and what does not exist."""
    fs, hpath, _ = filesystem(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders right below ``path``; none if it does not exist."""
    fs, hpath, _ = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(f.getPath()) for f in fs.listStatus(hpath) if f.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hpath, _ = filesystem(spark, path)
    fs.create(hpath).close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, hpath, _ = filesystem(spark, path)
    fs.delete(hpath, True)
