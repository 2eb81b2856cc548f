"""Versioned table folders on any Hadoop-compatible file system.

Jobs never delete or overwrite a table in place. Each write goes to a new
version folder ``<table>/v<time>-<id>``; readers take the newest version that
finished (has ``_SUCCESS``). Replacing a table is therefore atomic for readers
and a failed or stopped write leaves the previous version in force. Old
versions can be expired by an operator's retention policy.

File-system calls go through the JVM's Hadoop ``FileSystem`` so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(spark: SparkSession, table: str) -> str:
    return os.path.join(table_path(spark, table), new_version_name())


def latest_version(spark: SparkSession, table: str) -> str | None:
    root = table_path(spark, table)
    for name in reversed(list_dirs(spark, root)):
        if name.startswith("v") and exists(spark, os.path.join(root, name, "_SUCCESS")):
            return os.path.join(root, name)
    return None


def write_table(df: DataFrame, table: str, sort_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``table`` and return its path.

    ``sort_by`` sorts rows within each output partition (no extra shuffle), so
    Parquet row-group statistics let later scans skip on those columns.
    """
    spark = df.sparkSession
    path = version_path(spark, table)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.format(fmt).save(path)
    return path


def write_and_read(df: DataFrame, table: str, sort_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as a table version and return the read-back frame,
    which also cuts the lineage for everything computed from it."""
    path = write_table(df, table, sort_by)
    return df.sparkSession.read.parquet(path)
