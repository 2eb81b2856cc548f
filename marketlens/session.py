"""Session helpers: a tuned local session for tests and tools, and the shared
folders that jobs write to.

Jobs write their side tables (clean bars, quarantine, frontiers, exports) under
a *warehouse* folder. On a cluster that folder must be shared storage, so it is
taken from ``marketlens.warehouse.dir`` or derived from ``spark.checkpoint.dir``;
only a local session may fall back to a fresh private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "marketlens.warehouse.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session with AQE, UTC time, Arrow and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a
    fresh temporary folder, a cluster session must name a shared one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running marketlens jobs")
    path = tempfile.mkdtemp(prefix="marketlens-ckpt-")
    sc.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    root = checkpoint_dir(spark)
    path = os.path.join(root.rstrip("/"), "marketlens-warehouse")
    spark.conf.set(WAREHOUSE_CONF, path)
    return path


def table_path(spark: SparkSession, name: str) -> str:
    return os.path.join(warehouse_dir(spark), name)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the warehouse for one run of a job."""
    return os.path.join(warehouse_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
