"""Intermediate tables of one run, kept in the session's shared folder.

Writing a table and reading it back cuts the lineage, so a lost executor costs
a re-read instead of a recomputation, and every executor can see the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_folder


# Spark keeps shuffle files until the driver collects its garbage; with this setting
# they go when the write that needed them ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder for one run of a job; it removes only what it wrote itself."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)
        self._made: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a name unused in this run and return it read back."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def uri(self, name: str) -> str:
        """Full address of a folder in this run, for readers and writers other than Spark."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        full = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
        return full.replace("file:/", "file:///", 1) if not full.startswith("file://") else full

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no returned DataFrame reads any more."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(conf).delete(path, True)
