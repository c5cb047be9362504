"""Intermediate tables in the folder that the whole cluster shares.

A stored table cuts lineage: an executor lost later costs a re-read, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditpit.workspace import run_folder


class Scratch:
    """Tables written by one run; each can be dropped once no later step reads it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_folder(spark, name)
        self._made = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once as Parquet and return it as read back."""
        path = self.folder()
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.stored_at = path
        return stored

    def folder(self) -> str:
        """The path of a new folder of this run."""
        self._made += 1
        return f"{self.root}/{self._made:03d}"

    def drop(self, df: DataFrame | None) -> None:
        """Delete a table that ``store`` of this run wrote; others are left alone."""
        path = getattr(df, "stored_at", None)
        if path and path.startswith(self.root + "/"):
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
