"""Intermediate tables in the shared folder that the cluster names for checkpoints.

A staged table cuts the plan and survives lost executors, because any executor
can read it again. Whoever stages a table may release it once nothing reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.session import scratch_path


class Staged:
    """One written intermediate table: ``df`` reads it, ``release`` deletes its own folder."""

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self._path = scratch_path(self._spark, name)
        df.write.parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def release(self) -> None:
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a frame that reads it, for results that stay lazy."""
    return Staged(df, name).df
