"""Idempotent per-micro-batch outputs for ``foreachBatch`` sinks.

A micro-batch that fails after writing part of its output is replayed with
the same batch id after a restart. Every output of batch ``N`` is therefore
written to its own ``<root>/<name>/batch_id=N`` folder in overwrite mode, so a
replay replaces exactly its own earlier attempt. Readers see all batches as
one table partitioned by ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Write (or replace) one batch's output."""
    writer = df.write.mode("overwrite").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(batch_path(root, name, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All batches of one output (with ``batch_id``), optionally only those before ``before``."""
    folder = f"{root.rstrip('/')}/{name}"
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(folder)
    return df if before is None else df.filter(df.batch_id < before)
