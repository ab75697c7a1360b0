"""Logistics completion messages applied as a stream.

Each micro-batch screens its messages against the policy and for a
completion time, and appends the passing ones to a message log and the rest
to a quarantine, both in per-batch folders so a replayed batch replaces its
own output. A micro-batch never touches the sales table, so its cost follows
the batch, not the table. The current purchases table is the stored purchases
with, per sale, the logged message received last applied (messages of unknown
sales match nothing): the same rule as the batch update, so the result does
not depend on trigger size, arrival order or restarts. Messages naming
unknown sales are added to the quarantine when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import functions as F

from tillwise.operators.changes import apply_latest_completions, screen_completions
from tillwise.streaming.batches import read_batches, write_batch

COMPLETION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("completed_at", T.TimestampType()),
    T.StructField("reported_by", T.StringType()), T.StructField("received_at", T.TimestampType()),
])


def process_completion_batch(batch: DataFrame, batch_id: int, role_members: DataFrame, grants: DataFrame,
                             out_dir: str) -> None:
    screened = screen_completions(batch, role_members, grants).persist()
    write_batch(screened.filter("reason IS NULL").drop("reason"), out_dir, "log", batch_id)
    write_batch(screened.filter("reason IS NOT NULL"), out_dir, "quarantine", batch_id)
    screened.unpersist()


def start_fulfilment_stream(spark: SparkSession, source_dir: str, role_members: DataFrame,
                            grants: DataFrame, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True,
                            interval: str = "1 minute") -> StreamingQuery:
    """Stream completion messages (Parquet files) from ``source_dir`` into the log and quarantine."""
    reader = spark.readStream.schema(COMPLETION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_completion_batch(
                  df, batch_id, role_members, grants, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_purchases(spark: SparkSession, purchases: DataFrame, out_dir: str) -> DataFrame:
    """Purchases with every counting message logged so far applied."""
    return apply_latest_completions(purchases, read_batches(spark, out_dir, "log", COMPLETION_SCHEMA))


QUARANTINE_SCHEMA = T.StructType([*COMPLETION_SCHEMA.fields, T.StructField("reason", T.StringType())])


def stream_quarantine(spark: SparkSession, purchases: DataFrame, out_dir: str) -> DataFrame:
    """Messages that did not count: screened out by a batch, or naming no known sale."""
    screened = read_batches(spark, out_dir, "quarantine", QUARANTINE_SCHEMA).drop("batch_id")
    logged = read_batches(spark, out_dir, "log", COMPLETION_SCHEMA).drop("batch_id")
    unknown = (logged.join(purchases.select("transaction_id"), "transaction_id", "left_anti")
               .withColumn("reason", F.lit("unknown_sale")))
    return screened.unionByName(unknown)
