"""Both upload feeds ingested as one stream.

Spark's keyed state remembers the first copy of every upload ever seen: when it
arrived and where it lies in the feed's files. It holds no payload and runs no
Python, and a micro-batch touches only the uploads that it brings, so batches take
as long after years as on the first day. A copy counts when its upload is first seen
in its own micro-batch; the payloads of these copies alone are then read in place.
Nothing expires: an upload counts however late it arrives, and a copy never
counts again, also after a restart. Outcomes, dead letters and date-partitioned
metadata go to per-batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators import uploads as ops
from tillwise.operators.joins import join_in_place
from tillwise.session import checkpoint_root
from tillwise.streaming.batches import batch_path, read_batches, write_batch

UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("object_key", T.StringType()), T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("content_type", T.StringType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("content", T.BinaryType()),
    T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType()),
])
OUTCOME_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("outcome", T.StringType()),
                               T.StructField("reason", T.StringType())])


def first_copies(uploads: DataFrame) -> DataFrame:
    """For every upload of a stream, the earliest copy's place in the files and whether this micro-batch is its first.

    All rows of a micro-batch carry the same current time, also when it is
    replayed, so an upload is new when its first and last time are equal.
    """
    copies = ops.placed_copies(uploads).withColumn("_batch_time", F.current_timestamp())
    return (copies.groupBy("upload_id").agg(F.min("_order").alias("_first"),
                                            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"))
            .select("upload_id", "_first._file", "_first._row", "is_new"))


def process_upload_batch(firsts: DataFrame, batch_id: int, out_dir: str) -> None:
    """Judge the uploads that a micro-batch brings for the first time, and write their outputs."""
    spark = firsts.sparkSession
    new = firsts.filter("is_new").select("_file", "_row").checkpoint()
    # At most the files of this micro-batch, which Spark's file source has listed on the driver already.
    files = [row._file for row in new.select("_file").distinct().collect()]
    uploads = (ops.with_place(spark.read.schema(UPLOAD_SCHEMA).parquet(*files)) if files else
               spark.createDataFrame([], UPLOAD_SCHEMA).select("*", F.lit("").alias("_file"), F.lit(0).cast("long").alias("_row")))
    judged = ops.validate_uploads(join_in_place(uploads, new, ["_file", "_row"], "left_semi"))
    write_batch(ops.dead_letters(judged), out_dir, "dead_letters", batch_id)
    (ops.upload_metadata(judged).write.mode("overwrite").partitionBy("upload_date")
     .parquet(batch_path(out_dir, "metadata", batch_id)))
    write_batch(judged.select("upload_id", "outcome", "reason"), out_dir, "outcomes", batch_id)


def start_upload_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Stream uploads (Parquet files) from ``source_dir``, each upload_id processed once.

    Files must stay where they landed until their micro-batch is done.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (first_copies(reader.parquet(source_dir)).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_upload_batch(df, batch_id, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outcome of every upload the stream has processed so far."""
    return read_batches(spark, out_dir, "outcomes", OUTCOME_SCHEMA).drop("batch_id")
