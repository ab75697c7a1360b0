"""Application drops processed as a file stream.

The stream carries the paths of arriving files, not their rows. Spark's keyed
state remembers the names of all files, so a name is passed on once, and a
micro-batch takes as long after years as on the first day. Each micro-batch reads its new
files with their columns bound by each file's own header, and writes the batch's
records, accepted and rejected CSVs and gate verdict to its own folders. The gate judges the
files that landed within one UTC hour together, also when the stream catches up
on many hours at once. Since files are known by name, an hour with only new files
without rows still gets its (failed) verdict, while a file that merely lands
again changes none. Counts are recorded inside the batch and failures raised
afterwards, so a failing batch is committed once rather than replayed forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators import applications as ops
from tillwise.sources.csv_drops import _as_text, read_applications
from tillwise.streaming.batches import read_batches, write_batch

# Spark's binary file source; only the path is selected, so no content is read.
ARRIVAL_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LISTING_TASKS = 32
RECORD_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("membership_id", T.StringType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("date_of_birth", T.StringType()), T.StructField("mobile_no", T.StringType()),
    T.StructField("above_18", T.BooleanType()), T.StructField("accepted", T.BooleanType()),
])
COUNT_SCHEMA = T.StructType([T.StructField("batch_hour", T.TimestampType()),
                             T.StructField("successful", T.LongType()),
                             T.StructField("unsuccessful", T.LongType())])


def process_drop_batch(batch: DataFrame, batch_id: int, out_dir: str, multiline: bool = True) -> None:
    """Clean one micro-batch of new drop files (path, source_file, landed_at) and record its outputs and counts."""
    spark = batch.sparkSession
    # At most files_per_batch paths, which Spark's file source has listed on the driver already.
    fresh = batch.collect()
    if not fresh:  # only files that landed again
        return
    records = ops.clean_applications(read_applications(spark, [row.path for row in fresh], multiline))
    write_batch(records, out_dir, "records", batch_id)
    stored = spark.read.parquet(f"{out_dir}/records/batch_id={batch_id}")
    accepted, rejected = ops.route_applications(stored)
    write_batch(_as_text(accepted), out_dir, "successful", batch_id, fmt="csv", header=True)
    write_batch(_as_text(rejected), out_dir, "unsuccessful", batch_id, fmt="csv", header=True)
    landed = spark.createDataFrame([(row.source_file, row.landed_at) for row in fresh],
                                   "source_file string, landed_at timestamp")
    counts = (landed.join(stored.groupBy("source_file").agg(F.count_if("accepted").alias("ok"),
                                                            F.count_if(~F.col("accepted")).alias("bad")),
                          "source_file", "left")
              .groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("landed_at") / 3600) * 3600).alias("batch_hour"))
              .agg(F.coalesce(F.sum("ok"), F.lit(0)).alias("successful"),
                   F.coalesce(F.sum("bad"), F.lit(0)).alias("unsuccessful")))
    write_batch(counts, out_dir, "counts", batch_id)


def start_application_stream(spark: SparkSession, drop_dir: str, out_dir: str, checkpoint: str,
                             files_per_batch: int = 1000, available_now: bool = True,
                             interval: str = "1 hour", multiline: bool = True) -> StreamingQuery:
    """Start the drop-folder stream; with ``available_now`` it stops once the folder is drained.

    ``multiline`` allows quoted line breaks inside values; such files are read
    whole by one task, while without it large files are split. The session is
    set to look up the files of a micro-batch with few tasks: by default Spark
    starts one per file, and their reports to its driver outweigh the look-ups.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
    arrivals = (spark.readStream.format("binaryFile").schema(ARRIVAL_SCHEMA)
                .option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", files_per_batch).load(drop_dir)
                .select("path", F.substring_index("path", "/", -1).alias("source_file"),
                        F.col("modificationTime").alias("landed_at"))
                .dropDuplicates(["source_file"]))
    writer = (arrivals.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_drop_batch(df, batch_id, out_dir, multiline=multiline)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every cleaned record the stream has produced so far."""
    return read_batches(spark, out_dir, "records", RECORD_SCHEMA).drop("batch_id")


def gate_verdicts(spark: SparkSession, out_dir: str, min_share: float = ops.MIN_ACCEPTED_SHARE) -> DataFrame:
    """batch_hour, successful, unsuccessful and passed of every hour in which a new file landed."""
    counts = read_batches(spark, out_dir, "counts", COUNT_SCHEMA)
    return (counts.groupBy("batch_hour").agg(F.sum("successful").alias("successful"),
                                             F.sum("unsuccessful").alias("unsuccessful"))
            .withColumn("passed", ops.gate_passes(F.col("successful"), F.col("unsuccessful"), min_share)))


def check_verdicts(spark: SparkSession, out_dir: str) -> None:
    """Raise :class:`QualityGateError` naming every hour that failed the gate."""
    failed = [str(r.batch_hour) for r in gate_verdicts(spark, out_dir).filter("NOT passed").orderBy("batch_hour").collect()]
    if failed:
        raise ops.QualityGateError(f"the files of {', '.join(failed)} failed the quality gate")
