"""Staged basket rows loaded as a stream, amending baskets when late lines arrive.

Each micro-batch appends its rows to a staged log partitioned by basket date,
then re-judges only the baskets it touched, from every staged row of those
baskets so far, with the same rules as the batch load. Rows arrive at most
days after their basket, so a batch touches few basket dates and the history
read is pruned to those partitions. A basket's transaction id is issued once, the
first time it loads, and kept in an id registry, so later amendments keep it.
Every batch records each touched basket's state (loaded, refused or no
loadable line) with its header, lines and quarantined rows; the current view
takes, per basket, the record of the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.time import utc_date
from tillwise.operators import baskets as ops
from tillwise.operators.keys import assign_consecutive_ids
from tillwise.streaming.batches import batch_path, path_exists, read_batches, write_batch

KEY = ops.BASKET_KEY
STAGED_SCHEMA = T.StructType([
    T.StructField("membership_id", T.StringType()), T.StructField("basket_ts", T.TimestampType()),
    T.StructField("item_name", T.StringType()), T.StructField("manufacturer_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("received_at", T.TimestampType()),
])
STAGED_HISTORY_SCHEMA = T.StructType([*STAGED_SCHEMA.fields, T.StructField("batch_id", T.LongType()),
                                      T.StructField("basket_date", T.DateType())])
ID_SCHEMA = T.StructType([T.StructField("membership_id", T.StringType()),
                          T.StructField("basket_ts", T.TimestampType()),
                          T.StructField("transaction_id", T.LongType())])
ID_HISTORY_SCHEMA = T.StructType([*ID_SCHEMA.fields, T.StructField("batch_id", T.LongType()),
                                  T.StructField("basket_date", T.DateType())])
HIGH_SCHEMA = T.StructType([T.StructField("high", T.LongType())])
HEADER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("membership_id", T.StringType()),
    T.StructField("basket_ts", T.TimestampType()), T.StructField("member_id", T.LongType()),
    T.StructField("total_price", T.DecimalType(14, 2)), T.StructField("total_weight_kg", T.DecimalType(12, 3)),
    T.StructField("status", T.StringType()), T.StructField("completed_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])
LINE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("membership_id", T.StringType()),
    T.StructField("basket_ts", T.TimestampType()), T.StructField("item_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("unit_weight_kg", T.DecimalType(8, 3)),
])


def process_basket_batch(batch: DataFrame, batch_id: int, members: DataFrame, catalogue: DataFrame,
                         first_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    staged = batch.select(*STAGED_SCHEMA.names).withColumn("basket_date", utc_date("basket_ts"))
    # Rows are gathered by date before they are written, or every task would add a small file to every date.
    (staged.hint("rebalance", "basket_date").write.mode("overwrite").partitionBy("basket_date")
     .parquet(batch_path(out_dir, "staged", batch_id)))
    touched = spark.read.parquet(batch_path(out_dir, "staged", batch_id)).select(*KEY).distinct().persist()
    dates = [r[0] for r in touched.select(utc_date("basket_ts")).distinct().collect()]
    history = (spark.read.schema(STAGED_HISTORY_SCHEMA).parquet(f"{out_dir}/staged")
               .filter((F.col("batch_id") <= batch_id) & F.col("basket_date").isin(dates)))
    # Matched rows and verdicts feed all outputs of the batch, so each is worked out once and kept until its end.
    rows = ops.match_items(history.join(touched, KEY, "left_semi"), catalogue).persist()
    verdicts = ops.judge_baskets(rows, members).persist()
    loadable = ops.loadable(verdicts)

    # The id registry is partitioned by basket date like the staged log, so only
    # the touched dates are read; one high-water row per batch gives the next id.
    registry = (spark.read.schema(ID_HISTORY_SCHEMA).parquet(f"{out_dir}/ids")
                .filter(F.col("basket_date").isin(dates)) if path_exists(spark, f"{out_dir}/ids")
                else spark.createDataFrame([], ID_HISTORY_SCHEMA))
    issued = registry.filter(F.col("batch_id") < batch_id).select(*KEY, "transaction_id")
    fresh = loadable.select(*KEY).join(issued, KEY, "left_anti")
    top = read_batches(spark, out_dir, "id_high", HIGH_SCHEMA, before=batch_id).agg(F.max("high")).first()[0]
    start = max(first_id, (top or 0) + 1)
    new_ids = (assign_consecutive_ids(fresh, KEY, start, "transaction_id")
               .select(*KEY, "transaction_id", utc_date("basket_ts").alias("basket_date")))
    (new_ids.hint("rebalance", "basket_date").write.mode("overwrite").partitionBy("basket_date")
     .parquet(batch_path(out_dir, "ids", batch_id)))
    written = spark.read.schema(ID_SCHEMA).parquet(batch_path(out_dir, "ids", batch_id))
    write_batch(written.agg(F.coalesce(F.max("transaction_id"), F.lit(start - 1)).alias("high")),
                out_dir, "id_high", batch_id)

    all_ids = issued.unionByName(written.select(*KEY, "transaction_id"))
    loaded = ops.header_rows(loadable.join(all_ids, KEY)).withColumn("state", F.lit("loaded"))
    others = verdicts.filter(F.col("state") != "loaded").select(*KEY, "state")
    write_batch(loaded.unionByName(others, allowMissingColumns=True).select(*HEADER_SCHEMA.names),
                out_dir, "headers", batch_id)
    headers = (spark.read.schema(HEADER_SCHEMA).parquet(batch_path(out_dir, "headers", batch_id))
               .filter(F.col("state") == "loaded"))
    write_batch(ops.line_rows(rows, headers), out_dir, "lines", batch_id)
    write_batch(ops.refused_rows(rows, verdicts), out_dir, "quarantine", batch_id)
    for frame in (touched, rows, verdicts):
        frame.unpersist()


def start_basket_stream(spark: SparkSession, source_dir: str, members: DataFrame, catalogue: DataFrame,
                        first_id: int, out_dir: str, checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Stream staged basket rows (Parquet files); new transaction ids start at ``first_id`` or above."""
    reader = spark.readStream.schema(STAGED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_basket_batch(
                  df, batch_id, members, catalogue, first_id, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _loaded_baskets(headers: DataFrame) -> DataFrame:
    """Baskets that the last batch to touch them loaded, with that batch."""
    loaded = F.max(F.when(F.col("state") == "loaded", F.col("batch_id")))
    return (headers.groupBy(*KEY).agg(F.max("batch_id").alias("batch_id"), loaded.alias("loaded"))
            .filter(F.col("batch_id") == F.col("loaded")).drop("loaded"))


def current_headers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sale headers of every basket whose latest state is loaded."""
    headers = read_batches(spark, out_dir, "headers", HEADER_SCHEMA)
    return headers.join(_loaded_baskets(headers), [*KEY, "batch_id"], "left_semi").drop("state", "batch_id")


def current_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of every loaded basket, from the batch that last touched it."""
    baskets = _loaded_baskets(read_batches(spark, out_dir, "headers", HEADER_SCHEMA))
    return read_batches(spark, out_dir, "lines", LINE_SCHEMA).join(baskets, [*KEY, "batch_id"], "left_semi") \
        .drop("batch_id")
