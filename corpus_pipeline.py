"""Prepare a corpus for training: filter, remove copies and repeats, mix sources, pack.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written before the next stage reads it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.jaccard import link_documents
from tillwise.llm.mixing import mix_documents
from tillwise.llm.packing import load_ranks, pack_documents
from tillwise.llm.quality import THRESHOLD, held_out, score_quality, train_quality
from tillwise.llm.repeats import remove_repeats
from tillwise.llm.staging import stage


#: Texts are similar when their sets of shingles of so many words have this percentage in common.
SIMILAR_WORDS, SIMILAR_PERCENT = 5, 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train_quality(docs, labels), docs.columns)
    return scored.filter(F.col("_score") >= THRESHOLD).drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of similar texts the document with the smallest id; texts without words go."""
    docs = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")),
                             "_key": F.xxhash64("doc_id", "text")})  # rows with one id may hold different texts
    groups = (link_documents(docs.select(F.col("_key").alias("doc_id"), "text"), SIMILAR_PERCENT, SIMILAR_WORDS)
              .filter("n_shingles > 0").select(F.col("doc_id").alias("_key"), F.col("component_id").alias("_group")).distinct())
    first = (docs.select("_id", "_key").join(groups, "_key").groupBy("_group")
             .agg(F.min(F.struct("_id", "_key")).alias("_first")).select("_first._key"))
    return docs.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_id", "_key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; untouched texts keep their layout."""
    columns = [c for c in docs.columns if c != "text"]
    cut = remove_repeats(docs, columns, keep_layout=True).filter("_words > _removed").withColumnRenamed("_kept", "text")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_documents(docs, F.array("source")).filter("taken > 0").select(
        "_key", F.expr("int(taken div size)").alias("_times")).dropDuplicates(["_key"])
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(mixed, "_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids cut into training sequences."""
    return pack_documents(docs, load_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
