"""The operators applied to a folder of tables, with the settings used in production.

Each function takes (spark, tables_dir), reads whole tables and returns one
small row per document, vector, page, piece or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import divergence, jaccard, manifest, mixing, packing, quality, repeats, search, sharding, urls
from tillwise.llm.near_vectors import link_vectors
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.session import scratch_path

#: Verdicts for hosts and the paths below them; all other URLs are judged by their features.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a digest of the rest."""
    kept = repeats.remove_repeats(read(spark, tables_dir, "documents"), ["doc_id"])
    return kept.select("doc_id", F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed"),
                       F.sha2("_kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.shard_documents(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from three in four of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").filter(~quality.held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, quality.train_quality(docs, labels), ["doc_id", "text"])
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mix_documents(docs, F.array("source")).drop("_key", "sources")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that every vector belongs to."""
    return link_vectors(read(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return search.search_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return urls.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return jaccard.link_documents(read(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in the training sequences, with a checksum of the ids."""
    path = ranks_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), packing.load_ranks(path))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in the written files, with a checksum of the ids read back."""
    path = tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    files = write_token_files(read(spark, tables_dir, "documents"), path, scratch_path(spark, "tokens"), end_id=2)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest entry of every document, and whether it still verifies after a change to one in seven.

    The change adds 1 to n_chars where a checksum of the id is divisible by 7, to
    show that the manifest tells changed rows from untouched ones.
    """
    docs = read(spark, tables_dir, "documents")
    grown = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    changed = [F.col("n_chars").cast("decimal(20, 0)") + grown if c == "n_chars" else F.col(c) for c in manifest.COLUMNS]
    entries = manifest.build_manifest(docs.withColumn("found", manifest.leaf_digest(*changed)), ["found"])
    return (entries.withColumn("folded_root", manifest.folded_root(F.col("found"), F.col("witness")))
            .select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("witness")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every source's vocabulary differs from the other sources of its language, and by which terms."""
    return divergence.audit_sources(read(spark, tables_dir, "documents"))
