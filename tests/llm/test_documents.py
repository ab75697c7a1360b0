"""Sharding, mixing, packing and quality scores of documents."""

from __future__ import annotations

import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
from helpers import words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm import mixing, packing, quality, sharding


def test_shards_are_even_and_keep_equal_texts_together(odd_docs):
    rows = sharding.shard_documents(odd_docs, 3).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 for r in rows)
    assert len({(texts[r.doc_id], r.shard) for r in rows}) == len(set(texts.values()))
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


@pytest.mark.parametrize("seed", range(4))
def test_cuts_give_the_smallest_largest_shard(spark, seed):
    sizes = np.random.default_rng(seed).integers(1, 50, 12).tolist()
    keys = [(i - 6) * 2**58 + 5 for i in range(12)]
    sized = spark.createDataFrame(list(zip(keys, sizes, strict=True)), "_key long, size long")
    cuts = sharding.shard_cuts(sized, 3)
    shards = Counter()
    for key, size in zip(keys, sizes, strict=True):
        shards[sum(key > cut for cut in cuts)] += size
    best = min(max(sum(sizes[:i]), sum(sizes[i:j]), sum(sizes[j:])) for i, j in product(range(13), repeat=2) if i <= j)
    assert max(shards.values()) == best


def test_one_very_large_group_among_many_texts_is_cut_exactly(spark):
    key = F.xxhash64("id")
    sized = spark.range(40_000).select(key.alias("_key"), F.when(F.col("id") == 7, 10**6).otherwise(F.col("id") % 50 + 1).alias("size"))
    sized = sized.localCheckpoint()
    cuts = sharding.shard_cuts(sized, 8)
    keys, sizes = np.array(sorted(sized.collect())).T
    loads = np.bincount(np.searchsorted(cuts, keys), sizes)
    assert len(loads) <= 8 and max(loads) == sharding.smallest_capacity(sizes, np.ones(len(sizes), bool), 8) == 10**6


def test_overlapping_sources_meet_their_quotas_without_needless_repeats():
    supply = {("a",): 10, ("a", "b"): 10, ("b", "c"): 10, ("c",): 10}
    taken = mixing.cheapest_flow(supply, {"a": 5, "b": 20, "c": 15})
    assert sum(taken.values()) == 40 and max(taken.values()) <= 15
    assert mixing.share_targets({"a": 1, "b": 50, None: 49}) == pytest.approx({"a": 3.0, "b": 38.8, None: 58.2})


def test_mix_takes_about_each_target(odd_docs):
    source = F.when(F.col("doc_id") % 3 > 0, (F.col("doc_id") % 3).cast("string"))
    rows = mixing.mix_documents(odd_docs, F.array(source)).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count() and all(r.size == len(words(texts[r.doc_id])) for r in rows)
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)


def test_pieces_give_back_every_documents_ids(odd_docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    docs = odd_docs.dropDuplicates(["doc_id"])
    rows = packing.pack_documents(docs, packing.load_ranks(f"{folder}/byte_bpe_50k.tiktoken"), 512).collect()
    for doc in docs.collect():
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == doc.doc_id)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
    for sequence in range(max(r.sequence_id for r in rows)):
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == 512


def test_quality_scores_separate_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    weights = quality.train_quality(docs, labels.filter(~quality.held_out(F.col("doc_id"))))
    scored = quality.score_quality(docs, weights, ["doc_id", "text"]).join(labels, "doc_id")
    rows = scored.filter(quality.held_out(F.col("doc_id"))).select("_score", "quality").collect()
    good, bad = ([r._score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(np.array(good) >= quality.THRESHOLD) > 0.98
    assert np.mean(np.array(bad) < quality.THRESHOLD) > 0.8


def test_tables_without_rows(no_docs, spark):
    assert sharding.shard_documents(no_docs).count() == 0
    assert mixing.mix_documents(no_docs, F.array(F.lit("a"))).count() == 0
    assert packing.pack_documents(no_docs, {bytes([i]): i for i in range(256)}).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(no_docs, quality.train_quality(no_docs, labels), ["doc_id", "text"]).count() == 0


def test_a_text_scores_the_same_whatever_stands_beside_it(spark):
    """Made-up texts that begin with the word with which another one ends."""
    weights = np.random.default_rng(1).standard_normal(2**quality.WEIGHT_BITS + 1)
    texts = ["spam", "spam", None, "spam", "a Spam spam", "", "spam and more", "spam"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    together = {r.doc_id: r._score for r in quality.score_quality(docs.coalesce(1), weights, ["doc_id", "text"]).collect()}
    for i in range(len(texts)):
        alone = quality.score_quality(docs.filter(F.col("doc_id") == i), weights, ["doc_id", "text"]).first()._score
        assert alone == pytest.approx(together[i], abs=1e-12)
    assert together[0] == pytest.approx(together[1]) == pytest.approx(together[3]) == pytest.approx(together[7])
