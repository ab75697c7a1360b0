"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_a_document_with_a_fifth_added_is_a_near_copy(spark):
    words = [f"w{i}" for i in range(1_200)]
    docs = spark.createDataFrame([(1, " ".join(words[:1_000])), (2, " ".join(words)), (3, "another text of a few words")],
                                 "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == {1, 3}


def test_different_texts_with_one_id_both_stay(spark):
    texts = ["a first text that is like no other", "quite another story told in other words"]
    docs = spark.createDataFrame([(7, texts[0]), (7, texts[1]), (7, texts[1]), (5, None), (9, texts[0])], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(7, texts[0]), (7, texts[1])]


def test_passages_are_cut_and_untouched_texts_keep_their_layout(spark):
    """Made-up documents that share a passage, with columns of the names that the stage might use itself."""
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, f"first\n{passage}", "a", 1), (2, f"second  {passage}", "b", 2), (3, passage, "c", 3), (4, "line one\n\tline two", "d", 4),
            (5, None, "e", 5), (6, "", "f", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string, n_chars int")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [(1, f"first\n{passage}", "a", len(passage) + 6), (2, "second", "b", 6),
                                                 (4, "line one\n\tline two", "d", 18)]
    assert corpus_pipeline.cut_repeated_passages(spark, docs.limit(0), "").count() == 0


def test_mix_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 4), "s" if i % 3 else None) for i in range(60)] + [(0, "w ", None)],
                                 "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(row) for row in mixed.collect()} <= {tuple(row) for row in docs.collect()}
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0
