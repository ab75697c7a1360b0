"""Removal of passages that repeat across documents."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import rows_of, without_repeats

from tillwise.llm import repeats


def removed(docs, length):
    return rows_of(repeats.remove_repeats(docs, ["doc_id"], length).select("doc_id", "_words", "_removed", "_kept"))


@pytest.mark.parametrize("length", [1, 2, 13])
def test_odd_documents_match_brute_force(odd_docs, length):
    docs = [(row.doc_id, row.text) for row in odd_docs.collect()]
    assert removed(odd_docs, length) == without_repeats(docs, length)


def test_stored_documents_match_brute_force_with_small_groups(small_docs, monkeypatch):
    monkeypatch.setattr(repeats.PrefixPlan.__init__, "__defaults__", (300,))
    docs = [(row.doc_id, row.text) for row in small_docs.collect()]
    assert removed(small_docs, 13) == without_repeats(docs, 13)


def test_a_null_id_is_larger_than_all_others(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "b c d e"), (None, "a b c d")], "doc_id long, text string")
    assert removed(docs, 3) == [(5, 4, 0, "b c d e"), (None, 4, 3, "a"), (None, 4, 3, "a")]


def test_no_documents(no_docs):
    assert removed(no_docs, 13) == []


def test_every_suffix_has_one_group_of_limited_size():
    counts = np.zeros((repeats.PREFIX_WORDS, repeats.BUCKETS), np.int64)
    counts[0, 3], counts[0, 4], counts[1, 9], counts[1, 8], counts[2, 7], counts[2, 5] = 90, 10, 80, 10, 75, 5
    plan = repeats.PrefixPlan(counts, 20)
    assert plan.fits[0, 4] and plan.fits[1, 8] and plan.fits[2, 5] and not plan.fits[2, 7]
    assert plan.parts[7] == 4
