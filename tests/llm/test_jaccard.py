"""Groups of documents whose shingle sets are similar."""

from __future__ import annotations

import pyarrow as pa
import pytest
from helpers import linked, rows_of

from tillwise.llm import jaccard
from tillwise.llm.shingle_sets import SHELLS, ShingleSets, block_keys


def test_odd_documents_match_brute_force(odd_docs):
    docs = sorted({(row.doc_id, row.text) for row in odd_docs.collect()}, key=repr)
    assert sorted(set(rows_of(jaccard.link_documents(odd_docs))), key=repr) == linked(docs, 85)


def test_looser_links_match_brute_force(small_docs, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_KEYS", 5_000)
    docs = [(row.doc_id, row.text) for row in small_docs.collect()]
    assert rows_of(jaccard.link_documents(small_docs, 80)) == linked(docs, 80)


def test_longer_shingles_match_brute_force(odd_docs):
    docs = sorted({(row.doc_id, row.text) for row in odd_docs.collect()}, key=repr)
    assert sorted(set(rows_of(jaccard.link_documents(odd_docs, 80, 5))), key=repr) == linked(docs, 80, 5)


def test_no_documents(no_docs):
    assert rows_of(jaccard.link_documents(no_docs)) == []


@pytest.mark.parametrize("alike", [80, 82, 84, 85, 90])
def test_long_texts_need_few_keys(alike):
    sizes = [alike * int(start) // 100 + 1 for start in SHELLS[8:24]]  # the least that reach into the next shell
    sets = ShingleSets(pa.array([" ".join(f"w{i}" for i in range(size + 4)) for size in sizes]), 5)
    assert len(block_keys(sets, alike)[0]) < 2 * sum(sizes)
