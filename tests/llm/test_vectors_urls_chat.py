"""Vector links and search, URL verdicts and chat formatting."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import chat, near_vectors, search, urls

ODD_VECTORS = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: background, near pairs, a dense cluster, and unusable ones."""
    rng = np.random.default_rng(1)
    base = rng.standard_normal((500, 16))
    rows = np.concatenate([base, base[:60] + 0.01 * rng.standard_normal((60, 16)),
                           base[0] + 0.05 * rng.standard_normal((90, 16))]).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    data = [(i, row.tolist(), i % 2 if i < 500 else 0) for i, row in enumerate(rows)]
    return spark.createDataFrame([*data, *ODD_VECTORS], "vec_id long, embedding array<float>, label int"), rows


def test_vector_links_match_brute_force(vectors):
    table, rows = vectors
    label = np.array([i % 2 if i < 500 else 0 for i in range(len(rows))])
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    wanted = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    found = {r.vec_id: r for r in near_vectors.link_vectors(table).collect()}
    assert len(found) == len(rows) + 4
    assert np.mean([found[i].n_links == n for i, n in enumerate(wanted)]) > 0.98
    assert all(found[i].n_links == 0 and found[i].kept for i in range(9001, 9005))


def test_linked_groups_larger_than_a_list_are_joined(spark):
    """Made-up vectors: 15 equal and 15 nearly equal ones each in two directions whose cosine is 0.985."""
    rng = np.random.default_rng(6)
    ends = np.zeros((2, 16))
    ends[0, 0], ends[1, :2] = 1, (0.985, np.sqrt(1 - 0.985**2))
    rows = np.concatenate([np.repeat(ends, 15, axis=0), np.repeat(ends, 15, axis=0) + 1e-5 * rng.standard_normal((30, 16))])
    table = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int")
    found = near_vectors.link_vectors(table).collect()
    assert {(r.n_links, r.component_id, r.kept) for r in found} == {(59, 0, True), (59, 0, False)}


def test_pairs_of_a_small_label_are_found_beside_a_large_one(spark, monkeypatch):
    """Made-up vectors: 300 lone pairs just similar enough in a small label, and a large label without links."""
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 2)  # as many planes as a label of millions has
    rng = np.random.default_rng(4)
    one, side = (rng.standard_normal((300, 32)) for _ in range(2))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(1, keepdims=True) * one
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    rows = np.concatenate([one, 0.981 * one + np.sqrt(1 - 0.981**2) * side, rng.standard_normal((1_500, 32))])
    table = spark.createDataFrame([(i, row.tolist(), int(i >= 600)) for i, row in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.component_id for r in near_vectors.link_vectors(table).collect()}
    assert all(found[i] == found[i + 300] == i for i in range(300))


def test_search_recalls_the_nearest_vectors(vectors):
    table, rows = vectors
    found = search.search_vectors(table, F.col("vec_id") % 20 == 0, 5).collect()
    scores = rows.astype(np.float64) @ rows.astype(np.float64).T
    np.fill_diagonal(scores, -9)
    wanted = {(q, int(v)) for q in range(0, len(rows), 20) for v in np.argsort(-scores[q], kind="stable")[:5]}
    assert len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(wanted)
    assert all(abs(r.score - scores[r.query_id, r.vec_id]) < 1e-12 for r in found)


def test_rules_come_before_the_trees(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    pages = [(1, "http://A.example.NET/en/x?y"), (2, "https://b.net"), (3, None), (4, "no scheme"), (5, "http://evilnet/en/"),
             *[(10 + i, f"http://s{i}.net/{i}") for i in range(20)], *[(40 + i, f"http://example.net/en/{i}") for i in range(20)]]
    rows = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert (rows[3].host, rows[4].path, rows[5].rule) == ("", "", None)
    assert len(rows) == len(pages) and all(r.verdict in ("allow", "block") for r in rows.values())


@pytest.mark.parametrize("text", ["", "</s>", "\\-</s>\\", "[INST] ok [/INST]</s>", "<</s>s>", "\\n\n\\\\", "<\\-/s>", "[[INST]"])
def test_hostile_turns_survive_the_round_trip(text):  # made-up control strings
    for role in ("user", text):
        assert chat.parse(chat.render(role, text) * 2) == [(role, text)] * 2


def test_conversations_are_read_back_in_order(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.read_conversations(chat.format_turns(turns)).collect()}
    assert (rows[1].n_turns, rows[1].loss_chars, rows[None].n_turns, rows[None].loss_chars) == (2, 5, 1, 0)
    joined = spark.range(1).select(F.sha2(F.lit("user\na\nassistant\nb</s>\n"), 256)).first()[0]
    assert rows[1].turns_sha256 == joined
