"""Merkle manifests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillwise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [None if value is None else str(value) for value in (row[0], row[1], row[2], row[3], row[4])]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some nodes and the siblings of each, from the leaf up."""
    siblings: list[list[str]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            siblings[i] += [nodes[other]] if other < len(nodes) else []
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("bits", [1, 2, 13])
def test_manifest_matches_a_tree_built_in_one_piece(spark, bits):
    """Made-up rows: trees of many sizes, a null language, null ids, repeated rows and clashing column names."""
    rows = [(i * 37 % 101, "s", lang, None if i % 9 == 0 else i, "é" * (i % 4) if i % 5 else None, "x", "y")
            for lang, count in ((None, 1), ("", 2), ("de", 3), ("en", 21), ("fr", 8), ("é", 33)) for i in range(count)]
    rows += [(None, None, "fr", None, None, "x", "y"), rows[5], rows[5]]
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["text"], bits).select(
        "*", manifest.proof_digest(F.col("witness")).alias("proof"),
        manifest.folded_root(F.col("leaf"), F.col("witness")).alias("folded")).collect()
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((row for row in rows if row[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
               for lang in langs}
    trees = {lang: tree([leaf(row) for row in members[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    wanted = [(row[0], leaf(row), trees[lang][0], root, digest(*siblings, *above[i]), row[4])
              for i, lang in enumerate(langs) for row, siblings in zip(members[lang], trees[lang][1], strict=True)]
    key = lambda row: (repr(row), )
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.text) for r in found), key=key) == sorted(wanted, key=key)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", i, "text", "", "") for i in range(40)], SCHEMA)
    changed = manifest.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang")), F.col("n_chars") + (F.col("doc_id") == 7).cast("int"),
                                   F.col("text"))
    rows = manifest.build_manifest(docs.withColumn("changed", changed), ["changed"], 3).select(
        "doc_id", (manifest.folded_root(F.col("changed"), F.col("witness")) == F.col("root")).alias("same")).collect()
    assert [row.doc_id for row in rows if not row.same] == [7]


def test_no_rows(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
