"""Differences between the vocabularies of sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from tillwise.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def audit(docs: list[tuple], least: int, top: int) -> list[tuple]:
    """The same report from plain counts."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for _, text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(found)
        held[lang].update(set(found))
    result = []
    for lang, names in sources.items():
        kept = [term for term, n in held[lang].items() if n >= least]
        whole = Counter()
        for name in names:
            whole.update(counts[lang, name])

        def shares(count: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 2) // total for term in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        q = shares(whole)
        for name in names:
            p = shares(counts[lang, name])
            pairs = [(other, sum(f(p[t], r[t]) for t in kept)) for other in names - {name} for r in [shares(counts[lang, other])]]
            terms = [(t, f(p[t], q[t])) for t in kept if counts[lang, name][t] and p[t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                result += [(lang, name, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(result, key=repr)


@pytest.fixture(scope="module")
def odd_sources():
    """Made-up documents: terms split by digits and marks, nulls, a source without terms, ties and repeated rows."""
    rng = random.Random(2)
    words = ["One", "one", "two3four", "é-È", "naïve", "x\x7fy", "日本", "a", "b_c", "d", "ß", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "é", None]), "x", 1)
            for i in range(150)]
    return [*rows, rows[3], rows[3], (900, None, "en", "silent", "x", 1), (901, "rare", "it", "a", "x", 1), (902, "", "it", "b", "x", 1)]


@pytest.mark.parametrize("held_rows", [50, 1_000_000])
def test_report_matches_plain_counts(spark, odd_sources, held_rows):
    docs = spark.createDataFrame(odd_sources, SCHEMA).repartition(4)
    assert rows_of(divergence.audit_sources(docs, 5, 4, held_rows=held_rows)) == audit(odd_sources, 5, 4)


def test_terms_that_share_a_digest_are_counted_apart(spark, odd_sources):
    docs = spark.createDataFrame(odd_sources, SCHEMA)
    assert rows_of(divergence.audit_sources(docs, 5, 4, F.length)) == audit(odd_sources, 5, 4)


def test_counts_beyond_64_bits_stay_exact(spark):
    share = spark.range(1).select(F.lit(3 * 10**12).alias("n"), F.lit(10**13).alias("total"), F.lit(5).alias("kept")).selectExpr(
        divergence._share("n", "total")).first()[0]
    assert share == 1 + 10**9 * (3 * 10**12 + 2) // (10**13 + 10)


def test_no_documents(spark):
    assert rows_of(divergence.audit_sources(spark.createDataFrame([], SCHEMA))) == []
