"""Documents shared by the tests of this folder."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, size string, _key string, score string"


@pytest.fixture(scope="session")
def small_docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, shared passages, near copies, nulls, odd spaces, a very long text, clashing columns."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("abcdefghijkl") + rng.choice("aeiouy") * rng.randint(1, 3) for _ in range(n))
    passage, base = prose(60), prose(200).split(" ")
    texts = [None, "", " \t\n ", "one", "One", "two words", "É è ê ü", passage, f"{prose(30)}\n{passage}\x0b{prose(9)}",
             passage + " " + passage, "same " * 50, "SAME " * 40, prose(60_000), *[f"{prose(20)} {passage}" for _ in range(20)]]
    texts += ["a copy of one text that several documents hold in full, word for word, to the end"] * 30
    for _ in range(60):
        words = base[:]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = prose(1)
        texts.append(" ".join(words))
    rows = [(i * 7 % 1009, text, "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], rows[8]], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
