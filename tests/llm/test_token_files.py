"""Binary files of token ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillwise.llm import token_files as tf


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def wanted_ids(path: str, text: str | None) -> list[int]:
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1_003, dtype=np.uint64)
    packed = tf.pack_ids(ids, bits)
    assert len(packed) == 126 * bits  # 1,003 ids fill 126 rows of eight
    assert tf.unpack_ids(packed, bits)[:1_003].tolist() == ids.tolist()


def test_texts_encoded_in_pieces_have_the_tokenizers_own_ids(tokenizer_path, monkeypatch):
    """Made-up texts from parts that the tokenizer treats specially."""
    monkeypatch.setattr(tf, "KNOWN_PIECES", 500)
    rng = random.Random(5)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", " ", "　", "'s", "'", "<|endoftext|>", "9", "!!", "日本", "\x1c", "\x85", ""]
    texts = [None, "", *["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4_000)]]
    encoder, tokenizer = tf.TextEncoder(open(tokenizer_path).read(), 2), Tokenizer.from_file(tokenizer_path)
    for start in range(0, len(texts), 1_000):
        some = texts[start : start + 1_000]
        ids, lengths = encoder.encode(pa.array(["not encoded", *some])[1:])
        found = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert found == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in some]


def test_texts_of_other_tokenizers_are_encoded_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, lengths = tf.TextEncoder(open(path).read(), 2).encode(pa.array(["Two  words", "", "two"]))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        wanted_ids(path, text) for text in ("Two  words", "", "two")]


def test_files_hold_all_documents_in_order(odd_docs, spark, scratch, tokenizer_path):
    files = tf.write_token_files(odd_docs, tokenizer_path, f"file:{scratch}", 2, file_ids=3_000)
    rows = sorted(tf.read_token_files(spark, files).collect(), key=lambda row: row.start)
    docs = sorted(((row.doc_id, row.text) for row in odd_docs.collect()), key=lambda row: row[0])
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert files.count() > 1 and [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
    assert [row.start for row in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    for row, (_, text) in zip(rows, docs, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row.n_tokens == len(ids) and np.frombuffer(row.ids, "<u4").tolist() == ids


def test_one_document_is_read_alone(odd_docs, scratch, tokenizer_path):
    path = tf.write_token_files(odd_docs, tokenizer_path, scratch, 2).first().path
    file = tf.TokenFile(path)
    texts = {row.doc_id: row.text for row in odd_docs.collect()}
    for row in range(0, len(file.documents), 9):
        ids = wanted_ids(tokenizer_path, texts[file.documents["doc_id"][row].as_py()])
        assert file.ids(row).tolist() == ids
        assert file.ids(row, 3, 12).tolist() == ids[3:12]


def test_no_documents_and_ids_that_are_null(no_docs, spark, scratch, tokenizer_path):
    assert tf.read_token_files(spark, tf.write_token_files(no_docs, tokenizer_path, scratch, 2)).count() == 0
    docs = spark.createDataFrame([(5, "b"), (None, "a"), (None, None)], "doc_id long, text string")
    rows = tf.read_token_files(spark, tf.write_token_files(docs, tokenizer_path, scratch, 2)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, 5] and sum(row.n_tokens for row in rows) == 5


def test_a_cut_file_is_refused(scratch):
    with open(f"{scratch}/cut", "wb") as file:
        file.write(bytes(40))
    with pytest.raises(ValueError, match="not a complete file"):
        tf.TokenFile(f"{scratch}/cut")
