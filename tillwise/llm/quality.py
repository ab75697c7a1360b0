"""Quality classifier: hashed word n-gram logistic regression, trained online.

Features are n-grams of two word streams: the words themselves in lower case,
and their shapes. A shape keeps one mark for each run of lower-case letters,
capitals, digits or a repeated symbol, and a word equal to the one before it has
a shape of its own. Invented or rare words thus still tell shouting, symbol
noise and repetition from prose. Each n-gram is hashed to one of a fixed number
of weights, and a document's features are its n-gram frequencies.

Training follows the regularised leader (FTRL-proximal): per-weight learning
rates and an L1 term that keeps most weights at zero. Several learners each see
a share of a bounded sample; their weights are averaged. A score is one sparse
dot product over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import Words, hash_spans, mix, ngrams, slices

WEIGHT_BITS = 18
LEARNERS = 6
#: The most labelled documents that training reads.
TRAINING_ROWS = 12_000
PASSES = 2
THRESHOLD = 0.7

_SAME_AS_LAST = np.uint64(0x5851F42D4C957F2D)
_SHAPES = np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[97:123], _MARKS[65:91], _MARKS[48:58], _MARKS[128:] = 97, 65, 48, 97


def _shape_hashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    marks = _MARKS[words.data]
    kept = np.ones(len(marks), bool)
    kept[1:] = marks[1:] != marks[:-1]
    kept[words.starts] = True
    before = np.concatenate([[0], np.cumsum(kept)])
    shapes = hash_spans(_SHAPES[marks[kept]], before[words.starts], before[words.ends])
    row = words.rows()
    shapes[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])] = _SAME_AS_LAST
    return shapes


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, weight index, value) of every n-gram in the texts; a row's values of one kind add up to 1."""
    words = Words(texts, lower=True)
    hashes, row = words.hashes(), words.rows()
    shapes = _shape_hashes(Words(texts), hashes)
    share = 1.0 / np.maximum(words.counts, 1)
    rows, indexes = [], []
    for kind, (stream, n) in enumerate([(hashes, 1), (hashes, 2), (shapes, 1), (shapes, 2), (shapes, 3)]):
        grams = mix(ngrams(stream, n) + np.uint64(kind)) >> np.uint64(64 - WEIGHT_BITS)
        inside = row[: len(grams)] == row[n - 1 :]
        rows.append(row[: len(grams)][inside])
        indexes.append(grams[inside].astype(np.int64))
    row = np.concatenate(rows)
    return row, np.concatenate(indexes), share[row]


class FollowTheLeader:
    """Logistic regression with per-weight FTRL-proximal updates; weight 0 of the extra slot is the bias."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(2**WEIGHT_BITS + 1)
        self.n = np.zeros(2**WEIGHT_BITS + 1)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, index: np.ndarray, value: np.ndarray, label: int) -> None:
        weights = self.weights(index)
        error = 1 / (1 + np.exp(-np.clip(weights @ value, -35, 35))) - label
        gradient = error * value
        squares = self.n[index] + gradient**2
        self.z[index] += gradient - (np.sqrt(squares) - np.sqrt(self.n[index])) / self.alpha * weights
        self.n[index] = squares


def _train(examples: pd.DataFrame) -> pd.DataFrame:
    model = FollowTheLeader()
    examples = examples.sort_values("order")
    prepared = []
    for text in examples["text"]:
        _, index, value = document_features(pa.array([text], pa.string()))
        index, place = np.unique(index, return_inverse=True)
        value = np.bincount(place, value, len(index)) if len(index) else np.zeros(0)
        prepared.append((np.append(index, 2**WEIGHT_BITS), np.append(value, 1.0)))
    for _ in range(PASSES):
        for (index, value), label in zip(prepared, examples["quality"], strict=True):
            model.learn(index, value, label)
    weights = model.weights()
    used = np.flatnonzero(weights)
    return pd.DataFrame({"index": used, "weight": weights[used]})


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from at most ``rows`` labelled documents, chosen by a hash of their ids.

    Only labels 0 and 1 of non-null ids count. Without any labelled document all
    weights are 0 and every score is one half.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .select("doc_id", "quality", order.alias("order")).orderBy("order", "doc_id").limit(rows))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    learnt = (examples.groupBy(F.pmod("order", F.lit(LEARNERS)).alias("learner"))
              .applyInPandas(_train, "index long, weight double")
              .groupBy("index").agg((F.sum("weight") / LEARNERS).alias("weight")).collect())
    weights = np.zeros(2**WEIGHT_BITS + 1)
    for index, weight in learnt:  # at most one row per weight
        weights[index] = weight
    return weights


def _score(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, index, value = document_features(batch.column("text"))
            total = np.bincount(row, weights[index] * value, batch.num_rows) + weights[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], [*batch.schema.names, "_score"])
    return run


def score_quality(docs: DataFrame, weights: np.ndarray, columns: list[str]) -> DataFrame:
    """The given columns, the text included, with ``_score``: how likely the text is of good quality.

    Null and empty texts get the score of the bias alone. Equal texts score
    equally.
    """
    schema = docs.select(*columns).schema.add("_score", "double")
    return docs.select(*columns).mapInArrow(_score(weights.astype(np.float64)), schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))
