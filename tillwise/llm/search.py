"""Approximate nearest neighbours with balanced posting lists.

A bounded sample gives the centroids. Every vector goes to its nearest lists: to
more than one when it lies near a boundary, so that searches need few lists.
Queries find their lists by walking a small graph over the centroids, which fits
in memory, and keep only lists whose distance is close to that of the nearest.
Long lists are cut into blocks of rows, so no list has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.staging import stage

#: The most vectors that centroids are fitted on.
SAMPLE_ROWS = 20_000
CENTROIDS = 64
#: Lists a vector is stored in, and lists a query reads, at most.
COPIES, PROBES = 2, 28
#: Lists count as near when their squared distance is within this factor of the nearest one's.
STORE_RATIO, PROBE_RATIO = 1.1, 4.0
BLOCK_ROWS = 4_000


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not all zero, and free of null and non-finite parts."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means whose crowded centroids are pushed away from, so that lists come out of similar length."""
    rng = np.random.default_rng(11)
    count = min(count, len(sample))
    centroids = sample[rng.choice(len(sample), count, replace=False)].copy()
    burden = np.zeros(count)
    for _ in range(rounds):
        distance = (centroids**2).sum(1) - 2 * sample @ centroids.T
        nearest = (distance + burden).argmin(1)
        filled = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids[filled > 0] = sums[filled > 0] / filled[filled > 0, None]
        burden += 0.02 * distance.std() * (filled / filled.mean() - 1)
    return centroids


class CentroidGraph:
    """Centroids linked to their nearest ones, searched best first from a few entries."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids, self.norms = centroids, (centroids**2).sum(1)
        between = self.norms - 2 * centroids @ centroids.T
        self.links = np.argsort(between, axis=1)[:, : degree + 1]
        self.entries = np.arange(0, len(centroids), max(1, len(centroids) // 16))

    def nearest(self, vectors: np.ndarray, count: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, centroid) pairs: at most ``count`` near centroids a row, pruned by the distance ratio."""
        size = len(self.centroids)
        count = min(count, size)
        known = np.full((len(vectors), size), np.inf)
        tried = np.zeros((len(vectors), size), bool)
        rows = np.arange(len(vectors))[:, None]
        own = (vectors**2).sum(1)[:, None]
        known[:, self.entries] = own + self.norms[self.entries] - 2 * vectors @ self.centroids[self.entries].T
        while True:
            # Expand the nearest untried centroids among the best found so far.
            best = np.argpartition(known, count - 1, axis=1)[:, :count]
            open_ = np.where(tried[rows, best], np.inf, known[rows, best])
            next_ = np.take_along_axis(best, np.argsort(open_, axis=1)[:, :4], axis=1)
            active = np.isfinite(np.sort(open_, axis=1)[:, 0])
            if not active.any():
                break
            tried[rows[active], next_[active]] = True
            reached = self.links[next_[active]].reshape(int(active.sum()), -1)
            distance = (own[active] + self.norms[reached]
                        - 2 * np.einsum("qd,qkd->qk", vectors[active], self.centroids[reached]))
            known[rows[active], reached] = distance
        least = np.maximum(known.min(1, keepdims=True), 1e-12)
        near = np.take_along_axis(known, best, axis=1) <= ratio * least
        return np.nonzero(near)[0], best[near]


def _assign(graph: CentroidGraph, count: int, ratio: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1_000):
                batch = whole.slice(at, 1_000)
                row, lists = graph.nearest(matrix(batch.column("vector")), count, ratio)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(row)), batch.column("vector").take(pa.array(row)),
                     pa.array(lists.astype(np.int32))], ["vec_id", "vector", "list"])
    return run


def _best_in_block(k: int) -> Callable:
    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        queries, stored = queries.combine_chunks(), stored.combine_chunks().sort_by("vec_id")
        ids, query_ids = (t.column("vec_id").to_numpy() for t in (stored, queries))
        if len(ids) and len(query_ids):
            vectors, asked = (matrix(t.column("vector").combine_chunks()) for t in (stored, queries))
        rows, columns, best = [], [], []
        for at in range(0, len(query_ids) if len(ids) else 0, 500):
            scores = asked[at : at + 500] @ vectors.T
            scores[query_ids[at : at + 500, None] == ids] = -np.inf
            if len(ids) > k:  # what is below the k-th best score can't be among the nearest
                scores[scores < -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]] = -np.inf
            row, column = np.nonzero(np.isfinite(scores))
            rows.append(query_ids[at + row])
            columns.append(ids[column])
            best.append(scores[row, column])
        joined = [np.concatenate(x) if x else np.zeros(0) for x in (rows, columns, best)]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(x, t) for x, t in zip(joined, kinds, strict=True)],
                        names=["query_id", "vec_id", "score"])
    return run


def _dealt(rows: DataFrame, own: str, other: str, blocks: DataFrame) -> DataFrame:
    """Put each row in one block of its own side and repeat it for every block of the other side."""
    return (rows.join(F.broadcast(blocks), "list")
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .select("vec_id", "vector", "list", "block", "query_block"))


def search_vectors(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and embedding; ``queries`` marks the rows to search
    for. Nearness is the inner product in double precision; ties go to the
    smaller vec_id. Unusable vectors (null, zero, with null or non-finite parts)
    neither search nor are found. A table too short to leave lists out is read
    whole, so fewer candidates than ``k`` are all returned. Repeated ids count
    once; no rows give no rows.
    """
    vectors = stage(vectors.select("vec_id", F.col("embedding").alias("vector"), queries.alias("_query"))
                    .filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["vec_id"]), "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    if not sample.num_rows:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                              F.lit(0.0).alias("score"))
    graph = CentroidGraph(balanced_centroids(matrix(sample.column("vector").combine_chunks()), CENTROIDS))
    kind = vectors.schema["vector"].dataType.simpleString()
    schema = f"vec_id long, vector {kind}, list int"
    all_lists = sample.num_rows < 4 * CENTROIDS * k
    stored = stage(vectors.select("vec_id", "vector").mapInArrow(_assign(graph, COPIES, STORE_RATIO), schema), "lists")
    asked = stage(vectors.filter("_query").select("vec_id", "vector").mapInArrow(
        _assign(graph, CENTROIDS if all_lists else PROBES, np.inf if all_lists else PROBE_RATIO), schema), "probes")

    def blocks(rows: DataFrame, name: str) -> DataFrame:  # one row per centroid
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    sizes = blocks(stored, "blocks").join(blocks(asked, "query_blocks"), "list")
    keys = ["list", "block", "query_block"]
    found = (_dealt(asked, "query_block", "block", sizes).groupBy(*keys)
             .cogroup(_dealt(stored, "block", "query_block", sizes).groupBy(*keys))
             .applyInArrow(_best_in_block(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
