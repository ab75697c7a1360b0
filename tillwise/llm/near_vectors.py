"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest known neighbours. First lists
come from cells: vectors of one label on the same side of some random planes.
A label has as many planes as its own size asks for, and none if it fits in one
block. Cells are drawn anew until any two linked vectors, whatever else the
table holds, have shared one with a probability of at least ``RECALL``. Descent
then compares the neighbours of every vector with each other, because a
neighbour's neighbour is likely to be one too.

Equal vectors are one point throughout, with a count. A list full of links is
saturated: its point may have more partners than the list can hold. Such lists
are enlarged by the whole component found so far and filled again with points
outside it, until none is full of links. In the end each component is compared
in blocks, which counts all links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.components import label_components
from tillwise.llm.search import matrix, usable
from tillwise.llm.staging import stage

COSINE = 0.98
NEIGHBOURS = 10
CELL_ROWS = 400
BLOCK_ROWS = 1_000
#: The least probability that two vectors just similar enough to be linked share a cell in some draw.
RECALL = 0.99


def unit_rows(vectors: pa.Array) -> np.ndarray:
    rows = matrix(vectors)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_cells(normals: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = matrix(batch.column("vector")) @ normals.T > 0
                sides &= np.arange(len(normals)) < batch.column("planes").to_numpy()[:, None]
                cell = sides @ (1 << np.arange(len(normals), dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in ("vec_id", "label", "component", "vector")], pa.array(cell, pa.int64())],
                    ["vec_id", "label", "component", "vector", "cell"])
    return run


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "cosine": pa.array(cosine, pa.float64())})


def _nearest_in_cell(cell: pa.Table) -> pa.Table:
    """The nearest neighbours of each vector among those of its cell that belong to other components."""
    ids, component = cell.column("vec_id").to_numpy(), cell.column("component").to_numpy()
    rows = unit_rows(cell.column("vector").combine_chunks())
    cosine = rows @ rows.T
    cosine[component[:, None] == component] = -2
    k = min(NEIGHBOURS, len(ids))
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    cosine = np.take_along_axis(cosine, near, axis=1).ravel()
    other = cosine > -2
    return _edges(np.repeat(ids, k)[other], ids[near].ravel()[other], cosine[other])


def _compare_neighbours(group: pa.Table) -> pa.Table:
    """For some centres, the best new pairs among each centre's neighbours."""
    group = group.sort_by("centre")
    centre, ids, component = (group.column(c).to_numpy() for c in ("centre", "vec_id", "component"))
    rows = unit_rows(group.column("vector").combine_chunks())
    found = [(ids[:0], ids[:0], np.zeros(0))]
    for members in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(centre)) + 1):
        cosine = rows[members] @ rows[members].T
        cosine[component[members, None] == component[members]] = -2
        best, most = cosine.argmax(1), cosine.max(1)
        other = most > -2
        found.append((ids[members][other], ids[members[best]][other], most[other]))
    return _edges(*[np.concatenate(x) for x in zip(*found, strict=True)])


def nearest_known(edges: DataFrame) -> DataFrame:
    """(a, b, cosine): the nearest known neighbours of each vector a."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    once = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))  # its last digits depend on the cell
    return once.withColumn("rank", rank).filter(F.col("rank") <= NEIGHBOURS).drop("rank")


def _link_counts(threshold: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"point": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        a, b = (unit_rows(t.column("vector").combine_chunks()) for t in (left, right))
        ids = left.column("point").to_numpy()
        links = (a @ b.T >= threshold) & (ids[:, None] != right.column("point").to_numpy())
        return pa.table({"point": ids, "links": links @ right.column("copies").to_numpy()})
    return run


def nearest_outside(points: DataFrame, threshold: float, rng: np.random.Generator) -> DataFrame:
    """(a, b, cosine): the nearest neighbours of each point within its label but outside its component.

    ``points`` has vec_id, label, component and vector. Of two points that are
    linked, at least one lists the other, unless both lists are full of links or
    the two shared no cell.
    """
    size = F.col("size")
    together = F.pow(F.lit(1 - math.acos(threshold) / math.pi), "planes")
    labels = (points.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
              .withColumn("planes", F.when(size <= BLOCK_ROWS, 0).otherwise(F.ceil(F.log2(size / CELL_ROWS))).cast("int"))
              # The logarithm of zero is null: one draw is enough where all linked vectors share a cell.
              .withColumn("draws", F.coalesce(F.ceil(math.log(1 - RECALL) / F.log(1 - together)), F.lit(1)).cast("int")))
    points = stage(points.join(labels, "label"), "points")
    most = points.agg(F.max("planes"), F.max("draws"), F.max(F.size("vector")), F.count(F.lit(1))).first()
    planes, draws, width, rows = most
    schema = f"vec_id long, label long, component long, vector {points.schema['vector'].dataType.simpleString()}, cell long"
    known = None
    for draw in range(draws):
        celled = points.filter(F.col("draws") > draw).mapInArrow(_with_cells(rng.standard_normal((planes, width))), schema)
        # A crowded cell is compared in pairs of blocks.
        blocks = celled.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
        dealt = (celled.join(blocks, ["label", "cell"])
                 .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        near = (dealt.groupBy("label", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
                .applyInArrow(_nearest_in_cell, "a long, b long, cosine double"))
        known = near if known is None else known.union(near)
        if draw % 2 or draw == draws - 1:
            known = stage(nearest_known(known), "neighbours")
    around = known.select(F.col("a").alias("centre"), F.col("b").alias("vec_id")).union(
        nearest_known(known.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")).select("a", "b"))
    around = around.union(known.select("a", "a")).distinct().join(points, "vec_id").select(
        "centre", "vec_id", "component", "vector")
    # Neighbours in all share a label, since cells do.
    spread = F.pmod(F.xxhash64("centre"), F.lit(1 + rows // BLOCK_ROWS))
    new = around.groupBy(spread.alias("group")).applyInArrow(_compare_neighbours, "a long, b long, cosine double")
    return stage(nearest_known(known.union(new)), "neighbours")


def link_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Vectors of one label are linked when their cosine, in double precision, is
    at least ``threshold``. ``n_links`` counts a vector's direct partners,
    ``component_id`` is the smallest vec_id that links reach, and ``kept`` marks
    that vector. Null labels and unusable vectors (null, zero, with null or
    non-finite parts) link with nothing. Repeated vec_ids are returned as often
    as they occur but count once; no rows give no rows.
    """
    able = stage(vectors.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                 .select("vec_id", F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector"))
                 .dropDuplicates(["vec_id"]), "vectors")
    alone = vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    if not able.limit(1).count():
        return alone
    distinct = stage(able.groupBy("label", "vector").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies")),
                     "distinct-vectors")
    owners = able.join(distinct, ["label", "vector"]).select("vec_id", "point", "copies")
    open_, rng, links = distinct.select(F.col("point").alias("vec_id"), "label", F.col("point").alias("component"),
                                        "vector"), np.random.default_rng(23), None
    while True:
        found = nearest_outside(open_, threshold, rng).filter(F.col("cosine") >= threshold)
        links = found if links is None else links.union(found)
        components = label_components(links).select("node", F.col("label").alias("component"))
        # A link is left out only if the lists of both its ends are full. Each pass at least halves their components.
        full = found.groupBy("a").count().filter(F.col("count") == NEIGHBOURS)
        open_ = stage(distinct.join(full, F.col("point") == F.col("a")).join(components, F.col("point") == F.col("node"))
                      .select(F.col("point").alias("vec_id"), "label", "component", "vector"), "saturated")
        several = open_.groupBy("label").agg(F.min("component").alias("least"), F.max("component").alias("most"))
        open_ = open_.join(several.filter("least < most").select("label"), "label").select(*open_.columns)
        if not open_.limit(1).count():
            break
    members = distinct.join(components, F.col("point") == F.col("node")).select("point", "copies", "vector", "component")
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.select("component", F.col("own").alias("block"), every.alias("other"), "point", "vector")
    right = members.select(F.col("component").alias("component"), every.alias("block"), F.col("own").alias("other"),
                           F.col("point").alias("point"), F.col("copies").alias("copies"), F.col("vector").alias("vector"))
    keys = ["component", "block", "other"]
    counts = (left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _link_counts(threshold), "point long, links long").groupBy("point").agg(F.sum("links").alias("links")))
    counts = counts.join(components, F.col("point") == F.col("node")).select("point", "links", "component")
    found = owners.join(counts, "point", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "point").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
