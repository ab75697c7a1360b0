"""A Merkle manifest of a dataset: one root for all rows, and for each row the proof that it belongs.

Every row is a leaf. The leaves of a group form a binary tree in order of their id,
and the groups' roots form one more tree. Each node is the SHA-256 digest of its
children's digests as hexadecimal text, one after the other; the last node of a
level may have one child.

A task appends the digests of one aligned block one by one. Subtrees that wait for
their sibling stay open, each with the partial witnesses of its leaves; when the
sibling is complete, both sides' witnesses gain the other's root. The roots of all
blocks are then appended in the same way, in blocks of their own, and extend the
witnesses below them until one root is left. No task holds more than one block,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.llm.staging import stage

#: A block holds 2**BLOCK_BITS digests.
BLOCK_BITS = 13
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
_WITNESS = "array<struct<before: binary, after: binary>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of some values: each as ``-`` if null, else its UTF-8 length, a colon and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*(F.coalesce(part, F.lit("-")) for part in parts)), 256)


def proof_digest(witness: Column) -> Column:
    """One digest over all siblings of a witness, from the leaf up."""
    steps = F.transform(witness, lambda s: F.concat_ws("", F.lower(F.hex(s["before"])), F.lower(F.hex(s["after"]))))
    return F.sha2(F.concat_ws("", steps), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with this witness; it differs from the manifest's if the row was changed."""
    return F.aggregate(witness, leaf, lambda node, s: F.sha2(
        F.concat_ws("", F.lower(F.hex(s["before"])), node, F.lower(F.hex(s["after"]))), 256))


def _hash(*nodes: bytes) -> bytes:
    return sha256("".join(node.hex() for node in nodes).encode()).digest()


def _append_block(bits: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        rows, size = block.num_rows, block["size"][0].as_py()
        siblings = np.zeros((rows, bits, 2, 32), np.uint8)
        known = np.zeros((rows, bits, 2), bool)
        subtrees: list[tuple[int, int, bytes]] = []  # height, first row and root of those that wait for a sibling

        def join_siblings(end: int) -> None:
            while len(subtrees) > 1 and subtrees[-1][0] == subtrees[-2][0]:
                (height, left, a), (_, right, b) = subtrees[-2:]
                siblings[left:right, height, 1], known[left:right, height, 1] = np.frombuffer(b, np.uint8), True
                siblings[right:end, height, 0], known[right:end, height, 0] = np.frombuffer(a, np.uint8), True
                subtrees[-2:] = [(height + 1, left, _hash(a, b))]

        for row, digest in enumerate(block["digest"].to_pylist()):
            subtrees.append((0, row, digest))
            join_siblings(row + 1)
        # The last nodes of a tree have no sibling to wait for; a block of a larger tree always ends at full height.
        while len(subtrees) > 1 or (size > 2**bits and subtrees[0][0] < bits):
            height, first, digest = subtrees[-1]
            subtrees[-1] = (height + 1, first, _hash(digest))
            join_siblings(rows)

        height, _, root = subtrees[0]
        left, right = (pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(32), rows * height,
            [pa.py_buffer(np.packbits(known[:, :height, side], bitorder="little")),
             pa.py_buffer(siblings[:, :height, side].tobytes())]).cast(pa.binary()) for side in (0, 1))
        witness = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * height),
                                           pa.StructArray.from_arrays([left, right], ["before", "after"]))
        return block.append_column("witness", witness).append_column("root", pa.array([root] * rows, pa.binary()))
    return run


def _with_positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number each tree's rows from 0 in ``order`` and add the tree's size, without gathering a tree in one task."""
    ranged = stage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()), "tree-order")
    tree = Window.partitionBy("tree")
    parts = (ranged.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
             .withColumn("_before", F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows"))
             .withColumn("size", F.sum("_rows").over(tree)))
    return (ranged.join(parts, ["tree", "_part"]).withColumn("position", F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_row", "_part", "_first", "_rows", "_before"))


def attach_witnesses(nodes: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``witness`` and ``root`` to nodes (tree, position, size, digest, ...).

    ``position`` counts a tree's nodes from 0 and ``size`` is their number. A witness
    holds, from the leaf up, the sibling on the left or right of every level, or
    neither where there is none.
    """
    schema = StructType([*nodes.schema, *StructType.fromDDL(f"witness {_WITNESS}, root binary")])
    appended = stage(nodes.groupBy("tree", F.shiftright("position", bits)).applyInArrow(_append_block(bits), schema), "witnesses")
    roots = appended.filter((F.col("size") > 2**bits) & (F.col("position") % 2**bits == 0)).select(
        "tree", F.shiftright("position", bits).alias("position"), F.ceil(F.col("size") / 2**bits).alias("size"),
        F.col("root").alias("digest"))
    if roots.isEmpty():
        return appended
    above = attach_witnesses(roots, bits).select("tree", F.col("position").alias("_block"), F.col("witness").alias("_above"),
                                                 F.col("root").alias("_root"))
    return (appended.withColumn("_block", F.shiftright("position", bits)).join(above, ["tree", "_block"], "left")
            .withColumns({"witness": F.concat("witness", F.coalesce("_above", F.array().cast(_WITNESS))),
                          "root": F.coalesce("_root", "root")}).drop("_block", "_above", "_root"))


def build_manifest(docs: DataFrame, keep: list[str] | None = None, bits: int = BLOCK_BITS) -> DataFrame:
    """(doc_id, leaf, subroot, root, witness) of every document, with the input's columns named in ``keep``.

    A leaf covers doc_id, source, lang, n_chars and text. Each language, null
    included, has a tree in order of doc_id; the trees' roots, ordered by language,
    lead to ``root``. Null ids come first, and rows with one id follow each other by
    digest, so every order of the input gives the same root. No rows give no rows.
    """
    keep = keep or []
    leaves = stage(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id"),
        F.unhex(leaf_digest(*(F.col(c) for c in COLUMNS))).alias("digest"),
        *(F.col(c).alias(f"_kept_{c}") for c in keep)), "leaves")
    grown = attach_witnesses(_with_positions(leaves, ["doc_id", "digest"]), bits)
    subroots = stage(grown.filter("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("lang"),
                                                         F.col("root").alias("digest")), "subroots")
    joined = attach_witnesses(_with_positions(subroots, ["lang"]), bits).select(
        F.col("lang").alias("tree"), F.col("witness").alias("_above"), F.col("root").alias("_root"))
    text = lambda name: F.lower(F.hex(name))
    return grown.join(joined, "tree").select(
        "doc_id", text("digest").alias("leaf"), text("root").alias("subroot"), text("_root").alias("root"),
        F.concat("witness", "_above").alias("witness"), *(F.col(f"_kept_{c}").alias(c) for c in keep))
