"""Exact Jaccard join of documents on word shingles, as a metric-space join.

Jaccard distance and the size of the symmetric difference are metrics. Sizes
alone split the space into shells; the triangle inequality says how near to the
next shell a set must be to be replicated into it. Within a shell, sets that
agree in a block of the shingle universe form a region. Every similar pair meets
in a region, yet unrelated documents, which are all at distance one from each
other and from any pivot, hardly ever do.

Regions are joined around pivots: each region's most connected set is compared
with the others, and those in reach fall to its class. Regions that still hold
more than one class are joined again around other pivots, and what then remains
is compared pair by pair, unless the distances to fixed reference sets already
prove a pair too far apart. Equal sets are one point throughout, so copies are
never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import label_components
from tillwise.llm.packed import by_group, pack_prints, unpack_prints
from tillwise.llm.shingle_sets import ShingleSets, block_keys, overlap_percent_reached, profiles
from tillwise.llm.staging import Staged, stage
from tillwise.llm.words import mix, slices

ALIKE_PERCENT = 85
SHINGLE_WORDS = 4
GROUP_KEYS = 100_000
PIVOT_ROUNDS = 2
#: Sets of one region that a task compares with each other at a time.
BLOCK_SETS = 800


def _describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ShingleSets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_key"), pa.array(sets.sizes),
                 pa.array(sets.digests(1).view(np.int64)), pa.array([x.tobytes() for x in profiles(sets)], pa.binary())],
                ["doc_id", "_key", "n_shingles", "_set", "_profile"])
    return run


def _deal_keys(groups: int, alike: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ShingleSets(batch.column("text"), words)
            digests = sets.digests(1)
            row, keys = block_keys(sets, alike)
            first = np.zeros(len(digests), bool)  # equal sets send their keys once
            first[np.unique(digests, return_index=True)[1]] = True
            row, keys = row[first[row]], keys[first[row]]
            rows = [(group, pack_prints(keys[i]), digests[row[i]].tobytes())
                    for group, i in by_group((mix(keys) % np.uint64(groups)).astype(np.int64))]
            group, *packed = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(group, pa.int64()), *[pa.array(x, pa.binary()) for x in packed]],
                                             ["group", "keys", "sets"])
    return run


def _shared_keys(group: pa.Table) -> pa.Table:
    """(region, set, members) for every key that several sets have."""
    keys = unpack_prints(b"".join(group.column("keys").to_pylist()))
    sets = np.frombuffer(b"".join(group.column("sets").to_pylist()), np.int64)
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])])[: len(keys)]
    keys, sets = keys[new], sets[new]
    _, place, members = np.unique(keys, return_inverse=True, return_counts=True)
    shared = members[place] > 1
    return pa.table({"region": keys[shared].view(np.int64), "set": sets[shared], "members": members[place][shared]})


def _near_profiles(alike: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("profile_a", "profile_b"))
            apart = np.abs(a.astype(np.int16) - b).sum(1, dtype=np.int64)
            total = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            near = pa.array((100 + alike) * apart <= (100 - alike) * total)
            yield batch.select(["a", "b"]).filter(near)
    return run


def _similar_texts(alike: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            linked = overlap_percent_reached(batch.column("text_a"), batch.column("text_b"), alike, words)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return run


def _near_in_clusters(alike: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs of sets of different classes that share a cluster and whose profiles may belong to similar sets."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("cluster")
        cluster, sets, label, size, own = (group.column(c).to_numpy() for c in ("cluster", "set", "label", "size", "own"))
        counts = np.frombuffer(b"".join(group.column("profile").to_pylist()), np.uint8).reshape(len(sets), -1)
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        found = [np.zeros((2, 0), np.int64)]
        for members in np.split(np.arange(len(sets)), np.flatnonzero(np.diff(cluster)) + 1):
            left, right = members[own[members] == low], members[own[members] == high]
            # The overlap of counts cut off at a few levels is a product of matrices, and never less than that of the sets.
            levels = np.arange(6)
            a, b = ((counts[side][:, :, None] > levels).reshape(len(side), -1).astype(np.float32) for side in (left, right))
            apart = a.sum(1)[:, None] + b.sum(1) - 2 * (a @ b.T)
            total = size[left][:, None] + size[right]
            near = ((100 + alike) * apart <= (100 - alike) * total) & (label[left][:, None] != label[right])
            near &= 100 * np.minimum(size[left][:, None], size[right]) >= alike * np.maximum(size[left][:, None], size[right])
            i, j = np.nonzero(near)
            i, j = left[i], right[j]
            for at in range(0, len(i), 50_000):
                x, y = i[at : at + 50_000], j[at : at + 50_000]
                apart = np.abs(counts[x].astype(np.int16) - counts[y]).sum(1, dtype=np.int64)
                kept = (100 + alike) * apart <= (100 - alike) * (size[x] + size[y])
                pair = np.stack([sets[x[kept]], sets[y[kept]]])
                found.append(np.sort(pair, axis=0))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": a, "b": b})
    return run


class _Verifier:
    """Finds which pairs of sets are similar, by their profiles first and then by their whole texts."""

    def __init__(self, docs: DataFrame, described: DataFrame, regions: DataFrame, alike: int, words: int,
                 keep: Callable[[DataFrame, str], DataFrame]):
        wanted = (described.join(regions.select(F.col("set").alias("_set")).distinct(), "_set").groupBy("_set")
                  .agg(F.min(F.struct("_key", "n_shingles", "_profile")).alias("_one")).select("_set", "_one.*"))
        texts = docs.select("_key", "text").join(wanted, "_key").select(
            F.col("_set").alias("set"), "text", F.col("n_shingles").alias("size"), F.col("_profile").alias("profile"))
        self._texts, self._alike, self._words, self._keep = keep(texts, "region-texts"), alike, words, keep

    def near_in_regions(self, open_: DataFrame) -> DataFrame:
        """Candidate pairs (a, b) within regions; many sets are compared in pairs of blocks.

        Copies that differ in little share many regions. Regions with the same
        smallest class are therefore compared as one, so that such a pair is
        compared and returned about once rather than for each of them.
        """
        profile = self._texts.select("set", "size", "profile").dropDuplicates(["set"])
        nearby = open_.groupBy("region").agg(F.min("label").alias("cluster"))
        joined = self._keep(open_.join(nearby, "region").select("cluster", "set", "label").distinct(), "clusters")
        blocks = joined.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
        rows = joined.join(blocks, "cluster").join(profile, "set").withColumn(
            "own", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "cluster", "set", "label", "size", "profile", "own", F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"))
        spread = F.pmod(F.xxhash64("cluster"), F.lit(1 + joined.count() // BLOCK_SETS)).alias("group")
        return rows.groupBy(spread, "low", "high").applyInArrow(_near_in_clusters(self._alike), "a long, b long")

    def similar(self, pairs: DataFrame) -> DataFrame:
        def side(name: str, *columns: str) -> DataFrame:
            return self._texts.select(F.col("set").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

        near = (pairs.distinct().join(side("a", "size", "profile"), "a").join(side("b", "size", "profile"), "b")
                .mapInArrow(_near_profiles(self._alike), "a long, b long"))
        return (near.join(side("b", "text"), "b").join(side("a", "text"), "a").select("a", "b", "text_a", "text_b")
                .mapInArrow(_similar_texts(self._alike, self._words), "a long, b long"))


def link_documents(docs: DataFrame, alike: int = ALIKE_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked when their sets of lower-cased shingles of ``words`` words
    have at least ``alike`` percent of their union in common; ``component_id`` is the
    smallest doc_id that links reach. Shorter texts are one shingle. Null and
    empty texts have none and stay alone, as does every other text without a
    partner. Repeated rows share a component; no rows give no rows. Below 80
    percent, sets would differ in more places than they have blocks to agree in.
    """
    if alike < 80:
        raise ValueError("documents can be joined from 80 percent on")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = stage(docs.mapInArrow(
        _describe(words), f"doc_id {id_type}, _key long, n_shingles long, _set long, _profile binary"), "shingle-sets")
    scratch: list[Staged] = []  # released once the components are known

    def keep(df: DataFrame, name: str) -> DataFrame:
        scratch.append(Staged(df, name))
        return scratch[-1].df

    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    regions = keep(docs.select("text").mapInArrow(_deal_keys(1 + total // (3 * GROUP_KEYS), alike, words),
                                                  "group long, keys binary, sets binary")
                   .groupBy("group").applyInArrow(_shared_keys, "region long, set long, members long"), "regions")
    verifier = _Verifier(docs, described, regions, alike, words, keep)
    weight = regions.groupBy("set").agg(F.sum("members").alias("weight"))
    open_ = regions.join(weight, "set").select("region", "set", "weight", F.col("set").alias("label"))
    links = None
    for step in range(PIVOT_ROUNDS + 1):
        if step < PIVOT_ROUNDS:
            order = F.struct("weight", "set") if step == 0 else F.struct(F.xxhash64("set", F.lit(step)), "set")
            pivots = open_.groupBy("region").agg(F.max_by(F.struct("set", "label"), order).alias("pivot"))
            pairs = open_.join(pivots, "region").filter("label != pivot.label").select(
                F.least("set", "pivot.set").alias("a"), F.greatest("set", "pivot.set").alias("b"))
        else:
            pairs = verifier.near_in_regions(open_)
        found = keep(verifier.similar(pairs), "similar")
        links = found if links is None else links.union(found)
        labels = label_components(links)
        if step < PIVOT_ROUNDS:
            named = regions.join(weight, "set").join(labels, F.col("set") == F.col("node"), "left").select(
                "region", "set", "weight", F.coalesce("label", "set").alias("label"))
            # A region of two is settled by its pivot, and one of a single class has nothing to add.
            several = named.groupBy("region").agg(F.min("label").alias("_least"), F.max("label").alias("_most"),
                                                  F.count(F.lit(1)).alias("_sets")).filter("_least < _most AND _sets > 2")
            open_ = keep(named.join(several.select("region"), "region"), "open-regions")
    for table in scratch:
        table.release()
    classes = (described.join(labels, F.col("_set") == F.col("node"), "left")
               .select("doc_id", "n_shingles", F.coalesce("label", "_set").alias("_class")))
    least = classes.filter("n_shingles > 0").groupBy("_class").agg(F.min("doc_id").alias("_least"))
    return (classes.join(least, "_class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_least"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
