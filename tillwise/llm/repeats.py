"""Remove passages that repeat across documents, with fingerprints grouped by prefix.

Every word position begins a suffix. Suffixes are split by their first words
into groups that fit in memory; a first word that begins too many suffixes is
extended by the next one, so prefixes vary in length. In a group, suffixes that
agree in ``length`` words have equal fingerprints. No suffix tree is built,
because repeats of ``length`` words decide all that is removed: a longer repeat
is a chain of them, which the last step joins into one maximal span.

Suffixes travel as fingerprints of their first ``length`` words, packed by slices
of documents. A slice sends each fingerprint for its smallest doc_id only, so a
passage that is in a third of all documents still makes a small group. Two
different passages are taken for one with a chance of about one in 10^11 for
each suffix, at any corpus size, because groups never grow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.packed import by_group, pack_prints, pack_rising, unpack_prints, unpack_rising
from tillwise.llm.words import Words, mix, ngram_starts, ngrams, slices

LENGTH = 13
GROUP_SUFFIXES = 250_000
PREFIX_WORDS = 3
BUCKETS = 1024
#: Stands for a null doc_id, which counts as larger than all others.
NO_ID = np.iinfo(np.int64).max

_SLICE_SCHEMA = "group long, slice long, prints binary, ids binary, places binary"


class Suffixes:
    """The suffixes of some documents that have at least ``length`` words."""

    def __init__(self, texts: pa.Array, length: int):
        self.words = Words(texts)
        hashes = self.words.hashes()
        self.starts = ngram_starts(self.words, length)
        self.prints = ngrams(hashes, length)[self.starts]
        self.prefixes = [(mix(ngrams(hashes, min(n, length))[self.starts] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64)
                         for n in range(1, PREFIX_WORDS + 1)]


def _count_prefixes(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PREFIX_WORDS, BUCKETS), np.int64)
        for batch in slices(batches):
            for level, prefix in enumerate(Suffixes(batch.column("text"), length).prefixes):
                counts[level] += np.bincount(prefix, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.ravel()[found])], ["prefix", "suffixes"])
    return run


class PrefixPlan:
    """Which group a suffix belongs to, by the shortest prefix that is rare enough."""

    def __init__(self, counts: np.ndarray, limit: int = GROUP_SUFFIXES):
        self.fits = counts <= limit
        self.groups = np.zeros(counts.shape, np.int64)
        group, filled = 0, 0
        for level, bucket in np.argwhere(self.fits & (counts > 0)):
            if filled + counts[level, bucket] > limit:
                group, filled = group + 1, 0
            self.groups[level, bucket] = group
            filled += counts[level, bucket]
        # What stays too frequent is split by the whole fingerprint, the longest prefix there is.
        self.parts = np.maximum(1, -(-counts[-1] // limit))
        self.rest = group + 1 + np.cumsum(self.parts) - self.parts

    def group(self, suffixes: Suffixes) -> np.ndarray:
        last = suffixes.prefixes[-1]
        groups = self.rest[last] + ((suffixes.prints >> np.uint64(33)) % self.parts[last].astype(np.uint64)).astype(np.int64)
        for level in reversed(range(PREFIX_WORDS)):
            prefix = suffixes.prefixes[level]
            groups = np.where(self.fits[level, prefix], self.groups[level, prefix], groups)
        return groups


def _smallest_ids(prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every suffix the smallest id that has its fingerprint."""
    order = np.argsort(prints, kind="stable")
    ordered = prints[order]
    nodes = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    smallest = np.empty_like(ids)
    smallest[order] = np.repeat(np.minimum.reduceat(ids[order], nodes), np.diff(np.append(nodes, len(ids))))
    return smallest


def _deal_suffixes(plan: PrefixPlan, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches)):
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(int(NO_ID)).to_numpy()
            batch, ids = batch.take(pa.array(order := np.argsort(ids, kind="stable"))), ids[order]
            suffixes = Suffixes(batch.column("text"), length)
            words = suffixes.words
            # The slice's own documents travel in a group of their own, with what is already known to repeat.
            rows = [(-1 - (part + number), batch.column("_key").to_numpy().tobytes(), ids.tobytes(),
                     words.first.astype(np.int64).tobytes())]
            if len(suffixes.starts):
                own = ids[words.rows()[suffixes.starts]]
                first = own == _smallest_ids(suffixes.prints, own)
                rows.append((-1 - (part + number), b"", b"", pack_rising(suffixes.starts[~first])))
                groups = plan.group(suffixes)[first]
                prints, own, starts = suffixes.prints[first], own[first], suffixes.starts[first]
                rows += [(group, pack_prints(prints[i]), pack_rising(own[i]), pack_rising(starts[i]))
                         for group, i in by_group(groups)]
            group, *packed = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group, pa.int64()), pa.array(np.full(len(rows), part + number)),
                 *[pa.array(x, pa.binary()) for x in packed]], ["group", "slice", "prints", "ids", "places"])
    return run


def _find_repeats(group: pa.Table) -> pa.Table:
    """The places of a group's suffixes that a smaller doc_id has too; slices' own documents pass unchanged."""
    if not group.num_rows or group.column("group")[0].as_py() < 0:
        return group.drop_columns("group")
    prints = [unpack_prints(x) for x in group.column("prints").to_pylist()]
    ids = np.concatenate([unpack_rising(x) for x in group.column("ids").to_pylist()])
    repeated = np.split(ids > _smallest_ids(np.concatenate(prints), ids), np.cumsum([len(x) for x in prints])[:-1])
    found = [(s, pack_rising(unpack_rising(places)[again])) for s, places, again in zip(
        group.column("slice").to_pylist(), group.column("places").to_pylist(), repeated, strict=True) if again.any()]
    return pa.table({"slice": pa.array([x[0] for x in found], pa.int64()),
                     "prints": pa.array([b""] * len(found), pa.binary()), "ids": pa.array([b""] * len(found), pa.binary()),
                     "places": pa.array([x[1] for x in found], pa.binary())})


def _spans(length: int) -> Callable[[pa.Table], pa.Table]:
    def run(found: pa.Table) -> pa.Table:
        names, starts = ["_id", "_key", "_spans"], []
        for prints, ids, places in zip(*[found.column(c).to_pylist() for c in ("prints", "ids", "places")], strict=True):
            if prints:
                keys, doc_ids, first = (np.frombuffer(x, np.int64) for x in (prints, ids, places))
            else:
                starts.append(unpack_rising(places))
        covered = np.zeros(first[-1] + 1, np.int64)
        starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + length, -1)
        covered = np.cumsum(covered)[:-1] > 0
        edge = np.zeros(len(covered) + 1, bool)  # where a span must not run on
        edge[first] = True
        begins = np.flatnonzero(covered & (edge[:-1] | ~np.concatenate([[False], covered[:-1]])))
        ends = np.flatnonzero(covered & (edge[1:] | ~np.concatenate([covered[1:], [False]]))) + 1
        row = np.searchsorted(first, begins, "right") - 1
        docs, at = np.unique(row, return_index=True)
        values = np.stack([begins - first[row], ends - first[row]], axis=1).ravel()
        spans = pa.ListArray.from_arrays(pa.array(np.append(2 * at, len(values)).astype(np.int32)), pa.array(values))
        return pa.table([pa.array(doc_ids[docs]), pa.array(keys[docs]), spans], names=names)
    return run


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(_id, _key, _spans) of documents with words to remove; see ``remove_repeats``.

    ``_spans`` lists the first word of each maximal repeated span and the word after it.
    """
    counted = docs.select("text").mapInArrow(_count_prefixes(length), "prefix long, suffixes long")
    counts = np.zeros(PREFIX_WORDS * BUCKETS, np.int64)
    for prefix, suffixes in counted.groupBy("prefix").agg(F.sum("suffixes")).collect():  # one row per bucket
        counts[prefix] = suffixes
    plan = PrefixPlan(counts.reshape(PREFIX_WORDS, BUCKETS))
    dealt = docs.select("doc_id", "text", "_key").mapInArrow(_deal_suffixes(plan, length), _SLICE_SCHEMA)
    repeats = dealt.groupBy("group").applyInArrow(_find_repeats, _SLICE_SCHEMA.replace("group long, ", ""))
    return (repeats.groupBy("slice").applyInArrow(_spans(length), "_id long, _key long, _spans array<long>")
            .groupBy("_id", "_key").agg(F.first("_spans").alias("_spans")))


def _cut(keep_layout: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            spans = batch.column("_spans")
            removed = np.zeros(len(words.starts) + 1, np.int64)
            per_row = np.diff(spans.offsets.to_numpy()) // 2
            bounds = spans.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
            at = words.first[np.repeat(np.arange(len(per_row)), per_row)]
            np.add.at(removed, at + bounds[:, 0], 1)
            np.add.at(removed, at + bounds[:, 1], -1)
            kept = np.cumsum(removed)[:-1] == 0
            row = words.rows()[kept]
            # A kept word is copied with the separator after it, unless it is its text's last.
            starts, ends = words.starts[kept], words.ends[kept]
            ends = ends + np.concatenate([row[1:] == row[:-1], [False]])[: len(ends)]
            copied = np.zeros(len(words.data) + 1, np.int8)
            np.add.at(copied, starts, 1)
            np.add.at(copied, ends, -1)
            copied = np.cumsum(copied, dtype=np.int8)[:-1] > 0
            lengths = np.concatenate([[0], np.cumsum(copied)])[words.offsets]
            data = words.data[copied]
            data = np.where((data >= 9) & (data <= 13), 32, data).astype(np.uint8)
            text = pa.LargeStringArray.from_buffers(len(per_row), pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data))
            n_removed = words.counts - np.bincount(row, minlength=len(per_row))
            text = text.cast(pa.string())
            if keep_layout:
                text = pc.if_else(pa.array(n_removed == 0), batch.column("text"), text)
            others = [c for c in batch.schema.names if c not in ("text", "_spans")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], text, pa.array(words.counts), pa.array(n_removed)],
                [*others, "_kept", "_words", "_removed"])
    return run


def remove_repeats(docs: DataFrame, columns: list[str], length: int = LENGTH, keep_layout: bool = False) -> DataFrame:
    """The given columns with _kept (text), _words and _removed (counts) for every document.

    Removed is each word covered by a run of ``length`` words that also starts in
    a document with a smaller doc_id; what is left is joined by single spaces. With
    ``keep_layout``, texts that lose nothing stay exactly as they are. A
    null text counts as empty, and a null doc_id as larger than any other.
    Repeats within a document, or between rows of one doc_id, stay. No rows give
    no rows. ``docs`` should read stored tables, so that a task that runs again
    sees the same slices.
    """
    key = F.xxhash64("doc_id", "text")
    text = F.coalesce("text", F.lit("")).alias("text")
    found = find_repeats(docs.select("doc_id", text, key.alias("_key")), length)
    own_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(NO_ID)))
    others = [c for c in columns if c != "text"]
    joined = (docs.select(*others, text, own_id.alias("_id"), key.alias("_key")).join(found, ["_id", "_key"], "left")
              .select(*others, "text", F.coalesce("_spans", F.array().cast("array<long>")).alias("_spans")))
    schema = docs.select(*others).schema.add("_kept", "string").add("_words", "long").add("_removed", "long")
    return joined.mapInArrow(_cut(keep_layout), schema)
