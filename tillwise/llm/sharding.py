"""Split documents into shards of nearly equal bytes, never separating equal texts.

Documents with one text form an atomic group. Groups are ordered by a hash of
their text and cut into contiguous shards so that the largest shard is as small
as possible: a binary search finds the smallest capacity for which filling
shards greedily needs no more than the given number.

The search runs on sums of hash ranges, not on groups. Treating ranges as whole
and as freely divisible brackets every cut; only ranges in which a cut may fall
are summed again more finely, until single groups remain there. A few thousand
sums reach the Spark driver each time, however many documents there are. While
a very large group shares its range with others, all cuts are uncertain; the
largest ranges are therefore divided first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.running import range_bits, with_running_total
from tillwise.llm.staging import stage

FIRST_BITS = 12
ROUND_RANGES = 2**15
SPLIT_RANGES = 64


def _fill(ends: np.ndarray, whole: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where greedy shards of ``capacity`` end; ``whole`` ranges can't be cut inside."""
    at, cuts = 0, []
    for _ in range(shards):
        reach = at + capacity
        i = int(np.searchsorted(ends, reach, "right"))  # the first range that doesn't fit
        if i < len(ends) and not whole[i]:
            at = reach
        else:
            at = max(at, int(ends[i - 1]) if i else 0)
        cuts.append(at)
    return cuts


def smallest_capacity(sizes: np.ndarray, whole: np.ndarray, shards: int) -> int:
    """The least capacity with which greedy filling places all ordered sizes in ``shards`` shards."""
    ends = np.cumsum(sizes)
    low, high = 0, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, whole, middle, shards)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _sums(sized: DataFrame, bits: int, runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(first key, last key, bytes) of each hash range of ``bits`` leading bits within the runs of keys."""
    if runs:
        wanted = F.lit(False)
        for low, high in runs:
            wanted = wanted | F.col("_key").between(low, high)
        sized = sized.filter(wanted)
    found = (sized.groupBy(F.shiftright("_key", 64 - bits).alias("_range"))
             .agg(F.min("_key"), F.max("_key"), F.sum("size")).collect())
    return [(low, high, size) for _, low, high, size in found]


def shard_cuts(sized: DataFrame, shards: int) -> list[int]:
    """The last key of every shard but the final one."""
    bits, ranges = FIRST_BITS, sorted(_sums(sized, FIRST_BITS, []))
    while ranges:
        sizes = np.array([size for *_, size in ranges])
        ends, starts = np.cumsum(sizes), np.cumsum(sizes) - sizes
        single = np.array([low == high for low, high, _ in ranges])
        all_whole = np.ones(len(ranges), bool)
        least, most = smallest_capacity(sizes, single, shards), smallest_capacity(sizes, all_whole, shards)
        nearest, farthest = _fill(ends, all_whole, least, shards), _fill(ends, single, most, shards)
        split = np.zeros(len(ranges), bool)
        for low, high in zip(nearest, farthest, strict=True):
            split |= (ends > low) & (starts < high) & ~single
        if not split.any():
            cuts = _fill(ends, all_whole, most, shards)[:-1]
            return [ranges[i][1] for i in np.searchsorted(ends, cuts) if i < len(ranges) - 1]
        if split.sum() > SPLIT_RANGES:
            largest = np.argsort(np.where(split, -sizes, 1), kind="stable")[:SPLIT_RANGES]
            split = np.isin(np.arange(len(ranges)), largest)
        bits = min(64, bits + max(1, (ROUND_RANGES // int(split.sum())).bit_length() - 1))
        runs: list[tuple[int, int]] = []
        for i in np.flatnonzero(split).tolist():
            joins = runs and i and split[i - 1]
            runs[-1:] = [(runs[-1][0], ranges[i][1])] if joins else [*runs[-1:], ranges[i][:2]]
        ranges = sorted([r for r, again in zip(ranges, split, strict=True) if not again] + _sums(sized, bits, runs))
    return []


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every document.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as an empty
    one. ``slot`` numbers the documents of a shard from 0. ``law`` is ``bytes``:
    shard sizes are as near to equal as whole groups allow, so ``grown_shard``
    (where a row would go with one shard more) is not defined and stays null.
    Repeated rows each get a slot of their own; no rows give no rows. Other
    columns of the input are not read.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stage(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_key")), "shard-sizes")
    shard = F.lit(0)
    for cut in shard_cuts(sized, shards):
        shard = shard + (F.col("_key") > cut).cast("int")
    placed = sized.withColumn("shard", shard).withColumn("_spread", F.xxhash64("doc_id", "text_crc32"))
    placed = with_running_total(placed, "shard", "_spread", ["doc_id"], F.lit(1), "slot", range_bits(sized.count()))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
