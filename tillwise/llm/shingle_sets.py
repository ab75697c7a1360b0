"""Shingle sets of texts, and block signatures that similar sets must share.

Sets within the similarity threshold differ in few elements. If the universe of
shingles is dealt into more blocks than there can be differences, two similar
sets agree entirely in some block. Hashing each block's elements therefore gives
keys of which every similar pair shares one, whatever the documents hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillwise.llm.words import Words, mix, ngram_starts, ngrams


def shell_starts(most: int) -> np.ndarray:
    """Set sizes at which a new shell begins, each shell half as large again as the one before."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(max(starts[-1] + 1, starts[-1] * 3 // 2))
    return np.array(starts)


SHELLS = shell_starts(2**40)


class ShingleSets:
    """The distinct n-word shingles of each text; a shorter text is one shingle, an empty one has none."""

    def __init__(self, texts: pa.Array, n: int):
        words = Words(texts, lower=True)
        hashes, starts = words.hashes(), ngram_starts(words, n)
        row, found = [words.rows()[starts]], [ngrams(hashes, n)[starts]]
        for k in range(1, n):
            short = np.flatnonzero(words.counts == k)
            row.append(short)
            found.append(ngrams(hashes, k)[words.first[short]] + np.uint64(k) if len(short) else np.zeros(0, np.uint64))
        row, found = np.concatenate(row), np.concatenate(found)
        _, kept = np.unique(found ^ mix(row.astype(np.uint64)), return_index=True)
        kept.sort()
        order = np.argsort(row[kept], kind="stable")
        self.row, self.shingles = row[kept][order], found[kept][order]
        self.sizes = np.bincount(self.row, minlength=len(texts))
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])

    def digests(self, salt: int) -> np.ndarray:
        """A hash of each whole set; empty sets have 0."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.shingles + np.uint64(salt)), dtype=np.uint64)])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def block_keys(sets: ShingleSets, alike: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) such that sets with at least ``alike`` percent in common share a key.

    Keys belong to shells of similar set size. A set close below the next shell
    is replicated into it, as the triangle inequality for sizes asks. Blocks that
    hold nothing give no key; sets with many of those are dealt again by another
    hash, until all but a few blocks hold something.
    """
    rows, keys = [], []
    shell = np.searchsorted(SHELLS, sets.sizes, "right") - 1
    for step in (0, 1):
        own = shell + step
        member = sets.sizes > 0
        if step:
            member &= 100 * sets.sizes >= alike * SHELLS[own]
        # |A ^ B| <= (1 - t) / (1 + t) * (|A| + |B|)
        differences = (100 - alike) * 2 * (SHELLS[np.maximum(own, 0) + 1] - 1) // (100 + alike)
        # More blocks stay empty where more differences are allowed; too few spare ones would never be enough.
        spare = np.where(differences > 0, 1 + differences // (12 if alike >= 85 else 4), 0)
        blocks, deal = differences + 1 + spare, 0
        active = np.flatnonzero(member)
        while len(active):
            place = np.full(len(member), -1)
            base = np.concatenate([[0], np.cumsum(blocks[active])])
            place[active] = base[:-1]
            chosen = place[sets.row] >= 0
            row, shingles = sets.row[chosen], sets.shingles[chosen]
            dealt = mix(shingles + np.uint64(deal * 1_000_003 + 1))
            cell = place[row] + (dealt % blocks[row].astype(np.uint64)).astype(np.int64)
            sums, filled = np.zeros(base[-1], np.uint64), np.zeros(base[-1], bool)
            np.add.at(sums, cell, mix(dealt))
            filled[cell] = True
            owner = np.repeat(active, blocks[active])
            block = np.arange(base[-1]) - place[owner]
            salt = mix(((own[owner] * 64 + deal) * 2**32 + block).astype(np.uint64))
            rows.append(owner[filled])
            keys.append(mix(sums + salt)[filled])
            empty = blocks[active] - np.add.reduceat(filled, base[:-1], dtype=np.int64)
            active, deal = active[empty > spare[active]], deal + 1
    return np.concatenate(rows), np.concatenate(keys)


def overlap_percent_reached(left: pa.Array, right: pa.Array, alike: int, n: int) -> np.ndarray:
    """Whether the n-word shingles of each pair of texts have 100 * intersection >= alike * union."""
    a, b = ShingleSets(left, n), ShingleSets(right, n)
    salt_a, salt_b = mix(a.row.astype(np.uint64)), mix(b.row.astype(np.uint64))
    common = np.isin(a.shingles ^ salt_a, b.shingles ^ salt_b, assume_unique=True)
    shared = np.bincount(a.row[common], minlength=len(left))
    return (100 * shared >= alike * (a.sizes + b.sizes - shared)) & (shared > 0)


def profiles(sets: ShingleSets, counters: int = 512) -> np.ndarray:
    """How many shingles of each set fall to each of some counters, 255 at most."""
    cells = sets.row * counters + (mix(sets.shingles) % np.uint64(counters)).astype(np.int64)
    counts = np.bincount(cells, minlength=len(sets.sizes) * counters)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, counters)
