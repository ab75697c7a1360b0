"""Words and word n-grams of whole text columns, as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts arrive as Arrow batches; every step works on all words of a slice at
once, so a document costs the same per byte whether it is short or very long.
Words and n-grams are identified by 64-bit hashes that agree between processes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The separators, as a pattern for Spark's own functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2_000_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, 2 * SLICE_BYTES)
        _powers.clear()
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(size, np.uint64(base))
            factors[0] = 1
            _powers.append(np.multiply.accumulate(factors))
    return _powers


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of a byte-code array by its content alone, wherever it stands."""
    up, down = _base_powers(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of some texts: byte spans, hashes, and where each text's words start."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        inside = ~_SEPARATOR[self.data]
        joined = np.zeros(len(inside) + 1, bool)  # whether a byte continues the word before it
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.offsets] = False
        self.starts = np.flatnonzero(inside & ~joined[:-1])
        self.ends = np.flatnonzero(inside & ~joined[1:]) + 1
        #: Text i has the words first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self._lower = lower

    def hashes(self) -> np.ndarray:
        codes = _CODES
        if self._lower:
            codes = codes.copy()
            codes[65:91] = codes[97:123]
        return hash_spans(codes[self.data], self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive values; run i starts at value i."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    total = hashes[:size].copy()
    for k in range(1, n):
        total *= _STEP
        total += hashes[k : k + size]
    return mix(total)


def ngram_starts(words: Words, n: int) -> np.ndarray:
    """Word positions at which n words of the same text follow."""
    last = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(words.starts)) + n <= last)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(lengths)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
