"""Columns of numbers packed into one binary value per slice and group.

Many small records cost far more in row overhead than in content. Tasks that
exchange hundreds of fingerprints per document therefore send arrays. Slowly
rising values are stored as differences, byte by byte in planes, which the
shuffle's compression reduces to about a byte each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def pack_rising(values: np.ndarray) -> bytes:
    """64-bit integers that mostly rise in small steps."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_rising(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def pack_prints(values: np.ndarray) -> bytes:
    """The low seven bytes of 64-bit fingerprints."""
    return values.view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def unpack_prints(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 7, 8), np.uint8)
    whole[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return whole.view(np.uint64).ravel()


def by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the positions of its members, in their order."""
    order = np.argsort(groups.astype(np.uint16) if len(groups) and groups.max() < 2**16 else groups, kind="stable")
    ordered = groups[order]
    cuts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    for members in np.split(order, cuts) if len(order) else []:
        yield int(groups[members[0]]), members
