"""Plain Python versions of the text operators, for comparison on small tables."""

from __future__ import annotations

import re
import sys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def without_repeats(docs: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    """(doc_id, n_words, n_removed, kept text) of each document."""
    first: dict[tuple, int] = {}
    key = lambda doc_id: sys.maxsize if doc_id is None else doc_id
    for doc_id, text in docs:
        found = words(text)
        for i in range(len(found) - length + 1):
            window = tuple(found[i : i + length])
            first[window] = min(first.get(window, key(doc_id)), key(doc_id))
    result = []
    for doc_id, text in docs:
        found = words(text)
        gone = set()
        for i in range(len(found) - length + 1):
            if first[tuple(found[i : i + length])] < key(doc_id):
                gone.update(range(i, i + length))
        result.append((doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return sorted(result, key=repr)


def shingles(text: str | None, n: int = 4) -> set[tuple]:
    found = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def linked(docs: list[tuple[int, str | None]], alike: int, n: int = 4) -> list[tuple]:
    """(doc_id, n_shingles, component_id) of each document."""
    sets = [(doc_id, shingles(text, n)) for doc_id, text in docs]
    component = {doc_id: doc_id for doc_id, _ in docs}
    moved = True
    pairs = [(a, b) for i, (a, x) in enumerate(sets) for b, y in sets[:i]
             if x and y and 100 * len(x & y) >= alike * len(x | y)]
    while moved:
        moved = False
        for a, b in pairs:
            least = min(component[a], component[b])
            moved |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    return sorted(((doc_id, len(found), component[doc_id]) for doc_id, found in sets), key=repr)
