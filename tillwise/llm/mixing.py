"""Mix overlapping sources to target weights by minimum-cost flow.

Documents are summed by membership pattern (the set of sources that hold them),
so the flow network has one node per pattern and one per source. Each pattern
offers its words once for free and again at a rising cost; sources demand their
quotas. The cheapest flow repeats no document before every usable one is taken.
The words routed through a pattern then select its documents in a seeded order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.running import range_bits, with_running_total
from tillwise.llm.staging import stage
from tillwise.llm.words import WORD_PATTERN

Pattern = tuple[str | None, ...]


def word_count(text: Column) -> Column:
    """The number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_order(source: str | None) -> tuple[bool, str]:
    """Sources sort by code point, the null source last."""
    return source is None, source or ""


def share_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3),
                  repeats: int = 3) -> dict[str | None, float]:
    """Share the total of all sizes by weight, no source above ``repeats`` times its own size.

    Ordered sources take the weights in turn. What a capped source can't take is
    shared again by weight among the others until none is above its cap.
    """
    open_ = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=source_order))}
    left, targets = float(sum(sizes.values())), {}
    while open_:
        each = left / sum(open_.values())
        full = [s for s, weight in open_.items() if weight * each > repeats * sizes[s]]
        if not full:
            return targets | {s: weight * each for s, weight in open_.items()}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
            del open_[s]
    return targets


def cheapest_flow(supply: dict[Pattern, int], quotas: dict[str | None, int], repeats: int = 3) -> dict[Pattern, int]:
    """Words to take from each pattern so that quotas are met with the least repetition.

    A pattern's n-th copy costs more than its earlier ones, and no other step
    costs anything. Opening the copies in turn and augmenting along shortest
    paths until none is left therefore gives a flow of least cost.
    """
    members: dict[str | None, list[Pattern]] = {s: [] for s in quotas}
    for pattern in supply:
        for s in pattern:
            members[s].append(pattern)
    flow: dict[tuple[Pattern, str | None], int] = {(p, s): 0 for p in supply for s in p}
    unused, wanted = dict.fromkeys(supply, 0), dict(quotas)
    for _ in range(repeats):
        for pattern, words in supply.items():
            unused[pattern] += words
        while True:
            came: dict = {p: None for p, words in unused.items() if words > 0}
            queue, end = deque(came), None
            while queue and end is None:
                pattern = queue.popleft()
                for s in pattern:
                    if ("to", s) in came:
                        continue
                    came["to", s] = pattern
                    if wanted[s] > 0:
                        end = s
                        break
                    for other in members[s]:  # words of another pattern may make room
                        if other not in came and flow[other, s] > 0:
                            came[other] = s
                            queue.append(other)
            if end is None:
                break
            path, s = [], end
            while True:
                pattern = came["to", s]
                path.append((pattern, s))
                if came[pattern] is None:
                    break
                s = came[pattern]
                path.append((pattern, s))
            amount = min([wanted[end], unused[path[-1][0]], *(flow[edge] for edge in path[1::2])])
            for i, edge in enumerate(path):
                flow[edge] += -amount if i % 2 else amount
            wanted[end] -= amount
            unused[path[-1][0]] -= amount
    taken = dict.fromkeys(supply, 0)
    for (pattern, _), words in flow.items():
        taken[pattern] += words
    return taken


def mix_documents(docs: DataFrame, sources: Column, seed: int = 17, repeats: int = 3) -> DataFrame:
    """doc_id, _key, size, sources, source_size, target and taken for every document.

    ``_key`` is xxhash64(doc_id, text), to find the whole document again.
    ``sources`` is an array of the sources that hold a document; null elements
    are the null source, and a null or empty array means that source too.
    ``size`` counts words. ``source_size`` and ``target`` are those of the
    document's first source. ``taken`` is a whole multiple of ``size``: 0 where
    the mix leaves the document out, at most ``repeats`` times its size. Equal
    rows are separate documents; no rows give no rows. The summary that reaches
    the Spark driver has one row per membership pattern, never per document.
    """
    held = F.array_sort(F.array_distinct(F.coalesce(sources, F.array())))
    held = F.when(F.size(held) == 0, F.array(F.lit(None).cast("string"))).otherwise(held)
    sized = stage(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_key"), word_count(F.col("text")).alias("size"), held.alias("sources"),
                              F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order")), "mix-sizes")
    found = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    supply = {tuple(row.sources): row.words for row in found}
    sizes: dict[str | None, int] = {}
    for pattern, words in supply.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    targets = share_targets(sizes, repeats=repeats)
    taken = cheapest_flow(supply, {s: round(target) for s, target in targets.items()}, repeats)
    plan = [(i, list(p), sizes[p[0]], targets[p[0]], taken[p] // max(words, 1), taken[p] % max(words, 1))
            for i, (p, words) in enumerate(supply.items())]
    plan = docs.sparkSession.createDataFrame(
        plan, "_pattern int, sources array<string>, source_size long, target double, _copies long, _extra long")
    planned = sized.join(F.broadcast(plan), "sources")
    planned = with_running_total(planned, "_pattern", "_order", ["_key"], F.col("size"), "_before",
                                 range_bits(sum(row.rows for row in found)))
    # The document at the boundary goes in if at least half of it fits.
    again = (F.col("_before") + F.col("size") / 2 <= F.col("_extra")) & (F.col("_extra") > 0)
    return planned.select("doc_id", "_key", "size", "sources", "source_size", "target",
                          (F.col("size") * (F.col("_copies") + again.cast("bigint"))).alias("taken"))
