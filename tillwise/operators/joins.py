"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check runs a bounded count (it stops reading once the bound is passed),
    so the broadcast side has a proven size; larger inputs stay ordinary
    shuffled joins that adaptive execution may still re-plan.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


#: The most rows that an in-place join broadcasts at once.
PART_ROWS = 1_000_000


def join_in_place(rows: DataFrame, marks: DataFrame, keys: list[str], how: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Join wide ``rows`` with narrow ``marks`` without shuffling the rows.

    The marks are broadcast. More than ``part_rows`` of them are dealt into parts
    by a hash of the keys, and each part joins its share of the rows in a scan of
    its own, so no broadcast outgrows the limit. The marks are read several times
    and should be checkpointed; ``how`` is a join that keeps or drops left rows.
    """
    parts = max(1, -(-marks.count() // part_rows))
    part = F.pmod(F.xxhash64(*keys), F.lit(parts))
    if parts == 1:
        return rows.join(F.broadcast(marks), keys, how)
    return reduce(DataFrame.unionByName, (rows.filter(part == i).join(F.broadcast(marks.filter(part == i)), keys, how)
                                          for i in range(parts)))
