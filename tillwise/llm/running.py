"""Running totals over any number of rows, without a window that gathers a group in one task.

Rows carry a hash that orders them. The leading bits of the hash split each
group into many small ranges; a total per range, added up in order, gives every
range its start, and a window inside each range does the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_bits(rows: int, rows_per_range: int = 20_000, least: int = 10) -> int:
    """Leading hash bits that leave at most about ``rows_per_range`` rows in a range."""
    return max(least, (rows // rows_per_range).bit_length())


def with_running_total(df: DataFrame, group: str, key: str, ties: list[str], value: Column, name: str,
                       bits: int) -> DataFrame:
    """Add ``name``: the total of ``value`` over the group's earlier rows in order of ``key``, then ``ties``.

    ``group`` and ``key`` must not be null; ``key`` is a 64-bit hash. Rows equal
    in all of these columns follow each other in no particular order.
    """
    df = df.withColumn("_value", value.cast("bigint")).withColumn("_range", F.shiftright(key, 64 - bits))
    ranges = df.groupBy(group, "_range").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_range_start"))
    inside = (Window.partitionBy(group, "_range").orderBy(key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(ranges, [group, "_range"])
            .withColumn(name, F.col("_range_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_value", "_range", "_range_start"))
