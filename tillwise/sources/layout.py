"""Bucketed layout for the large sales tables.

Sale headers and sale lines are joined on transaction_id by the logistics
view, the totals reconciliation and the line loads. Written as catalog tables
bucketed and sorted by transaction_id into the same number of buckets, the two
tables are already co-partitioned, so Spark joins them bucket by bucket
without shuffling either side. The bucket count is fixed when the tables are
written; choose it so that one bucket of the larger table fits a task
comfortably (for example a few hundred MB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.tables import read_table

SALE_KEY = "transaction_id"


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> None:
    """Write ``df`` as an external catalog table bucketed and sorted by ``key``."""
    (df.write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))


def write_sales_layout(spark: SparkSession, tables_dir: str, out_dir: str, buckets: int,
                       prefix: str = "sales_") -> dict[str, str]:
    """Write purchases and purchase_items co-bucketed on transaction_id; return the table names."""
    names = {}
    for name in ("purchases", "purchase_items"):
        table = f"{prefix}{name}"
        write_bucketed(read_table(spark, tables_dir, name), table, SALE_KEY, buckets, f"{out_dir.rstrip('/')}/{name}")
        names[name] = table
    return names
