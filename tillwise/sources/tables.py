"""Reading the stored tables.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Parquet
carries the schema, so nothing is inferred; readers select only the columns a
job needs so the scan prunes the rest and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_TABLES = ("purchases", "purchase_items", "catalogue", "members")
#: The columns by whose ranges the growing tables are stored, so that a change finds the folders it touches.
STORAGE_KEYS = {"members": "member_id", "purchases": "transaction_id", "purchase_items": "transaction_id"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table; when ``columns`` are given only they are scanned."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
