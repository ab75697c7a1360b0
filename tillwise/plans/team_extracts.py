"""A copy of the sales tables for each team, with the columns it may read and nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.access import ANY_TABLE, normalize_action
from tillwise.session import scratch_path
from tillwise.sources.tables import SALES_TABLES, read_table


def publish_extracts(spark: SparkSession, tables: dict[str, DataFrame], grants: DataFrame, folder: str) -> DataFrame:
    """Write every team's copies to ``<folder>/role=<role>/<table>``; role, table_name, columns and rows of each.

    A team gets a table when it may select it by name or through the grant for
    all tables: whole if some such grant names no column, else its granted
    columns. Columns that a table lacks are ignored, and a table left without
    columns is not copied.
    """
    selects = grants.filter(normalize_action(F.col("action")) == "select")
    held = selects.groupBy("role", "table_name").agg(F.bool_or(F.col("column_name").isNull()).alias("whole"),
                                                     F.collect_set("column_name").alias("columns"))
    granted: dict[tuple[str, str], tuple[bool, set[str]]] = {}
    for role, table_name, whole, columns in held.collect():  # the policy: one row per team and table
        for name in tables if table_name == ANY_TABLE else [table_name]:
            before = granted.get((role, name), (False, set()))
            granted[role, name] = (before[0] or whole, before[1] | set(columns))
    copies = []
    for (role, name), (whole, columns) in sorted(granted.items(), key=str):
        kept = [c for c in tables[name].columns if whole or c in columns] if name in tables else []
        if kept:
            path = f"{folder.rstrip('/')}/role={role}/{name}"
            tables[name].select(*kept).write.parquet(path)
            copies.append((role, name, sorted(kept), spark.read.parquet(path).count()))
    return spark.createDataFrame(copies, "role string, table_name string, columns array<string>, rows long")


def team_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies published for every team of the access policy."""
    tables = {name: read_table(spark, tables_dir, name) for name in SALES_TABLES}
    return publish_extracts(spark, tables, read_table(spark, tables_dir, "access_grants"), scratch_path(spark, "team-extracts"))


TEAM_EXTRACTS_SQL = """
WITH stored AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN ('purchases', 'purchase_items', 'catalogue', 'members')
), readable AS (
  SELECT DISTINCT g.role, s.table_name, s.column_name
  FROM access_grants g JOIN stored s ON g.table_name IN (s.table_name, '*') AND coalesce(g.column_name = s.column_name, true)
  WHERE lower(trim(g.action)) = 'select'
), sizes AS (
  SELECT 'purchases' AS table_name, count(*) AS n FROM purchases UNION ALL SELECT 'purchase_items', count(*) FROM purchase_items
  UNION ALL SELECT 'catalogue', count(*) FROM catalogue UNION ALL SELECT 'members', count(*) FROM members
)
SELECT role, table_name, list(column_name ORDER BY column_name) AS columns, any_value(n) AS rows
FROM readable JOIN sizes USING (table_name) GROUP BY role, table_name
"""
