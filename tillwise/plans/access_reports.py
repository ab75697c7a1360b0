"""Access policy reports over the stored policy and request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import access as ops
from tillwise.sources.tables import read_table


def access_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed or denied for every attempted statement under the team policy."""
    return ops.access_decisions(read_table(spark, tables_dir, "access_requests"),
                                read_table(spark, tables_dir, "team_members"),
                                read_table(spark, tables_dir, "access_grants"))


def effective_privileges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team member's actions and columns on the four sales tables."""
    return ops.effective_privileges(read_table(spark, tables_dir, "team_members"),
                                    read_table(spark, tables_dir, "access_grants"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

ACCESS_DECISIONS_SQL = """
WITH req AS (
  SELECT request_id, principal, lower(trim(action)) AS act, table_name, columns FROM access_requests
), cover AS (
  SELECT r.request_id, g.column_name
  FROM req r JOIN team_members t ON t.principal = r.principal
  JOIN access_grants g ON g.role = t.role AND lower(trim(g.action)) = r.act
   AND (g.table_name = r.table_name OR g.table_name = '*')
)
SELECT r.request_id,
  CASE WHEN r.columns IS NULL OR len(r.columns) = 0
       THEN EXISTS (SELECT 1 FROM cover c WHERE c.request_id = r.request_id AND c.column_name IS NULL)
       ELSE (SELECT bool_and(EXISTS (SELECT 1 FROM cover c WHERE c.request_id = r.request_id
                                      AND (c.column_name IS NULL OR c.column_name = u.col)))
             FROM (SELECT unnest(r.columns) AS col) u)
  END AS allowed
FROM req r
"""

EFFECTIVE_PRIVILEGES_SQL = """
WITH tables(table_name) AS (VALUES ('purchases'), ('purchase_items'), ('catalogue'), ('members')),
held AS (
  SELECT t.principal, tb.table_name, lower(trim(g.action)) AS action, g.column_name
  FROM team_members t JOIN access_grants g ON g.role = t.role
  JOIN tables tb ON g.table_name = tb.table_name OR g.table_name = '*'
)
SELECT principal, table_name, action, bool_or(column_name IS NULL) AS all_columns,
  CASE WHEN bool_or(column_name IS NULL) THEN []::VARCHAR[]
       ELSE list_sort(list(DISTINCT column_name)) END AS columns
FROM held GROUP BY ALL
"""
