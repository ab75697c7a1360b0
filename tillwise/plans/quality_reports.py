"""Constraint reports over the four stored sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import quality as ops
from tillwise.sources.tables import SALES_TABLES, read_table


def _sales_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in SALES_TABLES}


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every NOT NULL and CHECK violation in members, catalogue, purchases and purchase_items."""
    return ops.constraint_violations(_sales_tables(spark, tables_dir))


def key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary and unique keys in the four sales tables."""
    return ops.key_uniqueness_check(_sales_tables(spark, tables_dir))


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose parent is missing, for the three foreign keys."""
    return ops.foreign_key_orphans(_sales_tables(spark, tables_dir))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale headers whose stored totals differ from the sums of their lines."""
    return ops.reconcile_totals(read_table(spark, tables_dir, "purchases"),
                                read_table(spark, tables_dir, "purchase_items"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

def _not_null(table: str, key: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, {key} AS row_key, 'not_null:{c}' AS rule FROM {table} WHERE {c} IS NULL"
        for c in columns)


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL ".join([
    _not_null("members", "member_id::VARCHAR",
              ["member_id", "membership_id", "first_name", "last_name", "email", "date_of_birth",
               "mobile_no", "above_18", "loaded_at"]),
    "SELECT 'members', member_id::VARCHAR, 'mobile_format' FROM members "
    "WHERE NOT regexp_matches(mobile_no, '^[0-9]{8}\\z')",
    _not_null("catalogue", "item_id::VARCHAR", ["item_id", "item_name", "manufacturer_name", "cost", "weight_kg"]),
    "SELECT 'catalogue', item_id::VARCHAR, 'cost_negative' FROM catalogue WHERE cost < 0",
    "SELECT 'catalogue', item_id::VARCHAR, 'weight_not_positive' FROM catalogue WHERE weight_kg <= 0",
    _not_null("purchases", "transaction_id::VARCHAR",
              ["transaction_id", "member_id", "transaction_ts", "total_price", "total_weight_kg", "status"]),
    "SELECT 'purchases', transaction_id::VARCHAR, 'total_price_negative' FROM purchases WHERE total_price < 0",
    "SELECT 'purchases', transaction_id::VARCHAR, 'total_weight_negative' FROM purchases WHERE total_weight_kg < 0",
    "SELECT 'purchases', transaction_id::VARCHAR, 'status_value' FROM purchases "
    "WHERE status NOT IN ('pending', 'completed')",
    _not_null("purchase_items", "transaction_id::VARCHAR || ':' || item_id::VARCHAR",
              ["transaction_id", "item_id", "quantity", "unit_price", "unit_weight_kg"]),
    "SELECT 'purchase_items', transaction_id::VARCHAR || ':' || item_id::VARCHAR, 'quantity_not_positive' "
    "FROM purchase_items WHERE quantity <= 0",
    "SELECT 'purchase_items', transaction_id::VARCHAR || ':' || item_id::VARCHAR, 'unit_price_negative' "
    "FROM purchase_items WHERE unit_price < 0",
    "SELECT 'purchase_items', transaction_id::VARCHAR || ':' || item_id::VARCHAR, 'unit_weight_not_positive' "
    "FROM purchase_items WHERE unit_weight_kg <= 0",
])

KEY_UNIQUENESS_CHECK_SQL = """
SELECT 'members' AS table_name, 'member_id' AS key_name, member_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences
FROM members WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
UNION ALL
SELECT 'catalogue', 'item_id', item_id::VARCHAR, count(*) FROM catalogue WHERE item_id IS NOT NULL
GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'catalogue', 'item_name,manufacturer_name', item_name || ':' || manufacturer_name, count(*) FROM catalogue
WHERE item_name IS NOT NULL AND manufacturer_name IS NOT NULL GROUP BY item_name, manufacturer_name HAVING count(*) > 1
UNION ALL
SELECT 'purchases', 'transaction_id', transaction_id::VARCHAR, count(*) FROM purchases WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'purchase_items', 'transaction_id,item_id', transaction_id::VARCHAR || ':' || item_id::VARCHAR, count(*)
FROM purchase_items WHERE transaction_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY transaction_id, item_id HAVING count(*) > 1
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'purchases.member_id->members' AS relation, member_id::BIGINT AS missing_id, count(*)::BIGINT AS child_rows
FROM purchases WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
GROUP BY member_id
UNION ALL
SELECT 'purchase_items.transaction_id->purchases', transaction_id, count(*) FROM purchase_items
WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM purchases WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
UNION ALL
SELECT 'purchase_items.item_id->catalogue', item_id, count(*) FROM purchase_items
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalogue WHERE item_id IS NOT NULL)
GROUP BY item_id
"""

RECONCILE_TOTALS_SQL = """
SELECT p.transaction_id, p.total_price, l.lines_price::DECIMAL(38,2) AS lines_price,
       p.total_weight_kg, l.lines_weight::DECIMAL(38,3) AS lines_weight
FROM purchases p
JOIN (SELECT transaction_id, sum(unit_price * quantity) AS lines_price,
             sum(unit_weight_kg * quantity) AS lines_weight
      FROM purchase_items GROUP BY transaction_id) l USING (transaction_id)
WHERE p.total_price IS DISTINCT FROM l.lines_price OR p.total_weight_kg IS DISTINCT FROM l.lines_weight
"""
