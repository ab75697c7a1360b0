"""Basket loading over the stored staging, member, catalogue and sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets as ops
from tillwise.sources.tables import read_table


def _load(spark: SparkSession, tables_dir: str) -> ops.BasketLoad:
    return ops.load_baskets(read_table(spark, tables_dir, "baskets"),
                            read_table(spark, tables_dir, "members"),
                            read_table(spark, tables_dir, "catalogue"),
                            read_table(spark, tables_dir, "purchases"))


def basket_member_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged basket with the lowest member_id holding its membership ID."""
    return ops.resolve_members(read_table(spark, tables_dir, "baskets"),
                               read_table(spark, tables_dir, "members"))


def basket_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New pending sale headers for every loadable staged basket."""
    return _load(spark, tables_dir).headers


def basket_line_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every loaded basket, snapshotting today's price and weight."""
    return _load(spark, tables_dir).lines


def basket_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of refused baskets with the reason."""
    rows = ops.match_items(read_table(spark, tables_dir, "baskets"), read_table(spark, tables_dir, "catalogue"))
    return ops.refused_rows(rows, ops.judge_baskets(rows, read_table(spark, tables_dir, "members")))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

BASKET_MEMBER_RESOLUTION_SQL = """
WITH holders AS (
  SELECT membership_id, min(member_id) AS member_id FROM members GROUP BY membership_id
)
SELECT DISTINCT baskets.membership_id, basket_ts, holders.member_id
FROM baskets LEFT JOIN holders USING (membership_id)
"""

JUDGED_BASKETS_SQL = """
WITH holders AS (
  SELECT membership_id, min(member_id) AS member_id FROM members GROUP BY membership_id
), staged AS (
  SELECT DISTINCT membership_id, basket_ts, item_name, manufacturer_name, quantity, received_at FROM baskets
), cat AS (
  SELECT item_name, manufacturer_name, min(item_id) AS item_id, arg_min(cost, item_id) AS cost,
         arg_min(weight_kg, item_id) AS weight_kg
  FROM catalogue GROUP BY item_name, manufacturer_name
), matched AS (
  SELECT s.*, c.item_id, c.cost, c.weight_kg FROM staged s JOIN cat c USING (item_name, manufacturer_name)
), per_item AS (
  SELECT membership_id, basket_ts, item_id, count(*) AS n, bool_or(coalesce(quantity <= 0, true)) AS bad
  FROM matched GROUP BY ALL
), verdict AS (
  SELECT membership_id, basket_ts, holders.member_id, bool_or(bad) AS bad_quantity, bool_or(n > 1) AS repeated_item
  FROM per_item LEFT JOIN holders USING (membership_id) GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN member_id IS NULL THEN 'unknown_member' WHEN bad_quantity THEN 'bad_quantity'
                 WHEN repeated_item THEN 'repeated_item' END AS reason
  FROM verdict
), headers AS (
  SELECT (SELECT coalesce(max(transaction_id), 0) FROM purchases)
           + row_number() OVER (ORDER BY j.membership_id, j.basket_ts) AS transaction_id,
         j.membership_id, j.basket_ts, j.member_id,
         sum(m.cost * m.quantity)::DECIMAL(14,2) AS total_price,
         sum(m.weight_kg * m.quantity)::DECIMAL(12,3) AS total_weight_kg
  FROM judged j JOIN matched m USING (membership_id, basket_ts)
  WHERE j.reason IS NULL GROUP BY j.membership_id, j.basket_ts, j.member_id
)
"""

BASKET_LOAD_SQL = JUDGED_BASKETS_SQL + """
SELECT transaction_id::BIGINT AS transaction_id, membership_id, basket_ts, member_id, total_price, total_weight_kg,
       'pending' AS status, NULL::TIMESTAMPTZ AS completed_at
FROM headers
"""

BASKET_LINE_LOAD_SQL = JUDGED_BASKETS_SQL + """
SELECT h.transaction_id::BIGINT AS transaction_id, m.membership_id, m.basket_ts, m.item_id, m.quantity,
       m.cost AS unit_price, m.weight_kg AS unit_weight_kg
FROM headers h JOIN matched m USING (membership_id, basket_ts)
"""

BASKET_QUARANTINE_SQL = JUDGED_BASKETS_SQL + """
SELECT s.membership_id, s.basket_ts, s.item_name, s.manufacturer_name, s.quantity, s.received_at, j.reason
FROM staged s JOIN judged j USING (membership_id, basket_ts)
WHERE j.reason IS NOT NULL
"""
