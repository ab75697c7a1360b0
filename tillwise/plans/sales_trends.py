"""Trends over the stored sales tables, each with the DuckDB SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sales_trends as ops
from tillwise.plans.change_reports import FULFILMENT_UPDATE_SQL, fulfilment
from tillwise.sources.tables import read_table


def member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many members of each weekly cohort keep buying, and for how much."""
    purchases = read_table(spark, tables_dir, "purchases", "member_id", "transaction_ts", "total_price")
    return ops.member_retention(purchases, read_table(spark, tables_dir, "members", "member_id"))


def fulfilment_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales made, completed and still waiting for logistics, per day, with all completion messages applied."""
    return ops.fulfilment_backlog(fulfilment(spark, tables_dir).purchases)


MEMBER_RETENTION_SQL = """
WITH bought AS (
  SELECT member_id, date_trunc('week', transaction_ts)::DATE AS week, total_price
  FROM purchases WHERE member_id IN (SELECT member_id FROM members)
), firsts AS (SELECT member_id, min(week) AS cohort_week FROM bought GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS members FROM firsts GROUP BY ALL),
grid AS (
  SELECT cohort_week, members, unnest(generate_series(cohort_week, (SELECT max(week) FROM bought), INTERVAL 7 DAY))::DATE AS week
  FROM cohorts
), active AS (
  SELECT cohort_week, week, count(DISTINCT member_id) AS buyers, sum(total_price) AS revenue
  FROM bought JOIN firsts USING (member_id) GROUP BY ALL
)
SELECT cohort_week, week, members, coalesce(buyers, 0) AS buyers, coalesce(revenue, 0)::DECIMAL(24,2) AS revenue
FROM grid LEFT JOIN active USING (cohort_week, week)
"""

FULFILMENT_BACKLOG_SQL = f"""
WITH sales AS (
  SELECT transaction_ts::DATE AS made, total_weight_kg,
         CASE WHEN status = 'completed' THEN greatest(coalesce(completed_at, transaction_ts), transaction_ts)::DATE END AS done
  FROM ({FULFILMENT_UPDATE_SQL})
), days AS (
  SELECT unnest(generate_series(min(made), greatest(max(made), max(done)), INTERVAL 1 DAY))::DATE AS day FROM sales
)
SELECT day, count(*) FILTER (WHERE made = day) AS sold, count(*) FILTER (WHERE done = day) AS completed,
       count(*) FILTER (WHERE made <= day AND (done IS NULL OR done > day)) AS open_sales,
       coalesce(sum(total_weight_kg) FILTER (WHERE made <= day AND (done IS NULL OR done > day)), 0)::DECIMAL(22,3)
         AS open_weight_kg
FROM days CROSS JOIN sales GROUP BY day
"""
