"""Change jobs over the stored sales, policy and request tables.

The runs that change a table publish it in a database folder of their own, over the
stored rows, and return it as published. The other functions return what the
judgement says about each request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import changes as ops
from tillwise.plans import change_jobs
from tillwise.session import scratch_path
from tillwise.sources import snapshots
from tillwise.sources.tables import read_table, table_path


def _policy(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "team_members"), read_table(spark, tables_dir, "access_grants")


def _database(spark: SparkSession, tables_dir: str, table: str) -> str:
    """A new database folder that starts with the stored rows of one table."""
    database = scratch_path(spark, f"{table}-changes")
    snapshots.adopt_tables(spark, database, {table: table_path(tables_dir, table)})
    return database


def fulfilment(spark: SparkSession, tables_dir: str) -> ops.Fulfilment:
    roles, grants = _policy(spark, tables_dir)
    return ops.apply_completions(read_table(spark, tables_dir, "purchases"),
                                 read_table(spark, tables_dir, "completions"), roles, grants)


def fulfilment_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases table as published after applying every permitted logistics completion message."""
    database = _database(spark, tables_dir, "purchases")
    change_jobs.publish_fulfilment(spark, database, read_table(spark, tables_dir, "completions"), *_policy(spark, tables_dir))
    return snapshots.read_published(spark, database, "purchases")


def fulfilment_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct logistics message that cannot complete a sale, with the reason."""
    return fulfilment(spark, tables_dir).quarantine.distinct()


def catalogue_changes(spark: SparkSession, tables_dir: str, kinds=("insert", "update", "delete"),
                      sequential_deletes: bool = True) -> ops.CatalogueChanges:
    roles, grants = _policy(spark, tables_dir)
    sold = read_table(spark, tables_dir, "purchase_items", "item_id") if "delete" in kinds else None
    return ops.judge_catalogue_changes(read_table(spark, tables_dir, "catalogue"),
                                       read_table(spark, tables_dir, "catalogue_changes"),
                                       sold, roles, grants, kinds, sequential_deletes)


def catalogue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every catalogue insert and update request."""
    judged = catalogue_changes(spark, tables_dir, ("insert", "update"))
    return judged.outcomes.select("change_id", "outcome", "reason", "item_id")


def catalogue_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every catalogue delete request, each judged on the current catalogue."""
    judged = catalogue_changes(spark, tables_dir, ("delete",), sequential_deletes=False)
    return judged.outcomes.select("change_id", "item_id", "outcome", "reason")


def catalogue_change_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue as published after applying every change request in order."""
    database = _database(spark, tables_dir, "catalogue")
    change_jobs.publish_catalogue_changes(
        spark, database, read_table(spark, tables_dir, "catalogue_changes"),
        read_table(spark, tables_dir, "purchase_items", "item_id"), *_policy(spark, tables_dir), refuse_violations=False)
    return snapshots.read_published(spark, database, "catalogue")


def catalogue_change_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every catalogue request when all are applied in order."""
    return catalogue_changes(spark, tables_dir).outcomes.orderBy(F.col("change_id"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

_LOGISTICS_PERMITTED_SQL = """
permitted AS (
  SELECT DISTINCT t.principal FROM team_members t
  WHERE EXISTS (SELECT 1 FROM team_members t1 JOIN access_grants g ON g.role = t1.role
                WHERE t1.principal = t.principal AND lower(trim(g.action)) = 'update'
                  AND g.table_name IN ('purchases', '*') AND g.column_name IS NULL)
     OR (EXISTS (SELECT 1 FROM team_members t1 JOIN access_grants g ON g.role = t1.role
                 WHERE t1.principal = t.principal AND lower(trim(g.action)) = 'update'
                   AND g.table_name IN ('purchases', '*') AND g.column_name = 'status')
     AND EXISTS (SELECT 1 FROM team_members t1 JOIN access_grants g ON g.role = t1.role
                 WHERE t1.principal = t.principal AND lower(trim(g.action)) = 'update'
                   AND g.table_name IN ('purchases', '*') AND g.column_name = 'completed_at'))
)
"""

FULFILMENT_UPDATE_SQL = "WITH " + _LOGISTICS_PERMITTED_SQL + """,
latest AS (
  SELECT c.transaction_id, arg_max(c.completed_at, (c.received_at, c.completed_at)) AS done
  FROM completions c JOIN permitted p ON p.principal = c.reported_by
  WHERE c.completed_at IS NOT NULL GROUP BY c.transaction_id
)
SELECT p.transaction_id, p.member_id, p.transaction_ts, p.total_price, p.total_weight_kg,
       CASE WHEN l.transaction_id IS NOT NULL THEN 'completed' ELSE p.status END AS status,
       CASE WHEN l.transaction_id IS NOT NULL THEN l.done ELSE p.completed_at END AS completed_at
FROM purchases p LEFT JOIN latest l USING (transaction_id)
"""

CATALOGUE_DELETE_SQL = """
WITH allowed AS (
  SELECT DISTINCT t.principal FROM team_members t JOIN access_grants g ON g.role = t.role
  WHERE lower(trim(g.action)) = 'delete' AND g.table_name IN ('catalogue', '*') AND g.column_name IS NULL
)
SELECT c.change_id, c.item_id,
  CASE WHEN c.principal IN (SELECT principal FROM allowed)
        AND c.item_id IN (SELECT item_id FROM catalogue)
        AND c.item_id NOT IN (SELECT item_id FROM purchase_items WHERE item_id IS NOT NULL)
       THEN 'applied' ELSE 'refused' END AS outcome,
  CASE WHEN c.principal NOT IN (SELECT principal FROM allowed) THEN 'not_allowed'
       WHEN c.item_id IS NULL OR c.item_id NOT IN (SELECT item_id FROM catalogue) THEN 'unknown_item'
       WHEN c.item_id IN (SELECT item_id FROM purchase_items WHERE item_id IS NOT NULL) THEN 'sold' END AS reason
FROM catalogue_changes c WHERE lower(trim(c.action)) = 'delete'
"""
