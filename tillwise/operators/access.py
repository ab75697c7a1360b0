"""Team access policy as data.

Privileges are rows of ``grants`` (role, table_name, action, column_name) where
table ``*`` covers every table, existing or future, and a null column covers
every column. People hold roles through ``role_members`` (principal, role).
Everything is deny by default. Names of principals, roles and tables are
case-sensitive; actions compare case-insensitively after trimming.

The policy tables are tiny next to the request log: they are folded into one
privilege row per (principal, action, table) and joined to requests by
equality, first on the exact table and then on ``*``. The folded table is
broadcast only after its row count is checked against a bound; beyond it the
joins fall back to shuffled joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.tables import SALES_TABLES

ANY_TABLE = "*"


def normalize_action(col: Column) -> Column:
    return F.lower(F.trim(col))


def privileges(role_members: DataFrame, grants: DataFrame) -> DataFrame:
    """Per (principal, action, table_name as granted): whole-row flag and granted columns."""
    held = role_members.select("principal", "role").join(
        grants.select("role", "table_name", normalize_action(F.col("action")).alias("action"), "column_name"),
        "role")
    return (held.groupBy("principal", "action", "table_name")
            .agg(F.bool_or(F.col("column_name").isNull()).alias("all_columns"),
                 F.array_sort(F.collect_set("column_name")).alias("columns")))


def authorize_requests(requests: DataFrame, role_members: DataFrame, grants: DataFrame,
                       max_broadcast_rows: int = 100_000) -> DataFrame:
    """Add ``allowed`` to every request (principal, action, table_name, columns).

    A request is allowed when, through any of the principal's roles, the action
    on the table (or on ``*``) is granted for the whole row when ``columns`` is
    null or empty, or for every listed column otherwise.
    """
    priv = broadcast_if_small(privileges(role_members, grants), max_broadcast_rows)
    exact = priv.filter(F.col("table_name") != ANY_TABLE).select(
        "principal", "action", "table_name",
        F.col("all_columns").alias("_exact_all"), F.col("columns").alias("_exact_cols"))
    star = priv.filter(F.col("table_name") == ANY_TABLE).select(
        "principal", "action", F.col("all_columns").alias("_star_all"), F.col("columns").alias("_star_cols"))
    keyed = requests.withColumn("_action", normalize_action(F.col("action")))
    joined = (keyed
              .join(exact.withColumnRenamed("action", "_action"), ["principal", "_action", "table_name"], "left")
              .join(star.withColumnRenamed("action", "_action"), ["principal", "_action"], "left"))
    whole_row = F.coalesce(F.col("_exact_all"), F.lit(False)) | F.coalesce(F.col("_star_all"), F.lit(False))
    granted = F.concat(F.coalesce(F.col("_exact_cols"), F.array().cast("array<string>")),
                       F.coalesce(F.col("_star_cols"), F.array().cast("array<string>")))
    listed = F.coalesce(F.size("columns"), F.lit(0)) > 0
    every_column = F.forall("columns", lambda c: F.array_contains(granted, c))
    allowed = F.when(~listed, whole_row).otherwise(whole_row | F.coalesce(every_column, F.lit(False)))
    return joined.select(*requests.columns, allowed.alias("allowed"))


def access_decisions(requests: DataFrame, role_members: DataFrame, grants: DataFrame) -> DataFrame:
    """One (request_id, allowed) row per attempted statement."""
    return authorize_requests(requests, role_members, grants).select("request_id", "allowed")


def effective_privileges(role_members: DataFrame, grants: DataFrame,
                         tables: tuple[str, ...] = SALES_TABLES) -> DataFrame:
    """Per team member, table and action: whether the whole row or which columns are granted."""
    table_list = F.array(*[F.lit(t) for t in tables])
    expanded = grants.select(
        "role",
        F.explode(F.when(F.col("table_name") == ANY_TABLE, table_list)
                  .otherwise(F.array(F.col("table_name")))).alias("table_name"),
        normalize_action(F.col("action")).alias("action"), "column_name",
    ).filter(F.col("table_name").isin(*tables))
    held = role_members.select("principal", "role").join(expanded, "role")
    grouped = (held.groupBy("principal", "table_name", "action")
               .agg(F.bool_or(F.col("column_name").isNull()).alias("all_columns"),
                    F.array_sort(F.collect_set("column_name")).alias("granted")))
    return grouped.select("principal", "table_name", "action", "all_columns",
                          F.when(F.col("all_columns"), F.array().cast("array<string>"))
                          .otherwise(F.col("granted")).alias("columns"))


def may(messages: DataFrame, role_members: DataFrame, grants: DataFrame, principal_col: str,
        action: str, table: str, columns: list[str] | None, out: str = "permitted",
        max_broadcast_rows: int = 100_000) -> DataFrame:
    """Add a non-null Boolean ``out``: may ``principal_col`` take ``action`` on ``table`` (columns)?

    Verdicts are computed once per known principal (a policy-sized table,
    broadcast after a size check) and joined to the messages; unknown
    principals are denied.
    """
    principals = role_members.select("principal").distinct()
    col_array = F.array(*[F.lit(c) for c in columns]) if columns else F.lit(None).cast("array<string>")
    asks = principals.select("principal", F.lit(action).alias("action"), F.lit(table).alias("table_name"),
                             col_array.alias("columns"), F.lit(0).cast("bigint").alias("request_id"))
    verdicts = authorize_requests(asks, role_members, grants).select(
        F.col("principal").alias(principal_col), F.col("allowed").alias(out))
    verdicts = broadcast_if_small(verdicts, max_broadcast_rows)
    return (messages.join(verdicts, principal_col, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))))
