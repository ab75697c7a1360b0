"""Bringing the whole sales database up to date with everything that waits for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import members as member_ops
from tillwise.plans.application_reports import clean_applications
from tillwise.plans.change_jobs import change_catalogue, complete_sales, load_staged_baskets
from tillwise.session import checkpoint_root, scratch_path
from tillwise.sources import snapshots
from tillwise.sources.tables import SALES_TABLES, STORAGE_KEYS, read_table, table_path


def refresh_database(spark: SparkSession, database: str, accepted: DataFrame, changes: DataFrame, baskets: DataFrame,
                     completions: DataFrame, role_members: DataFrame, grants: DataFrame, loaded_at: dt.datetime) -> int:
    """Add members, change the catalogue, load baskets and complete sales, each on the tables as the last step left them.

    All four tables become current with one commit, together with the refused
    baskets and messages and the outcome of every catalogue request. A step that
    fails leaves them as they were. New sales get ids that no sale, line or
    message has used, so an old message can't complete a new sale.
    """
    checkpoint_root(spark)
    draft = snapshots.Draft(spark, database, STORAGE_KEYS)
    members = member_ops.new_member_rows(accepted, draft.read("members"), loaded_at).checkpoint()
    member_ops.validate_member_rows(members)
    draft.add("members", members)
    change_catalogue(draft, changes, draft.read("purchase_items").select("item_id"), role_members, grants, refuse_violations=False)
    used = [df.select("transaction_id") for df in (draft.read("purchases"), draft.read("purchase_items"), completions)]
    load_staged_baskets(draft, baskets, draft.read("members"), draft.read("catalogue"), used[0].union(used[1]).union(used[2]),
                        refuse_violations=False)
    complete_sales(draft, completions, role_members, grants)
    return draft.commit()


def sales_database_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales of a database over the stored tables, after a refresh with everything that waits for it."""
    database = scratch_path(spark, "database-refresh")
    snapshots.adopt_tables(spark, database, {name: table_path(tables_dir, name) for name in SALES_TABLES})
    loaded_at = read_table(spark, tables_dir, "applications", "received_at").agg(F.max("received_at")).first()[0]
    waiting = [read_table(spark, tables_dir, name) for name in (
        "catalogue_changes", "baskets", "completions", "team_members", "access_grants")]
    refresh_database(spark, database, clean_applications(spark, tables_dir).filter("accepted"), *waiting, loaded_at)
    return snapshots.read_published(spark, database, "purchases")
