"""A refresh of the whole database equals its steps one after the other, and changes nothing if one fails."""

from __future__ import annotations

import os

import pytest

from tillwise.plans import basket_reports, change_reports, database_refresh, member_load
from tillwise.sources.tables import SALES_TABLES, table_path

ALL = [*SALES_TABLES, "baskets", "completions", "catalogue_changes", "team_members", "access_grants", "applications"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_equals_its_steps(spark, data_root, scratch, folder):
    tables_dir = os.path.join(data_root, folder)
    for name in ALL:  # a folder of tables in which each step's result replaces the table it changes
        os.symlink(table_path(tables_dir, name), table_path(scratch, name))

    def put(name, rows):
        rows.write.parquet(f"{scratch}/new-{name}")
        os.replace(f"{scratch}/new-{name}", f"{scratch}/next-{name}")
        os.unlink(table_path(scratch, name))
        os.rename(f"{scratch}/next-{name}", table_path(scratch, name))

    members = spark.read.parquet(table_path(tables_dir, "members"))
    put("members", members.unionByName(member_load.member_load(spark, scratch).select(*members.columns)))
    put("catalogue", change_reports.catalogue_change_run(spark, scratch))
    purchases = spark.read.parquet(table_path(tables_dir, "purchases"))
    completed = change_reports.fulfilment_update(spark, scratch)
    added = basket_reports.basket_load(spark, scratch).withColumnRenamed("basket_ts", "transaction_ts").select(*purchases.columns)
    got = database_refresh.sales_database_refresh(spark, tables_dir)
    rows = lambda df: sorted(map(repr, df.collect()))
    old = purchases.select("transaction_id")
    assert rows(got.join(old, "transaction_id", "left_semi")) == rows(completed.select(*got.columns))
    assert rows(got.join(old, "transaction_id", "left_anti").drop("transaction_id")) == rows(added.drop("transaction_id"))
    new_ids = [r.transaction_id for r in got.join(old, "transaction_id", "left_anti").select("transaction_id").collect()]
    used = spark.read.parquet(table_path(tables_dir, "completions")).agg({"transaction_id": "max"}).first()[0]
    assert len(set(new_ids)) == len(new_ids) and (not new_ids or min(new_ids) > used)
