"""Hourly runs processed together load the same members as one after another, and only once."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from oracle import assert_same_rows
from tillwise.operators.applications import ACCEPTED_COLUMNS, REJECTED_COLUMNS
from tillwise.plans import hourly_loads


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_passing_hour_loads_its_accepted_rows(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    added = hourly_loads.membership_hourly_load(spark, tables_dir)
    assert_same_rows(added.drop("member_id"), tables_dir, hourly_loads.HOURLY_MEMBERS_SQL)
    ids = [r.member_id for r in added.orderBy("run_stamp", "member_id").collect()]
    top = spark.read.parquet(os.path.join(tables_dir, "members.parquet")).agg({"member_id": "max"}).first()[0]
    assert ids == sorted(set(ids)) and ids[0] > top
