"""Repeat-applicant clusters against a union-find over the same rows."""

from __future__ import annotations

import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tillwise.operators import clusters
from tillwise.plans.application_reports import repeat_applicant_clusters

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200b)) \
    + "    　"


def brute_force(tables_dir):
    rows = duckdb.sql(
        f"SELECT DISTINCT ON (source_file, line_no) source_file, line_no, email, mobile_no "
        f"FROM read_parquet('{os.path.join(tables_dir, 'applications.parquet')}')").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for source_file, line_no, email, mobile in rows:
        node = (source_file, line_no)
        find(node)
        keys = []
        if email is not None:
            e = email.strip(WS).lower()
            if re.fullmatch(r"(?s).+@.+", e):
                keys.append("e:" + e)
        if mobile is not None and re.fullmatch(r"[0-9]{8}", mobile.strip(WS)):
            keys.append("m:" + mobile.strip(WS))
        for key in keys:
            if key in owner:
                a, b = find(owner[key]), find(node)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            head = min(members)
            for m in members:
                out.add((m[0], m[1], f"{head[0]}#{head[1]}", len(members)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    got = {tuple(r) for r in repeat_applicant_clusters(spark, tables_dir).collect()}
    assert got == brute_force(tables_dir)


def test_a_long_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    tables = []
    store = clusters._stored
    monkeypatch.setattr(clusters, "_stored", lambda df, name: tables.append((name, store(df, name))) or tables[-1][1])
    chain = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = clusters.connected_components(chain.union(spark.createDataFrame([(5001, 5000)], "a long, b long"))).collect()
    assert len(labels) == 2003 and len({r.label for r in labels if r.node <= 2000}) == 1
    assert len({r.label for r in labels}) == 2
    links = [df.count() for name, df in tables if name == "cluster-links"]
    assert links[-1] == 0 and sum(links) < 4 * links[0]  # the rounds together stay in proportion to the input
