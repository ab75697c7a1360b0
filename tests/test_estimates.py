"""Sketch-based estimates stay within their stated error of the exact values."""

from __future__ import annotations

import os

import duckdb
import pytest

from tillwise.plans import application_reports


def _exact(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("purchases", "applications", "uploads"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_applicants_within_five_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    ws = "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
    exact = dict(_exact(tables_dir, f"""
        SELECT CAST(dropped_at AS DATE), count(DISTINCT nullif(lower(regexp_replace(email, '^{ws}+|{ws}+\\z', '', 'g')), ''))
        FROM applications GROUP BY 1"""))
    got = {r.drop_date: r.applicants_estimate
           for r in application_reports.daily_distinct_applicants_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
