"""Catalogue change jobs against a brute-force, one-request-at-a-time simulation."""

from __future__ import annotations

import os
from types import SimpleNamespace

import duckdb
import pytest

from tillwise.plans import change_reports


def _rows_of(tables_dir, name, order=""):
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}') {order}")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _allowed(tables_dir):
    out = set()
    for t in _rows_of(tables_dir, "team_members"):
        for g in _rows_of(tables_dir, "access_grants"):
            if g["role"] == t["role"] and g["table_name"] in ("catalogue", "*") and g["column_name"] is None:
                out.add((t["principal"], g["action"].strip().lower()))
    return out


def simulate(tables_dir, kinds):
    """Apply requests strictly in order on a dict catalogue; return outcomes and final rows."""
    cat = {r["item_id"]: [r["item_name"], r["manufacturer_name"], r["cost"], r["weight_kg"]]
           for r in _rows_of(tables_dir, "catalogue")}
    sold = {r["item_id"] for r in _rows_of(tables_dir, "purchase_items")}
    allowed = _allowed(tables_dir)
    outcomes, next_id = {}, 10 ** 12
    for row in _rows_of(tables_dir, "catalogue_changes", "ORDER BY requested_at, change_id"):
        c = SimpleNamespace(**row)
        action = c.action.strip(" ").lower()
        if action not in kinds:
            continue
        item, cost, weight = c.item_id, c.cost, c.weight_kg
        if (c.principal, action) not in allowed:
            outcomes[c.change_id] = "not_allowed"
        elif action == "insert":
            has_key = c.item_name is not None and c.manufacturer_name is not None
            if has_key and any(v[0] == c.item_name and v[1] == c.manufacturer_name for v in cat.values()):
                outcomes[c.change_id] = "duplicate_key"
            elif cost is None or cost < 0 or weight is None or weight <= 0:
                outcomes[c.change_id] = "invalid_value"
            else:
                next_id += 1
                cat[next_id] = [c.item_name, c.manufacturer_name, cost, weight]
                outcomes[c.change_id] = None
        elif item not in cat:
            outcomes[c.change_id] = "unknown_item"
        elif action == "update":
            cur = cat[item]
            new_cost = cost if cost is not None else cur[2]
            new_weight = weight if weight is not None else cur[3]
            if new_cost is None or new_cost < 0 or new_weight is None or new_weight <= 0:
                outcomes[c.change_id] = "invalid_value"
            else:
                cur[2], cur[3] = new_cost, new_weight
                outcomes[c.change_id] = None
        elif item in sold:
            outcomes[c.change_id] = "sold"
        else:
            del cat[item]
            outcomes[c.change_id] = None
    return outcomes, cat


def _rows(cat, original_ids):
    kept = sorted(((k, v[0], v[1], str(v[2]), str(v[3])) for k, v in cat.items() if k in original_ids), key=repr)
    added = sorted(((v[0], v[1], str(v[2]), str(v[3])) for k, v in cat.items() if k not in original_ids), key=repr)
    return kept, added


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_run_matches_simulation(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want_outcomes, want_cat = simulate(tables_dir, ("insert", "update", "delete"))
    judged = change_reports.catalogue_changes(spark, tables_dir)
    got = {r.change_id: r.reason for r in judged.outcomes.collect()}
    assert got == want_outcomes
    original = {r["item_id"] for r in _rows_of(tables_dir, "catalogue")}
    final = judged.catalogue.collect()
    got_cat = {r.item_id: [r.item_name, r.manufacturer_name, r.cost, r.weight_kg] for r in final}
    assert len(got_cat) == len(final)
    assert _rows(got_cat, original) == _rows(want_cat, original)
    new_ids = set(got_cat) - original
    assert not new_ids & {r["item_id"] for r in _rows_of(tables_dir, "catalogue_changes")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_simulation(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want, _ = simulate(tables_dir, ("insert", "update"))
    rows = change_reports.catalogue_upsert(spark, tables_dir).collect()
    assert {r.change_id: r.reason for r in rows} == want
    assert all((r.outcome == "applied") == (r.reason is None) for r in rows)
    original = {r["item_id"] for r in _rows_of(tables_dir, "catalogue")}
    new_ids = [r.item_id for r in rows if r.outcome == "applied" and r.item_id not in original]
    assert None not in new_ids and len(new_ids) == len(set(new_ids))


def test_judging_changes_leaves_nothing_cached(spark, odd_dir):
    spark.catalog.clearCache()
    change_reports.catalogue_changes(spark, odd_dir).outcomes.collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
