"""The team policy: logistics reads sales data and updates only fulfilment columns; analytics
reads every table, existing or future, and writes nothing; sales has full DML on the catalogue
only; someone in no team may do nothing."""

from __future__ import annotations

from tillwise.operators.access import access_decisions, effective_privileges

GRANTS = [
    ("logistics", "purchases", "select", None), ("logistics", "purchase_items", "select", None),
    ("logistics", "catalogue", "select", None), ("logistics", "purchases", "update", "status"),
    ("logistics", "purchases", "update", "completed_at"), ("analytics", "*", "select", None),
    ("sales", "catalogue", "select", None), ("sales", "catalogue", "insert", None),
    ("sales", "catalogue", "update", None), ("sales", "catalogue", "delete", None),
]
# Made-up principals.
ROLES = [("lg", "logistics"), ("an", "analytics"), ("sl", "sales"), ("both", "sales"), ("both", "logistics"),
         ("odd", "Analytics")]
CASES = [
    ("lg", "select", "purchases", None, True), ("lg", "select", "purchase_items", None, True),
    ("lg", "select", "catalogue", None, True), ("lg", "update", "purchases", ["status", "completed_at"], True),
    ("lg", "update", "purchases", ["status"], True), ("lg", "update", "purchases", ["total_price"], False),
    ("lg", "update", "purchases", None, False), ("lg", "select", "members", None, False),
    ("an", "select", "members", None, True), ("an", "SELECT ", "purchases", None, True),
    ("an", "select", "daily_report", None, True), ("an", "insert", "catalogue", None, False),
    ("an", "update", "purchases", ["status"], False), ("an", "delete", "members", None, False),
    ("sl", "insert", "catalogue", None, True), ("sl", "update", "catalogue", ["cost"], True),
    ("sl", "delete", "catalogue", [], True), ("sl", "select", "purchases", None, False),
    ("sl", "insert", "purchases", None, False), ("nobody", "select", "catalogue", None, False),
    ("both", "update", "purchases", ["status"], True), ("odd", "select", "members", None, False),
    ("lg", "select", "Purchases", None, False),
]


def test_decisions(spark):
    requests = spark.createDataFrame(
        [(i, p, a, t, c) for i, (p, a, t, c, _) in enumerate(CASES)],
        "request_id bigint, principal string, action string, table_name string, columns array<string>")
    grants = spark.createDataFrame(GRANTS, "role string, table_name string, action string, column_name string")
    roles = spark.createDataFrame(ROLES, "principal string, role string")
    got = {r.request_id: r.allowed for r in access_decisions(requests, roles, grants).collect()}
    assert got == {i: want for i, (*_, want) in enumerate(CASES)}


def test_effective_privileges(spark):
    grants = spark.createDataFrame(GRANTS, "role string, table_name string, action string, column_name string")
    roles = spark.createDataFrame(ROLES, "principal string, role string")
    rows = {(r.principal, r.table_name, r.action): (r.all_columns, r.columns)
            for r in effective_privileges(roles, grants).collect()}
    assert rows[("lg", "purchases", "update")] == (False, ["completed_at", "status"])
    assert rows[("an", "members", "select")] == (True, [])
    assert ("sl", "purchases", "select") not in rows
    assert not any(p == "odd" for p, _, _ in rows)
    assert len([k for k in rows if k[0] == "an"]) == 4
