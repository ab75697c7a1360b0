"""Publishing jobs: judge a batch of changes, check the result, publish the tables together.

Every job reads the current tables of a database folder, writes new ones beside
them and makes all of them current with one commit, quarantined or refused rows
included. A job that fails before the commit changes nothing and can simply run
again. Results are materialised once (checkpointed) before any check, so the
checks and the writes see the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets as basket_ops
from tillwise.operators import changes as change_ops
from tillwise.operators.quality import check_rows, sales_table_rules
from tillwise.session import checkpoint_root
from tillwise.sources import snapshots
from tillwise.sources.tables import STORAGE_KEYS


class PublishRefused(RuntimeError):
    """Raised when a change would break a table constraint; nothing is written."""


def _refuse_violations(df: DataFrame, table: str) -> None:
    bad = check_rows(df, sales_table_rules()[table]).limit(20).collect()
    if bad:
        raise PublishRefused(f"{table} would break its constraints, for example {[tuple(r) for r in bad]}")


def complete_sales(draft: snapshots.Draft, completions: DataFrame, role_members: DataFrame, grants: DataFrame) -> None:
    """Apply completion messages to a draft's purchases; messages that do not count go to ``fulfilment_quarantine``.

    Only status and completed_at change, and only to valid values, so rows
    that were already dirty are carried over as they were. Only the folders of
    purchases whose range of ids has a message are read and rewritten.
    """
    parts = draft.parts["purchases"]
    touched = snapshots.touched_parts(parts, completions, "transaction_id") or parts[:1]
    if not set(change_ops.FULFILMENT_COLUMNS) <= set(draft.read("purchases").columns):
        touched = parts  # sales stored before fulfilment was tracked all get its columns first
    result = change_ops.apply_completions(draft.read("purchases", touched), completions, role_members, grants)
    draft.replace("purchases", result.purchases, touched)
    draft.replace("fulfilment_quarantine", result.quarantine)


def change_catalogue(draft: snapshots.Draft, changes: DataFrame, sold_items: DataFrame, role_members: DataFrame,
                     grants: DataFrame, refuse_violations: bool = True) -> None:
    """Judge every catalogue request in order on a draft's catalogue; keep each outcome in ``catalogue_outcomes``.

    Past sale lines are untouched: they carry their own price and weight
    snapshots, so corrections apply to future sales only. With
    ``refuse_violations`` an inserted item that breaks a constraint refuses the
    whole run.
    """
    judged = change_ops.judge_catalogue_changes(draft.read("catalogue"), changes, sold_items, role_members, grants)
    catalogue = judged.catalogue.checkpoint(eager=True)
    outcomes = judged.outcomes.checkpoint(eager=True)
    if refuse_violations:
        inserted = outcomes.filter("action = 'insert' AND outcome = 'applied'").select("item_id")
        _refuse_violations(catalogue.join(inserted, "item_id", "left_semi"), "catalogue")
    draft.replace("catalogue", catalogue)
    draft.replace("catalogue_outcomes", outcomes)


def load_staged_baskets(draft: snapshots.Draft, staged: DataFrame, members: DataFrame, catalogue: DataFrame, used_ids: DataFrame,
                        refuse_violations: bool = True) -> None:
    """Add the sales of staged baskets and their lines to a draft; refused baskets go to ``basket_quarantine``.

    New sales get ids above all ``used_ids``. With ``refuse_violations`` a single
    new header or line that breaks a constraint refuses the whole load; dirty
    catalogue prices make such rows.
    """
    load = basket_ops.load_baskets(staged, members, catalogue, used_ids)
    line_cols = ["transaction_id", "item_id", "quantity", "unit_price", "unit_weight_kg"]
    # A basket's purchase time becomes the sale's transaction time.
    headers = (load.headers.withColumnRenamed("basket_ts", "transaction_ts").select(*change_ops.PURCHASE_COLUMNS)
               .checkpoint(eager=True))
    new_lines = load.lines.select(*line_cols).checkpoint(eager=True)
    if refuse_violations:
        _refuse_violations(headers, "purchases")
        _refuse_violations(new_lines, "purchase_items")
    draft.add("purchases", headers)
    draft.add("purchase_items", new_lines)
    draft.replace("basket_quarantine", load.quarantine)


def publish_fulfilment(spark: SparkSession, database: str, completions: DataFrame,
                       role_members: DataFrame, grants: DataFrame) -> int:
    """Publish the purchases of :func:`complete_sales`."""
    checkpoint_root(spark)
    draft = snapshots.Draft(spark, database, STORAGE_KEYS)
    complete_sales(draft, completions, role_members, grants)
    return draft.commit()


def publish_catalogue_changes(spark: SparkSession, database: str, changes: DataFrame, sold_items: DataFrame,
                              role_members: DataFrame, grants: DataFrame, refuse_violations: bool = True) -> int:
    """Publish the catalogue of :func:`change_catalogue`."""
    checkpoint_root(spark)
    draft = snapshots.Draft(spark, database)
    change_catalogue(draft, changes, sold_items, role_members, grants, refuse_violations)
    return draft.commit()


def publish_basket_load(spark: SparkSession, database: str, staged: DataFrame, members: DataFrame,
                        catalogue: DataFrame) -> int:
    """Publish the sales of :func:`load_staged_baskets`; a constraint violation refuses them all."""
    checkpoint_root(spark)
    draft = snapshots.Draft(spark, database, STORAGE_KEYS)
    load_staged_baskets(draft, staged, members, catalogue, draft.read("purchases"))
    return draft.commit()
