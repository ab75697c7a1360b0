"""Batch changes to the sales tables under the team access policy.

Parquet tables cannot be updated in place, so each change job reads one
snapshot and produces the next, plus a record of every request's outcome.

Catalogue requests are judged one at a time in (requested_at, change_id)
order, each on the catalogue as left by the earlier ones. Rather than folding
the requests sequentially (which would put every request of a hot item in one
task), the job derives the few moments that change an item's state, each an
aggregate per item or per item key:

* an item disappears at its first permitted delete, if it exists and was never
  sold; later requests on it find no item;
* an update is refused outright when it gives a negative cost or a
  non-positive weight; otherwise it is applied from the first update that makes
  the resulting cost and weight valid given the starting values, because from
  then on both values stay valid;
* an item key is taken while any starting item with that key is alive, and
  from the first permitted, valid insert that finds it free.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.access import authorize_requests, may
from tillwise.operators.conform import with_fulfilment_columns
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.keys import assign_consecutive_ids
from tillwise.session import checkpoint_root

PURCHASE_COLUMNS = ["transaction_id", "member_id", "transaction_ts", "total_price", "total_weight_kg",
                    "status", "completed_at"]
CATALOGUE_COLUMNS = ["item_id", "item_name", "manufacturer_name", "cost", "weight_kg"]
FULFILMENT_COLUMNS = ["status", "completed_at"]


@dataclass
class Fulfilment:
    purchases: DataFrame
    quarantine: DataFrame


def apply_completions(purchases: DataFrame, completions: DataFrame, role_members: DataFrame,
                      grants: DataFrame) -> Fulfilment:
    """Mark sales completed from logistics messages; only status and completed_at change.

    A message counts when its author may update both fulfilment columns of
    purchases, it carries a completion time and its sale exists. Per sale the
    counting message received last decides (ties: the later completion time).
    Others are quarantined with a reason. Sales stored before fulfilment was
    tracked get status 'pending' and no completion time first.
    """
    purchases = with_fulfilment_columns(purchases)
    msgs = may(completions, role_members, grants, "reported_by", "update", "purchases",
               FULFILMENT_COLUMNS, out="_permitted")
    candidates = msgs.filter(F.col("_permitted") & F.col("completed_at").isNotNull())
    updated = apply_latest_completions(purchases, candidates)
    columns = completions.columns
    refused = msgs.filter(~F.col("_permitted")).select(*columns, F.lit("not_allowed").alias("reason"))
    undated = (msgs.filter(F.col("_permitted") & F.col("completed_at").isNull())
               .select(*columns, F.lit("no_completion_time").alias("reason")))
    unknown = (candidates.join(purchases.select("transaction_id"), "transaction_id", "left_anti")
               .select(*columns, F.lit("unknown_sale").alias("reason")))
    return Fulfilment(updated, refused.unionByName(undated).unionByName(unknown))


def apply_latest_completions(purchases: DataFrame, messages: DataFrame) -> DataFrame:
    """Set status and completed_at from each sale's message received last (ties: later completion).

    Messages are reduced to one row per sale with a partial aggregate before
    the single join with purchases; messages of unknown sales match nothing.
    """
    latest = (messages.groupBy("transaction_id")
              .agg(F.max(F.struct("received_at", "completed_at")).alias("_latest")))
    return (purchases.join(latest, "transaction_id", "left")
            .withColumn("status", F.when(F.col("_latest").isNotNull(), F.lit("completed"))
                        .otherwise(F.col("status")))
            .withColumn("completed_at", F.when(F.col("_latest").isNotNull(), F.col("_latest.completed_at"))
                        .otherwise(F.col("completed_at")))
            .select(*PURCHASE_COLUMNS))


def screen_completions(messages: DataFrame, role_members: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``reason`` for messages that cannot count whatever the sales table holds.

    'not_allowed' when the author may not update both fulfilment columns,
    'no_completion_time' when no completion time is given, else null. Only
    the policy (a small, size-checked broadcast) is joined, so this suits
    micro-batches; unknown sales are found later against the sales table.
    """
    msgs = may(messages, role_members, grants, "reported_by", "update", "purchases",
               FULFILMENT_COLUMNS, out="_permitted")
    return (msgs.withColumn("reason", F.when(~F.col("_permitted"), F.lit("not_allowed"))
                            .when(F.col("completed_at").isNull(), F.lit("no_completion_time")))
            .select(*messages.columns, "reason"))


# ---------------------------------------------------------------------------
# Catalogue changes.

def _order(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}requested_at").alias("t"), F.col(f"{prefix}change_id").alias("id"))


def _permissions(changes: DataFrame, role_members: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``_action`` (trimmed, lower-case) and ``_allowed`` for the catalogue table."""
    actions = F.array(F.lit("insert"), F.lit("update"), F.lit("delete"))
    asks = role_members.select("principal").distinct().select(
        "principal", F.explode(actions).alias("action"), F.lit("catalogue").alias("table_name"),
        F.lit(None).cast("array<string>").alias("columns"), F.lit(0).cast("bigint").alias("request_id"))
    verdicts = broadcast_if_small(
        authorize_requests(asks, role_members, grants).select(
            "principal", F.col("action").alias("_action"), F.col("allowed").alias("_allowed")),
        100_000)
    keyed = changes.withColumn("_action", F.lower(F.trim("action")))
    return (keyed.join(verdicts, ["principal", "_action"], "left")
            .withColumn("_allowed", F.coalesce(F.col("_allowed"), F.lit(False))))


@dataclass
class CatalogueChanges:
    """Outcome of every request and the resulting catalogue."""
    outcomes: DataFrame
    catalogue: DataFrame


def judge_catalogue_changes(catalogue: DataFrame, changes: DataFrame, sold_items: DataFrame | None,
                            role_members: DataFrame, grants: DataFrame,
                            kinds: tuple[str, ...] = ("insert", "update", "delete"),
                            sequential_deletes: bool = True) -> CatalogueChanges:
    """Judge catalogue requests of the given kinds in order and build the new catalogue.

    ``outcomes`` has change_id, action, outcome ('applied' or 'refused'),
    reason and item_id (the targeted item, or the new id of an applied insert).
    ``sold_items`` lists item_ids with sales history (needed for deletes).
    With ``sequential_deletes`` off, each delete is judged against the starting
    catalogue alone.
    """
    # The judged requests feed several branches below; a checkpoint keeps them once
    # without filling the session's cache.
    checkpoint_root(changes.sparkSession)
    judged = (_permissions(changes, role_members, grants).filter(F.col("_action").isin(*kinds))
              .withColumn("_ord", _order()).checkpoint(eager=True))
    start = catalogue.select("item_id", F.col("cost").alias("_c0"), F.col("weight_kg").alias("_w0"),
                             F.lit(True).alias("_exists"))
    if sold_items is not None:
        # Sales history is needed only for items named by delete requests: broadcast
        # that (size-checked) id set against one pruned scan of the sale lines.
        asked = judged.filter(F.col("_action") == "delete").select("item_id").dropna().distinct()
        sold = (sold_items.select("item_id").join(broadcast_if_small(asked, 1_000_000), "item_id", "left_semi")
                .distinct().withColumn("_sold", F.lit(True)))
        start = start.join(sold, "item_id", "left")
    else:
        start = start.withColumn("_sold", F.lit(False))
    start = start.withColumn("_sold", F.coalesce(F.col("_sold"), F.lit(False)))

    targeted = (judged.filter(F.col("_action").isin("update", "delete")).join(start, "item_id", "left")
                .withColumn("_exists", F.coalesce(F.col("_exists"), F.lit(False))).checkpoint(eager=True))

    # First applied delete per item: permitted, existing and never sold.
    deletes_ok = targeted.filter((F.col("_action") == "delete") & F.col("_allowed") & F.col("_exists")
                                 & ~F.col("_sold"))
    gone = deletes_ok.groupBy("item_id").agg(F.min("_ord").alias("_gone"))
    if not sequential_deletes:
        gone = gone.filter(F.lit(False))
    targeted = targeted.join(gone, "item_id", "left")
    alive_before = F.col("_exists") & (F.col("_gone").isNull() | (F.col("_ord") < F.col("_gone")))
    alive_at = F.col("_exists") & (F.col("_gone").isNull() | (F.col("_ord") <= F.col("_gone")))

    bad_given = (F.coalesce(F.col("cost") < 0, F.lit(False)) | F.coalesce(F.col("weight_kg") <= 0, F.lit(False)))
    enabling = ((F.coalesce(F.col("_c0") >= 0, F.lit(False)) | F.col("cost").isNotNull())
                & (F.coalesce(F.col("_w0") > 0, F.lit(False)) | F.col("weight_kg").isNotNull()))
    targeted = targeted.withColumn("_eligible", (F.col("_action") == "update") & F.col("_allowed")
                                   & alive_before & ~bad_given)
    enabled = (targeted.filter(F.col("_eligible") & enabling)
               .groupBy("item_id").agg(F.min("_ord").alias("_enabled")))
    targeted = targeted.join(enabled, "item_id", "left")
    applied_update = F.col("_eligible") & F.col("_enabled").isNotNull() & (F.col("_ord") >= F.col("_enabled"))

    update_reason = (F.when(~F.col("_allowed"), F.lit("not_allowed"))
                     .when(~alive_before, F.lit("unknown_item"))
                     .when(~applied_update, F.lit("invalid_value")))
    delete_reason = (F.when(~F.col("_allowed"), F.lit("not_allowed"))
                     .when(~alive_at, F.lit("unknown_item"))
                     .when(F.col("_sold"), F.lit("sold")))
    targeted = targeted.withColumn(
        "reason", F.when(F.col("_action") == "update", update_reason).otherwise(delete_reason)).checkpoint(eager=True)
    target_outcomes = targeted.select("change_id", "_action", "reason", "item_id")

    # Inserts: the key is taken while a starting item with it is alive, and
    # from the first applied insert on.
    key_cols = ["item_name", "manufacturer_name"]
    starting_keys = (catalogue.select("item_id", *key_cols).join(gone, "item_id", "left")
                     .groupBy(*key_cols)
                     .agg(F.bool_or(F.col("_gone").isNull()).alias("_forever"),
                          F.max("_gone").alias("_until")))
    inserts = judged.filter(F.col("_action") == "insert").join(starting_keys, key_cols, "left")
    taken = F.coalesce(F.col("_forever"), F.lit(False)) | \
        F.coalesce(F.col("_ord") < F.col("_until"), F.lit(False))
    valid_values = (F.coalesce(F.col("cost") >= 0, F.lit(False)) & F.coalesce(F.col("weight_kg") > 0, F.lit(False)))
    null_key = F.col("item_name").isNull() | F.col("manufacturer_name").isNull()
    group_key = F.when(null_key, F.struct(F.lit(None).cast("string").alias("n"), F.lit(None).cast("string")
                                          .alias("m"), F.col("change_id").alias("c"))) \
        .otherwise(F.struct(F.col("item_name").alias("n"), F.col("manufacturer_name").alias("m"),
                            F.lit(None).cast("bigint").alias("c")))
    inserts = inserts.withColumn("_key", group_key)
    first_insert = (inserts.filter(F.col("_allowed") & ~taken & valid_values)
                    .groupBy("_key").agg(F.min("_ord").alias("_first")))
    inserts = inserts.join(first_insert, "_key", "left")
    insert_reason = (F.when(~F.col("_allowed"), F.lit("not_allowed"))
                     .when(taken, F.lit("duplicate_key"))
                     .when(F.col("_first").isNotNull() & (F.col("_ord") > F.col("_first")), F.lit("duplicate_key"))
                     .when(F.col("_first").isNotNull() & (F.col("_ord") == F.col("_first")), F.lit(None))
                     .otherwise(F.lit("invalid_value")))
    inserts = inserts.withColumn("reason", insert_reason)
    new_items = inserts.filter(F.col("reason").isNull())
    id_start = (catalogue.select(F.max("item_id").alias("m"))
                .unionByName(changes.select(F.max("item_id").alias("m")))
                .agg(F.max("m")).first()[0] or 0) + 1
    new_items = assign_consecutive_ids(new_items.select("change_id", "requested_at", *key_cols, "cost", "weight_kg"),
                                       ["requested_at", "change_id"], int(id_start), "item_id")
    insert_outcomes = (inserts.select("change_id", "_action", "reason")
                       .join(new_items.select("change_id", "item_id"), "change_id", "left"))

    outcomes = (target_outcomes.unionByName(insert_outcomes)
                .select("change_id", F.col("_action").alias("action"),
                        F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("refused"))
                        .alias("outcome"), "reason", "item_id"))

    # Resulting catalogue: drop deleted items, apply the last given values of
    # applied updates, add applied inserts.
    applied = targeted.filter((F.col("_action") == "update") & F.col("reason").isNull())
    last_cost = F.max_by(F.col("cost"), F.when(F.col("cost").isNotNull(), F.col("_ord")))
    last_weight = F.max_by(F.col("weight_kg"), F.when(F.col("weight_kg").isNotNull(), F.col("_ord")))
    new_values = applied.groupBy("item_id").agg(last_cost.alias("_cost"), last_weight.alias("_weight"))
    deleted = gone if sequential_deletes else \
        targeted.filter((F.col("_action") == "delete") & F.col("reason").isNull()).select("item_id").distinct()
    kept = (catalogue.join(deleted.select("item_id"), "item_id", "left_anti")
            .join(new_values, "item_id", "left")
            .select("item_id", "item_name", "manufacturer_name",
                    F.coalesce(F.col("_cost"), F.col("cost")).cast("decimal(12,2)").alias("cost"),
                    F.coalesce(F.col("_weight"), F.col("weight_kg")).cast("decimal(8,3)").alias("weight_kg")))
    added = new_items.select("item_id", *key_cols, F.col("cost").cast("decimal(12,2)"),
                             F.col("weight_kg").cast("decimal(8,3)"))
    return CatalogueChanges(outcomes, kept.unionByName(added))
