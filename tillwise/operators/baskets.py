"""Loading staged baskets into sale headers and lines.

A basket is (membership_id, basket_ts); its staged rows name items by
(item_name, manufacturer_name). Loading resolves the member, matches items on
the full catalogue key, and refuses whole baskets that a constrained table
would reject (unknown member, bad quantity, one item on two lines). Baskets
whose lines match no item vanish, as an unmatched line is dropped silently.

Every step is a join or a grouped aggregate keyed by basket or item; the
per-basket verdict is computed from partial aggregates, so a very active
member or a best-selling item does not pile raw rows onto one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.keys import assign_consecutive_ids, next_key

BASKET_KEY = ["membership_id", "basket_ts"]
ITEM_KEY = ["item_name", "manufacturer_name"]
STAGED_COLUMNS = ["membership_id", "basket_ts", "item_name", "manufacturer_name", "quantity", "received_at"]


def resolve_members(baskets: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct basket with the lowest member_id holding its membership ID, or null."""
    lowest = members.groupBy("membership_id").agg(F.min("member_id").alias("member_id"))
    return baskets.select(*BASKET_KEY).distinct().join(lowest, "membership_id", "left")


def catalogue_by_key(catalogue: DataFrame) -> DataFrame:
    """One catalogue row per exact (item_name, manufacturer_name): the lowest item_id."""
    best = F.min_by(F.struct("item_id", "cost", "weight_kg"), F.col("item_id"))
    return (catalogue.groupBy(*ITEM_KEY).agg(best.alias("i"))
            .select(*ITEM_KEY, "i.item_id", "i.cost", "i.weight_kg"))


@dataclass
class BasketLoad:
    """The outcome of one load: new headers, their lines and the refused staged rows."""
    headers: DataFrame
    lines: DataFrame
    quarantine: DataFrame


def match_items(staged: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct staged rows with the item each one names; ``in_catalogue`` is null where there is none.

    Rows without a membership ID or time belong to no basket and are left out.
    """
    rows = staged.select(*STAGED_COLUMNS).dropna(subset=BASKET_KEY).dropDuplicates()
    return rows.join(catalogue_by_key(catalogue).withColumn("in_catalogue", F.lit(True)), ITEM_KEY, "left")


def judge_baskets(rows: DataFrame, members: DataFrame) -> DataFrame:
    """One verdict per basket of ``match_items`` rows, with its member and totals.

    ``state`` is loaded, refused (with a ``reason``) or no_kept_line. Totals use
    today's catalogue cost and weight and count only for loaded baskets.
    """
    bad = F.col("in_catalogue") & F.coalesce(F.col("quantity") <= 0, F.lit(True))
    per_item = (rows.groupBy(*BASKET_KEY, "item_id")
                .agg(F.count("in_catalogue").alias("n"), F.bool_or(bad).alias("bad"),
                     F.sum(F.col("cost") * F.col("quantity")).alias("price"),
                     F.sum(F.col("weight_kg") * F.col("quantity")).alias("weight")))
    per_basket = (per_item.groupBy(*BASKET_KEY)
                  .agg(F.max("n").alias("most_lines"), F.bool_or("bad").alias("bad_quantity"),
                       F.sum("price").alias("total_price"), F.sum("weight").alias("total_weight_kg")))
    lowest = members.groupBy("membership_id").agg(F.min("member_id").alias("member_id"))
    reason = (F.when(F.col("most_lines") == 0, F.lit(None))
              .when(F.col("member_id").isNull(), F.lit("unknown_member"))
              .when(F.col("bad_quantity"), F.lit("bad_quantity"))
              .when(F.col("most_lines") > 1, F.lit("repeated_item")))
    state = (F.when(F.col("most_lines") == 0, F.lit("no_kept_line"))
             .when(F.col("reason").isNotNull(), F.lit("refused")).otherwise(F.lit("loaded")))
    return (per_basket.join(lowest, "membership_id", "left").withColumn("reason", reason)
            .select(*BASKET_KEY, "member_id", "total_price", "total_weight_kg", "reason", state.alias("state")))


def loadable(verdicts: DataFrame) -> DataFrame:
    """The verdicts of baskets that load."""
    return verdicts.filter(F.col("state") == "loaded")


def refused_rows(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """All staged rows of refused baskets, with the reason."""
    refused = verdicts.filter(F.col("state") == "refused").select(*BASKET_KEY, "reason")
    return rows.join(refused, BASKET_KEY).select(*STAGED_COLUMNS, "reason")


def header_rows(accepted: DataFrame) -> DataFrame:
    """Sale header columns for accepted baskets that already carry a transaction_id."""
    return accepted.select("transaction_id", *BASKET_KEY, "member_id",
                           F.col("total_price").cast("decimal(14,2)").alias("total_price"),
                           F.col("total_weight_kg").cast("decimal(12,3)").alias("total_weight_kg"),
                           F.lit("pending").alias("status"), F.lit(None).cast("timestamp").alias("completed_at"))


def line_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Kept lines attached to their header by (membership_id, basket_ts), with price and weight snapshots."""
    return (rows.filter("in_catalogue").join(headers.select("transaction_id", *BASKET_KEY), BASKET_KEY)
            .select("transaction_id", *BASKET_KEY, "item_id", "quantity",
                    F.col("cost").alias("unit_price"), F.col("weight_kg").alias("unit_weight_kg")))


def load_baskets(staged: DataFrame, members: DataFrame, catalogue: DataFrame,
                 purchases: DataFrame) -> BasketLoad:
    """Turn staged baskets into pending sale headers, their lines and the quarantine.

    New transaction ids continue after the largest id in ``purchases``, in
    (membership_id, basket_ts) order. Totals use today's catalogue cost and
    weight, and each line snapshots them, so header totals equal line sums.
    """
    rows = match_items(staged, catalogue)
    verdicts = judge_baskets(rows, members)
    start = next_key(purchases, "transaction_id")
    headers = header_rows(assign_consecutive_ids(loadable(verdicts), BASKET_KEY, start, "transaction_id"))
    return BasketLoad(headers, line_rows(rows, headers), refused_rows(rows, verdicts))
