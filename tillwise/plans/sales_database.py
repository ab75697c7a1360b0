"""Building and mending whole sales databases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets as basket_ops
from tillwise.operators import members as member_ops
from tillwise.operators import quality
from tillwise.operators.changes import PURCHASE_COLUMNS
from tillwise.operators.conform import MEMBERS_SCHEMA, PURCHASE_ITEMS_SCHEMA, PURCHASES_SCHEMA, conform_table
from tillwise.plans.application_reports import CLEAN_APPLICATIONS_SQL, clean_applications
from tillwise.plans.basket_reports import JUDGED_BASKETS_SQL
from tillwise.session import scratch_path
from tillwise.sources import snapshots
from tillwise.sources.tables import STORAGE_KEYS, read_table

#: Parents before their children.
TABLE_ORDER = ("members", "catalogue", "purchases", "purchase_items")


def publish_valid_rows(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Publish the rows of the four sales tables that satisfy all constraints together.

    The other rows go to the table ``refused_rows`` with their key, the reason
    and the whole row as JSON, so that they can be mended and loaded again. One
    commit publishes everything.
    """
    folders, published, refused = {}, {}, None
    for name in TABLE_ORDER:
        judged = quality.judge_rows(tables[name], name, published)
        folders[name] = snapshots.write_rows(judged.filter("reason IS NULL").drop("reason"), database, name)
        published[name] = snapshots.read_parts(spark, database, folders[name])
        row = F.to_json(F.struct(*tables[name].columns)).alias("row")
        key = quality.row_key(quality.sales_table_rules()[name]).alias("row_key")
        bad = judged.filter("reason IS NOT NULL").select(F.lit(name).alias("table_name"), key, "reason", row)
        refused = bad if refused is None else refused.unionByName(bad)
    folders["refused_rows"] = snapshots.write_rows(refused, database, "refused_rows")
    snapshots.commit_parts(spark, database, folders)


def sales_tables_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that keep the four stored sales tables from being published as they are, with the reason."""
    database = scratch_path(spark, "sales-tables")
    publish_valid_rows(spark, database, {name: read_table(spark, tables_dir, name) for name in TABLE_ORDER})
    return snapshots.read_published(spark, database, "refused_rows").drop("row")


def build_database(spark: SparkSession, database: str, accepted: DataFrame, catalogue: DataFrame,
                   baskets: DataFrame, loaded_at: dt.datetime) -> None:
    """Fill an empty database folder: members first, then the sales of those members.

    Headers, their lines and the refused baskets are published together.
    """
    members = member_ops.new_member_rows(accepted, spark.createDataFrame([], MEMBERS_SCHEMA), loaded_at)
    member_ops.validate_member_rows(members)
    snapshots.publish_tables(spark, database, {"members": members, "catalogue": catalogue}, keys=STORAGE_KEYS)
    load = basket_ops.load_baskets(baskets, snapshots.read_published(spark, database, "members"), catalogue,
                                   spark.createDataFrame([], PURCHASES_SCHEMA))
    snapshots.publish_tables(spark, database, {
        "purchases": load.headers.withColumnRenamed("basket_ts", "transaction_ts").select(*PURCHASE_COLUMNS),
        "purchase_items": conform_table(load.lines, PURCHASE_ITEMS_SCHEMA),
        "basket_quarantine": load.quarantine}, keys=STORAGE_KEYS)


def member_spending(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every member with the number and the exact total of their sales."""
    spent = purchases.groupBy("member_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("total_price").alias("total"))
    total = F.coalesce("total", F.lit(0)).cast("decimal(24,2)").alias("total_spent")
    return members.join(spent, "member_id", "left").select(
        "member_id", "membership_id", "first_name", "last_name", F.coalesce("sales", F.lit(0)).alias("sales"), total)


def sales_database_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each member spent, in a database built from raw applications, the catalogue and staged baskets."""
    database = scratch_path(spark, "sales-database")
    loaded_at = read_table(spark, tables_dir, "applications", "received_at").agg(F.max("received_at")).first()[0]
    build_database(spark, database, clean_applications(spark, tables_dir).filter("accepted"),
                   read_table(spark, tables_dir, "catalogue"), read_table(spark, tables_dir, "baskets"), loaded_at)
    return member_spending(*[snapshots.read_published(spark, database, name) for name in ("members", "purchases")])


SALES_DATABASE_BUILD_SQL = f"""
WITH members AS (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS member_id, membership_id, first_name, last_name
  FROM ({CLEAN_APPLICATIONS_SQL}) WHERE accepted
), purchases AS (SELECT 0 AS transaction_id), {JUDGED_BASKETS_SQL.replace("WITH", "", 1)}
SELECT m.member_id, m.membership_id, first_name, last_name, count(h.member_id) AS sales,
       coalesce(sum(total_price), 0)::DECIMAL(24,2) AS total_spent
FROM members m LEFT JOIN headers h USING (member_id) GROUP BY ALL
"""

SALES_TABLES_PUBLISH_SQL = r"""
WITH judged_members AS (
  SELECT *, CASE
      WHEN member_id IS NULL OR membership_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
           OR date_of_birth IS NULL OR mobile_no IS NULL OR above_18 IS NULL OR loaded_at IS NULL
           OR NOT regexp_matches(mobile_no, '^[0-9]{8}\z') THEN 'check'
      WHEN count(*) OVER (PARTITION BY member_id) > 1 THEN 'repeated_key' END AS reason
  FROM members
), judged_items AS (
  SELECT *, CASE
      WHEN item_id IS NULL OR item_name IS NULL OR manufacturer_name IS NULL OR cost IS NULL OR weight_kg IS NULL
           OR cost < 0 OR weight_kg <= 0 THEN 'check'
      WHEN count(*) OVER (PARTITION BY item_id) > 1
           OR count(*) OVER (PARTITION BY item_name, manufacturer_name) > 1 THEN 'repeated_key' END AS reason
  FROM catalogue
), judged_purchases AS (
  SELECT *, CASE
      WHEN transaction_id IS NULL OR member_id IS NULL OR transaction_ts IS NULL OR total_price IS NULL
           OR total_weight_kg IS NULL OR status IS NULL OR total_price < 0 OR total_weight_kg < 0
           OR status NOT IN ('pending', 'completed') THEN 'check'
      WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'repeated_key'
      WHEN member_id NOT IN (SELECT member_id FROM judged_members WHERE reason IS NULL) THEN 'missing_parent'
    END AS reason
  FROM purchases
), judged_lines AS (
  SELECT *, CASE
      WHEN transaction_id IS NULL OR item_id IS NULL OR quantity IS NULL OR unit_price IS NULL
           OR unit_weight_kg IS NULL OR quantity <= 0 OR unit_price < 0 OR unit_weight_kg <= 0 THEN 'check'
      WHEN count(*) OVER (PARTITION BY transaction_id, item_id) > 1 THEN 'repeated_key'
      WHEN transaction_id NOT IN (SELECT transaction_id FROM judged_purchases WHERE reason IS NULL)
           OR item_id NOT IN (SELECT item_id FROM judged_items WHERE reason IS NULL) THEN 'missing_parent'
    END AS reason
  FROM purchase_items
)
SELECT 'members' AS table_name, member_id::VARCHAR AS row_key, reason FROM judged_members WHERE reason IS NOT NULL
UNION ALL SELECT 'catalogue', item_id::VARCHAR, reason FROM judged_items WHERE reason IS NOT NULL
UNION ALL SELECT 'purchases', transaction_id::VARCHAR, reason FROM judged_purchases WHERE reason IS NOT NULL
UNION ALL SELECT 'purchase_items', transaction_id::VARCHAR || ':' || item_id::VARCHAR, reason
FROM judged_lines WHERE reason IS NOT NULL
"""
