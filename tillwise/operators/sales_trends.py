"""How members keep buying and how logistics keeps up, week by week and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.time import utc_date


def member_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Per cohort of members (week of the first purchase) and later week: members, buyers and revenue.

    Weeks begin on Monday, UTC. Purchases are first summed per member and week,
    so a very active member costs one row a week from there on. Weeks in which
    nobody of a cohort buys are listed with zeros.
    """
    week = F.to_date(F.date_trunc("week", utc_date("transaction_ts")))
    weekly = (purchases.join(members.select("member_id"), "member_id", "left_semi")
              .groupBy("member_id", week.alias("week")).agg(F.sum("total_price").alias("revenue"))
              .withColumn("cohort_week", F.min("week").over(Window.partitionBy("member_id"))))
    bought = weekly.groupBy("cohort_week", "week").agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    # One row per cohort and week from here on.
    last = F.max("week").over(Window.partitionBy(F.lit(0)))
    cohorts = (bought.withColumn("last", last).filter("week = cohort_week")
               .select("cohort_week", F.col("buyers").alias("members"),
                       F.explode(F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAYS"))).alias("week")))
    return cohorts.join(bought, ["cohort_week", "week"], "left").select(
        "cohort_week", "week", "members", F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"))


def fulfilment_backlog(purchases: DataFrame) -> DataFrame:
    """Per UTC day from the first sale on: sales made, sales completed, and number and weight of those still open.

    A sale counts as completed when its status is 'completed', at the earliest
    when it was made. Sales and completions are summed per day before the days
    are added up in order.
    """
    done = F.greatest(F.coalesce("completed_at", "transaction_ts"), "transaction_ts")
    weight = F.coalesce("total_weight_kg", F.lit(0)).cast("decimal(22,3)")
    none = F.lit(0).cast("bigint")
    completed_on = F.when(F.col("status") == "completed", utc_date(done))
    sales = (purchases.groupBy(utc_date("transaction_ts").alias("made"), completed_on.alias("done"))
             .agg(F.count("*").alias("n"), F.sum(weight).cast("decimal(22,3)").alias("kg")))
    made = sales.select(F.col("made").alias("day"), F.col("n").alias("sold"), none.alias("completed"), "kg")
    events = made.unionByName(sales.filter("done IS NOT NULL").select(
        F.col("done").alias("day"), none.alias("sold"), F.col("n").alias("completed"), (-F.col("kg")).alias("kg")))
    daily = events.groupBy("day").agg(F.sum("sold").alias("sold"), F.sum("completed").alias("completed"), F.sum("kg").alias("kg"))
    days = (daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.orderBy("day")
    return (days.join(daily, "day", "left").na.fill(0, ["sold", "completed"])
            .select("day", "sold", "completed", F.sum(F.col("sold") - F.col("completed")).over(so_far).alias("open_sales"),
                    F.coalesce(F.sum("kg").over(so_far), F.lit(0)).cast("decimal(22,3)").alias("open_weight_kg")))
