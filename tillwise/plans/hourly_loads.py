"""Many hourly application runs at once, and the members they add.

An hourly schedule runs one drop at a time. After an outage, or to rebuild the
members table, this job does the same for every hour of a table of applications
in one pass: written output, gate and load stay separate for each hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.time import utc_hour
from tillwise.operators import applications as ops
from tillwise.operators import members as member_ops
from tillwise.operators.quality import broken_rules, sales_table_rules
from tillwise.plans.application_reports import ASSESSED_APPLICATIONS_SQL, CLEAN_APPLICATIONS_SQL, load_applications
from tillwise.session import scratch_path
from tillwise.sources import snapshots
from tillwise.sources.csv_drops import read_outcome, write_outcomes
from tillwise.sources.tables import STORAGE_KEYS, read_table


def run_hours(applications: DataFrame, outcome_dir: str) -> DataFrame:
    """Write the accepted and rejected rows of every hour; return run_stamp and passed for each."""
    stamp = F.date_format(utc_hour("dropped_at"), "yyyyMMdd_HHmmss")
    records = ops.clean_applications(applications.withColumn("run_stamp", stamp), keep=("run_stamp",)).persist()
    accepted = F.count_if("accepted")
    verdicts = (records.groupBy("run_stamp")
                .agg(ops.gate_passes(accepted, F.count(F.lit(1)) - accepted).alias("passed")).checkpoint(eager=True))
    write_outcomes(records.filter("accepted").select("run_stamp", *ops.ACCEPTED_COLUMNS), outcome_dir, "successful", verdicts)
    write_outcomes(records.filter("NOT accepted").select("run_stamp", *ops.REJECTED_COLUMNS), outcome_dir,
                   "unsuccessful", verdicts)
    records.unpersist()
    return verdicts


def load_hours(spark: SparkSession, database: str, outcome_dir: str, verdicts: DataFrame,
               loaded_at: dt.datetime) -> DataFrame:
    """Append the written accepted rows of every hour that passed; return the new members with their run_stamp.

    An hour with a row that breaks a constraint of the members table adds
    nobody, and neither does an hour that was loaded before. Later hours get
    higher keys.
    """
    current = snapshots.read_published(spark, database, "members")
    due = verdicts.filter("passed").select("run_stamp")
    if "member_loads" in snapshots.current_parts(spark, database):
        due = due.join(snapshots.read_published(spark, database, "member_loads"), "run_stamp", "left_anti")
    accepted = read_outcome(spark, outcome_dir, "successful", None, ops.ACCEPTED_COLUMNS).join(due, "run_stamp")
    rows = member_ops.new_member_rows(
        accepted.withColumn("above_18", F.col("above_18").cast("boolean")), current, loaded_at,
        ("run_stamp", *ops.ACCEPTED_COLUMNS), keep=("run_stamp",))
    bad = rows.filter(F.size(broken_rules(sales_table_rules()["members"])) > 0).select("run_stamp").distinct()
    added = rows.join(bad, "run_stamp", "left_anti").checkpoint(eager=True)
    snapshots.publish_tables(spark, database, {}, {
        "members": added.drop("run_stamp"), "member_loads": added.select("run_stamp").distinct()}, STORAGE_KEYS)
    return added


def backfill_hours(applications: DataFrame, outcome_dir: str) -> DataFrame:
    """Make every run of every hour that is due for these applications, reruns for late files included.

    An hour first runs at its end, over what has arrived by then. Rows that
    arrive later make it run again at the next full hour, over all its rows. The
    counts of every run come from sums per hour and run; the outputs, which each
    rerun replaces, are written once, as the hour's last run leaves them. Returns
    run_stamp, run_at, successful, unsuccessful and passed of every run, recorded
    after the outputs.
    """
    hour_of = lambda column: F.timestamp_seconds(F.floor(F.unix_seconds(column) / 3600) * 3600)
    one = F.expr("INTERVAL 1 HOUR")
    timed = applications.withColumn("hour", hour_of("dropped_at")).withColumn(
        "run_at", F.greatest(F.col("hour") + one, hour_of("received_at") + one))
    records = ops.clean_applications(timed, keep=("hour", "run_at")).persist()
    counts = records.groupBy("hour", "run_at").agg(F.count_if(F.col("accepted")).alias("successful"),
                                                   F.count_if(~F.col("accepted")).alias("unsuccessful"))
    hours = (counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).filter("first IS NOT NULL")
             .select(F.explode(F.sequence("first", "last", one)).alias("hour")))
    none = F.lit(0).cast("bigint")
    planned = hours.select("hour", (F.col("hour") + one).alias("run_at"), none.alias("successful"), none.alias("unsuccessful"))
    so_far = Window.partitionBy("hour").orderBy("run_at")  # one row per run
    stamp = F.date_format(utc_hour("hour"), "yyyyMMdd_HHmmss").alias("run_stamp")
    runs = (counts.unionByName(planned).groupBy("hour", "run_at")
            .agg(F.sum("successful").alias("successful"), F.sum("unsuccessful").alias("unsuccessful"))
            .select(stamp, "run_at", *(F.sum(c).over(so_far).alias(c) for c in ("successful", "unsuccessful")))
            .withColumn("passed", ops.gate_passes(F.col("successful"), F.col("unsuccessful"))).checkpoint())
    write_outcomes(records.filter("accepted").select(stamp, *ops.ACCEPTED_COLUMNS), outcome_dir, "successful", runs)
    write_outcomes(records.filter("NOT accepted").select(stamp, *ops.REJECTED_COLUMNS), outcome_dir, "unsuccessful", runs)
    records.unpersist()
    runs.write.mode("overwrite").parquet(f"{outcome_dir.rstrip('/')}/verdicts")
    return runs


def application_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of the hourly drops over the whole table of applications."""
    folder = scratch_path(spark, "application-backfill")
    return backfill_hours(load_applications(spark, tables_dir, "dropped_at", "received_at", *ops.RAW_TEXT), folder)


def membership_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members that the hourly runs over the stored applications add."""
    root = scratch_path(spark, "hourly-load")
    applications = load_applications(spark, tables_dir, "dropped_at", *ops.RAW_TEXT)
    loaded_at = read_table(spark, tables_dir, "applications", "received_at").agg(F.max("received_at")).first()[0]
    snapshots.publish_tables(spark, f"{root}/database", {"members": read_table(spark, tables_dir, "members")})
    verdicts = run_hours(applications, f"{root}/outcomes")
    return load_hours(spark, f"{root}/database", f"{root}/outcomes", verdicts, loaded_at).drop("loaded_at")


#: Without member_id, whose order within an hour is free.
HOURLY_MEMBERS_SQL = f"""
WITH landed AS (
  SELECT source_file, line_no, strftime(min(dropped_at), '%Y%m%d_%H0000') AS run_stamp FROM applications GROUP BY ALL
), records AS (
  SELECT *, avg(accepted::INT) OVER (PARTITION BY run_stamp) AS share
  FROM ({CLEAN_APPLICATIONS_SQL}) JOIN landed USING (source_file, line_no)
)
SELECT run_stamp, membership_id, first_name, last_name, email, strptime(date_of_birth, '%Y%m%d')::DATE AS date_of_birth,
       mobile_no, above_18
FROM records WHERE accepted AND share >= 0.02
"""

APPLICATION_BACKFILL_SQL = ASSESSED_APPLICATIONS_SQL + """
, landed AS (
  SELECT date_trunc('hour', dropped_at) AS hour, received_at, name_ok AND birthday_ok AND adult AND mobile_ok AND email_ok AS ok
  FROM assessed
), hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM landed),
runs AS (
  SELECT hour, hour + INTERVAL 1 HOUR AS run_at FROM hours
  UNION SELECT hour, date_trunc('hour', received_at) + INTERVAL 1 HOUR FROM landed WHERE received_at >= hour + INTERVAL 1 HOUR
)
SELECT strftime(runs.hour, '%Y%m%d_%H%M%S') AS run_stamp, run_at, count(*) FILTER (WHERE ok) AS successful,
       count(*) FILTER (WHERE NOT ok) AS unsuccessful, coalesce(avg(ok::INT) >= 0.02, false) AS passed
FROM runs LEFT JOIN landed ON landed.hour = runs.hour AND received_at < run_at GROUP BY runs.hour, run_at
"""
