"""Appending accepted applications to the members table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import members as ops
from tillwise.operators.applications import ACCEPTED_COLUMNS
from tillwise.plans.application_reports import CLEAN_APPLICATIONS_SQL, clean_applications
from tillwise.sources import snapshots
from tillwise.sources.csv_drops import read_outcome
from tillwise.sources.tables import STORAGE_KEYS, read_table


def member_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New member rows for every accepted application, checked before they are returned.

    ``loaded_at`` is the latest arrival time in the application drop, so a
    rerun over the same drop produces the same rows.
    """
    accepted = clean_applications(spark, tables_dir).filter("accepted")
    loaded_at = read_table(spark, tables_dir, "applications", "received_at").agg(F.max("received_at")).first()[0]
    rows = ops.new_member_rows(accepted, read_table(spark, tables_dir, "members"), loaded_at)
    ops.validate_member_rows(rows)
    return rows


def load_members(spark: SparkSession, database: str, outcome_dir: str, run_stamp: str,
                 loaded_at: dt.datetime) -> bool:
    """Append the accepted rows that one application run wrote to the members table of a database folder.

    Only the new rows are written. Each is validated first; one bad row refuses the whole load. The
    stamps of loaded runs are published with the members, so loading a run
    again adds nobody. Returns whether anything was published.
    """
    current = snapshots.read_published(spark, database, "members")
    if "member_loads" in snapshots.current_parts(spark, database):
        earlier = snapshots.read_published(spark, database, "member_loads")
        if earlier.filter(F.col("run_stamp") == run_stamp).limit(1).count():
            return False
    accepted = read_outcome(spark, outcome_dir, "successful", run_stamp, ACCEPTED_COLUMNS)
    typed = accepted.withColumn("above_18", F.col("above_18").cast("boolean"))
    rows = ops.new_member_rows(typed, current, loaded_at, tuple(ACCEPTED_COLUMNS)).checkpoint(eager=True)
    ops.validate_member_rows(rows)
    run = spark.createDataFrame([(run_stamp,)], "run_stamp string")
    snapshots.publish_tables(spark, database, {}, {"members": rows, "member_loads": run}, STORAGE_KEYS)
    return True


MEMBER_LOAD_SQL = """
WITH clean AS ({clean_sql})
SELECT (SELECT max(member_id) FROM members) + row_number() OVER (ORDER BY source_file, line_no) AS member_id,
       membership_id, first_name, last_name, email, strptime(date_of_birth, '%Y%m%d')::DATE AS date_of_birth,
       mobile_no, above_18, (SELECT max(received_at) FROM applications) AS loaded_at
FROM clean WHERE accepted
""".format(clean_sql=CLEAN_APPLICATIONS_SQL)
