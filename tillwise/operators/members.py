"""Loading accepted applications into the members table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.keys import assign_consecutive_ids, next_key
from tillwise.operators.quality import check_rows, sales_table_rules

MEMBER_COLUMNS = ["member_id", "membership_id", "first_name", "last_name", "email", "date_of_birth",
                  "mobile_no", "above_18", "loaded_at"]


class LoadRefused(RuntimeError):
    """Raised when rows of a load break the table's constraints; nothing is written."""


def new_member_rows(accepted: DataFrame, members: DataFrame, loaded_at: dt.datetime,
                    order_by: tuple[str, ...] = ("source_file", "line_no"), keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed member rows for accepted applications, keyed after the largest existing member_id.

    Nothing is de-duplicated: a repeat applicant gets another row. Keys run
    consecutively in the order of ``order_by``. Columns named in ``keep`` are
    passed on.
    """
    start = next_key(members, "member_id")
    keyed = assign_consecutive_ids(accepted, list(order_by), start, "member_id")
    return keyed.select(
        *keep, "member_id", "membership_id", "first_name", "last_name", "email",
        F.try_to_date("date_of_birth", "yyyyMMdd").alias("date_of_birth"), "mobile_no", "above_18",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def member_violations(rows: DataFrame) -> DataFrame:
    """NOT NULL and CHECK violations of the members table among ``rows``."""
    return check_rows(rows, sales_table_rules()["members"])


def validate_member_rows(rows: DataFrame) -> None:
    """Raise :class:`LoadRefused` when any row breaks a members constraint."""
    bad = member_violations(rows).limit(20).collect()
    if bad:
        raise LoadRefused(f"member load refused, for example: {[tuple(r) for r in bad]}")
