"""Calendar values of stored instants, always in UTC.

Stored timestamps are instants; turning one into a date or an hour depends on
a time zone, and Spark would use the session's. Reports are defined on UTC
calendar days and hours, so these helpers take the UTC wall-clock time first,
whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding an instant, as a timestamp without time zone."""
    return F.date_trunc("hour", utc_wall_clock(ts))
