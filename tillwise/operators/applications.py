"""Cleaning, validation, routing and run metrics for membership applications.

An application drop is treated as one batch. Rows are cleaned with a single
narrow projection (no shuffle); only the de-duplication of files that landed
twice and the per-run aggregates shuffle, and those aggregates are partial
(map-side) so a hot drop or day never concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import applications as rules
from tillwise.functions.text import strip_ws
from tillwise.functions.time import utc_date, utc_hour

APPLICATION_KEY = ["source_file", "line_no"]

CLEAN_COLUMNS = ["source_file", "line_no", "membership_id", "first_name", "last_name", "email",
                 "date_of_birth", "mobile_no", "above_18", "accepted"]
ACCEPTED_COLUMNS = ["membership_id", "first_name", "last_name", "email", "date_of_birth",
                    "mobile_no", "above_18"]
REJECTED_COLUMNS = ACCEPTED_COLUMNS[1:]

# Minimum accepted share of a run; exactly this share passes.
MIN_ACCEPTED_SHARE = 0.02


class QualityGateError(RuntimeError):
    """Raised when a run has no rows or too small an accepted share."""


RAW_TEXT = ["name", "email", "date_of_birth", "mobile_no"]


def distinct_applications(applications: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): a file that landed twice counts once.

    A second landing repeats its file row for row, so grouping on the key and
    the raw text collapses the copies with a hash aggregate (the earliest
    value of any other column, such as arrival times, is kept) instead of the
    sort-based aggregate that taking the first text value would need.
    """
    text = [c for c in RAW_TEXT if c in applications.columns]
    others = [c for c in applications.columns if c not in APPLICATION_KEY + text]
    grouped = applications.groupBy(*APPLICATION_KEY, *text).agg(*[F.min(c).alias(c) for c in others]) \
        if others else applications.select(*APPLICATION_KEY, *text).distinct()
    return grouped.select(*applications.columns)


def assess_applications(applications: DataFrame, cutoff: dt.date = rules.ADULT_CUTOFF,
                        years: int = rules.ADULT_YEARS) -> DataFrame:
    """Add the parsed parts and the five validity flags to every application row.

    Added columns: ``first_name``/``last_name`` (null when no name), ``birthday``
    (yyyyMMdd or null), ``above_18``, ``name_ok``, ``birthday_ok``,
    ``mobile_ok``, ``email_ok`` and ``accepted``; all flags are non-null.
    """
    # Texts that several rules start from are columns of their own, so each is cleaned once per row.
    cleaned = applications.select("*", rules.core_name(F.col("name")).alias("_core"),
                                  strip_ws(F.col("date_of_birth")).alias("_born"))
    parsed = cleaned.select(
        *applications.columns,
        rules.first_token(F.col("_core")).alias("_first"),
        rules.later_tokens(F.col("_core")).alias("_last"),
        rules.stripped_birthday(F.col("_born")).alias("_birthday"),
        rules.mobile_valid(F.col("mobile_no")).alias("mobile_ok"),
        rules.email_valid(F.col("email")).alias("email_ok"),
    )
    return (parsed
            .withColumn("name_ok", F.col("_first").isNotNull())
            .withColumn("birthday_ok", F.col("_birthday").isNotNull())
            .withColumn("_adult", rules.above_age(F.col("_birthday"), cutoff, years))
            .withColumn("_accepted", F.col("name_ok") & F.col("birthday_ok") & F.col("_adult")
                        & F.col("mobile_ok") & F.col("email_ok")))


def clean_applications(applications: DataFrame, cutoff: dt.date = rules.ADULT_CUTOFF,
                       years: int = rules.ADULT_YEARS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned record of every application with its accept or reject outcome.

    Names lose titles and suffixes; email and mobile are trimmed (empty when
    missing); the birthday is yyyyMMdd when it parses, else the trimmed raw text;
    accepted rows get a membership ID. Only ``membership_id`` can be null.
    Columns named in ``keep`` are passed on.
    """
    assessed = assess_applications(applications, cutoff, years)
    empty = F.lit("")
    return assessed.select(
        "source_file", "line_no",
        F.when(F.col("_accepted"), rules.membership_id(F.col("_last"), F.col("_birthday")))
         .alias("membership_id"),
        F.coalesce(F.col("_first"), empty).alias("first_name"),
        F.coalesce(F.col("_last"), empty).alias("last_name"),
        F.coalesce(strip_ws(F.col("email")), empty).alias("email"),
        F.coalesce(F.col("_birthday"), strip_ws(F.col("date_of_birth")), empty).alias("date_of_birth"),
        F.coalesce(strip_ws(F.col("mobile_no")), empty).alias("mobile_no"),
        F.col("_adult").alias("above_18"),
        F.col("_accepted").alias("accepted"), *keep,
    )


def route_applications(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned rows into the accepted and rejected outputs; every row lands on one side."""
    accepted = clean.filter(F.col("accepted")).select(*ACCEPTED_COLUMNS)
    rejected = clean.filter(~F.col("accepted")).select(*REJECTED_COLUMNS)
    return accepted, rejected


def outcome_counts(clean: DataFrame) -> DataFrame:
    """One row with the accepted and rejected counts (zeros for empty input)."""
    return clean.agg(
        F.count_if(F.col("accepted")).cast("bigint").alias("successful"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("unsuccessful"),
    )


def gate_passes(successful: Column, unsuccessful: Column,
                min_share: float = MIN_ACCEPTED_SHARE) -> Column:
    """Quality verdict: at least one row and an accepted share of at least ``min_share``."""
    total = successful + unsuccessful
    return F.coalesce((total > 0) & (F.try_divide(successful, total) >= F.lit(min_share)), F.lit(False))


def quality_gate(successful: int, unsuccessful: int, min_share: float = MIN_ACCEPTED_SHARE) -> None:
    """Raise :class:`QualityGateError` when a run fails the gate."""
    total = successful + unsuccessful
    if total == 0:
        raise QualityGateError("the run processed no applications")
    if successful / total < min_share:
        raise QualityGateError(
            f"accepted share {successful}/{total} is below the minimum of {min_share}")


def rejection_reasons(applications: DataFrame) -> DataFrame:
    """How many rows fail each acceptance rule; all five rules are always listed."""
    assessed = assess_applications(applications)
    counts = assessed.agg(
        F.count_if(~F.col("name_ok")).alias("name"),
        F.count_if(~F.col("birthday_ok")).alias("birthday"),
        F.count_if(~F.col("_adult")).alias("age"),
        F.count_if(~F.col("mobile_ok")).alias("mobile"),
        F.count_if(~F.col("email_ok")).alias("email"),
    )
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("failed"))
        for rule in ("name", "birthday", "age", "mobile", "email")
    ])).alias("r")).select("r.*")


def date_format_profile(applications: DataFrame) -> DataFrame:
    """Per birthday shape: rows, and how many have a first or second number above 12."""
    first, second = rules.date_parts(F.col("date_of_birth"))
    return (applications
            .select(rules.date_shape(F.col("date_of_birth")).alias("shape"),
                    first.alias("first"), second.alias("second"))
            .groupBy("shape")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.coalesce(F.col("first") > 12, F.lit(False))).cast("bigint").alias("first_over_12"),
                 F.count_if(F.coalesce(F.col("second") > 12, F.lit(False))).cast("bigint").alias("second_over_12")))


def hourly_run_report(applications: DataFrame, min_share: float = MIN_ACCEPTED_SHARE) -> DataFrame:
    """Per hourly drop slot from the first to the last: counts, share and gate verdict.

    Hours without a file are listed with zero counts and a failed verdict. The
    hour calendar is generated from the observed range, so it has one row per
    hour whatever the data volume.
    """
    per_hour = (assess_applications(applications)
                .groupBy(utc_hour("dropped_at").alias("hour"))
                .agg(F.count_if(F.col("_accepted")).cast("bigint").alias("successful"),
                     F.count_if(~F.col("_accepted")).cast("bigint").alias("unsuccessful")))
    calendar = (per_hour.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    report = calendar.join(per_hour, "hour", "left").na.fill(0, ["successful", "unsuccessful"])
    total = F.col("successful") + F.col("unsuccessful")
    return report.select(
        F.date_format("hour", "yyyyMMdd_HHmmss").alias("run_stamp"),
        "successful", "unsuccessful",
        F.when(total > 0, F.col("successful") / total).cast("double").alias("accepted_share"),
        gate_passes(F.col("successful"), F.col("unsuccessful"), min_share).alias("passed"),
    )


def contact_email(raw: Column) -> Column:
    """E-mail as a matching key: trimmed and lower-cased; null when empty."""
    text = F.lower(strip_ws(raw))
    return F.when(text != "", text)


def daily_distinct_applicants_approx(applications: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct applicant e-mails per drop day (HyperLogLog++ sketch, mergeable)."""
    return (applications
            .select(utc_date("dropped_at").alias("drop_date"), contact_email(F.col("email")).alias("email"))
            .groupBy("drop_date")
            .agg(F.approx_count_distinct("email", rsd).cast("double").alias("applicants_estimate")))
