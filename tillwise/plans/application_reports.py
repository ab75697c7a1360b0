"""Application reports over the stored ``applications`` table.

Each function takes a session and the folder holding the tables and returns a
DataFrame. Duplicated file landings are removed first, then the column rules
run as one projection. The ``*_SQL`` constants state the same results as DuckDB
SQL over the tables registered as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import applications as rules
from tillwise.operators import applications as ops
from tillwise.operators.clusters import repeat_applicant_clusters as cluster_applicants
from tillwise.sources.tables import read_table

def load_applications(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct applications, one per (source_file, line_no), with only the raw columns asked for."""
    return ops.distinct_applications(
        read_table(spark, tables_dir, "applications", *ops.APPLICATION_KEY, *columns))


def applicant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last name of every application after removing titles and suffixes."""
    apps = load_applications(spark, tables_dir, "name")
    return apps.select("source_file", "line_no",
                       rules.first_name(F.col("name")).alias("first_name"),
                       rules.last_name(F.col("name")).alias("last_name"))


def birthday_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every application's birthday as yyyyMMdd, or null when no accepted layout fits."""
    apps = load_applications(spark, tables_dir, "date_of_birth")
    return apps.select("source_file", "line_no", rules.birthday(F.col("date_of_birth")).alias("birthday"))


def adult_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each applicant was at least 18 on 1 January 2022."""
    apps = load_applications(spark, tables_dir, "date_of_birth")
    return apps.select("source_file", "line_no",
                       rules.above_age(rules.birthday(F.col("date_of_birth"))).alias("above_18"))


def mobile_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each mobile number is exactly eight ASCII digits after trimming."""
    apps = load_applications(spark, tables_dir, "mobile_no")
    return apps.select("source_file", "line_no", rules.mobile_valid(F.col("mobile_no")).alias("mobile_valid"))


def email_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each e-mail has a local part and a .com or .net ending."""
    apps = load_applications(spark, tables_dir, "email")
    return apps.select("source_file", "line_no", rules.email_valid(F.col("email")).alias("email_valid"))


def clean_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, validated record of every application with its outcome."""
    return ops.clean_applications(load_applications(spark, tables_dir, *ops.RAW_TEXT))


def membership_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The membership ID minted for every accepted application."""
    raw = read_table(spark, tables_dir, "applications", *ops.APPLICATION_KEY, *ops.RAW_TEXT)
    # Copies of a row have equal IDs. Judging after the maximum keeps the rules from running twice.
    minted = ops.clean_applications(raw).groupBy(*ops.APPLICATION_KEY).agg(F.max("membership_id").alias("membership_id"))
    return minted.filter("membership_id IS NOT NULL")


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected counts over all distinct applications."""
    return ops.outcome_counts(clean_applications(spark, tables_dir))


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many applications fail each of the five acceptance rules."""
    return ops.rejection_reasons(load_applications(spark, tables_dir, *ops.RAW_TEXT))


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per birthday layout, how many values have a first or second number above 12."""
    return ops.date_format_profile(load_applications(spark, tables_dir, "date_of_birth"))


def hourly_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly drop slot: outcome counts, accepted share and gate verdict."""
    return ops.hourly_run_report(load_applications(spark, tables_dir, "dropped_at", *ops.RAW_TEXT))


def daily_distinct_applicants_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct applicant e-mails per drop day."""
    apps = read_table(spark, tables_dir, "applications", "dropped_at", "email")
    return ops.daily_distinct_applicants_approx(apps)


def repeat_applicant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications of the same applicant, linked transitively by shared e-mails or mobiles."""
    return cluster_applicants(load_applications(spark, tables_dir, "email", "mobile_no"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

_WS = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

ASSESSED_APPLICATIONS_SQL = rf"""
WITH apps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy_no FROM applications
  ) WHERE copy_no = 1
), norm AS (
  SELECT *,
    regexp_replace(regexp_replace(regexp_replace(name, '^{_WS}+|{_WS}+\z', '', 'g'), '{_WS}+', ' ', 'g'),
                   '(?i)^((mr|mrs|ms|miss|dr)\.*( |\z))+', '') AS name1,
    regexp_replace(date_of_birth, '^{_WS}+|{_WS}+\z', '', 'g') AS dob_t,
    regexp_replace(mobile_no, '^{_WS}+|{_WS}+\z', '', 'g') AS mobile_t,
    regexp_replace(email, '^{_WS}+|{_WS}+\z', '', 'g') AS email_t
  FROM apps
), parts AS (
  SELECT *,
    regexp_replace(name1, '(?i)((^| )(md|dds|dvm|phd|jr|sr|ii|iii|iv|v)\.*)+\z', '') AS core,
    CASE
      WHEN regexp_matches(dob_t, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}\z') THEN
        [split_part(dob_t, '-', 1), split_part(dob_t, '-', 2), split_part(dob_t, '-', 3)]
      WHEN regexp_matches(dob_t, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}\z') THEN
        [split_part(dob_t, '/', 1), split_part(dob_t, '/', 2), split_part(dob_t, '/', 3)]
      WHEN regexp_matches(dob_t, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}\z') THEN
        [split_part(dob_t, '/', 3), split_part(dob_t, '/', 1), split_part(dob_t, '/', 2)]
      WHEN regexp_matches(dob_t, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}\z') THEN
        [split_part(dob_t, '-', 3), split_part(dob_t, '-', 2), split_part(dob_t, '-', 1)]
    END AS ymd
  FROM norm
), parsed AS (
  SELECT *,
    CASE WHEN position(' ' IN core) > 0 THEN split_part(core, ' ', 1) END AS fname,
    CASE WHEN position(' ' IN core) > 0 THEN substr(core, position(' ' IN core) + 1) END AS lname,
    CASE WHEN ymd IS NOT NULL AND ymd[1] <> '0000' THEN
      strftime(try_strptime(ymd[1] || '-' || lpad(ymd[2], 2, '0') || '-' || lpad(ymd[3], 2, '0'), '%Y-%m-%d'), '%Y%m%d')
    END AS bday,
    coalesce(regexp_matches(mobile_t, '^[0-9]{{8}}\z'), false) AS mobile_ok,
    coalesce(regexp_matches(email, '(?s)^[^@]+@.*\.(com|net)\z'), false) AS email_ok
  FROM parts
), assessed AS (
  SELECT *,
    fname IS NOT NULL AS name_ok,
    bday IS NOT NULL AS birthday_ok,
    coalesce(strptime(bday, '%Y%m%d') <= DATE '2022-01-01' - INTERVAL 216 MONTH, false) AS adult
  FROM parsed
)
"""

CLEAN_APPLICATIONS_SQL = ASSESSED_APPLICATIONS_SQL + """
SELECT source_file, line_no,
  CASE WHEN name_ok AND birthday_ok AND adult AND mobile_ok AND email_ok
       THEN lname || '_' || substr(sha256(bday), 1, 5) END AS membership_id,
  coalesce(fname, '') AS first_name, coalesce(lname, '') AS last_name,
  coalesce(email_t, '') AS email, coalesce(bday, dob_t, '') AS date_of_birth,
  coalesce(mobile_t, '') AS mobile_no, adult AS above_18,
  name_ok AND birthday_ok AND adult AND mobile_ok AND email_ok AS accepted
FROM assessed
"""

APPLICANT_NAMES_SQL = ASSESSED_APPLICATIONS_SQL + """
SELECT source_file, line_no, fname AS first_name, lname AS last_name FROM assessed
"""

BIRTHDAY_NORMALIZATION_SQL = ASSESSED_APPLICATIONS_SQL + """
SELECT source_file, line_no, bday AS birthday FROM assessed
"""

ADULT_FLAGS_SQL = ASSESSED_APPLICATIONS_SQL + """
SELECT source_file, line_no, adult AS above_18 FROM assessed
"""

MOBILE_CHECKS_SQL = ASSESSED_APPLICATIONS_SQL + """
SELECT source_file, line_no, mobile_ok AS mobile_valid FROM assessed
"""

EMAIL_CHECKS_SQL = ASSESSED_APPLICATIONS_SQL + """
SELECT source_file, line_no, email_ok AS email_valid FROM assessed
"""

MEMBERSHIP_IDS_SQL = f"""
SELECT source_file, line_no, membership_id FROM ({CLEAN_APPLICATIONS_SQL}) WHERE accepted
"""

OUTCOME_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE accepted)::BIGINT AS successful,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS unsuccessful
FROM ({CLEAN_APPLICATIONS_SQL})
"""

REJECTION_REASONS_SQL = ASSESSED_APPLICATIONS_SQL + """
SELECT 'name' AS rule, count(*) FILTER (WHERE NOT name_ok)::BIGINT AS failed FROM assessed
UNION ALL SELECT 'birthday', count(*) FILTER (WHERE NOT birthday_ok) FROM assessed
UNION ALL SELECT 'age', count(*) FILTER (WHERE NOT adult) FROM assessed
UNION ALL SELECT 'mobile', count(*) FILTER (WHERE NOT mobile_ok) FROM assessed
UNION ALL SELECT 'email', count(*) FILTER (WHERE NOT email_ok) FROM assessed
"""

DATE_FORMAT_PROFILE_SQL = ASSESSED_APPLICATIONS_SQL + r"""
, shaped AS (
  SELECT CASE
      WHEN regexp_matches(dob_t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z') THEN 'year_dash'
      WHEN regexp_matches(dob_t, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z') THEN 'year_slash'
      WHEN regexp_matches(dob_t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z') THEN 'slash_year'
      WHEN regexp_matches(dob_t, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z') THEN 'dash_year'
      ELSE 'other' END AS shape, dob_t
  FROM assessed
), numbered AS (
  SELECT shape,
    CASE shape WHEN 'year_dash' THEN split_part(dob_t, '-', 2) WHEN 'year_slash' THEN split_part(dob_t, '/', 2)
               WHEN 'slash_year' THEN split_part(dob_t, '/', 1) WHEN 'dash_year' THEN split_part(dob_t, '-', 1)
    END::INT AS n1,
    CASE shape WHEN 'year_dash' THEN split_part(dob_t, '-', 3) WHEN 'year_slash' THEN split_part(dob_t, '/', 3)
               WHEN 'slash_year' THEN split_part(dob_t, '/', 2) WHEN 'dash_year' THEN split_part(dob_t, '-', 2)
    END::INT AS n2
  FROM shaped
)
SELECT shape, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE n1 > 12)::BIGINT AS first_over_12,
       count(*) FILTER (WHERE n2 > 12)::BIGINT AS second_over_12
FROM numbered GROUP BY shape
"""

HOURLY_RUN_REPORT_SQL = ASSESSED_APPLICATIONS_SQL + """
, per_hour AS (
  SELECT date_trunc('hour', dropped_at) AS hour,
         count(*) FILTER (WHERE name_ok AND birthday_ok AND adult AND mobile_ok AND email_ok)::BIGINT AS successful,
         count(*) FILTER (WHERE NOT (name_ok AND birthday_ok AND adult AND mobile_ok AND email_ok))::BIGINT AS unsuccessful
  FROM assessed GROUP BY 1
), hours AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM per_hour
)
SELECT strftime(h.hour, '%Y%m%d_%H%M%S') AS run_stamp,
       coalesce(p.successful, 0) AS successful, coalesce(p.unsuccessful, 0) AS unsuccessful,
       CASE WHEN coalesce(p.successful, 0) + coalesce(p.unsuccessful, 0) > 0
            THEN p.successful / (p.successful + p.unsuccessful) END::DOUBLE AS accepted_share,
       coalesce(p.successful + p.unsuccessful > 0 AND p.successful / (p.successful + p.unsuccessful) >= 0.02, false) AS passed
FROM hours h LEFT JOIN per_hour p USING (hour)
"""
