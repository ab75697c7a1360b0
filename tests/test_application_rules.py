"""Table-driven cases for each application rule, on small rows built here."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tillwise.functions import applications as rules
from tillwise.operators.applications import clean_applications

# Made-up names, birthdays, mobiles and e-mails, including deliberately malformed ones.
NAMES = [
    ("Mr. Larry Grimes MD", "Larry", "Grimes"),
    ("Adam Smith Jr.", "Adam", "Smith"),
    ("Dr. Mrs.  Ada Tan MD", "Ada", "Tan"),
    ("Dr. Mrs. Ada Tan MD PhD", "Ada", "Tan"),
    ("Ada Tan Ph.D.", "Ada", "Tan Ph.D."),
    ("Ada Van Dyke", "Ada", "Van Dyke"),
    ("Ada Tan, Jr.", "Ada", "Tan,"),
    ("MISS\tada o'neil-tan", "ada", "o'neil-tan"),
    ("　Ada Tan III\n", "Ada", "Tan"),
    ("Mr. Tan", None, None),
    ("Ada V", None, None),
    ("Dr. MD", None, None),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
    ("Δημήτρης Παπαδόπουλος", "Δημήτρης", "Παπαδόπουλος"),
]

DATES = [
    ("1974-09-10", "19740910"), ("1986/01/10", "19860110"), ("07/03/2016", "20160703"),
    ("05-04-1990", "19900405"), ("1974-9-1", "19740901"), (" 1974-09-10\t", "19740910"),
    ("not-a-date", None), ("", None), (None, None), ("1974-02-30", None), ("2/7/74", None),
    ("1974-009-01", None), ("0000-01-01", None), ("19860110", None), ("2024-02-29", "20240229"),
    ("2023-02-29", None), ("31/06/2000", None), ("1990-06-31", None),
    ("١٩٩٠-٠١-٠١", None), ("unknown", None),
]

AGES = [("20040101", True), ("19880229", True), ("20040102", False), ("20040229", False),
        (None, False), ("99991231", False)]

MOBILES = [("40601711", True), (" 40601711 ", True), ("40601711\n", True), ("406017", False),
           ("406017112", False), ("4060171a", False), ("", False), (None, False), ("4060 1711", False),
           ("+4060171", False), ("４０６０１７１１", False), ("٤٠٦٠١٧١١", False)]

EMAILS = [("a@b.com", True), ("a@b.net", True), ("a@.com", True), ("a@b@c.net", True), (" a@b.com", True),
          ("a@b.biz", False), ("a@b.org", False), ("ab.com", False), ("", False), (None, False),
          ("@b.com", False), ("a@b.COM", False), ("a@b.com ", False)]


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_names(spark):
    got = _one(spark, [n for n, _, _ in NAMES], lambda c: F.struct(rules.first_name(c), rules.last_name(c)))
    assert [tuple(g) for g in got] == [(f, last) for _, f, last in NAMES]


def test_birthdays(spark):
    assert _one(spark, [d for d, _ in DATES], rules.birthday) == [want for _, want in DATES]


def test_ages(spark):
    assert _one(spark, [d for d, _ in AGES], rules.above_age) == [want for _, want in AGES]


def test_mobiles(spark):
    assert _one(spark, [m for m, _ in MOBILES], rules.mobile_valid) == [want for _, want in MOBILES]


def test_emails(spark):
    assert _one(spark, [e for e, _ in EMAILS], rules.email_valid) == [want for _, want in EMAILS]


def test_membership_id(spark):
    got = spark.range(1).select(rules.membership_id(F.lit("Dixon"), F.lit("19860110"))).first()[0]
    assert got == "Dixon_3864b"


def test_clean_record_and_outcome(spark):
    # Made-up applicants; each row breaks at most one rule.
    rows = [
        ("f.csv", 1, "Mr. Larry Grimes MD", "larry@example.com", "1986/01/10", " 40601711 "),
        ("f.csv", 2, "Tim Young", "tim@example.net", "2015-03-04", "12345678"),
        ("f.csv", 3, "Ada Tan", "ada@example.com ", "1974-09-10", "12345678"),
        ("f.csv", 4, "Ada", "ada@example.com", "1974-09-10", "12345678"),
        ("f.csv", 5, "Ada Tan", None, "31/31/1990", None),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no int, name string, email string, "
                                     "date_of_birth string, mobile_no string")
    out = {r.line_no: r for r in clean_applications(df).collect()}
    assert out[1].accepted and out[1].membership_id == "Grimes_3864b" and out[1].mobile_no == "40601711"
    assert not out[2].accepted and not out[2].above_18 and out[2].membership_id is None
    assert not out[3].accepted and out[3].email == "ada@example.com"
    assert not out[4].accepted and out[4].first_name == "" and out[4].last_name == ""
    assert out[5].date_of_birth == "31/31/1990" and out[5].email == "" and out[5].mobile_no == ""
    assert all(v is not None for r in out.values() for k, v in r.asDict().items() if k != "membership_id")


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_outcome_does_not_depend_on_partitioning(spark, sf_dir, partitions):
    apps = spark.read.parquet(f"{sf_dir}/applications.parquet").repartition(partitions)
    counts = clean_applications(apps.dropDuplicates(["source_file", "line_no"])) \
        .groupBy("accepted").count().collect()
    assert sorted((r.accepted, r["count"]) for r in counts) == sorted(
        (r.accepted, r["count"]) for r in clean_applications(
            spark.read.parquet(f"{sf_dir}/applications.parquet").dropDuplicates(["source_file", "line_no"])
        ).groupBy("accepted").count().collect())


def test_a_name_is_cleaned_once_per_row(spark):
    apps = spark.createDataFrame([], "source_file string, line_no int, name string, email string, date_of_birth string, mobile_no string")
    with redirect_stdout(io.StringIO()) as shown:
        clean_applications(apps).explain("extended")
    analyzed = shown.getvalue().split("== Analyzed Logical Plan ==")[1].split("== Optimized")[0]
    assert analyzed.count("miss|dr") == 1
