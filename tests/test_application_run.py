"""CSV drops bound by header, outcome folders and the quality gate."""

from __future__ import annotations

import glob
import os

import pytest

from tillwise.operators.applications import QualityGateError, quality_gate
from tillwise.plans.application_run import run_applications, stamp_for

# Made-up applicants for the tests.
ADULT = ("Mr. Larry Grimes MD", "larry@example.com", "1986/01/10", "40601711")
CHILD = ("Tim Young", "tim@example.net", "2015-03-04", "12345678")


def _write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as handle:
        handle.write(text)


def _csv_line(values):
    return ",".join('"' + v.replace('"', '""') + '"' for v in values) + "\n"


def test_run_writes_both_outputs_and_counts(spark, scratch):
    drop, out = os.path.join(scratch, "drop"), os.path.join(scratch, "out")
    _write(drop, "a.csv", "name,email,date_of_birth,mobile_no\n" + _csv_line(ADULT) + _csv_line(CHILD))
    _write(drop, "b.csv", "email,name,date_of_birth,mobile_no\n"
           + _csv_line(("ada@example.com", "Ada Tan", "1974-09-10", "12345678")))
    result = run_applications(spark, drop, out, "20260501_100000")
    assert (result.successful, result.unsuccessful) == (2, 1)
    ok = spark.read.option("header", True).csv(f"{out}/successful/run_stamp=20260501_100000")
    assert ok.columns == ["membership_id", "first_name", "last_name", "email", "date_of_birth",
                          "mobile_no", "above_18"]
    assert {r.membership_id for r in ok.collect()} == {"Grimes_3864b", "Tan_" + r_hash("19740910")}
    assert {r.above_18 for r in ok.collect()} == {"True"}
    bad = spark.read.option("header", True).csv(f"{out}/unsuccessful/run_stamp=20260501_100000")
    assert bad.columns[0] == "first_name" and bad.collect()[0].above_18 == "False"


def r_hash(text):
    import hashlib
    return hashlib.sha256(text.encode()).hexdigest()[:5]


def test_same_stamp_replaces_and_other_stamps_stay(spark, scratch):
    drop, out = os.path.join(scratch, "drop"), os.path.join(scratch, "out")
    _write(drop, "a.csv", "name,email,date_of_birth,mobile_no\n" + _csv_line(ADULT))
    run_applications(spark, drop, out, "20260501_100000")
    run_applications(spark, drop, out, "20260501_110000")
    run_applications(spark, drop, out, "20260501_100000")
    for stamp in ("20260501_100000", "20260501_110000"):
        assert spark.read.option("header", True).csv(f"{out}/successful/run_stamp={stamp}").count() == 1
        files = glob.glob(f"{out}/unsuccessful/run_stamp={stamp}/*.csv")
        assert files and any(open(f).read().startswith("first_name,") for f in files)


def test_empty_folder_fails_the_gate_after_writing(spark, scratch):
    drop, out = os.path.join(scratch, "drop"), os.path.join(scratch, "out")
    os.makedirs(drop)
    with pytest.raises(QualityGateError):
        run_applications(spark, drop, out, "20260501_100000")
    assert os.path.isdir(f"{out}/successful/run_stamp=20260501_100000")


@pytest.mark.parametrize("ok,bad,passes", [(0, 0, False), (1, 50, False), (1, 49, True), (5, 0, True)])
def test_gate_threshold(ok, bad, passes):
    if passes:
        quality_gate(ok, bad)
    else:
        with pytest.raises(QualityGateError):
            quality_gate(ok, bad)


def test_stamp_for_hour():
    import datetime as dt
    assert stamp_for(dt.datetime(2026, 5, 3, 19, 42, 7)) == "20260503_190000"
