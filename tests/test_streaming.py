"""Streaming jobs on small inputs built here: restarts, re-landed files, header drift, redelivery."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import os
import time
from decimal import Decimal

import pytest

from tillwise.operators.applications import QualityGateError
from tillwise.streaming.applications import (check_verdicts, gate_verdicts, start_application_stream,
                                             stream_records)
from tillwise.streaming.baskets import STAGED_SCHEMA, current_headers, current_lines, process_basket_batch
from tillwise.streaming.uploads import UPLOAD_SCHEMA, start_upload_stream, stream_outcomes

HEADER = "name,email,date_of_birth,mobile_no\n"
# Made-up applicants.
ADULT = '"Ada Tan","ada@example.com","1974-09-10","12345678"\n'
ADULT2 = '"Larry Grimes","larry@example.com","1986/01/10","40601711"\n'
CHILD = '"Tim Young","tim@example.net","2015-03-04","12345678"\n'


#: Files of the tests land hours apart, as they do in production.
_clock = itertools.count(int(time.time()) - 48 * 3600, 3600)


def _land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, "." + name + ".tmp")
    with open(tmp, "w", encoding="utf-8") as handle:
        handle.write(text)
    landed = next(_clock)
    os.utime(tmp, (landed, landed))
    os.replace(tmp, os.path.join(folder, name))


def _run(spark, drop, out, ckpt):
    start_application_stream(spark, drop, out, ckpt, files_per_batch=1).awaitTermination()


def test_restart_processes_only_new_files_and_relanded_files_once(spark, scratch):
    drop, out, ckpt = (os.path.join(scratch, p) for p in ("drop", "out", "ckpt"))
    _land(drop, "a.csv", HEADER + ADULT + ADULT2)
    _land(drop, "b.csv", HEADER + ADULT2)
    _run(spark, drop, out, ckpt)
    first = {(r.source_file, r.line_no) for r in stream_records(spark, out).collect()}
    assert first == {("a.csv", 1), ("a.csv", 2), ("b.csv", 1)}
    time.sleep(1.1)
    _land(drop, "a.csv", HEADER + ADULT + ADULT2)
    _land(drop, "c.csv", HEADER + ADULT)
    _run(spark, drop, out, ckpt)
    rows = [(r.source_file, r.line_no) for r in stream_records(spark, out).collect()]
    assert sorted(rows) == sorted(first | {("c.csv", 1)})
    check_verdicts(spark, out)


def test_failed_gate_is_recorded_then_raised(spark, scratch):
    drop, out, ckpt = (os.path.join(scratch, p) for p in ("drop", "out", "ckpt"))
    _land(drop, "kids.csv", HEADER + CHILD * 3)
    _run(spark, drop, out, ckpt)
    assert len(stream_records(spark, out).collect()) == 3
    with pytest.raises(QualityGateError):
        check_verdicts(spark, out)


def test_columns_bind_by_each_files_own_header(spark, scratch):
    drop, out, ckpt = (os.path.join(scratch, p) for p in ("drop", "out", "ckpt"))
    _land(drop, "a.csv", HEADER + ADULT)
    # Made-up applicant in a file with reordered and extra columns.
    _land(drop, "b.csv", "mobile_no,extra,email,name,date_of_birth\n12345678,x,ada@example.com,Ada Tan,1974-09-10\n")
    start_application_stream(spark, drop, out, ckpt).awaitTermination()
    first, second = stream_records(spark, out).orderBy("source_file").drop("source_file").collect()
    assert first == second and first.accepted


def test_new_file_without_rows_fails_the_gate_and_relanding_does_not(spark, scratch):
    drop, out, ckpt = (os.path.join(scratch, p) for p in ("drop", "out", "ckpt"))
    _land(drop, "a.csv", HEADER + ADULT)
    _run(spark, drop, out, ckpt)
    time.sleep(1.1)
    _land(drop, "a.csv", HEADER + ADULT)
    _run(spark, drop, out, ckpt)
    check_verdicts(spark, out)
    _land(drop, "empty.csv", HEADER)
    _run(spark, drop, out, ckpt)
    with pytest.raises(QualityGateError):
        check_verdicts(spark, out)


def test_files_of_one_hour_are_judged_together(spark, scratch):
    drop, out, ckpt = (os.path.join(scratch, p) for p in ("drop", "out", "ckpt"))
    for name, rows, landed in [("a.csv", ADULT, 7205), ("b.csv", CHILD * 3, 10795), ("c.csv", "", 10805)]:
        _land(drop, name, HEADER + rows)
        os.utime(os.path.join(drop, name), (landed, landed))
    _run(spark, drop, out, ckpt)
    got = [(r.batch_hour.hour, r.successful, r.unsuccessful, r.passed)
           for r in gate_verdicts(spark, out).orderBy("batch_hour").collect()]
    assert got == [(2, 1, 3, True), (3, 0, 0, False)]


def _uploads(spark, rows):
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def test_redelivered_upload_after_restart_is_processed_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    png = bytes.fromhex("89504E470D0A1A0A") + b"\x00" * 24
    t0 = dt.datetime(2026, 5, 1, 12, 0)
    first = (1, "stream", "raw/1.png", t0, t0, "image/png", len(png), png, 0, 10)
    other = (2, "api", "raw/2.gif", t0, t0, "image/gif", 3, b"abc", None, None)
    _uploads(spark, [first, other]).write.mode("overwrite").parquet(os.path.join(src, "batch-0"))
    # The stream source reads files directly in the folder: move them up.
    for name in os.listdir(os.path.join(src, "batch-0")):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src, "batch-0", name), os.path.join(src, "0-" + name))
    start_upload_stream(spark, src, out, ckpt).awaitTermination()
    again = first[:4] + (t0 + dt.timedelta(days=2),) + first[5:]
    overdue = (3, "api", "raw/3.png", t0, t0 - dt.timedelta(days=45), "image/png", len(png), png, None, None)
    _uploads(spark, [again, overdue]).write.mode("overwrite").parquet(os.path.join(src, "batch-1"))
    for name in os.listdir(os.path.join(src, "batch-1")):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src, "batch-1", name), os.path.join(src, "1-" + name))
    start_upload_stream(spark, src, out, ckpt).awaitTermination()
    got = sorted((r.upload_id, r.outcome, r.reason) for r in stream_outcomes(spark, out).collect())
    assert got == [(1, "processed", None), (2, "dead_letter", "bad_signature"), (3, "processed", None)]


def test_fulfilment_stream_quarantine_matches_batch(spark, scratch):
    from tillwise.operators.changes import apply_completions
    from tillwise.streaming.fulfilment import (COMPLETION_SCHEMA, current_purchases, start_fulfilment_stream,
                                               stream_quarantine)
    t = dt.datetime(2026, 5, 2, 9, 0)
    purchases = spark.createDataFrame(
        [(1, 10, t, 5, 1, "pending", None), (2, 11, t, 7, 2, "pending", None)],
        "transaction_id bigint, member_id bigint, transaction_ts timestamp, total_price int, total_weight_kg int, "
        "status string, completed_at timestamp").selectExpr(
        "transaction_id", "member_id", "transaction_ts", "CAST(total_price AS DECIMAL(14,2)) AS total_price",
        "CAST(total_weight_kg AS DECIMAL(12,3)) AS total_weight_kg", "status", "completed_at")
    roles = spark.createDataFrame([("lg-1", "logistics")], "principal string, role string")
    grants = spark.createDataFrame([("logistics", "purchases", "update", "status"),
                                    ("logistics", "purchases", "update", "completed_at")],
                                   "role string, table_name string, action string, column_name string")
    # Made-up logistics messages: counting, late, unauthorised, undated and for an unknown sale.
    messages = spark.createDataFrame([
        (1, t + dt.timedelta(days=1), "lg-1", t + dt.timedelta(days=1)),
        (1, t + dt.timedelta(days=2), "lg-1", t + dt.timedelta(days=5)),
        (2, t + dt.timedelta(days=1), "someone", t + dt.timedelta(days=1)),
        (2, None, "lg-1", t + dt.timedelta(days=2)),
        (99, t + dt.timedelta(days=1), "lg-1", t + dt.timedelta(days=3)),
    ], COMPLETION_SCHEMA)
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    messages.coalesce(1).write.parquet(os.path.join(src))
    start_fulfilment_stream(spark, src, roles, grants, out, ckpt).awaitTermination()
    batch = apply_completions(purchases, messages, roles, grants)
    assert sorted(map(tuple, current_purchases(spark, purchases, out).collect())) == \
        sorted(map(tuple, batch.purchases.collect()))
    assert sorted(map(tuple, stream_quarantine(spark, purchases, out).collect()), key=repr) == \
        sorted(map(tuple, batch.quarantine.collect()), key=repr)


def test_stream_numbers_lines_across_file_splits(spark, scratch):
    drop, out, ckpt = (os.path.join(scratch, p) for p in ("drop", "out", "ckpt"))
    # Made-up applicants, enough rows for the file to be split.
    body = "".join(f'"Ada Tan{i}","a{i}@example.com","1974-09-10","12345678"\n' for i in range(400))
    _land(drop, "big.csv", HEADER + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        start_application_stream(spark, drop, out, ckpt, multiline=False).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = sorted((r.line_no, r.first_name, r.last_name) for r in stream_records(spark, out).collect())
    assert rows == [(i + 1, "Ada", f"Tan{i}") for i in range(400)]


def test_earliest_copy_wins_within_one_micro_batch(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    png = bytes.fromhex("89504E470D0A1A0A") + b"\x00" * 24
    t0 = dt.datetime(2026, 5, 1, 12, 0)
    # Made-up copies of one upload that disagree: the later one has a broken type.
    early = (5, "stream", "raw/5.png", t0, t0, "image/png", len(png), png, 0, 1)
    late = (5, "stream", "raw/5.png", t0, t0 + dt.timedelta(hours=1), "text/plain", len(png), png, 0, 2)
    _uploads(spark, [late, early]).coalesce(1).write.parquet(src)
    start_upload_stream(spark, src, out, ckpt).awaitTermination()
    assert [(r.upload_id, r.outcome) for r in stream_outcomes(spark, out).collect()] == [(5, "processed")]


def test_looking_up_many_files_takes_few_tasks(spark, scratch):
    drop, out, ckpt = (os.path.join(scratch, p) for p in ("drop", "out", "ckpt"))
    for i in range(60):
        _land(drop, f"{i}.csv", HEADER + ADULT)
    stream = start_application_stream(spark, drop, out, ckpt)
    stream.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(stream.runId))
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 60
    assert stream_records(spark, out).count() == 60


def test_a_basket_batch_writes_few_files_per_date(spark, scratch):
    # Made-up baskets of three days, read by eight tasks.
    rows = [(f"Tan_{i % 5}", dt.datetime(2026, 5, 1 + i % 3, 12, i), "Lamp", "Korwick", 1, dt.datetime(2026, 5, 4)) for i in range(48)]
    members = spark.createDataFrame([(i, f"Tan_{i}") for i in range(5)], "member_id long, membership_id string")
    catalogue = spark.createDataFrame([(1, "Lamp", "Korwick", Decimal("2.50"), Decimal("1.000"))],
                                      "item_id long, item_name string, manufacturer_name string, cost decimal(12,2), weight_kg decimal(8,3)")
    process_basket_batch(spark.createDataFrame(rows, STAGED_SCHEMA).repartition(8), 0, members, catalogue, 100, scratch)
    assert current_headers(spark, scratch).count() == 48
    for name in ("staged", "ids"):
        assert len(glob.glob(f"{scratch}/{name}/batch_id=0/basket_date=*/*.parquet")) == 3


def test_a_basket_batch_reads_members_and_catalogue_once(spark, scratch):
    # Made-up baskets: loaded, of an unknown member, and naming no item of the catalogue.
    day = dt.datetime(2026, 5, 1, 12)
    rows = [("Tan_1", day, "Lamp", "Korwick", 2, day), ("Nobody_0", day, "Lamp", "Korwick", 1, day),
            ("Tan_2", day, "Sofa", "Korwick", 1, day)]
    members_read, items_read = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def counted(values, schema, reads):
        return spark.createDataFrame(spark.sparkContext.parallelize(values, 2).map(lambda row: (reads.add(1), row)[1]), schema)

    members = counted([(1, "Tan_1"), (2, "Tan_2")], "member_id long, membership_id string", members_read)
    catalogue = counted([(1, "Lamp", "Korwick", Decimal("2.50"), Decimal("1.000"))],
                        "item_id long, item_name string, manufacturer_name string, cost decimal(12,2), weight_kg decimal(8,3)", items_read)
    process_basket_batch(spark.createDataFrame(rows, STAGED_SCHEMA), 0, members, catalogue, 100, scratch)
    assert (members_read.value, items_read.value) == (2, 1)
    assert [(r.transaction_id, r.membership_id, r.total_price) for r in current_headers(spark, scratch).collect()] == \
        [(100, "Tan_1", Decimal("5.00"))]
    assert [(r.transaction_id, r.item_id, r.quantity) for r in current_lines(spark, scratch).collect()] == [(100, 1, 2)]
    states = {r.membership_id: r.state for r in spark.read.parquet(f"{scratch}/headers").collect()}
    assert states == {"Tan_1": "loaded", "Nobody_0": "refused", "Tan_2": "no_kept_line"}
    assert [r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["unknown_member"]
