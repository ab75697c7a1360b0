"""The application run: read a drop folder, clean, route, write, count and gate.

Command line::

    python -m tillwise.plans.application_run --input DROP_DIR --output OUT_DIR [--stamp yyyyMMdd_HHmmss]

An hourly scheduler passes ``--logical-time`` (ISO format) instead of
``--stamp``; the run is stamped with that hour, so a retried or backfilled hour
replaces its own output and leaves other hours alone.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import applications as ops
from tillwise.sources.csv_drops import read_applications, write_outcome

STAMP_FORMAT = "%Y%m%d_%H%M%S"


@dataclass
class RunResult:
    records: DataFrame
    successful: int
    unsuccessful: int


def run_applications(spark: SparkSession, input_dir: str, output_dir: str, run_stamp: str,
                     min_share: float = ops.MIN_ACCEPTED_SHARE, multiline: bool = True) -> RunResult:
    """Process every application file in ``input_dir`` as one run stamped ``run_stamp``.

    Both outputs are written before the gate decides; the gate then raises
    :class:`~tillwise.operators.applications.QualityGateError` on zero rows or
    an accepted share below ``min_share``. The cleaned records (kept in memory
    and on local disk for the two writes) are returned with the counts, which
    are observed during the writes rather than by extra passes.
    """
    apps = ops.distinct_applications(read_applications(spark, input_dir, multiline=multiline))
    records = ops.clean_applications(apps).persist(StorageLevel.MEMORY_AND_DISK)
    accepted, rejected = ops.route_applications(records)
    seen_ok, seen_bad = Observation("successful"), Observation("unsuccessful")
    write_outcome(accepted.observe(seen_ok, F.count(F.lit(1)).alias("n")), output_dir, "successful", run_stamp)
    write_outcome(rejected.observe(seen_bad, F.count(F.lit(1)).alias("n")), output_dir, "unsuccessful", run_stamp)
    successful, unsuccessful = int(seen_ok.get["n"]), int(seen_bad.get["n"])
    ops.quality_gate(successful, unsuccessful, min_share)
    return RunResult(records, successful, unsuccessful)


def stamp_for(logical_time: dt.datetime) -> str:
    """The run stamp of the hour slot containing ``logical_time``."""
    return logical_time.replace(minute=0, second=0, microsecond=0).strftime(STAMP_FORMAT)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Process one drop of membership applications.")
    parser.add_argument("--input", required=True, help="drop folder holding the *.csv files")
    parser.add_argument("--output", required=True, help="folder receiving successful/ and unsuccessful/")
    when = parser.add_mutually_exclusive_group()
    when.add_argument("--stamp", help="run stamp, yyyyMMdd_HHmmss")
    when.add_argument("--logical-time", help="scheduled time of an hourly run, ISO format")
    parser.add_argument("--min-share", type=float, default=ops.MIN_ACCEPTED_SHARE)
    args = parser.parse_args(argv)
    if args.logical_time:
        stamp = stamp_for(dt.datetime.fromisoformat(args.logical_time))
    else:
        stamp = args.stamp or dt.datetime.now(dt.timezone.utc).strftime(STAMP_FORMAT)
    from tillwise.session import build_session
    spark = build_session(app_name="tillwise-application-run")
    result = run_applications(spark, args.input, args.output, stamp, args.min_share)
    print(f"run {stamp}: successful={result.successful} unsuccessful={result.unsuccessful}")


if __name__ == "__main__":
    main()
