"""Submissions: landed policy files merged on submission dates, each file once.

A log of submitted files is the queue's memory: a file is pending until the log
has it.  On a submission date all pending files whose records end on or before
it are merged between a header and a trailer.  Several dates can be caught up
with in one run, since each file's date follows from its own records.  The log
is written last, so after a failure the same files are pending again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import parse_yyyymmdd
from tideline.plans.loads import merge_submission
from tideline.session import scratch_path
from tideline.sources.fixed_width import POLICY_LAYOUT, raw_field
from tideline.sources.tables import Tables, path_exists

LOG = ("submit_date date, file_name string, records long, first_run_date date, last_run_date date, merged_file string")


def landed_files(lines: DataFrame) -> DataFrame:
    """Each landed file with its number of records and the first and last run date in them."""
    run_date = parse_yyyymmdd(raw_field(F.col("record"), POLICY_LAYOUT.field("run_date")))
    return lines.groupBy("file_name").agg(F.count("*").alias("records"), F.min(run_date).alias("first_run_date"),
                                          F.max(run_date).alias("last_run_date"))


def submitted_files(spark: SparkSession, base: str) -> DataFrame:
    """The log under ``base``: every file that was submitted, with its date and the merged file that holds it."""
    path = f"{base.rstrip('/')}/log"
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


def submit_pending(spark: SparkSession, lines: DataFrame, base: str, submit_dates: Sequence[dt.date]) -> list[dt.date]:
    """Merge and log the pending files of ``lines`` on each of ``submit_dates``.

    A date with nothing pending is an error: it is added to the table
    ``errors`` and returned, and the other dates go on.
    The dates must follow those already submitted.  A file without any real run
    date stays pending, and so does one that ends after the last date.
    """
    base, log = base.rstrip("/"), submitted_files(spark, base)
    latest = log.agg(F.max("submit_date")).first()[0]
    if latest and min(submit_dates, default=dt.date.max) <= latest:
        raise ValueError(f"submissions must be later than {latest}, the last one")
    merged = f"{base}/merged/{uuid.uuid4().hex[:12]}"
    due = F.array_min(F.filter(F.array(*map(F.lit, submit_dates)), lambda d: d >= F.col("last_run_date"))) \
        if submit_dates else F.lit(None).cast("date")
    files = landed_files(lines).join(log.select("file_name"), "file_name", "left_anti").withColumn("submit_date", due) \
        .where(F.col("submit_date").isNotNull()) \
        .withColumn("merged_file", F.concat(F.lit(f"{merged}/submit_date="), F.col("submit_date").cast("string")))
    files = files.select(*log.columns)
    order = ["submit_date", "section", "file_name", "line_no"]
    merge_submission(lines.join(files.select("file_name", "submit_date"), "file_name"), by=["submit_date"]) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("submit_date", "record").write.partitionBy("submit_date").text(merged)
    files.coalesce(1).write.mode("append").parquet(f"{base}/log")
    done = {r[0] for r in submitted_files(spark, base).select("submit_date").distinct().collect()}
    idle = [d for d in submit_dates if d not in done]
    if idle:
        spark.createDataFrame([(d, "no pending files to merge") for d in idle], "submit_date date, error string") \
            .coalesce(1).write.mode("append").parquet(f"{base}/errors")
    return idle


def submissions(log: DataFrame) -> DataFrame:
    """One row per submission; the trailer counts as a record."""
    newest = log.agg(F.max("submit_date")).first()[0]
    return log.groupBy("submit_date").agg(
        F.count("*").alias("files"), (F.sum("records") + 1).alias("records"), F.min("first_run_date").alias("first_run_date"),
        F.max("last_run_date").alias("last_run_date")).withColumn("is_current", F.col("submit_date") == F.lit(newest))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day of every month from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def submission_log(spark: SparkSession, tables_dir: str, submit_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Submit the landed policy files at month ends (or on ``submit_dates``) and return the submissions."""
    lines, base = Tables(spark, tables_dir).policy_lines, scratch_path(spark, "submissions")
    if submit_dates is None:
        first, last = landed_files(lines).agg(F.min("first_run_date"), F.max("last_run_date")).first()
        submit_dates = month_ends(first, last) if first else []
    submit_pending(spark, lines, base, sorted(set(submit_dates)))
    return submissions(submitted_files(spark, base))
