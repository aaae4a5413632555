"""The versioned policy table, loaded from the landed policy files.

A version holds from the day on which a file first showed its values until the
day before the next version.  Files may arrive late or out of order: a late one
can split a stored version in two or make two of them one.  So the table keeps
what each file said about a policy on its run date (``days``) beside the
versions.  A policy whose new records are all later than what is known is
continued from its current version; only policies with a late record are built
anew from their days.

Versions, days, rejected records and the log of loaded files are published
together.  A load that fails leaves nothing behind that a later one reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.history import OPEN_END, detect_snapshot_changes
from tideline.operators.latest import latest_row
from tideline.plans.loads import MAX_ERRORS, file_counts, ingest, rejects
from tideline.session import materialize, scratch_path
from tideline.sources.snapshots import current_version, last_attempt, publish_tables, read_published
from tideline.sources.tables import Tables

# A difference in any of these opens a new version.
TRACKED = ["agency_number", "state", "line", "company", "status", "effective", "expiration", "total_prem",
           "pay_option", "bill_to", "inflation_percent", "insured_name", "companion_flag"]
PLACE = ["file_name", "line_no"]
VERSION_COLUMNS = ["policy_number", "valid_from", "valid_to", "is_current", *TRACKED]


def policy_days(records: DataFrame) -> DataFrame:
    """One row per policy and run date: that of the greatest file name, then line number."""
    known = records.where(F.col("policy_number").isNotNull() & F.col("run_date").isNotNull())
    return latest_row(known, ["policy_number", "run_date"], PLACE, TRACKED)


def versions_of(days: DataFrame) -> DataFrame:
    """The versions that ``days`` give, without gaps or overlaps; ``last_seen`` is the policy's newest day.

    The windows hold one row per run date of a policy.
    """
    policy = Window.partitionBy("policy_number")
    days = days.withColumn("last_seen", F.max("run_date").over(policy))
    opens = detect_snapshot_changes(days, ["policy_number"], "run_date", TRACKED).where(F.col("action") == "I")
    following = F.lead("run_date").over(policy.orderBy("run_date"))
    return opens.select("policy_number", F.col("run_date").alias("valid_from"),
                        F.coalesce(F.date_sub(following, 1), F.lit(OPEN_END)).alias("valid_to"),
                        following.isNull().alias("is_current"), *TRACKED, "last_seen")


def merge_days(versions: DataFrame, days_before: DataFrame, new: DataFrame) -> DataFrame:
    """``versions`` with the ``new`` days of some policies worked in, whichever order they come in."""
    touched = new.groupBy("policy_number").agg(F.min("run_date").alias("_first_new"))
    marked = versions.join(touched, "policy_number", "left") \
        .withColumn("_is_late", F.max(F.col("_first_new") <= F.col("last_seen")).over(Window.partitionBy("policy_number")))
    marked = materialize(marked)
    late = marked.where("_is_late").select("policy_number").distinct()
    # An open version stands for all that was known, as if seen on its first day.
    continued = marked.where("is_current and not _is_late") \
        .select("policy_number", F.col("valid_from").alias("run_date"), *TRACKED)
    history = [new, days_before.join(late, "policy_number", "left_semi"), continued]
    rebuilt = versions_of(policy_days(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), history)))
    kept = marked.where("_first_new is null or (not _is_late and not is_current)").select(*versions.columns)
    return kept.unionByName(rebuilt)


def load_policy_files(spark: SparkSession, lines: DataFrame, base: str, max_errors: int = MAX_ERRORS) -> int:
    """Load the files of ``lines`` that the table under ``base`` doesn't have; returns the published version.

    Invalid records are set aside in ``rejects``, and of a file with more than
    ``max_errors`` of them nothing is loaded.  ``files`` has one row per file:
    its records, how many were loaded and rejected, and whether they balance.
    """
    base, load = base.rstrip("/"), last_attempt(spark, base) + 1
    if current_version(spark, base) is None:
        new = materialize(policy_days(ingest(lines, max_errors=max_errors)))
        tables = {"versions": versions_of(new), "files": file_counts(lines, max_errors=max_errors).withColumn("load", F.lit(load))}
    else:
        before = read_published(spark, base, ["versions", "files"])
        lines = lines.join(before["files"].select("file_name"), "file_name", "left_anti")
        if lines.isEmpty():
            return current_version(spark, base)
        new = materialize(policy_days(ingest(lines, max_errors=max_errors)))
        loads = [r[0] for r in before["files"].select("load").distinct().collect()]  # one per finished load
        days_before = spark.read.schema(new.schema).parquet(*[f"{base}/v={n}/days" for n in loads or [load - 1]])
        files = file_counts(lines, max_errors=max_errors).withColumn("load", F.lit(load))
        tables = {"versions": merge_days(before["versions"], days_before, new), "files": before["files"].unionByName(files)}
    return publish_tables(spark, {"days": new, "rejects": rejects(lines), **tables}, base,
                          {"versions": ["policy_number", "valid_from"], "files": ["file_name"]})


def policy_table(spark: SparkSession, base: str) -> DataFrame:
    """The published policy versions under ``base``."""
    return read_published(spark, base, ["versions"])["versions"].select(*VERSION_COLUMNS)


def nightly_policy_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed policy files into a new versioned policy table and return its versions."""
    base = scratch_path(spark, "policy-table")
    load_policy_files(spark, Tables(spark, tables_dir).policy_lines, base)
    return policy_table(spark, base)
