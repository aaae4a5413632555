"""Nightly load jobs: the landed policy file, coverage history, load checks.

The policy file lands as text lines.  Each line is cut by the layout in
:mod:`tideline.sources.fixed_width`; invalid records are set aside with the
fields that failed, and a file with more than ``max_errors`` invalid records
is refused as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tideline.operators.changes import update_where
from tideline.operators.latest import current_policies, earliest_row
from tideline.functions.dates import parse_yyyymmdd
from tideline.functions.text import zero_padded
from tideline.operators.quality import (check_integrity, detect_stale_load, orphans, profile_numeric,
                                        reconcile_grouped_counts)
from tideline.sources.fixed_width import POLICY_LAYOUT, Layout, encode_records, parse_records, raw_field
from tideline.session import materialize
from tideline.sources.tables import Tables, path_exists

MAX_ERRORS = 100

POLICY_COLUMNS = ["file_name", "line_no", "policy_number", "agency_number", "state", "line", "company",
                  "status", "effective", "expiration", "total_prem", "pay_option", "bill_to",
                  "inflation_percent", "run_date", "insured_name", "companion_flag"]


def file_verdicts(parsed: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Per file: line count, invalid count and whether the file is loaded.

    One row per file; a file is one day's landing, so this table is small
    and is joined back by the planner's size-checked broadcast.
    """
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(~F.col("is_valid")).alias("rejected"))
            .withColumn("file_loaded", F.col("rejected") <= max_errors))


def ingest(lines: DataFrame, layout: Layout = POLICY_LAYOUT, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Valid records of loaded files as typed policy rows."""
    parsed = parse_records(lines, layout)
    ok_files = file_verdicts(parsed, max_errors).where("file_loaded").select("file_name")
    return parsed.where("is_valid").join(ok_files, "file_name", "left_semi").select(*POLICY_COLUMNS)


def policy_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed policy file into typed records, invalid records and refused files left out."""
    return ingest(Tables(spark, tables_dir).policy_lines)


def rejects(lines: DataFrame, layout: Layout = POLICY_LAYOUT) -> DataFrame:
    """Every invalid record as landed, with the fields that failed."""
    return parse_records(lines, layout).where(~F.col("is_valid")) \
        .select("file_name", "line_no", "record", "failed_fields")


def policy_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid policy file records with the fields that failed, refused files included."""
    return rejects(Tables(spark, tables_dir).policy_lines)


def file_counts(lines: DataFrame, layout: Layout = POLICY_LAYOUT, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Per file: records, loaded, rejected and whether they balance."""
    v = file_verdicts(parse_records(lines, layout), max_errors)
    loaded = F.when(F.col("file_loaded"), F.col("records") - F.col("rejected")).otherwise(F.lit(0)).cast("long")
    return v.select("file_name", "records", loaded.alias("loaded"), "rejected") \
        .withColumn("balanced", F.col("records") == F.col("loaded") + F.col("rejected"))


def policy_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each landed file's record count against loaded and rejected records."""
    return file_counts(Tables(spark, tables_dir).policy_lines)


def load_policy_file(spark: SparkSession, lines: DataFrame, out_dir: str,
                     max_errors: int = MAX_ERRORS) -> dict[str, int]:
    """Write the parsed policy table, the quarantined rejects and the per-file counts.

    Three new folders under ``out_dir``: ``policies``, ``rejects``, ``file_counts``.
    Totals are observed while writing.
    """
    base = out_dir.rstrip("/")
    loaded = Observation("loaded")
    ingest(lines, max_errors=max_errors).observe(loaded, F.count(F.lit(1)).alias("n")) \
        .write.mode("errorifexists").parquet(f"{base}/policies")
    rejected = Observation("rejected")
    rejects(lines).observe(rejected, F.count(F.lit(1)).alias("n")) \
        .write.mode("errorifexists").parquet(f"{base}/rejects")
    file_counts(lines, max_errors=max_errors).write.mode("errorifexists").parquet(f"{base}/file_counts")
    return {"loaded": loaded.get["n"], "rejected": rejected.get["n"]}


def landed_against_loaded(lines: DataFrame, policy_versions: DataFrame,
                          layout: Layout = POLICY_LAYOUT) -> DataFrame:
    """Per run date: policy records landed in the file against policy versions loaded.

    A landed record counts under the run date it carries (records whose run
    date is no real date are left out: they never load).  A loaded version
    counts once however often its row repeats.  A day with a difference is
    a partial or repeated load.
    """
    f = layout.field("run_date")
    landed = lines.select(parse_yyyymmdd(raw_field(F.col("record"), f)).alias("run_date")) \
        .where(F.col("run_date").isNotNull())
    loaded = policy_versions.select("run_date", "version_id").distinct().select("run_date")
    return reconcile_grouped_counts(landed, loaded, ["run_date"], "landed_records", "loaded_versions")


def policy_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, landed policy records against loaded policy versions."""
    t = Tables(spark, tables_dir)
    return landed_against_loaded(t.policy_lines, t.policy_versions)


PROFILED_FIELDS = ("total_prem", "inflation_percent")


def numeric_profile(lines: DataFrame, layout: Layout = POLICY_LAYOUT,
                    fields=PROFILED_FIELDS) -> DataFrame:
    """Valid, invalid and blank counts of numeric text fields, in one pass."""
    return profile_numeric(lines.select(*(raw_field(F.col("record"), layout.field(name)).alias(name) for name in fields)), fields)


def numeric_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, invalid and blank counts of the policy file's numeric text fields."""
    return numeric_profile(Tables(spark, tables_dir).policy_lines)


INSURED = "NI"
NAME_WIDTH = 30


def insured_names(parties: DataFrame) -> DataFrame:
    """Per (policy, run date): the trimmed name of the first insured (lowest seq, then name)."""
    ni = parties.where(F.col("name_type") == INSURED).select(
        "policy_number", "run_date", "name_seq", F.trim("name").alias("insured_name"), F.col("name"))
    first = earliest_row(ni, ["policy_number", "run_date"], ["name_seq", "name"], ["insured_name"])
    return first.select("policy_number", "run_date", F.substring("insured_name", 1, NAME_WIDTH).alias("insured_name"))


def encode_policies(policy_versions: DataFrame, parties: DataFrame, layout: Layout = POLICY_LAYOUT) -> DataFrame:
    """Each current policy as one fixed-width record of the landed file layout."""
    cur = current_policies(policy_versions, ["agency_number", "state", "line", "company", "status",
                                             "effective", "expiration", "total_prem", "pay_option", "bill_to"])
    rows = cur.join(insured_names(parties), ["policy_number", "run_date"], "left") \
        .withColumn("record_type", F.lit(layout.record_type))
    return rows.select("policy_number", encode_records(rows, layout).alias("record"))


def policy_record_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each current policy as a record of the landed policy file."""
    t = Tables(spark, tables_dir)
    return encode_policies(t.policy_versions, t.parties)


HISTORY_COLUMNS = ["policy_number", "run_date", "item_seq", "cov_code", "end_num", "cov_prem", "cov_limit",
                   "excess_switch", "limit_excess"]


def coverage_history_rows(coverages: DataFrame) -> DataFrame:
    """Coverage rows with the limit in force and a load sequence.

    The limit in force is the excess limit when the excess switch is Y.
    ``load_seq`` is unique across the load (partition id and row position),
    hence distinct within each run date, and needs no shuffle.
    """
    rows = coverages.select(*HISTORY_COLUMNS, F.col("cov_limit").alias("effective_limit"),
                            F.monotonically_increasing_id().alias("load_seq"))
    return update_where(rows, F.col("excess_switch") == "Y", {"effective_limit": F.col("limit_excess")})


def coverage_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coverage rows of every run date as they are appended to the coverage history."""
    return coverage_history_rows(Tables(spark, tables_dir).coverages)


def append_coverage_history(coverages: DataFrame, history_path: str) -> None:
    """Append to the history partitioned by run date; a rerun replaces its run dates.

    Dynamic partition overwrite rewrites only the run dates present in this
    load, so loading a day twice leaves it once.
    """
    (coverage_history_rows(coverages).hint("rebalance", "run_date").write
     .option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("run_date").parquet(history_path))


FEEDS = (("pol", "policy_versions", "run_date"), ("nam", "parties", "run_date"),
         ("itm", "risk_units", "run_date"), ("cov", "coverages", "run_date"),
         ("vio", "claims", "reported_date"))


def daily_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per load date of each feed, with an alert when all five repeat the prior day's.

    Each feed is counted by a partial aggregate; the per-date table holds one
    row per calendar day, so the final ordered window is small.
    """
    out = None
    for short, table, date_col in FEEDS:
        c = tables[table].groupBy(F.col(date_col).alias("load_date")).agg(F.count(F.lit(1)).alias(short)) \
            .where(F.col("load_date").isNotNull())
        out = c if out is None else out.join(c, "load_date", "full")
    names = [s for s, _, _ in FEEDS]
    out = out.select("load_date", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    return detect_stale_load(out, "load_date", names)


def stale_load_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily record counts of the five feeds with an alert when all repeat the previous day."""
    t = Tables(spark, tables_dir)
    return daily_counts({name: t.read(name) for _, name, _ in FEEDS})


def append_load_log(spark: SparkSession, tables_dir: str, log_path: str) -> DataFrame:
    """Append the counts of days that the log lacks and return the alert rows."""
    counts = stale_load_alert(spark, tables_dir)
    if path_exists(spark, log_path):
        counts = materialize(counts.join(spark.read.parquet(log_path).select("load_date"), "load_date", "left_anti"))
    counts.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).where("alert")


def orphan_counts(t: Tables) -> DataFrame:
    """Six orphan-row checks between the loaded tables; each count should be zero.

    Right sides are reduced to distinct keys first, and anti joins treat a
    NULL key as an orphan.
    """
    pv_keys = t.policy_versions.select("policy_number", "run_date").distinct()
    pv_pol = t.policy_versions.select("policy_number").distinct()
    ru_keys = t.risk_units.select("policy_number", "run_date", "item_seq").distinct()
    agencies = t.agency_feed.select("agency_number").distinct()
    bill = t.billing_txn.select(F.rtrim("policy_number").alias("policy_number"))
    checks = {
        "unit_without_version": orphans(t.risk_units, pv_keys, ["policy_number", "run_date"]),
        "coverage_without_unit": orphans(t.coverages, ru_keys, ["policy_number", "run_date", "item_seq"]),
        "party_without_version": orphans(t.parties, pv_keys, ["policy_number", "run_date"]),
        "claim_without_policy": orphans(t.claims, pv_pol, ["policy_number"]),
        "billing_without_policy": orphans(bill, pv_pol, ["policy_number"]),
        "version_without_agency": orphans(t.policy_versions, agencies, ["agency_number"]),
    }
    return check_integrity(checks).drop("passed")


def load_integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan rows between the loaded policy tables, one count per check."""
    return orphan_counts(Tables(spark, tables_dir))


def merge_submission(lines: DataFrame, layout: Layout = POLICY_LAYOUT, by: Sequence[str] = ()) -> DataFrame:
    """Concatenate the pending files between a header and a trailer, one such merged file for each value of ``by``.

    Rows carry ``section`` (0 header, 1 body, 2 trailer), ``file_name`` and
    ``line_no`` so the merged file is written by one range sort on them.  The
    header names the file count; the trailer holds the line count including
    the header, the header count and the first and last run date of the
    records.
    """
    f = layout.field("run_date")
    run_date = F.when(F.length("record") >= f.end, parse_yyyymmdd(F.substring("record", f.start, f.width)))
    stats = lines.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("file_name").alias("files"),
                                   F.min(run_date).alias("first"), F.max(run_date).alias("last"))

    def edge(section: int, record: Column) -> DataFrame:
        return stats.select(*by, F.lit(section).alias("section"), F.lit(None).cast("string").alias("file_name"),
                            F.lit(0).cast("long").alias("line_no"), record.alias("record"))

    header = edge(0, F.concat(F.lit("HDR"), zero_padded(F.col("files"), 9)))
    trailer = edge(2, F.concat(F.lit("TRL"), zero_padded(F.col("n") + 1, 9), F.lpad(F.lit("1"), 9, "0"),
                               *(F.coalesce(F.date_format(day, "yyyyMMdd"), F.lit(" " * 8)) for day in ("first", "last"))))
    body = lines.select(*by, F.lit(1).alias("section"), "file_name", "line_no", "record")
    return header.unionByName(body).unionByName(trailer)


def submission_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged submission: header, every landed file's lines in order, trailer."""
    return merge_submission(Tables(spark, tables_dir).policy_lines)
