"""Operational jobs: the export gate, run summaries, binary file ingest, XML shredding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tideline.operators.latest import current_policies, scalar
from tideline.operators.relational import recode_values
from tideline.plans.loads import encode_policies
from tideline.plans.policy import DEFAULT_AS_OF
from tideline.session import scratch_path
from tideline.sources.extracts import write_extract
from tideline.sources.tables import Tables

RENEWAL_REQUEST = "R"
MAX_REQUEST_AGE_DAYS = 6


def gate_verdict(policy_versions: DataFrame, as_of: dt.date,
                 max_age_days: int = MAX_REQUEST_AGE_DAYS) -> DataFrame:
    """One row: whether the renewal response file may be exported.

    Requests are renewal-pending (R) versions loaded on or before ``as_of``;
    the newest request day must be at most ``max_age_days`` old.  The extract
    holds the current policies still pending renewal from that day; the
    counts must agree and be non-zero.
    """
    req = policy_versions.where((F.col("status") == RENEWAL_REQUEST) & (F.col("run_date") <= F.lit(as_of)))
    newest = scalar(req.agg(F.max("run_date").alias("d")), "d")
    spark = policy_versions.sparkSession
    if newest is None:
        return spark.createDataFrame([(None, None, 0, 0, False, "no requests")],
                                     "newest_request date, age_days int, requests long, extracted long, "
                                     "export boolean, reason string")
    requests = req.where(F.col("run_date") == F.lit(newest)).select("policy_number").distinct().count()
    cur = current_policies(policy_versions, ["status"])
    extracted = cur.where((F.col("run_date") == F.lit(newest)) & (F.col("status") == RENEWAL_REQUEST)).count()
    age = (as_of - newest).days
    if age > max_age_days:
        reason = "newest request too old"
    elif requests != extracted:
        reason = "counts differ"
    elif requests == 0:
        reason = "no requests"
    else:
        reason = "ok"
    return spark.createDataFrame([(newest, age, requests, extracted, reason == "ok", reason)],
                                 "newest_request date, age_days int, requests long, extracted long, "
                                 "export boolean, reason string")


def extract_gate(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Export the renewal response file to a new folder if the gate allows, and return its verdict."""
    export_if_allowed(spark, tables_dir, scratch_path(spark, "renewal-response"), as_of)
    return gate_verdict(Tables(spark, tables_dir).policy_versions, as_of)


def export_if_allowed(spark: SparkSession, tables_dir: str, out_path: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> int | None:
    """Write the renewal response records when the gate allows; returns the line count or None."""
    t = Tables(spark, tables_dir)
    verdict = gate_verdict(t.policy_versions, as_of).first()
    if not verdict["export"]:
        return None
    cur = current_policies(t.policy_versions, ["status"]).where(
        (F.col("run_date") == F.lit(verdict["newest_request"])) & (F.col("status") == RENEWAL_REQUEST))
    records = encode_policies(t.policy_versions, t.parties).join(cur.select("policy_number"), "policy_number",
                                                                 "left_semi")
    return write_extract(records.select("record"), out_path)


STATUS_CODES = {"S": "OK", "F": "ERROR"}


def run_log(t: Tables) -> DataFrame:
    """One row per routine run: the policy load per run date, the billing load per batch.

    A run starts at its first loaded row and ends at its last row (policy
    load) or at its batch header (billing load); the header gives the status.
    """
    policy_runs = t.policy_versions.groupBy("run_date").agg(
        F.min("loaded_at").alias("started"), F.max("loaded_at").alias("ended")) \
        .select(F.lit("policy_load").alias("routine"), F.col("run_date").alias("run_day"), "started", "ended",
                F.lit("OK").alias("status"))
    rows = t.billing_txn.groupBy("batch_no").agg(F.min("loaded_at").alias("started"))
    heads = t.batch_headers.select("batch_no", "batch_date", "created_at", "success_failure")
    billing_runs = heads.join(rows, "batch_no", "left").select(
        F.lit("billing_load").alias("routine"), F.col("batch_date").alias("run_day"),
        F.coalesce("started", "created_at").alias("started"), F.col("created_at").alias("ended"),
        recode_values("success_failure", STATUS_CODES, "UNKNOWN").alias("status"))
    return policy_runs.unionByName(billing_runs)


def summarize_runs(log: DataFrame) -> DataFrame:
    """Start, end, duration and last status per routine and run day."""
    return log.groupBy("routine", "run_day").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.count(F.lit(1)).alias("runs"),
        F.max_by("status", "ended").alias("last_status")) \
        .withColumn("duration_seconds",
                    (F.unix_timestamp("ended") - F.unix_timestamp("started")).cast("long"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary of the policy and billing loads per routine and day."""
    return summarize_runs(run_log(Tables(spark, tables_dir)))


# Per-policy name documents: names/name[@type, @seq]/fields/field[@name]/val.
NAME_DOC_SCHEMA = StructType([
    StructField("name", ArrayType(StructType([
        StructField("_type", StringType()),
        StructField("_seq", StringType()),
        StructField("fields", StructType([
            StructField("field", ArrayType(StructType([
                StructField("_name", StringType()),
                StructField("val", StringType()),
            ]))),
        ])),
    ]))),
])
SHREDDED_FIELDS = ("name", "street", "city", "state", "zip1")


def shred_names(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """One row per ``name`` node of each document, fields picked by their name attribute.

    ``docs`` carries ``policy_number``, ``date_entered`` and the XML text.
    """
    parsed = docs.select("policy_number", "date_entered",
                         F.explode(F.from_xml(F.col(xml_col), NAME_DOC_SCHEMA,
                                                    {"ignoreSurroundingSpaces": "false"})["name"]).alias("n"))
    fields = F.map_from_entries(F.transform(F.col("n.fields.field"),
                                            lambda f: F.struct(f["_name"], f["val"])))
    out = parsed.select("policy_number", "date_entered", F.col("n._type").alias("name_type"),
                        F.col("n._seq").cast("int").alias("name_seq"), fields.alias("f"))
    return out.select("policy_number", "date_entered", "name_type", "name_seq",
                      *[F.col("f")[k].alias(k) for k in SHREDDED_FIELDS])
