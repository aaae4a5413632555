"""The nightly runs: every stage written once and read back by the next.

A job registered for queries recomputes what it needs from the raw feed.  A
nightly run instead stages the feed once, and every later step reads the
written table: the feed is deduplicated once per night, each plan stays
short, and a lost executor costs a retry within one stage rather than a
recomputation from the raw feed.  Outputs go to new folders under
``out_base``, which on a cluster must be shared storage; the interface
snapshots are published as new versions behind a pointer after their keys
are checked, so readers never see a half-written refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.quality import reconcile_stages
from tideline.plans.agency import nightly_dimension, publish_dimension
from tideline.plans.enrich import item_enrichment, party_enrichment, policy_enrichment
from tideline.plans.loads import (FEEDS, append_coverage_history, daily_counts, load_policy_file,
                                  orphan_counts)
from tideline.plans.billing import stage_billing
from tideline.plans.interface_refresh import refresh_interface
from tideline.plans.recap import ledger_from_accepted, propagate, recap_details
from tideline.sources.tables import Tables


def billing_night(spark: SparkSession, tables_dir: str, out_base: str,
                  night: dt.date | None = None) -> dict:
    """Run the night: stage, ledger, propagation, snapshots, reconciliation.

    Returns the stage counts, the folder of each written table and the number
    of the published set of interface snapshots.
    """
    t = Tables(spark, tables_dir)
    base = out_base.rstrip("/")
    paths = {name: f"{base}/{name}" for name in ("staged_billing", "ledger", "policy_billing", "reconciliation")}
    counts = stage_billing(spark, tables_dir, paths["staged_billing"])
    staged = spark.read.parquet(paths["staged_billing"])
    ledger_from_accepted(staged, t.batch_headers, night).write.mode("errorifexists").parquet(paths["ledger"])
    ledger = spark.read.parquet(paths["ledger"])
    propagate(ledger, t.policy_versions).write.mode("errorifexists").parquet(paths["policy_billing"])
    version = refresh_interface(t, staged, f"{base}/snapshots")
    details = recap_details(staged)
    reconcile_stages({
        "source": t.billing_txn.withColumn("policy_number", F.rtrim("policy_number")),
        "staged": staged,
        "detail": details,
        "ledger": ledger,
    }, "policy_number").write.mode("errorifexists").parquet(paths["reconciliation"])
    return {"counts": counts, "paths": paths, "version": version}


def policy_night(spark: SparkSession, tables_dir: str, out_base: str, version: str) -> dict:
    """Run the policy side of the night, each output written once.

    Loads the landed policy file (typed policies, quarantined rejects and
    per-file counts), appends coverage history by run date (a rerun replaces
    its days), writes the daily feed counts with the stale-load alert and the
    integrity checks, publishes the agency dimension as version ``version``
    after checking one current row per agency, and writes the three enriched
    reporting tables.  Returns the load totals and the folder of each output.
    """
    t = Tables(spark, tables_dir)
    base = out_base.rstrip("/")
    paths = {name: f"{base}/{name}" for name in (
        "policy_file", "coverage_history", "load_counts", "integrity", "agency_dim",
        "enriched_policies", "enriched_items", "enriched_parties")}
    loaded = load_policy_file(spark, t.policy_lines, paths["policy_file"])
    append_coverage_history(t.coverages, paths["coverage_history"])
    daily_counts({name: t.read(name) for _, name, _ in FEEDS}).write.mode("errorifexists").parquet(paths["load_counts"])
    orphan_counts(t).write.mode("errorifexists").parquet(paths["integrity"])
    paths["agency_dim"] = publish_dimension(nightly_dimension(t.agency_feed), paths["agency_dim"], version)
    policy_enrichment(t.policy_versions, t.parties, t.status_events).write.mode("errorifexists") \
        .parquet(paths["enriched_policies"])
    item_enrichment(t.risk_units, t.coverages).write.mode("errorifexists").parquet(paths["enriched_items"])
    party_enrichment(t.parties).write.mode("errorifexists").parquet(paths["enriched_parties"])
    return {"loaded": loaded, "paths": paths}
