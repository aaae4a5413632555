"""The billing interface: five snapshots, recomputed together and published as one version set.

Readers see all five of one refresh or all five of the one before.  Each
refresh is logged when it starts and when it ends or fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.billing import COMMISSION_KEY, accepted_billing, commission_summary
from tideline.plans.interface import (PREMIUM_CHANGES, RECEIVABLE_KEY, account_rows, party_rows, premium_rows,
                                      receivable_rows)
from tideline.session import materialize, scratch_path
from tideline.sources.snapshots import last_attempt, publish_tables, read_published
from tideline.sources.tables import Tables

ACCOUNT_KEY = ["policy_number", "process_date", "term_start"]
SNAPSHOT_KEYS = {
    "accounts": ACCOUNT_KEY,
    "parties": [*ACCOUNT_KEY, "role"],
    "premium_transactions": ["source_seq"],
    "commission": COMMISSION_KEY,
    "receivables": RECEIVABLE_KEY,
}


def interface_snapshots(t: Tables, accepted: DataFrame) -> dict[str, DataFrame]:
    """The five snapshots from the accepted billing rows.  Every account carries its policy's parties."""
    changes = accepted.where(F.col("trans_type").isin(*PREMIUM_CHANGES))
    return {
        "accounts": account_rows(accepted, t.policy_versions, t.parties),
        "parties": accepted.select(*ACCOUNT_KEY).distinct().join(party_rows(t.policy_versions, t.parties), "policy_number"),
        "premium_transactions": premium_rows(changes, t.policy_versions),
        "commission": commission_summary(accepted, t.policy_versions),
        "receivables": receivable_rows(accepted, t.tax_receivables),
    }


def log_refresh(spark: SparkSession, base: str, version: int, event: str) -> None:
    """Append one row to the refresh log under ``base``."""
    spark.createDataFrame([(version, event, dt.datetime.now(dt.timezone.utc))], "version long, event string, at timestamp") \
        .coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/log")


def refresh_interface(t: Tables, accepted: DataFrame, base: str) -> int:
    """Publish the five snapshots under ``base`` as one version set; returns its number.

    If one fails or one of its keys repeats, nothing is published, and readers
    keep the set before.
    """
    version = last_attempt(t.spark, base) + 1
    log_refresh(t.spark, base, version, "START")
    try:
        published = publish_tables(t.spark, interface_snapshots(t, accepted), base, SNAPSHOT_KEYS)
    except Exception:
        log_refresh(t.spark, base, version, "FAILED")
        raise
    log_refresh(t.spark, base, published, "END")
    return published


def interface_snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the billing interface in a new folder; returns the rows that each published snapshot has."""
    t, base = Tables(spark, tables_dir), scratch_path(spark, "billing-interface")
    version = refresh_interface(t, materialize(accepted_billing(t.billing_txn, t.batch_headers)), base)
    counts = [df.agg(F.lit(name).alias("snapshot"), F.lit(version).cast("long").alias("version"), F.count("*").alias("row_count"))
              for name, df in read_published(spark, base, list(SNAPSHOT_KEYS)).items()]
    result = counts[0]
    for rows in counts[1:]:
        result = result.unionByName(rows)
    return result
