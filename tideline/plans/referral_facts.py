"""Referral facts: what underwriters asked about a policy, and what became of it."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.asof import asof_join
from tideline.plans.billing import accepted_billing
from tideline.plans.events import categorize, reasons
from tideline.sources.tables import Tables

# The referral feeds, by the lines of business that each covers.
FEEDS = {
    "AUTO": ("01", "06"), "FLEET": ("07", "10"), "PROPERTY": ("22", "24"), "FARM": ("26",),
    "WORKERS": ("42",), "UMBRELLA": ("46",), "BUSINESS": ("75",),
}
# What a policy is while its newest status event stands.
STAGES = {"QUOTED": ("Q", "P"), "IN FORCE": ("A", "I"), "RENEWING": ("R",), "ENDED": ("C", "E")}
# Billing transactions that settle a referral: the insurer accepts the risk by charging for it, or ends the policy.
OUTCOMES = {"ACCEPTED": ("NEW", "RENEWAL", "ENDORSEMENT", "REINSTATE"), "ENDED": ("CANCELLATION",)}
OPEN = "OPEN"


def _group_of(column: str, groups: dict[str, tuple[str, ...]]) -> Column:
    """The name of the group that holds the column's value, NULL if none does."""
    pairs = [(F.lit(value), F.lit(name)) for name, values in groups.items() for value in values]
    return F.create_map(*chain(*pairs))[F.col(column)]


def referral_rows(referrals: DataFrame, status_events: DataFrame, accepted: DataFrame) -> DataFrame:
    """One fact per underwriting reason with feed, category, the policy's stage at the time and the outcome.

    The outcome is the first thing that settles the referral on its day or
    later, the same for all feeds: ACCEPTED if the policy is charged, ENDED if
    it is cancelled, OPEN if neither has happened.  A cancellation outweighs a
    charge of the same day.
    """
    facts = categorize(reasons(referrals, extra=["line"])).withColumn("feed", _group_of("line", FEEDS))
    facts = asof_join(facts, status_events.select("policy_number", "date_entered", "status"), "policy_number", "created",
                      "date_entered", carry=["status"], tie_order=["status"], strict=False)
    # Counting days backwards makes the first settling day from the referral on the newest one up to it.
    settled = accepted.withColumn("outcome", _group_of("trans_type", OUTCOMES)).where("outcome is not null") \
        .groupBy("policy_number", (-F.unix_date("process_date")).alias("days_back")).agg(F.max("outcome").alias("outcome"))
    facts = asof_join(facts.withColumn("from_day", -F.unix_date(F.to_date("created"))), settled, "policy_number", "from_day",
                      "days_back", carry=["outcome"], strict=False)
    return facts.select("policy_number", "created", "underwriter", "line", "feed", "piece_no", "reason", "category",
                        _group_of("status", STAGES).alias("stage"), F.coalesce("outcome", F.lit(OPEN)).alias("outcome"))


def referral_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referral facts per underwriting reason from the line feeds."""
    t = Tables(spark, tables_dir)
    return referral_rows(t.referrals, t.status_events, accepted_billing(t.billing_txn, t.batch_headers))
