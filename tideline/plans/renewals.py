"""Renewal worklists: active policies due for renewal that no rule blocks.

Four profiles share one skeleton: the policy's current row, its agency's
latest snapshot on or before ``as_of``, and two facts from the billing feed
(the newest invoice amount and the newest next-activity code).  Each profile
then applies its own horizon, line, state and blocking rules.  A rule whose
inputs are NULL does not block.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.latest import current_policies
from tideline.operators.relational import join_not_in
from tideline.plans.policy import DEFAULT_AS_OF, agencies_as_of
from tideline.session import materialize
from tideline.sources.extracts import write_dated_extract
from tideline.sources.tables import Tables

# Pending-activity codes (act_code_02) that hold a renewal back.
PENDING_CODES = ("60", "61", "62", "90", "91")
# Next-activity codes (cancel, cancellation notice) that hold a renewal back.
BLOCKING_NEXT_ACTS = ("14", "54")
# Agency statuses that may renew; a closed agency only with a late licence date.
OPEN_AGENCY = ("A", "T")
CLOSED_AGENCY = "C"
RENEWAL_STATUS = "R"
RECENT_RENEWAL_DAYS = 30

WORKLIST_COLUMNS = ["policy_number", "agency_number", "expiration", "total_prem", "last_bill"]


def billing_facts(billing: DataFrame, policies: DataFrame) -> DataFrame:
    """Newest invoice amount and newest activity code of each of ``policies`` (trailing spaces removed).

    Other policies' rows are dropped before the one aggregate, which takes both
    from the row greatest in (process_date, source_seq, batch_no).
    """
    order = ["process_date", "source_seq", "batch_no"]
    return (billing.select(F.rtrim("policy_number").alias("policy_number"), *order, "bill_form", "amount_due", "act_code")
            .join(policies.select("policy_number"), "policy_number", "left_semi").groupBy("policy_number").agg(
                F.max(F.struct(*order, "act_code"))["act_code"].alias("next_act"),
                F.max(F.when(F.col("bill_form") == "A10", F.struct(*order, "amount_due")))["amount_due"].alias("last_bill")))


def recent_renewals(status_events: DataFrame, as_of: dt.date, days: int = RECENT_RENEWAL_DAYS) -> DataFrame:
    """Policies with a renewal status event in the ``days`` days before ``as_of``."""
    start = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    end = F.lit(as_of).cast("timestamp_ntz")
    return (status_events.where((F.col("status") == RENEWAL_STATUS)
                                & (F.col("date_entered") >= start) & (F.col("date_entered") < end))
            .select("policy_number").distinct())


def _no(cond: Column) -> Column:
    """True unless ``cond`` is true (NULL does not block)."""
    return ~F.coalesce(cond, F.lit(False))


def tiered_balance_blocks(total_prem: Column, last_bill: Column, low_tier_exempt: Column | None = None) -> Column:
    """Low premium (<= 4,999) with a last bill of 200 or more, or a high premium
    whose last bill is over 5% of it or over 1,000."""
    low = (total_prem <= 4999) & (last_bill >= 200)
    if low_tier_exempt is not None:
        low = low & ~low_tier_exempt
    high = (total_prem > 4999) & ((last_bill > total_prem * F.lit(0.05).cast("decimal(3,2)"))
                                     | (last_bill > 1000))
    return F.coalesce(low, F.lit(False)) | F.coalesce(high, F.lit(False))


@dataclass(frozen=True)
class Profile:
    lines: tuple[str, ...]
    states: tuple[str, ...] | None
    horizon_days: int
    effective_after: dt.date | None = None


HOME = Profile(("24",), ("MA",), 40)
COMMERCIAL_AUTO = Profile(("07", "10"), ("MA",), 40, dt.date(2009, 3, 14))
FARM = Profile(("26",), ("AR", "MO"), 40, dt.date(2011, 12, 31))
UMBRELLA = Profile(("46",), None, 36, dt.date(2009, 6, 30))

POLICY_COLS = ["agency_number", "line", "state", "status", "effective", "expiration", "total_prem",
               "pay_option", "act_code_02", "cci_ind"]


def _base(policy_versions, agency_feed, billing, profile: Profile, as_of: dt.date) -> DataFrame:
    cur = current_policies(policy_versions, POLICY_COLS)
    cond = ((F.col("status") == "A") & F.col("line").isin(*profile.lines)
            & (F.col("expiration") < F.date_add(F.lit(as_of), profile.horizon_days)))
    if profile.states:
        cond = cond & F.col("state").isin(*profile.states)
    if profile.effective_after:
        cond = cond & (F.col("effective") > F.lit(profile.effective_after))
    pol = cur.where(cond)
    agency = agencies_as_of(agency_feed, as_of, ["status", "license_date"]).select(
        "agency_number", F.col("status").alias("agency_status"), "license_date")
    pol = materialize(pol.join(agency, "agency_number"))
    return pol.join(billing_facts(billing, pol), "policy_number", "left")


def _agency_ok(licence_after: Column) -> Column:
    return (F.col("agency_status").isin(*OPEN_AGENCY)
            | ((F.col("agency_status") == CLOSED_AGENCY) & (F.col("license_date") > licence_after)))


def _activity_ok() -> Column:
    return F.col("act_code_02").isNotNull() & ~F.col("act_code_02").isin(*PENDING_CODES)


def home_worklist(policy_versions, agency_feed, billing, as_of: dt.date) -> DataFrame:
    """Massachusetts home (line 24) renewals.  Pay option P (other plan) is exempt
    from the next-activity rule and from the low balance tier."""
    df = _base(policy_versions, agency_feed, billing, HOME, as_of)
    plan_p = F.coalesce(F.col("pay_option") == "P", F.lit(False))
    keep = (_agency_ok(F.date_add("effective", 365)) & _activity_ok()
            & _no(F.col("next_act").isin(*BLOCKING_NEXT_ACTS) & ~plan_p)
            & ~tiered_balance_blocks(F.col("total_prem"), F.col("last_bill"), plan_p))
    return df.where(keep).select(*WORKLIST_COLUMNS)


def _flat_balance_profile(policy_versions, agency_feed, billing, status_events, profile, as_of):
    df = _base(policy_versions, agency_feed, billing, profile, as_of)
    keep = (_agency_ok(F.date_add("effective", 365)) & _activity_ok()
            & _no(F.col("next_act").isin(*BLOCKING_NEXT_ACTS))
            & F.col("last_bill").isNotNull() & (F.col("last_bill") <= 200))
    df = join_not_in(df.where(keep), recent_renewals(status_events, as_of), "policy_number")
    return df.select(*WORKLIST_COLUMNS)


def commercial_auto_worklist(policy_versions, agency_feed, billing, status_events, as_of):
    """Massachusetts commercial auto (lines 07, 10) renewals, none renewed in 30 days."""
    return _flat_balance_profile(policy_versions, agency_feed, billing, status_events, COMMERCIAL_AUTO, as_of)


def farm_worklist(policy_versions, agency_feed, billing, status_events, as_of):
    """Arkansas and Missouri farm (line 26) renewals, none renewed in 30 days."""
    return _flat_balance_profile(policy_versions, agency_feed, billing, status_events, FARM, as_of)


def umbrella_worklist(policy_versions, agency_feed, billing, status_events, as_of):
    """Commercial umbrella (line 46) renewals with the CCI indicator, any state."""
    df = _base(policy_versions, agency_feed, billing, UMBRELLA, as_of)
    keep = ((F.col("cci_ind") == "Y") & _agency_ok(F.col("expiration")) & _activity_ok()
            & _no(F.col("next_act").isin(*BLOCKING_NEXT_ACTS))
            & ~tiered_balance_blocks(F.col("total_prem"), F.col("last_bill")))
    df = join_not_in(df.where(keep), recent_renewals(status_events, as_of), "policy_number")
    return df.select(*WORKLIST_COLUMNS)


def renewal_worklist_home(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active Massachusetts home policies due for renewal within 40 days and not blocked."""
    t = Tables(spark, tables_dir)
    return home_worklist(t.policy_versions, t.agency_feed, t.billing_txn, as_of)


def renewal_worklist_commercial_auto(spark: SparkSession, tables_dir: str,
                                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active Massachusetts commercial auto policies due for renewal and not blocked."""
    t = Tables(spark, tables_dir)
    return commercial_auto_worklist(t.policy_versions, t.agency_feed, t.billing_txn, t.status_events, as_of)


def renewal_worklist_farm(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active Arkansas and Missouri farm policies due for renewal and not blocked."""
    t = Tables(spark, tables_dir)
    return farm_worklist(t.policy_versions, t.agency_feed, t.billing_txn, t.status_events, as_of)


def renewal_worklist_umbrella(spark: SparkSession, tables_dir: str,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active commercial umbrella policies due for renewal within 36 days and not blocked."""
    t = Tables(spark, tables_dir)
    return umbrella_worklist(t.policy_versions, t.agency_feed, t.billing_txn, t.status_events, as_of)


def write_home_worklist(spark: SparkSession, tables_dir: str, out_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> str:
    """Write the home worklist as a dated extract file; returns its folder."""
    return write_dated_extract(renewal_worklist_home(spark, tables_dir, as_of), out_dir,
                               "renewal_home", as_of)
