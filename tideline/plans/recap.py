"""The recap ledger: one row per policy and process date, built from the billing feed.

1. :func:`recap_details` - accepted rows with a transaction code, the next
   activity, a refund reason, a returned-payment flag and a bill form.
2. :func:`fold_policy_days` - one ledger row per policy-day.
3. :func:`merge_ledger` - adds a later fold to the ledger.

Every ledger column is either a sum or the value that belongs to the greatest
order key, and the order keys are columns of the ledger themselves.  So the
ledger is the same however its rows were grouped into loads: all at once,
night by night, or trigger by trigger.  It also means that a policy-day of any
size shrinks to one row per map task before the shuffle.

:func:`propagate` then copies the billing state onto policies and their history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.asof import asof_join
from tideline.operators.history import merge_upsert
from tideline.operators.latest import current_policies
from tideline.operators.relational import latest_batch
from tideline.plans.billing import accepted_billing
from tideline.sources.tables import Tables

# What a transaction does to the account.  A day is known by its weightiest
# transaction, so the codes stand in ascending order of weight.
TRANS_CODES = {
    "BILL": ("BILL", "BILL_DUE"),
    "CASH": ("PAYMENT", "RETURNED", "TRANSFER", "WRITE_OFF"),
    "CHANGE": ("ENDORSEMENT", "REINSTATE"),
    "RENEW": ("RENEWAL",),
    "NEW": ("NEW",),
    "CANCEL": ("CANCELLATION",),
}
# Next-activity codes of the feed that are derived where the feed has none.
REFUND, COLLECT, CANCEL, WITHDRAW, INVOICE, RENEW = "11", "CL", "14", "18", "16", "50"
BANK_WITHDRAWAL = "E"
NOTICE_FORMS = ("A3", "A4")
RESCISSION_FORM = "A6"


def _is(*types: str) -> Column:
    return F.col("trans_type").isin(*types)


def next_activity() -> Column:
    """The feed's code; without one, what the transaction leaves to do.

    Returned premium is refunded, a returned payment collected, an account
    under notice cancelled and a charge withdrawn or invoiced by pay option.
    Anything else leaves nothing to do until renewal.
    """
    charge = _is("NEW", "RENEWAL", "ENDORSEMENT", "BILL", "BILL_DUE")
    derived = (F.when(F.col("written_prem") < 0, REFUND)
               .when(_is("RETURNED"), COLLECT)
               .when(F.col("bill_form").isin(*NOTICE_FORMS), CANCEL)
               .when(charge & (F.col("pay_option") == BANK_WITHDRAWAL), WITHDRAW)
               .when(charge, INVOICE)
               .otherwise(RENEW))
    return F.coalesce("act_code", derived)


def recap_details(accepted: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Detail rows of the ledger: accepted rows with a term start, other than releases.

    ``refund_reason`` names the transaction that returned premium.  A
    reinstatement without a form counts as a rescission notice.  ``carry``
    names further input columns to pass through unchanged.
    """
    code = F.coalesce(*[F.when(_is(*types), F.lit(code)) for code, types in TRANS_CODES.items()])
    d = accepted.where(~F.col("trans_type").eqNullSafe("RELEASE") & F.col("term_start").isNotNull())
    return d.select(*carry,
        "source_seq", "batch_no", "policy_number", "process_date", "term_start", "addl_key", "trans_type",
        code.alias("trans_code"), code.isNull().alias("code_missing"),
        "policy_status", "pay_option", "written_prem", "amount_due", "cash_amt", "prev_amt_due", "due_date",
        "commission_amt", "loaded_at",
        F.coalesce(F.col("bill_form"), F.when(_is("REINSTATE"), RESCISSION_FORM)).alias("bill_form"),
        next_activity().alias("next_act"),
        F.when(F.col("written_prem") < 0, F.col("trans_type")).alias("refund_reason"),
        F.when(_is("RETURNED"), "Y").otherwise("N").alias("returned_payment"))


def recap_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated billing detail with codes, next activity, refund reason and bill form."""
    t = Tables(spark, tables_dir)
    return recap_details(accepted_billing(t.billing_txn, t.batch_headers))


DAY_KEY = ["policy_number", "process_date"]
# Columns that add up.  Cash excludes write-offs, which are money given up, not received.
SUMS = ["written_prem", "cash_amt", "written_off", "commission_amt", "returned_payments", "transactions"]
# Order keys, each with the columns that come from the row where it is greatest: the
# newest transaction, the newest bill and the weightiest transaction.
PICKS = {
    "term_start": [],
    "batch_no": [],
    "last_seq": ["next_act"],
    "bill_seq": ["bill_form", "amount_due", "due_date"],
    "trans_rank": ["trans_code"],
}
LEDGER_COLUMNS = [*DAY_KEY, *SUMS, *[c for order, values in PICKS.items() for c in (order, *values)]]


def fold_policy_days(details: DataFrame) -> DataFrame:
    """One ledger row per policy and process date.  NULL amounts count as zero."""
    def amount(column: str, counted: Column = F.lit(True)) -> Column:
        return F.coalesce(F.when(counted, F.col(column)), F.lit(0).cast("decimal(18,2)"))

    written_off = F.col("trans_type").eqNullSafe("WRITE_OFF")
    billed = F.col("trans_code") == "BILL"
    rows = details.select(
        *DAY_KEY, "term_start", "batch_no", "next_act", "trans_code",
        amount("written_prem").alias("written_prem"),
        amount("cash_amt", ~written_off).alias("cash_amt"),
        amount("cash_amt", written_off).alias("written_off"),
        amount("commission_amt").alias("commission_amt"),
        (F.col("returned_payment") == "Y").cast("long").alias("returned_payments"),
        F.lit(1).cast("long").alias("transactions"),
        F.col("source_seq").alias("last_seq"),
        F.when(billed, F.col("source_seq")).alias("bill_seq"),
        *[F.when(billed, F.col(c)).alias(c) for c in PICKS["bill_seq"]],
        F.array_position(F.array(*[F.lit(c) for c in TRANS_CODES]), F.col("trans_code")).alias("trans_rank"))
    folded = rows.groupBy(*DAY_KEY).agg(
        *[F.sum(c).alias(c) for c in SUMS],
        *[F.max(F.struct(order, *values)).alias(f"_{order}") for order, values in PICKS.items()])
    picked = [F.col(f"_{order}")[c].alias(c) for order, values in PICKS.items() for c in (order, *values)]
    return folded.select(*DAY_KEY, *SUMS, *picked)


def merge_ledger(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ledger with a fold of further transactions added to it.

    The two must not share transactions.  Merging two folds gives what one
    fold of all their rows gives.
    """
    update = {c: F.col(f"t_{c}") + F.col(f"s_{c}") for c in SUMS}
    for order, values in PICKS.items():
        newer = F.coalesce(F.col(f"s_{order}") > F.col(f"t_{order}"), F.col(f"t_{order}").isNull())
        update |= {c: F.when(newer, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")) for c in (order, *values)}
    return merge_upsert(ledger.select(*LEDGER_COLUMNS), incoming.select(*LEDGER_COLUMNS), DAY_KEY,
                        update).select(*LEDGER_COLUMNS)


def ledger_from_accepted(accepted: DataFrame, headers: DataFrame, night: dt.date | None = None) -> DataFrame:
    """The ledger of all batches before ``night``, with the night's batches merged into it.

    ``night`` is the newest successful batch date unless given.
    """
    ok = headers.where(F.col("success_failure") == "S")
    tonight = latest_batch(ok, "batch_date") if night is None else ok.where(F.col("batch_date") >= F.lit(night))
    tonight = tonight.select("batch_no").distinct()
    details = recap_details(accepted)
    earlier = fold_policy_days(details.join(tonight, "batch_no", "left_anti"))
    return merge_ledger(earlier, fold_policy_days(details.join(tonight, "batch_no", "left_semi")))


def nightly_ledger(billing: DataFrame, headers: DataFrame, night: dt.date | None = None) -> DataFrame:
    """The ledger after the night's batches, from the raw billing feed."""
    return ledger_from_accepted(accepted_billing(billing, headers), headers, night)


def recap_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each policy-day's billing transactions and merge the newest night into the ledger."""
    t = Tables(spark, tables_dir)
    return nightly_ledger(t.billing_txn, t.batch_headers)


STATE = ["last_billed", "ledger_act", "bill_form", "amount_due", "next_due"]


def account_states(ledger: DataFrame) -> DataFrame:
    """Each policy's billing state after every day in the ledger; a bill stands until the next one.

    The window holds one row per day of a policy, however many transactions it has.
    """
    days = Window.partitionBy("policy_number").orderBy("process_date")
    bill = F.last(F.when(F.col("bill_seq").isNotNull(), F.struct("process_date", *PICKS["bill_seq"])), True).over(days)
    return ledger.withColumn("_bill", bill).select(
        *DAY_KEY, F.col("_bill.process_date").alias("last_billed"), F.col("next_act").alias("ledger_act"),
        "_bill.bill_form", "_bill.amount_due", F.col("_bill.due_date").alias("next_due"))


def propagate(ledger: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Billing state copied onto policies and onto their history.

    ``target`` is ``policy`` for the row of each current policy, which gets the
    newest state, and ``history`` for every policy version, which gets the
    state on its run date.  Six updates follow each other: date of the last
    bill, its form, its amount, its due date, the next activity (a pending one
    on the policy stays) and the notice flag, which reads the form and amount
    just set.
    """
    columns = ["policy_number", "run_date", "version_id", "act_code_02"]
    policies = current_policies(policy_versions, ["act_code_02"]).select(
        F.lit("policy").alias("target"), *columns, F.lit(dt.date(9999, 12, 31)).alias("as_of"))
    history = policy_versions.select(F.lit("history").alias("target"), *columns, F.col("run_date").alias("as_of"))
    out = asof_join(policies.unionByName(history.distinct()), account_states(ledger), "policy_number", "as_of",
                    "process_date", STATE, strict=False)
    notice = F.col("bill_form").isin(*NOTICE_FORMS) & (F.col("amount_due") > 0)
    return out.select("target", "policy_number", "run_date", "version_id", "last_billed", "bill_form", "amount_due",
                      "next_due", F.coalesce("act_code_02", "ledger_act").alias("next_act"),
                      F.coalesce(notice, F.lit(False)).alias("under_notice"))


def recap_propagate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing state copied from the ledger onto the current policies and the policy history."""
    t = Tables(spark, tables_dir)
    return propagate(nightly_ledger(t.billing_txn, t.batch_headers), t.policy_versions)
