"""Billing feed jobs: staging, newest invoices, commission, due dates and scan lines.

The billing system sends transactions in numbered batches; a batch header says
whether the batch succeeded.  A failed batch is sent again in a later batch
with the same ``source_seq``, and a few rows repeat inside one batch.  Every
job here starts from the *accepted* rows: one row per ``source_seq``, taken
from its lowest successful batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tideline.functions.checkdigit import last_chars, weighted_check_digit
from tideline.functions.dates import earlier_strict, in_year_end_window, yyyymmdd
from tideline.functions.money import MONEY, grouped_text, implied_cents
from tideline.operators.asof import asof_join
from tideline.operators.latest import current_policies, earliest_row, latest_row, latest_with_ties
from tideline.operators.relational import except_distinct
from tideline.session import scratch_path
from tideline.sources.snapshots import publish_snapshot, read_snapshot
from tideline.sources.tables import Tables

BILLING_COLUMNS = [
    "source_seq", "batch_no", "policy_number", "process_date", "term_start", "addl_key",
    "trans_type", "policy_status", "pay_option", "act_code", "bill_form", "written_prem",
    "amount_due", "cash_amt", "prev_amt_due", "due_date", "commission_amt", "loaded_at",
]

INVOICE_FORM = "A10"


def successful_batches(headers: DataFrame) -> DataFrame:
    """Batch numbers whose header reports success.

    There is about one header per process day, so this side is small and the
    planner broadcasts it by its own size estimate.
    """
    return headers.where(F.col("success_failure") == "S").select("batch_no")


def accepted_billing(billing: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per ``source_seq`` from its lowest successful batch.

    Rows only in failed, unknown or header-less batches are dropped; copies
    inside a batch count once; trailing spaces leave the policy number.  The
    pick is a partial aggregate rather than a window: even if one
    transaction's copies made up a large share of the feed, they shrink to one
    row per map task before the shuffle.
    """
    rows = billing.join(successful_batches(headers), "batch_no", "left_semi")
    rest = [c for c in BILLING_COLUMNS if c not in ("source_seq", "batch_no")]
    picked = earliest_row(rows, "source_seq", ["batch_no"], rest)
    return picked.withColumn("policy_number", F.rtrim("policy_number")).select(*BILLING_COLUMNS)


def accepted_billing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged billing feed (see :func:`accepted_billing`)."""
    t = Tables(spark, tables_dir)
    return accepted_billing(t.billing_txn, t.batch_headers)


def stage_billing(spark: SparkSession, tables_dir: str, out_path: str) -> dict[str, int]:
    """Write the staged billing table and return its load counts.

    Counts are gathered with ``observe`` during the single write, so the feed
    is read once: ``received`` rows, ``dropped`` (no successful batch),
    ``repeated`` (second and later copies) and ``staged``.
    """
    t = Tables(spark, tables_dir)
    received, in_ok, staged = Observation("received"), Observation("in_ok"), Observation("staged")
    billing = t.billing_txn.observe(received, F.count(F.lit(1)).alias("n"))
    rows = billing.join(successful_batches(t.batch_headers), "batch_no", "left_semi")
    rows = rows.observe(in_ok, F.count(F.lit(1)).alias("n"))
    rest = [c for c in BILLING_COLUMNS if c not in ("source_seq", "batch_no")]
    picked = earliest_row(rows, "source_seq", ["batch_no"], rest)
    out = picked.withColumn("policy_number", F.rtrim("policy_number")).select(*BILLING_COLUMNS)
    out = out.observe(staged, F.count(F.lit(1)).alias("n"))
    out.write.mode("errorifexists").parquet(out_path)
    n_received = received.get["n"]
    n_ok = in_ok.get["n"]
    n_staged = staged.get["n"]
    return {"received": n_received, "dropped": n_received - n_ok,
            "repeated": n_ok - n_staged, "staged": n_staged}


def latest_bills(accepted: DataFrame) -> DataFrame:
    """Each policy's invoices on its newest invoice process date; ties all survive."""
    invoices = accepted.where(F.col("bill_form") == INVOICE_FORM)
    return latest_with_ties(invoices, "policy_number", "process_date")


def latest_bill_per_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each policy's newest invoices, keeping every invoice tied on the newest date."""
    t = Tables(spark, tables_dir)
    bills = latest_bills(accepted_billing(t.billing_txn, t.batch_headers))
    return bills.select("source_seq", "policy_number", "process_date", "amount_due", "due_date")


def newest_invoice(accepted: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One invoice per policy: latest process date, then highest source_seq."""
    invoices = accepted.where(F.col("bill_form") == INVOICE_FORM)
    return latest_row(invoices, "policy_number", ["process_date", "source_seq"], list(cols))


def commission_summary(accepted: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Commission and row count per policy, process date and term start, with the agency.

    Aggregating before the agency join keeps the join to one row per group.
    """
    totals = (accepted.groupBy("policy_number", "process_date", "term_start")
              .agg(F.sum("commission_amt").alias("commission"), F.count(F.lit(1)).alias("txns")))
    agency = current_policies(policy_versions, ["agency_number"]).select("policy_number", "agency_number")
    return (totals.join(agency, "policy_number", "left")
            .select("policy_number", "process_date", "term_start", "agency_number", "commission", "txns"))


def commission_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission per policy, process date, term start and agency from accepted rows."""
    t = Tables(spark, tables_dir)
    return commission_summary(accepted_billing(t.billing_txn, t.batch_headers), t.policy_versions)


# Grace days added to an invoice due date: (without reminders, with reminders).
GRACE_DAYS_DEFAULT = (33, 23)
GRACE_DAYS_DEFAULT_YEAR_END = (35, 25)
GRACE_DAYS_RI_TEN_PAY = (23, 13)
GRACE_DAYS_RI_TEN_PAY_YEAR_END = (25, 15)
GRACE_DAYS_RI_OTHER_PLANS = (25, 15)
RI_TEN_PAY_LINES = ("01", "05")
RI_OTHER_PLAN_LINES = ("01", "03", "05")
EXTRA_DAYS = 5
EXTRA_DAYS_POINTS = ("00", "98", "99")


def grace_days(state, line, pay_option, due_date, num_reminders):
    """Days from due date to the last acceptable payment date; NULL where no rule exists."""
    rem = num_reminders > 0
    window = in_year_end_window(due_date)
    ten_pay = pay_option == "T"  # unknown without a pay option, and so are the days where they depend on it

    def pick(pair):
        return F.when(rem, F.lit(pair[1])).otherwise(F.lit(pair[0]))

    return (F.when(state != "RI",
                   F.when(window, pick(GRACE_DAYS_DEFAULT_YEAR_END)).otherwise(pick(GRACE_DAYS_DEFAULT)))
            .when(line.isin(*RI_TEN_PAY_LINES) & ten_pay,
                  F.when(window, pick(GRACE_DAYS_RI_TEN_PAY_YEAR_END)).otherwise(pick(GRACE_DAYS_RI_TEN_PAY)))
            .when(line.isin(*RI_OTHER_PLAN_LINES) & ~ten_pay & ~window, pick(GRACE_DAYS_RI_OTHER_PLANS)))


def due_dates(accepted: DataFrame, policy_versions: DataFrame,
              exceptions: Sequence[str] = ()) -> DataFrame:
    """The newest invoice of each policy with its final acceptable payment date."""
    bill = newest_invoice(accepted, ["amount_due", "due_date"])
    pol = current_policies(policy_versions, [
        "agency_number", "state", "line", "pay_option", "num_reminders", "num_lapsed",
        "points", "expiration", "company", "total_prem"])
    j = bill.join(pol, "policy_number")
    days = grace_days(F.col("state"), F.col("line"), F.col("pay_option"), F.col("due_date"),
                      F.col("num_reminders"))
    no_extra = (F.col("agency_number").isin(*exceptions) if exceptions else F.lit(False)) \
        | ~F.col("points").isin(*EXTRA_DAYS_POINTS) | (F.col("num_lapsed") > 0)
    total = days + F.when(no_extra, F.lit(0)).otherwise(F.lit(EXTRA_DAYS))
    return j.withColumn("final_due", earlier_strict(F.date_add("due_date", total), F.col("expiration")))


def final_due_dates(spark: SparkSession, tables_dir: str, exceptions: Sequence[str] = ()) -> DataFrame:
    """Last acceptable payment date of each policy's newest invoice."""
    t = Tables(spark, tables_dir)
    acc = accepted_billing(t.billing_txn, t.batch_headers)
    return due_dates(acc, t.policy_versions, exceptions).select("policy_number", "due_date", "final_due")


def format_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest invoice amounts as grouped text and as nine digits with implied cents."""
    t = Tables(spark, tables_dir)
    bills = latest_bills(accepted_billing(t.billing_txn, t.batch_headers))
    return bills.select("source_seq", "amount_due",
                        grouped_text(F.col("amount_due")).alias("amount_text"),
                        implied_cents(F.col("amount_due")).alias("amount_digits"))


def scan_lines(accepted: DataFrame, policy_versions: DataFrame,
               exceptions: Sequence[str] = ()) -> DataFrame:
    """Payment scan line of each policy's newest invoice.

    Fields, each followed by its check digit: the policy's ten-digit part,
    the amount due in nine digits of cents, the gross (policy premium) in
    nine digits; then company and final due date (yyyyMMdd) with one check
    digit over both.  A field that does not fit leaves the line NULL.
    """
    d = due_dates(accepted, policy_versions, exceptions)
    pol10 = last_chars(F.col("policy_number"), 10)
    amount = implied_cents(F.col("amount_due"))
    gross = implied_cents(F.col("total_prem"))
    tail = F.concat(F.col("company"), yyyymmdd(F.col("final_due")))

    def with_digit(c, width):
        return F.concat(c, weighted_check_digit(c, width).cast("string"))

    line = F.concat_ws(" ", F.col("policy_number"), weighted_check_digit(pol10, 10).cast("string"),
                       with_digit(amount, 9), with_digit(gross, 9), F.col("company"),
                       yyyymmdd(F.col("final_due")), weighted_check_digit(tail, 10).cast("string"))
    complete = (pol10.isNotNull() & amount.isNotNull() & gross.isNotNull()
                & F.col("final_due").isNotNull() & (F.length(tail) == 10)
                & weighted_check_digit(pol10, 10).isNotNull())
    return d.select("policy_number", "amount_due", F.col("total_prem").alias("gross"), "company",
                    "final_due", F.when(complete, line).alias("scan_line"))


def bill_scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan line of every policy's newest invoice, with check digits."""
    t = Tables(spark, tables_dir)
    return scan_lines(accepted_billing(t.billing_txn, t.batch_headers), t.policy_versions)


PAY_OPTION_MODES = ("null", "keep", "coalesce")


def pay_option_update(policy_versions: DataFrame, accepted: DataFrame, mode: str = "null") -> DataFrame:
    """Each current policy's pay option after a correlated update from billing.

    ``null``: the billing value where a billing row exists, else NULL (a plain
    correlated update); ``keep``: the billing value where a row exists, else the
    old value (an update guarded by EXISTS); ``coalesce``: the billing value
    unless NULL or missing.
    """
    if mode not in PAY_OPTION_MODES:
        raise ValueError(f"mode must be one of {PAY_OPTION_MODES}")
    target = current_policies(policy_versions, ["pay_option"]).select(
        "policy_number", F.col("pay_option").alias("old_pay_option"))
    source = (latest_row(accepted, "policy_number", ["process_date", "source_seq"], ["pay_option"])
              .select("policy_number", F.col("pay_option").alias("new"), F.lit(True).alias("matched")))
    j = target.join(source, "policy_number", "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    if mode == "null":
        value = F.when(matched, F.col("new"))
    elif mode == "keep":
        value = F.when(matched, F.col("new")).otherwise(F.col("old_pay_option"))
    else:
        value = F.coalesce(F.col("new"), F.col("old_pay_option"))
    return j.select("policy_number", "old_pay_option", value.alias("pay_option"))


def policy_pay_option_update(spark: SparkSession, tables_dir: str, mode: str = "null") -> DataFrame:
    """Current policies' pay option updated from their latest accepted billing row."""
    t = Tables(spark, tables_dir)
    return pay_option_update(t.policy_versions, accepted_billing(t.billing_txn, t.batch_headers), mode)


def stage_counts(billing: DataFrame, headers: DataFrame) -> DataFrame:
    """Row and distinct-policy counts of the billing stages: source, staged, detail, ledger."""
    source = billing.agg(
        F.lit("source").alias("stage"), F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.rtrim("policy_number")).alias("policy_count"))
    acc = accepted_billing(billing, headers).withColumn(
        "in_detail", (F.col("trans_type") != "RELEASE") & F.col("term_start").isNotNull())
    s = acc.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.countDistinct("policy_number").alias("staged_policies"),
        F.count_if("in_detail").alias("detail_rows"),
        F.countDistinct(F.when(F.col("in_detail"), F.col("policy_number"))).alias("detail_policies"),
        F.countDistinct(F.when(F.col("in_detail"), F.col("policy_number")),
                        F.col("process_date")).alias("ledger_rows"),
    )
    stages = s.select(F.explode(F.array(
        F.struct(F.lit("staged").alias("stage"), F.col("staged_rows").alias("row_count"),
                 F.col("staged_policies").alias("policy_count")),
        F.struct(F.lit("detail").alias("stage"), F.col("detail_rows").alias("row_count"),
                 F.col("detail_policies").alias("policy_count")),
        F.struct(F.lit("ledger").alias("stage"), F.col("ledger_rows").alias("row_count"),
                 F.col("detail_policies").alias("policy_count")),
    )).alias("s")).select("s.*")
    return source.unionByName(stages)


def billing_stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and distinct-policy counts across the billing stages."""
    t = Tables(spark, tables_dir)
    return stage_counts(t.billing_txn, t.batch_headers)


def policies_without_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies that have versions but no billing transaction in any batch.

    The billing side is reduced to distinct trimmed policy numbers first; the
    partial aggregate turns a hot policy into one row per map task.
    """
    t = Tables(spark, tables_dir)
    billed = t.billing_txn.select(F.rtrim("policy_number").alias("policy_number")).distinct()
    return except_distinct(t.policy_versions.select("policy_number"), billed)


COMMISSION_KEY = ["policy_number", "process_date", "term_start"]


def refresh_commission_snapshot(spark: SparkSession, tables_dir: str, base: str) -> int:
    """Recompute commission totals, check their key and publish them as a new version."""
    return publish_snapshot(spark, commission_totals(spark, tables_dir), base, COMMISSION_KEY)


def commission_snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the commission snapshot in a fresh folder and read back what readers see."""
    base = scratch_path(spark, "commission-snapshot")
    refresh_commission_snapshot(spark, tables_dir, base)
    return read_snapshot(spark, base)


# Transactions whose prior version's premium is reversed.
REVERSED_TYPES = ("ENDORSEMENT", "CANCELLATION")
CANCELLATION = "CANCELLATION"
# Auto lines whose reversal rounding depends on the unit's rate class.
RATE_CLASS_LINES = ("06", "07")
CENTS_RATE_CLASS = "15"
CENTS_FROM_CODE = "990"


def prior_reversals(accepted: DataFrame, policy_versions: DataFrame, risk_units: DataFrame,
                    coverages: DataFrame, listed: Sequence[str] = ()) -> DataFrame:
    """Negative pro-rata premium per coverage of the version before each change.

    The prior version is found by an as-of join (newest run before the process
    date), so no billing row is paired with every version of its policy.
    """
    txns = accepted.where(F.col("trans_type").isin(*REVERSED_TYPES) & F.col("term_start").isNotNull()) \
        .select("source_seq", "policy_number", "process_date", "term_start", "trans_type")
    hist = policy_versions.select("policy_number", "run_date", "version_id", "line")
    prior = asof_join(txns, hist, "policy_number", "process_date", "run_date",
                      carry=["run_date", "line"], tie_order=["version_id"], strict=True) \
        .where(F.col("run_date").isNotNull())
    cov = coverages.select("policy_number", "run_date", "item_seq", "cov_code", "cov_prem", "factor")
    rate15 = risk_units.groupBy("policy_number", "run_date", "item_seq").agg(
        F.max(F.coalesce(F.col("rate_class") == CENTS_RATE_CLASS, F.lit(False))).alias("rate15"))
    rows = prior.join(cov, ["policy_number", "run_date"]).join(
        rate15, ["policy_number", "run_date", "item_seq"], "left")
    x = -(F.col("cov_prem") * F.col("factor").cast("decimal(12,6)"))
    cents = F.round(x, 2)
    dollars = F.round(cents, 0)
    listed_code = F.col("cov_code").isin(*listed) if listed else F.lit(False)
    reversal = (F.when(F.col("line").isin(*RATE_CLASS_LINES) & ~listed_code,
                       F.when(F.coalesce(F.col("rate15"), F.lit(False)), cents).otherwise(dollars))
                .when((F.col("cov_code") >= CENTS_FROM_CODE)
                      | ((F.col("trans_type") == CANCELLATION) & (F.col("process_date") == F.col("term_start"))),
                      cents)
                .otherwise(dollars))
    return rows.select("source_seq", "policy_number", "process_date", "run_date", "item_seq", "cov_code",
                       reversal.cast(MONEY).alias("reversal"))


def prior_premium_reversal(spark: SparkSession, tables_dir: str, listed: Sequence[str] = ()) -> DataFrame:
    """Reverse the previous version's premium per coverage for each endorsement or cancellation."""
    t = Tables(spark, tables_dir)
    return prior_reversals(accepted_billing(t.billing_txn, t.batch_headers), t.policy_versions,
                           t.risk_units, t.coverages, listed)
