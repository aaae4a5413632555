"""Billing-interface jobs: invoices, rebills, receivables, premium transactions,
billing accounts and parties, the conversion split and withdrawal notices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.functions.dates import month_start
from tideline.functions.money import grouped_text
from tideline.functions.text import has_ascii_digit, zero_padded
from tideline.operators.asof import asof_join
from tideline.operators.latest import current_policies, earliest_row, latest_row
from tideline.operators.relational import project_conform, union_distinct
from tideline.operators.sequence import assign_sequence
from tideline.plans.billing import INVOICE_FORM, accepted_billing, newest_invoice, successful_batches
from tideline.plans.parties import addressees
from tideline.session import materialize, scratch_path
from tideline.sources.landing import replace_table
from tideline.sources.snapshots import read_snapshot
from tideline.sources.tables import Tables

HOME_LINE = "24"
ADVANCE_BILL_DAYS = 40


def book_transfers(policy_versions: DataFrame) -> DataFrame:
    """Policies moved between agencies: more than one agency over their versions."""
    return (policy_versions.groupBy("policy_number")
            .agg(F.countDistinct("agency_number").alias("_agencies"))
            .where(F.col("_agencies") > 1).select("policy_number"))


def invoices_of_day(accepted: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Each invoice with the date it is billed on.

    New home business from a book transfer whose term starts more than 40
    days after the run date is billed 40 days before the start; every other
    invoice on its run (process) date.
    """
    inv = accepted.where(F.col("bill_form") == INVOICE_FORM)
    new_terms = accepted.where(F.col("trans_type") == "NEW").select("policy_number", "term_start").distinct()
    line = current_policies(policy_versions, ["line"]).select("policy_number", "line")
    moved = book_transfers(policy_versions).withColumn("book_transfer", F.lit(True))
    nt = new_terms.withColumn("new_business", F.lit(True))
    j = (inv.join(line, "policy_number", "left").join(moved, "policy_number", "left")
         .join(nt, ["policy_number", "term_start"], "left"))
    advance = ((F.col("line") == HOME_LINE) & F.coalesce(F.col("book_transfer"), F.lit(False))
               & F.coalesce(F.col("new_business"), F.lit(False))
               & (F.col("term_start") > F.date_add("process_date", ADVANCE_BILL_DAYS)))
    return j.select("source_seq", "policy_number", "process_date", "term_start", "amount_due", "due_date",
                    F.when(advance, F.date_sub("term_start", ADVANCE_BILL_DAYS))
                    .otherwise(F.col("process_date")).alias("bill_date"),
                    F.coalesce(advance, F.lit(False)).alias("advance_billed"))


def daily_invoices(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """The invoices billed on ``as_of``, by default the newest process date of the feed."""
    t = Tables(spark, tables_dir)
    accepted = accepted_billing(t.billing_txn, t.batch_headers)
    # The feed's copies needn't be removed to find its newest day.
    day = as_of or t.billing_txn.join(successful_batches(t.batch_headers), "batch_no", "left_semi").agg(F.max("process_date")).first()[0]
    return invoices_of_day(accepted, t.policy_versions).where(F.col("bill_date") == F.lit(day))


REBILL_FORM = "RB"


def rebills(accepted: DataFrame, policy_versions: DataFrame, parties: DataFrame) -> DataFrame:
    """The latest invoice of each policy reissued on the rebill form for what is still owed.

    An invoice asks for its own amount and what was due before it.  Payments
    that came in after it reduce both; ``balance`` is what is left, negative if
    the policy has paid too much, and ``amount`` what the rebill asks for.  The
    addressee follows the bill-to code.
    """
    inv = newest_invoice(accepted, ["source_seq", "amount_due", "prev_amt_due"])
    issued = inv.select("policy_number", F.struct("process_date", "source_seq").alias("_issued"))
    paid = (accepted.where(F.col("trans_type") == "PAYMENT").join(issued, "policy_number")
            .where(F.struct("process_date", "source_seq") > F.col("_issued"))
            .groupBy("policy_number").agg(F.sum("cash_amt").alias("paid_since")))
    balance = (F.col("amount_due") + F.coalesce("prev_amt_due", F.lit(0)) - F.coalesce("paid_since", F.lit(0))).cast("decimal(18,2)")
    amount = F.greatest(balance, F.lit(0)).cast("decimal(18,2)")
    amount = F.when(balance.isNotNull(), amount)
    return (inv.join(paid, "policy_number", "left").join(addressees(policy_versions, parties), "policy_number", "left")
            .select("policy_number", "source_seq", "process_date", F.lit(REBILL_FORM).alias("bill_form"),
                    amount.alias("amount"), balance.alias("balance"),
                    grouped_text(amount).alias("amount_text"), "role", "name", "street", "city", "state", "zip1"))


def rebill_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each policy's latest invoice reissued on the rebill form."""
    t = Tables(spark, tables_dir)
    return rebills(accepted_billing(t.billing_txn, t.batch_headers), t.policy_versions, t.parties)


# Transactions that change what a policy costs.
PREMIUM_CHANGES = ("NEW", "RENEWAL", "ENDORSEMENT", "CANCELLATION")
PREMIUM_CODE = "PREM"
RECEIVABLE_KEY = ["policy_number", "process_date", "term_start", "code", "commission", "amount"]


def receivable_rows(accepted: DataFrame, taxes: DataFrame) -> DataFrame:
    """What is owed for each premium transaction, with its commission, and the taxes on it, which carry none.

    Both kinds stand in one table under a code of their own; repeated rows count once.
    """
    premium = accepted.where(F.col("trans_type").isin(*PREMIUM_CHANGES)).select(
        "policy_number", "process_date", "term_start", F.lit(PREMIUM_CODE).alias("code"),
        F.col("commission_amt").alias("commission"), F.col("written_prem").alias("amount"))
    tax = taxes.select(
        F.rtrim("policy_number").alias("policy_number"), "process_date", "term_start", F.col("receivable_code").alias("code"),
        F.lit(0).cast("decimal(18,2)").alias("commission"), F.col("receivable_amt").alias("amount"))
    return union_distinct([premium, tax])


def receivable_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium receivables with their commission, and the tax receivables at zero commission."""
    t = Tables(spark, tables_dir)
    return receivable_rows(accepted_billing(t.billing_txn, t.batch_headers), t.tax_receivables)


def version_in_force(rows: DataFrame, policy_versions: DataFrame, carried: list[str]) -> DataFrame:
    """``rows`` with the ``carried`` columns of the policy version in force on their process date.

    That is the newest version loaded by then, and before a policy's first
    loaded version that one.
    """
    hist = policy_versions.select("policy_number", "run_date", "version_id", *carried, F.lit(True).alias("_in_force"))
    first = earliest_row(hist, "policy_number", ["run_date", "version_id"], carried) \
        .select("policy_number", *(F.col(c).alias(f"_first_{c}") for c in carried))
    found = asof_join(rows, hist, "policy_number", "process_date", "run_date", carry=[*carried, "_in_force"],
                      tie_order=["version_id"], strict=False).join(first, "policy_number", "left")
    return found.select(*rows.columns, *(F.when(F.col("_in_force"), F.col(c)).otherwise(F.col(f"_first_{c}")).alias(c)
                                         for c in carried))


PREMIUM_TYPES = {"NEW": "4", "RENEWAL": "R", "ENDORSEMENT": "2", "CANCELLATION": "6", "REINSTATE": "2"}
AUDIT_LINE = "42"
LOADER = "LOADER"


def premium_rows(accepted: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Premium transactions with audit marking, prior-term pay plans and accounting month.

    The version in force is that of :func:`version_in_force`.  A manual workers' compensation (line 42) change is an
    audit (A) when the policy is cancelled or the change predates the term.
    A change to an earlier term takes the pay plan of the version in force at
    that term's start.  The accounting month is the month of the later of
    change and process date.
    """
    codes = F.create_map(*[F.lit(x) for kv in PREMIUM_TYPES.items() for x in kv])
    tx = accepted.where(F.col("trans_type").isin(*PREMIUM_TYPES)).select(
        "source_seq", "policy_number", "process_date", "term_start", "trans_type", "written_prem", "pay_option")
    inforce = version_in_force(tx, policy_versions, ["line", "status", "created_by", "change_date", "effective"])
    at_term = asof_join(tx.select("source_seq", "policy_number", "term_start"),
                        policy_versions.select("policy_number", "run_date", "version_id",
                                               F.col("pay_option").alias("term_plan")),
                        "policy_number", "term_start", "run_date", carry=["term_plan"],
                        tie_order=["version_id"], strict=False).select("source_seq", "term_plan")
    j = inforce.join(at_term, "source_seq", "left")
    manual = F.coalesce(F.col("created_by") != LOADER, F.lit(False))
    audit = ((F.col("line") == AUDIT_LINE) & manual & (F.col("trans_type") == "ENDORSEMENT")
             & ((F.col("status") == "C") | (F.col("change_date") < F.col("term_start"))))
    prior_term = F.col("term_start") < F.col("effective")
    acct = month_start(F.when(F.col("change_date").isNull(), F.col("process_date"))
                       .otherwise(F.greatest("change_date", "process_date")))
    return j.select(
        "source_seq", "policy_number", "process_date", "term_start", "trans_type",
        F.when(F.coalesce(audit, F.lit(False)), F.lit("A")).otherwise(codes[F.col("trans_type")]).alias("trans_code"),
        "written_prem",
        F.when(F.coalesce(prior_term, F.lit(False)), F.coalesce("term_plan", "pay_option"))
        .otherwise(F.col("pay_option")).alias("pay_plan"),
        acct.alias("accounting_month"))


def premium_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium transactions with audit marking, prior-term pay plans and accounting month."""
    t = Tables(spark, tables_dir)
    return premium_rows(accepted_billing(t.billing_txn, t.batch_headers), t.policy_versions)


# Account types by the first character of the account number.
ACCOUNT_TYPES = {"M": "MULTI_POLICY", "S": "SINGLE_POLICY"}
# Two-letter codes of Canadian provinces; any other state is in the United States.
PROVINCES = ("AB", "BC", "MB", "NB", "NL", "NS", "NT", "NU", "ON", "PE", "QC", "SK", "YT")
# Agency status of test agencies, which never reach the billing system.
TEST_AGENCY = "X"


def source_system(account_number: Column) -> Column:
    """Where an account is kept: shared accounts and those of one policy apart, and policies that have none yet."""
    kind = F.substring(account_number, 1, 1)
    return (F.when(account_number.isNull(), "UNASSIGNED").when(kind == "M", "SHARED_ACCOUNTS")
            .otherwise("POLICY_ACCOUNTS"))


def account_rows(accepted: DataFrame, policy_versions: DataFrame, parties: DataFrame,
                 agency_feed: DataFrame | None = None) -> DataFrame:
    """One billing account row per policy, process date and term start.

    The policy version in force on the process date gives account, plan and
    agency.  Only policies of test agencies (by the newest snapshot) are left
    out; without an ``agency_feed`` they stay, and agencies have no names.
    The addressee follows the bill-to code with field-by-field fallback to the
    insured.
    """
    keys = accepted.select("policy_number", "process_date", "term_start").distinct()
    carried = ["account_number", "pay_option", "agency_number", "bill_to"]
    known = version_in_force(keys, policy_versions, carried).withColumn("agency_name", F.lit(None).cast("string"))
    if agency_feed is not None:
        agencies = latest_row(agency_feed, "agency_number", ["run_date"], ["name", "status"]) \
            .select("agency_number", F.col("name").alias("agency_name"), "status")
        known = known.drop("agency_name").join(agencies, "agency_number", "left") \
            .where(F.coalesce(F.col("status") != TEST_AGENCY, F.lit(True)))
    to = addressees(policy_versions, parties)
    types = F.create_map(*[F.lit(x) for kv in ACCOUNT_TYPES.items() for x in kv])
    return known.join(to, "policy_number", "left").select(
        "policy_number", "process_date", "term_start", "account_number",
        types[F.substring("account_number", 1, 1)].alias("account_type"),
        "agency_number", F.trim("agency_name").alias("agency_name"), "pay_option",
        "bill_to",
        "role", "name", "street", "city", "state", F.substring("zip1", 1, 5).alias("zip"),
        F.when(F.col("state").isin(*PROVINCES), "CAN").when(F.col("state").isNotNull(), "USA").alias("country"),
        F.when(F.col("pay_option") == "E", F.lit("EFT")).alias("bank_instrument"),
        source_system(F.col("account_number")).alias("source_system"))


def billing_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing account rows per policy, process date and term."""
    t = Tables(spark, tables_dir)
    return account_rows(accepted_billing(t.billing_txn, t.batch_headers), t.policy_versions, t.parties,
                        t.agency_feed)


LENDER_CLAUSE = "ISAOA"


def party_rows(policy_versions: DataFrame, parties: DataFrame) -> DataFrame:
    """The first party per role for billing.

    Insured and alternate payor always; the mortgagee only when the policy
    bills the mortgagee.  An insured's extra line without a digit joins the
    name, otherwise it becomes the first address line.  With a lender
    clause in the name or on the extra line, both lines are the lender's name and
    the street is the first address line.
    """
    cur = current_policies(policy_versions, ["bill_to"]).select("policy_number", "run_date", "bill_to")
    p = parties.join(cur, ["policy_number", "run_date"], "left_semi").where(
        F.col("name_type").isin("NI", "AP", "MT"))
    first = earliest_row(p.withColumn("_street_missing", F.col("street").isNull()),
                         ["policy_number", "name_type"], ["name_seq", "name", "_street_missing"],
                         ["name_addr", "street", "city", "state", "zip1", "zip2"])
    j = first.join(cur, "policy_number")
    j = j.where((F.col("name_type") != "MT") | (F.col("bill_to") == "M"))
    extra = F.col("name_addr")
    clause = F.coalesce(extra.contains(LENDER_CLAUSE), F.lit(False)) | F.coalesce(F.col("name").contains(LENDER_CLAUSE), F.lit(False))
    joins_name = F.coalesce(((F.col("name_type") == "NI") & ~has_ascii_digit(extra)) | clause, F.lit(False))
    name = F.when(joins_name, F.concat_ws(" ", F.trim("name"), F.trim(extra))).otherwise(F.trim("name"))
    line1 = F.when(joins_name | extra.isNull(), F.col("street")).otherwise(extra)
    line2 = F.when(joins_name | extra.isNull(), F.lit(None)).otherwise(F.col("street"))
    return j.select("policy_number", F.col("name_type").alias("role"), "name_seq", name.alias("name"),
                    line1.alias("address1"), line2.alias("address2"), "city", "state", "zip1", "zip2")


def billing_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First party per role for billing, with the extra-line and lender-clause rules."""
    t = Tables(spark, tables_dir)
    return party_rows(t.policy_versions, t.parties)


CONVERSION_TABLES = ("account", "address", "bank_instrument", "policy", "link", "party")


def conversion_tables(accepted: DataFrame, policy_versions: DataFrame, parties: DataFrame,
                      start: int = 1) -> dict[str, DataFrame]:
    """Split flat billing data into the six tables of a billing-system conversion.

    Policies without an account get a new one (``C`` and nine digits, numbered
    in policy order, without a single-task window).  Parties are numbered per policy; an unlinked policy
    (no account before numbering) takes its insured as the account party.
    """
    cur = current_policies(policy_versions, ["account_number", "pay_option", "bill_to"])
    billed = accepted.select("policy_number").distinct()
    pol = cur.join(billed, "policy_number", "left_semi")
    missing = assign_sequence(pol.where(F.col("account_number").isNull()).select("policy_number"),
                              ["policy_number"], start=start, name="_n") \
        .select("policy_number", F.concat(F.lit("C"), zero_padded(F.col("_n"), 9)).alias("_new"))
    pol = pol.join(missing, "policy_number", "left").withColumn("unlinked", F.col("_new").isNotNull()) \
        .withColumn("account_number", F.coalesce("account_number", "_new")).drop("_new")
    # All six tables derive from these rows: write them once to the shared
    # checkpoint folder, so the plan below does not rebuild them per table and
    # the new account numbers stay fixed if a task is retried.
    pol = materialize(pol)
    to = addressees(policy_versions, parties)
    account = pol.groupBy("account_number").agg(F.min("policy_number").alias("lead_policy"),
                                                F.count(F.lit(1)).alias("policies"))
    address = (pol.join(to, "policy_number").select("account_number", "policy_number", "name", "street", "city",
                                                     "state", "zip1"))
    address = earliest_row(address, "account_number", ["policy_number"], ["name", "street", "city", "state", "zip1"])
    bank = pol.where(F.col("pay_option") == "E").select("account_number").distinct() \
        .withColumn("instrument", F.lit("EFT"))
    policy = pol.select("policy_number", "run_date", "pay_option", "bill_to")
    link = pol.select("policy_number", "account_number", "unlinked")
    party_src = parties.join(pol.select("policy_number", "run_date"), ["policy_number", "run_date"], "left_semi")
    w = Window.partitionBy("policy_number").orderBy("name_type", "name_seq", "name")
    party = party_src.select("policy_number", "name_type", "name_seq", "name",
                             F.row_number().over(w).alias("party_no"))
    # An unlinked policy's account takes its first insured by party number.
    insured = party.where(F.col("name_type") == "NI").join(
        link.where("unlinked").select("policy_number", "account_number"), "policy_number") \
        .groupBy("account_number").agg(F.min(F.struct("policy_number", "party_no", "name"))["name"]
                                       .alias("insured_party"))
    account = account.join(insured, "account_number", "left")
    return {"account": account, "address": address, "bank_instrument": bank, "policy": policy,
            "link": link, "party": party}


def conversion_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The six conversion tables as one (table, key, record) frame; records are JSON."""
    keys = {"account": "account_number", "address": "account_number", "bank_instrument": "account_number",
            "policy": "policy_number", "link": "policy_number", "party": "policy_number"}
    out = None
    for name in CONVERSION_TABLES:
        df = tables[name]
        rows = df.select(F.lit(name).alias("table"), F.col(keys[name]).cast("string").alias("key"),
                         F.to_json(F.struct(*df.columns)).alias("record"))
        out = rows if out is None else out.unionByName(rows)
    return out


def billing_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account, address, bank instrument, policy, link and party rows for a billing conversion."""
    t = Tables(spark, tables_dir)
    return conversion_rows(conversion_tables(accepted_billing(t.billing_txn, t.batch_headers),
                                             t.policy_versions, t.parties))


NOTICE = (
    "notice_type string, policy_number string, process_date date, pay_option string, previous_pay_option string, "
    "withdrawal_amount decimal(28,2), confirmed_amount decimal(28,2), withdrawal_count long, confirmed_count long")


def withdrawal_changes(accepted: DataFrame) -> DataFrame:
    """Change notices: a policy's pay option moves to or from bank withdrawal (E).

    Each policy-day is first reduced to its last pay option (a partial
    aggregate), so the window over a policy's days holds one row per day.
    """
    days = (accepted.where(F.col("pay_option").isNotNull())
            .groupBy("policy_number", "process_date")
            .agg(F.max_by("pay_option", "source_seq").alias("pay_option")))
    w = Window.partitionBy("policy_number").orderBy("process_date")
    r = days.select("policy_number", "process_date", "pay_option",
                    F.lag("pay_option").over(w).alias("previous_pay_option"))
    moved = (r["pay_option"] != r["previous_pay_option"]) & ((r["pay_option"] == "E") | (r["previous_pay_option"] == "E"))
    return r.where(moved).withColumn("notice_type", F.lit("CHANGE"))


def withdrawal_confirmations(accepted: DataFrame) -> DataFrame:
    """Confirmation notices: a day's bank-withdrawal payments per policy."""
    return (accepted.where((F.col("trans_type") == "PAYMENT") & (F.col("pay_option") == "E"))
            .groupBy("policy_number", "process_date")
            .agg(F.sum("cash_amt").alias("amount"), F.count(F.lit(1)).alias("n"))
            .select("policy_number", "process_date", F.lit("E").alias("pay_option"),
                    F.col("amount").alias("withdrawal_amount"), F.col("amount").alias("confirmed_amount"),
                    F.col("n").alias("withdrawal_count"), F.col("n").alias("confirmed_count"))
            .withColumn("notice_type", F.lit("CONFIRM")))


def notices(accepted: DataFrame) -> DataFrame:
    """Both withdrawal feeds in one tagged table (missing columns are NULL)."""
    columns = StructType.fromDDL(NOTICE)
    return project_conform(withdrawal_changes(accepted), columns).unionByName(
        project_conform(withdrawal_confirmations(accepted), columns))


def eft_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the bank-withdrawal change and confirmation notices into one new table and return what readers see."""
    t, base = Tables(spark, tables_dir), scratch_path(spark, "withdrawal-notices")
    replace_table(spark, notices(accepted_billing(t.billing_txn, t.batch_headers)), base)
    return read_snapshot(spark, base)
