"""Jobs whose result is a set of related tables or files, checked by the
relations that must hold between them and by brute force on small inputs."""

import json

from pyspark.sql import functions as F

from tideline.operators.latest import current_policies
from tideline.plans import interface
from tideline.plans.billing import accepted_billing
from tideline.sources.tables import Tables


def test_conversion_tables_are_consistent(spark, odd_dir):
    t = Tables(spark, odd_dir)
    acc = accepted_billing(t.billing_txn, t.batch_headers)
    tables = {k: v.collect() for k, v in
              interface.conversion_tables(acc, t.policy_versions, t.parties).items()}
    accounts = [r["account_number"] for r in tables["account"]]
    assert len(accounts) == len(set(accounts))
    links = {r["policy_number"]: r for r in tables["link"]}
    # One link per billed current policy, each to a known account.
    billed = {r["policy_number"] for r in acc.select("policy_number").distinct().collect()}
    current = {r["policy_number"] for r in current_policies(t.policy_versions).select("policy_number").collect()}
    assert set(links) == billed & current
    assert {r["account_number"] for r in links.values()} == set(accounts)
    # New accounts are C and nine digits, numbered 1..n in policy order.
    new = sorted((p, r["account_number"]) for p, r in links.items() if r["unlinked"])
    assert [a for _, a in new] == [f"C{i:09d}" for i in range(1, len(new) + 1)]
    # Account policy counts add up to the links.
    assert sum(r["policies"] for r in tables["account"]) == len(links)
    # Parties are numbered 1..n within each policy.
    by_policy = {}
    for r in tables["party"]:
        by_policy.setdefault(r["policy_number"], []).append(r["party_no"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_policy.values())
    # Bank instruments only for withdrawal plans.
    plans = {r["policy_number"]: r["pay_option"] for r in tables["policy"]}
    withdrawal_accounts = {links[p]["account_number"] for p, o in plans.items() if o == "E"}
    assert {r["account_number"] for r in tables["bank_instrument"]} == withdrawal_accounts


def test_conversion_rows_are_json_records(spark, sf_dir):
    rows = interface.billing_conversion(spark, sf_dir)
    counts = {r["table"]: r["n"] for r in rows.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts) == set(interface.CONVERSION_TABLES)
    sample = rows.where(F.col("table") == "link").first()
    assert json.loads(sample["record"])["policy_number"] == sample["key"]
