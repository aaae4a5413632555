"""Hand-worked ledger days, and the same ledger however its rows are grouped into loads."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tideline.plans import recap
from tideline.plans.billing import BILLING_COLUMNS, accepted_billing
from tideline.sources.tables import Tables

DAY = dt.date(2024, 3, 1)


def _ledger_row(spark, odd_dir, *rows):
    """The ledger row of one policy-day with these made-up transactions, each given as the columns that matter."""
    schema = Tables(spark, odd_dir).billing_txn.select(*BILLING_COLUMNS).schema
    blank = dict.fromkeys(BILLING_COLUMNS) | {"batch_no": 1, "policy_number": "PX1", "process_date": DAY, "term_start": DAY}
    data = [tuple((blank | {"source_seq": i} | row)[c] for c in BILLING_COLUMNS) for i, row in enumerate(rows)]
    return recap.fold_policy_days(recap.recap_details(spark.createDataFrame(data, schema))).first()


def test_premium_and_cash_add_up_and_write_offs_stand_apart(spark, odd_dir):
    row = _ledger_row(spark, odd_dir, {"trans_type": "NEW", "written_prem": Decimal(900)},
                      {"trans_type": "PAYMENT", "cash_amt": Decimal(100)},
                      {"trans_type": "RETURNED", "cash_amt": Decimal(-100)},
                      {"trans_type": "WRITE_OFF", "cash_amt": Decimal(7)},
                      {"trans_type": "CANCELLATION", "written_prem": Decimal(-400)})
    assert (row.written_prem, row.cash_amt, row.written_off) == (500, 0, 7)
    assert (row.transactions, row.returned_payments, row.trans_code, row.next_act) == (5, 1, "CANCEL", "11")


def test_newest_bill_counts_even_if_a_payment_follows(spark, odd_dir):
    row = _ledger_row(spark, odd_dir,
                      {"trans_type": "BILL", "source_seq": 9, "bill_form": "A10", "amount_due": Decimal(50), "due_date": DAY},
                      {"trans_type": "BILL_DUE", "source_seq": 3, "bill_form": "A3", "amount_due": Decimal(80)},
                      {"trans_type": "PAYMENT", "source_seq": 12, "cash_amt": Decimal(50)})
    assert (row.bill_form, row.amount_due, row.due_date, row.bill_seq, row.last_seq) == ("A10", 50, DAY, 9, 12)
    assert (row.trans_code, row.next_act) == ("CASH", "50")


def test_next_activity_is_the_feeds_or_follows_from_the_transaction(spark, odd_dir):
    def act(**row):
        return _ledger_row(spark, odd_dir, row).next_act

    assert act(trans_type="PAYMENT", act_code="60") == "60"
    assert act(trans_type="RETURNED") == "CL"
    assert act(trans_type="BILL_DUE", bill_form="A3") == "14"
    assert act(trans_type="RENEWAL", pay_option="E") == "18"
    assert act(trans_type="RENEWAL") == "16"


def test_ledger_is_the_same_in_one_load_or_many(spark, odd_dir):
    t = Tables(spark, odd_dir)
    details = recap.recap_details(accepted_billing(t.billing_txn, t.batch_headers)).cache()
    whole = recap.fold_policy_days(details)
    merged = recap.fold_policy_days(details.where("source_seq % 3 = 2"))
    for part in (0, 1):  # transactions of one day come in several loads, and out of order
        merged = recap.merge_ledger(merged, recap.fold_policy_days(details.where(F.col("source_seq") % 3 == part)))
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()
    assert whole.agg(F.sum("transactions")).first()[0] == details.count()
    details.unpersist()


def test_propagate_covers_policies_and_history(spark, odd_dir):
    out = recap.recap_propagate(spark, odd_dir).cache()
    versions = Tables(spark, odd_dir).policy_versions
    assert out.where("target = 'policy'").count() == versions.where("is_current").select("policy_number").distinct().count()
    assert out.where("target = 'history'").select("version_id").distinct().count() == \
        versions.select("version_id").distinct().count()
    assert out.where("target = 'history' AND last_billed > run_date").isEmpty()
