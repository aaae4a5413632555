"""Hand-worked cases: small made-up rows whose expected results were worked
out by hand from the business rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tideline.operators.asof import asof_join
from tideline.operators.changes import update_from
from tideline.plans import billing, interface, quotes, renewals
from tideline.plans.referral_facts import referral_rows
from tideline.sources.fixed_width import encode_records

D = dt.date

VERSION_SCHEMA = ("policy_number string, run_date date, version_id long, is_current boolean, agency_number string, "
                  "line string, state string, status string, company string, effective date, expiration date, "
                  "change_date date, total_prem decimal(18,2), pay_option string, bill_to string, act_code_02 string, "
                  "cci_ind string, num_reminders int, num_lapsed int, points string, account_number string, "
                  "created_by string, loaded_at timestamp_ntz")

ACCEPTED_SCHEMA = ("source_seq long, batch_no long, policy_number string, process_date date, term_start date, "
                   "addl_key int, trans_type string, policy_status string, pay_option string, act_code string, "
                   "bill_form string, written_prem decimal(18,2), amount_due decimal(18,2), cash_amt decimal(18,2), "
                   "prev_amt_due decimal(18,2), due_date date, commission_amt decimal(18,2), loaded_at timestamp_ntz")


def version(policy, run_date, **kw):
    """A made-up policy version row with neutral defaults."""
    row = dict(policy_number=policy, run_date=run_date, version_id=kw.pop("version_id", 1), is_current=True,
               agency_number="0000001", line="24", state="MA", status="A", company="01",
               effective=D(2019, 1, 1), expiration=D(2019, 12, 31), change_date=None,
               total_prem=Decimal("500.00"), pay_option="F", bill_to="I", act_code_02="00", cci_ind="N",
               num_reminders=0, num_lapsed=0, points="00", account_number="S000000001", created_by="LOADER",
               loaded_at=dt.datetime(2019, 1, 1))
    row.update(kw)
    return row


def accepted(seq, policy, process_date, **kw):
    """A made-up accepted billing row."""
    row = dict(source_seq=seq, batch_no=1, policy_number=policy, process_date=process_date,
               term_start=D(2019, 1, 1), addl_key=0, trans_type="BILL", policy_status="A", pay_option="F",
               act_code=None, bill_form="A10", written_prem=Decimal(0), amount_due=Decimal("125.50"),
               cash_amt=Decimal(0), prev_amt_due=None, due_date=None, commission_amt=Decimal(0), loaded_at=None)
    row.update(kw)
    return row


def frame(spark, rows, schema):
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_final_due_date_massachusetts(spark):
    pv = frame(spark, [version("0001234567", D(2019, 1, 1))], VERSION_SCHEMA)
    acc = frame(spark, [accepted(1, "0001234567", D(2019, 3, 1), due_date=D(2019, 3, 15))], ACCEPTED_SCHEMA)
    r = billing.due_dates(acc, pv).first()
    # 33 days without reminders plus 5 for points 00 and no lapses.
    assert r["final_due"] == D(2019, 4, 22)


def test_final_due_date_capped_at_expiry_and_without_extra_days(spark):
    pv = frame(spark, [version("0001234567", D(2019, 1, 1), expiration=D(2019, 4, 1), points="05")],
               VERSION_SCHEMA)
    acc = frame(spark, [accepted(1, "0001234567", D(2019, 3, 1), due_date=D(2019, 3, 15))], ACCEPTED_SCHEMA)
    assert billing.due_dates(acc, pv).first()["final_due"] == D(2019, 4, 1)


def test_scan_line_worked_example(spark):
    pv = frame(spark, [version("0001234567", D(2019, 1, 1))], VERSION_SCHEMA)
    acc = frame(spark, [accepted(1, "0001234567", D(2019, 3, 1), due_date=D(2019, 3, 15))], ACCEPTED_SCHEMA)
    line = billing.scan_lines(acc, pv).first()["scan_line"]
    assert line == "0001234567 6 0000125500 0000500005 01 20190422 3"


def test_umbrella_balance_tiers(spark):
    df = spark.createDataFrame([(Decimal(4999), Decimal(200)), (Decimal(5000), Decimal(250)),
                                (Decimal(5000), Decimal(251))], "total_prem decimal(18,2), last_bill decimal(18,2)")
    got = [r[0] for r in df.select(renewals.tiered_balance_blocks(F.col("total_prem"), F.col("last_bill")))
           .collect()]
    assert got == [True, False, True]


def test_book_transfer_bills_forty_days_ahead(spark):
    moved = [version("H1", D(2019, 1, 1), agency_number="0000001", version_id=1, is_current=False),
             version("H1", D(2019, 2, 1), agency_number="0000002", version_id=2),
             version("H2", D(2019, 1, 1), agency_number="0000001", version_id=3, is_current=False),
             version("H2", D(2019, 2, 1), agency_number="0000002", version_id=4)]
    pv = frame(spark, moved, VERSION_SCHEMA)
    rows = [accepted(1, "H1", D(2019, 3, 1), term_start=D(2019, 4, 10), trans_type="NEW"),
            accepted(2, "H2", D(2019, 3, 1), term_start=D(2019, 4, 11), trans_type="NEW")]
    got = {r["policy_number"]: r["bill_date"] for r in
           interface.invoices_of_day(frame(spark, rows, ACCEPTED_SCHEMA), pv).collect()}
    # Forty days ahead: the run date; forty-one: the start minus forty.
    assert got == {"H1": D(2019, 3, 1), "H2": D(2019, 3, 2)}


def test_update_modes(spark):
    target = spark.createDataFrame([("a", "x"), ("b", "x")], "k string, v string")
    source = spark.createDataFrame([("b", None)], "k string, v string")
    got = {mode: dict((r["k"], r["v"]) for r in update_from(target, source, ["k"], ["v"], mode).collect())
           for mode in ("null", "keep", "coalesce")}
    # No source row for a; a NULL source value for b.
    assert got == {"null": {"a": None, "b": None}, "keep": {"a": "x", "b": None},
                   "coalesce": {"a": "x", "b": "x"}}


def test_strict_asof_takes_the_earlier_version(spark):
    probes = spark.createDataFrame([("p", D(2019, 3, 10))], "k string, loss date")
    hist = spark.createDataFrame([("p", D(2019, 3, 1), "v1"), ("p", D(2019, 3, 10), "v2")],
                                 "k string, run date, v string")
    assert asof_join(probes, hist, "k", "loss", "run", ["v"]).first()["v"] == "v1"
    assert asof_join(probes, hist, "k", "loss", "run", ["v"], strict=False).first()["v"] == "v2"


def test_prior_premium_reversal_rounding(spark):
    pv = frame(spark, [version("P", D(2019, 1, 1), version_id=1, line="24"),
                       version("P", D(2019, 2, 1), version_id=2, line="24")], VERSION_SCHEMA)
    ru = spark.createDataFrame([("P", D(2019, 1, 1), 1, "24", "01")],
                               "policy_number string, run_date date, item_seq int, line string, rate_class string")
    cov = spark.createDataFrame([("P", D(2019, 1, 1), 1, "100", Decimal("4.99"), 0.5),
                                 ("P", D(2019, 1, 1), 1, "990", Decimal("4.99"), 0.5)],
                                "policy_number string, run_date date, item_seq int, cov_code string, "
                                "cov_prem decimal(18,2), factor double")
    acc = frame(spark, [accepted(1, "P", D(2019, 1, 15), trans_type="ENDORSEMENT", bill_form=None)], ACCEPTED_SCHEMA)
    got = {r["cov_code"]: r["reversal"] for r in billing.prior_reversals(acc, pv, ru, cov).collect()}
    # -2.495 rounds to -2.50 in cents, and to -3 in dollars.
    assert got == {"100": Decimal("-3.00"), "990": Decimal("-2.50")}


@pytest.mark.parametrize("premium", ["-1.00", "1000000000.00"])
def test_a_premium_that_does_not_fit_its_field_stops_the_encoding(spark, premium):
    rows = spark.createDataFrame([(Decimal(premium),)], "total_prem decimal(18,2)")
    with pytest.raises(Exception, match="total_prem does not fit"):
        rows.select(encode_records(rows)).collect()


def test_quote_facts_pair_vehicles_with_drivers_allowed_on_them(spark):
    day = dt.date(2024, 1, 5)
    events = spark.createDataFrame([("P1", "01", "Q", dt.datetime(2024, 1, 5), "ann", day)],
                                   "policy_number string, line string, status string, date_entered timestamp, "
                                   "user_entered string, effective date")
    versions = spark.createDataFrame([("P1", day, "A")], "policy_number string, run_date date, status string")
    units = spark.createDataFrame([("P1", day, 1, "V1"), ("P1", day, 2, "V2")],
                                  "policy_number string, run_date date, item_seq int, vin string")
    drivers = spark.createDataFrame([("P1", day, "DR", "D1", [False, True]), ("P1", day, "DR", "D2", None)],
                                    "policy_number string, run_date date, name_type string, licence string, "
                                    "excluded_units array<boolean>")
    facts = quotes.quote_fact_rows(events, versions, units, drivers)
    assert sorted((r.vin, r.licence) for r in facts.collect()) == [("V1", "D1"), ("V1", "D2"), ("V2", "D2")]


def test_referral_outcomes(spark):
    def table(rows, types):
        return spark.createDataFrame([tuple(dt.datetime.fromisoformat(v) if k == "t" else dt.date.fromisoformat(v) if k == "d" else v
                                            for k, v in row) for row in rows], types)

    referrals = table([[("s", p), ("t", "2024-03-05 10:00:00"), ("s", "AB"), ("s", line), ("s", "LOSS twice")] for p, line in
                       (("P1", "01"), ("P2", "24"), ("P3", "75"), ("P4", "99"))],
                      "policy_number string, created timestamp_ntz, underwriter string, line string, description string")
    events = table([[("s", "P1"), ("t", "2024-03-01 00:00:00"), ("s", "Q")], [("s", "P1"), ("t", "2024-03-06 00:00:00"), ("s", "A")],
                    [("s", "P2"), ("t", "2024-03-05 10:00:00"), ("s", "R")]],
                   "policy_number string, date_entered timestamp_ntz, status string")
    billed = table([[("s", p), ("d", d), ("s", kind)] for p, d, kind in (
        ("P1", "2024-03-04", "CANCELLATION"), ("P1", "2024-03-09", "NEW"), ("P1", "2024-04-01", "CANCELLATION"),
        ("P2", "2024-03-05", "ENDORSEMENT"), ("P2", "2024-03-05", "CANCELLATION"), ("P3", "2024-03-05", "PAYMENT"))],
                   "policy_number string, process_date date, trans_type string")
    found = {r.policy_number: (r.feed, r.stage, r.outcome) for r in referral_rows(referrals, events, billed).collect()}
    assert found == {
        "P1": ("AUTO", "QUOTED", "ACCEPTED"),  # charged on the 9th; what came before the referral or after the charge doesn't count
        "P2": ("PROPERTY", "RENEWING", "ENDED"),  # cancelled on the day that it was charged
        "P3": ("BUSINESS", None, "OPEN"),  # a payment settles nothing
        "P4": (None, None, "OPEN")}
