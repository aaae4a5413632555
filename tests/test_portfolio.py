"""Policies in force and loss ratios on hand-worked cases."""

import datetime as dt
from decimal import Decimal

from tideline.plans.portfolio import in_force_by_month, loss_ratios

VERSION = ("policy_number string, run_date date, version_id long, state string, line string, status string, "
           "effective date, expiration date, total_prem decimal(18,2)")


def day(text):
    return text and dt.date.fromisoformat(text)


def money(amount):
    return None if amount is None else Decimal(amount)


def test_policies_in_force(spark):
    rows = [
        # Loaded in January, in force from February on, cancelled in May, active again from June's last day.
        ("P1", "2024-01-10", 1, "NJ", "24", "A", "2024-02-29", "2025-02-28", 100),
        ("P1", "2024-05-02", 2, "NJ", "24", "C", "2024-02-29", "2025-02-28", 100),
        ("P1", "2024-06-30", 3, "NJ", "24", "A", "2024-02-29", None, 150),
        # Expires on a month end, so it isn't in force on that day; its premium is unknown.
        ("P2", "2024-01-31", 4, "NJ", "24", "A", "2023-05-01", "2024-04-30", None),
        ("P2", "2024-01-31", 4, "NJ", "24", "A", "2023-05-01", "2024-04-30", None),
        # Moves to another state within one month: only its last row of January counts.
        ("P3", "2024-01-02", 5, "NJ", "24", "A", "2023-12-01", None, 7),
        ("P3", "2024-01-03", 6, "MA", "24", "A", "2023-12-01", "2024-03-01", 8)]
    rows = [(p, day(r), v, s, line, status, day(e), day(x), money(q)) for p, r, v, s, line, status, e, x, q in rows]
    found = {(str(r.month_end), r.state): (r.policies, r.total_prem) for r in in_force_by_month(spark.createDataFrame(rows, VERSION)).collect()}
    assert found == {
        ("2024-01-31", "NJ"): (1, None), ("2024-01-31", "MA"): (1, 8),
        ("2024-02-29", "NJ"): (2, 100), ("2024-02-29", "MA"): (1, 8),
        ("2024-03-31", "NJ"): (2, 100), ("2024-04-30", "NJ"): (1, 100), ("2024-06-30", "NJ"): (1, 150)}


def test_loss_ratios(spark):
    d = dt.date
    accepted = spark.createDataFrame([("P1", d(2024, 1, 1), money(100)), ("P1", d(2024, 9, 1), money(-20)), ("P9", d(2024, 1, 1), money(-5))],
                                     "policy_number string, process_date date, written_prem decimal(18,2)")
    claims = spark.createDataFrame([("P1", d(2023, 12, 31), d(2024, 1, 1), money(30)), ("P1", None, d(2024, 1, 2), money(20)), ("P1", d(2024, 3, 1), d(2024, 3, 2), None)],
                                   "policy_number string, loss_date date, reported_date date, paid_amount decimal(18,2)")
    versions = spark.createDataFrame([("P1", d(2024, 1, 1), 1, True, "A1", "24")], "policy_number string, run_date date, version_id long, is_current boolean, agency_number string, line string")
    found = {(r.agency_number, r.year): (r.written_prem, r.claims, r.paid, r.loss_ratio) for r in loss_ratios(accepted, claims, versions).collect()}
    assert found == {("A1", 2024): (Decimal(80), 2, Decimal(20), 0.25), ("A1", 2023): (0, 1, 30, None), (None, 2024): (-5, 0, 0, None)}
