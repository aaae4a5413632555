"""Changed coverages, outcomes of terms and open debts on hand-worked cases."""

import datetime as dt
from decimal import Decimal

from tideline.plans.aging import open_debts
from tideline.plans.terms import changed_coverages, outcomes_of_terms


def table(spark, types, *rows):
    """Made-up rows; text becomes a date in date columns and whole numbers amounts in decimal ones."""
    kinds = [column.split()[1] for column in types.split(", ")]

    def value(kind, v):
        if v is None or kind not in ("date", "decimal(18,2)"):
            return v
        return dt.date.fromisoformat(v) if kind == "date" else Decimal(v)

    return spark.createDataFrame([tuple(map(value, kinds, row)) for row in rows], types)


def test_changed_coverages(spark):
    versions = table(spark, "policy_number string, run_date date", *[("P1", d) for d in ("2024-01-01", "2024-02-01", "2024-02-01", "2024-03-01")])
    held = table(spark, "policy_number string, run_date date, item_seq int, cov_code string, end_num string, cov_prem decimal(18,2), "
                 "cov_limit decimal(18,2), excess_switch string, limit_excess decimal(18,2)",
                 ("P1", "2024-01-01", 1, "BI", None, 10, 100, "N", None), ("P1", "2024-01-01", 1, "PD", None, 5, 50, None, None),
                 ("P1", "2024-01-15", 1, "XX", None, 1, 1, None, None),  # no version of that day
                 ("P1", "2024-02-01", 1, "BI", None, 4, 100, "N", None), ("P1", "2024-02-01", 1, "BI", "2", 6, 100, "N", None),
                 ("P1", "2024-02-01", 1, "PD", None, 5, 50, "Y", 80), ("P1", "2024-02-01", 2, "BI", None, None, 100, None, None))
    found = {(str(r.run_date), r.item_seq, r.cov_code): (r.change, r.old_premium, r.new_premium, r.old_limit, r.new_limit)
             for r in changed_coverages(versions, held).collect()}
    assert found == {("2024-02-01", 1, "PD"): ("CHANGED", 5, 5, 50, 80), ("2024-02-01", 2, "BI"): ("ADDED", None, None, None, 100),
                     ("2024-03-01", 1, "BI"): ("DROPPED", 10, None, 100, None), ("2024-03-01", 1, "PD"): ("DROPPED", 5, None, 80, None),
                     ("2024-03-01", 2, "BI"): ("DROPPED", None, None, 100, None)}


def test_outcomes_of_terms(spark):
    versions = table(spark, "policy_number string, effective date, run_date date, version_id int, expiration date, agency_number string, "
                     "line string, status string, total_prem decimal(18,2)",
                     ("P1", "2023-01-01", "2023-01-02", 1, "2024-01-01", "A", "24", "A", 100),
                     ("P1", "2023-01-01", "2023-05-02", 2, None, "B", "24", "A", 120),
                     ("P1", "2024-01-01", "2024-01-02", 3, None, "B", "24", "A", 130),
                     ("P1", "2024-01-01", "2024-02-02", 4, "2025-01-01", "B", "24", "C", 140),
                     ("P2", "2023-01-01", "2023-01-02", 5, "2023-06-01", "A", "06", "C", 50),
                     ("P2", "2024-01-01", "2024-07-01", 6, "2024-07-01", "A", "06", "A", 60))
    claims = table(spark, "policy_number string, loss_date date, reported_date date, paid_amount decimal(18,2)",
                   ("P1", "2023-12-31", "2024-01-05", 7), ("P1", "2023-02-01", "2024-07-01", 9), ("P1", "2024-01-01", "2024-01-05", 11),
                   ("P1", "2023-03-01", "2023-03-01", None))
    found = {(r.policy_number, r.agency_number, r.outcome, r.premium, r.next_premium, r.claims, r.paid)
             for r in outcomes_of_terms(versions, claims, dt.date(2024, 6, 30)).collect()}
    # What is loaded or reported after the day isn't known yet: P2's next term and one of P1's claims.
    assert found == {("P1", "B", "RENEWED", 120, 130, 2, 7), ("P2", "A", "CANCELLED", 50, None, 0, 0)}


def test_open_debts(spark):
    accepted = table(spark, "policy_number string, process_date date, written_prem decimal(18,2), cash_amt decimal(18,2)",
                     ("P1", "2024-01-01", 100, 0), ("P1", "2024-03-01", 50, 0), ("P1", "2024-03-31", 30, 10), ("P1", "2024-02-01", 0, 100),
                     ("P1", "2024-04-01", 999, 0), ("P2", "2024-01-01", 20, 20), ("P3", "2024-01-01", 20, 25), ("P4", "2023-01-01", 20, -5))
    taxes = table(spark, "policy_number string, process_date date, receivable_amt decimal(18,2)", ("P1 ", "2024-03-01", 2), ("P1", "2024-03-01", 2))
    found = {r.policy_number: tuple(r)[1:] for r in open_debts(accepted, taxes, dt.date(2024, 3, 31)).collect()}
    assert found == {"P1": (72, 72, 0, 0, 0, dt.date(2024, 3, 1)),  # the payments settled January and 10 of March
                     "P3": (-5, 0, 0, 0, 0, None), "P4": (25, 0, 0, 0, 25, dt.date(2023, 1, 1))}
