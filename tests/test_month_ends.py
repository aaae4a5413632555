"""Closed months stay as they are, and closing them one by one gives what closing them together does."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tideline.plans import month_ends, reference_sql
from tideline.plans.month_ends import COMMISSION, PREMIUM
from tideline.sources.tables import Tables


def day(text):
    return text and dt.date.fromisoformat(text)


def write_tables(spark, folder, headers, billing):
    """Made-up batches and transactions: (batch_no, night, outcome) and (seq, batch, process date, term start, premium, commission)."""
    spark.createDataFrame([(b, day(d), s) for b, d, s in headers], "batch_no long, batch_date date, success_failure string") \
        .write.mode("overwrite").parquet(f"{folder}/batch_headers.parquet")
    rows = [(q, b, "P1  ", day(p), day(t), Decimal(w), Decimal(c)) for q, b, p, t, w, c in billing]
    spark.createDataFrame(rows, "source_seq long, batch_no long, policy_number string, process_date date, term_start date, "
                          "written_prem decimal(18,2), commission_amt decimal(18,2)").write.mode("overwrite").parquet(f"{folder}/billing_txn.parquet")
    versions = [("P1", day("2024-02-10"), 2, "A2", "24"), ("P1", day("2024-01-20"), 1, "A1", "01")]
    spark.createDataFrame(versions, "policy_number string, run_date date, version_id long, agency_number string, line string") \
        .write.mode("overwrite").parquet(f"{folder}/policy_versions.parquet")


BILLING = [
    (1, 1, "2024-01-01", "2024-01-01", "365.00", "-30"),  # one a day until 2024-12-30
    (2, 1, "2024-01-05", None, "10.00", "10"),            # earned at once
    (2, 2, "2024-01-05", None, "10.00", "10"),            # the same transaction, sent again
    (3, 2, "2024-02-09", "2022-01-01", "-5.00", "25"),    # after the end of its term
    (4, 3, "2024-01-07", "2024-01-01", "0.00", "7"),      # its batch succeeds late
    (5, 4, "2024-04-02", "2024-04-01", "0.00", "-1"),
]
HEADERS = [(1, "2024-01-31", "S"), (2, "2024-02-10", "S"), (3, "2024-01-30", "F"), (4, "2024-03-31", "S")]


def test_closed_months_stay_when_a_batch_succeeds_late(spark, tmp_path):
    tables = str(tmp_path / "tables")
    write_tables(spark, tables, HEADERS, BILLING)
    for account in (PREMIUM, COMMISSION):
        month_ends.close_months(spark, tables, str(tmp_path / account.key), account, until=day("2024-02-15"))
    before = {a.key: set(month_ends.closed_months(spark, str(tmp_path / a.key), a).collect()) for a in (PREMIUM, COMMISSION)}
    assert {tuple(map(str, r)) for r in before["line"]} == {
        ("2024-01-01", "01", "375.00", "41.00", "334.00"), ("2024-02-01", "01", "-5.00", "24.00", "305.00")}
    assert {tuple(map(str, r)) for r in before["agency_number"]} == {
        ("A1", "2024-01-01", "0.00", "-20.00", "0.00", "-20.00"), ("A1", "2024-02-01", "-20.00", "25.00", "5.00", "0.00")}

    write_tables(spark, tables, [(b, d, "S") for b, d, _ in HEADERS], BILLING)
    for account in (PREMIUM, COMMISSION):
        for _ in range(2):  # the second finds nothing new
            after = month_ends.close_months(spark, tables, str(tmp_path / account.key), account)
        assert before[account.key] < set(after.collect())
        assert after.count() == after.select(account.key, "month").distinct().count()
    # The late seven are booked in March; April's transaction belongs to the version of February.
    new = {tuple(map(str, r)) for r in set(after.collect()) - before["agency_number"]}
    assert new == {("A1", "2024-03-01", "0.00", "7.00", "7.00", "0.00"), ("A1", "2024-04-01", "0.00", "0.00", "0.00", "0.00"),
                   ("A2", "2024-04-01", "0.00", "-1.00", "0.00", "-1.00")}


@pytest.mark.parametrize("account, name", [(PREMIUM, "month_close"), (COMMISSION, "commission_statements")])
def test_months_closed_apart_with_a_failure_between(spark, odd_dir, tmp_path, monkeypatch, account, name):
    nights = [r[0] for r in Tables(spark, odd_dir).batch_headers.select("batch_date").distinct().orderBy("batch_date").collect()]
    base = str(tmp_path)
    month_ends.close_months(spark, odd_dir, base, account, until=nights[len(nights) // 3])
    with monkeypatch.context() as broken:  # stops after it wrote its transactions
        broken.setattr(month_ends, "every_month", None)
        with pytest.raises(TypeError):
            month_ends.close_months(spark, odd_dir, base, account, until=nights[len(nights) // 2])
    month_ends.close_months(spark, odd_dir, base, account, until=nights[len(nights) // 2])
    assert_same_rows(month_ends.close_months(spark, odd_dir, base, account), odd_dir, reference_sql(name))
    assert len(os.listdir(f"{base}/closed")) == 3


@pytest.mark.parametrize("account", [PREMIUM, COMMISSION])
def test_nothing_to_close(spark, odd_dir, tmp_path, account):
    tables = tmp_path / "tables"
    for name in ("billing_txn", "batch_headers", "policy_versions"):
        Tables(spark, odd_dir).read(name).where(F.lit(False)).write.parquet(str(tables / f"{name}.parquet"))
    assert month_ends.close_months(spark, str(tables), str(tmp_path / "books"), account).isEmpty()
