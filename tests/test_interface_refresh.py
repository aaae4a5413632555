"""The billing-interface snapshots are published together or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.plans import interface_refresh as refresh
from tideline.plans.billing import accepted_billing
from tideline.plans.interface import premium_rows, receivable_rows
from tideline.session import materialize, scratch_path
from tideline.sources.snapshots import current_version, read_published
from tideline.sources.tables import Tables


def test_all_snapshots_or_none(spark, odd_dir, monkeypatch):
    t, base = Tables(spark, odd_dir), scratch_path(spark, "refresh")
    accepted = materialize(accepted_billing(t.billing_txn, t.batch_headers))
    names = list(refresh.SNAPSHOT_KEYS)
    assert refresh.refresh_interface(t, accepted.where("process_date < '2024-01-01'"), base) == 1
    before = {name: df.count() for name, df in read_published(spark, base, names).items()}

    good = refresh.interface_snapshots
    with monkeypatch.context() as broken:  # the last snapshot repeats its rows
        broken.setattr(refresh, "interface_snapshots", lambda *a: (s := good(*a)) | {"receivables": s["receivables"].union(s["receivables"])})
        with pytest.raises(ValueError, match="receivables key"):
            refresh.refresh_interface(t, accepted, base)
    with monkeypatch.context() as broken:  # one can't be computed
        failing = F.raise_error(F.lit("no such rate")).cast("string")
        broken.setattr(refresh, "interface_snapshots", lambda *a: (s := good(*a)) | {"parties": s["parties"].withColumn("name", failing)})
        with pytest.raises(Exception, match="no such rate"):
            refresh.refresh_interface(t, accepted, base)
    assert current_version(spark, base) == 1
    assert {name: df.count() for name, df in read_published(spark, base, names).items()} == before

    assert refresh.refresh_interface(t, accepted, base) == 4
    assert all(df.count() > before[name] for name, df in read_published(spark, base, names).items())
    log = [(r.version, r.event) for r in spark.read.parquet(f"{base}/log").orderBy("at").collect()]
    assert log == [(1, "START"), (1, "END"), (2, "START"), (2, "FAILED"), (3, "START"), (3, "FAILED"), (4, "START"), (4, "END")]


BILLED = ("source_seq long, policy_number string, process_date date, term_start date, trans_type string, "
          "written_prem decimal(18,2), commission_amt decimal(18,2), pay_option string")


def test_changes_before_the_first_version_can_be_audits(spark):
    day, term = dt.date(2024, 1, 5), dt.date(2024, 3, 1)
    changes = spark.createDataFrame([(1, "P1", day, term, "ENDORSEMENT", None, None, "F")], BILLED)
    version = spark.createDataFrame([("P1", dt.date(2024, 2, 1), 7, "42", "A", "CLERK", day, term, "F")],
                                    "policy_number string, run_date date, version_id long, line string, status string, "
                                    "created_by string, change_date date, effective date, pay_option string")
    assert premium_rows(changes, version).first().trans_code == "A"


def test_taxes_are_receivables_without_commission(spark):
    day = dt.date(2024, 1, 5)
    accepted = spark.createDataFrame([(1, "P1", day, None, "NEW", 100, 10, "F"), (2, "P1", day, None, "NEW", 100, 10, "F"),
                                      (3, "P1", day, None, "PAYMENT", 0, 0, "F")],
                                     BILLED.replace("decimal(18,2)", "int"))
    taxes = spark.createDataFrame([("P1  ", day, None, "TX1", 5), ("P1", day, None, "TX1", 5)],
                                  "policy_number string, process_date date, term_start date, receivable_code string, receivable_amt int")
    assert {(r.code, int(r.commission), int(r.amount)) for r in receivable_rows(accepted, taxes).collect()} == {("PREM", 10, 100), ("TX1", 0, 5)}
    assert receivable_rows(accepted, taxes).count() == 2
