"""Jobs over large tables read each of them once."""

import re

import pytest

from tideline.plans import quotes, renewals


@pytest.mark.parametrize("module, job, tables", [
    (renewals, renewals.renewal_worklist_home, ["billing_txn", "policy_versions"]),
    (quotes, quotes.quote_conversion, ["risk_units", "parties", "policy_versions", "status_events"]),
])
def test_each_large_table_is_scanned_once(spark, sf_dir, monkeypatch, module, job, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plans, write_down = [], module.materialize

    def run(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return write_down(df)

    monkeypatch.setattr(module, "materialize", run)  # what is written down on the way counts too
    run(job(spark, sf_dir))
    for table in tables:
        assert len(re.findall(rf"FileScan.*/{table}\.parquet", "\n".join(plans))) == 1, table
