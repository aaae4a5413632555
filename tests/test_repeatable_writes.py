"""Writers and streams that are interrupted, repeated, or run while files still land."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.functions.text import zero_padded
from tideline.plans import interface, loads
from tideline.session import scratch_path
from tideline.sources.snapshots import current_version, publish_snapshot, read_snapshot
from tideline.sources.tables import Tables


def test_a_refresh_follows_an_interrupted_one(spark):
    base, rows = scratch_path(spark, "snapshot"), spark.range(3)
    assert publish_snapshot(spark, rows, base, ["id"]) == 1
    rows.write.parquet(f"{base}/v=2")  # what a refresh leaves that stopped before it switched readers
    assert publish_snapshot(spark, spark.range(5), base, ["id"]) == 3
    with pytest.raises(ValueError):
        publish_snapshot(spark, rows.union(rows), base, ["id"])
    assert current_version(spark, base) == 3 and read_snapshot(spark, base).count() == 5


def test_the_load_log_takes_each_day_once(spark, sf_dir):
    path = scratch_path(spark, "load-log")
    loads.append_load_log(spark, sf_dir, path)
    days = spark.read.parquet(path).count()
    loads.append_load_log(spark, sf_dir, path)
    assert spark.read.parquet(path).count() == days == spark.read.parquet(path).select("load_date").distinct().count()


def test_a_number_that_no_longer_fits_fails(spark):
    numbers = spark.createDataFrame([(7,), (999,)], "n long")
    assert [r[0] for r in numbers.select(zero_padded(F.col("n"), 3)).collect()] == ["007", "999"]
    with pytest.raises(Exception, match="more than 2 digits"):
        numbers.select(zero_padded(F.col("n"), 2)).collect()


def test_accounts_of_days_before_the_first_version(spark, odd_dir):
    t, day = Tables(spark, odd_dir), dt.date(2000, 1, 1)
    version = t.policy_versions.where("agency_number is not null").orderBy("policy_number", "run_date", "version_id").first()
    accepted = spark.createDataFrame([(version.policy_number, day, day), ("no such policy", day, day)],
                                     "policy_number string, process_date date, term_start date")
    agencies = t.agency_feed.withColumn("status", F.lit("A"))
    rows = {r.policy_number: r for r in interface.account_rows(accepted, t.policy_versions, t.parties, agencies).collect()}
    assert set(rows) == {version.policy_number, "no such policy"}
    assert rows["no such policy"].source_system == "UNASSIGNED"
