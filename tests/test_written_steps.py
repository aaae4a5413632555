"""Steps that change or write tables: repairs, key registry, retention, gated extract, conditional updates."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tideline.functions.money import parse_money
from tideline.operators.changes import update_where
from tideline.plans import claims, events, ops
from tideline.session import scratch_path
from tideline.sources.tables import Tables


def test_keys_are_registered_once(spark, sf_dir):
    registry = scratch_path(spark, "registry")
    added = claims.append_keys(spark, sf_dir, registry)
    keys = spark.read.parquet(registry)
    assert added == keys.count() == claims.vehicle_driver_keys(spark, sf_dir).count() > 0
    assert claims.append_keys(spark, sf_dir, registry) == 0
    assert sorted(r.key_id for r in spark.read.parquet(registry).collect()) == list(range(1, added + 1))


def test_retained_events_are_a_new_table(spark, odd_dir):
    path = events.rewrite_retained(spark, odd_dir, scratch_path(spark, "retained"), days=30)
    all_events = Tables(spark, odd_dir).status_events
    newest = all_events.agg(F.max("date_entered")).first()[0]
    first_kept = dt.datetime.combine(newest.date() - dt.timedelta(days=30), dt.time())
    times = [r[0] for r in all_events.select("date_entered").collect()]
    assert sorted(r[0] for r in spark.read.parquet(path).select("date_entered").collect()) == sorted(t for t in times if t >= first_kept)


def test_extract_is_written_only_if_the_gate_allows(spark, sf_dir):
    versions = Tables(spark, sf_dir).policy_versions
    days = [r[0] for r in versions.where("status = 'R'").select("run_date").distinct().orderBy(F.desc("run_date")).collect()]
    allowed = next(d for d in days if ops.gate_verdict(versions, d).first()["export"])
    path = scratch_path(spark, "extract")
    n = ops.export_if_allowed(spark, sf_dir, path, as_of=allowed)
    records = [r[0] for r in spark.read.text(path).collect()]
    assert n == len(records) > 0 and all(r.startswith("01") for r in records)
    refused = scratch_path(spark, "extract")
    assert ops.export_if_allowed(spark, sf_dir, refused, as_of=days[-1] - dt.timedelta(days=1)) is None


def test_update_where_and_money_text(spark):
    rows = spark.createDataFrame([(1, "$1,234.50"), (2, "12"), (3, None), (4, "n/a")], "id int, text string")
    out = update_where(rows, F.col("id") == 2, {"text": F.lit("-7.5")}).withColumn("amount", parse_money(F.col("text")))
    assert [r.amount for r in out.orderBy("id").collect()] == [Decimal("1234.50"), Decimal("-7.50"), None, None]
