"""The staged nightly run writes what the queries compute from the raw feed."""

from tideline.plans import agency, billing, enrich, interface, loads, recap
from tideline.plans.nightly import billing_night, policy_night
from tideline.sources.snapshots import read_published


def _same(a, b):
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_billing_night_matches_the_queries(spark, odd_dir, tmp_path):
    out = billing_night(spark, odd_dir, str(tmp_path / "night"))
    p = out["paths"]
    assert _same(spark.read.parquet(p["ledger"]), recap.recap_consolidate(spark, odd_dir))
    assert _same(spark.read.parquet(p["policy_billing"]), recap.recap_propagate(spark, odd_dir))
    published = read_published(spark, str(tmp_path / "night" / "snapshots"), ["commission", "receivables"])
    assert _same(published["commission"], billing.commission_totals(spark, odd_dir))
    assert _same(published["receivables"], interface.receivable_details(spark, odd_dir))
    c = out["counts"]
    assert c["received"] == c["dropped"] + c["repeated"] + c["staged"]
    stages = {r["stage"]: r["row_count"] for r in spark.read.parquet(p["reconciliation"]).collect()}
    assert stages["staged"] == c["staged"] and stages["source"] == c["received"]
    assert out["version"] == 1


def test_policy_night_matches_the_queries(spark, odd_dir, tmp_path):
    out = policy_night(spark, odd_dir, str(tmp_path / "night"), "2024-12-31")
    p = out["paths"]
    assert _same(spark.read.parquet(p["policy_file"] + "/policies"), loads.policy_file_ingest(spark, odd_dir))
    assert _same(spark.read.parquet(p["policy_file"] + "/rejects"), loads.policy_file_rejects(spark, odd_dir))
    assert _same(spark.read.parquet(p["integrity"]), loads.load_integrity_checks(spark, odd_dir))
    assert _same(spark.read.parquet(p["load_counts"]), loads.stale_load_alert(spark, odd_dir))
    dim = spark.read.parquet(p["agency_dim"])
    assert _same(dim, agency.agency_retired_versions(spark, odd_dir))
    assert _same(spark.read.parquet(p["enriched_items"]), enrich.enrich_items(spark, odd_dir))
    history = spark.read.parquet(p["coverage_history"]).drop("load_seq")
    assert _same(history, loads.coverage_history_append(spark, odd_dir).drop("load_seq"))
    assert out["loaded"]["loaded"] == loads.policy_file_ingest(spark, odd_dir).count()
