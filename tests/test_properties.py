"""Properties that have no reference SQL: round trips, rebuild equalities,
uniqueness of generated keys, and hand-worked cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tideline.operators.latest import current_policies
from tideline.plans import agency, loads
from tideline.sources.tables import Tables
from tideline.sources.fixed_width import POLICY_LAYOUT, parse_records
from tideline.operators.sequence import assign_sequence


def test_encoded_policy_records_parse_back(spark, sf_dir):
    t = Tables(spark, sf_dir)
    enc = loads.encode_policies(t.policy_versions, t.parties)
    parsed = parse_records(enc.withColumnRenamed("policy_number", "src_policy"), POLICY_LAYOUT)
    cur = current_policies(t.policy_versions, ["agency_number", "state", "line", "company", "status",
                                                      "effective", "expiration", "total_prem", "pay_option",
                                                      "bill_to"])
    assert parsed.where(~F.col("is_valid")).count() == 0
    assert parsed.where(F.length("record") != 101).count() == 0
    joined = parsed.join(cur, parsed["src_policy"] == cur["policy_number"])
    for c in ["agency_number", "state", "line", "company", "status", "effective", "expiration",
              "pay_option", "bill_to", "run_date"]:
        bad = joined.where(~parsed[c].eqNullSafe(cur[c])).count()
        assert bad == 0, c
    bad = joined.where(~parsed["total_prem"].eqNullSafe(cur["total_prem"]) & (cur["total_prem"] >= 0)).count()
    assert bad == 0


def test_invalid_records_name_their_fields(spark):
    # Made-up landed lines: one good, one with an impossible date, one too short.
    good = "01" + "PA0000000001" + "0000001" + "MA" + "01" + "01" + "A" + "20230101" + "20240101" \
        + "00000012345" + "F" + "I" + "03.50" + "20230105" + "DOE, JANE".ljust(30) + "N"
    bad_date = good[:28] + "20230231" + good[36:]
    short = good[:50]
    df = spark.createDataFrame([("f", 1, good), ("f", 2, bad_date), ("f", 3, short)],
                               "file_name string, line_no long, record string")
    rows = {r["line_no"]: r for r in parse_records(df).collect()}
    assert rows[1]["failed_fields"] == [] and rows[1]["total_prem"] == Decimal("123.45")
    assert rows[1]["inflation_percent"] == Decimal("3.50") and rows[1]["insured_name"] == "DOE, JANE"
    assert rows[2]["failed_fields"] == ["effective"]
    assert rows[3]["failed_fields"] == ["record_length"]


def test_sequence_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    out = assign_sequence(df, ["k"], start=10, partitions=7).collect()
    pairs = sorted((r["k"], r["seq"]) for r in out)
    assert [s for _, s in pairs] == list(range(10, 10 + 5000))


def test_coverage_history_rows(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = loads.coverage_history_rows(t.coverages)
    assert rows.count() == t.coverages.count()
    assert rows.groupBy("run_date", "load_seq").count().where("count > 1").count() == 0
    wrong = rows.where(~F.col("effective_limit").eqNullSafe(
        F.when(F.col("excess_switch") == "Y", F.col("limit_excess")).otherwise(F.col("cov_limit"))))
    assert wrong.count() == 0


def test_history_rerun_replaces_its_run_date(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    day = t.coverages.agg(F.min("run_date")).first()[0]
    one_day = t.coverages.where(F.col("run_date") == F.lit(day))
    path = str(tmp_path / "coverage_history")
    loads.append_coverage_history(one_day, path)
    loads.append_coverage_history(one_day, path)
    assert spark.read.parquet(path).count() == one_day.count()


def test_nightly_load_reproduces_full_rebuild(spark, sf_dir):
    feed = Tables(spark, sf_dir).agency_feed
    cols = ["agency_number", "valid_from", "valid_to", "is_current", "name", "status"]
    full = {tuple(r) for r in agency.build_dimension(feed).select(*cols).collect()}
    nightly = {tuple(r) for r in agency.nightly_dimension(feed).select(*cols).collect()}
    assert full == nightly


def test_dimension_versions_never_overlap(spark, odd_dir):
    dim = agency.build_dimension(Tables(spark, odd_dir).agency_feed)
    assert agency.check_one_current(dim).count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlap = a.join(b, (F.col("a.agency_number") == F.col("b.agency_number"))
                     & (F.col("a.version_id") < F.col("b.version_id"))
                     & (F.col("a.valid_from") <= F.col("b.valid_to"))
                     & (F.col("b.valid_from") <= F.col("a.valid_to")))
    assert overlap.count() == 0
    assert dim.select("version_id").distinct().count() == dim.count()


def test_renewal_worklist_written_as_dated_extract(spark, sf_dir, tmp_path):
    from tideline.plans import renewals
    path = renewals.write_home_worklist(spark, sf_dir, str(tmp_path), dt.date(2024, 6, 30))
    assert path.endswith("renewal_home_20240630")
    assert spark.read.text(path).count() == renewals.renewal_worklist_home(spark, sf_dir).count()
