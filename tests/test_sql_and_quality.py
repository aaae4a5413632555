"""SQL functions against their DataFrame forms, reconciliation operators on
hand-built rows, and the landing writers' rerun behaviour."""

import datetime as dt
from tideline.functions.sql import register_sql_functions
from tideline.operators import quality as Q
from tideline.sources.landing import append_landed_lines, replace_table, table_version


def test_sql_scalars_on_edge_values(spark):
    register_sql_functions(spark)
    r = spark.sql("""SELECT is_number(' 12.50 ') a, is_number('NaN') b, is_number('1d') c, is_number(NULL) d,
                            is_number('') e, is_number('-.5') f, is_leap_year(1900) g, is_leap_year(2000) h,
                            is_leap_year(2024) i, check_digit('0000000000') j""").first()
    assert tuple(r) == (1, 0, 0, 1, 0, 1, False, True, True, 0)


def test_profile_numeric_counts(spark):
    # Made-up field values for the test, including junk and blanks.
    df = spark.createDataFrame([("00012345",), ("12a45",), ("   ",), (None,), ("03.50",)], "v string")
    assert [tuple(r) for r in Q.profile_numeric(df, ["v"]).collect()] == [("v", 2, 1, 2)]


def test_reconcile_and_integrity(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    b = spark.createDataFrame([(1,), (2,)], "k int")
    rec = {r["kind"]: (r["expected"], r["loaded"], r["difference"], r["balanced"])
           for r in Q.reconcile_counts({"pol": (a, b), "nam": (b, b)}).collect()}
    assert rec == {"pol": (3, 2, -1, False), "nam": (2, 2, 0, True)}
    child = spark.createDataFrame([(1,), (4,), (None,)], "k int")
    checks = {r["check_name"]: (r["violations"], r["passed"])
              for r in Q.check_integrity({"orphan": Q.orphans(child, a, ["k"]), "none": Q.orphans(b, a, ["k"])})
              .collect()}
    assert checks == {"orphan": (2, False), "none": (0, True)}


def test_stale_load_needs_all_counts_equal(spark):
    d = dt.date
    counts = spark.createDataFrame([(d(2024, 1, 1), 5, 7), (d(2024, 1, 2), 5, 7), (d(2024, 1, 3), 5, 8)],
                                   "load_date date, pol long, nam long")
    got = {r["load_date"]: r["alert"] for r in Q.detect_stale_load(counts, "load_date", ["pol", "nam"]).collect()}
    assert got == {d(2024, 1, 1): False, d(2024, 1, 2): True, d(2024, 1, 3): False}


def test_reconcile_stages(spark):
    s = spark.createDataFrame([("a",), ("a",), ("b",)], "p string")
    got = [tuple(r) for r in Q.reconcile_stages({"source": s, "staged": s.distinct()}, "p")
           .orderBy("stage_no").collect()]
    assert got == [(0, "source", 3, 2), (1, "staged", 2, 2)]


def test_landed_lines_load_once_and_wait_for_their_header(spark, tmp_path):
    target, d = str(tmp_path / "landed"), dt.date
    lines = spark.createDataFrame([("a", 1, "r1"), ("a", 2, None), ("b", 1, "r1"), ("b", 2, "r2"), ("b", 1, "r1")],
                                  "file_name string, line_no long, request string")
    headers = spark.createDataFrame([("a", d(2024, 5, 1)), ("b", d(2024, 5, 1)), ("c", d(2024, 5, 8))],
                                    "file_name string, posting_date date")

    def load(lines, headers):
        append_landed_lines(lines, headers, target)
        return sorted((r.file_name, r.line_no, r.posting_date) for r in spark.read.parquet(target).collect())

    first = [("a", 1, d(2024, 5, 1)), ("a", 2, d(2024, 5, 1))]
    assert load(lines, headers.where("file_name = 'a'")) == first  # b waits
    assert load(lines.where("line_no = 1"), headers) == [*first, ("b", 1, d(2024, 5, 1))]  # b lost its second line
    everything = [*first, ("b", 1, d(2024, 5, 1)), ("b", 2, d(2024, 5, 1))]
    assert load(lines, headers) == load(lines, headers) == everything


def test_replace_table_switches_versions(spark, tmp_path):
    base = str(tmp_path / "table")
    assert table_version(spark, base) is None
    assert replace_table(spark, spark.createDataFrame([(1,)], "x int"), base) == 1
    assert replace_table(spark, spark.createDataFrame([(2,), (3,)], "x int"), base) == 2
    from tideline.sources.snapshots import read_snapshot
    assert sorted(r["x"] for r in read_snapshot(spark, base).collect()) == [2, 3]
