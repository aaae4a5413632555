"""Relational and history operators on small hand-built rows, each checked
against a plain-Python statement of the same rule.  Rows include NULLs,
repeated keys and ties on purpose."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tideline.operators import history as H
from tideline.operators import relational as R

D = dt.date


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


# ---------------------------------------------------------------- relational

def test_decision_table_first_match_and_null_conditions(spark):
    df = spark.createDataFrame([(1, "E"), (5, "F"), (None, "E"), (0, None)], "due int, pay string")
    code = R.decision_table([(F.col("due") > 0, "18"), (F.col("pay") == "E", "EP"), (F.col("due") == 0, "50")],
                            default="00")
    got = rows(df.select("due", "pay", code.alias("c")))
    assert got == sorted([(1, "E", "18"), (5, "F", "18"), (None, "E", "EP"), (0, None, "50")], key=repr)


def test_recode_values_matches_null_key(spark):
    df = spark.createDataFrame([("A",), (None,), ("Z",)], "s string")
    out = df.select("s", R.recode_values("s", {"A": "active", None: "unknown"}, default=F.col("s")).alias("r"))
    assert rows(out) == sorted([("A", "active"), (None, "unknown"), ("Z", "Z")], key=repr)


def test_not_in_three_valued_logic(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    some = spark.createDataFrame([("a",)], "k string")
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    empty = spark.createDataFrame([], "k string")
    assert rows(R.join_not_in(left, some, "k")) == [("b",)]
    assert rows(R.join_not_in(left, with_null, "k")) == []
    assert rows(R.join_not_in(left, empty, "k")) == sorted([("a",), ("b",), (None,)], key=repr)
    left.createOrReplaceTempView("l_not_in")
    with_null.createOrReplaceTempView("r_not_in")
    assert spark.sql("SELECT * FROM l_not_in WHERE k NOT IN (SELECT k FROM r_not_in)").count() == 0


def test_interval_join_inclusive_open_end_and_left(spark):
    pts = spark.createDataFrame([("p1", D(2023, 1, 1)), ("p1", D(2023, 6, 30)), ("p2", D(2023, 1, 1)),
                                 ("p3", None)], "k string, d date")
    rng = spark.createDataFrame([("p1", D(2023, 1, 1), D(2023, 6, 30), "t1"), ("p1", D(2023, 6, 30), None, "t2"),
                                 ("p2", D(2023, 2, 1), D(2023, 3, 1), "t3")], "k string, s date, e date, tag string")
    got = rows(R.join_interval(pts, rng, ["k"], "d", "s", "e", how="left"), ["k", "d", "tag"])
    want = [("p1", D(2023, 1, 1), "t1"), ("p1", D(2023, 6, 30), "t1"), ("p1", D(2023, 6, 30), "t2"),
            ("p2", D(2023, 1, 1), None), ("p3", None, None)]
    assert got == sorted(want, key=repr)


def test_wildcard_join_matches_own_and_any_state(spark):
    df = spark.createDataFrame([("MA", "24"), ("RI", "24"), ("MA", "06")], "state string, line string")
    rules = spark.createDataFrame([("MA", "24", "own"), ("XX", "24", "any")], "state string, line string, r string")
    got = rows(R.join_wildcard(df, rules, "state", "XX", ["line"]), ["state", "line", "r"])
    assert got == sorted([("MA", "24", "own"), ("MA", "24", "any"), ("RI", "24", "any")], key=repr)
    with pytest.raises(ValueError):
        R.join_wildcard(df, rules, "state", "XX", [])


def test_waterfall_first_pass_wins_then_smallest(spark):
    keys = spark.createDataFrame([("q1",), ("q2",), ("q3",), ("q3",)], "k string")
    p0 = spark.createDataFrame([("q1", "x9")], "k string, m string")
    p1 = spark.createDataFrame([("q1", "a1"), ("q2", "b2"), ("q2", "b1")], "k string, m string")
    got = rows(R.match_waterfall(keys, [p0, p1], "k", "m", ["FIRST", "SECOND"]), ["k", "m", "link_pass"])
    assert got == sorted([("q1", "x9", "FIRST"), ("q2", "b1", "SECOND"), ("q3", None, None)], key=repr)


def test_fallback_join_field_by_field(spark):
    pol = spark.createDataFrame([("p1", "M"), ("p2", "M"), ("p3", "I")], "policy string, bill_to string")
    ins = spark.createDataFrame([("p1", "Ann", "1 Main"), ("p2", "Bob", "2 Oak"), ("p3", "Cy", "3 Elm")],
                                "policy string, name string, street string")
    mtg = spark.createDataFrame([("p1", "Bank", None)], "policy string, name string, street string")
    out = R.join_fallback(pol, F.col("bill_to"), {"M": mtg, "I": ins}, "policy", ["name", "street"], "I")
    got = rows(out, ["policy", "name", "street", "chosen_source"])
    assert got == sorted([("p1", "Bank", "1 Main", "M"), ("p2", "Bob", "2 Oak", "I"),
                          ("p3", "Cy", "3 Elm", "I")], key=repr)


def test_split_and_classify(spark):
    # Made-up referral texts for the test.
    df = spark.createDataFrame([(1, "Prior LOSS; ; COASTAL home. credit check"), (2, None), (3, "VEHICLE")],
                               "id int, text string")
    pieces = R.split_to_rows(df, "text", r"; |\. ", ["id"])
    got = rows(pieces.withColumn("cat", R.classify_keywords("piece", ["LOSS", "COASTAL", "VEHICLE", "CREDIT"],
                                                            "OTHER")), ["id", "piece_no", "piece", "cat"])
    assert got == sorted([(1, 1, "Prior LOSS", "LOSS"), (1, 2, "COASTAL home", "COASTAL"),
                          (1, 3, "credit check", "OTHER"), (3, 1, "VEHICLE", "VEHICLE")], key=repr)


def test_high_water_overall_and_per_group(spark):
    src = spark.createDataFrame([("06", 1), ("06", 5), ("24", 2), ("46", 1)], "line string, t int")
    tgt = spark.createDataFrame([("06", 3), ("24", 2)], "line string, t int")
    assert rows(R.since_high_water(src, tgt, "t")) == [("06", 5)]
    assert rows(R.since_high_water(src, tgt, "t", by=["line"])) == sorted([("06", 5), ("46", 1)], key=repr)
    assert rows(R.since_high_water(src, tgt.limit(0), "t")) == rows(src)


def test_scalar_join_checks_cardinality(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    one = spark.createDataFrame([(7,)], "n int")
    assert rows(R.join_scalar(df, one)) == [("a", 7), ("b", 7)]
    grouped = spark.createDataFrame([("a", 1), ("a", 2)], "k string, n int")
    with pytest.raises(Exception):
        R.join_scalar(df, grouped, ["k"]).collect()


def test_translate_codes_miss_modes(spark):
    df = spark.createDataFrame([("NEW",), ("ODD",), (None,)], "t string")
    cw = spark.createDataFrame([("NEW", "4"), ("UNK", "0")], "src string, code string")
    out = R.translate_codes(df, cw, {"t": "src"}, "code", "code", default_key={"t": "UNK"}, missing="flag")
    assert rows(out) == sorted([("NEW", "4", False), ("ODD", None, True), (None, "0", False)], key=repr)
    with pytest.raises(Exception):
        R.translate_codes(df, cw, {"t": "src"}, "code", "code", missing="error").collect()


def test_pick_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("p", 1, "x"), ("p", 2, "y"), ("p", 2, "z"), ("q", 1, "w")],
                               "k string, d int, v string")
    assert rows(R.pick_per_group(df, ["k"], "d")) == sorted([("p", 2, "y"), ("p", 2, "z"), ("q", 1, "w")],
                                                            key=repr)


def test_sets_and_groups(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "k string")
    b = spark.createDataFrame([("y",), (None,)], "k string")
    assert rows(R.union_distinct([a, b])) == sorted([("x",), ("y",), (None,)], key=repr)
    assert rows(R.except_distinct(a, b)) == [("x",)]
    g = R.groups_having(a, ["k"], [F.count(F.lit(1)).alias("n")], F.col("n") > 1)
    assert rows(g) == [("y", 2)]


def test_conform_projection(spark):
    df = spark.createDataFrame([("abcdef", "12")], "name string, amt string")
    schema = StructType([StructField("nm", StringType(), metadata={"maxLength": 3}),
                         StructField("amt", LongType()), StructField("src", StringType()),
                         StructField("missing", DateType())])
    out = R.project_conform(df, schema, {"nm": "name", "src": "FEED"})
    assert out.collect()[0].asDict() == {"nm": "abc", "amt": 12, "src": "FEED", "missing": None}


# ------------------------------------------------------------------- history

SNAP = "k string, d date, a string, note string"


def test_snapshot_changes_and_dimension(spark):
    snaps = spark.createDataFrame([
        ("x", D(2023, 1, 1), "A", "n1"), ("x", D(2023, 1, 2), "A", "n2"),   # note only: unchanged
        ("x", D(2023, 1, 3), None, "n2"), ("x", D(2023, 1, 4), None, "n3"),  # NULL equals NULL
        ("y", D(2023, 1, 2), "B", None)], SNAP)
    acts = rows(H.detect_snapshot_changes(snaps, ["k"], "d", ["a"]), ["k", "d", "action"])
    assert acts == sorted([("x", D(2023, 1, 1), "I"), ("x", D(2023, 1, 2), "U"), ("x", D(2023, 1, 3), "I"),
                           ("x", D(2023, 1, 4), "U"), ("y", D(2023, 1, 2), "I")], key=repr)
    dim = H.scd2_build(snaps, ["k"], "d", ["a"], ["note"])
    got = rows(dim, ["version_id", "k", "a", "valid_from", "valid_to", "is_current"])
    assert got == sorted([(1, "x", "A", D(2023, 1, 2), D(2023, 1, 3), False),
                          (2, "x", None, D(2023, 1, 4), H.OPEN_END, True),
                          (3, "y", "B", D(2023, 1, 3), H.OPEN_END, True)], key=repr)


def test_scd2_apply_closes_at_run_date(spark):
    snaps = spark.createDataFrame([("x", D(2023, 1, 1), "A", None), ("y", D(2023, 1, 1), "B", None)], SNAP)
    dim = H.scd2_build(snaps, ["k"], "d", ["a"], ["note"])
    tonight = spark.createDataFrame([("x", D(2023, 2, 1), "C", None), ("y", D(2023, 2, 1), "B", "new note"),
                                     ("z", D(2023, 2, 1), "Z", None)], SNAP)
    out = H.scd2_apply(dim, tonight, ["k"], "d", ["a"], ["note"])
    got = rows(out, ["version_id", "k", "a", "valid_from", "valid_to", "is_current"])
    assert got == sorted([(1, "x", "A", D(2023, 1, 2), D(2023, 2, 1), False),
                          (2, "y", "B", D(2023, 1, 2), H.OPEN_END, True),
                          (3, "x", "C", D(2023, 2, 2), H.OPEN_END, True),
                          (4, "z", "Z", D(2023, 2, 2), H.OPEN_END, True)], key=repr)
    # Versions of one key never overlap.
    for k, grp in itertools.groupby(sorted(got, key=lambda r: (r[1], r[3])), key=lambda r: r[1]):
        grp = list(grp)
        for a, b in zip(grp, grp[1:]):
            assert a[4] < b[3]


def test_register_keys_after_maximum_and_null_safe(spark):
    rows_in = spark.createDataFrame([("a", "v1"), ("a", None), ("b", "v2"), ("b", "v2")], "ag string, vin string")
    reg = spark.createDataFrame([("a", "v1", 10), ("a", None, 11)], "ag string, vin string, key_id long")
    plain = rows(H.register_keys(rows_in, reg, ["ag", "vin"]))
    assert plain == sorted([("a", None, 12), ("b", "v2", 13)], key=repr)
    safe = rows(H.register_keys(rows_in, reg, ["ag", "vin"], null_safe=True))
    assert safe == [("b", "v2", 12)]


def test_retention_from_newest_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 0),), (dt.datetime(2024, 3, 1, 0, 0),),
                                (dt.datetime(2024, 2, 29, 23, 59),)], "ts timestamp_ntz")
    got = rows(H.apply_retention(df, "ts", 30))
    assert got == sorted([(dt.datetime(2024, 3, 31, 23, 0),), (dt.datetime(2024, 3, 1, 0, 0),)], key=repr)


def test_merge_upsert_rules_and_duplicate_source(spark):
    tgt = spark.createDataFrame([("p", D(2023, 1, 1), 10, "2"), ("q", None, 5, "4")],
                                "k string, d date, amt int, code string")
    src = spark.createDataFrame([("p", D(2023, 1, 1), 3, "6"), ("q", None, 1, "R"), ("r", D(2023, 1, 2), 7, "4")],
                                "k string, d date, amt int, code string")
    out = H.merge_upsert(tgt, src, ["k", "d"], {"amt": F.col("t_amt") + F.col("s_amt")},
                         {"code": F.lit(None)})
    assert rows(out) == sorted([("p", D(2023, 1, 1), 13, "2", "U"), ("q", None, 6, "4", "U"),
                                ("r", D(2023, 1, 2), 7, None, "I")], key=repr)
    dup = src.unionByName(src.limit(1))
    with pytest.raises(Exception):
        H.merge_upsert(tgt, dup, ["k", "d"], {}).collect()


def test_repair_current_matches_brute_force(spark):
    rnd = random.Random(7)
    data = [(f"p{rnd.randint(1, 6)}", D(2023, 1, rnd.randint(1, 28)), rnd.randint(1, 50), rnd.random() < 0.6)
            for _ in range(80)]
    df = spark.createDataFrame(data, "k string, d date, v int, is_current boolean")
    got = rows(H.scd2_repair_current(df, ["k"], "v", "d"))
    want = []
    for k in sorted({r[0] for r in data}):
        cur = [r for r in data if r[0] == k and r[3]]
        if len({r[2] for r in cur}) > 1:
            want.append((k, len({r[2] for r in cur}), min(r[2] for r in cur),
                         max(r[1] for r in cur) - dt.timedelta(days=1)))
    assert got == sorted(want, key=repr)


def test_latest_batch_and_milestones(spark):
    df = spark.createDataFrame([("a", 1, "S"), ("b", 2, "F"), ("c", 2, "S"), ("d", 3, "F")], "k string, run int, ok string")
    assert rows(R.latest_batch(df, "run")) == [("d", 3, "F")]
    assert rows(R.latest_batch(df, "run", F.col("ok") == "S")) == sorted([("b", 2, "F"), ("c", 2, "S")], key=repr)
    ev = spark.createDataFrame([("p", 3, "A"), ("p", 1, "Q"), ("p", 2, "A"), ("q", 5, "Q")], "k string, t int, s string")
    got = rows(R.event_milestones(ev, "k", "t", {"first_active": F.col("s") == "A"}))
    assert got == sorted([("p", 1, 2), ("q", 5, None)], key=repr)


def test_lag_intervals_and_numbering_stay_within_keys(spark):
    ev = spark.createDataFrame([("p", 1, "Q"), ("p", 4, "A"), ("q", 2, "Q")], "k string, t int, s string")
    got = rows(R.lag_intervals(ev, "k", "t", carry=["s"]), ["k", "t", "prev_t", "prev_s"])
    assert got == sorted([("p", 1, None, None), ("p", 4, 1, "Q"), ("q", 2, None, None)], key=repr)
    got = rows(R.number_within_group(ev, ["k"], ["t"]), ["k", "t", "row_no"])
    assert got == sorted([("p", 1, 1), ("p", 4, 2), ("q", 2, 1)], key=repr)


def test_detect_changes_against_current_rows(spark):
    cur = spark.createDataFrame([("x", "A", None), ("y", "B", "n")], "k string, a string, b string")
    inc = spark.createDataFrame([("x", "A", None), ("y", "B", "m"), ("z", "C", None)], "k string, a string, b string")
    got = rows(H.detect_changes(inc, cur, ["k"], ["a", "b"]), ["k", "action"])
    assert got == [("x", "U"), ("y", "I"), ("z", "I")]
    # Untracked columns do not count as a change.
    got = rows(H.detect_changes(inc, cur, ["k"], ["a"]), ["k", "action"])
    assert got == [("x", "U"), ("y", "U"), ("z", "I")]


def test_grouped_count_reconciliation(spark):
    from tideline.operators.quality import reconcile_grouped_counts
    landed = spark.createDataFrame([(1,), (1,), (2,)], "d int")
    loaded = spark.createDataFrame([(1,), (1,), (3,)], "d int")
    got = rows(reconcile_grouped_counts(landed, loaded, ["d"]))
    assert got == [(1, 2, 2, 0, True), (2, 1, 0, -1, False), (3, 0, 1, 1, False)]
