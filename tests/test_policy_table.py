"""The versioned policy table is the same in whatever order its files arrive."""

import random

from pyspark.sql import functions as F

from conftest import assert_same_rows
from tideline.plans import policy_table, reference_sql
from tideline.session import scratch_path
from tideline.sources.fixed_width import encode_records
from tideline.sources.snapshots import current_version, read_published
from tideline.sources.tables import Tables


def test_files_in_any_order_and_twice(spark, odd_dir):
    lines = Tables(spark, odd_dir).policy_lines
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    random.Random(1).shuffle(names)
    base, third = scratch_path(spark, "any-order"), -(-len(names) // 3)
    for start in (0, third, 2 * third):
        landed = lines.where(F.col("file_name").isin(names[:start + third]))  # earlier files are still there
        version = policy_table.load_policy_files(spark, landed, base)
    assert_same_rows(policy_table.policy_table(spark, base), odd_dir, reference_sql("nightly_policy_load"))
    assert policy_table.load_policy_files(spark, lines, base) == version == current_version(spark, base)
    files = read_published(spark, base, ["files"])["files"]
    assert files.count() == len(names) and files.where("balanced").count() == len(names)


def _landed(spark, file_name, rows):
    """Made-up policy records of one file: (policy, run date, state)."""
    rows = spark.createDataFrame([("01", p, d, s, n) for n, (p, d, s) in enumerate(rows, 1)],
                                 "record_type string, policy_number string, day string, state string, line_no long")
    return rows.withColumn("run_date", F.to_date("day")).select(
        F.lit(file_name).alias("file_name"), "line_no", encode_records(rows.withColumn("run_date", F.to_date("day"))).alias("record"))


def test_a_late_file_splits_and_joins_versions(spark):
    base = scratch_path(spark, "late-files")

    def load(file_name, *rows):
        policy_table.load_policy_files(spark, _landed(spark, file_name, rows), base)
        found = policy_table.policy_table(spark, base).orderBy("policy_number", "valid_from").collect()
        return [(r.policy_number, str(r.valid_from), str(r.valid_to), r.state, r.is_current) for r in found]

    load("a", ("P1", "2024-01-01", "NJ"), ("P2", "2024-01-01", "NJ"))
    assert load("d", ("P1", "2024-01-09", "NJ"), ("P2", "2024-01-09", "MA")) == [
        ("P1", "2024-01-01", "2100-12-31", "NJ", True),
        ("P2", "2024-01-01", "2024-01-08", "NJ", False), ("P2", "2024-01-09", "2100-12-31", "MA", True)]
    # P1 was elsewhere on the 5th, and P2's change came earlier.
    assert load("c", ("P1", "2024-01-05", "MA"), ("P2", "2024-01-05", "MA")) == [
        ("P1", "2024-01-01", "2024-01-04", "NJ", False), ("P1", "2024-01-05", "2024-01-08", "MA", False),
        ("P1", "2024-01-09", "2100-12-31", "NJ", True),
        ("P2", "2024-01-01", "2024-01-04", "NJ", False), ("P2", "2024-01-05", "2100-12-31", "MA", True)]
    # A file of a greater name corrects P1's 5th, which joins its versions; one of a smaller name doesn't count.
    assert load("e", ("P1", "2024-01-05", "NJ"))[0] == ("P1", "2024-01-01", "2100-12-31", "NJ", True)
    assert load("b", ("P1", "2024-01-05", "RI"), ("P3", "2024-02-01", "RI"))[0] == ("P1", "2024-01-01", "2100-12-31", "NJ", True)
    assert load("f", ("P2", "2024-03-01", "NJ"))[2:] == [
        ("P2", "2024-01-05", "2024-02-29", "MA", False), ("P2", "2024-03-01", "2100-12-31", "NJ", True),
        ("P3", "2024-02-01", "2100-12-31", "RI", True)]


def test_a_file_with_too_many_errors_is_refused_as_a_whole(spark):
    base = scratch_path(spark, "refused-file")
    good = _landed(spark, "good", [("P1", "2024-01-01", "NJ")])
    bad = _landed(spark, "bad", [("P2", "2024-01-01", "NJ")]).unionByName(
        spark.range(2, 5).select(F.lit("bad").alias("file_name"), F.col("id").alias("line_no"), F.lit("cut").alias("record")))
    policy_table.load_policy_files(spark, good.unionByName(bad), base, max_errors=2)
    assert [r.policy_number for r in policy_table.policy_table(spark, base).collect()] == ["P1"]
    published = read_published(spark, base, ["files", "rejects"])
    assert {(r.file_name, r.loaded, r.rejected) for r in published["files"].collect()} == {("good", 1, 0), ("bad", 0, 3)}
    assert published["rejects"].count() == 3
