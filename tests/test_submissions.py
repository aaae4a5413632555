"""Each landed file is submitted once, on the first date that its records allow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.plans.submissions import submissions, submit_pending, submitted_files
from tideline.session import scratch_path


def _file(spark, name, *days):
    """Made-up records that hold nothing but a run date."""
    rows = [(name, n, " " * 62 + text) for n, text in enumerate(days, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, record string")


def test_pending_files_leave_the_list_once(spark):
    base, d = scratch_path(spark, "submissions"), dt.date
    lines = _file(spark, "a", "20240105", "cut").union(_file(spark, "b", "20240107", "20240131")) \
        .union(_file(spark, "c", "20240110", "20240201")).union(_file(spark, "undated", "20240231"))
    assert submit_pending(spark, lines, base, [d(2024, 1, 10), d(2024, 1, 20), d(2024, 1, 31)]) == [d(2024, 1, 20)]
    assert spark.read.parquet(f"{base}/errors").first().submit_date == d(2024, 1, 20)
    with pytest.raises(ValueError, match="later than 2024-01-31"):
        submit_pending(spark, lines, base, [d(2024, 1, 31)])

    late = lines.union(_file(spark, "late", "20240102"))  # lands after the January submissions
    assert submit_pending(spark, late, base, [d(2024, 2, 29)]) == []
    log = {r.file_name: r for r in submitted_files(spark, base).collect()}
    assert {name: r.submit_date for name, r in log.items()} == {
        "a": d(2024, 1, 10), "b": d(2024, 1, 31), "c": d(2024, 2, 29), "late": d(2024, 2, 29)}
    assert [tuple(r) for r in submissions(submitted_files(spark, base)).orderBy("submit_date").collect()] == [
        (d(2024, 1, 10), 1, 3, d(2024, 1, 5), d(2024, 1, 5), False), (d(2024, 1, 31), 1, 3, d(2024, 1, 7), d(2024, 1, 31), False),
        (d(2024, 2, 29), 2, 4, d(2024, 1, 2), d(2024, 2, 1), True)]

    merged = spark.read.text(log["c"].merged_file).withColumn("part", F.input_file_name()).collect()
    merged = [r.value.strip() for r in sorted(merged, key=lambda r: r.part)]
    assert merged == ["HDR000000002", "20240110", "20240201", "20240102", "TRL0000000040000000012024010220240201"]
