"""Landed files appended to a table, and whole tables replaced as new versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import materialize
from tideline.sources.snapshots import current_version, publish_snapshot
from tideline.sources.tables import path_exists

LINE_KEY = ["file_name", "line_no"]


def append_landed_lines(lines: DataFrame, headers: DataFrame, target: str, stamp: str = "posting_date") -> None:
    """Append landed lines to ``target``, each once, stamped with the date in its file's header.

    A line is known by its file and number, so a file that is delivered again
    adds only lines that were missing.  Lines of a file without a header wait
    for it: they are loaded by the first call that finds the header.  The table
    is partitioned by ``stamp``, and only the dates of the given headers are
    read from it.
    """
    headers = headers.select("file_name", stamp)
    new = lines.join(headers, "file_name").dropDuplicates(LINE_KEY)
    if path_exists(lines.sparkSession, target):
        stored = lines.sparkSession.read.schema(new.schema).parquet(target).join(headers.select(stamp).distinct(), stamp, "left_semi")
        new = materialize(new.join(stored.select(*LINE_KEY), LINE_KEY, "left_anti"))
    new.hint("rebalance", stamp).write.mode("append").partitionBy(stamp).parquet(target)


def replace_table(spark: SparkSession, df: DataFrame, base: str) -> int:
    """Empty and reload a table: ``df`` becomes the next version under ``base``.

    The new rows go to a new folder and readers are switched to it after
    the write commits, so a plan that reads the old version is never
    overwritten under itself.  Returns the new version number.
    """
    return publish_snapshot(spark, df, base, key=None)


def table_version(spark: SparkSession, base: str) -> int | None:
    """The version readers of ``base`` currently see."""
    return current_version(spark, base)
