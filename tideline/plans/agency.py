"""Agency history: change detection and the type-2 agency dimension.

The agency feed repeats every agency on later run dates, changed or not.  A
version opens when a *tracked* field changes; notes, licence date and
allotment ride along untracked.  Windows here are partitioned by agency and
hold at most one row per run date, so their size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.history import (detect_snapshot_changes, scd2_build, scd2_close_retired,
                                        scd2_insert)
from tideline.operators.latest import latest_row, scalar
from tideline.session import materialize
from tideline.sources.tables import Tables

TRACKED = ["name", "street", "city", "state", "zip", "phone", "status"]
UNTRACKED = ["notes", "license_date", "coastal_allotment"]
ACTIVE = "A"

DIMENSION_COLUMNS = ["version_id", "agency_number", *TRACKED, *UNTRACKED,
                     "valid_from", "valid_to", "is_current"]


def daily_snapshots(agency_feed: DataFrame) -> DataFrame:
    """One row per agency and run date.

    Identical repeats collapse.  Should a day carry two different rows, the
    greatest by tracked then untracked fields is kept, so reruns agree.
    """
    return latest_row(agency_feed, ["agency_number", "run_date"], TRACKED + UNTRACKED)


def with_actions(agency_feed: DataFrame) -> DataFrame:
    """Daily snapshots with ``action``: I (new or changed) or U (unchanged)."""
    return detect_snapshot_changes(daily_snapshots(agency_feed), ["agency_number"], "run_date", TRACKED)


def agency_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I or U per agency snapshot against the agency's previous snapshot."""
    return with_actions(Tables(spark, tables_dir).agency_feed).select("agency_number", "run_date", "action")


def build_dimension(agency_feed: DataFrame) -> DataFrame:
    """The type-2 agency dimension.

    Each I snapshot opens a version valid from its run date + 1.  The next
    version's opening run date closes it; the open version ends 2100-12-31
    and is current.  ``version_id`` numbers versions by (agency, valid_from).
    """
    return scd2_build(daily_snapshots(agency_feed), ["agency_number"], "run_date", TRACKED, UNTRACKED) \
        .select(*DIMENSION_COLUMNS)


def agency_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 agency dimension built from the agency snapshot feed."""
    return build_dimension(Tables(spark, tables_dir).agency_feed)


def check_one_current(dimension: DataFrame) -> DataFrame:
    """Agencies whose number of current rows is not exactly one (expected empty)."""
    return (dimension.groupBy("agency_number")
            .agg(F.count_if("is_current").alias("current_rows"))
            .where(F.col("current_rows") != 1))


def publish_dimension(dimension: DataFrame, base_path: str, version: str) -> str:
    """Write the dimension as a new table version ``<base>/v=<version>``.

    Fails before writing when an agency has no or several current rows, and
    never overwrites an existing version.
    """
    bad = check_one_current(dimension).limit(1).collect()
    if bad:
        raise ValueError(f"agency {bad[0]['agency_number']} has {bad[0]['current_rows']} current rows")
    path = f"{base_path.rstrip('/')}/v={version}"
    dimension.write.mode("errorifexists").parquet(path)
    return path


def insert_snapshot(dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Insert one day's changed agencies as new open versions, without closing the old.

    This is what an insert-only nightly load leaves behind: the previous
    current version loses its flag but keeps its open end until
    :func:`close_retired` runs.  ``snapshot`` holds one run date.
    """
    return scd2_insert(dimension.select(*DIMENSION_COLUMNS), daily_snapshots(snapshot), ["agency_number"],
                       "run_date", TRACKED, UNTRACKED)


def close_retired(dimension: DataFrame) -> DataFrame:
    """End non-current versions still open the day before the current version starts.

    ``load_key`` is rebuilt for current rows from the agency number, the
    tracked fields and the start date.
    """
    return scd2_close_retired(dimension, ["agency_number"], TRACKED)


def nightly_dimension(agency_feed: DataFrame) -> DataFrame:
    """The dimension after tonight's load: yesterday's dimension, the newest
    snapshot inserted open, then retired versions closed."""
    last = scalar(agency_feed.agg(F.max("run_date").alias("last")), "last")
    before = agency_feed.where(F.col("run_date") < F.lit(last))
    tonight = agency_feed.where(F.col("run_date") == F.lit(last))
    # Yesterday's dimension is a stored table in a nightly run; materialize it
    # once in the shared checkpoint folder rather than rebuilding it for the
    # key high-water mark, the current rows and the union below.
    yesterday = materialize(build_dimension(before))
    return close_retired(insert_snapshot(yesterday, tonight))


def agency_retired_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agency dimension after the newest snapshot is loaded and old versions closed."""
    return nightly_dimension(Tables(spark, tables_dir).agency_feed).select(
        *DIMENSION_COLUMNS, "retired", "load_key")
