"""Status-log and referral jobs: milestones, intervals, retention, referral reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.history import apply_retention
from tideline.operators.relational import classify_keywords, event_milestones, lag_intervals, split_to_rows
from tideline.sources.tables import Tables

ACTIVE = "A"


def milestones(status_events: DataFrame) -> DataFrame:
    """First event and first active event per policy, in one partial aggregate."""
    return event_milestones(status_events, "policy_number", "date_entered", {"first_active": F.col("status") == ACTIVE})


def quote_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each policy's first status event and first active event."""
    return milestones(Tables(spark, tables_dir).status_events)


def intervals(status_events: DataFrame) -> DataFrame:
    """Each distinct status event with the policy's preceding event.

    Events are ordered by entry time, then status.  The window is partitioned
    by policy (the preceding event of one policy never leaks into the next).
    """
    events = status_events.select("policy_number", "date_entered", "status").distinct()
    return lag_intervals(events, "policy_number", "date_entered", order=["status"], carry=["status"]) \
        .withColumnRenamed("prev_date_entered", "prev_entered")


def status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals from the previous status event to the current one, per policy."""
    return intervals(Tables(spark, tables_dir).status_events)


DEFAULT_RETENTION_DAYS = 90


def retained(status_events: DataFrame, days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Events on or after (newest event day - ``days``) at midnight, repeats kept.

    The newest event time is one value; it enters the filter as a literal.
    """
    return apply_retention(status_events, "date_entered", days)


def history_retention(spark: SparkSession, tables_dir: str, days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Status events within the retention window counted back from the newest event day."""
    return retained(Tables(spark, tables_dir).status_events, days)


def rewrite_retained(spark: SparkSession, tables_dir: str, out_path: str,
                     days: int = DEFAULT_RETENTION_DAYS) -> str:
    """Write the retained events as a new table at ``out_path`` (never over the input)."""
    retained(Tables(spark, tables_dir).status_events, days).write.mode("errorifexists").parquet(out_path)
    return out_path


# Reasons in a referral description are separated by '; ' or '. '.
REASON_DELIMITER = r"; |\. "


def reasons(referrals: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty trimmed reason of each referral, numbered from 1.

    ``extra`` columns of the referral are carried onto each of its reasons.
    """
    keep = ["policy_number", "created", "underwriter", *extra]
    return split_to_rows(referrals, "description", REASON_DELIMITER, keep, piece="reason")


def referral_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each referral description into its separate reasons."""
    return reasons(Tables(spark, tables_dir).referrals)


# Keywords that classify an underwriting reason, matched case-sensitively.
DEFAULT_KEYWORDS = ("LOSS", "COASTAL", "VEHICLE", "CREDIT")
NO_CATEGORY = "OTHER"


def categorize(reason_rows: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Category = the keyword whose occurrence starts leftmost (longer wins a tie), else OTHER."""
    return reason_rows.withColumn("category", classify_keywords("reason", keywords, NO_CATEGORY))


def referral_categories(spark: SparkSession, tables_dir: str,
                        keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Each referral reason classified by the leftmost keyword it contains."""
    rows = reasons(Tables(spark, tables_dir).referrals)
    return categorize(rows, keywords).select("policy_number", "created", "piece_no", "reason", "category")
