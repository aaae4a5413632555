"""What happens to policies from version to version and from term to term."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.latest import scalar
from tideline.operators.relational import join_interval
from tideline.plans.loads import coverage_history_rows
from tideline.sources.tables import Tables


def changed_coverages(policy_versions: DataFrame, coverages: DataFrame) -> DataFrame:
    """Coverages that a policy version added, dropped or altered in premium or limit.

    Every coverage counts twice, as a new one of its own version and as an old
    one of the next, so one aggregate sets both sides against each other
    without joining the coverages to themselves.
    """
    policy = Window.partitionBy("policy_number").orderBy("run_date")
    versions = policy_versions.select("policy_number", "run_date").distinct().select(
        "policy_number", "run_date", F.lag("run_date").over(policy).alias("before"), F.lead("run_date").over(policy).alias("after"))
    held = coverage_history_rows(coverages.distinct()).groupBy("policy_number", "run_date", "item_seq", "cov_code").agg(
        F.sum("cov_prem").cast("decimal(28,2)").alias("premium"), F.max("effective_limit").alias("limit"))

    def side(run_date: str, previous: str, is_new: bool):
        return F.struct(F.col(run_date).alias("run_date"), F.col(previous).alias("previous_run_date"), F.lit(is_new).alias("is_new"))

    sides = held.join(versions, ["policy_number", "run_date"]).select(
        "policy_number", "item_seq", "cov_code", "premium", "limit",
        F.explode(F.array(side("run_date", "before", True), side("after", "run_date", False))).alias("side"))
    sides = sides.select("*", "side.*").where("run_date is not null and previous_run_date is not null")
    both = sides.groupBy("policy_number", "run_date", "item_seq", "cov_code", "previous_run_date").agg(
        F.max("is_new").alias("in_new"), F.max(~F.col("is_new")).alias("in_old"),
        *(F.max(F.when(F.col("is_new") == is_new, F.col(c))).alias(f"{name}_{c}")
          for c in ("premium", "limit") for name, is_new in (("old", False), ("new", True))))
    same = F.col("old_premium").eqNullSafe(F.col("new_premium")) & F.col("old_limit").eqNullSafe(F.col("new_limit"))
    change = F.when(~F.col("in_old"), "ADDED").when(~F.col("in_new"), "DROPPED").when(~same, "CHANGED")
    return both.withColumn("change", change).where("change is not null").select(
        "policy_number", "run_date", "item_seq", "cov_code", "previous_run_date", "change",
        "old_premium", "new_premium", "old_limit", "new_limit")


def coverage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverages added, dropped or altered by each policy version."""
    t = Tables(spark, tables_dir)
    return changed_coverages(t.policy_versions, t.coverages)


def outcomes_of_terms(policy_versions: DataFrame, claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Each policy term that ended by ``as_of``: renewed, cancelled or expired, with its premium and claims.

    Only what was known on ``as_of`` counts.
    """
    order = ["run_date", "version_id"]
    terms = policy_versions.where(F.col("run_date") <= F.lit(as_of)).groupBy("policy_number", "effective").agg(
        F.max("expiration").alias("ended"), F.min(F.struct(*order, "total_prem")).alias("first"),
        F.max(F.struct(*order, "agency_number", "line", "status", "total_prem")).alias("last"))
    following = F.lead(F.struct("first")).over(Window.partitionBy("policy_number").orderBy("effective"))
    terms = terms.withColumn("next", following).where(F.col("ended") <= F.lit(as_of))
    spans = terms.select("policy_number", "effective", F.date_sub("ended", 1).alias("last_day"))
    losses = join_interval(claims.where(F.col("reported_date") <= F.lit(as_of)), spans, ["policy_number"], "loss_date",
                           "effective", "last_day").groupBy("policy_number", "effective").agg(
        F.count("*").alias("claims"), F.sum("paid_amount").alias("paid"))
    outcome = F.when(F.col("next").isNotNull(), "RENEWED").when(F.col("last.status") == "C", "CANCELLED").otherwise("EXPIRED")
    return terms.join(losses, ["policy_number", "effective"], "left").select(
        "policy_number", "effective", "ended", "last.agency_number", "last.line", outcome.alias("outcome"),
        F.col("last.total_prem").alias("premium"), F.col("next.first.total_prem").alias("next_premium"),
        F.coalesce("claims", F.lit(0)).alias("claims"), F.coalesce("paid", F.lit(0)).cast("decimal(28,2)").alias("paid"))


def renewal_outcomes(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """What became of each policy term that ended by ``as_of``, by default the newest run date."""
    t = Tables(spark, tables_dir)
    return outcomes_of_terms(t.policy_versions, t.claims, as_of or scalar(t.policy_versions.agg(F.max("run_date").alias("d")), "d"))
