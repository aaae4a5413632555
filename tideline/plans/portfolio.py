"""The book of business over time: policies in force by month, and claims against premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.latest import current_policies, latest_row
from tideline.plans.billing import accepted_billing
from tideline.sources.tables import Tables


def in_force_by_month(policy_versions: DataFrame) -> DataFrame:
    """Policies in force and their premium at every month end, per state and line.

    A policy counts by its newest row at the month end.  Each such row is in
    force for one span of month ends; it adds itself where the span starts and
    takes itself away where it stops, and running sums over the months of a
    state and line give the totals.  So no policy is repeated for every month
    that it lasts.
    """
    last_month = policy_versions.agg(F.max(F.last_day("run_date"))).first()[0]
    months = latest_row(policy_versions.withColumn("month_end", F.last_day("run_date")), ["policy_number", "month_end"],
                        ["run_date", "version_id"], ["state", "line", "status", "effective", "expiration", "total_prem"])
    replaced = F.lead("month_end").over(Window.partitionBy("policy_number").orderBy("month_end"))
    spans = months.withColumn("replaced", replaced).where("status = 'A'").select(
        "state", "line", "total_prem", F.greatest("month_end", F.last_day("effective")).alias("start"),
        F.least("replaced", F.last_day("expiration"), F.last_day(F.date_add(F.lit(last_month), 1))).alias("stop"))
    changes = spans.where("start < stop").select("state", "line", F.explode(F.array(
        F.struct(F.col("start").alias("month_end"), F.lit(1).alias("n"), F.col("total_prem").alias("prem")),
        F.struct(F.col("stop").alias("month_end"), F.lit(-1).alias("n"), (-F.col("total_prem")).alias("prem")))).alias("c"))
    changes = changes.select("state", "line", "c.*").groupBy("state", "line", "month_end").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("prem").isNotNull(), F.col("n")).otherwise(0)).alias("with_prem"),
        F.coalesce(F.sum("prem"), F.lit(0)).alias("prem"))

    group = Window.partitionBy("state", "line").orderBy("month_end")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select("state", "line", "month_end", F.lead("month_end").over(group).alias("following"),
                            *(F.sum(c).over(so_far).alias(c) for c in ("n", "with_prem", "prem")))
    months_until_next = F.expr("sequence(trunc(month_end, 'MM'), add_months(trunc(following, 'MM'), -1), interval 1 month)")
    return totals.where("n > 0").withColumn("month", F.explode(months_until_next)).select(
        F.last_day("month").alias("month_end"), "state", "line", F.col("n").alias("policies"),
        F.when(F.col("with_prem") > 0, F.col("prem")).cast("decimal(28,2)").alias("total_prem"))


def policies_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies in force and their premium at every month end, per state and line."""
    return in_force_by_month(Tables(spark, tables_dir).policy_versions)


def loss_ratios(accepted: DataFrame, claims: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Premium written and claims paid per agency, line and year.

    Both kinds of rows are summed in one aggregate per policy and year, before
    each policy's current agency and line are looked up.  Policies without a
    current row count under NULL.
    """
    none, money = F.lit(0).cast("long"), "decimal(18,2)"
    premium = accepted.select("policy_number", F.year("process_date").alias("year"), "written_prem", none.alias("claims"),
                              F.lit(0).cast(money).alias("paid"))
    losses = claims.select("policy_number", F.year(F.coalesce("loss_date", "reported_date")).alias("year"),
                           F.lit(0).cast(money).alias("written_prem"), F.lit(1).cast("long").alias("claims"),
                           F.col("paid_amount").alias("paid"))

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("written_prem", "claims", "paid")))

    by_policy = summed(premium.unionByName(losses), "policy_number", "year")
    owner = current_policies(policy_versions, ["agency_number", "line"]).select("policy_number", "agency_number", "line")
    totals = summed(by_policy.join(owner, "policy_number", "left"), "agency_number", "line", "year")
    ratio = F.when(F.col("written_prem") > 0, F.col("paid").cast("double") / F.col("written_prem").cast("double"))
    return totals.select("agency_number", "line", "year", F.col("written_prem").cast("decimal(28,2)").alias("written_prem"), "claims",
                         F.col("paid").cast("decimal(28,2)").alias("paid"), ratio.alias("loss_ratio"))


def agency_loss_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims paid against premium written, per agency, line and year."""
    t = Tables(spark, tables_dir)
    return loss_ratios(accepted_billing(t.billing_txn, t.batch_headers), t.claims, t.policy_versions)
