"""What policies owe, by age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.latest import scalar
from tideline.plans.billing import accepted_billing
from tideline.sources.tables import Tables

# Columns of the open debts by their age in days: from, to.
AGES = {"due_0_30": (0, 30), "due_31_60": (31, 60), "due_61_90": (61, 90), "due_over_90": (91, None)}


def open_debts(accepted: DataFrame, taxes: DataFrame, as_of: dt.date) -> DataFrame:
    """Each policy's balance on ``as_of``, with its open debts by age.

    Credits settle a policy's oldest debts first.  So of a day's debts that part
    is open by which the debts up to that day exceed all credits.  Each policy
    comes to the running sum with one row per day.
    """
    taxes = taxes.withColumn("policy_number", F.rtrim("policy_number")).distinct()
    amounts = accepted.select("policy_number", "process_date", F.explode(F.array("written_prem", -F.col("cash_amt"))).alias("amount")) \
        .unionByName(taxes.select("policy_number", "process_date", F.col("receivable_amt").alias("amount")))
    days = amounts.where(F.col("process_date") <= F.lit(as_of)).groupBy("policy_number", "process_date").agg(
        F.sum(F.greatest("amount", F.lit(0))).alias("debt"), F.sum(F.least("amount", F.lit(0))).alias("credit"))
    policy = Window.partitionBy("policy_number")
    so_far = policy.orderBy("process_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unsettled = F.sum("debt").over(so_far) + F.sum("credit").over(policy)
    days = days.withColumn("open", F.greatest(F.lit(0), F.least(F.col("debt"), unsettled))) \
        .withColumn("age", F.date_diff(F.lit(as_of), "process_date"))

    def aged(first: int, last: int | None):
        inside = F.col("age") >= first if last is None else F.col("age").between(first, last)
        return F.sum(F.when(inside, F.col("open")).otherwise(0)).cast("decimal(28,2)")

    return days.groupBy("policy_number").agg(
        F.sum(F.col("debt") + F.col("credit")).cast("decimal(28,2)").alias("balance"),
        *(aged(*ages).alias(name) for name, ages in AGES.items()),
        F.min(F.when(F.col("open") > 0, F.col("process_date"))).alias("oldest_due")).where("balance <> 0")


def receivables_aging(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """What each policy owes on ``as_of``, by default the newest process date, by age."""
    t = Tables(spark, tables_dir)
    as_of = as_of or scalar(t.billing_txn.agg(F.max("process_date").alias("d")), "d")
    return open_debts(accepted_billing(t.billing_txn, t.batch_headers), t.tax_receivables, as_of)
