"""Billing nights: the ledger kept from night to night.

A run takes the batches that succeeded since the last one, merges their
transactions into the stored ledger, carries the billing state to the policies
that changed and reports one row per night.  Each run writes to folders of its
own and its report comes last, so a run that failed leaves nothing that a later
one reads: the next run takes the same batches again.  Only the months of the
ledger that gained transactions are read and written anew.

A batch may succeed late, for a night that was already run.  Its transactions
then belong to that night and change every later one.  So the runs from that
night on no longer count, and the new run repeats their nights with the batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.latest import earliest_row
from tideline.plans.billing import BILLING_COLUMNS
from tideline.plans.recap import DAY_KEY, fold_policy_days, merge_ledger, propagate, recap_details
from tideline.session import scratch_path
from tideline.sources.tables import Tables
from tideline.streaming.batches import MONTH, newest_months, not_staged, with_month

REPORT = ("batch_date date, staged long, inserted long, updated long, ledger_rows long, written_prem decimal(28,2), "
          "cash decimal(28,2), policies_updated long")
TOTALS = ["ledger_rows", "written_prem", "cash"]


def finished_runs(spark: SparkSession, base: str) -> list[str]:
    """The runs under ``base`` that count, oldest first: complete, and none of their nights repeated by a later run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/report/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    runs = sorted(status.getPath().getParent().getName() for status in found)
    if not runs:
        return []
    spans = batches_of(spark, base, runs).groupBy("run").agg(F.min("batch_date"), F.max("batch_date")).collect()
    nights, counted, repeated_from = {run: (first, last) for run, first, last in spans}, [], dt.date.max
    for run in reversed(runs):
        if nights[run][1] < repeated_from:
            counted.insert(0, run)
            repeated_from = nights[run][0]
    return counted


def batches_of(spark: SparkSession, base: str, runs: list[str]) -> DataFrame:
    """The batches that each run took, with their nights."""
    return spark.read.parquet(*[f"{base}/batches/{run}" for run in runs])


def night_changes(details: DataFrame, stored: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Per night the ledger rows inserted and updated, the amounts added and the known policies touched.

    A ledger row is inserted on the first night that has transactions for it,
    unless ``stored`` has it already.
    """
    def added(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    first = F.min("batch_date").over(Window.partitionBy(*DAY_KEY))
    days = (details.groupBy(*DAY_KEY, "batch_date").agg(added("written_prem"), added("cash_amt"))
            .withColumn("is_first", F.col("batch_date") == first)
            .join(stored.select(*DAY_KEY, F.lit(True).alias("is_stored")), DAY_KEY, "left")
            .join(policy_versions.select("policy_number", F.lit(True).alias("is_known")).distinct(), "policy_number", "left"))
    inserted = F.col("is_first") & F.col("is_stored").isNull()
    return days.groupBy("batch_date").agg(
        F.count_if(inserted).alias("inserted"), F.count_if(~inserted).alias("updated"),
        F.sum("written_prem").alias("written_prem"), F.sum("cash_amt").alias("cash"),
        F.count_distinct(F.when(F.col("is_known"), F.col("policy_number"))).alias("policies_updated"))


def run_billing_nights(spark: SparkSession, tables_dir: str, base: str, until: dt.date | None = None) -> DataFrame:
    """Bring the ledger under ``base`` up to the newest successful night (or ``until``); returns all nights' report."""
    t, base, runs = Tables(spark, tables_dir), base.rstrip("/"), finished_runs(spark, base.rstrip("/"))
    nights = t.batch_headers.where("success_failure = 'S'").select("batch_no", "batch_date").distinct()
    if until:
        nights = nights.where(F.col("batch_date") <= F.lit(until))
    if runs:
        taken = batches_of(spark, base, runs)
        gained = nights.join(taken, "batch_no", "left_anti").agg(F.min("batch_date")).first()[0]
        if gained is not None:
            repeated = {r[0] for r in taken.where(F.col("batch_date") >= F.lit(gained)).select("run").distinct().collect()}
            runs = [run for run in runs if run not in repeated]
        nights = nights.join(taken.where(F.col("run").isin(runs)), "batch_no", "left_anti")
    if nights.isEmpty():
        return report_of(spark, base, runs)
    before = report_of(spark, base, runs).orderBy(F.desc("batch_date")).first()
    before = before.asDict() if before else dict.fromkeys(TOTALS, 0)
    runs.append(_run(t, base, runs, nights, f"{len(attempts(spark, base)):06d}-{uuid.uuid4().hex[:8]}", before))
    return report_of(spark, base, runs)


def attempts(spark: SparkSession, base: str) -> list[str]:
    """Every run that was begun under ``base``, finished or not."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/batches/*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().getName() for status in found]


def report_of(spark: SparkSession, base: str, runs: list[str]) -> DataFrame:
    """The nights that ``runs`` reported."""
    return spark.read.schema(REPORT).parquet(*[f"{base}/report/{run}" for run in runs]) if runs \
        else spark.createDataFrame([], REPORT)


def _run(t: Tables, base: str, runs: list[str], nights: DataFrame, run: str, before: dict) -> str:
    """Stage, merge, carry to policies and report the ``nights``, in this order; returns ``run``."""
    spark = t.spark
    nights.withColumn("run", F.lit(run)).coalesce(1).write.parquet(f"{base}/batches/{run}")
    nights = spark.read.parquet(f"{base}/batches/{run}").drop("run")
    rest = [c for c in BILLING_COLUMNS if c not in ("source_seq", "batch_no")]
    new = earliest_row(t.billing_txn.join(nights, "batch_no"), "source_seq", ["batch_date", "batch_no"], rest)
    if runs:
        new = not_staged(new, spark.read.parquet(*[f"{base}/staged/{r}" for r in runs]))
    new.withColumn("policy_number", F.rtrim("policy_number")).write.parquet(f"{base}/staged/{run}")
    staged = spark.read.parquet(f"{base}/staged/{run}")
    details = recap_details(staged, carry=("batch_date",))

    folded = with_month(fold_policy_days(details))
    months = {r[0] for r in folded.select(MONTH).distinct().collect()}
    ledger = newest_months(spark, f"{base}/ledger", lambda r: r if r in runs else None)
    touched = [folder for month, folder in ledger.items() if month in months]
    stored = spark.read.parquet(*touched) if touched else folded.limit(0)
    merged = merge_ledger(stored, folded) if touched else folded.drop(MONTH)
    with_month(merged).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(f"{base}/ledger/{run}")

    ledger = newest_months(spark, f"{base}/ledger", lambda r: r if r in (*runs, run) else None)
    if ledger:
        changed = details.select("policy_number").distinct()
        propagate(spark.read.parquet(*ledger.values()).join(changed, "policy_number", "left_semi"),
                  t.policy_versions.join(changed, "policy_number", "left_semi")).write.parquet(f"{base}/policy_billing/{run}")

    so_far = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per night
    report = (nights.select("batch_date").distinct()
              .join(staged.groupBy("batch_date").agg(F.count("*").alias("staged")), "batch_date", "left")
              .join(night_changes(details, stored, t.policy_versions), "batch_date", "left").na.fill(0)
              .withColumn("ledger_rows", F.col("inserted")))
    totals = {c: F.sum(c).over(so_far) + F.lit(before[c]) for c in TOTALS}
    report = report.withColumns(totals)
    fields = spark.createDataFrame([], REPORT).schema
    report.select(*[F.col(f.name).cast(f.dataType) for f in fields]).coalesce(1).write.parquet(f"{base}/report/{run}")
    return run


def billing_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per billing night: rows staged, ledger rows inserted and updated, ledger totals, policies updated."""
    return run_billing_nights(spark, tables_dir, scratch_path(spark, "billing-nights"))
