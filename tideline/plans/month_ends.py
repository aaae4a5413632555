"""Month ends: the books are closed month by month, and a closed month never changes.

A transaction is booked in the month of its process date or of the night that
released it, whichever is later.  One that turns up after that month was closed
(its batch succeeded late) is booked in the first open month.

Each closing reads only batches that no earlier one took.  It writes to folders
of its own, and the closed months last, so a closing that failed leaves nothing
that a later one reads.  It goes on from the last closed month's rows and from
stored sums per month; earlier transactions are not read again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.asof import asof_join
from tideline.operators.latest import earliest_row
from tideline.session import scratch_path
from tideline.sources.snapshots import finished_folders
from tideline.sources.tables import Tables
from tideline.streaming.batches import not_staged

MONEY = "decimal(28,2)"
TERM_DAYS = 364


@dataclass(frozen=True)
class Account:
    """What is closed: sums per ``key`` and month, and the rows stated from them.

    ``sums`` adds up booked transactions; it may reach into later months.
    ``carried`` says which column of the last closed month continues each sum.
    """

    key: str
    columns: str
    sums: Callable[[DataFrame, DataFrame], DataFrame]
    stated: Callable[[DataFrame], DataFrame]
    carried: Mapping[str, str]


def premium_sums(booked: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Per line and month the premium written, and what of it is unearned at the month's end.

    A premium is earned evenly by day, from the later of ``process_date`` and
    ``term_start`` to the term's last day.  Each transaction adds its unearned
    part to every month until then, within the partial aggregate.
    """
    first = earliest_row(policy_versions, "policy_number", ["run_date", "version_id"], ["line"]).select("policy_number", "line")
    last_day = F.date_add("term_start", TERM_DAYS)
    days = F.date_diff(last_day, F.greatest("process_date", "term_start")) + 1
    final = F.greatest("month", F.trunc(last_day, "MM"))
    rows = (booked.select("policy_number", "written_prem", F.col("month").alias("booked"), last_day.alias("last_day"),
                          F.when(F.col("term_start").isNotNull() & (days > 0), days).alias("days"), final.alias("final"))
            .join(first, "policy_number", "left")
            .withColumn("month", F.explode(F.expr("sequence(booked, final, interval 1 month)"))))
    left = F.least("days", F.greatest(F.lit(0), F.date_diff("last_day", F.last_day("month"))))
    unearned = F.coalesce(F.round(F.col("written_prem") * left / F.col("days"), 2), F.lit(0))
    return rows.groupBy("line", "month").agg(
        F.sum(F.when(F.col("month") == F.col("booked"), F.col("written_prem")).otherwise(0)).cast(MONEY).alias("written_prem"),
        F.sum(unearned).cast(MONEY).alias("unearned_prem"))


def earned_premium(months: DataFrame) -> DataFrame:
    """Adds what each month earned: the unearned premium before it and the premium written, less what is unearned after it."""
    before = F.lag("unearned_prem", 1, 0).over(Window.partitionBy("line").orderBy("month"))
    return months.withColumn("earned_prem", before + F.col("written_prem") - F.col("unearned_prem"))


def commission_sums(booked: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Commission per agency and month; the agency is that of the policy's version on the process date, or of its first one."""
    days = booked.groupBy("policy_number", "process_date", "month").agg(F.sum("commission_amt").alias("commission"))
    first = earliest_row(policy_versions, "policy_number", ["run_date", "version_id"], ["agency_number"]) \
        .select("policy_number", F.col("agency_number").alias("first_agency"))
    owned = asof_join(days, policy_versions, "policy_number", "process_date", "run_date", ["agency_number"], ["version_id"], strict=False)
    return (owned.join(first, "policy_number", "left")
            .groupBy(F.coalesce("agency_number", "first_agency").alias("agency_number"), "month")
            .agg(F.sum("commission").cast(MONEY).alias("commission")))


def payable_commission(months: DataFrame) -> DataFrame:
    """Adds the amount to pay and the charge-backs carried from month to month.

    A negative balance is carried forward and a positive one paid out.  So what
    has been paid by a month is the highest that the running total ever was, and
    the rest of the total is carried.
    """
    agency = Window.partitionBy("agency_number").orderBy("month")
    so_far = agency.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = months.withColumn("total", F.sum("commission").over(so_far))
    totals = totals.withColumn("carried_out", F.col("total") - F.greatest(F.lit(0), F.max("total").over(so_far)))
    totals = totals.withColumn("carried_in", F.lag("carried_out", 1, 0).over(agency))
    return totals.withColumn("payable", F.greatest(F.lit(0), F.col("carried_in") + F.col("commission")))


PREMIUM = Account("line", f"month date, line string, written_prem {MONEY}, earned_prem {MONEY}, unearned_prem {MONEY}",
                  premium_sums, earned_premium, {"written_prem": "written_prem", "unearned_prem": "unearned_prem"})
COMMISSION = Account("agency_number", f"agency_number string, month date, carried_in {MONEY}, commission {MONEY}, "
                     f"payable {MONEY}, carried_out {MONEY}",
                     commission_sums, payable_commission, {"commission": "carried_out"})


def every_month(sums: DataFrame, key: str, until: dt.date) -> DataFrame:
    """``sums`` with a row for each month from the key's first one to ``until``; months without any hold zeros."""
    amounts = [c for c in sums.columns if c not in (key, "month")]
    months = F.explode(F.sequence(F.min("month"), F.lit(until), F.expr("interval 1 month"))).alias("month")
    empty = sums.groupBy(key).agg(months).select(key, "month", *(F.lit(0).cast(MONEY).alias(c) for c in amounts))
    return sums.unionByName(empty).groupBy(key, "month").agg(*(F.sum(c).alias(c) for c in amounts))


def closed_months(spark: SparkSession, base: str, account: Account) -> DataFrame:
    """All months closed under ``base``."""
    closings = finished_folders(spark, f"{base}/closed")
    return spark.read.schema(account.columns).parquet(*[f"{base}/closed/{c}" for c in closings]) if closings \
        else spark.createDataFrame([], account.columns)


def close_months(spark: SparkSession, tables_dir: str, base: str, account: Account, until: dt.date | None = None) -> DataFrame:
    """Close the open months under ``base`` up to that of ``until``, or up to the last with a transaction; returns all closed months."""
    t, base, run = Tables(spark, tables_dir), base.rstrip("/"), uuid.uuid4().hex[:12]
    closings = sorted(finished_folders(spark, f"{base}/closed"))  # named by their last month and their run
    runs = [c.partition(".")[2] for c in closings]
    last = dt.date.fromisoformat(closings[-1].partition(".")[0]) if closings else None
    until = until and until.replace(day=1)
    if last and until and until <= last:
        return closed_months(spark, base, account)

    def stored(table: str) -> DataFrame:
        return spark.read.parquet(*[f"{base}/{table}/{r}" for r in runs])

    batches = t.batch_headers.where("success_failure = 'S'").select("batch_no", "batch_date").distinct()
    if until:
        batches = batches.where(F.trunc("batch_date", "MM") <= F.lit(until))
    if runs:
        batches = batches.join(stored("batches"), "batch_no", "left_anti")
    batches.coalesce(1).write.parquet(f"{base}/batches/{run}")
    rows = earliest_row(t.billing_txn.join(spark.read.parquet(f"{base}/batches/{run}"), "batch_no"), "source_seq", ["batch_date", "batch_no"],
                        ["policy_number", "process_date", "term_start", "written_prem", "commission_amt"])
    if runs:
        rows = not_staged(rows, stored("booked"))
    first_open = F.add_months(F.lit(last), 1)  # NULL before the first closing, and then without effect
    rows.withColumn("policy_number", F.rtrim("policy_number")) \
        .withColumn("month", F.greatest(F.trunc(F.greatest("process_date", "batch_date"), "MM"), first_open)) \
        .write.parquet(f"{base}/booked/{run}")

    runs.append(run)
    still_open = F.lit(True) if last is None else F.col("month") > F.lit(last)
    booked = stored("booked").where(still_open)
    until = until or booked.agg(F.max("month")).first()[0]
    if until is None:
        return closed_months(spark, base, account)
    account.sums(booked.where(F.col("month") <= F.lit(until)), t.policy_versions).coalesce(1).write.parquet(f"{base}/sums/{run}")
    sums = stored("sums").where(still_open & (F.col("month") <= F.lit(until)))
    if last:
        before = closed_months(spark, base, account).where(F.col("month") == F.lit(last))
        sums = sums.unionByName(before.select(account.key, "month", *(F.col(c).alias(s) for s, c in account.carried.items())))
    stated = account.stated(every_month(sums, account.key, until)).where(still_open)
    fields = spark.createDataFrame([], account.columns).schema
    stated.select(*[F.col(f.name).cast(f.dataType) for f in fields]).coalesce(1).write.parquet(f"{base}/closed/{until}.{run}")
    return closed_months(spark, base, account)


def month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium written, earned and still unearned per line and month."""
    return close_months(spark, tables_dir, scratch_path(spark, "month-close"), PREMIUM)


def commission_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's monthly commission, the charge-backs carried forward and the amount to pay."""
    return close_months(spark, tables_dir, scratch_path(spark, "commission-statements"), COMMISSION)
