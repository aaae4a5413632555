"""Underwriting referral reasons, appended to a growing history as referrals arrive.

Each micro-batch writes the reasons that the history lacks to a folder of its
own, partitioned by the month of the referral.  Only months that the batch has
are compared, so a trigger's work follows its own rows, and referrals that are
late by any time still find their place.  A repeated micro-batch reads earlier
ones only and overwrites its folder, so a restart repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.changes import append_new
from tideline.plans.events import categorize, reasons
from tideline.session import scratch_path
from tideline.sources.tables import Tables
from tideline.streaming.batches import batch_ids, file_stream

REASON_KEY = ["policy_number", "created", "reason"]
HISTORY_COLUMNS = [*REASON_KEY, "category"]
MONTH = "created_month"


def referral_history(spark: SparkSession, history: str, before: int | None = None) -> DataFrame:
    """The stored reasons with their month, all or those of micro-batches before ``before``."""
    folders = [f"{history}/batch={i}" for i in batch_ids(spark, history) if before is None or i < before]
    types = f"policy_number string, created timestamp_ntz, reason string, category string, {MONTH} string"
    return spark.read.schema(types).option("basePath", history).parquet(*folders) if folders \
        else spark.createDataFrame([], types)


def start_referral_stream(spark: SparkSession, referrals_path: str, history: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that appends new referral reasons to ``history``, each once."""
    schema = spark.read.parquet(referrals_path).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = categorize(reasons(batch)).select(*HISTORY_COLUMNS).distinct() \
            .withColumn(MONTH, F.date_format("created", "yyyy-MM")).persist()
        months = [r[0] for r in new.select(MONTH).distinct().collect()]
        stored = referral_history(spark, history, before=batch_id).where(F.col(MONTH).isin(months))
        append_new(stored, new, REASON_KEY).hint("rebalance", MONTH) \
            .write.mode("overwrite").partitionBy(MONTH).parquet(f"{history}/batch={batch_id}")
        new.unpersist()

    writer = (file_stream(spark, referrals_path, schema, files_per_trigger)
              .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def referral_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all referrals into a new history and return its reasons."""
    base = scratch_path(spark, "referral-stream")
    start_referral_stream(spark, Tables(spark, tables_dir).path("referrals"), f"{base}/history",
                          f"{base}/checkpoint").awaitTermination()
    return referral_history(spark, f"{base}/history").select(*HISTORY_COLUMNS)
