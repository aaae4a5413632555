"""Quotes that nobody took up in time, kept up to date as status events stream in.

Of a quote only two times matter: when it was first made and when its policy
first became active or was issued.  Each micro-batch stores the earliest of
both that it saw per policy.  The earliest of all batches is right in whatever
order the events came and however often they were sent, so late events correct
the list by themselves.  A repeated micro-batch overwrites its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import scratch_path
from tideline.sources.tables import Tables
from tideline.streaming.batches import batch_ids, file_stream

WAIT_DAYS = 30
QUOTE, TAKEN_UP = "Q", ("A", "I")
TIMES = "policy_number string, quoted_at timestamp_ntz, taken_up_at timestamp_ntz, newest timestamp_ntz"


def quote_times(events: DataFrame) -> DataFrame:
    """Per policy its first quote, the first time it was taken up, and its newest event."""
    return events.groupBy("policy_number").agg(
        F.min(F.when(F.col("status") == QUOTE, F.col("date_entered"))).alias("quoted_at"),
        F.min(F.when(F.col("status").isin(*TAKEN_UP), F.col("date_entered"))).alias("taken_up_at"),
        F.max("date_entered").alias("newest"))


def open_quotes(spark: SparkSession, stored: str, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Quotes not taken up within ``wait_days`` whose time has run out by the newest event under ``stored``."""
    folders = [f"{stored}/batch={i}" for i in batch_ids(spark, stored)]
    times = spark.read.schema(TIMES).parquet(*folders) if folders else spark.createDataFrame([], TIMES)
    newest = times.agg(F.max("newest")).first()[0]
    quotes = times.groupBy("policy_number").agg(F.min("quoted_at").alias("quoted_at"), F.min("taken_up_at").alias("taken_up_at"))
    quotes = quotes.withColumn("due_at", F.col("quoted_at") + F.make_dt_interval(F.lit(wait_days)))
    return quotes.where((F.col("due_at") <= F.lit(newest).cast("timestamp_ntz"))
                        & (F.col("taken_up_at").isNull() | (F.col("taken_up_at") > F.col("due_at")))) \
        .select("policy_number", "quoted_at", "due_at", "taken_up_at")


def start_followup_stream(spark: SparkSession, events_path: str, stored: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that stores the times of quotes under ``stored``."""
    schema = spark.read.parquet(events_path).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        quote_times(batch).write.mode("overwrite").parquet(f"{stored}/batch={batch_id}")

    writer = (file_stream(spark, events_path, schema, files_per_trigger)
              .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def quote_followups(spark: SparkSession, tables_dir: str, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Stream the status log and return the quotes to follow up."""
    base = scratch_path(spark, "quote-followups")
    start_followup_stream(spark, Tables(spark, tables_dir).path("status_events"), f"{base}/times",
                          f"{base}/checkpoint").awaitTermination()
    return open_quotes(spark, f"{base}/times", wait_days)
