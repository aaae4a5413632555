"""The policy outbox: an encoded fixed-width record for every policy version row.

The version feed is read as a stream of files.  Each micro-batch is joined to
the first insured names of its own run dates only: the run-date filter
reaches the Parquet scan of the parties, so a trigger reads the parties of
the days it carries rather than re-reading and re-aggregating the whole
table, as a plain stream-static join would on every trigger.  Each
micro-batch overwrites its own folder (``batch=<id>``) under the outbox, so a
batch replayed after a failure replaces its output instead of repeating it,
and the query's checkpoint resumes a restarted stream where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.loads import insured_names
from tideline.session import scratch_path
from tideline.streaming.batches import file_stream
from tideline.sources.fixed_width import POLICY_LAYOUT, encode_records
from tideline.sources.tables import Tables

OUTBOX_COLUMNS = ["policy_number", "loaded_at", "record"]


def outbox_records(versions: DataFrame, names: DataFrame) -> DataFrame:
    """Encoded records of version rows (static or streaming), repeats included."""
    rows = versions.join(names, ["policy_number", "run_date"], "left") \
        .withColumn("record_type", F.lit(POLICY_LAYOUT.record_type))
    return rows.select("policy_number", "loaded_at", encode_records(rows, POLICY_LAYOUT).alias("record"))


def start_outbox_stream(spark: SparkSession, versions_path: str, parties_path: str, outbox_path: str,
                        checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream appending an encoded record per version row to the outbox."""
    schema = spark.read.parquet(versions_path).schema
    base = outbox_path.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The run dates of one micro-batch: a handful of days, however many rows.
        days = [r[0] for r in batch.select("run_date").distinct().collect()]
        parties = spark.read.parquet(parties_path)  # lists the files anew, those that landed since included
        names = insured_names(parties.where(F.col("run_date").isin(days)))
        outbox_records(batch, names).write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    writer = (file_stream(spark, versions_path, schema, files_per_trigger)
              .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def policy_outbox_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the outbox stream over the version feed and return the outbox rows."""
    t = Tables(spark, tables_dir)
    base = scratch_path(spark, "policy-outbox")
    outbox, checkpoint = f"{base}/outbox", f"{base}/checkpoint"
    start_outbox_stream(spark, t.path("policy_versions"), t.path("parties"), outbox, checkpoint).awaitTermination()
    return spark.read.parquet(outbox).select(*OUTBOX_COLUMNS)
