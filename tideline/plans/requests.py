"""Renewal requests: the landed request files loaded and reconciled, and answered with coverages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.sql import offered_by_lateral, register_sql_functions
from tideline.operators.latest import current_policies
from tideline.session import scratch_path
from tideline.sources.landing import append_landed_lines
from tideline.sources.tables import Tables


def reconcile_requests(headers: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per posting date the requests that the files' headers announce against those loaded."""
    announced = headers.groupBy("posting_date").agg(F.count("*").alias("files"), F.sum("record_count").alias("record_count"))
    found = loaded.groupBy("posting_date").agg(F.count("*").alias("loaded"))
    return announced.join(found, "posting_date", "left").na.fill(0, ["loaded"]) \
        .withColumn("balanced", F.col("record_count") == F.col("loaded"))


def renewal_request_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed renewal requests to a new request table and reconcile it with the files' headers."""
    t, target = Tables(spark, tables_dir), scratch_path(spark, "renewal-requests")
    append_landed_lines(t.renewal_requests, t.renewal_request_files, target)
    types = t.renewal_requests.withColumn("posting_date", F.current_date()).schema
    return reconcile_requests(t.renewal_request_files, spark.read.schema(types).parquet(target))


def offers(spark: SparkSession, requests: DataFrame, policy_versions: DataFrame, catalog: DataFrame,
           coverages: DataFrame) -> DataFrame:
    """The coverages that each requested active policy can carry from its expiration on, and whether it has them now.

    They are looked up with the SQL table function ``offered_coverages``, which
    stays registered for the session's own SQL, as do the scalar helpers.
    """
    register_sql_functions(spark)
    requested = requests.select(F.rtrim("policy_number").alias("policy_number")).distinct()
    policies = current_policies(policy_versions, ["status", "expiration", "state", "line", "company"]) \
        .where("status = 'A' and expiration is not null").join(requested, "policy_number", "left_semi")
    found = offered_by_lateral(spark, policies.withColumn("effective", F.col("expiration")), catalog, "renewal")
    held = coverages.select("policy_number", "run_date", F.col("cov_code").alias("code"), F.lit(True).alias("held")).distinct()
    return found.join(policies.select("policy_number", "run_date", F.col("expiration").alias("next_term")), "policy_number") \
        .join(held, ["policy_number", "run_date", "code"], "left") \
        .select("policy_number", "next_term", "code", F.coalesce("held", F.lit(False)).alias("held"))


def renewal_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the renewal requests with the coverages of each policy's next term."""
    t = Tables(spark, tables_dir)
    return offers(spark, t.renewal_requests, t.policy_versions, t.coverage_catalog, t.coverages)
