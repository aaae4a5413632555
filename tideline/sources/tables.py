"""Access to the warehouse tables held as one Parquet data set per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read.  Each lives at ``<base>/<name>.parquet``.
TABLE_NAMES = (
    "policy_lines", "policy_versions", "risk_units", "coverages", "parties",
    "claims", "billing_txn", "batch_headers", "status_events", "referrals",
    "agency_feed", "coverage_catalog", "tax_receivables", "renewal_requests", "renewal_request_files",
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; a store that can't be read is an error, not an absent table."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


class Tables:
    """Lazily opened tables under one base folder.

    ``Tables(spark, base).billing_txn`` is a plain ``spark.read.parquet`` so
    Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
