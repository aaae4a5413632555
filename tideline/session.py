"""Spark session settings and shared-folder helpers.

Jobs never assume a machine-local folder: anything written to cut lineage or
to stage state goes under the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Only a local session without that setting
gets a folder of our own choice.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for timestamps without zone, adaptive
# execution to size shuffles and split skewed joins at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Sizing for large inputs.  Shuffles start wide and adaptive execution merges
# them down to about 256 MB each by size rather than by core count, so a
# partition fits an executor's memory at any scale; input splits are read in
# 256 MB slices; a skewed join or rebalance partition over 5 times the median
# (and over 512 MB) is split; large joins get runtime bloom filters so the
# probe side is cut before it is shuffled.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tideline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, cluster: bool | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``cluster`` adds the large-input sizing (``CLUSTER_CONF``); by default it
    applies when no local master is given.  An explicit ``shuffle_partitions``
    always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if cluster if cluster is not None else not (master or "").startswith("local"):
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    This is the folder that ``spark.checkpoint.dir`` names.  Only a session with
    a local master may leave it unset and gets a fresh temporary folder; on a
    cluster the executors could not see such a folder, so the call fails.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = context.getCheckpointDir() or tempfile.mkdtemp(prefix="tideline-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Cuts the lineage: every later use reads the same rows, so numbers or
    samples drawn while computing ``df`` cannot differ between two uses or
    after a retried task.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system form of ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
