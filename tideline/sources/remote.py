"""Reading one batch of a table held in another database, over JDBC.

The billing system keeps its transaction feed in its own database.  A batch
is read in parallel: the key range is cut into ``partitions`` slices, each
read by its own task, and the batch filter is pushed into every slice's
query, so only that batch's rows cross the network.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_remote_batch(spark: SparkSession, url: str, table: str, batch_col: str, batch_no: int,
                      key_col: str, key_bounds: tuple[int, int], partitions: int,
                      properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of ``table`` whose ``batch_col`` equals ``batch_no``, read by range slices of ``key_col``.

    ``key_bounds`` (lowest, highest key) only set the slice edges; rows
    outside them are still read by the first and last slices.  Connection
    settings (driver class, user, password from the caller's secret store)
    come in ``properties``.
    """
    low, high = key_bounds
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", key_col).option("lowerBound", str(low))
              .option("upperBound", str(high)).option("numPartitions", str(partitions))
              .option("pushDownPredicate", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().where(F.col(batch_col) == F.lit(batch_no))
