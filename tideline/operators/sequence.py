"""Dense sequence numbers in a global order without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task.  Here
the rows are range-partitioned on the order instead; each partition numbers
its rows locally (``monotonically_increasing_id`` after a sort within the
partition) and adds the count of all rows in earlier partitions.  The offset
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import materialize


def assign_sequence(df: DataFrame, order: Sequence[str], start: int = 1,
                    name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in ascending ``order``.

    ``order`` must be a total order (no two rows equal on it) for the numbers
    to be reproducible.  The ranged rows are materialized in the shared
    checkpoint folder, so the counts and the numbering read the same
    partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample whose rows depend on the input order, so
    # the ranged rows are written once and both uses below read the same
    # partitions; otherwise a recomputation could cut the ranges differently.
    ranged = materialize(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_local", F.monotonically_increasing_id()
                                     - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_part")
    seq = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(start)
    return out.withColumn(name, seq.cast("long")).drop("_part", "_local", "_offset")
