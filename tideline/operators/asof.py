"""As-of joins: attach to each probe the newest history row before its date.

The probes are first reduced to their distinct (key, date) pairs, a partial
aggregate.  Those pairs and the history rows are unioned and a running
``last(ignorenulls)`` over each key's rows in date order resolves every
pair, so no probe is paired with every history row of its key.  On equal
dates pairs sort before history rows for a strict "before", after them for
"on or before".  The resolved pairs are joined back to the probes on (key,
date).

Reducing the probes first matters when they are facts: a policy holding a
tenth of the billing feed would otherwise put a tenth of the feed into one
window partition.  After the reduction a key's window holds one row per
distinct date plus its history, bounded by the calendar, and the join back
spreads a hot key over its dates, where adaptive execution can split it
further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(probes: DataFrame, history: DataFrame, key: str, probe_date: str, hist_date: str,
              carry: Sequence[str], tie_order: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """``probes`` with the ``carry`` columns of the newest ``history`` row of the same key.

    The newest row is the one with the greatest (``hist_date``, ``tie_order``)
    whose date is before (``strict``) or on ``probe_date``.  Probes with a NULL
    date, or with no such row, get NULLs.  Every probe row is kept, repeats
    included.
    """
    carry = list(carry)
    tie_order = list(tie_order)
    probe_rank = 0 if strict else 2
    value_type = history.select(F.struct(*carry)).schema[0].dataType
    pairs = (probes.select(F.col(key).alias("_k"), F.col(probe_date).alias("_d"))
             .where(F.col("_k").isNotNull() & F.col("_d").isNotNull()).distinct())
    p = pairs.select("_k", "_d", F.lit(probe_rank).alias("_kind"),
                     *[F.lit(None).cast(history.schema[c].dataType).alias(f"_t{i}")
                       for i, c in enumerate(tie_order)],
                     F.lit(None).cast(value_type).alias("_v"))
    h = history.select(F.col(key).alias("_k"), F.col(hist_date).alias("_d"), F.lit(1).alias("_kind"),
                       *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tie_order)],
                       F.struct(*carry).alias("_v"))
    w = (Window.partitionBy("_k")
         .orderBy("_d", "_kind", *[f"_t{i}" for i in range(len(tie_order))])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = (p.unionByName(h).withColumn("_last", F.last("_v", ignorenulls=True).over(w))
                .where(F.col("_kind") == probe_rank)
                .select(F.col("_k").alias("_rk"), F.col("_d").alias("_rd"), "_last"))
    j = probes.join(resolved, (F.col(key) == F.col("_rk")) & (F.col(probe_date) == F.col("_rd")), "left")
    return j.select(*probes.columns, *[F.col("_last")[c].alias(c) for c in carry])
