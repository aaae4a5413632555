"""Table changes as functions from the old table to the new one.

Parquet tables are not updated in place: each operator returns the changed
table, and the caller writes it as a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATE_MODES = ("null", "keep", "coalesce")


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns on the rows matching ``cond``; other rows keep their values."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()})


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str],
                mode: str = "keep") -> DataFrame:
    """A correlated update of ``cols`` of ``target`` from ``source`` matched on ``keys``.

    ``null``: a target row without a source row gets NULL (a plain correlated
    update); ``keep``: it keeps its value (an update guarded by EXISTS);
    ``coalesce``: NULL source values keep the old value too.  A key with two
    source rows fails the job when it is evaluated, as a scalar subquery would.
    """
    if mode not in UPDATE_MODES:
        raise ValueError(f"mode must be one of {UPDATE_MODES}")
    keys, cols = list(keys), list(cols)
    src = source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_matches"),
        *[F.first(c, ignorenulls=False).alias(f"_new_{c}") for c in cols])
    j = target.join(src, keys, "left")
    checked = F.when(F.col("_matches") > 1,
                     F.raise_error(F.lit("update source holds several rows for one key")))
    out = j.withColumn("_check", checked)
    matched = F.col("_matches").isNotNull()
    for c in cols:
        new = F.col(f"_new_{c}")
        if mode == "null":
            value = F.when(matched, new)
        elif mode == "keep":
            value = F.when(matched, new).otherwise(F.col(c))
        else:
            value = F.coalesce(new, F.col(c))
        out = out.withColumn(c, value)
    return out.where(F.col("_check").isNull()).select(*target.columns)


def append_new(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` whose keys are not in ``target`` (to be appended to it)."""
    return rows.join(target.select(*keys).distinct(), list(keys), "left_anti")
