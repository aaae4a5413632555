"""Pick rows per key by an ordering, as aggregations rather than windows.

A window partitioned by a key sends every row of that key to one task.  One
policy can hold a large share of a feed (a commercial fleet), so "the newest
row per policy" is written as ``max(struct(order..., payload...))``: Spark
computes it with a partial aggregate on the map side, so a hot key reaches the
shuffle as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(value: str | Sequence[str]) -> list[str]:
    return [value] if isinstance(value, str) else list(value)


def _pick(df: DataFrame, keys, order, cols, agg) -> DataFrame:
    keys = _as_list(keys)
    order = _as_list(order)
    if cols is None:
        cols = [c for c in df.columns if c not in keys and c not in order]
    payload = [c for c in _as_list(cols) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload])
    out = df.groupBy(*keys).agg(agg(packed).alias("_picked"))
    return out.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in order + payload])


def latest_row(df: DataFrame, keys, order, cols=None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Rows tied on the whole ordering are assumed to be copies (break ties by
    adding a unique column to ``order``).  ``cols`` limits the carried columns.
    """
    return _pick(df, keys, order, cols, F.max)


def earliest_row(df: DataFrame, keys, order, cols=None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest."""
    return _pick(df, keys, order, cols, F.min)


def latest_with_ties(df: DataFrame, keys, order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals its key's maximum; ties all survive.

    The per-key maximum is a partially aggregated ``max``; the rows are then
    kept by a semi join on (keys, order_col), which spreads a hot key over its
    order values and which adaptive execution can split further.
    """
    keys = _as_list(keys)
    top = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return df.join(top, keys + [order_col], "left_semi")


def current_policies(policy_versions: DataFrame, cols=None) -> DataFrame:
    """Each policy's current row.

    Among a policy's rows with ``is_current`` true, the one with the latest
    ``run_date`` and then the highest ``version_id``.  Several rows flagged
    current is a known defect of the feed; this picks one deterministically.
    """
    rows = policy_versions.where(F.col("is_current"))
    return latest_row(rows, "policy_number", ["run_date", "version_id"], cols)


def null_safe_in(col: Column, values: Sequence[str]) -> Column:
    """``col IN values`` that yields false, not NULL, for a NULL ``col``."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def scalar(df: DataFrame, column: str):
    """The single value of a one-row aggregate, fetched to the driver.

    Used for cut-offs and high-water marks: one value, however large the
    table, which then enters later plans as a literal.
    """
    rows = df.select(column).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row for {column}, got {len(rows)}")
    return rows[0][0]
