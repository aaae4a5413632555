"""Load reconciliation and data-quality checks, returned as rows.

A nightly load proves itself with counts: file against table, stage against
stage, day against previous day, and orphan rows that should not exist.
Each check here is an aggregate (partial on the map side), so it costs one
pass over its inputs however large they are, and its result is a handful of
rows that a person or a gate can read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numeric text: optional sign, digits with an optional fraction, or a fraction alone.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_number(text: Column) -> Column:
    """1 when ``text`` (trimmed) reads as a decimal number, else 0; NULL gives 1.

    Plain digits only: ``NaN``, ``1d`` and exponents, which a cast to double
    would accept, are not numbers here.
    """
    t = F.trim(text)
    return F.when(text.isNull(), F.lit(1)).when(t.rlike(NUMBER_TEXT), F.lit(1)).otherwise(F.lit(0))


def profile_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: valid, invalid and blank (NULL or spaces) counts, in one pass."""
    aggs = []
    for c in cols:
        blank = F.col(c).isNull() | (F.trim(F.col(c)) == "")
        valid = ~blank & F.trim(F.col(c)).rlike(NUMBER_TEXT)
        aggs += [F.count_if(valid).alias(f"{c}__valid"), F.count_if(~blank & ~valid).alias(f"{c}__invalid"),
                 F.count_if(blank).alias(f"{c}__blank")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"{c}__valid").alias("valid"),
                 F.col(f"{c}__invalid").alias("invalid"), F.col(f"{c}__blank").alias("blank"))
        for c in cols]))
    return wide.select(rows.alias("r")).select("r.*")


def reconcile_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per kind: rows expected (for example in the file) against rows loaded.

    ``pairs`` maps a record kind to (expected, loaded) frames.  Each side is
    one count; the result has one row per kind with the difference and
    whether they agree.
    """
    out = None
    for kind, (expected, loaded) in pairs.items():
        e = expected.agg(F.count(F.lit(1)).alias("expected"))
        l_ = loaded.agg(F.count(F.lit(1)).alias("loaded"))
        row = _pair_counts(kind, e, l_)
        out = row if out is None else out.unionByName(row)
    return out.withColumn("difference", F.col("loaded") - F.col("expected")) \
        .withColumn("balanced", F.col("difference") == 0)


def reconcile_grouped_counts(expected: DataFrame, loaded: DataFrame, by: Sequence[str],
                             expected_name: str = "expected", loaded_name: str = "loaded") -> DataFrame:
    """Per group of ``by``: rows expected against rows loaded, with the difference.

    Both sides are counted by a partial aggregate and the two count tables
    (one row per group each) are full-outer joined, so a group present on
    one side only shows a zero on the other.
    """
    by = list(by)
    e = expected.groupBy(*by).agg(F.count(F.lit(1)).alias(expected_name))
    l_ = loaded.groupBy(*by).agg(F.count(F.lit(1)).alias(loaded_name))
    j = e.join(l_, by, "full")
    out = j.select(*by, F.coalesce(F.col(expected_name), F.lit(0)).alias(expected_name),
                   F.coalesce(F.col(loaded_name), F.lit(0)).alias(loaded_name))
    return out.withColumn("difference", F.col(loaded_name) - F.col(expected_name)) \
        .withColumn("balanced", F.col("difference") == 0)


def _pair_counts(kind: str, expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Two one-row counts side by side, joined on a constant kind column."""
    e = expected.select(F.lit(kind).alias("kind"), "expected")
    l_ = loaded.select(F.lit(kind).alias("kind"), "loaded")
    return e.join(l_, "kind")


def detect_stale_load(counts: DataFrame, date_col: str, count_cols: Sequence[str],
                      alert: str = "alert") -> DataFrame:
    """Daily counts with ``alert`` true when every count equals the previous day's.

    ``counts`` holds one row per day (an aggregate), so the ordered window
    over it is bounded by the calendar.  The first day never alerts.
    """
    w = Window.orderBy(date_col)
    same = F.lit(True)
    for c in count_cols:
        same = same & (F.col(c) == F.lag(c).over(w))
    return counts.withColumn(alert, F.coalesce(same, F.lit(False)))


def check_integrity(checks: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named check with the number of offending rows; each should be zero.

    Every check is judged alone (signed counts are never summed, so two
    errors cannot cancel out).
    """
    out = None
    for name, df in checks.items():
        c = df.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("violations"))
        out = c if out is None else out.unionByName(c)
    return out.withColumn("passed", F.col("violations") == 0)


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key has no parent row; a NULL key counts as an orphan.

    The parent side is reduced to distinct keys before the anti join.
    """
    keys = list(keys)
    return child.join(parent.select(*keys).distinct(), keys, "left_anti")


def reconcile_stages(stages: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Per stage: row count and distinct ``key`` count, in stage order.

    Each stage is counted by its own aggregate.  Stages derived from one
    another can be counted in a single pass instead by tagging rows with
    the stages they reach; this generic form suits independent tables.
    """
    out = None
    for order, (name, df) in enumerate(stages.items()):
        c = df.agg(F.lit(order).alias("stage_no"), F.lit(name).alias("stage"),
                   F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(key)).alias("key_count"))
        out = c if out is None else out.unionByName(c)
    return out
