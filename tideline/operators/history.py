"""Versioned history: change detection, type-2 dimensions, key registries,
retention and upserts, each as a function from the old table to the new.

Parquet tables are immutable, so every operator returns the next version of
a table and the caller writes it to a new path.  Windows here are
partitioned by the business key and hold one row per run date of that key,
so their size is bounded by the calendar, not by the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.latest import scalar
from tideline.operators.relational import groups_having
from tideline.operators.sequence import assign_sequence

# The open end of a type-2 version.
OPEN_END = dt.date(2100, 12, 31)


def any_changed(tracked: Sequence[str], prefix: str) -> Column:
    """True when any tracked column differs, NULL-safe, from its ``prefix`` copy."""
    diff = F.lit(False)
    for c in tracked:
        diff = diff | ~F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return diff


def detect_changes(incoming: DataFrame, current: DataFrame, key: Sequence[str],
                   tracked: Sequence[str], action: str = "action") -> DataFrame:
    """``incoming`` with ``action``: I for a new or changed row, U for an unchanged one.

    Columns are compared one by one and NULL equals NULL (no concatenated
    change key, so ``ab|c`` never equals ``a|bc``).  ``current`` holds at most
    one row per key.
    """
    key, tracked = list(key), list(tracked)
    cur = current.select(*key, *[F.col(c).alias(f"_cur_{c}") for c in tracked], F.lit(True).alias("_known"))
    j = incoming.join(cur, key, "left")
    flag = F.when(F.col("_known").isNull() | any_changed(tracked, "_cur_"), "I").otherwise("U")
    return j.withColumn(action, flag).drop("_known", *[f"_cur_{c}" for c in tracked])


def detect_snapshot_changes(snapshots: DataFrame, key: Sequence[str], date_col: str,
                            tracked: Sequence[str], action: str = "action") -> DataFrame:
    """Each snapshot with ``action`` against the same key's previous snapshot.

    ``snapshots`` holds one row per key and date.  The first snapshot of a
    key is I.
    """
    key, tracked = list(key), list(tracked)
    w = Window.partitionBy(*key).orderBy(date_col)
    prev = snapshots.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
                            F.lag(date_col).over(w).isNull().alias("_first"))
    return (prev.withColumn(action, F.when(F.col("_first") | any_changed(tracked, "_prev_"), "I").otherwise("U"))
            .drop("_first", *[f"_prev_{c}" for c in tracked]))


def scd2_build(snapshots: DataFrame, key: Sequence[str], date_col: str, tracked: Sequence[str],
               carry: Sequence[str] = (), version_col: str = "version_id",
               open_end: dt.date = OPEN_END) -> DataFrame:
    """A type-2 dimension from a full snapshot history.

    A version opens the day after each snapshot whose tracked columns differ
    from the previous one; the next opening closes it on its own snapshot
    date; the open version ends at ``open_end`` and is current.  Changes in
    ``carry`` columns alone open nothing.  Versions are numbered in (key,
    valid_from) order without a single-task window.
    """
    key, tracked, carry = list(key), list(tracked), list(carry)
    opens = detect_snapshot_changes(snapshots, key, date_col, tracked).where(F.col("action") == "I")
    w = Window.partitionBy(*key).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    versions = opens.select(*key, *tracked, *carry,
                            F.date_add(date_col, 1).alias("valid_from"),
                            F.coalesce(nxt, F.lit(open_end)).alias("valid_to"),
                            nxt.isNull().alias("is_current"))
    numbered = assign_sequence(versions, [*key, "valid_from"], start=1, name=version_col)
    return numbered.select(version_col, *key, *tracked, *carry, "valid_from", "valid_to", "is_current")


def scd2_insert(dimension: DataFrame, snapshot: DataFrame, key: Sequence[str], date_col: str,
                tracked: Sequence[str], carry: Sequence[str] = (), version_col: str = "version_id",
                open_end: dt.date = OPEN_END) -> DataFrame:
    """Insert one snapshot's new and changed keys as open versions, insert-only.

    The replaced version loses its current flag but keeps its open end, as
    an insert-only nightly load leaves it; :func:`scd2_close_retired` then
    ends it.  New versions are numbered after the dimension's highest id.
    """
    key, tracked, carry = list(key), list(tracked), list(carry)
    cur = dimension.where(F.col("is_current"))
    changed = detect_changes(snapshot, cur, key, tracked).where(F.col("action") == "I")
    new = changed.select(*key, *tracked, *carry, F.date_add(date_col, 1).alias("valid_from"),
                         F.lit(open_end).alias("valid_to"), F.lit(True).alias("is_current"))
    top = scalar(dimension.agg(F.max(version_col).alias("top")), "top") or 0
    new = assign_sequence(new, key, start=top + 1, name=version_col)
    replaced = new.select(*key, F.lit(True).alias("_replaced"))
    old = dimension.join(replaced, key, "left").withColumn(
        "is_current", F.col("is_current") & F.col("_replaced").isNull()).drop("_replaced")
    cols = dimension.columns
    return old.select(*cols).unionByName(new.select(*cols))


def scd2_close_retired(dimension: DataFrame, key: Sequence[str], tracked: Sequence[str] = (),
                       open_end: dt.date = OPEN_END) -> DataFrame:
    """End non-current versions still open the day before the current version starts.

    Adds ``retired`` (this run closed the row) and ``load_key``, rebuilt for
    current rows from the key, the tracked columns and the start date,
    joined with ``|`` so that values cannot run into each other.
    """
    key, tracked = list(key), list(tracked)
    w = Window.partitionBy(*key)
    d = dimension.withColumn("_cur_start", F.max(F.when(F.col("is_current"), F.col("valid_from"))).over(w))
    retire = ~F.col("is_current") & (F.col("valid_to") == F.lit(open_end)) & F.col("_cur_start").isNotNull()
    load_key = F.concat_ws("|", *key, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in tracked],
                           F.date_format("valid_from", "yyyyMMdd"))
    return (d.withColumn("retired", F.coalesce(retire, F.lit(False)))
            .withColumn("valid_to", F.when(F.col("retired"), F.date_sub("_cur_start", 1))
                        .otherwise(F.col("valid_to")))
            .withColumn("load_key", F.when(F.col("is_current"), load_key))
            .drop("_cur_start"))


def scd2_apply(dimension: DataFrame, snapshot: DataFrame, key: Sequence[str], date_col: str,
               tracked: Sequence[str], carry: Sequence[str] = (), version_col: str = "version_id",
               open_end: dt.date = OPEN_END) -> DataFrame:
    """Apply one snapshot: close each changed current version at the snapshot date
    and open the next at the following day.  Unchanged keys keep their version."""
    inserted = scd2_insert(dimension, snapshot, key, date_col, tracked, carry, version_col, open_end)
    return scd2_close_retired(inserted, key, tracked, open_end).drop("retired", "load_key")


def scd2_repair_current(history: DataFrame, key: Sequence[str], version_col: str,
                        date_col: str) -> DataFrame:
    """Keys with several current rows: how many, the lowest version to close and when.

    The close date is the newest current ``date_col`` minus one day.  One
    partial aggregate per key.
    """
    key = list(key)
    return groups_having(history.where(F.col("is_current")), key,
                         [F.countDistinct(version_col).alias("current_versions"),
                          F.min(version_col).alias(f"closed_{version_col}"),
                          F.date_sub(F.max(date_col), 1).alias("close_date")], F.col("current_versions") > 1)


def register_keys(rows: DataFrame, registry: DataFrame | None, natural_key: Sequence[str],
                  key_col: str = "key_id", null_safe: bool = False) -> DataFrame:
    """New registry rows: natural keys not yet registered, numbered after its maximum.

    Numbers follow the natural-key order, so a rerun gives the same keys.
    ``null_safe`` lets a NULL part of the key match a registered NULL (a
    plain equality never does, so such rows would be keyed again).
    """
    natural_key = list(natural_key)
    unseen = rows.select(*natural_key).distinct()
    top = 0
    if registry is not None:
        reg = registry.select(*[F.col(c).alias(f"_reg_{c}") for c in natural_key])
        cond = None
        for c in natural_key:
            eq = F.col(c).eqNullSafe(F.col(f"_reg_{c}")) if null_safe else F.col(c) == F.col(f"_reg_{c}")
            cond = eq if cond is None else cond & eq
        unseen = unseen.join(reg, cond, "left_anti")
        top = scalar(registry.agg(F.max(key_col).alias("top")), "top") or 0
    return assign_sequence(unseen, natural_key, start=top + 1, name=key_col).select(*natural_key, key_col)


def apply_retention(df: DataFrame, ts: str, days: int, as_of: dt.date | None = None) -> DataFrame:
    """Rows on or after (newest day - ``days``), or (``as_of`` - ``days``) when given.

    The cut-off is one value and enters the filter as a literal, so a table
    partitioned or sorted by ``ts`` skips whole files.
    """
    if as_of is None:
        newest = scalar(df.agg(F.max(ts).alias("m")), "m")
        if newest is None:
            return df.limit(0)
        as_of = newest.date() if isinstance(newest, dt.datetime) else newest
    cutoff = F.lit(as_of - dt.timedelta(days=days))
    if df.schema[ts].dataType.typeName().startswith("timestamp"):
        cutoff = cutoff.cast(df.schema[ts].dataType)
    return df.where(F.col(ts) >= cutoff)


def merge_upsert(target: DataFrame, source: DataFrame, on: Sequence[str],
                 update: Mapping[str, Column], insert: Mapping[str, Column] | None = None,
                 origin: str = "origin") -> DataFrame:
    """``MERGE``: one full outer join on ``on`` and one projection.

    Rules read the target row as ``t_<col>`` and the source row as
    ``s_<col>``.  A matched row takes ``update`` (columns it does not name
    keep the target value); a source-only row takes ``insert`` (default: the
    source value); a target-only row is kept.  ``origin`` says U, I or K.
    Keys match NULL-safely.  A key held by two source rows fails the job
    when evaluated, as the statement would: the source is reduced to one row
    per key with a count first, a partial aggregate.
    """
    on = list(on)
    insert = dict(insert or {})
    cols = list(target.columns)
    rest = [c for c in source.columns if c not in on]
    src = source.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in rest])
    src = src.withColumn("_check", F.when(F.col("_n") > 1, F.raise_error(
        F.lit("merge source holds several rows for one key"))))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_t"))
    s = src.where(F.col("_check").isNull()).select(*[F.col(c).alias(f"s_{c}") for c in on + rest],
                                                   F.lit(True).alias("_s"))
    cond = None
    for k in on:
        eq = F.col(f"t_{k}").eqNullSafe(F.col(f"s_{k}"))
        cond = eq if cond is None else cond & eq
    j = t.join(s, cond, "full")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    source_only = F.col("_t").isNull()
    out = []
    for c in cols:
        if c in on:
            value = F.coalesce(F.col(f"t_{c}"), F.col(f"s_{c}"))
        else:
            upd = update.get(c, F.col(f"t_{c}"))
            ins = insert.get(c, F.col(f"s_{c}") if c in rest else F.lit(None))
            value = F.when(matched, upd).when(source_only, ins).otherwise(F.col(f"t_{c}"))
        out.append(value.cast(target.schema[c].dataType).alias(c))
    tag = F.when(matched, "U").when(source_only, "I").otherwise("K").alias(origin)
    return j.select(*out, tag)
