"""Relational building blocks: projections, decision tables, special joins,
set operations and per-group picks.

Each function takes and returns DataFrames (or builds a Column), so a job
that uses them is still one Catalyst plan.  Where a textbook formulation
would shuffle a hot key into one task, pair every row with every other or
broadcast something that grows with the data, the docstring says what is
done instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.operators.latest import scalar


def _col(value: Any) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


# ---------------------------------------------------------------- projections

def project_conform(df: DataFrame, schema: StructType, mapping: Mapping[str, Any] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: rename, default, truncate and cast.

    ``mapping`` gives, per target column, a source column name, a Column or a
    constant; a target column missing from it is taken from the column of the
    same name, or NULL when there is none.  Strings are cut to the target's
    ``maxLength`` metadata when present (a fixed-width target column).
    """
    mapping = dict(mapping or {})
    out = []
    for field in schema.fields:
        if field.name in mapping:
            src = mapping[field.name]
            expr = F.col(src) if isinstance(src, str) and src in df.columns else _col(src)
        elif field.name in df.columns:
            expr = F.col(field.name)
        else:
            expr = F.lit(None)
        width = field.metadata.get("maxLength") if field.metadata else None
        if width:
            expr = F.substring(expr.cast("string"), 1, int(width))
        out.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*out)


def decision_table(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """First matching rule wins; a rule whose condition is NULL does not match."""
    expr = None
    for cond, value in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, _col(value)) if expr is None else expr.when(c, _col(value))
    if expr is None:
        return _col(default)
    return expr.otherwise(_col(default))


def recode_values(col: Column | str, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """``DECODE``: map values through ``mapping``; a ``None`` key matches NULL.

    Unlisted values give ``default`` (itself possibly a Column, for ``NVL``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return decision_table([(c.eqNullSafe(F.lit(k)), v) for k, v in mapping.items()], default)


def latest_batch(df: DataFrame, run_col: str, ok: Column | None = None) -> DataFrame:
    """Rows of the newest run (or of the newest run among rows passing ``ok``).

    The newest value is one row; it is fetched once and enters the filter as
    a literal, so Parquet min/max statistics and partition pruning skip
    older runs.
    """
    src = df if ok is None else df.where(ok)
    newest = scalar(src.agg(F.max(run_col).alias("_m")), "_m")
    if newest is None:
        return df.limit(0)
    return df.where(F.col(run_col) == F.lit(newest))


def since_high_water(source: DataFrame, target: DataFrame, col: str,
                     by: Sequence[str] | None = None, target_col: str | None = None) -> DataFrame:
    """Rows of ``source`` strictly newer than ``target``'s maximum of ``col``.

    With ``by`` the mark is kept per group (one row per group, joined on the
    group keys); a group absent from the target keeps all its rows.  An empty
    target keeps everything.
    """
    tcol = target_col or col
    if not by:
        mark = scalar(target.agg(F.max(tcol).alias("_m")), "_m")
        return source if mark is None else source.where(F.col(col) > F.lit(mark))
    by = list(by)
    marks = target.groupBy(*by).agg(F.max(tcol).alias("_mark"))
    j = source.join(marks, by, "left")
    return j.where(F.col("_mark").isNull() | (F.col(col) > F.col("_mark"))).drop("_mark")


def split_to_rows(df: DataFrame, col: str, delimiter: str, keep: Sequence[str],
                  piece: str = "piece", number: str = "piece_no") -> DataFrame:
    """One row per trimmed, non-empty piece of ``col`` split on the regex ``delimiter``.

    Pieces are numbered from 1 in text order after the empty ones are
    dropped.  A NULL text gives no rows.
    """
    pieces = F.filter(F.transform(F.split(F.col(col), delimiter), lambda x: F.trim(x)), lambda x: x != "")
    keep = list(keep)
    return (df.where(F.col(col).isNotNull())
            .select(*keep, F.posexplode(pieces).alias("_pos", piece))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias(number), piece))


def classify_keywords(col: Column | str, keywords: Sequence[str], default: Any = None) -> Column:
    """The keyword whose first occurrence in ``col`` is leftmost, upper-cased.

    Matching is case-sensitive.  On a tie (one keyword a prefix of another at
    the same place) the longer keyword wins.  No match gives ``default``.
    """
    c = F.col(col) if isinstance(col, str) else col
    hits = [F.when(F.instr(c, k) > 0,
                   F.struct(F.instr(c, k).alias("pos"), F.lit(-len(k)).alias("neg_len"),
                            F.lit(k.upper()).alias("kw")))
            for k in keywords]
    if not hits:
        return _col(default)
    best = F.least(*hits) if len(hits) > 1 else hits[0]
    return F.coalesce(best["kw"], _col(default))


# ---------------------------------------------------------------------- joins

def join_not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """SQL ``left_key NOT IN (SELECT right_key FROM right)``.

    Three-valued logic: one NULL on the right empties the result, and a NULL
    on the left is dropped unless the right side is empty.  Spark plans a
    multi-row ``NOT IN`` as a nested-loop join unless the subquery fits a
    broadcast; here it is a hash anti join plus one two-value aggregate of
    the right side fetched to the driver.
    """
    rk = right_key or left_key
    stats = right.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(rk).isNull()).alias("nulls")).first()
    if stats["n"] == 0:
        return left
    if stats["nulls"] > 0:
        return left.limit(0)
    keys = right.select(F.col(rk).alias("_nk")).distinct()
    return (left.where(F.col(left_key).isNotNull())
            .join(keys, F.col(left_key) == F.col("_nk"), "left_anti"))


def join_interval(points: DataFrame, ranges: DataFrame, keys: Sequence[str], point_col: str,
                  start_col: str, end_col: str | None, how: str = "inner",
                  extra: Column | None = None) -> DataFrame:
    """Join each point to the ranges of the same key whose inclusive bounds hold it.

    The equality on ``keys`` is the hash-join key and the bounds are a
    residual condition, so a point meets only its own key's ranges.  A NULL
    end means open-ended.  ``how`` is ``inner`` or ``left``.
    """
    keys = list(keys)
    r = ranges.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                      *[F.col(c) for c in ranges.columns if c not in keys])
    cond = [F.col(k) == F.col(f"_r_{k}") for k in keys]
    inside = F.col(point_col) >= F.col(start_col)
    if end_col:
        inside = inside & (F.col(end_col).isNull() | (F.col(point_col) <= F.col(end_col)))
    full = cond[0]
    for c in cond[1:]:
        full = full & c
    full = full & inside
    if extra is not None:
        full = full & extra
    return points.join(r, full, how).drop(*[f"_r_{k}" for k in keys])


def join_scalar(df: DataFrame, aggregate: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Attach an aggregate: a one-row aggregate to every row, or a grouped one by ``keys``.

    A one-row aggregate is read once and attached as literals (no join at
    all).  A grouped aggregate is checked to hold one row per key, as a
    correlated scalar subquery would, and left-joined.
    """
    if not keys:
        rows = aggregate.limit(2).collect()
        if len(rows) > 1:
            raise ValueError("a scalar aggregate must have one row")
        values = rows[0].asDict() if rows else {c: None for c in aggregate.columns}
        return df.withColumns({c: F.lit(v).cast(aggregate.schema[c].dataType) for c, v in values.items()})
    keys = list(keys)
    counted = aggregate.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    checked = counted.withColumn("_check", F.when(
        F.col("_n") > 1, F.raise_error(F.lit("scalar subquery returned several rows for one key"))))
    return df.join(checked.where(F.col("_check").isNull()).drop("_n", "_check"), keys, "left")


def translate_codes(df: DataFrame, crosswalk: DataFrame, on: Mapping[str, str], value: str,
                    alias: str, default_key: Mapping[str, Any] | None = None,
                    missing: str = "null") -> DataFrame:
    """Map codes through a lookup table.

    ``on`` pairs input columns with crosswalk columns; ``default_key`` gives
    constants used for input NULLs.  A miss is NULL (``missing="null"``), or
    adds a boolean ``<alias>_missing`` column (``missing="flag"``), or fails
    the job (``missing="error"``).  Crosswalks are code lists, far smaller
    than the facts; Spark broadcasts them when their size allows.
    """
    default_key = dict(default_key or {})
    cw = crosswalk.select(*[F.col(c).alias(f"_x_{c}") for c in on.values()], F.col(value).alias(alias),
                          F.lit(True).alias("_x_hit"))
    cond = None
    for src, dst in on.items():
        left = F.coalesce(F.col(src), _col(default_key[src])) if src in default_key else F.col(src)
        c = left == F.col(f"_x_{dst}")
        cond = c if cond is None else cond & c
    j = df.join(cw, cond, "left")
    hit = F.col("_x_hit").isNotNull()
    if missing == "flag":
        j = j.withColumn(f"{alias}_missing", ~hit)
    elif missing == "error":
        j = j.withColumn("_x_check", F.when(~hit, F.raise_error(F.lit(f"no crosswalk entry for {alias}"))))
        j = j.where(F.col("_x_check").isNull()).drop("_x_check")
    return j.drop("_x_hit", *[f"_x_{c}" for c in on.values()])


def join_fallback(df: DataFrame, selector: Column, sources: Mapping[str, DataFrame], key: str,
                  fields: Sequence[str], fallback: str) -> DataFrame:
    """Pick a related row by a selector, falling back field by field.

    ``sources`` maps a selector value (for example a bill-to code) to a frame
    keyed by ``key`` that carries ``fields``; ``fallback`` names the source
    used where the selected source has no row or a NULL field.  Each source
    is one left join on ``key``; ``chosen_source`` says which source gave
    the first field.
    """
    fields = list(fields)
    out = df.withColumn("_sel", selector)
    for tag, src in sources.items():
        out = out.join(src.select(F.col(key), *[F.col(f).alias(f"_{tag}_{f}") for f in fields]), key, "left")
    picked = {}
    for f in fields:
        chosen = decision_table([(F.col("_sel") == F.lit(tag), F.col(f"_{tag}_{f}"))
                                 for tag in sources if tag != fallback])
        picked[f] = F.coalesce(chosen, F.col(f"_{fallback}_{f}"))
    first = fields[0]
    picked["chosen_source"] = F.when(
        decision_table([(F.col("_sel") == F.lit(tag), F.col(f"_{tag}_{first}"))
                        for tag in sources if tag != fallback]).isNotNull(), F.col("_sel")
    ).otherwise(F.lit(fallback))
    drop = ["_sel"] + [f"_{tag}_{f}" for tag in sources for f in fields]
    return out.withColumns(picked).drop(*drop)


def join_wildcard(df: DataFrame, rules: DataFrame, key: str, wildcard: str,
                  other_keys: Sequence[str]) -> DataFrame:
    """Join to rules that name the row's own ``key`` value or the ``wildcard``.

    Written as the union of two equi-joins (exact value on ``key`` and
    ``other_keys``; wildcard rules on ``other_keys`` alone), so no join needs
    an ``OR`` condition.  At least one other key is required, which keeps
    the wildcard branch a hash join rather than a product.  A row matching
    both an exact and a wildcard rule gets both.
    """
    other_keys = list(other_keys)
    if not other_keys:
        raise ValueError("join_wildcard needs at least one key besides the wildcard column")
    exact = df.join(rules.where(F.col(key) != F.lit(wildcard)), [key, *other_keys])
    wild = df.join(rules.where(F.col(key) == F.lit(wildcard)).drop(key), other_keys)
    return exact.unionByName(wild.select(*exact.columns))


def match_waterfall(keys: DataFrame, candidates: Sequence[DataFrame], key: str, match: str,
                    pass_names: Sequence[str]) -> DataFrame:
    """Link every row of ``keys`` through ordered passes; each sees only rows still unmatched.

    ``candidates[i]`` holds the (``key``, ``match``) pairs pass ``i`` finds.
    The first pass that finds anything for a key wins, and within a pass the
    smallest ``match``.  Rather than anti-joining every later pass against
    the earlier ones (a plan that grows with the number of passes), all
    candidates are unioned with their pass rank and reduced by
    ``min(struct(rank, match))`` per key, a partial aggregate.  Keys no pass
    matches keep NULLs.
    """
    tagged = None
    for rank, cand in enumerate(candidates):
        c = cand.select(F.col(key), F.struct(F.lit(rank).alias("rank"), F.col(match).alias("m")).alias("_c"))
        tagged = c if tagged is None else tagged.unionByName(c)
    best = tagged.groupBy(key).agg(F.min("_c").alias("_best"))
    names = F.array(*[F.lit(n) for n in pass_names])
    return (keys.select(key).distinct().join(best, key, "left")
            .select(key, F.col("_best.m").alias(match),
                    F.when(F.col("_best").isNotNull(), names[F.col("_best.rank")]).alias("link_pass")))


# ----------------------------------------------------- aggregates and windows

def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION``: frames stacked by column name, duplicates removed."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``MINUS``: distinct rows of ``a`` not in ``b`` (NULLs compare equal)."""
    return a.subtract(b.select(*a.columns))


def groups_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], cond: Column) -> DataFrame:
    """Groups of ``keys`` with their aggregates, kept where ``cond`` holds."""
    return df.groupBy(*keys).agg(*aggs).where(cond)


def event_milestones(events: DataFrame, key: str, ts: str, conditions: Mapping[str, Column]) -> DataFrame:
    """Per key, the first event time overall (``first_event``) and under each condition.

    One partial aggregate: ``min(when(condition, ts))`` per named condition.
    """
    return events.groupBy(key).agg(
        F.min(ts).alias("first_event"),
        *[F.min(F.when(cond, F.col(ts))).alias(name) for name, cond in conditions.items()])


def lag_intervals(events: DataFrame, key: str, ts: str, order: Sequence[str] = (),
                  carry: Sequence[str] = ()) -> DataFrame:
    """Each event with its key's preceding event: ``prev_<ts>`` and ``prev_<carry>``.

    The window is partitioned by ``key`` (one policy's history never leaks
    into the next) and ordered by ``ts`` then ``order``.
    """
    w = Window.partitionBy(key).orderBy(ts, *order)
    return events.select("*", F.lag(ts).over(w).alias(f"prev_{ts}"),
                         *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])


def number_within_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                        name: str = "row_no") -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order`` (make it a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def pick_per_group(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` is their group's greatest; ties all survive.

    The per-group maximum is a partial aggregate, and the rows are kept by a
    semi join on (keys, ``order_col``), so a hot group is never gathered into
    one window partition.
    """
    keys = list(keys)
    top = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return df.join(top, keys + [order_col], "left_semi")
