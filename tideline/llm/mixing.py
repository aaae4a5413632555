"""Mixing sources to target weights by entropy balancing.

Each document gets a rate: how often the mix takes it.  Among all rates that
give every group of documents its target number of words, entropy balancing
takes those closest to 1, where closeness is relative entropy counted per word.
They are exponentials of multipliers, one for each group, which solve a convex
dual problem.  Every document is in one group of a margin (a column such as the
source), so the dual's second derivatives within a margin are a diagonal and
one grouped sum gives all of its Newton steps, however many groups there are.

Rates are then rounded to whole copies.  Documents of equal size can stand for
each other, so a group is rounded size by size, the largest first, and each size
makes up for what the larger ones took too much or too little.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.arrow import read_table
from tideline.operators.sequence import assign_sequence
from tideline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def shared_targets(sources: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``: its part of ``share`` times all sizes.

    Sources in code point order, NULL last, weigh ``weights``, repeating.  No
    target exceeds ``limit`` times its source; the others share the excess by
    weight.  So there is one level that all targets below their limit reach in
    proportion to their weights.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    rows = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)) \
        .withColumn("_full", F.col("source_size") * F.lit(float(limit)))
    by_need, everywhere = Window.orderBy(F.col("_full") / F.col("_weight"), "source"), Window.partitionBy()
    full_before = F.coalesce(F.sum("_full").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everywhere) * F.lit(float(share))
    # The level if the sources before this one are full: greatest where that is so.
    rows = rows.withColumn("_level", (total - full_before) / weight_left)
    level = F.max("_level").over(everywhere)
    return rows.withColumn("target", F.least("_full", level * F.col("_weight"))).drop("_weight", "_full", "_level")


#: Newton steps in one job.
STEPS = 6


def balanced_rates(cells: DataFrame, margins: Sequence[str], limit: float, precision: float = 1e-9,
                   jobs: int = 12) -> DataFrame:
    """``cells`` with ``rate``, such that each group's words times rates add up to its target.

    A cell is a combination of groups, one of each margin; it has their names,
    its ``words`` and ``target_<margin>`` for each margin.  No rate exceeds
    ``limit``.  Targets that contradict each other raise a ``ValueError``.
    """
    tilt = reduce(Column.__add__, [F.col(f"_tilt_{m}") for m in margins])
    cells = cells.withColumns({f"_tilt_{m}": F.lit(0.0) for m in margins})
    for _ in range(jobs):
        for margin in margins * STEPS:
            group = Window.partitionBy(margin)
            taken = F.sum(F.col("words") * F.least(F.exp(tilt), F.lit(float(limit)))).over(group)
            slope = F.sum(F.col("words") * F.exp(tilt)).over(group)
            step = F.when(slope > 0, (taken - F.col(f"target_{margin}")) / slope).otherwise(0.0)
            # Where all of a group's rates are at the limit: a higher multiplier would change none of them.
            edge = math.log(limit) - F.min(tilt - F.col(f"_tilt_{margin}")).over(group)
            cells = cells.withColumns({f"_tilt_{margin}": F.least(F.col(f"_tilt_{margin}") - step, edge),
                                       f"_step_{margin}": F.abs(step)})
        cells = materialize(cells)
        worst = cells.agg(F.max(F.greatest(F.lit(0.0), *(f"_step_{m}" for m in margins)))).first()[0]
        if (worst or 0) < precision:
            helpers = [f"{kind}_{m}" for kind in ("_tilt", "_step") for m in margins]
            return cells.withColumn("rate", F.least(F.exp(tilt), F.lit(float(limit)))).drop(*helpers)
    raise ValueError(f"no rates up to {limit} meet the targets of {list(margins)}")


def _whole_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """Copies of all documents of a size, and how many of these get one more; one group's sizes."""
    sizes = sizes.sort_values("size", ascending=False)
    wanted, more = 0.0, []
    for size, n, rate in zip(sizes["size"].tolist(), sizes["n"].tolist(), sizes["rate"].tolist()):
        wanted += n * (rate - int(rate)) * size
        more.append(min(n, max(0, round(wanted / size))) if size else 0)
        wanted -= more[-1] * size
    return sizes.assign(copies=sizes["rate"].astype("int64"), more=pd.Series(more, sizes.index, "int64"))


def balanced_copies(docs: DataFrame, targets: Mapping[str, DataFrame], limit: float = 2) -> DataFrame:
    """``docs`` with ``copies``, such that each group's words come near its target.

    ``docs`` has ``doc_id``, ``size`` in words and a column for each key of
    ``targets``, whose table gives a ``target`` number of words for each of its
    values (NULL is one too; a value without a row aims at its own size).
    Which of several documents of a size get one more copy depends on their ids
    alone.  Repeated rows are documents each.  Without documents there are no rows.
    """
    margins = list(targets)
    same_cell = [*margins, "size"]
    docs = materialize(docs).withColumn("_order", F.xxhash64("doc_id"))
    docs = assign_sequence(docs, [*same_cell, "_order", "doc_id"], name="_place")
    sizes = materialize(docs.groupBy(*same_cell).agg(F.count("*").alias("n"), F.min("_place").alias("_first")))

    cells = sizes.groupBy(*margins).agg(F.sum(F.col("size") * F.col("n")).cast("double").alias("words"))
    for margin, table in targets.items():
        wanted = table.select(F.col(margin).alias("_group"), F.col("target").cast("double").alias(f"target_{margin}"))
        own = F.sum("words").over(Window.partitionBy(margin))
        cells = cells.join(wanted, F.col(margin).eqNullSafe(F.col("_group")), "left").drop("_group") \
            .withColumn(f"target_{margin}", F.coalesce(f"target_{margin}", own))
    rates = balanced_rates(cells, margins, limit).select(*(F.col(m).alias(f"_r_{m}") for m in margins), "rate")

    def same(columns, prefix):
        return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in columns])

    # A group of W words has at most sqrt(2 W) different sizes, so its sizes fit one task.
    sizes = sizes.join(rates, same(margins, "_r_")).select(*sizes.columns, "rate")
    rounded = sizes.groupBy(*margins).applyInPandas(
        _whole_copies, sizes.withColumns({"copies": F.lit(0).cast("long"), "more": F.lit(0).cast("long")}).schema)
    rounded = rounded.select(*(F.col(c).alias(f"_s_{c}") for c in same_cell), "_first", "copies", "more")
    return docs.join(rounded, same(same_cell, "_s_")) \
        .withColumn("copies", F.col("copies") + (F.col("_place") - F.col("_first") < F.col("more")).cast("long")) \
        .drop("_order", "_place", "_first", "more", *(f"_s_{c}" for c in same_cell))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = materialize(read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = materialize(shared_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights=(5, 2, 1), share=1.5, limit=2))
    mix = balanced_copies(docs, {"source": sources}, limit=2)
    facts = sources.withColumnRenamed("source", "_source")
    return mix.join(facts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
