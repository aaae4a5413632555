"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``); connected nodes share their root.

    In each round every node joins the neighbour that comes first in an order
    drawn anew, or stays if it comes first itself.  Links between joined nodes
    vanish, so the graph shrinks by a constant share per round whatever its
    shape, and a hub is only ever a key of a partial aggregate or of a join
    that Spark can split.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    roots, step = None, 0
    while roots is None or not links.isEmpty():
        def order(node, step=step):
            return F.struct(F.xxhash64(F.lit(step), node).alias("rank"), F.col(node).alias("node"))

        both = links.select("a", order("b").alias("other")).unionAll(links.select(F.col("b"), order("a")))
        joined = (both.groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
                  .select("node", F.least("other", order("node"))["node"].alias("root")))
        joined = materialize(joined)
        a = joined.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        b = joined.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = materialize(links.join(a, "a").join(b, "b").where("root_a <> root_b")
                            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                            .distinct())
        if roots is None:
            roots = joined
        else:
            later = joined.select(F.col("node").alias("root"), F.col("root").alias("later"))
            roots = materialize(roots.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root")))
        step += 1
    return roots
