"""Hard negatives: rows of another label that score almost as high for an anchor as its positives.

Scores are inner products of whole numbers, and the result is exact.  Vectors
are dealt into shards of bounded size and anchors into blocks, and each pair of
them is one task's work, so neither passes through Spark's driver.

Inside a shard the vectors are held in an inverted multi-index: each half of
the dimensions has a codebook of its own, and a cell holds the vectors with the
same two nearest codes.  An anchor's score with any vector of a cell is at most
the sum of its scores with the two codes and its length times their radii.  A
heap visits the cells in descending order of that bound, and stops once no
unvisited cell can change what was found.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import materialize

#: Vectors in a shard and anchors in a block, at most about; 64 dimensions of 50,000 rows take 25 MB.
SHARD_ROWS = BLOCK_ROWS = 50_000
#: Codes of each half, fitted on so many of a shard's vectors.
CODES, FITTED_ROWS = 16, 2048
#: Rows scored at a time.
SCORED_ROWS = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def codebook(half: np.ndarray, codes: int = CODES, steps: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, each row's nearest one, and each code's radius: how far its farthest row is from it."""
    fitted = half[np.linspace(0, len(half) - 1, min(len(half), FITTED_ROWS)).astype(int)]
    centres = fitted[np.linspace(0, len(fitted) - 1, min(len(fitted), codes)).astype(int)]

    def nearest(rows):
        return np.argmax(rows @ centres.T - (centres ** 2).sum(1) / 2, axis=1)

    for _ in range(steps):
        code = nearest(fitted)
        count = np.bincount(code, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, code, fitted)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    code, radius = nearest(half), np.zeros(len(centres))
    np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
    return centres, code, radius


class MultiIndex:
    """The cells of some vectors, visited from the most promising one on."""

    def __init__(self, vectors: np.ndarray):
        self.middle = vectors.shape[1] // 2
        self.halves = [codebook(vectors[:, :self.middle]), codebook(vectors[:, self.middle:])]
        cell = self.halves[0][1] * CODES + self.halves[1][1]
        self.rows = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.rows], np.arange(CODES * CODES + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows in steps, each with a bound that no score of a later row exceeds."""
        bounds = []
        for part, (centres, _, radius) in zip((anchor[:self.middle], anchor[self.middle:]), self.halves):
            length = np.linalg.norm(part)
            rounding = 1e-9 * length * (np.linalg.norm(centres, axis=1) + radius)
            bounds.append(centres @ part + length * radius + rounding)
        first, second = (np.argsort(-b) for b in bounds)
        left, right = bounds[0][first].tolist(), bounds[1][second].tolist()
        # A cell enters the heap once both cells that bound it are out, so each enters once.
        heap, depth, held, n = [(-left[0] - right[0], 0, 0)], [0] * len(left), [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            depth[i] = j + 1
            if i + 1 < len(left) and depth[i + 1] == j:
                heapq.heappush(heap, (-left[i + 1] - right[j], i + 1, j))
            if j + 1 < len(right) and (i == 0 or depth[i - 1] > j + 1):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            cell = first[i] * CODES + second[j]
            rows = self.rows[self.starts[cell]:self.starts[cell + 1]]
            if len(rows):
                held.append(rows)
                n += len(rows)
            if n >= SCORED_ROWS or not heap:
                yield np.concatenate([*held, rows[:0]]), -heap[0][0] if heap else -np.inf
                held, n = [], 0


def scores_of(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point while every sum fits, else in 64-bit integers."""
    largest = np.abs(vectors).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor)
    kind = np.float64 if largest < 2 ** 53 else np.int64
    return (vectors.astype(kind, copy=False) @ anchor.astype(kind)).astype(np.int64)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _search(index: MultiIndex, vectors: np.ndarray, ids: np.ndarray, usable: np.ndarray, anchor: np.ndarray,
            windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores the ids and scores of its ``k`` first ``usable`` rows."""
    found = [(ids[:0], np.zeros(0, np.int64))] * len(windows)
    for rows, bound in index.visit(anchor):
        rows = rows[usable[rows]]
        scores, is_open = scores_of(vectors[rows], anchor), False
        for w, (low, high) in enumerate(windows):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside):
                all_ids = np.concatenate([found[w][0], ids[rows[inside]]])
                all_scores = np.concatenate([found[w][1], scores[inside]])
                best = _first(all_ids, all_scores, k)
                found[w] = all_ids[best], all_scores[best]
            full = len(found[w][1]) == k and found[w][1][-1] > bound
            is_open |= not full and bound >= low
        if not is_open:
            break
    return found


def _in_pairs(rows: DataFrame, anchors: DataFrame, shards: int, blocks: int, search: Callable, schema: str) -> DataFrame:
    """``search`` over every pair of a shard of ``rows`` and a block of ``anchors`` of one vector length."""
    pair = ["_length", "_shard", "_block"]
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    each_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    rows = rows.select("*", F.size("vector").alias("_length"), dealt.alias("_shard"), each_block.alias("_block"))
    anchors = anchors.select("*", F.size("vector").alias("_length"), each_shard.alias("_shard"),
                             F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("_block"))

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 6]
        if len(shard) and len(block):
            vectors, index = _matrix(shard["vector"]), None
            index = MultiIndex(vectors)
            ids, labels = shard["vec_id"].to_numpy(), shard["label"].to_numpy()
            for anchor, row in zip(_matrix(block["vector"]), block.drop_columns(["vector"]).to_pylist()):
                out += search(index, vectors, ids, labels, anchor, row)
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "place", "other_id", "score"), columns)))

    return rows.groupBy(*pair).cogroup(anchors.groupBy(*pair)).applyInArrow(run, schema)


_FOUND = "anchor_id long, positive_id long, positive_score long, place long, other_id long, score long"


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: float = 256) -> DataFrame:
    """Each anchor's hard negatives for each of its positives, ranked from 1.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; a component x counts as
    ``floor(scale * x)``.  An anchor's positives are the highest-scoring other
    rows of its label.  Its hard negatives for one of them are the
    highest-scoring rows of other labels whose score is in ``window``, in
    percent of the positive's.  Ties go to the smaller ``vec_id``.

    Rows with a NULL id, label, vector or component or a component that isn't
    finite take no part.  Repeated rows are rows each, except that an anchor
    counts once and is never compared with rows of its own ``vec_id``; only
    vectors of its own length are.  Without anchors there are no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = materialize(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
                       .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"),
                               is_anchor.alias("is_anchor")))
    anchors = rows.where("is_anchor").groupBy(F.col("vec_id").alias("anchor_id")) \
        .agg(F.min(F.struct("label", "vector")).alias("_a")).select("anchor_id", "_a.*")
    rows = rows.drop("is_anchor")
    n, n_anchors = rows.count(), anchors.count()
    spread = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // 1000)
    shards, blocks = max(1, spread, -(-n // SHARD_ROWS)), max(1, -(-n_anchors // BLOCK_ROWS))

    def number(value, like):
        return np.full(len(like), value, np.int64)

    def search_positives(index, vectors, ids, labels, anchor, row):
        usable = (labels == row["label"]) & (ids != row["anchor_id"])
        (found, scores), = _search(index, vectors, ids, usable, anchor, [(-np.inf, np.inf)], positives)
        yield number(row["anchor_id"], found), found, scores, number(0, found), found, scores

    def search_negatives(index, vectors, ids, labels, anchor, row):
        usable, low, high = (labels != row["label"]) & (ids != row["anchor_id"]), *window
        # Smallest and largest whole score inside each positive's window.
        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in row["positives"]]
        for p, place, (found, scores) in zip(row["positives"], range(len(windows)),
                                             _search(index, vectors, ids, usable, anchor, windows, negatives)):
            yield (number(row["anchor_id"], found), number(p["other_id"], found), number(p["score"], found),
                   number(place, found), found, scores)

    def first(found, group, k):
        """The ``k`` best of all shards, which found ``k`` each at most."""
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = first(_in_pairs(rows, anchors, shards, blocks, search_positives, _FOUND), ["anchor_id"], positives)
    known = found.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("positives"))
    found = _in_pairs(rows, materialize(anchors.join(known, "anchor_id")), shards, blocks, search_negatives, _FOUND)
    return first(found, ["anchor_id", "place"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
