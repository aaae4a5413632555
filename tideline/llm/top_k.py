"""Exact top-k search by inner product over vectors of whole numbers.

The vectors are dealt into shards and the queries into blocks, both of bounded
size, and each pair of them is one task's work; neither passes through Spark's
driver.  A shard is scored tile by tile: a matrix product gives the scores of a
tile with some queries, each query selects its best rows of the tile, and the
lists are merged as they come.  The lists of all shards are merged in a tree of
fixed fan-in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import read_table
from tideline.session import materialize

#: Size of a shard's vectors and of a block's queries or their lists of results, at most about.
PART_BYTES = 32_000_000
TILE_ROWS = 4096
FAN_IN = 16

_LISTS = "length int, block int, part int, query_id binary, vec_id binary, score binary"


def whole_vectors(vectors: DataFrame, is_query: Column, scale: float) -> DataFrame:
    """``vec_id``, ``vector`` with ``floor(scale * x)`` for each component, its ``length`` and ``is_query``.

    Rows with a NULL id, vector or component or a component that isn't finite are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.size("embedding").alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point while every sum fits, else in 64-bit integers."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    kind = np.float64 if largest < 2 ** 53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def best(query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller ``vec_id``."""
    order = np.lexsort((vec_id, -score, query_id))
    query_id, vec_id, score = query_id[order], vec_id[order], score[order]
    rank = np.arange(len(order)) - np.searchsorted(query_id, query_id)
    return query_id[rank < k], vec_id[rank < k], score[rank < k]


def tile(queries: tuple, vectors: tuple, k: int, step: int = 256) -> Iterator[tuple[np.ndarray, ...]]:
    """The best rows of one tile for some queries at a time."""
    vec_id = vectors[0]
    for start in range(0, len(queries[0]), step):
        query_id = queries[0][start:start + step]
        scores = products(queries[1][start:start + step], vectors[1])
        scores[query_id[:, None] == vec_id] = np.iinfo(np.int64).min
        last = max(0, len(vec_id) - k)
        least = np.partition(scores, last, axis=1)[:, last]
        rows, columns = np.nonzero((scores >= least[:, None]) & (query_id[:, None] != vec_id))
        yield best(query_id[rows], vec_id[columns], scores[rows, columns], k)


def _joined(lists: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    empty = (np.zeros(0, np.int64),) * 3
    return best(*(np.concatenate(column) for column in zip(empty, *lists)), k)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def _packed(like: pa.Table, part: int, lists: tuple[np.ndarray, ...]) -> pa.Table:
    """All lists of a block as one row, next to the length and block of ``like``."""
    row = {"length": like["length"][0].as_py(), "block": like["block"][0].as_py(), "part": part}
    return pa.table({**{name: pa.array([value], pa.int32()) for name, value in row.items()},
                     **{name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("query_id", "vec_id", "score"), lists)}})


def _lists(table: pa.Table) -> list[tuple[np.ndarray, ...]]:
    return [tuple(np.frombuffer(row[c], np.int64) for c in ("query_id", "vec_id", "score")) for row in table.to_pylist()]


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float = 256) -> DataFrame:
    """For each query row its ``k`` highest inner products with other rows, ranked from 1.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as
    ``floor(scale * x)``.  A query isn't compared with rows of its own
    ``vec_id``, and only with vectors of its own length.  Ties go to the smaller
    ``vec_id``.  Rows with a NULL or non-finite part take no part.  Repeated
    rows are candidates each, but a ``vec_id`` is one query, with the smallest
    of its vectors.  Without queries there are no rows.
    """
    rows = materialize(whole_vectors(vectors, is_query, scale))
    n, n_queries, length = rows.agg(F.count("*"), F.count_if("is_query"), F.max("length")).first()
    spread = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // 1000)
    shards = max(1, spread, -(-n * 8 * (length or 1) // PART_BYTES))
    blocks = max(1, -(-n_queries * 8 * max(length or 1, 3 * k) // PART_BYTES))

    # The rows are stored, so their numbers stay the same when a task is repeated.
    dealt = rows.select("vec_id", "vector", "length", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("part"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = rows.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("vector", "length")).alias("q")).select(
        "query_id", "q.*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"),
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))

    def score(shard: pa.Table, block: pa.Table) -> pa.Table:
        kept: list[tuple[np.ndarray, ...]] = []
        if len(shard) and len(block):
            wanted = block["query_id"].to_numpy(), _matrix(block["vector"])
            ids, matrix = shard["vec_id"].to_numpy(), _matrix(shard["vector"])
            for start in range(0, len(ids), TILE_ROWS):
                rows = slice(start, start + TILE_ROWS)
                kept = [_joined([*kept, *tile(wanted, (ids[rows], matrix[rows]), k)], k)]
        like = block if len(block) else shard
        return _packed(like, like["part"][0].as_py(), _joined(kept, k))

    def merge(table: pa.Table) -> pa.Table:
        return _packed(table, table["part"][0].as_py() // FAN_IN, _joined(_lists(table), k))

    def unpack(batches):
        for batch in batches:
            for query_id, vec_id, scores in _lists(pa.Table.from_batches([batch])):
                rank = np.arange(len(query_id)) - np.searchsorted(query_id, query_id) + 1
                yield pa.record_batch([pa.array(query_id), pa.array(rank, pa.int32()), pa.array(vec_id), pa.array(scores)],
                                      names=["query_id", "rank", "vec_id", "score"])

    pair = ["length", "part", "block"]
    lists = dealt.groupBy(*pair).cogroup(queries.groupBy(*pair)).applyInArrow(score, _LISTS)
    while shards > 1:
        lists = lists.groupBy("length", "block", F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, _LISTS)
        shards = -(-shards // FAN_IN)
    return lists.mapInArrow(unpack, "query_id long, rank int, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other embeddings of every fiftieth one."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
