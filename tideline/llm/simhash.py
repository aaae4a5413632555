"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint has 64 bits, each set by a majority of the document's word
shingles.  Fingerprints within ``max_bits`` of each other are found by the
general pigeonhole principle: the bits are divided into parts with thresholds
that add up to ``max_bits - parts + 1``, and any two such fingerprints are
within the threshold in at least one part.

* Bits that agree more often than chance go into the same part, so that the
  values of different parts are as independent as they can be.
* The thresholds may differ between parts.  A dynamic programme picks those
  with the fewest candidate pairs, as counted from the values in each part.
* Each fingerprint is looked up under all values within the threshold of its
  own, and every candidate pair is verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import batch_of, read_table, slices, text_bytes
from tideline.llm.components import components
from tideline.session import materialize

BITS, PARTS = 64, 4
WIDTH = BITS // PARTS
#: Fingerprints with one value in one part that a task compares; more are compared in blocks of this size.
BLOCK_ROWS = 8_192


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(n)), np.uint64, n)
    ones = sum(bits_of(hashes[i:i + 65_536]).sum(axis=0, dtype=np.int64) for i in range(0, n, 65_536))
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def bits_of(values: np.ndarray) -> np.ndarray:
    """The 64 bits of each value, lowest first."""
    return np.unpackbits(np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, shingle: int, *keep: Column) -> DataFrame:
    """``doc_id``, the SimHash of ``text`` as a signed long with the same bits, and the columns ``keep``."""
    def hashed(batches):
        for batch in slices(batches):
            prints = np.fromiter((fingerprint(t, shingle) for t in batch.column(1).to_pylist()), np.uint64, batch.num_rows)
            yield batch.set_column(1, "fingerprint", pa.array(prints.view(np.int64)))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"), *keep)
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("fingerprint"), *rows.columns[2:]).schema
    return rows.mapInArrow(hashed, schema)


def correlated_parts(prints: DataFrame) -> list[list[int]]:
    """The bits in parts of equal size; bits that agree or disagree more often than chance go together."""
    def pairs(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            signs = bits_of(batch.column(0).to_numpy().view(np.uint64)) * 2.0 - 1
            total += signs.T @ signs
        yield batch_of({"pair": np.arange(BITS * BITS), "total": total.ravel()}, {"pair": pa.int32(), "total": pa.float64()})

    sums = prints.select("fingerprint").mapInArrow(pairs, "pair int, total double").groupBy("pair").agg(F.sum("total"))
    agree = np.zeros(BITS * BITS)
    for pair, total in sums.collect():  # one row per pair of bits
        agree[pair] = abs(total)
    agree, free, parts = agree.reshape(BITS, BITS), set(range(BITS)), []
    while free:
        part = [min(free)]
        free -= {*part}
        while len(part) < WIDTH:
            part.append(max(sorted(free), key=lambda b: agree[b, part].sum()))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def part_values(values: np.ndarray, parts: list[list[int]]) -> np.ndarray:
    """Each fingerprint's value in each part, in one row per part."""
    bits = bits_of(values)
    return np.stack([bits[:, part] @ (1 << np.arange(len(part))) for part in parts]).astype(np.int64)


def value_counts(prints: DataFrame, parts: list[list[int]]) -> np.ndarray:
    """How many fingerprints have each value in each part: PARTS x 2^WIDTH numbers, however many documents."""
    def count(batches):
        counts = np.zeros((len(parts), 1 << WIDTH), np.int64)
        for batch in batches:
            for row, values in zip(counts, part_values(batch.column(0).to_numpy().view(np.uint64), parts)):
                row += np.bincount(values, minlength=1 << WIDTH)
        cells = np.flatnonzero(counts)
        yield batch_of({"cell": cells, "n": counts.ravel()[cells]}, {"cell": pa.int32(), "n": pa.int64()})

    out = np.zeros(len(parts) << WIDTH, np.int64)
    rows = prints.select("fingerprint").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(len(parts), -1)


def masks(threshold: int) -> np.ndarray:
    """All changes of at most ``threshold`` bits of a part; none at all for -1."""
    return np.array([sum(1 << b for b in bits) for n in range(threshold + 1) for bits in combinations(range(WIDTH), n)],
                    np.int64)


def counts_by_distance(row: np.ndarray, max_bits: int) -> np.ndarray:
    """How many fingerprints lie exactly 0, 1, ... ``max_bits`` bits from each value of a part."""
    values, found = np.arange(len(row)), np.zeros((max_bits + 1, len(row)))
    found[0] = row
    for bit in range(WIDTH):  # after each bit, changes of the bits so far are counted
        found[1:] += found[:-1, values ^ (1 << bit)]
    return found


def thresholds(counts: np.ndarray, max_bits: int) -> list[int]:
    """A threshold per part, -1 or more and ``max_bits - parts + 1`` in all, with the fewest candidate pairs."""
    total = max_bits - len(counts) + 1
    best = {0: (0.0, [])}
    for row in counts:
        pairs = np.cumsum(counts_by_distance(row, max_bits) @ row.astype(float))
        cost = {-1: 0.0} | {t: pairs[t] + row.sum() * len(masks(t)) for t in range(max_bits + 1)}  # lookups count as well
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, c in cost.items():
                if used + t not in step or so_far + c < step[used + t][0]:
                    step[used + t] = so_far + c, [*chosen, t]
        best = step
    return best[total][1]


def spanning_links(key: np.ndarray, value: np.ndarray, own: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``max_bits`` that share a key, at most one per row.

    Rows with ``own`` are the members of their key, the others only look it up.
    """
    order = np.lexsort((~own, key))
    key, value, own = key[order], value[order], own[order]
    members = np.flatnonzero(own)
    start = np.searchsorted(key[members], key, "left")
    end = np.searchsorted(key[members], key, "right")
    start[members] = np.arange(len(members)) + 1  # each pair of members once
    nodes, node = np.unique(value, return_inverse=True)
    parent, links = np.arange(len(nodes)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    rows = np.arange(len(key))
    while len(rows := rows[start[rows] < end[rows]]):
        other = members[start[rows]]
        near = np.bitwise_count(value[rows] ^ value[other]) <= max_bits
        a, b = node[rows[near]], node[other[near]]
        apart = parent[a] != parent[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            x_root, y_root = root(x), root(y)
            if x_root != y_root:
                parent[max(x_root, y_root)] = min(x_root, y_root)
                links.append((x, y))
        start[rows] += 1
    return [(int(nodes[x]), int(nodes[y])) for x, y in links]


def near_links(prints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits of each other."""
    parts = correlated_parts(prints)
    counts = value_counts(prints, parts)
    changes = [masks(t) for t in thresholds(counts, max_bits)]
    # Values with more fingerprints than a task should compare; there are at most total / block_rows of them a part.
    crowded = {p: {int(v): int(-(-counts[p, v] // block_rows)) for v in np.flatnonzero(counts[p] > block_rows)}
               for p in range(len(parts))}
    buckets = max(64, int(counts[0].sum()) * sum(map(len, changes)) // 200_000)
    types = {"bucket": pa.int64(), "key": pa.int64(), "fingerprint": pa.int64(), "own": pa.bool_()}

    def look_up(batches):
        for batch in slices(batches, 5000):
            prints = batch.column(0).to_numpy()
            for p, values in enumerate(part_values(prints.view(np.uint64), parts)):
                for mask in changes[p]:
                    key, rows, own, block = values ^ mask, prints, np.full(len(prints), mask == 0), np.zeros(len(prints), int)
                    if crowded[p]:
                        key, rows, own, block = _in_blocks(key, rows, own, crowded[p])
                    full = (block * len(parts) + p << WIDTH) + key
                    spread = (full.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                    yield batch_of({"bucket": spread % buckets, "key": full, "fingerprint": rows, "own": own}, types)

    def compare(table: pa.Table) -> pa.Table:
        links = spanning_links(table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64),
                               table["own"].to_numpy(zero_copy_only=False), max_bits)
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    rows = prints.select("fingerprint").mapInArrow(look_up, "bucket long, key long, fingerprint long, own boolean")
    return rows.groupBy("bucket").applyInArrow(compare, "a long, b long")


def _in_blocks(key, rows, own, crowded):
    """Deal the members of crowded keys into blocks.

    Each fingerprint is a member of its own block and looks up all earlier ones,
    so any two of them meet in one block.
    """
    n_blocks = np.array([crowded.get(k, 1) for k in key.tolist()])
    home = (xx_spread(rows) % n_blocks.astype(np.uint64)).astype(np.int64)
    times = np.where(own, home + 1, n_blocks)
    index = np.repeat(np.arange(len(key)), times)
    block = np.arange(len(index)) - np.repeat(np.cumsum(times) - times, times)
    return key[index], rows[index], own[index] & (block == home[index]), block


def xx_spread(values: np.ndarray) -> np.ndarray:
    """Mixed bits of each value, to deal similar fingerprints evenly."""
    mixed = values.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)


def grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its smallest ``doc_id`` as ``first_id`` and its component's ``root``."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over near fingerprints.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  NULL and
    empty texts have fingerprint 0 and link like any other.  There is a row for
    each row of ``docs``, repeated or not.  A NULL ``doc_id`` stays NULL and names
    a component only if no other row is in it.
    """
    prints = materialize(fingerprints(docs, shingle))
    rooted = grouped(prints, max_bits)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(named, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with its smallest ``doc_id``, or without any if all are."""
    prints = materialize(fingerprints(docs, shingle))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("first")
    kept = materialize(grouped(prints, max_bits).groupBy("root").agg(first)
                       .select(F.col("first.first_id").alias("kept_id"), F.col("first.fingerprint").alias("kept_print")))
    # An id names a row unless it is missing or repeated; only then is the fingerprint needed as well.
    unclear = materialize(prints.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL")
                          .select(F.col("doc_id").alias("unclear_id")))
    own_id = docs["doc_id"].cast("long")
    if unclear.isEmpty():
        return docs.join(kept, own_id == kept["kept_id"], "left_semi")
    clear = kept.where("kept_id IS NOT NULL").join(unclear, F.col("kept_id") == F.col("unclear_id"), "left_anti")
    rest = docs.where(own_id.isNull()).unionAll(docs.join(unclear, own_id == unclear["unclear_id"], "left_semi"))
    chosen = (fingerprints(rest, shingle, F.struct("*").alias("row"))
              .join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("fingerprint") == F.col("kept_print")), "left_semi")
              .dropDuplicates(["doc_id", "fingerprint"]).select("row.*"))
    return docs.join(clear, own_id == clear["kept_id"], "left_semi").unionAll(chosen)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its group of near copies, at most four bits apart."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
