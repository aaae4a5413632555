"""Token ids on disk: blocks of ids split into bit or byte planes and compressed.

Ids of similar size differ mostly in their low bits.  Within a block of fixed
length, plane k holds bit (or byte) k of every id, so the planes of the high
bits are nearly constant and compress to almost nothing.  Each plane is
compressed with zstandard.

The files are Parquet data sets, so that Spark commits them as a whole and any
store that Spark writes to can hold them:

* ``blocks``: one row per chunk of whole documents with its compressed planes;
* ``index``: one row per chunk with its place in the whole stream of ids, its
  documents and the position of every plane in the payload.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import batch_of, read_table, slices, tokenizer_file
from tideline.llm.pieces import encoder
from tideline.session import scratch_path

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20

_CHUNK = {"part": pa.int32(), "chunk": pa.int32(), "part_start": pa.int64(), "n_ids": pa.int64(),
          "doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64()), "plane_bytes": pa.list_(pa.int32()),
          "payload": pa.binary()}
_CHUNK_DDL = ("part int, chunk int, part_start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
              "plane_bytes array<int>, payload binary")


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The planes of one block of unsigned 32-bit ids, lowest first."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        raw = np.packbits(np.unpackbits(raw, axis=1, bitorder="little"), axis=0, bitorder="little")
    return [np.ascontiguousarray(plane).tobytes() for plane in raw.T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids whose planes ``to_planes`` made; 32 planes are bits and 4 are bytes."""
    raw = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        raw = np.packbits(np.unpackbits(raw, axis=0, bitorder="little", count=n_ids), axis=1, bitorder="little")
    return np.ascontiguousarray(raw).view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids in ascending ``doc_id`` order below ``path``.

    Every document ends with ``end_id``, which is all that a NULL or empty text
    has.  Rows without ``doc_id`` come first, repeated ids stand side by side,
    other columns are ignored, and an empty table gives files without rows.
    """
    def encode(batches):
        enc, pack = encoder(tokenizer), zstandard.ZstdCompressor(level=3)
        part, chunk, place, doc_ids, held, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def chunk_row():
            ids = np.concatenate(held)
            planes = [pack.compress(plane) for start in range(0, len(ids), BLOCK_IDS)
                      for plane in to_planes(ids[start:start + BLOCK_IDS], bits)]
            return batch_of({"part": [part], "chunk": [chunk], "part_start": [place], "n_ids": [size],
                             "doc_ids": [doc_ids], "doc_tokens": [[len(x) for x in held]],
                             "plane_bytes": [[len(p) for p in planes]], "payload": [b"".join(planes)]}, _CHUNK)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                held.append(enc.encode(text or "", end_id))
                size += len(held[-1])
                if size >= CHUNK_IDS:
                    yield chunk_row()
                    chunk, place, doc_ids, held, size = chunk + 1, place + size, [], [], 0
        if held:
            yield chunk_row()

    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, _CHUNK_DDL))
    rows.write.option("compression", "none").parquet(f"{path}/blocks")

    spark = docs.sparkSession
    chunks = spark.read.parquet(f"{path}/blocks").drop("payload")
    # One total per partition places every partition in the whole stream.
    totals = sorted((r.part, r.ids) for r in chunks.groupBy("part").agg(F.sum("n_ids").alias("ids")).collect())
    starts = spark.createDataFrame(list(zip([p for p, _ in totals], accumulate([n for _, n in totals], initial=0))),
                                   "part int, before long")
    (chunks.join(F.broadcast(starts), "part")
     .select("part", "chunk", (F.col("before") + F.col("part_start")).alias("start"), "n_ids", "doc_ids",
             "doc_tokens", "plane_bytes").write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start`` in the whole stream, ``n_tokens`` and its ``ids``
    as little-endian unsigned 32-bit integers."""
    types = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}

    def decode(batches):
        unpack = zstandard.ZstdDecompressor()
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ends = list(accumulate(row["plane_bytes"]))
            planes = [unpack.decompress(row["payload"][end - n:end]) for n, end in zip(row["plane_bytes"], ends)]
            blocks = -(-row["n_ids"] // BLOCK_IDS)
            each = len(planes) // blocks
            ids = np.concatenate([from_planes(planes[b * each:(b + 1) * each],
                                              min(BLOCK_IDS, row["n_ids"] - b * BLOCK_IDS)) for b in range(blocks)])
            places = [0, *accumulate(row["doc_tokens"])]
            yield batch_of({"doc_id": row["doc_ids"], "start": [row["start"] + p for p in places[:-1]],
                            "n_tokens": row["doc_tokens"],
                            "ids": [ids[a:b].tobytes() for a, b in zip(places, places[1:])]}, types)

    # A partition's first chunk places all of its chunks: one row per partition, however large the files are.
    starts = spark.read.parquet(f"{path}/index").groupBy("part").agg(F.min("start").alias("before"))
    return (spark.read.parquet(f"{path}/blocks").join(F.broadcast(starts), "part")
            .select((F.col("before") + F.col("part_start")).alias("start"), "n_ids", "doc_ids", "doc_tokens", "plane_bytes", "payload")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files in the shared checkpoint folder and read them back."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
