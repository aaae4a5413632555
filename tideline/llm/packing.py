"""Packing: join all documents' tokens end to end and cut them into sequences.

A first pass encodes the documents and sums the tokens of every partition.
Prefix sums over these totals give each partition, and so each document, its
place in the joined stream.  A second pass cuts the stream at every multiple
of the sequence length; a document that lies across a cut gives one piece for
each sequence that it touches.  No rows are shuffled and only the last
sequence can be short.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import batch_of, read_table, slices, tokenizer_file
from tideline.llm.pieces import encoder
from tideline.session import materialize

_ENCODED = {"part": pa.int32(), "doc_id": pa.int64(), "part_start": pa.int64(), "doc_tokens": pa.int64(),
            "ids": pa.binary()}
_PIECE = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(),
          "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary()}


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids with its place among the tokens of its partition."""
    def encode(batches):
        enc, part, place = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [enc.encode(text or "", end_id) for text in batch.column(1).to_pylist()]
            ends = place + np.cumsum([len(x) for x in ids])
            yield batch_of({"part": [part] * len(ids), "doc_id": batch.column(0),
                            "part_start": [int(e) - len(x) for e, x in zip(ends, ids)],
                            "doc_tokens": [len(x) for x in ids], "ids": [x.tobytes() for x in ids]}, _ENCODED)
            place = int(ends[-1])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "part int, doc_id long, part_start long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``start``
    counts the document's own tokens before the piece, ``offset`` those of the
    sequence, and ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    integers.  A NULL or empty text is a document of the end token alone.
    Repeated rows are packed as often as they occur, and a NULL ``doc_id`` stays
    NULL.  An empty table gives no rows.
    """
    parts = materialize(encoded(docs, tokenizer, end_id))
    # One number per partition, however many documents there are.
    totals = sorted((r.part, r.tokens) for r in parts.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).collect())
    before = dict(zip([p for p, _ in totals], accumulate([n for _, n in totals], initial=0)))

    def cut(batches):
        dtype = encoder(tokenizer).dtype
        for batch in slices(batches):
            rows = {name: [] for name in _PIECE}
            for part, doc_id, part_start, tokens, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ids, first = np.frombuffer(ids, dtype).astype("<u4"), before[part] + part_start
                cuts = [0, *range(length - first % length, tokens, length), tokens]
                for a, b in zip(cuts, cuts[1:]):
                    for name, value in zip(_PIECE, (doc_id, a, b - a, tokens, (first + a) // length,
                                                    (first + a) % length, ids[a:b].tobytes())):
                        rows[name].append(value)
            yield batch_of(rows, _PIECE)

    return parts.select(*_ENCODED).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
