"""Substring dedup over words with suffix trees, one per group of prefixes.

All suffixes that begin with the same words belong to the same subtree.  The
groups are prefixes of variable length: a prefix with more suffixes than a
group should hold is made longer by further words until its parts are small
enough.  A subtree is kept as its sorted suffixes with the number of words that
neighbours share; its internal nodes of the window's depth and more are the
repeated passages.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import read_table
from tideline.llm.repeats import Windows, anchors, earlier_windows, gram_hashes, open_chunk, suffix_keys, without_repeats

#: Suffixes that a prefix may have before it is made longer.
GROUP_SUFFIXES = 250_000

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word.

    Windows are compared by these alone.  Of four million windows that differ in
    one word, some two count as equal with a chance of about one in two million.
    """
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def cut_words(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the marked words and the white space after each."""
    starts = [m.start() for m in _WORDS.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(removed, prepend=True, append=True))  # where kept runs begin and end
    return b"".join([text[:starts[0]], *(text[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2]))])


def prefix_lengths(windows: Windows) -> list[int]:
    """Prefixes grow by doubling up to the anchor's gram, which all its windows contain."""
    return [n for n in (1, 2, 4, 8, 16) if n < windows.gram]


def prefix_groups(windows: Windows):
    """How to deal suffixes to groups by the shortest prefix that isn't too frequent."""
    def grouping(chunks: DataFrame, groups: int):
        lengths = prefix_lengths(windows)
        cells = 64 * groups  # per length; a cell's share of all suffixes is far below GROUP_SUFFIXES

        def cells_of(prefixes: np.ndarray, place: int) -> np.ndarray:
            return ((prefixes >> np.uint64(20)) % np.uint64(cells)).astype(np.int64) + place * cells

        def count(batches):
            """Suffixes per cell of prefixes; rare prefixes in a frequent one's cell are made longer as well, which does no harm."""
            counts = np.zeros(len(lengths) * cells, np.int64)
            for batch in batches:
                for data in batch.column(0):
                    chunk = open_chunk(data.as_buffer(), windows)
                    at, _ = anchors(chunk, windows)
                    for place, size in enumerate(lengths) if len(at) else ():
                        counts += np.bincount(cells_of(gram_hashes(chunk.tokens, size)[at], place), minlength=len(counts))
            filled = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(filled), pa.array(counts[filled])], names=["cell", "n"])

        found = (chunks.select("data").mapInArrow(count, "cell long, n long").groupBy("cell")
                 .agg(F.sum("n").alias("n")).where(F.col("n") > GROUP_SUFFIXES).select("cell"))
        # At most one in GROUP_SUFFIXES of all suffixes, for each length.
        frequent = found.toArrow()["cell"].to_numpy()

        def group_of(records: np.ndarray) -> np.ndarray:
            suffixes = records["tokens"][:, windows.starts - 1:]
            group, todo = np.zeros(len(records), np.uint64), np.ones(len(records), bool)
            for place, size in enumerate((*lengths, windows.gram)):
                prefix = gram_hashes_of_rows(suffixes, size)
                group[todo] = prefix[todo]
                todo &= np.isin(cells_of(prefix, place), frequent)
            return ((group >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)

        return group_of

    return grouping


def gram_hashes_of_rows(rows: np.ndarray, size: int) -> np.ndarray:
    """``gram_hashes`` of the first ``size`` tokens of each row."""
    flat = np.ascontiguousarray(rows[:, :size]).ravel()
    return gram_hashes(flat, size)[::size] if len(flat) else np.zeros(0, np.uint64)


def subtree_windows(records: list[np.ndarray], windows: Windows) -> np.ndarray:
    """Build the subtree of a group and read the repeated windows off its deep nodes."""
    rows = np.concatenate(records)
    return earlier_windows(rows, np.argsort(suffix_keys(rows, windows), kind="stable"), windows)


def without_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """What is left of each text without passages that an earlier document has.

    A word goes if it lies in ``length`` consecutive words that also start in a
    document with a smaller ``doc_id``, as the texts were given.  Words are parted
    by ASCII white space.  The result has ``row`` (the other columns), ``n_tokens``
    and ``n_removed`` (words), ``n_spans`` and ``kept`` (UTF-8).  NULL texts stay
    NULL.  Rows with the same ``doc_id`` don't count as repeats of each other, and
    rows without one come after all others.
    """
    windows = Windows(length, max(1, length - 4), word_codes)
    return without_repeats(docs, windows, cut_words, subtree_windows, prefix_groups(windows))


def repeats_removed(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; untouched texts stay as they are."""
    found = without_repeated_passages(docs)
    return found.select(*(F.col("kept").cast("string").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c)
                          for c in docs.columns))


def deduplicated_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a 13-word passage of an earlier one, and a digest of the rest."""
    found = without_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce(F.col("kept").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("row.doc_id", F.col("n_tokens").alias("n_words"), "n_removed",
                        F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
