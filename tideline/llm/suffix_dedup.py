"""Exact substring dedup over bytes with a logarithmic family of suffix arrays.

A group of suffixes receives its records batch by batch.  A new batch gets a
suffix array of its own, which becomes the lowest level of the family.  While
the two lowest levels are of similar size they are merged, and the merge scans
them side by side for windows that they share.  So a suffix takes part in a
number of merges that grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import read_table
from tideline.llm.repeats import Windows, earlier_windows, gram_hashes, suffix_keys, without_repeats

#: Suffixes of a new batch: chunks are taken together up to this number.
BATCH_SUFFIXES = 1 << 17


def byte_codes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def cut_bytes(text: bytes, removed: np.ndarray) -> bytes:
    return np.frombuffer(text, np.uint8)[~removed].tobytes()


class SuffixLevels:
    """Suffix arrays over parts of ``records``, each level larger than the ones after it."""

    def __init__(self, records: np.ndarray, windows: Windows):
        self.records, self.windows, self.keys = records, windows, suffix_keys(records, windows)
        self.levels: list[np.ndarray] = []
        self.found = np.zeros((len(records), windows.starts), bool)

    def add(self, start: int, end: int) -> None:
        """Make a suffix array of the records from ``start`` to ``end`` and merge levels of similar size."""
        self._push(np.arange(start, end))
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self._merge()

    def finish(self) -> np.ndarray:
        """Merge what is left and return the windows that occur in a document with a smaller id."""
        while len(self.levels) > 1:
            self._merge()
        return self.found

    def _merge(self) -> None:
        low = self.levels.pop()
        self._push(np.concatenate([self.levels.pop(), low]))

    def _push(self, rows: np.ndarray) -> None:
        rows = rows[np.argsort(self.keys[rows], kind="stable")]  # merges runs that are in order already
        self.found[rows] |= earlier_windows(self.records[rows], np.arange(len(rows)), self.windows)
        self.levels.append(rows)


def merged_windows(records: list[np.ndarray], windows: Windows) -> np.ndarray:
    """Feed a group's records to a family of suffix arrays in batches."""
    levels, start, end = SuffixLevels(np.concatenate(records), windows), 0, 0
    for batch in records:
        end += len(batch)
        if end - start >= BATCH_SUFFIXES:
            levels.add(start, end)
            start = end
    if end > start:
        levels.add(start, end)
    return levels.finish()


def gram_groups(windows: Windows):
    """Deal suffixes to groups by a hash of the anchor's gram."""
    def grouping(chunks: DataFrame, groups: int):
        def group_of(records: np.ndarray) -> np.ndarray:
            grams = np.ascontiguousarray(records["tokens"][:, windows.starts - 1:][:, :windows.gram]).ravel()
            hashes = gram_hashes(grams, windows.gram)[::windows.gram] if len(grams) else np.zeros(0, np.uint64)
            return ((hashes >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)

        return group_of

    return grouping


def without_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each text without byte strings that an earlier document has.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller ``doc_id``, as the texts were given.  The result has
    ``row`` (the other columns), ``n_tokens`` and ``n_removed`` (bytes),
    ``n_spans`` (runs of removed bytes) and ``kept``, which may end inside a
    character.  NULL texts stay NULL.  Rows with the same ``doc_id`` don't count
    as repeats of each other, and rows without one come after all others.
    """
    windows = Windows(length, max(1, length // 2 - 1), byte_codes)
    return without_repeats(docs, windows, cut_bytes, merged_windows, gram_groups(windows))


def deduplicated_document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat a 50-byte string of an earlier one, and a digest of the rest."""
    found = without_repeated_bytes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256).alias("kept_sha256"))
