"""Resampling a corpus towards a target distribution by hashed n-gram importance weights.

A document's features are its runs of one to three words, hashed into buckets.
A bucket's gain says how much more common it is in the target texts than in
the corpus, and a document's weight is the sum of its gains.  Gumbel noise that
depends on the document's id alone turns the highest weights into a draw
without replacement.

The texts of a record batch are searched together: they are joined by a byte
that no UTF-8 text has, so one regular expression pass finds the words of all
of them and tells where each text ends.  N-grams that reach over an end are
masked.  Checksums of n-grams are combined from those of their words.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import batch_of, read_table, slices, text_bytes
from tideline.operators.sequence import assign_sequence
from tideline.session import materialize

#: Hash buckets, and so the length of all statistics that reach the driver.
BUCKETS = 10_000
LONGEST = 3
#: Texts searched in one pass.
PASS_BYTES = 4_000_000

END = b"\xff"  # occurs in no UTF-8 text
# Letters and digits of ASCII and all other characters, after lower-casing; or the end of a text.
WORDS = re.compile(rb"[0-9a-z\x80-\xf7]+|\xff")


def _advance_tables() -> list[np.ndarray]:
    """For each power of two, the effect of so many zero bytes on a CRC-32, by byte of the checksum."""
    def apply(tables, crc):
        return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]

    values = np.arange(256, dtype=np.uint32)
    one = values.copy()
    for _ in range(8):  # the reflected polynomial of CRC-32
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1).astype(np.uint32)
    out = [np.stack([one, values, values << 8, values << 16])]
    while len(out) < 31:
        out.append(np.stack([apply(out[-1], t) for t in out[-1]]))
    return out


ADVANCE = _advance_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together from ``left`` and ``right``, from the checksums of both."""
    crc = left.copy()
    for bit in range(int(right_bytes.max(initial=0)).bit_length()):
        rows = np.flatnonzero(right_bytes >> bit & 1)
        c, t = crc[rows], ADVANCE[bit]
        crc[rows] = t[0][c & 255] ^ t[1][c >> 8 & 255] ^ t[2][c >> 16 & 255] ^ t[3][c >> 24]
    return crc ^ right


class _Vocabulary(dict):
    """Numbers for words; per number the checksums of the word and of the word after a space, and its length."""

    def __init__(self):
        super().__init__({END: 0})
        self.facts = [(0, 0, 0)]

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self.facts)
        self.facts.append((zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1))
        return self[word]


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word count of each text, and the text number and bucket of every n-gram."""
    vocabulary = _Vocabulary()
    found = WORDS.findall(END.join([*texts, b""]).lower())
    words = np.fromiter(map(vocabulary.__getitem__, found), np.int64, len(found))
    ends = np.flatnonzero(words == 0)
    alone, spaced, size = (np.array(column, kind)[words] for column, kind in
                           zip(zip(*vocabulary.facts), (np.uint32, np.uint32, np.int64)))
    text = np.searchsorted(ends, np.arange(len(words)))
    crc, places, buckets = alone, [], []
    for more in range(LONGEST):
        if more:
            crc = joined_crc(crc[:-1], spaced[more:], size[more:])
        last = len(words) - more
        inside = (text[:last] == text[more:]) & (words[more:] != 0)
        places.append(text[:last][inside])
        buckets.append(crc[inside] % BUCKETS)
    return np.diff(ends, prepend=-1) - 1, np.concatenate(places), np.concatenate(buckets)


def _passes(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in lists of about PASS_BYTES."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= PASS_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in _passes(batch.column(0)):
                total += np.bincount(features(texts)[2], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    rows = (docs.select(text_bytes()).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # one row per bucket
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    def above(counts):
        return [float(n) for n in counts], float(counts.sum())

    (s, all_s), (t, all_t) = above(corpus), above(target)
    return np.array([math.floor(1000 * math.log((t[b] + 1) * (all_s + BUCKETS) / ((s[b] + 1) * (all_t + BUCKETS))))
                     for b in range(BUCKETS)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths that depends on the seed and the document's id alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))


def importance(docs: DataFrame, target: DataFrame, seed: int = 42, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Each document as a struct ``row`` of ``columns``, with ``n_words``, ``n_features``, ``weight`` and ``score``.

    Both tables have ``text``; ``docs`` also has ``doc_id``.  NULL texts have no
    words and weigh 0.  Repeated rows are documents each, with equal scores, and
    so are rows without an id.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    types = {"n_words": pa.int64(), "n_features": pa.int64(), "weight": pa.int64(), "score": pa.int64()}

    def weigh(batches):
        for batch in slices(batches):
            start = 0
            for texts in _passes(batch.column(2)):
                n_words, place, bucket = features(texts)
                weight = np.bincount(place, gain[bucket], len(texts)).astype(np.int64)
                ids = batch.column(1).slice(start, len(texts)).to_pylist()
                facts = batch_of({"n_words": n_words, "n_features": np.bincount(place, minlength=len(texts)),
                                  "weight": weight, "score": weight + [noise(i, seed) for i in ids]}, types)
                yield pa.record_batch([batch.column(0).slice(start, len(texts)), *facts.columns], names=["row", *types])
                start += len(texts)

    scored = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").cast("long").alias("id"), text_bytes().alias("bytes"))
    schema = scored.select("row", *(F.lit(0).cast("long").alias(c) for c in types)).schema
    return scored.mapInArrow(weigh, schema)


def ranked_draw(scored: DataFrame, percent: int = 5, least_words: int = 20) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the highest scores, NULL for documents that aren't drawn.

    ``scored`` has ``doc_id``, ``n_words`` and ``score``.  The draw takes
    ``percent`` of the documents of at least ``least_words`` words, rounded
    down; ties go to the smaller ``doc_id``.
    """
    scored = materialize(scored)
    drawn = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    ordered = assign_sequence(scored.withColumns({"_short": F.col("n_words") < least_words, "_below": -F.col("score")}),
                              ["_short", "_below", "doc_id"], name="rank")
    return ordered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_short", "_below")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn documents, with the columns of ``docs``."""
    scored = importance(docs, target, seed).withColumn("doc_id", F.col("row.doc_id"))
    return ranked_draw(scored, percent, least_words).where("rank is not null").select("row.*")


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance for the benchmark's distribution and its rank in a draw of 5 percent."""
    scored = importance(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                        columns=["doc_id"]).select("row.doc_id", "n_words", "n_features", "weight", "score")
    return ranked_draw(scored).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
