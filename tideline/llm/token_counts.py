"""Token counts by byte-pair merging, without producing any token ids.

The text is split into words by the tokenizer's own rule.  A word starts as
its UTF-8 bytes; a heap hands out the adjacent pair with the lowest merge rank
until no pair can be merged, and a linked list joins neighbours in place.
The count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import batch_of, read_table, slices, tokenizer_file
from tideline.llm.pieces import REMEMBERED, PieceValues, byte_letters, word_pattern

class TokenCounter:
    """Counts the tokens of texts as a byte-level byte-pair tokenizer file defines them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.letters = byte_letters()
        self.pattern = word_pattern(path)
        special = [t["content"] for t in spec.get("added_tokens") or []]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.words: dict[str, int] = {}
        self.pieces = PieceValues(self._count_piece)

    def merged(self, symbols: list[str]) -> int:
        """Symbols left of a word once every possible merge is done, lowest rank and then leftmost first."""
        end, rank_of = len(symbols), self.ranks.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, i) for i in range(end - 1) if (rank := rank_of((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        left = end
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= end or not symbols[i] or rank_of((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged since
            symbols[i] += symbols[j]
            symbols[j] = ""
            left -= 1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (rank := rank_of((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(heap, (rank, a))
        return left

    def _count_word(self, word: str) -> int:
        count = self.words.get(word)
        if count is None:
            count = self.merged([self.letters[b] for b in word.encode()])
            if len(self.words) < REMEMBERED:
                self.words[word] = count
        return count

    def _count_piece(self, piece: str) -> int:
        words = [word for part in self.special.split(piece) for word in self.pattern.findall(part)]
        return len(self.special.findall(piece)) + sum(map(self._count_word, words))

    def count(self, text: str) -> int:
        return sum(self.pieces.of_text(text))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, loaded once per Python worker."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): bytes, tokens and whether the tokens exceed ``limit``.

    A NULL or empty text has no bytes and no tokens.  Repeated rows and a NULL
    ``doc_id`` are counted like any other row, and other columns are ignored.
    """
    types = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_tokens": pa.int64()}

    def count(batches):
        tokens = counter(tokenizer).count
        for batch in slices(batches):
            yield batch_of({"doc_id": batch.column(0), "n_bytes": batch.column(1),
                            "n_tokens": [tokens(text or "") for text in batch.column(2).to_pylist()]}, types)

    return (docs.select(F.col("doc_id").cast("long"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with those above 1024 tokens marked."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)
