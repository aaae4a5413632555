"""Find passages of benchmark items in documents with a suffix automaton.

The words of all items form one generalised suffix automaton: its states stand
for the word sequences that occur in some item.  A document streams through it
word by word, and the automaton tracks the longest item sequence that ends at
each word.  Where that length reaches the window length, the words are part of
an item's passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import read_table, slices, text_bytes, with_row
from tideline.session import materialize

#: Words of items per automaton, about 200 MB; more items take more passes over the documents.
AUTOMATON_WORDS = 400_000

# Letters A-Z become lower case; other ASCII characters than letters and digits part words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and all non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton of item texts, with the items behind every window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window, self.next, self.link, self.length = window, [{}], [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._name_windows(coded)

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence at ``last`` followed by ``word``, made if it is new."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Part the shorter sequences of ``known``, which also end elsewhere, from the longer ones."""
        shorter = self._state(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = shorter
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def _name_windows(self, coded: list[tuple[str, list[int]]]) -> None:
        """``items_at``: the items with the full window that ends in a state; ``short_at``: the short items that end there."""
        states = sorted(range(len(self.next)), key=self.length.__getitem__)
        self.window_state = [0] * len(states)
        for s in states[1:]:
            if self.length[s] >= self.window:
                up = self.link[s]
                self.window_state[s] = s if self.length[up] < self.window else self.window_state[up]
        self.items_at: dict[int, set[str]] = {}
        whole: dict[int, tuple] = {}
        for item, words in coded:
            at = 0
            for i, word in enumerate(words):
                at = self.next[at][word]
                if i + 1 >= self.window:
                    self.items_at.setdefault(self.window_state[at], set()).add(item)
            if 0 < len(words) < self.window:
                whole[at] = (*whole.get(at, ()), (len(words), item))
        self.short_at: list[tuple] = [()] * len(states)
        for s in states[1:]:
            self.short_at[s] = (*self.short_at[self.link[s]], *whole[s]) if s in whole else self.short_at[self.link[s]]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The runs of words within windows, as (start, end), and the items they come from."""
        moves, link, length, window = self.next, self.link, self.length, self.window
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = matched = 0
                continue
            while (to := moves[state].get(word)) is None and state:
                state = link[state]
                matched = length[state]
            if to is None:
                continue
            state, matched = to, matched + 1
            reach = 0
            if matched >= window:
                reach = matched
                items |= self.items_at[self.window_state[state]]
            for n, item in self.short_at[state]:
                if n <= matched:
                    reach = max(reach, n)
                    items.add(item)
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items


def automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each of a bounded number of words."""
    held, size = [], 0
    for item, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), text_bytes()).toLocalIterator():
        words = normal_words(bytes(text))
        if held and size + len(words) > AUTOMATON_WORDS:
            yield ItemAutomaton(held, window)
            held, size = [], 0
        held.append((item, words))
        size += len(words)
    yield ItemAutomaton(held, window)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13, coverage: float = 0.05) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with the item passages found in its text.

    ``items`` has ``item_id`` and ``text``.  A passage is any ``window``
    consecutive words of an item, or the whole of a shorter item.  ``spans``
    are the runs of words that passages cover, ``item_ids`` the items they come
    from, and ``contaminated`` says whether there are any and they cover at
    least the share ``coverage`` of the words.  NULL and empty texts have no
    words and no passages; repeated rows are judged alike; an item without
    ``item_id`` goes by the empty string.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    rows = with_row(docs, text_bytes().alias("text"), F.lit(0).cast("long").alias("n_words"),
                    F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
                    F.expr("cast(array() as array<string>)").alias("item_ids"))
    for i, automaton in enumerate(automata(items, window)):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)  # of bounded size, see automata()

        def scan(batches, shared=shared):
            found = shared.value.scan
            for batch in slices(batches):
                counts, spans, item_ids = [], [], []
                earlier = zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "item_ids")))
                for text, old_spans, old_items in earlier:
                    words = normal_words(text)
                    new_spans, new_items = found(words)
                    counts.append(len(words))
                    spans.append(_merged([*((s["start"], s["end"]) for s in old_spans), *new_spans]))
                    item_ids.append(sorted({*old_items, *new_items}))
                spans = [[{"start": a, "end": b} for a, b in s] for s in spans]
                yield pa.record_batch([batch.column("row"), batch.column("text"), pa.array(counts, pa.int64()),
                                       pa.array(spans, pa.list_(span)), pa.array(item_ids, pa.list_(pa.string()))],
                                      names=batch.schema.names)

        # With several automata each pass is written down, so that a worker holds one of them at a time.
        rows = (materialize(rows) if i else rows).mapInArrow(scan, rows.schema)
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (rows.drop("text").withColumn("n_hit", hits)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(coverage) * F.col("n_words"))))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is contaminated by ``items``; the others stay as they are."""
    return benchmark_passages(docs, items).where(~F.col("contaminated")).select("row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_hit",
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
