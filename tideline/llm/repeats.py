"""Windows of tokens that also start in a document with a smaller id.

Comparing every window of a corpus would mean shuffling more than the corpus
itself.  Three steps keep it to a fraction:

1. **Anchors.**  Every window of ``length`` tokens contains a gram of ``gram``
   tokens with the smallest hash among its grams.  Equal windows have equal
   grams there, so it is enough to look at suffixes that start at these
   anchors.  One anchor serves several windows.
2. **Filter.**  Short hashes of the anchors' grams go to hash buckets, which
   answer with one bit each: does another document have that gram?  Anchors
   without are done.
3. **Suffixes.**  The remaining anchors' suffixes, with the few tokens before
   them, go to groups that sort them.  Neighbours in that order share the
   longest prefixes, and runs of neighbours that share enough tokens are equal
   windows.

The documents travel in compressed chunks.  Chunks ask with lists in a fixed
order and get bits in that order back, so answers need no keys, and equal
suffixes of a chunk are sent once: a passage that very many documents share
reaches a group at most once from each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize

CHUNK_BYTES = 4 << 20
#: Text behind one hash bucket or one group of suffixes.
GROUP_BYTES = 16 << 20

_NO_DOC = (1 << 63) - 1  # rows without doc_id come after all others
_STEP = 1 << 20  # tokens looked at together


@dataclass(frozen=True)
class Windows:
    """What to look for: windows of ``length`` tokens, found at anchors of ``gram`` tokens."""

    length: int
    gram: int
    tokens: Callable[[bytes], np.ndarray]  # one number per token of a text

    @property
    def starts(self) -> int:
        """How many windows can share an anchor, starting 0, 1, ... tokens before it."""
        return self.length - self.gram + 1

    @property
    def record(self) -> np.dtype:
        """An anchor's suffix: up to ``length`` tokens from the anchor on, and those before it that windows reach."""
        token = self.tokens(b"").dtype.newbyteorder(">")
        return np.dtype([("doc", "<i8"), ("before", "u1"), ("after", "u1"),
                         ("tokens", token, (self.starts - 1 + self.length,))])


@dataclass
class Chunk:
    """The tokens of some whole documents, end to end."""

    rows: pa.RecordBatch
    docs: np.ndarray  # doc_id per text
    bounds: np.ndarray  # first token of each text, and the end
    tokens: np.ndarray


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of pairs of 64-bit numbers that depends on their order."""
    a = a * np.uint64(0x9E3779B97F4A7C15)
    a = (a ^ a >> np.uint64(32)) + b
    a = a * np.uint64(0xD6E8FEB86659FD93)
    return a ^ a >> np.uint64(29)


def gram_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` tokens, put together from runs of 1, 2, 4, ... tokens."""
    run, done, out, width = mix(tokens.astype(np.uint64), np.uint64(1)), 0, None, 1
    while True:
        if size & width:
            out = run if out is None else mix(out[:len(run) - done], run[done:])
            done += width
        if 2 * width > size:
            return out
        run, width = mix(run[:-width], run[width:]), 2 * width


def anchors(chunk: Chunk, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors and the hashes of their grams."""
    n, length, starts = len(chunk.tokens), windows.length, windows.starts
    sizes = np.diff(chunk.bounds)
    last = np.repeat(chunk.bounds[1:], sizes)  # the end of each token's text
    positions, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    low = np.uint64(2 * _STEP - 1)
    for begin in range(0, n - length + 1, _STEP):
        grams = gram_hashes(chunk.tokens[begin:begin + _STEP + length - 1], windows.gram)
        # The place in the low bits makes the first of equal grams the smallest.
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= starts:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < starts:
            least = np.minimum(least[:len(least) - (starts - width)], least[starts - width:])
        inside = np.arange(begin, begin + len(least)) + length <= last[begin:begin + len(least)]
        found = np.zeros(len(grams), bool)
        found[(least[inside] & low).astype(np.int64)] = True
        at = np.flatnonzero(found)
        positions.append(at + begin)
        hashes.append(grams[at])
    at, first = np.unique(np.concatenate(positions), return_index=True)
    return at, np.concatenate(hashes)[first]


def to_chunks(rows: DataFrame) -> DataFrame:
    """Pack (doc, text, row) rows into chunks of about CHUNK_BYTES of text and write them down once."""
    def pack(batches):
        part, count = TaskContext.get().partitionId(), 0
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            sizes = np.array([len(t) if t is not None else 0 for t in batch.column(1).to_pylist()])
            chunk_of = np.cumsum(sizes) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(chunk_of)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                        writer.write_batch(batch.slice(a, b - a))
                    yield pa.record_batch([pa.array([(part << 32) + count]), pa.array([int(sizes[a:b].sum())]),
                                           pa.array([sink.getvalue().to_pybytes()])], names=["chunk", "size", "data"])
                    count += 1

    return materialize(rows.mapInArrow(pack, "chunk long, size long, data binary"))


def open_chunk(data: bytes, windows: Windows) -> Chunk:
    rows = pa.ipc.open_stream(data).read_next_batch()
    tokens = [windows.tokens(text or b"") for text in rows.column(1).to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
    return Chunk(rows, rows.column(0).to_numpy(), bounds, np.concatenate(tokens))


def _groups_of(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with its places in order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        yield int(keys[order[a]]), order[a:b]


class Question:
    """What one chunk asks, worked out anew, and equally, at each step."""

    def __init__(self, data: bytes, windows: Windows, buckets: int):
        self.windows, self.chunk = windows, open_chunk(data, windows)
        self.at, hashes = anchors(self.chunk, windows)
        self.text = np.searchsorted(self.chunk.bounds, self.at, "right") - 1
        self.doc = self.chunk.docs[self.text]
        self.grams, self.gram = np.unique(hashes, return_inverse=True)
        first, last = np.full(len(self.grams), _NO_DOC), np.full(len(self.grams), -1 << 63)
        np.minimum.at(first, self.gram, self.doc)
        np.maximum.at(last, self.gram, self.doc)
        self.shared = first < last
        self.bucket = (self.grams % np.uint64(buckets)).astype(np.int64)

    def codes(self) -> Iterator[tuple[int, bytes]]:
        """For each bucket short hashes of the chunk's distinct grams."""
        for bucket, rows in _groups_of(self.bucket):
            yield bucket, (self.grams[rows] >> np.uint64(32)).astype("<u4").tobytes()

    def keep_shared(self, answers: dict[int, bytes]) -> None:
        """Go on with the anchors whose gram another document has."""
        for bucket, rows in _groups_of(self.bucket):
            self.shared[rows] |= np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=len(rows)).astype(bool)
        kept = self.shared[self.gram]
        self.at, self.text, self.doc = self.at[kept], self.text[kept], self.doc[kept]
        self._suffixes()

    def _suffixes(self) -> None:
        """One record for equal suffixes, with the smallest doc_id that has it."""
        w, before = self.windows, self.windows.starts - 1
        n, tokens = len(self.at), self.chunk.tokens
        records = np.zeros(n, w.record)
        records["doc"] = self.doc
        records["before"] = np.minimum(self.at - self.chunk.bounds[self.text], before)
        records["after"] = np.minimum(self.chunk.bounds[self.text + 1] - self.at, w.length)
        hashed = mix(records["before"].astype(np.uint64), records["after"].astype(np.uint64))
        for i in range(before + w.length):
            there = (before - i <= records["before"]) & (i - before < records["after"])
            column = np.where(there, tokens[np.clip(self.at + i - before, 0, len(tokens) - 1)], 0) if n else tokens[:0]
            records["tokens"][:, i] = column
            hashed = mix(hashed, column.astype(np.uint64))
        order = np.lexsort((self.doc, hashed))
        new = np.diff(hashed[order], prepend=~hashed[order[:1]]) != 0
        self.records = records[order[new]]
        self.record = np.empty(n, np.int64)
        self.record[order] = np.cumsum(new) - 1

    def removed(self, answers: dict[int, bytes], group: np.ndarray) -> np.ndarray:
        """The tokens covered by windows that also start in a document with a smaller id."""
        w = self.windows
        known = np.zeros((len(self.records), w.starts), bool)
        for g, rows in _groups_of(group):
            bits = np.unpackbits(np.frombuffer(answers[g], np.uint8), count=len(rows) * w.starts)
            known[rows] = bits.reshape(-1, w.starts)
        found = known[self.record] | (self.doc > self.records["doc"][self.record])[:, None]
        back = np.arange(w.starts)
        mine = self.records[self.record]
        found &= (back <= mine["before"][:, None]) & (w.length - back <= mine["after"][:, None])
        rows, steps = np.nonzero(found)
        starts = np.unique(self.at[rows] - steps)
        n = len(self.chunk.tokens) + 1
        return np.cumsum(np.bincount(starts, minlength=n) - np.bincount(starts + w.length, minlength=n))[:-1] > 0


def earlier_windows(records: np.ndarray, order: np.ndarray, windows: Windows) -> np.ndarray:
    """Which windows of sorted suffixes also occur in a document with a smaller id.

    ``order`` sorts ``records`` by suffix.  Suffixes that share d tokens are
    neighbours, a node of depth d in the tree of all suffixes.  A window that
    starts j tokens before the anchor is equal for those that share a node of
    depth ``length - j`` and the j tokens before it.
    """
    rows = records[order]
    before, length = windows.starts - 1, windows.length
    suffix = rows["tokens"][:, before:]
    differ = suffix[1:] != suffix[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    found, left = np.zeros((len(records), windows.starts), bool), np.zeros(len(rows), np.uint64)
    for back in range(windows.starts):
        if back:
            left = mix(left, rows["tokens"][:, before - back].astype(np.uint64))
        node = np.concatenate([[0], np.cumsum(shared < length - back)]).astype(np.uint64)
        valid = np.flatnonzero((rows["before"] >= back) & (rows["after"] >= length - back))
        if not len(valid):
            continue
        key = mix(left[valid], node[valid])
        by_key = np.argsort(key, kind="stable")
        new = np.diff(key[by_key], prepend=~key[by_key[:1]]) != 0
        docs = rows["doc"][valid[by_key]]
        first = np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]
        found[order[valid[by_key]], back] = docs > first
    return found


def suffix_keys(records: np.ndarray, windows: Windows) -> np.ndarray:
    """The suffixes as byte strings that sort like their tokens."""
    suffix = np.ascontiguousarray(records["tokens"][:, windows.starts - 1:])
    return suffix.view(f"V{suffix.dtype.itemsize * windows.length}").ravel()


def without_repeats(docs: DataFrame, windows: Windows, finish: Callable[[bytes, np.ndarray], bytes],
                    resolve: Callable[[list[np.ndarray], Windows], np.ndarray],
                    grouping: Callable[[DataFrame, int], Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """Each row of ``docs`` without its ``text`` as struct ``row``, and what is left of the text.

    Adds ``n_tokens``, ``n_removed``, ``n_spans`` (runs of removed tokens) and
    ``kept``, the bytes that ``finish(text, removed)`` leaves.  ``grouping`` makes
    the function that deals suffix records to groups; ``resolve`` gets a group's
    records, a list per chunk, and returns which of their windows occur earlier.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_DOC)).alias("doc"),
                       F.col("text").cast("binary").alias("text"), F.struct(*rest).alias("row"))
    chunks = to_chunks(rows)
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = max(64, size // GROUP_BYTES)
    group_of = grouping(chunks, buckets)

    def ask_grams(batches):
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                asked = list(Question(data.as_buffer(), windows, buckets).codes())
                yield pa.record_batch([pa.array([b for b, _ in asked], pa.int64()), pa.array([chunk] * len(asked), pa.int64()),
                                       pa.array([c for _, c in asked], pa.binary())], names=["bucket", "chunk", "codes"])

    def answer_grams(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(c, "<u4") for c in table["codes"].to_pylist()]
        _, code, count = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        several = np.split(count[code] > 1, np.cumsum([len(c) for c in codes])[:-1])
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                         "bits": pa.array([np.packbits(s).tobytes() for s in several], pa.binary())})

    answer = "chunk long, bucket long, bits binary"
    shared = materialize(chunks.select("chunk", "data").mapInArrow(ask_grams, "bucket long, chunk long, codes binary")
                         .groupBy("bucket").applyInArrow(answer_grams, answer))

    def question(chunk: pa.Table, answers: dict[int, bytes]) -> Question:
        asked = Question(chunk["data"][0].as_buffer(), windows, buckets)
        asked.keep_shared(answers)
        return asked

    def ask_suffixes(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        out = {"group": [], "chunk": [], "records": []}
        if chunk.num_rows:
            asked = question(chunk, dict(zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist())))
            pack = zstandard.ZstdCompressor(level=1)
            for group, rows in _groups_of(group_of(asked.records)):
                for name, value in zip(out, (group, chunk["chunk"][0].as_py(), pack.compress(asked.records[rows].tobytes()))):
                    out[name].append(value)
        return pa.table({"group": pa.array(out["group"], pa.int64()), "chunk": pa.array(out["chunk"], pa.int64()),
                         "records": pa.array(out["records"], pa.binary())})

    def answer_suffixes(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        records = [np.frombuffer(unpack.decompress(r), windows.record) for r in table["records"].to_pylist()]
        found = np.split(resolve(records, windows), np.cumsum([len(r) for r in records])[:-1])
        return pa.table({"chunk": table["chunk"], "bucket": pa.array([-1 - g for g in table["group"].to_pylist()], pa.int64()),
                         "bits": pa.array([np.packbits(f).tobytes() for f in found], pa.binary())})

    by_chunk = chunks.select("chunk", "data").groupBy("chunk")
    earlier = (by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(ask_suffixes, "group long, chunk long, records binary")
               .groupBy("group").applyInArrow(answer_suffixes, answer))

    def conclude(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        bits = dict(zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist()))
        asked = question(chunk, bits)
        removed = asked.removed({-1 - b: x for b, x in bits.items() if b < 0}, group_of(asked.records))
        kept, counts = [], []
        for text, a, b in zip(asked.chunk.rows.column(1).to_pylist(), asked.chunk.bounds, asked.chunk.bounds[1:]):
            gone = removed[a:b]
            counts.append((int(b - a), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
            kept.append(finish(text, gone) if counts[-1][1] else text)
        numbers = [pa.array(column, pa.int64()) for column in zip(*counts)]
        return pa.table([asked.chunk.rows.column(2), *numbers, pa.array(kept, pa.binary())],
                        names=["row", "n_tokens", "n_removed", "n_spans", "kept"])

    schema = rows.select("row", *(F.lit(0).cast("long").alias(n) for n in ("n_tokens", "n_removed", "n_spans")),
                         F.col("text").alias("kept")).schema
    return by_chunk.cogroup(shared.unionAll(earlier).groupBy("chunk")).applyInArrow(conclude, schema)
