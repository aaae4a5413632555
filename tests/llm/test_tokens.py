"""Packing, token counts and token files against the tokenizer library itself."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from rows import SCHEMA, documents, odd_texts
from tideline.llm.arrow import tokenizer_file
from tideline.llm.packing import pack
from tideline.llm.pieces import Encoder, PieceValues
from tideline.llm.token_counts import token_counts
from tideline.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from tideline.session import scratch_path


def library_ids(name, text):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


def ids_of(blob):
    return np.frombuffer(blob, "<u4").tolist()


def test_words_next_to_line_breaks_are_remembered():
    made = []
    values = PieceValues(lambda piece: made.append(piece) or piece)
    texts = ["one two\nthree four", "five four\nthree two", "\n\nsix\nthree two"]
    assert ["".join(values.of_text(t)) for t in texts] == texts
    assert made == ["one", " two", "\nthree", " four", "five", "\n\nsix"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_line_breaks_do_not_change_ids(name):
    encoder = Encoder(tokenizer_file(name))
    words = ["One", "two,", "don't", "'s", "12", "é", "x.", "<|endoftext|>"]
    for gap in ("\n", " \n", "\n ", "\n\n", "\r\n", "\n\t"):
        for text in (gap.join(words), gap + "a b" + gap, " ".join(words) + gap + "a\nb c"):
            assert encoder.encode(text).tolist() == library_ids(name, text)


def test_packing_joins_all_tokens_and_cuts_them_evenly(spark):
    texts = odd_texts()
    pieces = pack(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), end_id=2, length=64).collect()
    stream = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    assert [p.sequence_id * 64 + p.offset for p in stream] == [0, *np.cumsum([p.length for p in stream])[:-1]]
    assert all(0 < p.length <= 64 - p.offset and len(ids_of(p.ids)) == p.length for p in stream)
    joined, found = [], []
    for p in stream:
        assert p.start == len(joined)
        joined += ids_of(p.ids)
        if len(joined) == p.doc_tokens:
            found.append((str(p.doc_id), joined))
            joined = []
    assert not joined
    assert sorted(found) == sorted((str(i), [*library_ids("word_bpe_49k.json", t), 2]) for i, t in texts)


def test_token_counts_equal_the_library(spark):
    texts = [*odd_texts(2), (900, "\x1c a\x1f  b\x85c   'S it's I'LL 1234 ́é"), (901, "  <|endoftext|><|endoftext|> x ")]
    rows = token_counts(documents(spark, texts), tokenizer_file("byte_bpe_50k.json"), limit=20).collect()
    want = [(str(i), len((t or "").encode()), n := len(library_ids("byte_bpe_50k.json", t)), n > 20) for i, t in texts]
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == sorted(want)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for n in (1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        planes = to_planes(ids, bits)
        assert len(planes) == (32 if bits else 4)
        assert from_planes(planes, n).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_hold_all_documents_in_order(spark, bits):
    texts, path = odd_texts(3), scratch_path(spark, "files")
    write_token_files(documents(spark, texts), path, tokenizer_file("byte_bpe_50k.json"), end_id=0, bits=bits)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    want = sorted((str(i), [*library_ids("byte_bpe_50k.json", t), 0]) for i, t in texts)
    assert sorted((str(r.doc_id), ids_of(r.ids)) for r in rows) == want


def test_empty_tables(spark):
    none, path = spark.createDataFrame([], SCHEMA), scratch_path(spark, "files")
    assert pack(none, tokenizer_file("word_bpe_49k.json"), end_id=2).count() == 0
    assert token_counts(none, tokenizer_file("byte_bpe_50k.json"), limit=1).count() == 0
    write_token_files(none, path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    assert read_token_files(spark, path).count() == 0
