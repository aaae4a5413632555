"""Repeated passages, near copies and benchmark passages against brute force."""

import re

import numpy as np
import pytest
import xxhash

from rows import SCHEMA, documents, odd_texts
from tideline.llm import simhash, substring_dedup, suffix_dedup
from tideline.llm.components import components
from tideline.llm.decontamination import ItemAutomaton, benchmark_passages, normal_words, without_contaminated
from tideline.llm.repeats import Windows, to_chunks
from tideline.llm.substring_dedup import repeats_removed, without_repeated_passages


def repeated(texts, length, tokens):
    """Per row its tokens and which of them lie in a window that a smaller doc_id has."""
    first = {}
    keyed = [(1 << 63 if i is None else i, tokens((t or "").encode())) for i, t in texts]
    for i, units in keyed:
        for a in range(len(units) - length + 1):
            key = tuple(units[a:a + length])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, units in keyed:
        gone = [False] * len(units)
        for a in range(len(units) - length + 1):
            if first[tuple(units[a:a + length])] < i:
                gone[a:a + length] = [True] * length
        out.append((units, gone))
    return out


@pytest.mark.parametrize("operator, length, tokens, join", [
    (without_repeated_passages, 13, bytes.split, lambda kept: b" ".join(kept)),
    (suffix_dedup.without_repeated_bytes, 50, list, bytes),
])
def test_repeats_equal_brute_force(spark, monkeypatch, operator, length, tokens, join):
    monkeypatch.setattr(suffix_dedup, "BATCH_SUFFIXES", 8)
    texts = [(i, t if t is None else t[:3000]) for i, t in odd_texts(4)]
    docs = documents(spark, texts).repartition(5)
    got = {r.row["row"]: r for r in operator(docs, length).collect()}
    assert len(got) == len(texts)
    for n, (units, gone) in enumerate(repeated(texts, length, tokens)):
        row = got[n]
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert (row.n_tokens, row.n_removed, row.n_spans) == (len(units), sum(gone), spans)
        left = bytes(row.kept or b"")
        assert join(tokens(left)) == join([u for u, g in zip(units, gone) if not g])
        assert (row.kept is None) == (texts[n][1] is None)


def test_cut_texts_keep_columns_and_spacing(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = documents(spark, [(1, f"one\n{passage}\ttwo"), (2, f"three  four\n{passage}\n\nfive  six"), (3, "kept  as is ")])
    rows = {r.doc_id: r for r in repeats_removed(docs).collect()}
    assert repeats_removed(docs).columns == docs.columns
    assert rows[1].text == f"one\n{passage}\ttwo" and rows[3].text == "kept  as is "
    assert rows[2].text == "three  four\nfive  six" and rows[2].row == 1


def test_passages_that_differ_in_one_word_stay(spark):
    # Made-up names whose 32-bit xxHashes are equal.
    names = "user33130", "user131969"
    assert len({xxhash.xxh32_intdigest(n) for n in names}) == 1
    line = " ".join(f"w{i}" for i in range(12))
    docs = documents(spark, [(i, f"{line} {name}") for i, name in enumerate(names)])
    assert [r.n_removed for r in without_repeated_passages(docs).collect()] == [0, 0]


def test_prefixes_that_are_frequent_only_in_total_are_made_longer(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP_SUFFIXES", 5)
    rng = np.random.default_rng(11)
    text = " ".join(f"w{i}" for _ in range(40) for i in rng.permutation(2000))  # each word is one in 2,000
    windows = Windows(13, 9, substring_dedup.word_codes)
    rows = spark.createDataFrame([(1, text.encode(), 0)], "doc long, text binary, row int")
    group_of = substring_dedup.prefix_groups(windows)(to_chunks(rows), 64)
    records = np.zeros(30, windows.record)
    records["tokens"] = rng.integers(0, 1 << 64, records["tokens"].shape, dtype=np.uint64)
    records["tokens"][:, windows.starts - 1] = substring_dedup.word_codes(b"w7")[0]
    assert len(set(group_of(records).tolist())) > 10


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 201), (201, 200), (7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(61)}) == len({roots[100 + i] for i in range(40)}) == 1
    assert len(set(roots.values())) == 3


def brute_components(prints, max_bits):
    parent = list(range(len(prints)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                parent[root(i)] = root(j)
    return [root(i) for i in range(len(prints))]


@pytest.mark.parametrize("block_rows", [simhash.BLOCK_ROWS, 3])
def test_near_links_connect_exactly_what_is_near(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 64, 12, dtype=np.uint64)
    prints = {0, *(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for c in centres for _ in range(25))}
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, block_rows).collect()
    place = {p: i for i, p in enumerate(signed)}
    assert all((prints[place[a]] ^ prints[place[b]]).bit_count() <= 4 for a, b in links)
    group = list(range(len(prints)))
    for a, b in links:
        old, new = group[place[a]], group[place[b]]
        group = [new if g == old else g for g in group]
    want = brute_components(prints, 4)
    assert len(set(zip(group, want))) == len(set(group)) == len(set(want))


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    texts = odd_texts(6)
    texts += [(500 + i, (texts[0][1] or "base") + " tail" * (i % 2)) for i in range(4)]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = [plain_fingerprint(t) for _, t in texts]
    groups = brute_components(prints, 4)
    smallest = {}
    for (i, _), g in zip(texts, groups):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    want = sorted((str(i), p, smallest.get(g)) for (i, _), p, g in zip(texts, prints, groups))
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in rows) == want
    kept = simhash.one_per_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_different_texts_without_own_ids_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5])]
    kept = simhash.one_per_group(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted(
        (str(i), t) for i, t in zip((None, None, 1, 7, 7, 8), texts))


def test_automaton_finds_all_windows():
    rng = np.random.default_rng(7)
    for _ in range(60):
        items = [(f"i{n}", [b"%d" % w for w in rng.integers(0, 3, rng.integers(0, 9))]) for n in range(4)]
        words = [b"%d" % w for w in rng.integers(0, 4, 40)]
        hit, found = set(), set()
        for item, own in items:
            size = min(4, len(own))
            for a in range(len(own) - size + 1) if size else ():
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == own[a:a + size]:
                        hit |= {*range(b, b + size)}
                        found.add(item)
        spans, names = ItemAutomaton(items, 4).scan(words)
        assert {i for a, b in spans for i in range(a, b)} == hit and names == found


def test_contamination_with_one_and_many_automata(spark, monkeypatch):
    item = " ".join(f"Q{i}!" for i in range(20))
    items = spark.createDataFrame([(1, item, "x"), (2, "short one", None), (3, None, None), (3, "", None)], "item_id long, text string, spans string")
    docs = documents(spark, [(1, f"a b {item.lower()} c"), (2, "a Short, ONE b " + "w " * 50), (3, None), (4, ""), (5, "q1 q2"), (1, "short one")])
    for words in (400_000, 5):
        monkeypatch.setattr("tideline.llm.decontamination.AUTOMATON_WORDS", words)
        got = {r.row["row"]: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in benchmark_passages(docs, items).collect()}
        assert got == {0: (23, 20, ["1"], True), 1: (54, 2, ["2"], False), 2: (0, 0, [], False), 3: (0, 0, [], False),
                       4: (2, 0, [], False), 5: (2, 2, ["2"], True)}
    left = without_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.row for r in left.collect()) == [1, 2, 3, 4]
    assert normal_words("Été-x_Y9".encode()) == ["Été".encode(), b"x", b"y9"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert without_repeated_passages(none).count() == suffix_dedup.without_repeated_bytes(none).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.one_per_group(none).count() == 0
    assert without_contaminated(none, items).count() == 0
    assert without_contaminated(documents(spark, [(1, "a")]), items).count() == 1
