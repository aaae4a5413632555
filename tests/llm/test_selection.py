"""Mixing, importance resampling and hard negatives against brute force on small odd tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import SCHEMA, documents, odd_texts
from tideline.llm import hard_negatives as mining
from tideline.llm import resampling
from tideline.llm.mixing import balanced_copies, mixed_documents


def targets_in_turn(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    """Targets by the rule itself: full sources leave, and the others share what is left."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, still_open, target = share * sum(sizes.values()), set(sizes), {}
    while still_open:
        total = sum(weight[s] for s in still_open)
        full = {s for s in still_open if left * weight[s] / total > limit * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in still_open}
        target |= {s: limit * sizes[s] for s in full}
        left, still_open = left - sum(limit * sizes[s] for s in full), still_open - full
    return target


def test_mix_of_sources(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, f"{rng.choice('abcdefg')}é" if i % 9 else None, "word\t" * rng.choice([0, 1, 2, 3, 3, 3, 12, 40])) for i in range(400)]
    rows += [(500, "only nulls", None), (None, "aé", "no id"), (7, rows[7][1], rows[7][2])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int").repartition(3)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    mix = mixed_documents(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size) for r in mix) == Counter((i, len((t or "").split())) for i, _, t in rows)
    assert Counter(map(tuple, mix)) == Counter(map(tuple, mixed_documents(spark, str(tmp_path)).collect()))
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    want, taken, source_of = targets_in_turn(sizes), Counter(), {i: s for i, s, _ in rows}
    for r in mix:
        source = source_of[r.doc_id] if r.doc_id is not None else "aé"
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source]) and r.taken <= 2 * r.size
        taken[source] += r.taken
    assert {s: taken[s] - want[s] for s in sizes if abs(taken[s] - want[s]) > 1} == {}


def test_mix_over_two_margins(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, rng.choice("ab"), rng.choice(["en", "de", None]), rng.randrange(1, 9)) for i in range(3000)],
                                 "doc_id long, source string, lang string, size long")
    total = docs.agg(F.sum("size")).first()[0]
    sources = spark.createDataFrame([("a", total * 0.6), ("b", total * 0.4)], "source string, target double")
    langs = spark.createDataFrame([("en", total * 0.2), ("de", total * 0.5), (None, total * 0.3)], "lang string, target double")
    mix = balanced_copies(docs, {"source": sources, "lang": langs}, limit=3)
    assert mix.columns == ["doc_id", "source", "lang", "size", "copies"]
    for margin, table in (("source", sources), ("lang", langs)):
        got = {r[0]: r[1] for r in mix.groupBy(margin).agg(F.sum(F.col("copies") * F.col("size"))).collect()}
        assert all(abs(got[name] - target) <= 3 for name, target in map(tuple, table.collect()))
    assert balanced_copies(docs.limit(0), {"source": sources}).count() == 0
    with pytest.raises(ValueError, match="no rates"):
        balanced_copies(docs, {"source": sources.withColumn("target", F.lit(4.0 * total))}, limit=3)


def counted(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def test_importance_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PASS_BYTES", 2000)
    texts, target = odd_texts(seed=5), [(1, "alpha beta gamma delta"), (2, None), (3, "x 12 ÉPSILON x")]
    texts += [(77, "longword" * 40 + " a"), (78, "\x00 null \x00 bytes")]
    docs = documents(spark, texts).repartition(3)
    s, t = (Counter(b for _, text in rows for b in counted(text)[1]) for rows in (texts, target))
    all_s, all_t = sum(s.values()), sum(t.values())
    want = []
    for i, text in texts:
        n, buckets = counted(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    scored = resampling.importance(docs, documents(spark, target)).select("row.doc_id", "n_words", "n_features", "weight", "score")
    assert Counter(map(tuple, scored.collect())) == Counter(want)
    ranks = {r["rank"]: (r.score, r.doc_id) for r in resampling.ranked_draw(scored, percent=30).collect() if r["rank"]}
    long = sorted((-row[4], row[0]) for row in want if row[1] >= 20 and row[0] is not None)
    drawn = sum(row[1] >= 20 for row in want) * 30 // 100
    assert sorted(ranks) == list(range(1, drawn + 1))
    ranked = [ranks[k] for k in sorted(ranks)]
    assert [(-score, i) for score, i in ranked if i is not None] == long[:sum(i is not None for _, i in ranked)]
    picked = resampling.resample(docs, documents(spark, target), percent=30)
    assert picked.columns == docs.columns and picked.count() == drawn
    assert resampling.resample(docs.limit(0), documents(spark, target)).count() == 0
    assert spark.createDataFrame([], SCHEMA).count() == resampling.importance(docs.limit(0), docs.limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_ROWS", 150)
    monkeypatch.setattr(mining, "BLOCK_ROWS", 20)
    monkeypatch.setattr(mining, "SCORED_ROWS", 10)
    rng = np.random.default_rng(6)
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.integers(-9, 10, 5) / 256 + (i % 3) / 64]) for i in range(500)]
    rows += [(600 + i, i % 2, [0.03] * 5) for i in range(60)]  # copies, so equal scores
    rows += [(700, 1, None), (710, None, [1.0] * 5), (720, 1, [math.nan] * 5), (730, 0, [None, *[1.0] * 4]), (None, 0, [1.0] * 5),
             (740, 1, [1.0, 2.0]), (741, 1, [2.0, 1.0]), (742, 2, [1.0, 1.4]), (750, 1, []), (13, *rows[13][1:]), (20, *rows[20][1:])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    whole = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows if i is not None and label is not None and v
             and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for a, label, v in {i: (i, label, v) for i, label, v in whole if i % 10 == 0}.values():
        scored = sorted((-int(v @ w), i, other) for i, other, w in whole if i != a and len(w) == len(v))
        for s, p, _ in [row for row in scored if row[2] == label][:4]:
            window = [(n, -m) for m, n, other in scored if other != label and 80 * -s <= 100 * -m <= 100 * -s][:3]
            want += [(a, p, rank + 1, n, -s, m) for rank, (n, m) in enumerate(window)]
    found = mining.hard_negatives(table.repartition(4), F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 300
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
