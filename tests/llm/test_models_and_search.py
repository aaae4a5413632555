"""Top-k search against brute force, the toxicity chain on held-out rows, and license notices."""

import math
import random

import numpy as np

from rows import SCHEMA, documents
from tideline.llm import top_k as search
from tideline.llm.license_scan import document_licenses, license_passages
from tideline.llm.toxicity import toxicity, without_toxic
from pyspark.sql import functions as F


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "PART_BYTES", 500)  # several shards and blocks
    monkeypatch.setattr(search, "TILE_ROWS", 5)
    monkeypatch.setattr(search, "FAN_IN", 2)
    rng = np.random.default_rng(8)
    rows = [(int(i), [float(x) for x in rng.integers(-3, 4, 4) / 100]) for i in range(120)]
    rows += [(200, [0.5] * 3), (210, [1.0, 2.0]), (220, [3.0, -1.0]), (230, None), (240, [math.nan, 1.0, 1.0, 1.0]),
             (250, [None, 1.0, 1.0, 1.0]), (None, [1.0] * 4), (13, rows[13][1]), (260, [1e9, 0.0, 0.0, 1e9])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(5)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for q, a in {(i, tuple(v)) for i, v in whole if i % 10 == 0}:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(b) == len(a))[:3]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, search.top_k(table, F.col("vec_id") % 10 == 0, k=3).collect())) == sorted(want)
    assert search.top_k(table.limit(0), F.col("vec_id") % 10 == 0, k=3).count() == 0


def test_toxicity_on_held_out_documents(spark):
    # The "insults" are made-up words.
    rng, common, insults = random.Random(9), [f"word{i}" for i in range(200)], ["grobnik", "zarfle", "plonkwit"]
    texts, toxic = [], {}
    for i in range(600):
        words = [rng.choice(common) for _ in range(50)]
        toxic[i] = int(i % 4 == 0)
        for _ in range(2 * toxic[i]):
            words[rng.randrange(50)] = rng.choice(insults)
        texts.append((i, " ".join(words)))
    labels = [(i, 1 - toxic[i] if i % 8 else 1, toxic[i]) for i in range(300)] + [(3, None, 1), (4, 1, None), (None, 1, 1), (0, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = documents(spark, [*texts, (700, None), (701, ""), (None, texts[1][1]), (5, texts[5][1])])
    scored = toxicity(docs, labels, ("quality", "toxic")).collect()
    held_out = [r for r in scored if r.row.doc_id is not None and 300 <= r.row.doc_id < 600]
    right = sum((r.probabilities[1] >= 0.5) == bool(toxic[r.row.doc_id]) for r in held_out)
    assert len(scored) == 604 and right >= 0.97 * len(held_out)
    left = without_toxic(docs, labels)
    assert left.columns == docs.columns and {None, 700, 701, 5} <= {r.doc_id for r in left.collect()}
    assert without_toxic(docs, labels.limit(0)).count() == 604
    assert without_toxic(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_license_notices(spark):
    long = " ".join(f"term{i}" for i in range(40))
    templates = spark.createDataFrame([("short", "free as in all birds"), ("long", long), ("tiny", "too few words"), ("none", None)], "license string, text string")
    edited = long.replace("term7 ", "changed ").split()
    docs = documents(spark, [
        (1, "Some text. Free, as in ALL birds! More text."), (2, "free as in birds all"), (3, f"x y {long.upper()} z"),
        (4, " ".join(edited)), (5, " ".join(long.split()[:20])), (6, None), (7, ""), (8, "too few words"), (1, "free as in all birds"),
        (None, "free as in all birds"), (9, "filler " * 5000 + "free as in all birds"), (10, "free as in all birds " * 50)])
    found = license_passages(docs, templates)
    got = {(r.doc_id, r.license): r.containment for r in found.collect()}
    assert set(got) == {(1, "short"), (3, "long"), (4, "long"), (8, "tiny"), (None, "short"), (9, "short"), (10, "short")}
    assert got[3, "long"] == 1 and 0.8 <= got[4, "long"] < 1
    assert license_passages(docs.limit(0), templates).count() == 0
    assert not any(kind in found._jdf.queryExecution().toString() for kind in ("Python", "Arrow", "Pandas"))


def test_short_and_common_notices(spark, tmp_path):
    # Made-up texts around common wordings.
    lines = {"All rights reserved.": "all-rights-reserved", "SPDX-License-Identifier: MIT": "MIT-SPDX",
             "Licensed under the MIT License": "MIT", "Released under the MIT License.": "MIT",
             "Licensed under the Apache License, Version 2.0": "Apache-2.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    texts = [(i, f"{before}{line}{after}") for i, (line, before, after) in enumerate(
        (line, before, after) for line in lines for before, after in (("", ""), ("some words\n", "\nmore words here")))]
    documents(spark, [*texts, (99, "All rights are reserved under the license")]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.license, r.n_places) for r in document_licenses(spark, str(tmp_path)).collect()}
    assert found == {(i, name, 1) for i, name in enumerate(name for name in lines.values() for _ in range(2))}


def test_single_shingle_between_any_words(spark):
    templates = spark.createDataFrame([("short", "free as in all birds")], "license string, text string")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.format_string("a%d free as in all birds b%d", "id", "id").alias("text"))
    assert license_passages(docs, templates).count() == 40_000


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(10)
    texts = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(80))) for i in range(30)]
    item = " ".join(f"q{i}" for i in range(30))
    texts += [(100, texts[3][1]), (101, f"{item} end"), (102, None), (103, ""), (None, texts[4][1])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {*range(30), 102}
