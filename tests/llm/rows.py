"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, `row` int, places string, kept string"


def documents(spark, texts):
    """A table of (doc_id, text) pairs with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, n, "x", None) for n, (i, t) in enumerate(texts)], SCHEMA)


def odd_texts(seed=1, n=40):
    """Random texts over a few words that share passages, with NULL, empty and repeated rows and one long text."""
    rng = random.Random(seed)
    words = ["alpha", "beta", "Gamma", "delta,", "épsilon", "zeta.", "x", "12", "don't", "　wide", "<|endoftext|>"]
    passage = " ".join(rng.choice(words) for _ in range(40))
    rows = []
    for i in range(n):
        own = " ".join(rng.choice(words) + rng.choice(["", "", "", "\n", "  ", "\t"]) for _ in range(rng.randrange(1, 60)))
        rows.append((i, f"{own} {passage[rng.randrange(80):]} {own[:50]}" if i % 3 == 0 else own))
    rows += [(n, None), (n + 1, ""), (n + 2, " \n "), (5, rows[5][1]), (None, rows[6][1]), (n + 3, rows[7][1]),
             (n + 4, " ".join(rng.choice(words) for _ in range(30_000))), (n + 5, "aaaa " * 300)]
    rng.shuffle(rows)
    return rows
