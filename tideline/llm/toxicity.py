"""Toxicity: a chain of linear classifiers over the words of a text.

The categories are predicted one after another.  Each category has a logistic
model over the set of words, and every later model also sees the probabilities
of the earlier categories.  Those are made out of fold for the training rows:
a row's probability comes from a model that was fitted without it, so a later
model learns how far it can trust them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import read_table, slices, text_bytes, with_row
from tideline.llm.decontamination import normal_words

FEATURES = 1 << 18
#: The chain is fitted on so many labelled documents at most.
SAMPLE_ROWS = 16_000


def word_features(text: bytes) -> np.ndarray:
    """Hashed indices of the distinct words of a text."""
    words = set(normal_words(text))
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words)) % FEATURES)


@dataclass
class LinearModel:
    weights: np.ndarray
    earlier: np.ndarray  # weights of the earlier categories' probabilities
    bias: float

    def logit(self, words: np.ndarray, earlier: Sequence[float]) -> float:
        return float(self.weights[words].sum() + self.earlier @ np.asarray(earlier, float) + self.bias)


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def telling_words(rows: np.ndarray, columns: np.ndarray, truth: np.ndarray, share: float, evidence: float):
    """The features that depend on the label, and the log-odds that each one adds.

    A feature counts if its rows hold more or fewer positives than chance would
    give, by ``evidence`` standard deviations.  The others only let a model learn
    its rows by heart.
    """
    n = np.bincount(columns, minlength=FEATURES)
    positive = np.bincount(columns, truth[rows], FEATURES)
    spread = np.sqrt(n * share * (1 - share))
    telling = np.flatnonzero((n > 0) & (np.abs(positive - n * share) >= evidence * spread))
    n, positive, prior = n[telling], positive[telling], 10  # as if ten average rows had each feature as well
    return telling, (np.log((positive + prior * share) / share)
                     - np.log((n - positive + prior * (1 - share)) / (1 - share)))


def fit(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, truth: np.ndarray,
        steps: int = 200, decay: float = 1e-5, evidence: float = 6) -> LinearModel:
    """Logistic regression by accelerated gradient steps.

    ``rows`` and ``columns`` list the words of each row; ``earlier`` has a
    column per earlier category.  Words enter with the log-odds they add alone, so
    that the telling ones are learnt first, and centred, so that steps can be long.
    """
    share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    telling, odds = telling_words(rows, columns, truth, share, evidence)
    kept = np.isin(columns, telling)
    rows, place, n, k = rows[kept], np.searchsorted(telling, columns[kept]), len(truth), len(telling)
    mean = odds * np.bincount(place, minlength=k) / n
    earlier_mean = earlier.mean(axis=0)
    centred = earlier - earlier_mean

    def forward(w):
        return np.bincount(rows, (odds * w)[place], n) - mean @ w

    def backward(error):
        return odds * np.bincount(place, error[rows], k) / n - mean * error.mean()

    direction, curvature = np.ones(k), 0.0
    for _ in range(10):  # power iteration for the largest curvature
        direction = backward(forward(direction))
        curvature = np.linalg.norm(direction)
        direction /= max(curvature, 1e-12)
    rate = 4 / (1.3 * curvature + (centred ** 2).sum() / n + 1)

    w = np.concatenate([np.zeros(k + earlier.shape[1]), [np.log(share / (1 - share))]])
    ahead = w
    for step in range(steps):
        error = _sigmoid(forward(ahead[:k]) + centred @ ahead[k:-1] + ahead[-1]) - truth
        gradient = np.concatenate([backward(error), centred.T @ error / n, [error.mean()]])
        gradient[:-1] += decay * ahead[:-1]
        new = ahead - rate * gradient
        ahead, w = new + step / (step + 3) * (new - w), new
    weights = np.zeros(FEATURES, np.float32)
    weights[telling] = odds * w[:k]
    return LinearModel(weights, w[k:-1], float(w[-1] - mean @ w[:k] - earlier_mean @ w[k:-1]))


def fit_chain(texts: Sequence[np.ndarray], truths: np.ndarray, folds: int = 3) -> list[LinearModel]:
    """One model per column of ``truths``, in order, for rows with the given word features."""
    n, categories = truths.shape
    rows = np.repeat(np.arange(n), [len(t) for t in texts])
    columns = np.concatenate([np.zeros(0, np.int64), *texts])
    earlier, fold, chain = np.zeros((n, 0)), np.arange(n) % folds, []
    for category in range(categories):
        truth = truths[:, category].astype(float)
        chain.append(fit(rows, columns, earlier, truth))
        if category + 1 < categories:
            out = np.zeros(n)
            for f in range(folds):
                rest, own = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                kept = fold[rows] != f
                if len(rest):
                    model = fit(np.searchsorted(rest, rows[kept]), columns[kept], earlier[rest], truth[rest])
                    out[own] = [_sigmoid(model.logit(texts[i], earlier[i])) for i in own]
            earlier = np.column_stack([earlier, out])
    return chain


def training_rows(docs: DataFrame, labels: DataFrame, categories: Sequence[str], limit: int):
    """Word features and labels of up to ``limit`` labelled documents, picked by a hash of ``doc_id``."""
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def features(batches):
        for batch in slices(batches):
            words = [word_features(t).astype("<i4").tobytes() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(words, pa.binary()), batch.column(1), batch.column(2)],
                                  names=["words", "truth", "doc_id"])

    truth = F.array(*(F.col(c).cast("double") for c in categories)).alias("truth")
    rows = (docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(picked), "doc_id")  # at most limit rows
            .select("text", truth, F.col("doc_id").cast("long").alias("doc_id"))
            .mapInArrow(features, "words binary, truth array<double>, doc_id long")
            .groupBy("doc_id").agg(F.max(F.struct("words", "truth")).alias("row")).orderBy("doc_id").select("row.*").collect())
    return ([np.frombuffer(r.words, "<i4").astype(np.int64) for r in rows],
            np.array([r.truth for r in rows], float).reshape(-1, len(categories)))


def toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], limit: int = SAMPLE_ROWS) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``probabilities``, one per category in chain order.

    ``labels`` has ``doc_id`` and a 0/1 column per category.  Rows with a NULL
    label aren't used for fitting, and of repeated labels one counts.  A NULL or
    empty text is scored by its lack of words, repeated rows alike.  Without
    any labelled document all probabilities are 0.
    """
    texts, truths = training_rows(docs, labels, categories, limit)
    chain = docs.sparkSession.sparkContext.broadcast(fit_chain(texts, truths) if texts else [])  # FEATURES weights each

    def score(batches):
        for batch in slices(batches):
            scores = []
            for text in batch.column("text").to_pylist():
                words, found = word_features(text), []
                for model in chain.value:
                    found.append(float(_sigmoid(model.logit(words, found))))
                scores.append(found or [0.0] * len(categories))
            yield pa.record_batch([batch.column("row"), batch.column("text"), pa.array(scores, pa.list_(pa.float64()))],
                                  names=batch.schema.names)

    rows = with_row(docs, text_bytes().alias("text"), F.expr("cast(array() as array<double>)").alias("probabilities"))
    return rows.mapInArrow(score, rows.schema).drop("text")


#: The labelled categories in chain order: how clean a text is helps to tell whether it is toxic.
CATEGORIES = ("quality", "toxic")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that are more likely toxic than not."""
    return toxicity(docs, labels, CATEGORIES).where(F.element_at("probabilities", -1) < 0.5).select("row.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category probabilities of every document and whether it counts as toxic."""
    scored = toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), CATEGORIES)
    return scored.select(F.col("row.doc_id").alias("doc_id"),
                         *(F.col("probabilities")[i].alias(f"p_{c}") for i, c in enumerate(CATEGORIES)),
                         (F.element_at("probabilities", -1) >= 0.5).alias("toxic"))
