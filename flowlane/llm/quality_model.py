"""A quality classifier learned from trusted positives and unlabelled text.

Negatives are not needed: a logistic model minimises the non-negative unbiased risk, in
which unlabelled text stands for negatives once the positives' expected share (the class
prior) is taken off. Features describe a text's form: its length, repetition, symbols
and words.

Null and empty texts have the features of a text without words and get a score like any
other. Repeated rows are scored each; further columns pass through, except those named
like a result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.llm.arrow import add_text_columns
from flowlane.llm.samples import hash_sample
from flowlane.llm.textstats import text_statistics

TRAINING_DOCUMENTS = 10_000
ROUNDS = 600
LEARNING_RATE = 0.05
LEAST_SCORE = 0.3


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text."""
    s = text_statistics(texts)
    words, lines = np.maximum(1, s["n_words"]), np.maximum(1, s["n_lines"])
    return np.column_stack([
        np.log1p(s["n_words"]),
        s["n_repeat_words"] / words,
        np.minimum(1, s["n_symbols"] / words),
        s["n_dup_lines"] / lines,
        np.minimum(20, s["word_chars"] / words),
        s["n_distinct"] / words,
        # Long texts repeat more words by chance.
        s["n_distinct"] / words * np.log1p(s["n_words"]),
        np.minimum(1, s["n_digits"] / np.maximum(1, s["word_chars"])),
    ])


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return logistic(design(rows, self.mean, self.scale) @ self.weights)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def design(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((rows - mean) / scale, -8, 8)
    return np.column_stack([np.ones(len(x)), x])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk for positives that make up ``prior`` of all text.

    Where the unlabelled part's estimate of the negatives' risk falls under zero, the
    model has begun to learn single rows, and the step goes the other way.
    """
    mean = unlabelled.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), 1e-3)
    p, u = design(positive, mean, scale), design(unlabelled, mean, scale)
    weights, speed, size = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, ROUNDS + 1):
        at_p, at_u = p @ weights, u @ weights
        negative_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        as_positive = -prior * p.T @ logistic(-at_p) / len(p)
        as_negative = u.T @ logistic(at_u) / len(u) - prior * p.T @ logistic(at_p) / len(p)
        gradient = as_positive + as_negative if negative_risk >= 0 else -as_negative
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.999 * size + 0.001 * gradient ** 2
        weights = weights - LEARNING_RATE * (speed / (1 - 0.9 ** step)) / (
            np.sqrt(size / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS,
                  key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on about ``rows`` documents labelled 1 and as many without a label.

    If every document has a label, all of them serve as the unlabelled text: it stands for
    the corpus, whose good part the prior takes off. The prior is the share of 1 among all
    labels. Which documents are taken depends on a hash of ``key`` alone. Without labels of
    1, or without documents, every text scores by the prior.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull())
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    trusted = hash_sample(known.where("quality = 1").select(key).distinct(), key, rows)
    ids = docs.select(key).where(F.col(key).isNotNull())
    unlabelled_ids = ids.join(known.select(key), key, "left_anti")
    others = hash_sample(unlabelled_ids if unlabelled_ids.head(1) else ids, key, rows)
    chosen = trusted.withColumn("trusted", F.lit(True)).unionByName(
        others.distinct().withColumn("trusted", F.lit(False)))

    def describe(texts: pa.Array) -> list[pa.Array]:
        found = features(texts)
        return [pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1])
                .cast(pa.list_(pa.float64()))]

    picked = docs.select(key, text).join(F.broadcast(chosen), key).select("trusted", text)
    found = add_text_columns(picked, text, "features array<double>", lambda: describe).select(
        "trusted", "features").collect()
    positive = np.array([r.features for r in found if r.trusted])
    unlabelled = np.array([r.features for r in found if not r.trusted])
    if not len(positive) or not len(unlabelled):
        n = features(pa.array([""])).shape[1]
        share = min(max(0.5 if prior is None else prior, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(n), np.ones(n),
                            np.array([np.log(share / (1 - share))] + [0.0] * n))
    return fit(positive, unlabelled, prior)


def score_quality(df: DataFrame, model: QualityModel, text: str = "text",
                  least_score: float = LEAST_SCORE) -> DataFrame:
    """Add ``score`` (0 to 1, high for good text) and ``predicted`` (1 from ``least_score``)."""

    def score(texts: pa.Array) -> list[pa.Array]:
        found = model.score(features(texts))
        return [pa.array(found), pa.array((found >= least_score).astype(np.int32))]

    return add_text_columns(df, text, "score double, predicted int", lambda: score)
