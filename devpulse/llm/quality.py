"""Quality classifier learnt from trusted positives and unlabelled text.

Good examples are labelled, the rest of the web text is not, and nothing is
taken as bad for want of a label. With the share of good text (the class prior)
known, the risk of calling bad text good follows from the unlabelled text and
the positives alone. The model minimises that risk, kept from falling below
zero, which is what overfitting would make it do.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import map_batches, utf8

#: Most rows of each kind, positives and unlabelled text, that the classifier is fitted on.
SAMPLE_ROWS = 4_000
#: Least score of a text that passes.
GOOD = 0.7
#: Kind of each byte: 0 space, 1 capital, 2 small letter, 3 digit, 4 beyond ASCII, 5 sentence mark, 6 other.
KIND = np.array([
    0 if c <= 32 else 1 if 65 <= c <= 90 else 2 if 97 <= c <= 122 else 3 if 48 <= c <= 57 else 4 if c >= 128 else 5 if chr(c) in ".,;:?'\"-()" else 6
    for c in range(256)
])
N_FEATURES = 11


def features(text: bytes) -> list[float]:
    """How a text is written: kinds of characters, repetition and length, never what it is about."""
    words = text.lower().split()
    if not words:
        return [0.0] * (N_FEATURES - 1) + [1.0]
    n = len(words)
    kinds = np.bincount(KIND[np.frombuffer(text, np.uint8)], minlength=7)
    shares = np.sqrt(kinds[[1, 3, 4, 5, 6]] / kinds[1:].sum())
    lines = [x for x in text.split(b"\n") if x]
    return [
        *shares,
        (sum(map(operator.eq, words, words[1:])) / n) ** 0.5,
        len(set(words)) / n**0.9,
        1 - len(set(lines)) / len(lines),
        np.log1p(n) / 10,
        kinds[1:].sum() / n / 10,
        0.0,
    ]


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        w1, b1, w2, b2 = self.weights
        hidden = np.tanh((x - self.centre) / self.scale @ w1 + b1)
        return 1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 1500, rate: float = 0.01) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient steps with momentum.

    The risk is prior * loss(positives as good) + max(0, loss(unlabelled as bad)
    - prior * loss(positives as bad)), with the logistic loss. Where the second
    part falls below zero, a step raises it again.
    """
    rng = np.random.default_rng(7)
    both = np.concatenate([positive, unlabelled])
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    x = (both - centre) / scale
    p, u = len(positive), len(unlabelled)
    w = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for step in range(1, steps + 1):
        h = np.tanh(x @ w[0] + w[1])
        z = h @ w[2] + w[3]
        good = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        bad_loss = np.logaddexp(0, z)
        slope = np.empty(p + u)
        if bad_loss[p:].mean() >= prior * bad_loss[:p].mean():
            slope[:p] = prior * ((good[:p] - 1) - good[:p]) / p
            slope[p:] = good[p:] / u
        else:
            slope[:p] = prior * good[:p] / p
            slope[p:] = -good[p:] / u
        back = slope[:, None] * w[2] * (1 - h * h)
        grads = [x.T @ back + 1e-4 * w[0], back.sum(axis=0), h.T @ slope + 1e-4 * w[2], np.array([slope.sum()])]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            w[i] = w[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, scale, tuple(w))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``: 1 good) which of ``docs`` are good.

    At most ``SAMPLE_ROWS`` positives and as many unlabelled texts are used,
    chosen by a hash of their ids; of rows that repeat an id one is used. The class prior is the share of good texts among
    the labelled ones. Without positives or texts there is nothing to learn, and
    every text scores one half.
    """
    known = labels.filter("quality is not null and doc_id is not null")
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]

    def some(rows: DataFrame, good: int) -> DataFrame:
        return rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).withColumn("good", F.lit(good))

    chosen = some(known.filter("quality = 1"), 1).unionByName(some(docs, 0))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = [features(t) for t in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("doc_id"), batch.column("good"), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "good", "x"])

    sample = utf8(docs.select("doc_id", "text").join(chosen, "doc_id"), "doc_id", "good")
    rows = map_batches(sample, run, "doc_id long, good int, x array<double>").groupBy("doc_id", "good").agg(F.min("x").alias("x")).orderBy("doc_id").collect()
    positive, unlabelled = (np.array([r.x for r in rows if r.good == g]).reshape(-1, N_FEATURES) for g in (1, 0))
    if not len(positive) or not len(unlabelled):
        zero = (np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1))
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), zero)
    return fit(positive, unlabelled, min(max(prior, 0.01), 0.99))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of a text (0 to 1, higher: better); a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t or b"") for t in texts]).reshape(-1, N_FEATURES)))

    return score(text.cast("binary"))
