"""Text quality by a support vector machine over naive Bayes features.

A text's features are the n-grams of characters it holds and how much it repeats its
words. Each is scaled by the log of how much likelier it is in good texts than in bad
ones; a linear hinge-loss model over the scaled features is fitted by dual coordinate
descent, and a logistic curve turns its margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.presence import gram_buckets

LONGEST_GRAM = 3
BUCKET_BITS = 16
REPEAT_STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
VARIETY_STEPS = np.array([0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
FEATURES = (1 << BUCKET_BITS) + 2 * (len(REPEAT_STEPS) + len(VARIETY_STEPS) + 2)


def text_features(text: str) -> np.ndarray:
    """Numbers of the features that a text has."""
    words = text.split()
    twice = sum(map(str.__eq__, words, words[1:])) / max(1, len(words) - 1)
    variety = len(set(words)) / max(1, len(words))
    steps = (int(np.searchsorted(REPEAT_STEPS, twice)), len(REPEAT_STEPS) + 1 + int(np.searchsorted(VARIETY_STEPS, variety)))
    return np.concatenate((gram_buckets(text, LONGEST_GRAM, BUCKET_BITS), (1 << BUCKET_BITS) + np.array(steps)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each feature's share among good rows' features over its share among bad ones', one added to each count."""
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side] or [np.zeros(0, int)]), minlength=FEATURES) + 1.0 for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def hinge_weights(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray, cost: float = 1.0, passes: int = 30) -> np.ndarray:
    """Weights of the scaled features, the last one the intercept, by dual coordinate descent.

    Each row's scaled features have length one. Both classes get the same total cost.
    """
    weights, dual, order = np.zeros(FEATURES + 1), np.zeros(len(rows)), np.random.default_rng(0)
    values = [ratios[r] / max(1e-9, np.linalg.norm(ratios[r])) for r in rows]
    sign = np.where(good, 1.0, -1.0)
    limit = np.where(good, cost * len(rows) / (2 * max(1, good.sum())), cost * len(rows) / (2 * max(1, (~good).sum())))
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            new = min(max(dual[i] - slack / 2, 0.0), limit[i])  # a row and its intercept have squared length 2
            if step := (new - dual[i]) * sign[i]:
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve that fits the labels best, by Newton's method."""
    x = np.stack((margins, np.ones(len(margins))), axis=1)
    # Labels a little inside 0 and 1 keep the curve finite where the classes are parted.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * at)
        at += np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float]

    def margin(self, features: np.ndarray) -> float:
        scale = self.ratios[features]
        return float(self.weights[features] @ scale / max(1e-9, np.linalg.norm(scale)) + self.weights[-1])

    def score(self, text: str) -> float:
        slope, intercept = self.curve
        return float(1 / (1 + np.exp(-np.clip(slope * self.margin(text_features(text)) + intercept, -30, 30))))


def fit_quality_model(docs: DataFrame, labels: DataFrame, trainable: Column | None = None, sample_rows: int = 8000) -> QualityModel:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    At most ``sample_rows`` labelled rows are used, those with the smallest hash of the
    id; ``trainable`` can exclude ids. A quarter of them isn't fitted but sets the
    curve that turns margins into scores. Null labels and ids teach nothing; without
    labels of both kinds every text scores the share of good labels. Of rows that repeat
    an id, one text counts.
    """
    marked = labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null")
    if trainable is not None:
        marked = marked.where(trainable)
    marked = marked.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [text_features(text).astype("<u4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "features": features})

    sample = sorted(texts.mapInPandas(scan, "doc_id bigint, quality int, features binary").collect())
    rows, good = [np.frombuffer(r["features"], "<u4") for r in sample], np.array([r["quality"] == 1 for r in sample], bool)
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES + 1), (0.0, float(np.log(share / (1 - share)))))
    held = np.random.default_rng(0).permutation(len(rows)) % 4 == 0
    fitted = [r for r, h in zip(rows, held) if not h]
    ratios = log_count_ratios(fitted, good[~held])
    model = QualityModel(ratios, hinge_weights(fitted, ratios, good[~held]), (1.0, 0.0))
    margins = np.array([model.margin(r) for r, h in zip(rows, held) if h])
    model.curve = logistic_curve(margins, good[held])
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text of ``docs``: 1 from ``threshold`` on.

    A null text scores as an empty one. Null and repeated ids are carried along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([shared.value.score(text) for text in batch["text"]], np.float64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(scan, "doc_id bigint, score double, predicted int")
