"""Language identification with string kernels.

Two texts are alike as far as they hold the same n-grams of one to four letters (a
blended spectrum; each n-gram counts once). Landmark texts span a feature space for
this kernel (Nyström), in which ridge regression learns one function per language
against the rest. As every step after the kernel is linear, the landmarks and the
functions are multiplied out once, and a batch of texts is scored by one product of
its n-gram table with a small matrix.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.presence import gram_buckets

LONGEST_GRAM = 4
BUCKET_BITS = 16
UNDETERMINED = "und"
BATCH = 64

_LETTER = re.compile(r"[^\W\d_]")
_OTHER = re.compile(r"[\W\d_]+")


def text_grams(text: str) -> np.ndarray:
    """N-gram buckets of the words, in lower case and parted by single spaces."""
    return gram_buckets(f" {_OTHER.sub(' ', text.lower()).strip()} ", LONGEST_GRAM, BUCKET_BITS)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets by languages
    intercept: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Regression values near 1 for a text's language and near 0 for the others."""
        out = np.empty((len(texts), len(self.languages)))
        for at in range(0, len(texts), BATCH):
            part = [text_grams(text) for text in texts[at : at + BATCH]]
            present = np.zeros((len(part), 1 << BUCKET_BITS), np.float32)
            for row, grams in zip(present, part):
                row[grams] = 1 / np.sqrt(max(1, len(grams)))
            out[at : at + BATCH] = present @ self.weights + self.intercept
        return out


def _table(grams: list[np.ndarray]) -> np.ndarray:
    present = np.zeros((len(grams), 1 << BUCKET_BITS), np.float32)
    for row, own in zip(present, grams):
        row[own] = 1 / np.sqrt(max(1, len(own)))
    return present


def fit_language_model(
    docs: DataFrame, trainable: Column | None = None, per_language: int = 600, landmarks: int = 300, ridge: float = 0.1
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of rows for which ``trainable`` holds.

    Takes about ``per_language`` texts of each language, picked by a hash so that the
    same ones are taken every time, and ``landmarks`` of these as landmarks. A text that
    many rows repeat counts once.
    Rows without a language or a letter teach nothing; a table without any gives a
    model that finds no language.
    """
    rows = docs.select("text", "lang", (F.lit(True) if trainable is None else trainable).alias("use"))
    rows = rows.where("use and lang is not null and text is not null").select("lang", "text")
    texts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    counts = {r["lang"]: r["texts"] for r in texts.collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")]).distinct()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].map(has_letter).astype(bool)]
            grams = [text_grams(text).astype("<u2").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"].to_numpy(), "grams": grams})

    sample = sorted(picked.mapInPandas(scan, "lang string, grams binary").collect(), key=lambda r: (r["lang"], r["grams"]))
    languages = sorted({r["lang"] for r in sample})
    grams = [np.frombuffer(r["grams"], "<u2") for r in sample]
    target = np.array([[r["lang"] == lang for lang in languages] for r in sample], np.float64).reshape(-1, len(languages))
    chosen = np.random.default_rng(0).permutation(len(grams))[:landmarks]
    marks = _table([grams[i] for i in chosen])
    kernel = np.concatenate([_table(grams[i : i + BATCH]) @ marks.T for i in range(0, len(grams), BATCH)] or [np.zeros((0, 0))]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    root = vectors * np.where(values > 1e-6, 1 / np.sqrt(np.maximum(values, 1e-6)), 0)  # kernel columns to features
    features = kernel @ root
    # Every language weighs the same, however many rows it has.
    weight = (target / np.maximum(1, target.sum(axis=0))).sum(axis=1, keepdims=True) * len(target) / max(1, len(languages))
    centre, middle = (features * weight).mean(axis=0), (target * weight).mean(axis=0)
    x, y = features - centre, target - middle
    solved = np.linalg.solve(x.T @ (x * weight) + ridge * np.eye(x.shape[1]), x.T @ (y * weight))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32), middle - centre @ solved)


def language_predictor(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A function from a column of texts to structs of ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, texts = shared.value, texts.fillna("")
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        known = texts.map(has_letter).astype(bool).to_numpy()
        if model.languages and known.any():
            scores = model.scores(list(texts[known]))
            out.loc[known, "lang_pred"] = np.array(model.languages, object)[scores.argmax(axis=1)]
            out.loc[known, "score"] = np.clip(scores.max(axis=1), 0, 1)
        return out

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every whole ``text``.

    All rows and columns are kept; columns that have the new names already are replaced.
    """
    predict = language_predictor(docs.sparkSession, model)
    packed = docs.drop("lang_pred", "score").select(F.struct("*").alias("row")).withColumn("found", predict("row.text"))
    return packed.select("row.*", "found.*")


def drop_undetermined(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without null texts and those without a letter; the columns stay as they are.

    Which language is predicted decides nothing, and a model without languages drops the same rows.
    """
    if not model.languages:

        @F.pandas_udf("boolean")
        def lettered(texts: pd.Series) -> pd.Series:
            return texts.map(has_letter).astype(bool)

        return docs.where(lettered(F.coalesce("text", F.lit(""))))
    predict = language_predictor(docs.sparkSession, model)
    return docs.where(predict("text")["lang_pred"] != UNDETERMINED)
