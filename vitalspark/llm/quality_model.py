"""A quality classifier learned from trusted texts and unlabelled ones.

Only good texts are labelled; the rest of the web is a mixture.  The classifier
minimises the non-negative unbiased risk: the risk of calling unlabelled text
bad, less the part of it that good texts account for, which is never allowed to
fall below zero.  The share of good texts among the unlabelled ones is estimated
from both samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.corpus import fetch_sample, is_held_out, read_documents, sample_ids
from vitalspark.llm.linear_text import code_points, fit_logistic, sigmoid
from vitalspark.tables import load

#: At most this many trusted and as many unlabelled texts are used for fitting.
SAMPLE = 4000
PREDICT_FROM = 0.3


class QualityModel(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def describe(text: str | None) -> np.ndarray:
    """The form of a text: logarithms of how often signs of poor text occur in a word."""
    text = text or ""
    words = text.split()
    letters = np.bincount(np.minimum(code_points(text), 255), minlength=256)

    def count(characters: str) -> int:
        return int(letters[[ord(c) for c in characters]].sum())

    lines = text.split("\n")
    found = [
        sum(map(eq, words, words[1:])), len(words) - len(set(words)), len(lines) - len(set(lines)),
        count("#*$%&"), count("|<>"), count("!?"), count(".,"), int(letters[48:58].sum()), int(letters[65:91].sum()),
        sum(len(w) <= 3 for w in words), sum(len(w) > 12 for w in words), len(lines)]
    return np.append(np.log((np.array(found) + 0.2) / (len(words) + 1)), [np.log(len(words) + 1), np.log(len(text) + 1)])


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative risk of a logistic model; ``prior`` is the share of good texts among the unlabelled."""
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6

    def prepared(rows: np.ndarray) -> np.ndarray:
        rows = (rows - centre) / scale
        return np.hstack([rows, rows ** 2 - 1, np.ones((len(rows), 1))])

    good, mixed = prepared(trusted), prepared(unlabelled)
    weights = np.zeros(good.shape[1])
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        good_score, mixed_score = good @ weights, mixed @ weights
        bad_risk = np.logaddexp(0, mixed_score).mean() - prior * np.logaddexp(0, good_score).mean()
        bad_slope = mixed.T @ sigmoid(mixed_score) / len(mixed) - prior * good.T @ sigmoid(good_score) / len(good)
        good_slope = prior * good.T @ (sigmoid(good_score) - 1) / len(good)
        # Below zero the model has learned the sample by heart; such a step is taken back.
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope += 1e-4 * weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(centre, scale, weights)


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    Above any score, unlabelled texts hold at least their good part of what trusted ones
    hold, so the least ratio of both shares, with one standard error added, is the
    estimate.  Scores that tell the two
    samples apart are fitted on every other text and compared on the rest.
    """
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    good, mixed = ((np.hstack([rows, np.ones((len(rows), 1))])) for rows in ((trusted - centre) / scale, (unlabelled - centre) / scale))
    inputs, truth = np.vstack([good[::2], mixed[::2]]), np.repeat([1.0, 0.0], [len(good[::2]), len(mixed[::2])])
    weights = fit_logistic(inputs, truth[:, None])[:, 0]
    good, mixed = good[1::2] @ weights, mixed[1::2] @ weights
    if not len(good) or not len(mixed):
        return 0.5
    bounds = []
    for limit in np.quantile(good, np.linspace(0, 0.8, 33)):
        of_good, of_mixed = (good >= limit).mean(), max((mixed >= limit).mean(), 1 / len(mixed))
        error = np.sqrt((1 - of_good) / (of_good * len(good)) + (1 - of_mixed) / (of_mixed * len(mixed)))
        bounds.append(of_mixed / of_good * (1 + error))
    return float(np.clip(min(bounds), 0.01, 0.99))


def score_text(model: QualityModel, text: str | None) -> float:
    row = (describe(text) - model.centre) / model.scale
    return float(sigmoid(np.concatenate([row, row ** 2 - 1, [1.0]]) @ model.weights))


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> QualityModel:
    """Fit on bounded samples of trusted documents (``quality`` 1 in ``labels``) and of all ``docs``.

    Labels of 0 are not used.  Without trusted documents every text scores 0.5.
    """
    samples = [fetch_sample(docs, "doc_id", sample_ids(ids, "doc_id", limit), "text") for ids in (labels.where("quality = 1"), docs)]
    described = [describe_rows(rows.orderBy("id")).toPandas()["form"] for rows in samples]
    if not all(map(len, described)):
        size = len(describe(None))
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(2 * size + 1))
    trusted, unlabelled = map(np.stack, described)
    return fit(trusted, unlabelled, estimate_prior(trusted, unlabelled))


def describe_rows(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def form(texts: pd.Series) -> pd.Series:
        return texts.map(describe)

    return docs.select(form(F.coalesce("text", F.lit(""))).alias("form"))


def score_quality(docs: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """Add the chance (0 to 1) that each whole text is good; a NULL text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = QualityModel(*shared.value)
        for texts in batches:
            yield pd.Series([score_text(model, t) for t in texts], dtype=float)

    return docs.withColumn(into, score("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from those that are not held out."""
    docs = read_documents(spark, tables_dir, "doc_id", "text").withColumn("held_out", is_held_out(F.col("doc_id")))
    labels = load(spark, tables_dir, "labels", ["doc_id", "quality"]).where(~is_held_out(F.col("doc_id")))
    model = train(docs.where("not held_out").select("doc_id", "text"), labels)
    return (score_quality(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")))
