"""Language identification with error-correcting output codes.

Every language has a codeword.  Binary classifiers over character n-grams predict
the bits, and decoding picks the language whose codeword costs the least loss.
A few wrong bits are thus corrected; a text for which two codewords cost nearly
the same is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.corpus import fetch_sample, is_held_out, read_documents, sample_ids
from vitalspark.llm.linear_text import code_points, fit_logistic, ngram_counts

BUCKETS, SIZES = 4096, (1, 2, 3)
#: At most this many labelled texts of each language are used for fitting.
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6
LETTER = regex.compile(r"\p{L}")


class CodeModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # features x bits
    importance: np.ndarray  # of each bit, from its training loss


def codewords(languages: int, bits: int, seed: int = 5) -> np.ndarray:
    """Random codewords of -1 and 1; of many draws, the one whose closest pair is farthest apart."""
    rng = np.random.default_rng(seed)
    best, apart = None, -1.0
    for _ in range(200):
        codes = rng.choice([-1, 1], (languages, bits))
        codes[:, np.abs(codes.sum(axis=0)) == languages] *= np.where(np.arange(languages) % 2, 1, -1)[:, None]
        distance = (codes[:, None] != codes[None]).sum(axis=2) + np.eye(languages) * bits
        if distance.min() > apart:
            best, apart = codes, distance.min()
    return best


def features(text: str) -> np.ndarray:
    """Square roots of n-gram shares, at unit length, and a constant."""
    counts = np.sqrt(ngram_counts(code_points(text.lower()), BUCKETS, SIZES))
    return np.append(counts / max(np.linalg.norm(counts), 1e-9), 1.0)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> CodeModel:
    """Fit the bit classifiers on a bounded sample of (key, text, lang).

    Rows without a language or text are left out.  Without any other row, the model
    knows no language.
    """
    ids = sample_ids(labelled, "key", per_language, by="lang")
    rows = fetch_sample(labelled, "key", ids, "text").withColumnRenamed("class", "lang").orderBy("id", "lang").toPandas()
    languages = sorted(set(rows["lang"]))
    if not languages:
        return CodeModel([], np.zeros((0, 1)), np.zeros((BUCKETS + 1, 1), np.float32), np.ones(1))
    codes = codewords(len(languages), max(15, 4 * len(languages)))
    inputs = np.stack([features(t) for t in rows["text"]])
    truth = codes[[languages.index(lang) for lang in rows["lang"]]]
    weights = fit_logistic(inputs, (truth + 1) / 2)
    loss = np.log1p(np.exp(-truth * (inputs @ weights))).mean(axis=0)
    return CodeModel(languages, codes, weights.astype(np.float32), 1 / (0.05 + loss))


def decode(model: CodeModel, text: str | None) -> tuple[str, float]:
    """The language of the cheapest codeword and its share against all others."""
    if not text or not model.languages or not LETTER.search(text):
        return UNKNOWN, 0.0
    margins = features(text) @ model.weights
    losses = np.log1p(np.exp(-np.clip(model.codes * margins, -30, 30))) @ model.importance / model.importance.sum()
    chances = np.exp(-4 * (losses - losses.min()))
    best = int(losses.argmin())
    return model.languages[best], float(chances[best] / chances.sum())


def identify(docs: DataFrame, model: CodeModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to each whole text.

    A text that is NULL or has no letter gets ``und`` at a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = CodeModel(*shared.value)
        for texts in batches:
            yield pd.DataFrame([decode(model, t) for t in texts], columns=["lang", "score"])

    return (docs.withColumn("_found", predict("text"))
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"),
                          "ambiguous": F.col("_found.score") < AMBIGUOUS_BELOW}).drop("_found"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang").withColumn("held_out", is_held_out(F.col("doc_id")))
    model = train(docs.where("not held_out").select(F.col("doc_id").alias("key"), "text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
