"""Quality classifier: regularised quadratic discriminant analysis on text statistics.

Each class (good, poor) is a Gaussian over transformed statistics of a
document, with its own covariance shrunk towards its diagonal and the pooled
covariance. A document's margin is the difference of the two log densities,
computed from squared Mahalanobis distances through Cholesky factors that are
worked out once per model. Text statistics have longer tails than a Gaussian,
so margins are far too sure of themselves; a logistic curve over their inverse
hyperbolic sine, fitted to the same training rows, turns them into scores.

Class sums and a histogram of margins are aggregated over all labelled
training rows by Spark; only those few hundred numbers reach the driver.

Defined results: a null text counts as empty; an empty text has all-zero
statistics and gets a score like any other; repeated rows are each scored;
null labels or ids never train; an empty table gives an empty result. Should
one class have no training row, every score is the share of good training
rows, or 0.5 without any.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.text_statistics import SYMBOLS, WHITE_SPACE, repeated_window_words
from pairlens.llm.texts import id_and_text, map_texts, read_documents, stored
from pairlens.sources.tables import table_path

FEATURES = ["log_words", "word_length", "long_words", "symbols", "repeated_lines", "repeated_words",
            "distinct_words", "stops", "capitals", "digits", "words_per_line"]
STOPS = b".,;:!?"
DIGITS = b"0123456789"
CAPITALS = bytes(range(65, 91))


def statistics(text: str) -> list[float]:
    """Transformed statistics of one text, in the order of ``FEATURES``.

    Shares go through a square root and counts through a logarithm, which
    brings their long tails nearer to a Gaussian.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    solid = raw.translate(None, WHITE_SPACE)
    size = len(solid)
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def share(of: bytes) -> float:
        return math.sqrt((size - len(solid.translate(None, of))) / size)

    return [math.log1p(n), math.log(size / n), math.sqrt(sum(len(w) > 14 for w in words) / n), share(SYMBOLS),
            math.sqrt(1 - len(set(lines)) / len(lines)), math.sqrt(repeated_window_words(words) / n),
            len(set(words)) / n ** 0.9, share(STOPS), share(CAPITALS), share(DIGITS), math.log1p(n / len(lines))]


@dataclass
class Model:
    """Means and lower Cholesky factors of both classes.

    A score is the logistic of ``offset + slope * asinh(margin)``.
    """

    means: np.ndarray
    factors: np.ndarray
    offset: float = 0.0
    slope: float = 1.0

    def margins(self, x: np.ndarray) -> np.ndarray:
        densities = []
        for mean, factor in zip(self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            densities.append(-0.5 * (z * z).sum(axis=0) - np.log(np.diag(factor)).sum())
        return densities[1] - densities[0]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every document as an array of doubles."""
    return map_texts(id_and_text(docs), lambda rows: ((i, statistics(t)) for i, t in rows),
                     "doc_id long, x array<double>")


def fit(labelled: DataFrame, shrink_to_pooled: float = 0.1, shrink_to_diagonal: float = 0.1) -> Model:
    """Fit the model to rows of (x, label), label 1 for good and 0 for poor."""
    d = len(FEATURES)
    x = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = (labelled.where(F.col("label").isin(0, 1)).groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("s"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("ss")).collect())
    by_label = {row["label"]: row for row in sums}
    if len(by_label) < 2:
        share = float(next(iter(by_label), 0.5))
        return Model(np.zeros((2, d)), np.array([np.eye(d)] * 2), 40 * (share - 0.5), 0.0)
    counts, means, scatters = [], [], []
    for label in (0, 1):
        row = by_label[label]
        mean = np.array(row["s"]) / row["n"]
        square = np.zeros((d, d))
        for (i, j), value in zip(pairs, row["ss"]):
            square[i, j] = square[j, i] = value
        counts.append(row["n"])
        means.append(mean)
        scatters.append(square / row["n"] - np.outer(mean, mean))
    pooled = sum(n * s for n, s in zip(counts, scatters)) / sum(counts)
    factors = []
    for scatter in scatters:
        cov = (1 - shrink_to_pooled) * scatter + shrink_to_pooled * pooled
        cov = (1 - shrink_to_diagonal) * cov + shrink_to_diagonal * np.diag(np.diag(cov))
        factors.append(np.linalg.cholesky(cov + 1e-5 * np.eye(d)))
    model = Model(np.array(means), np.array(factors))
    bins = (margins(labelled, model).groupBy("label", (F.round(F.asinh("margin") * 8) / 8).alias("at"))
            .count().where(F.col("label").isin(0, 1)).collect())
    model.offset, model.slope = _logistic(np.array([[b["at"], b["label"], b["count"]] for b in bins], float))
    return model


def _logistic(bins: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Offset and slope of a logistic curve through (value, label, count) rows, by Newton steps.

    Both classes weigh the same, and the ridge keeps the curve finite where
    the classes do not overlap.
    """
    at, label, count = bins.T
    weight = np.where(label == 1, count / count[label == 1].sum(), count / count[label == 0].sum()) * 500
    x, w = np.stack([np.ones_like(at), at]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-w @ x))
        gradient = x @ (weight * (p - label)) + ridge * w
        hessian = (x * (weight * p * (1 - p))) @ x.T + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w = w - step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def margins(features: DataFrame, model: Model) -> DataFrame:
    """The rows of ``document_statistics``, further columns kept, with their ``margin``."""

    @F.pandas_udf("double")
    def margin(x: pd.Series) -> pd.Series:
        return pd.Series(model.margins(np.stack(x.to_numpy())))

    return features.withColumn("margin", margin("x"))


def score(features: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for rows of ``document_statistics``."""
    power = F.lit(model.offset) + F.lit(model.slope) * F.asinh("margin")
    return margins(features, model).select("doc_id", (1 / (1 + F.exp(-power))).alias("score"))


def held_out_fold(doc_id: F.Column) -> F.Column:
    """Whether a document belongs to the fifth of ids whose labels never train."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). The statistics
    are written once, so that fitting and scoring share a single pass over the
    texts.
    """
    features = stored(document_statistics(docs), "quality_statistics")
    return score(features, fit(training_rows(features, labels))).select(
        "doc_id", held_out_fold(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def training_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, x, label) of the labelled documents outside the held-out fold."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
             .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out_fold(F.col("doc_id"))))
    return features.join(known, "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents predicted good, all columns kept.

    Each text is scored where it lies, so texts are not shuffled; only the
    model needs the statistics as a table.
    """
    model = fit(training_rows(stored(document_statistics(docs), "quality_statistics"), labels))

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(text or "") for text in texts]).reshape(-1, len(FEATURES))
        return pd.Series(model.offset + model.slope * np.arcsinh(model.margins(x)) >= math.log(threshold / (1 - threshold)))

    return docs.where(good(F.col("text").cast("string")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision of every document."""
    return classify(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
