"""Quality rules: an isolation forest over rule statistics.

Two plain rules reject texts that are too short or mostly repeat themselves.
An isolation forest judges the rest: every tree splits a small sample of
documents at random values of random statistics until each stands alone, and a
document that comes to stand alone after few splits is an anomaly. The score
from which a document counts as one is read off labelled rows.

The forest is grown on at most ``sample_rows`` documents labelled good, those
whose hashed ids come first; the threshold uses all labelled documents, and
every document is scored.

Defined results: a null text counts as empty and fails the base rules; repeated
rows are each judged; an empty table gives an empty result; without labelled
good documents only the base rules apply.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.text_statistics import rule_counts
from pairlens.llm.texts import id_and_text, map_texts, read_documents, stored
from pairlens.sources.tables import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def rule_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every document."""
    return map_texts(id_and_text(docs), lambda rows: ((i, *rule_counts(t)) for i, t in rows),
                     "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> F.Column:
    """Whether the plain rules reject a row of ``rule_statistics``."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _features(counts: pd.DataFrame) -> np.ndarray:
    n, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    return np.stack([np.log(chars / n), np.sqrt(counts["n_symbols"] / chars),
                     np.sqrt(counts["n_dup_lines"] / n), np.sqrt(counts["n_repeat_words"] / n)], axis=1)


@dataclass
class Forest:
    """Trees as arrays: per node the statistic and value to split at, the first child, and the path length at leaves."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    length: np.ndarray
    usual: float

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the sooner a row stands alone, the higher."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, value, child, length in zip(self.feature, self.value, self.child, self.length):
            at = np.zeros(len(x), np.int64)
            while (inner := child[at] > 0).any():
                right = x[rows, feature[at]] >= value[at]
                at = np.where(inner, child[at] + right, at)
            total += length[at]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _usual_length(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(x: np.ndarray, trees: int = 100, rows_per_tree: int = 256, seed: int = 7) -> Forest:
    """An isolation forest over the rows of ``x``.

    Split values are drawn from slightly beyond a node's range, so that rows
    outside everything seen are cut off early, also where a statistic was
    constant.
    """
    rng = np.random.default_rng(seed)
    size = min(rows_per_tree, len(x))
    margin = 0.1 * (x.max(axis=0) - x.min(axis=0)) + 0.02
    depth, parts = int(np.ceil(np.log2(max(size, 2)))), []
    for _ in range(trees):
        nodes = [[0, 0.0, 0, 0.0]]
        waiting = [(0, rng.choice(len(x), size, replace=False), 0)]
        while waiting:
            node, rows, level = waiting.pop()
            if level == depth or len(rows) < 2:
                nodes[node][3] = level + _usual_length(len(rows))
                continue
            f = int(rng.integers(x.shape[1]))
            low, high = x[rows, f].min() - margin[f], x[rows, f].max() + margin[f]
            value = rng.uniform(low, high)
            nodes[node][:3] = [f, value, len(nodes)]
            right = x[rows, f] >= value
            for side in (rows[~right], rows[right]):
                waiting.append((len(nodes), side, level + 1))
                nodes.append([0, 0.0, 0, 0.0])
        parts.append(np.array(nodes).T)
    most = max(p.shape[1] for p in parts)
    f, v, c, length = np.stack([np.pad(p, ((0, 0), (0, most - p.shape[1]))) for p in parts], axis=1)
    return Forest(f.astype(np.int64), v, c.astype(np.int64), length, _usual_length(size) or 1.0)


def with_anomaly(counts: DataFrame, forest: Forest) -> DataFrame:
    """Rows of ``rule_statistics`` with their ``anomaly`` score."""

    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.anomaly(_features(dict(zip(COUNTS, columns)))))

    return counts.withColumn("anomaly", anomaly(*COUNTS))


def calibrated_threshold(scored: DataFrame, good_weight: float = 10.0) -> float:
    """The anomaly score that best parts good from poor labelled rows.

    A lost share of good documents weighs ``good_weight`` times a missed share
    of poor ones. Works on a histogram of scores, a thousand bins per label;
    among equally good thresholds the middle one is taken.
    """
    bins = (scored.where(F.col("label").isin(0, 1))
            .groupBy("label", F.floor(F.col("anomaly") * 1000).cast("int").alias("bin")).count().collect())
    counts = np.zeros((2, 1002))
    for row in bins:
        counts[row["label"], row["bin"]] += row["count"]
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(counts, axis=1)], axis=1)
    poor, good = below / np.maximum(below[:, -1:], 1)
    cost = good_weight * (good[-1] - good) + poor
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return float(best[len(best) // 2]) / 1000


def judge(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Rule statistics and verdict of every document.

    Returns (doc_id, the five counts, base_failed, kept, anomaly). ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 poor). The forest grows on about
    ``sample_rows`` good documents; the threshold is set on all labelled ones.
    """
    counts = stored(rule_statistics(docs), "rule_statistics")
    known = counts.join(labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                                      F.col("quality").cast("int").alias("label")), "doc_id").where(~base_failed())
    good = known.where("label = 1").select("doc_id", *COUNTS).distinct()
    # Ids are drawn by their hash, so tasks send the driver about sample_rows rows together.
    share = min(sample_rows / max(good.count(), 1), 1.0)
    sample = (good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
              .toPandas().sort_values(["doc_id", *COUNTS])[COUNTS])
    if sample.empty:
        judged, threshold = counts.withColumn("anomaly", F.lit(0.0)), 1.0
    else:
        forest = grow_forest(_features(sample))
        judged, threshold = with_anomaly(counts, forest), calibrated_threshold(with_anomaly(known, forest))
    return judged.select("doc_id", *COUNTS, base_failed().alias("base_failed"),
                         (~base_failed() & (F.col("anomaly") < threshold)).alias("kept"), "anomaly")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether the rules keep it."""
    return judge(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
