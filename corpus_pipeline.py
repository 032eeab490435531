"""From raw documents to token ids, in five stages.

Poor texts go, one document of each group of near-duplicates stays, documents
that hold benchmark passages go, secrets are masked, and what is left is
encoded. Each stage reads what its predecessor wrote, so a lost executor
repeats part of one stage at most.

Only the columns ``doc_id`` and ``text`` are needed; others pass through. A null
text counts as empty, which is poor text unless the labels say otherwise. Rows
without an id are judged by their text and stay unless it is rejected; repeated
rows become one. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm import byte_bpe, decontamination, quality_classifier, secret_scan, simhash_dedup
from pairlens.llm.texts import read_documents, stored
from pairlens.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier predicts to be good."""
    return quality_classifier.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash_dedup.keep_first(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets masked and lengths, where given, brought up to date."""
    masked = secret_scan.redact(docs, secret_scan.default_ranks())
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens) of every document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_per_group),
    ("benchmark decontamination", no_benchmark),
    ("secret scan", no_secrets),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
