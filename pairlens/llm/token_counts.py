"""Token counts with a digest cache.

A table of counts, keyed by the digest of a text's content and the digest of
the tokenizer, is joined to the documents. Only distinct contents that it lacks
are encoded, each once, and their counts are appended, so the next run over
mostly known texts encodes little.

Content is normalised before its digest is taken the way the tokenizer itself
normalises it, so that texts the tokenizer cannot tell apart share an entry; a
tokenizer without a normaliser sees texts as they are.

Defined results: a null text counts as empty and has no tokens; repeated rows
each get their count; special strings inside texts are handled as the
tokenizer's file says; nothing is truncated. An append that was interrupted or
ran twice does no harm, since entries are read once per digest.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairlens.config import scratch_path
from pairlens.llm.texts import id_and_text, read_documents, stored

CACHE = "content string, tokenizer string, n_tokens long"
CHUNK_CHARS = 2_000_000


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_counts(definition: str):
    """For mapInArrow: (content, text) to (content, n_tokens), encoding a bounded number of characters at once."""

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(definition)
        for batch in batches:
            texts, counts, start = batch.column(1).to_pylist(), [], 0
            while start < len(texts):
                end, chars = start, 0
                while end < len(texts) and (end == start or chars + len(texts[end]) <= CHUNK_CHARS):
                    chars += len(texts[end])
                    end += 1
                counts += [len(e) for e in tokenizer.encode_batch_fast(texts[start:end], add_special_tokens=False)]
                start = end
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return run


def _normalised(text: F.Column, definition: str) -> F.Column:
    if Tokenizer.from_str(definition).normalizer is None:
        return text

    @F.pandas_udf("string")
    def normalise(texts):
        return texts.map(Tokenizer.from_str(definition).normalizer.normalize_str)

    return normalise(text)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; an empty table where none were stored yet."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, definition: str, cache_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document.

    ``definition`` is the text of a tokenizer file. ``cache_path`` is a folder
    of Parquet files, made on first use, that all executors can reach.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()[:16]
    texts = id_and_text(docs)
    keyed = texts.withColumn("content", F.sha2(_normalised(F.col("text"), definition).cast("binary"), 256))
    digests = stored(keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")),
                     "content_digests")

    def known() -> DataFrame:
        return (read_cache(spark, cache_path).where(F.col("tokenizer") == version)
                .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))

    # One document stands for each content that the cache lacks; hashing the few columns
    # of that list, the join passes texts through without sorting them.
    missing = (digests.groupBy("content").agg(F.min("doc_id").alias("first_id"))
               .join(known(), "content", "left_anti").select("first_id").distinct())
    first = keyed.join(missing.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    counted = (first.select("content", "text").mapInArrow(_encode_counts(definition), "content string, n_tokens long")
               .select("content", F.lit(version).alias("tokenizer"), "n_tokens"))
    counted.write.mode("append").parquet(cache_path)
    # Written first, the counts are shuffled for the join like the digests, so that Spark can split
    # the rows of a text with very many copies over several tasks.
    return digests.join(stored(known(), "known_counts"), "content", "left").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                          cache_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Without ``cache_path`` the run keeps a cache of its own.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    counts = count_tokens(read_documents(spark, data_dir), definition, cache_path or scratch_path(spark, "token_cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
