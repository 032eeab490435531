"""Secret scan: patterns of credentials, and a token-efficiency test for random strings.

Three patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings. A fourth kind needs no pattern of its own: a tokenizer's
vocabulary spells natural language in few tokens and random characters in many,
so a long string with few characters per token is likely a secret. Strings that
are known to look random without being secret are left out of that test:
digests of the usual lengths, UUIDs and plain numbers.

Defined results: a null text counts as empty; a text without findings has no
spans; repeated rows are each scanned; positions are code points, ends
exclusive.
"""

from __future__ import annotations

import os
import re

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from pairlens.llm.texts import id_and_text, map_texts, read_documents

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# What looks random but is known not to be secret: MD5 and SHA digests, UUIDs, numbers.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9+/_=-]+")
KINDS = ("assign", "access", "hex", "random")
MAX_CHARS_PER_TOKEN = 1.9
SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings, by start, then kind in the order of ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    known = list(found)
    for m in LONG_STRING.finditer(text):
        start, end = m.span()
        if KNOWN.fullmatch(m[0]) or any(s < end and start < e for s, _, e in known):
            continue
        if end - start < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(m[0])):
            found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def scan(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, spans): every document's findings as (kind, start, end)."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows(texts):
        encoding = tiktoken.Encoding("scan", pat_str=SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens={})
        for doc_id, text in texts:
            yield doc_id, [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text, encoding)]

    return map_texts(id_and_text(docs), rows, f"doc_id long, spans {SPANS}")


def redact(docs: DataFrame, ranks: dict[bytes, int], mark: str = "[SECRET]") -> DataFrame:
    """The documents, all columns kept, with ``mark`` in place of every finding.

    Overlapping findings become one mark. A null text stays null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("string")
    def cleaned(texts):
        encoding = tiktoken.Encoding("scan", pat_str=SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens={})

        def clean(text):
            if text is None:
                return None
            parts, at = [], 0
            for _, start, end in find_secrets(text, encoding):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            return "".join(parts) + text[at:]

        return texts.map(clean)

    return docs.withColumn("text", cleaned(F.col("text").cast("string")))


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def default_ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_secrets(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Findings of every document: counts by kind, a digest of the pattern findings, and all spans."""
    spans = F.col("spans")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    base = F.filter(spans, lambda s: s["kind"] != KINDS[3])
    return scan(read_documents(spark, data_dir), read_ranks(rank_file) if rank_file else default_ranks()).select(
        "doc_id", *counts[:3], F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
        _joined(spans).alias("spans"), counts[3])
