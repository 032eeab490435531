"""Substring dedup by hashing lines, and the sentences of lines that stay.

Every line is normalised (letters A to Z in lower case, white space runs as one
space) and hashed, however short. Because passages are also pasted into the
middle of a line, the sentences of a line are hashed too. Of all occurrences of
a line or sentence in the corpus the first stays, by document id and then by
position; the others are removed, with their original positions and the place of
the first. Sentences only count in lines that are not removed as wholes.

Sentences under ``min_words`` words repeat by chance and are never removed on
their own. In scripts written without spaces two characters count as a word.

The first occurrence of each repeated unit is written out before units are
joined to it, so that both sides of the join are shuffled for it alone and
adaptive execution can split a unit that a large part of all documents share.

Defined results: null and empty texts and blank lines have no units; a unit
repeated inside one document counts like any other repeat; repeated rows, which
share their positions, keep one copy per position between them and are not cut
against themselves; rows without an id rank last; documents that lose nothing
are not listed.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.texts import id_and_text, map_texts, read_documents, stored

LINE = re.compile(r"\S(?:[^\n]*\S)?")
# Full-width marks end a sentence without white space after them; closing quotes and brackets still belong to it.
SENTENCE = re.compile(r"\S(?:[^\n.!?。！？]|[.!?](?!\s))*[.!?。！？]*[」』”’）]*")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\U00020000-\U0003ffff]")


def _words(unit: str) -> list[bytes]:
    return unit.encode("utf-8", "surrogatepass").lower().split()


def lines_of(text: str, min_words: int) -> list[tuple[int, int, bytes, list[tuple[int, int, bytes]]]]:
    """(start, end, digest, sentences) of every line; sentences are (start, end, digest), none if the line is one."""
    found = []
    for line in LINE.finditer(text):
        sentences = []
        for match in SENTENCE.finditer(text, *line.span()):
            if match.span() == line.span():
                break
            words = _words(match[0])
            unspaced = 0 if match[0].isascii() else len(UNSPACED.findall(match[0]))
            if len(words) + unspaced // 2 >= min_words:
                sentences.append((*match.span(), xxhash.xxh3_128_digest(b" ".join(words))))
        found.append((*line.span(), xxhash.xxh3_128_digest(b" ".join(_words(line[0]))), sentences))
    return found


def repeated_units(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """(doc_id, start, end, kept_doc_id, kept_start) of every line and sentence to remove; none overlap."""
    lines = stored(map_texts(
        id_and_text(docs), lambda rows: ((i, *line) for i, text in rows for line in lines_of(text, min_words)),
        "doc_id long, start int, end int, digest binary, sentences array<struct<start:int,end:int,digest:binary>>"),
        "text_lines").withColumn("line", F.col("start"))
    # By line before position: a removed line then never holds the first occurrence of a sentence.
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "line", "start")

    def inside(frame: DataFrame) -> DataFrame:
        return frame.select("doc_id", "line", F.explode("sentences").alias("s")).select("doc_id", "line", "s.*")

    whole = lines.select("doc_id", "line", "start", "end", "digest")
    first = stored(whole.union(inside(lines)).groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first != last").select("digest", "first"), "first_units")
    staying = (lines.where(F.size("sentences") > 0).join(first, "digest", "left")
               .where(F.col("first").isNull() | (place == F.col("first"))).drop("first"))
    return (whole.join(first, "digest").unionByName(inside(staying).join(first, "digest"))
            .where(place != F.col("first"))
            .select("doc_id", "start", "end", F.col("first.doc_id").alias("kept_doc_id"),
                    F.col("first.start").alias("kept_start")))


def removals(repeats: DataFrame) -> DataFrame:
    """One row per document that loses text: (doc_id, n_removed, n_spans, spans), spans in order."""
    span = F.struct("start", "end", "kept_doc_id", "kept_start")
    return (repeats.groupBy("doc_id").agg(F.sort_array(F.collect_set(span)).alias("spans"))
            .select("doc_id", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
                    .alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "spans"))


def kept_text(text: F.Column, spans: F.Column) -> F.Column:
    """The text without the given spans, which are in order and do not overlap."""
    begin = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    return F.aggregate(
        spans, begin, lambda done, s: F.struct(
            F.concat(done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"])).alias("kept"),
            s["end"].alias("at")),
        lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text))))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier occurrences of its lines and sentences."""
    return removals(repeated_units(read_documents(spark, data_dir)))
