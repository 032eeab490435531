"""Chat formatting: every participant's view of a dialogue.

For each participant, the whole dialogue is rendered with that speaker as the
assistant and everyone else as a user with a name. The spans to train on are
the assistant's own messages with their end marks. System messages are kept as
such in every view, and the system is no participant.

Long dialogues come in parts of ``part_turns`` consecutive turn numbers, so
that no task holds a dialogue of unlimited length. The messages of a view's
parts, in order, are the whole dialogue; parts after the one with the first
system message open with that message again. Everything is a DataFrame
expression.

Names are told apart exactly as stored. In names and messages, a backslash goes
between "<" and "|" (one more where there are some), so that no text can pass
for a control mark; line breaks in names are written as backslash and n.

Defined results: a null text is an empty message; a null role is a speaker of
its own, without a name; equal rows count once; different messages with one turn
number are ordered by speaker and text; messages without a turn number have no
place in the order and come in parts of their own, numbered below zero; a
dialogue of system messages only has no view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.sources.tables import table_path

SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LOOSE_PARTS = 1024


def _plain(text: Column) -> Column:
    """The text with its control marks made harmless."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _one_line(name: Column) -> Column:
    return _plain(F.regexp_replace(F.regexp_replace(name, r"\\", r"\\\\"), r"\n", r"\\n"))


def render_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """(conv_id, perspective, part, n_turns, text, train_spans) from rows of (conv_id, turn, role, text).

    ``train_spans`` are code point ranges (start, end) of ``text``, ends
    exclusive.
    """
    said = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("speaker"),
        _plain(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns),
                      -1 - F.pmod(F.xxhash64("speaker", "text"), F.lit(LOOSE_PARTS)))
    said = said.withColumn("part", part)
    parts = (said.groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("messages")))
    views = said.where(~F.col("speaker").eqNullSafe(SYSTEM)).select(
        F.col("conv_id").alias("view_of"), F.col("speaker").alias("perspective")).distinct()
    rules = (said.where((F.col("speaker") == SYSTEM) & F.col("turn").isNotNull()).groupBy(F.col("conv_id").alias("ruled"))
             .agg(F.min(F.struct("turn", "text", "part")).alias("rule")))
    again = F.when(F.col("rule.part") < F.col("part"), F.array(F.struct(
        F.col("rule.turn").alias("turn"), F.lit(SYSTEM).alias("speaker"), F.col("rule.text").alias("text"))))

    me = F.col("perspective")
    pieces = F.transform("shown", lambda m: F.struct(
        F.concat(F.lit(OPEN), F.when(m["speaker"] == SYSTEM, SYSTEM).when(m["speaker"].eqNullSafe(me), "assistant")
                 .when(m["speaker"].isNull(), "user").otherwise(F.concat(F.lit("user name="), _one_line(m["speaker"]))),
                 F.lit("\n")).alias("head"),
        F.concat(m["text"], F.lit(CLOSE)).alias("body"), m["speaker"].eqNullSafe(me).alias("mine")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"),
                        F.when(piece["mine"], F.array_append(done["spans"], span)).otherwise(done["spans"])
                        .alias("spans"))

    return (parts.join(views, F.col("conv_id").eqNullSafe(F.col("view_of")))
            .join(rules, F.col("conv_id").eqNullSafe(F.col("ruled")), "left")
            .withColumn("shown", F.when(again.isNull(), F.col("messages")).otherwise(F.concat(again, "messages")))
            .withColumn("pieces", pieces)
            .select("conv_id", "perspective", "part", F.size("messages").alias("n_turns"),
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
                    .alias("text"),
                    F.aggregate("pieces", nothing, advance, lambda done: done["spans"]).alias("train_spans")))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    return render_perspectives(spark.read.parquet(table_path(data_dir, "conversations")))
