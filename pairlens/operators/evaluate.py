"""Score, filter and count pair tables by comparison levels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.functions.udfs import (damerau_levenshtein_udf, jaro_udf, jaro_winkler_udf,
                                     string_scores_udf)
from pairlens.operators.levels import Level


def score_pairs(pairs: DataFrame, levels, keep) -> DataFrame:
    """One row per pair with ``<level>_score`` for every level.

    Python measures on one column share a single Arrow round trip.
    """
    python_cols = sorted({lv.inputs[0] for lv in levels if lv.python_measure})
    df = pairs
    for c in python_cols:
        df = df.withColumn(f"_py_{c}", string_scores_udf(F.col(f"{c}_l"), F.col(f"{c}_r")))
    out = []
    for lv in levels:
        if lv.python_measure:
            out.append(F.col(f"_py_{lv.inputs[0]}").getField(lv.python_measure).alias(f"{lv.name}_score"))
        else:
            out.append(lv.score.alias(f"{lv.name}_score"))
    return df.select(*keep, *out)


def level_table(pairs: DataFrame, level: Level, keep) -> DataFrame:
    """Pairs with ``score`` and ``is_match`` of one level (the measure runs once)."""
    cols = list(keep)
    if level.score is None:
        return pairs.select(*cols, level.passes.alias("is_match"))
    scored = pairs.withColumn("score", level.score)
    return scored.select(*cols, "score", level.rule(F.col("score")).alias("is_match"))


def match_count(pairs: DataFrame, level: Level) -> DataFrame:
    """One row, ``c`` = pairs whose outcome is true; null when none is non-null."""
    return pairs.agg(F.sum(level.passes.cast("int")).cast("long").alias("c"))


def screened_count(pairs: DataFrame, level: Level) -> DataFrame:
    """Count passes of a level, computing the measure only for undecided rows.

    The level's native screen decides sure passes and sure failures; the
    measure sees only the rows it leaves undecided. A native measure is
    evaluated under ``CASE WHEN undecided``. A Python measure receives nulls
    for every decided row, so Arrow carries almost nothing for them and the
    UDF returns at once. One pass and one aggregate; the screen is a
    projection, never a filter, so it cannot be pushed into the join that
    built the pairs. ``c`` is null when no outcome is defined.
    """
    if level.screen is None:
        return match_count(pairs, level)
    sure, maybe = level.screen()
    defined = level.defined
    undecided = defined & maybe & ~sure
    if level.python_measure is None:
        checked = F.when(undecided, level.passes)
    else:
        c = level.inputs[0]
        measure = {"jaro": jaro_udf, "jaro_winkler": jaro_winkler_udf,
                   "damerau_levenshtein": damerau_levenshtein_udf}[level.python_measure]
        pairs = pairs.select(defined.alias("_def"), sure.alias("_sure"),
                             F.when(undecided, F.col(f"{c}_l")).alias("_ul"),
                             F.when(undecided, F.col(f"{c}_r")).alias("_ur"))
        defined, sure = F.col("_def"), F.col("_sure")
        checked = level.rule(measure(F.col("_ul"), F.col("_ur")))
    return pairs.agg(F.when(F.count_if(defined) > 0,
                            F.count_if(defined & sure) + F.count_if(F.coalesce(checked, F.lit(False))))
                     .cast("long").alias("c"))


def counts_per_level(pairs: DataFrame, levels, screened: bool = True) -> DataFrame:
    """(level, c): one aggregate, and so one full pass, per level, unioned."""
    parts = []
    for lv in levels:
        one = screened_count(pairs, lv) if screened else match_count(pairs, lv)
        parts.append(one.select(F.lit(lv.name).alias("level"), "c"))
    return reduce(DataFrame.unionByName, parts)


def outcome_counts(pairs: DataFrame, levels) -> DataFrame:
    """(level, c_true, c_false, c_null) for every level in a single pass.

    All levels are evaluated in one projection and counted in one aggregate,
    then the one-row result is unpivoted.
    """
    outcomes = [lv.passes.alias(f"_o{i}") for i, lv in enumerate(levels)]
    df = pairs.select(*outcomes)
    aggs = []
    for i, _ in enumerate(levels):
        o = F.col(f"_o{i}")
        aggs += [F.count_if(o).alias(f"t{i}"), F.count_if(~o).alias(f"f{i}"),
                 F.count_if(o.isNull()).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(lv.name).alias("level"), F.col(f"t{i}").cast("long").alias("c_true"),
                              F.col(f"f{i}").cast("long").alias("c_false"),
                              F.col(f"n{i}").cast("long").alias("c_null"))
                     for i, lv in enumerate(levels)])
    return wide.select(F.inline(rows))


def matching_pairs(pairs: DataFrame, level: Level, keep) -> DataFrame:
    """Pairs whose outcome is true, with their score."""
    scored = pairs.withColumn("score", level.score)
    return scored.where(level.rule(F.col("score"))).select(*keep, "score")
