"""Comparison-level jobs over the proposed candidate pairs.

Every job here starts from the candidate pairs whose two ids are non-null and
present in the person records, with each id's latest copy, and returns one
row per pair_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.config import scratch_path
from pairlens.functions.udfs import (best_jaro_winkler_udf, jaro_winkler_udf, register_similarity_functions,
                                     string_scores_udf)
from pairlens.functions import columns as C
from pairlens.operators import levels as L
from pairlens.operators.evaluate import (level_table, match_count as count_matches, matching_pairs as
                                         filter_matching, outcome_counts, score_pairs)
from pairlens.operators.features import model_vectors, record_features
from pairlens.operators.levels import prepare_vectors
from pairlens.operators.pairs import attach_sides, scorable_pairs, side
from pairlens.operators.rollups import cluster_value_arrays
from pairlens.sources import tables as T

KEYS = ["pair_id", "unique_id_l", "unique_id_r"]


def candidate_features(spark: SparkSession, data_dir: str, columns, *, arrays=False, tokens=False,
                       centroids=False, vectors=False, model="name-v1") -> DataFrame:
    """Scorable candidate pairs with ``columns`` of both sides attached."""
    records = T.person_records(spark, data_dir)
    feats = record_features(
        records, arrays=arrays, tokens=tokens,
        centroids=T.postcode_centroids(spark, data_dir) if centroids else None,
        vectors=T.record_vectors(spark, data_dir) if vectors else None, model=model, keep=columns)
    feats = feats.select("unique_id", *columns)
    pairs = scorable_pairs(T.candidate_pairs(spark, data_dir), feats, columns)
    return pairs.select(*KEYS, *[f"{c}{s}" for c in columns for s in ("_l", "_r")])


def _typed(df: DataFrame, score_type: str | None) -> DataFrame:
    if score_type is None or "score" not in df.columns:
        return df
    return df.withColumn("score", F.col("score").cast(score_type))


def _level_job(spark, data_dir, level, columns, score_type, **features) -> DataFrame:
    pairs = candidate_features(spark, data_dir, columns, **features)
    return _typed(level_table(pairs, level, KEYS), score_type)


# The same result as DuckDB SQL, used to test the job below at its defaults:
# latest copy per id, both ids present.
LEVEL_EXACT_SQL = """
WITH latest AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ingested_at DESC) = 1
)
SELECT c.pair_id, c.unique_id_l, c.unique_id_r,
       CAST(CASE WHEN l.full_name = r.full_name THEN 1 WHEN l.full_name <> r.full_name THEN 0 END AS INTEGER)
         AS score,
       l.full_name = r.full_name AS is_match
FROM candidate_pairs c
JOIN latest l ON c.unique_id_l = l.unique_id
JOIN latest r ON c.unique_id_r = r.unique_id
"""


def level_exact(spark, data_dir, column="full_name"):
    """Exact equality of a column: score 1 or 0, null when either side is null."""
    return _level_job(spark, data_dir, L.exact(column), [column], "int")


def level_levenshtein(spark, data_dir, column="full_name", threshold=1):
    """Levenshtein distance, passing at most ``threshold``."""
    return _level_job(spark, data_dir, L.levenshtein(column, threshold), [column], "int")


def level_jaccard(spark, data_dir, column="full_name", threshold=0.9):
    """Jaccard similarity of code-point sets, passing at least ``threshold``."""
    return _level_job(spark, data_dir, L.jaccard(column, threshold), [column], "double")


def level_jaro(spark, data_dir, column="full_name", threshold=0.9):
    """Jaro similarity, passing at least ``threshold``."""
    return _level_job(spark, data_dir, L.jaro(column, threshold), [column], "double")


def level_jaro_winkler(spark, data_dir, column="full_name", threshold=0.9):
    """Jaro-Winkler similarity, passing at least ``threshold``."""
    return _level_job(spark, data_dir, L.jaro_winkler(column, threshold), [column], "double")


def level_damerau_levenshtein(spark, data_dir, column="full_name", threshold=1):
    """Unrestricted Damerau-Levenshtein distance, passing at most ``threshold``."""
    return _level_job(spark, data_dir, L.damerau_levenshtein(column, threshold), [column], "int")


def level_date_diff_string(spark, data_dir, column="dob", threshold=5):
    """Absolute days between strict ``yyyy-MM-dd`` dates given as text."""
    return _level_job(spark, data_dir, L.date_diff_string(column, threshold), [column], "int")


def level_array_intersect(spark, data_dir, n=1):
    """Distinct postcodes the two clusters share, passing at least ``n``."""
    return _level_job(spark, data_dir, L.array_intersect("postcode_array", n), ["postcode_array"], "int",
                      arrays=True)


def level_array_subset(spark, data_dir):
    """One cluster's postcode set contained in the other's, either way."""
    return _level_job(spark, data_dir, L.array_subset("postcode_array"), ["postcode_array"], None,
                      arrays=True)


def level_pairwise_array_max(spark, data_dir, threshold=2):
    """Largest postcode edit distance across the clusters, passing at least ``threshold``."""
    return _level_job(spark, data_dir, L.pairwise_array_max("postcode_array", threshold),
                      ["postcode_array"], "int", arrays=True)


def level_pairwise_array_min(spark, data_dir, threshold=2):
    """Smallest postcode edit distance across the clusters, passing at most ``threshold``."""
    return _level_job(spark, data_dir, L.pairwise_array_min("postcode_array", threshold),
                      ["postcode_array"], "int", arrays=True)


def level_token_frequency(spark, data_dir, threshold=0.0001):
    """Product of frequencies of shared first-name tokens, passing below ``threshold``."""
    return _level_job(spark, data_dir, L.token_frequency("token_freq_array", threshold),
                      ["token_freq_array"], "double", tokens=True)


def level_distance_km(spark, data_dir, threshold=5.0):
    """Great-circle km between postcode centroids, passing at most ``threshold``."""
    return _level_job(spark, data_dir, L.distance_km("lat", "lng", threshold), ["lat", "lng"], "double",
                      centroids=True)


def level_pairwise_jaro_winkler(spark, data_dir, threshold=0.8):
    """Best Jaro-Winkler between any postcode of one cluster and any of the other."""
    pairs = candidate_features(spark, data_dir, ["postcode_array"], arrays=True)
    best = pairs.select(*KEYS, best_jaro_winkler_udf("postcode_array_l", "postcode_array_r").alias("score"))
    return best.withColumn("is_match", F.col("score") >= threshold)


def cosine_pairs(spark, data_dir, model="name-v1") -> DataFrame:
    """Candidate pairs with both ids non-null and each side's prepared vector (or null)."""
    cands = T.candidate_pairs(spark, data_dir)
    cands = cands.where(F.col("unique_id_l").isNotNull() & F.col("unique_id_r").isNotNull())
    vecs = prepare_vectors(model_vectors(T.record_vectors(spark, data_dir), model))
    lcols = side(vecs, "_l", ["vector", "vector_norm2"])
    rcols = side(vecs, "_r", ["vector", "vector_norm2"])
    return (cands.join(lcols, "unique_id_l", "left").join(rcols, "unique_id_r", "left")
            .select(*KEYS, "vector_l", "vector_r", "vector_norm2_l", "vector_norm2_r"))


def level_cosine(spark, data_dir, model="name-v1", threshold=0.8):
    """Cosine similarity of the two records' name vectors."""
    pairs = cosine_pairs(spark, data_dir, model)
    return _typed(level_table(pairs, L.cosine("vector", threshold), KEYS), "double")


def match_count(spark, data_dir, level=None):
    """One-row count of candidate pairs passing any level (default Levenshtein <= 1).

    A level that names no inputs may read every column of the person records.
    """
    level = level or L.levenshtein("full_name", 1)
    if level.name == "custom_sql":
        register_similarity_functions(spark)
    inputs = list(level.inputs) or [c for c in T.person_records(spark, data_dir).columns if c != "unique_id"]
    needs = set(inputs)
    pairs = candidate_features(
        spark, data_dir, inputs, arrays="postcode_array" in needs, tokens="token_freq_array" in needs,
        centroids=bool(needs & {"lat", "lng"}), vectors=bool(needs & {"vector", "vector_norm2"}))
    return count_matches(pairs, level)


def matching_pairs(spark, data_dir, threshold=0.9):
    """Candidate pairs whose full names pass Jaro-Winkler ``threshold``, with the score."""
    pairs = candidate_features(spark, data_dir, ["full_name"])
    keep = KEYS + ["full_name_l", "full_name_r"]
    return filter_matching(pairs, L.jaro_winkler("full_name", threshold), keep)


def all_features(spark, data_dir) -> DataFrame:
    """Scorable candidate pairs with every input any level reads."""
    return candidate_features(
        spark, data_dir,
        ["full_name", "dob", "postcode_array", "token_freq_array", "lat", "lng", "vector", "vector_norm2"],
        arrays=True, tokens=True, centroids=True, vectors=True)


def default_levels():
    """Every level with its default column and threshold."""
    return [L.exact(), L.jaro(), L.jaro_winkler(), L.damerau_levenshtein(), L.levenshtein(), L.jaccard(),
            L.date_diff_string(), L.array_intersect(), L.array_subset(), L.pairwise_array_max(),
            L.pairwise_array_min(), L.token_frequency(), L.distance_km(), L.cosine()]


def all_outcomes(pairs: DataFrame, pairwise_jw_threshold: float = 0.8, carry=()) -> DataFrame:
    """Pairs with one boolean column per default level and the columns ``carry``, Python measures batched.

    The three string measures come from one Arrow round trip, and every level is
    decided on the row itself, so no pair is shuffled again.
    """
    base = (pairs.withColumn("_py", string_scores_udf("full_name_l", "full_name_r"))
            .withColumn("_best", best_jaro_winkler_udf("postcode_array_l", "postcode_array_r")))
    cols = [(F.col("_best") >= pairwise_jw_threshold).alias("pairwise_jaro_winkler")]
    for lv in default_levels():
        if lv.python_measure:
            cols.append(lv.rule(F.col("_py").getField(lv.python_measure)).alias(lv.name))
        else:
            cols.append(lv.passes.alias(lv.name))
    return base.select(*KEYS, *carry, *cols)


LEVEL_ORDER = ["exact", "jaro", "jaro_winkler", "damerau_levenshtein", "levenshtein", "jaccard",
               "date_diff_string", "array_intersect", "array_subset", "pairwise_array_max",
               "pairwise_array_min", "pairwise_jaro_winkler", "token_frequency", "distance_km", "cosine"]


def match_counts_all_levels(spark, data_dir):
    """(level, c_true, c_false, c_null) for all fifteen levels in one pass."""
    outcomes = all_outcomes(all_features(spark, data_dir))
    lvls = [L.custom_sql(f"`{n}`", n) for n in LEVEL_ORDER]
    return outcome_counts(outcomes, lvls)


SCORED_LEVELS = ["exact", "jaro", "jaro_winkler", "damerau_levenshtein", "levenshtein", "jaccard",
                 "date_diff_string", "array_intersect", "pairwise_array_min", "token_frequency",
                 "distance_km", "cosine"]
SCORE_TYPES = {"exact": "int", "damerau_levenshtein": "int", "levenshtein": "int",
               "date_diff_string": "int", "array_intersect": "int", "pairwise_array_min": "int"}


def score_all_levels(pairs: DataFrame) -> DataFrame:
    levels = [lv for lv in default_levels() if lv.name in SCORED_LEVELS]
    scored = score_pairs(pairs, levels, KEYS)
    return scored.select(*KEYS, *[F.col(f"{n}_score").cast(SCORE_TYPES.get(n, "double")).alias(f"{n}_score")
                                  for n in SCORED_LEVELS])


def score_candidate_pairs(spark, data_dir, output_dir=None):
    """One wide row per scorable pair with twelve level scores, written as Parquet."""
    scored = score_all_levels(all_features(spark, data_dir))
    target = output_dir or scratch_path(spark, "scored_pairs")
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def level_custom_sql(spark, data_dir, condition="surname_l = surname_r AND dob_l = dob_r"):
    """A caller's SQL condition over every person-record column as ``x_l``/``x_r``."""
    register_similarity_functions(spark)
    cols = [c for c in T.person_records(spark, data_dir).columns if c != "unique_id"]
    pairs = candidate_features(spark, data_dir, cols)
    return pairs.select(*KEYS, F.expr(condition).cast("boolean").alias("is_match"))


def level_counts_by_blocking_rule(spark, data_dir, threshold=0.9, days=5):
    """Per blocking rule: rows, scorable rows, name and birth-date passes."""
    records = T.person_records(spark, data_dir)
    feats = record_features(records, keep=["full_name", "dob"]).select("unique_id", "full_name", "dob")
    cands = T.candidate_pairs(spark, data_dir)
    lf = side(feats, "_l", ["full_name", "dob"]).withColumn("_found_l", F.lit(True))
    rf = side(feats, "_r", ["full_name", "dob"]).withColumn("_found_r", F.lit(True))
    joined = cands.join(lf, "unique_id_l", "left").join(rf, "unique_id_r", "left")
    scorable = F.coalesce(F.col("_found_l") & F.col("_found_r"), F.lit(False))
    jw = jaro_winkler_udf(F.when(scorable, F.col("full_name_l")), F.when(scorable, F.col("full_name_r")))
    days_apart = C.abs_day_diff(C.strict_date("dob_l"), C.strict_date("dob_r"))
    staged = joined.select("blocking_rule", scorable.alias("_scorable"), jw.alias("_jw"),
                           (scorable & (days_apart <= days)).alias("_dob"))
    return staged.groupBy("blocking_rule").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("_scorable").alias("scorable"),
        F.count_if(F.col("_jw") >= threshold).alias("name_match"),
        F.count_if(F.coalesce("_dob", F.lit(False))).alias("dob_match"))


def distinct_name_pair_scores(spark, data_dir):
    """Each distinct ordered pair of full names among candidates, scored once."""
    pairs = candidate_features(spark, data_dir, ["full_name"])
    values = (pairs.where(F.col("full_name_l").isNotNull() & F.col("full_name_r").isNotNull())
              .groupBy(F.col("full_name_l").alias("name_l"), F.col("full_name_r").alias("name_r"))
              .agg(F.count(F.lit(1)).alias("pairs")))
    scored = values.withColumn("_s", string_scores_udf("name_l", "name_r"))
    return scored.select("name_l", "name_r", "pairs",
                         F.col("_s.jaro_winkler").alias("jaro_winkler"),
                         F.col("_s.damerau_levenshtein").alias("damerau_levenshtein"))


def array_element_pairs(spark, data_dir):
    """Every (postcode of the left cluster, postcode of the right) per candidate pair."""
    pairs = candidate_features(spark, data_dir, ["postcode_array"], arrays=True)
    return pairs.select("pair_id", F.inline_outer(C.element_pairs("postcode_array_l", "postcode_array_r")))


STRING_MEASURES = ("levenshtein", "damerau_levenshtein", "jaro", "jaro_winkler", "jaccard")


def pairwise_array_measures(spark, data_dir, measures=STRING_MEASURES):
    """Smallest and largest value of each string measure over all postcode pairs of two clusters.

    ``measures`` names functions of two strings that Spark SQL knows: its own,
    those of ``register_similarity_functions``, or the caller's. Postcodes are
    those of clusters, so each pair of clusters is measured once, in the task
    that lists its postcode pairs. Pairs of records without a value keep their
    row, with nulls.
    """
    register_similarity_functions(spark)
    clusters = ["cluster_l", "cluster_r"]
    pairs = candidate_features(spark, data_dir, ["cluster"])
    compared = attach_sides(pairs.select(*clusters).distinct(), cluster_value_arrays(T.person_records(spark, data_dir)),
                            ["postcode_array"], *clusters, key="cluster")
    measured = compared.select(*clusters, F.inline(C.element_pairs("postcode_array_l", "postcode_array_r"))).select(
        *clusters, *[F.expr(f"{m}(element_l, element_r)").cast("double").alias(f"m{i}") for i, m in enumerate(measures)])
    extremes = measured.groupBy(*clusters).agg(
        *[f(f"m{i}").alias(f"{name}{i}") for i in range(len(measures)) for f, name in ((F.min, "low"), (F.max, "high"))])
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"low{i}").alias("smallest"),
                              F.col(f"high{i}").alias("largest")) for i, m in enumerate(measures)])
    return pairs.join(extremes, clusters, "left").select("pair_id", F.inline(rows))
