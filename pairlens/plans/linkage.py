"""Linkage jobs: tidy candidates, blocking, agreement patterns, thresholds,
quality against known clusters, unsupervised weights and entity resolution."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from pairlens.config import scratch_path
from pairlens.functions import columns as C
from pairlens.functions.udfs import jaro_winkler_udf
from pairlens.operators import levels as L
from pairlens.operators.components import connected_components
from pairlens.operators.evaluate import outcome_counts
from pairlens.operators.features import record_features
from pairlens.operators.fellegi_sunter import em_weights, match_weight
from pairlens.operators.pairs import attach_sides, clean_candidate_pairs as clean_pairs, salted_self_join_pairs
from pairlens.operators.records import latest_copies
from pairlens.operators.rollups import unique_centroids
from pairlens.plans.candidates import LEVEL_ORDER, all_outcomes
from pairlens.sources import tables as T

log = logging.getLogger("pairlens")

# Slices by id in which records of one block with equal names are gathered.
NAME_SLICES = 64
THRESHOLDS = [round(0.70 + 0.01 * i, 2) for i in range(30)]


def clean_candidate_pairs(spark, data_dir, output_dir=None):
    """Usable candidate pairs, each unordered pair once; writes it and logs drops per reason."""
    clean, drops = clean_pairs(T.candidate_pairs(spark, data_dir), T.person_records(spark, data_dir))
    target = output_dir or scratch_path(spark, "clean_pairs")
    clean.write.mode("overwrite").parquet(target)
    for row in drops.collect():
        log.info("candidate rows dropped as %s: %d", row["reason"], row["rows"])
    return spark.read.parquet(target)


def _clean(spark, data_dir) -> DataFrame:
    clean, _ = clean_pairs(T.candidate_pairs(spark, data_dir), T.person_records(spark, data_dir))
    return clean


def clean_pair_features(spark, data_dir, columns, **features) -> DataFrame:
    """Clean pairs as (pair_id, unique_id_l=id_low, unique_id_r=id_high) with side columns."""
    records = T.person_records(spark, data_dir)
    feats = record_features(
        records,
        centroids=T.postcode_centroids(spark, data_dir) if features.pop("centroids", False) else None,
        vectors=T.record_vectors(spark, data_dir) if features.pop("vectors", False) else None,
        keep=columns, **features).select("unique_id", *columns)
    pairs = _clean(spark, data_dir).select("pair_id", F.col("id_low").alias("unique_id_l"),
                                            F.col("id_high").alias("unique_id_r"))
    return attach_sides(pairs, feats, columns, "unique_id_l", "unique_id_r")


def _name_dob_edges(pairs: DataFrame, threshold=0.9, days=5) -> DataFrame:
    jw = jaro_winkler_udf("full_name_l", "full_name_r")
    gap = C.abs_day_diff(C.strict_date("dob_l"), C.strict_date("dob_r"))
    return pairs.where((gap <= days) & F.col("full_name_l").isNotNull() & F.col("full_name_r").isNotNull()) \
        .withColumn("_jw", jw).where(F.col("_jw") >= threshold) \
        .select(F.col("unique_id_l").alias("src"), F.col("unique_id_r").alias("dst"))


def cluster_matched_pairs(spark, data_dir, output_dir=None):
    """Entity id per record: components of clean pairs passing name and date levels."""
    pairs = clean_pair_features(spark, data_dir, ["full_name", "dob"])
    edges = _name_dob_edges(pairs)
    nodes = T.person_records(spark, data_dir).select("unique_id").distinct()
    ent = connected_components(nodes, edges)
    target = output_dir or scratch_path(spark, "entities")
    ent.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def record_links(current: DataFrame, candidates: DataFrame, threshold=0.9, days=5) -> DataFrame:
    """Links (src, dst) among ``current`` records: blocked or proposed pairs whose names and birth dates agree.

    The links group records as all agreeing pairs would. Records of a block with
    equal names hang on the smallest id of their slice, and only that one is
    compared with others, so a name that fills a block doesn't square its size.
    """
    keyed = surname_dob_key(current, ["full_name"]).where(
        (F.col("full_name") != "") & C.strict_date("dob").isNotNull())
    alike = Window.partitionBy("surname_key", "dob", "full_name", F.pmod(F.hash("unique_id"), F.lit(NAME_SLICES)))
    held = keyed.withColumn("least", F.min("unique_id").over(alike))
    copies = held.where("unique_id <> least").select(F.col("unique_id").alias("src"), F.col("least").alias("dst"))
    blocked = salted_self_join_pairs(held.where("unique_id = least").drop("least"), ["surname_key", "dob"],
                                     carry=["full_name"])
    proposed = attach_sides(candidates.where("unique_id_l <> unique_id_r").select(
        F.least("unique_id_l", "unique_id_r").alias("unique_id_l"),
        F.greatest("unique_id_l", "unique_id_r").alias("unique_id_r")), current, ["full_name", "dob"],
        "unique_id_l", "unique_id_r")
    sides = ["unique_id_l", "unique_id_r", "full_name_l", "full_name_r", "dob_l", "dob_r"]
    pairs = blocked.withColumns({"dob_l": F.col("dob"), "dob_r": F.col("dob")}).select(sides).unionByName(
        proposed.select(sides))
    return copies.unionByName(_name_dob_edges(pairs, threshold, days))


def surname_dob_key(df: DataFrame, carry=()) -> DataFrame:
    """Default blocking key: lower-cased trimmed surname plus dob as stored; ``carry`` names further columns."""
    return df.select("unique_id", F.lower(F.trim("surname")).alias("surname_key"), "dob", *carry).where(
        F.col("surname_key").isNotNull() & (F.col("surname_key") != "")
        & F.col("dob").isNotNull() & (F.col("dob") != ""))


def blocked_pairs(spark, data_dir):
    """All unordered pairs of distinct current records sharing surname and dob."""
    keyed = surname_dob_key(latest_copies(T.person_records(spark, data_dir), columns=["surname", "dob"]))
    return salted_self_join_pairs(keyed, ["surname_key", "dob"]).select(
        "unique_id_l", "unique_id_r", "surname_key", "dob")


# The same result as DuckDB SQL, used to test the job below with its default key.
BLOCKING_PAIR_COUNTS_SQL = """
WITH latest AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ingested_at DESC) = 1
), keyed AS (
  SELECT unique_id, lower(trim(first_name)) AS key_value FROM latest
  WHERE first_name IS NOT NULL AND lower(trim(first_name)) <> ''
), per_key AS (
  SELECT key_value, count(*) AS records, count(*) * (count(*) - 1) // 2 AS pairs
  FROM keyed GROUP BY key_value
)
SELECT key_value, records, pairs FROM per_key
UNION ALL
SELECT NULL, CAST(coalesce(sum(records), 0) AS BIGINT), CAST(coalesce(sum(pairs), 0) AS BIGINT) FROM per_key
"""


def blocking_pair_counts(spark, data_dir, key=None):
    """Records and pairs per blocking key value, plus a null-key row with the totals."""
    current = latest_copies(T.person_records(spark, data_dir))
    k = key if key is not None else F.lower(F.trim(F.col("first_name")))
    keyed = current.select("unique_id", k.alias("key_value")).where(
        F.col("key_value").isNotNull() & (F.col("key_value") != ""))
    # One row per record id after taking latest copies, so a plain count is exact.
    per_key = (keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("records"))
               .withColumn("pairs", (F.col("records") * (F.col("records") - 1) / 2).cast("long")))
    total = per_key.agg(F.lit(None).cast("string").alias("key_value"),
                        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
                        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pairs"))
    return per_key.unionByName(total)


def geo_blocked_pairs(spark, data_dir, threshold=5.0, radius_km=C.EARTH_RADIUS_KM):
    """All unordered pairs of distinct postcodes whose centroids are within ``threshold`` km.

    Points go into grid cells of side h degrees, h the latitude span of the
    threshold. Each point probes the cells that can hold a partner: one band
    up and down, and the longitude span the threshold can reach at the
    point's latitude band; partners are joined on the cell and checked with
    the exact haversine distance. Every qualifying pair is found once.
    """
    pts = unique_centroids(T.postcode_centroids(spark, data_dir))
    ang = threshold / radius_km
    h = math.degrees(ang) * 1.000001
    band = F.floor(F.col("lat") / h).cast("long")
    home = pts.select("postcode", "lat", "lng", band.alias("band"),
                      F.floor(F.col("lng") / h).cast("long").alias("cell"))
    far_lat = F.least(F.abs(F.radians("lat")) + F.lit(ang), F.lit(math.pi / 2))
    reach = F.lit(math.sin(ang / 2) ** 2) / (F.cos(F.radians("lat")) * F.cos(far_lat))
    dlng = F.when(reach < 1, F.degrees(2 * F.asin(F.sqrt(reach))) * 1.000001)
    lo = F.coalesce(F.floor((F.col("lng") - dlng) / h), F.floor(F.lit(-180.0) / h)).cast("long")
    hi = F.coalesce(F.floor((F.col("lng") + dlng) / h), F.floor(F.lit(180.0) / h)).cast("long")
    probes = home.select(
        F.col("postcode").alias("postcode_l"), F.col("lat").alias("lat_l"), F.col("lng").alias("lng_l"),
        F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"),
        F.sequence(lo, hi).alias("_cells")).select("*", F.explode("_cells").alias("cell")).drop("_cells")
    partners = home.select(F.col("postcode").alias("postcode_r"), F.col("lat").alias("lat_r"),
                           F.col("lng").alias("lng_r"), "band", "cell")
    joined = probes.join(partners, ["band", "cell"]).where(F.col("postcode_l") < F.col("postcode_r"))
    km = C.haversine_km("lat_l", "lng_l", "lat_r", "lng_r", radius_km)
    return joined.select("postcode_l", "postcode_r", km.alias("km")).where(F.col("km") <= threshold)


def pattern_pairs(spark, data_dir) -> DataFrame:
    """Clean pairs with their agreement levels; -1 where a side has no value."""
    pairs = clean_pair_features(spark, data_dir, ["full_name", "dob", "postcode_fake", "cluster"])
    jw = jaro_winkler_udf("full_name_l", "full_name_r")
    dl, dr = C.strict_date("dob_l"), C.strict_date("dob_r")
    gap = C.abs_day_diff(dl, dr)
    return pairs.withColumn("_jw", jw).select(
        "unique_id_l", "unique_id_r",
        F.when(F.col("full_name_l").isNull() | F.col("full_name_r").isNull(), -1)
        .when(F.col("full_name_l") == F.col("full_name_r"), 2)
        .when(F.col("_jw") >= 0.9, 1).otherwise(0).cast("int").alias("name_level"),
        F.when(dl.isNull() | dr.isNull(), -1).when(dl == dr, 2).when(gap <= 5, 1).otherwise(0)
        .cast("int").alias("dob_level"),
        F.when(F.col("postcode_fake_l").isNull() | F.col("postcode_fake_r").isNull(), -1)
        .when(F.col("postcode_fake_l") == F.col("postcode_fake_r"), 1).otherwise(0).cast("int")
        .alias("postcode_level"),
        F.coalesce(F.col("cluster_l") == F.col("cluster_r"), F.lit(False)).alias("_match"))


def comparison_pattern_counts(spark, data_dir):
    """Clean pairs per (name, dob, postcode) agreement pattern, with same-cluster counts."""
    return (pattern_pairs(spark, data_dir).groupBy("name_level", "dob_level", "postcode_level")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if("_match").alias("matches")))


def _scored_clean(spark, data_dir) -> DataFrame:
    pairs = clean_pair_features(spark, data_dir, ["full_name", "cluster"])
    return (pairs.withColumn("score", jaro_winkler_udf("full_name_l", "full_name_r"))
            .where(F.col("score").isNotNull())
            .select("score", F.coalesce(F.col("cluster_l") == F.col("cluster_r"), F.lit(False)).alias("match")))


def _sweep(spark, scored: DataFrame, thresholds) -> DataFrame:
    """(threshold, passing, true_passing, positives) in one pass over the scored pairs.

    One aggregate counts, for every threshold, the pairs reaching it and the
    same-cluster pairs among them, plus all same-cluster pairs; the one-row
    result is unpivoted to a row per threshold.
    """
    ts = sorted(float(t) for t in thresholds)
    aggs = [F.count_if("match").cast("long").alias("_pos")]
    for i, t in enumerate(ts):
        reached = F.col("score") >= F.lit(t)
        aggs += [F.count_if(reached).cast("long").alias(f"_n{i}"),
                 F.count_if(reached & F.col("match")).cast("long").alias(f"_m{i}")]
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"_n{i}").alias("passing"),
                              F.col(f"_m{i}").alias("true_passing"), F.col("_pos").alias("positives"))
                     for i, t in enumerate(ts)])
    return scored.agg(*aggs).select(F.inline(rows))


def threshold_sweep(spark, data_dir, thresholds=THRESHOLDS):
    """Clean pairs passing each Jaro-Winkler threshold, and how many share a cluster."""
    return _sweep(spark, _scored_clean(spark, data_dir), thresholds).drop("positives")


def learn_level_threshold(spark, data_dir, thresholds=THRESHOLDS):
    """The Jaro-Winkler threshold with the best F1 against same-cluster labels."""
    sweep = _sweep(spark, _scored_clean(spark, data_dir), thresholds)
    tp, fp = F.col("true_passing"), F.col("passing") - F.col("true_passing")
    fn = F.col("positives") - F.col("true_passing")
    f1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0))
    rated = sweep.select("threshold", f1.cast("double").alias("f1"),
                         F.when(tp + fp > 0, tp / (tp + fp)).cast("double").alias("precision"),
                         F.when(tp + fn > 0, tp / (tp + fn)).cast("double").alias("recall"))
    return rated.orderBy(F.col("f1").desc(), F.col("threshold").desc()).limit(1)


def level_quality_by_cluster(spark, data_dir):
    """Per level: true and false positives, misses, precision and recall on clean pairs."""
    cols = ["full_name", "dob", "postcode_array", "token_freq_array", "lat", "lng", "vector",
            "vector_norm2", "cluster"]
    pairs = clean_pair_features(spark, data_dir, cols, arrays=True, tokens=True, centroids=True,
                                vectors=True)
    match = F.coalesce(F.col("cluster_l") == F.col("cluster_r"), F.lit(False))
    judged = all_outcomes(pairs.withColumn("_match", match), carry=["_match"])
    aggs = []
    for i, n in enumerate(LEVEL_ORDER):
        o = F.col(f"`{n}`")
        aggs += [F.count_if(o & F.col("_match")).alias(f"tp{i}"), F.count_if(o & ~F.col("_match")).alias(f"fp{i}"),
                 F.count_if(F.col("_match") & ~F.coalesce(o, F.lit(False))).alias(f"fn{i}")]
    wide = judged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("level"), F.col(f"tp{i}").cast("long").alias("tp"),
                              F.col(f"fp{i}").cast("long").alias("fp"), F.col(f"fn{i}").cast("long").alias("fn"))
                     for i, n in enumerate(LEVEL_ORDER)])
    flat = wide.select(F.inline(rows))
    return flat.select("level", "tp", "fp", "fn",
                       F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
                       .cast("double").alias("precision"),
                       F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
                       .cast("double").alias("recall"))


EM_SCHEMA = StructType([StructField("comparison", StringType()), StructField("level", IntegerType()),
                        StructField("m_probability", DoubleType()), StructField("u_probability", DoubleType()),
                        StructField("match_weight", DoubleType()), StructField("prior", DoubleType())])


def estimate_match_weights_em(spark, data_dir, max_iter=None):
    """m and u probabilities and log2 match weights per comparison level, fitted without labels.

    Pairs are scored and reduced to agreement-pattern counts in Spark; EM
    then runs on the pattern table, whose size depends only on the number of
    levels.
    """
    comps = ["name_level", "dob_level", "postcode_level"]
    counts = comparison_pattern_counts(spark, data_dir).collect()
    patterns = [((r["name_level"], r["dob_level"], r["postcode_level"]), r["pairs"]) for r in counts]
    if not patterns:
        return spark.createDataFrame([], EM_SCHEMA)
    lam, probs = em_weights(patterns, comps, max_iter=max_iter)
    rows = []
    for comp in comps:
        for level, (m, u) in sorted(probs[comp].items()):
            rows.append((comp.replace("_level", ""), int(level), m, u, match_weight(m, u), lam))
    return spark.createDataFrame(rows, EM_SCHEMA)


def deduplicate_person_records(spark, data_dir, output_dir=None, threshold=0.9, days=5):
    """Entity id and size per record from blocked and candidate pairs passing name and date."""
    records = T.person_records(spark, data_dir)
    current = latest_copies(records, columns=["full_name", "dob", "surname"])
    edges = record_links(current, T.candidate_pairs(spark, data_dir), threshold, days)
    ent = connected_components(records.select("unique_id"), edges)
    sizes = ent.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    out = ent.join(sizes, "entity_id").select("unique_id", "entity_id", "entity_size")
    target = output_dir or scratch_path(spark, "dedup_entities")
    out.write.mode("overwrite").parquet(target)
    result = spark.read.parquet(target)
    summary = result.agg(F.countDistinct("entity_id").alias("entities"), F.max("entity_size").alias("largest")).first()
    log.info("entities: %s, largest entity: %s records", summary["entities"], summary["largest"])
    return result
