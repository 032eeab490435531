"""Pair-table builders and the timing workloads that count levels over them.

A builder takes a repeatable sample of k = floor(sqrt(n)) records (or k
generated points or vectors), prepares each record's attributes once, and
crosses the sample with itself into k^2 ordered pairs, self-pairs included.
The count workloads stage a built table in memory once and then run one
aggregate, a full pass, per level.
"""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pairlens.config import scratch_path
from pairlens.functions.columns import strict_date
from pairlens.operators import levels as L
from pairlens.operators.evaluate import screened_count
from pairlens.operators.features import model_vectors
from pairlens.operators.generate import random_coordinates, random_vectors
from pairlens.operators.levels import prepare_vectors
from pairlens.operators.pairs import cross_pairs, sample_records, shuffle_pairs
from pairlens.operators.records import inject_common_values
from pairlens.operators.rollups import cluster_token_arrays, cluster_value_arrays, unique_centroids
from pairlens.sources import tables as T
from pairlens.sources.parquet import widen_float_vectors, write_and_report, write_pair_table

log = logging.getLogger("pairlens")

BENCH_N = 10_000_000


def sample_size(n: int) -> int:
    return math.isqrt(int(n))


def _rename_ids(df: DataFrame, key: str, new: str) -> DataFrame:
    return df.withColumnRenamed(f"{key}_l", f"{new}_l").withColumnRenamed(f"{key}_r", f"{new}_r")


def name_pairs(spark, data_dir, n=1000, seed=42) -> DataFrame:
    """k^2 ordered pairs of sampled records with both full names."""
    k = sample_size(n)
    sample = sample_records(T.person_records(spark, data_dir), k, seed, columns=["full_name"]).select(
        "unique_id", "full_name")
    return cross_pairs(sample, ["full_name"], k)


def dob_pairs(spark, data_dir, n=1000, seed=42) -> DataFrame:
    """k^2 ordered pairs with birth dates as text and as strict dates (parsed per record)."""
    k = sample_size(n)
    sample = (sample_records(T.person_records(spark, data_dir), k, seed, columns=["dob"])
              .select("unique_id", F.col("dob").alias("dob_str"), strict_date("dob").alias("dob_date")))
    return cross_pairs(sample, ["dob_str", "dob_date"], k)


def postcode_array_pairs(spark, data_dir, n=1000, seed=42) -> DataFrame:
    """k^2 ordered pairs, each side carrying its cluster's sorted distinct postcodes."""
    k = sample_size(n)
    records = T.person_records(spark, data_dir)
    sample = (sample_records(records, k, seed, columns=["cluster"]).select("unique_id", "cluster")
              .join(cluster_value_arrays(records), "cluster", "left")
              .select("unique_id", "postcode_array"))
    return cross_pairs(sample, ["postcode_array"], k)


def token_frequency_pairs(spark, data_dir, n=1000, seed=42, inject=True) -> DataFrame:
    """k^2 ordered pairs, each side carrying its cluster's {token, rel_freq} array."""
    k = sample_size(n)
    records = T.person_records(spark, data_dir)
    token_rows = inject_common_values(records) if inject else records
    sample = (sample_records(records, k, seed, columns=["cluster"]).select("unique_id", "cluster")
              .join(cluster_token_arrays(token_rows), "cluster", "left")
              .select("unique_id", "token_freq_array"))
    return cross_pairs(sample, ["token_freq_array"], k)


def coordinate_pairs(spark, n=1000, seed=42) -> DataFrame:
    """k^2 ordered pairs of uniform random points in the centroid box."""
    k = sample_size(n)
    pts = random_coordinates(spark, k, seed).withColumnRenamed("point_id", "unique_id")
    pairs = cross_pairs(pts, ["lat", "lng"], k)
    return _rename_ids(pairs, "unique_id", "point_id").select(
        "point_id_l", "point_id_r", "lat_l", "lng_l", "lat_r", "lng_r")


def vector_pairs(spark, n=1000, seed=42) -> DataFrame:
    """k^2 ordered pairs of uniform random ten-float vectors."""
    k = sample_size(n)
    vecs = random_vectors(spark, k, 10, seed).withColumnRenamed("vector_id", "unique_id")
    return _rename_ids(cross_pairs(vecs, ["vector"], k), "unique_id", "vector_id")


def _built(spark, df: DataFrame, output_dir, name: str) -> DataFrame:
    return write_and_report(spark, df, output_dir or scratch_path(spark, name))


def build_name_pairs(spark, data_dir, n=1000, seed=42, output_dir=None, shuffle=True):
    """Name pair table, written as Parquet (at most 1,000,000 rows a file) and reported."""
    pairs = name_pairs(spark, data_dir, n, seed)
    return _built(spark, shuffle_pairs(pairs, seed) if shuffle else pairs, output_dir, "name_pairs")


def build_dob_pairs(spark, data_dir, n=1000, seed=42, output_dir=None, shuffle=True):
    """Birth-date pair table, written and reported."""
    pairs = dob_pairs(spark, data_dir, n, seed)
    return _built(spark, shuffle_pairs(pairs, seed) if shuffle else pairs, output_dir, "dob_pairs")


def build_postcode_array_pairs(spark, data_dir, n=1000, seed=42, output_dir=None):
    """Postcode-array pair table (not shuffled), written and reported."""
    return _built(spark, postcode_array_pairs(spark, data_dir, n, seed), output_dir, "postcode_array_pairs")


def build_token_frequency_pairs(spark, data_dir, n=1000, seed=42, inject=True, output_dir=None,
                                shuffle=True):
    """Token-frequency pair table, written and reported."""
    pairs = token_frequency_pairs(spark, data_dir, n, seed, inject)
    return _built(spark, shuffle_pairs(pairs, seed) if shuffle else pairs, output_dir, "token_pairs")


def build_coordinate_pairs(spark, data_dir=None, n=1000, seed=42, output_dir=None, shuffle=True):
    """Coordinate pair table, written and reported."""
    pairs = coordinate_pairs(spark, n, seed)
    if shuffle:
        pairs = shuffle_pairs(pairs, seed, "point_id_l", "point_id_r")
    return _built(spark, pairs, output_dir, "coordinate_pairs")


def build_vector_pairs(spark, data_dir=None, n=1000, seed=42, output_dir=None):
    """Vector pair table (not shuffled), written and reported."""
    return _built(spark, vector_pairs(spark, n, seed), output_dir, "vector_pairs")


RESULT_SCHEMA = StructType([StructField("level", StringType()), StructField("c", LongType())])


def count_levels_staged(spark: SparkSession, pairs: DataFrame, levels) -> DataFrame:
    """Stage ``pairs`` in memory once, then one counting pass per level.

    Counts are computed eagerly and the staged table is released; the result
    is a small (level, c) table.
    """
    staged = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged.count()
        rows = []
        for lv in levels:
            c = screened_count(staged, lv).first()["c"]
            rows.append((lv.name, None if c is None else int(c)))
    finally:
        staged.unpersist()
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def prepared_name_pairs(spark, data_dir, n=1000, seed=42) -> DataFrame:
    """The name pair table with per-record string features on each side.

    Features (length, distinct characters, character mask) are computed on
    the k sampled records, before pairing, for the native screens.
    """
    k = sample_size(n)
    sample = sample_records(T.person_records(spark, data_dir), k, seed, columns=["full_name"]).select(
        "unique_id", "full_name")
    prepared = L.prepare_strings(sample, "full_name")
    return cross_pairs(prepared, ["full_name", *L.prepared_columns("full_name")], k)


def string_level_benchmark(spark, data_dir, n=BENCH_N, seed=42):
    """Passes of six string levels over the sampled name pair table."""
    levels = [L.exact(), L.jaro(prepared=True), L.jaro_winkler(prepared=True), L.damerau_levenshtein(),
              L.levenshtein(), L.jaccard(prepared=True)]
    return count_levels_staged(spark, prepared_name_pairs(spark, data_dir, n, seed), levels)


def date_level_benchmark(spark, data_dir, n=BENCH_N, seed=42):
    """Pairs within five days, from text and from typed dates."""
    levels = [L.date_diff_string("dob_str", 5), L.date_diff("dob_date", 5)]
    return count_levels_staged(spark, dob_pairs(spark, data_dir, n, seed), levels)


def array_level_benchmark(spark, data_dir, n=BENCH_N, seed=42):
    """Pairs sharing a postcode, and pairs where one set contains the other."""
    levels = [L.array_intersect("postcode_array", 1), L.array_subset("postcode_array")]
    return count_levels_staged(spark, postcode_array_pairs(spark, data_dir, n, seed), levels)


def pairwise_array_benchmark(spark, data_dir, n=BENCH_N, seed=42):
    """Pairs whose largest element edit distance is >= 2, and whose smallest is <= 2."""
    levels = [L.with_name(L.pairwise_array_max("postcode_array", 2), "pairwise_max"),
              L.with_name(L.pairwise_array_min("postcode_array", 2), "pairwise_min")]
    return count_levels_staged(spark, postcode_array_pairs(spark, data_dir, n, seed), levels)


def token_frequency_benchmark(spark, data_dir, n=BENCH_N, seed=42):
    """Pairs whose shared first-name tokens have a frequency product below 0.0001."""
    levels = [L.token_frequency("token_freq_array", 0.0001)]
    return count_levels_staged(spark, token_frequency_pairs(spark, data_dir, n, seed, True), levels)


def distance_benchmark(spark, data_dir=None, n=BENCH_N, seed=42):
    """Random coordinate pairs within five kilometres."""
    return count_levels_staged(spark, coordinate_pairs(spark, n, seed), [L.distance_km("lat", "lng", 5.0)])


def cosine_benchmark(spark, data_dir=None, n=BENCH_N, seed=42):
    """Random vector pairs with cosine similarity at least 0.8 (norms prepared per vector)."""
    k = sample_size(n)
    vecs = prepare_vectors(random_vectors(spark, k, 10, seed)).withColumnRenamed("vector_id", "unique_id")
    pairs = cross_pairs(vecs, ["vector", "vector_norm2"], k)
    return count_levels_staged(spark, pairs, [L.cosine("vector", 0.8)])


def coordinate_record_pairs(spark, data_dir, n=1000, seed=42) -> DataFrame:
    """k^2 ordered pairs of sampled records, each side with its postcode's coordinates."""
    k = sample_size(n)
    sample = sample_records(T.person_records(spark, data_dir), k, seed, columns=["postcode_fake"])
    points = unique_centroids(T.postcode_centroids(spark, data_dir))
    placed = sample.join(points, F.col("postcode_fake") == F.col("postcode"), "left")
    return cross_pairs(placed.select("unique_id", "lat", "lng"), ["lat", "lng"], k)


def vector_record_pairs(spark, data_dir, n=1000, seed=42, model="name-v1") -> DataFrame:
    """k^2 ordered pairs of sampled records, each side with its stored name vector and squared norm."""
    k = sample_size(n)
    sample = sample_records(T.person_records(spark, data_dir), k, seed, columns=[]).select("unique_id")
    vectors = model_vectors(T.record_vectors(spark, data_dir), model)
    prepared = prepare_vectors(sample.join(vectors, "unique_id", "left"))
    return cross_pairs(prepared, ["vector", "vector_norm2"], k)


def count_stored_levels(spark: SparkSession, path: str, levels) -> DataFrame:
    """(level, rows, c) of a stored pair table: its rows, and how many pass each level.

    ``levels`` may be any that read columns of the table. Levels with a screen
    get a pass each, which computes the measure for undecided pairs only; all
    others are counted in one pass. ``c`` is null where no pair has an outcome.
    """
    pairs = widen_float_vectors(spark.read.parquet(path))
    plain = [lv for lv in levels if lv.screen is None]
    sums = [F.sum(lv.passes.cast("long")).alias(f"c{i}") for i, lv in enumerate(plain)]
    totals = pairs.agg(F.count(F.lit(1)).alias("rows"), *sums).first()
    counted = {lv.name: totals[f"c{i}"] for i, lv in enumerate(plain)}
    counted |= {lv.name: screened_count(pairs, lv).first()["c"] for lv in levels if lv.screen}
    return spark.createDataFrame([(lv.name, totals["rows"], counted[lv.name]) for lv in levels],
                                 "level string, rows long, c long")


def stored_pair_table_counts(spark, data_dir, n=BENCH_N, seed=42, output_dir=None):
    """The whole comparison suite: six stored pair tables, each loaded by path and counted by level."""
    suite = {
        "names": (prepared_name_pairs, [L.exact(), L.jaro(prepared=True), L.jaro_winkler(prepared=True),
                                        L.damerau_levenshtein(), L.levenshtein(), L.jaccard(prepared=True)]),
        "dobs": (dob_pairs, [L.date_diff_string("dob_str"), L.date_diff("dob_date")]),
        "postcode_arrays": (postcode_array_pairs, [L.array_intersect(), L.array_subset(), L.pairwise_array_max()]),
        "token_arrays": (token_frequency_pairs, [L.token_frequency()]),
        "coordinates": (coordinate_record_pairs, [L.distance_km()]),
        "vectors": (vector_record_pairs, [L.cosine()]),
    }
    target = output_dir or scratch_path(spark, "pair_tables")
    counts = []
    for name, (build, levels) in suite.items():
        write_pair_table(build(spark, data_dir, n, seed), f"{target}/{name}")
        counts.append(count_stored_levels(spark, f"{target}/{name}", levels).select(F.lit(name).alias("pair_table"), "*"))
    return reduce(DataFrame.unionByName, counts)


# The same result as DuckDB SQL, used to test the count below at the default n
# and seed: the sample is the 3,162 smallest md5('42:<id>') over each id's
# latest copy. "Within one edit" is spelled out over code points (equal; one
# substitution; one deletion from the longer name), since DuckDB's own edit
# distance counts bytes.
SAMPLED_NAMES_WITHIN_ONE_EDIT_SQL = """
WITH latest AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ingested_at DESC) = 1
), sample AS (
  SELECT unique_id, full_name AS s, length(full_name) AS n FROM latest
  ORDER BY md5('42:' || CAST(unique_id AS VARCHAR)), unique_id
  LIMIT 3162
), pairs AS (
  SELECT l.s AS a, r.s AS b, l.n AS na, r.n AS nb
  FROM sample l CROSS JOIN sample r
  WHERE l.s IS NOT NULL AND r.s IS NOT NULL
)
SELECT CAST(sum(CASE
  WHEN a = b THEN 1
  WHEN na = nb AND len(list_filter(range(1, na + 1),
       lambda i: substring(a, i, 1) <> substring(b, i, 1))) = 1 THEN 1
  WHEN na = nb + 1 AND list_bool_or(list_transform(range(1, na + 1),
       lambda i: substring(a, 1, i - 1) || substring(a, i + 1) = b)) THEN 1
  WHEN nb = na + 1 AND list_bool_or(list_transform(range(1, nb + 1),
       lambda i: substring(b, 1, i - 1) || substring(b, i + 1) = a)) THEN 1
  ELSE 0 END) AS BIGINT) AS c
FROM pairs
"""


def sampled_names_within_one_edit(spark, data_dir, n=BENCH_N, seed=42):
    """One-row count of sampled ordered name pairs at most one edit apart."""
    pairs = name_pairs(spark, data_dir, n, seed)
    level = L.levenshtein("full_name", 1)
    return pairs.agg(F.sum(level.passes.cast("int")).cast("long").alias("c"))


def level_date_diff(spark, data_dir, n=1000, seed=42, threshold=5):
    """Typed-date level over the sampled birth-date pairs: score and outcome per pair."""
    pairs = dob_pairs(spark, data_dir, n, seed)
    lv = L.date_diff("dob_date", threshold)
    return pairs.select("unique_id_l", "unique_id_r", lv.score.cast("int").alias("score"),
                        lv.passes.alias("is_match"))


def random_vectors_job(spark, data_dir=None, k=3162, d=10, seed=42):
    """k stand-in name vectors of d uniform floats, repeatable for the seed.

    They stand in for stored record vectors (ten values each) when timing
    cosine comparisons; the stored rows do not change the result.
    """
    return random_vectors(spark, k, d, seed)


def random_coordinates_job(spark, data_dir=None, k=3162, seed=42, box=None):
    """k stand-in points uniform in the postcode-centroid box, repeatable for the seed."""
    return random_coordinates(spark, k, seed, box)
