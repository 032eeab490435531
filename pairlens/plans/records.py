"""Jobs over person records: current copies, parsing, checks, roll-ups and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.config import scratch_path
from pairlens.operators import records as R
from pairlens.operators import rollups as U
from pairlens.operators import vectors as V
from pairlens.operators.pairs import cross_pairs, limit_rows, sample_records as sample, shuffle_pairs
from pairlens.sources import tables as T

RECORD_COLUMNS = ["unique_id", "cluster", "full_name", "first_name", "surname", "dob", "birth_place",
                  "postcode_fake", "gender", "occupation", "source", "ingested_at"]


def dedupe_records(spark, data_dir):
    """One current row per record id: the copy with the greatest ingested_at."""
    return R.dedupe_records(T.person_records(spark, data_dir)).select(*RECORD_COLUMNS)


def parse_dates(spark, data_dir):
    """Every record row with a strict typed birth date beside its text."""
    return (R.parse_dates(T.person_records(spark, data_dir))
            .select("unique_id", "ingested_at", "dob", "dob_date"))


def inject_common_values(spark, data_dir):
    """Every record row with first names overwritten on three of every ten ids."""
    return R.inject_common_values(T.person_records(spark, data_dir)).select(*RECORD_COLUMNS)


def dob_parse_report(spark, data_dir):
    """Rows per birth-date text shape."""
    return R.dob_parse_report(T.person_records(spark, data_dir))


def validate_records(spark, data_dir, clean_dir=None, quarantine_dir=None):
    """Broken rules per record copy; writes clean rows and quarantined rows with rules."""
    records = T.person_records(spark, data_dir)
    broken = R.record_rule_violations(records, T.postcode_centroids(spark, data_dir))
    broken_path = quarantine_dir or scratch_path(spark, "records_quarantine")
    broken.write.mode("overwrite").parquet(broken_path)
    broken = spark.read.parquet(broken_path)
    keys = broken.select("unique_id", "ingested_at").distinct()
    clean = records.join(keys, ["unique_id", "ingested_at"], "left_anti")
    clean.write.mode("overwrite").parquet(clean_dir or scratch_path(spark, "records_clean"))
    return broken


def cluster_profile(spark, data_dir):
    """Per cluster: rows, records, distinct names, dates, postcodes and null names."""
    return R.cluster_profile(T.person_records(spark, data_dir))


# The same result as DuckDB SQL, used to test the job below.
CLUSTER_VALUE_ARRAYS_SQL = """
SELECT cluster,
       CASE WHEN count(postcode_fake) > 0
            THEN list_sort(list(DISTINCT postcode_fake) FILTER (WHERE postcode_fake IS NOT NULL)) END
         AS postcode_array
FROM person_records
GROUP BY cluster
"""


def cluster_value_arrays(spark, data_dir):
    """Sorted distinct postcodes per cluster; null when it has none."""
    return U.cluster_value_arrays(T.person_records(spark, data_dir))


# The same result as DuckDB SQL, used to test the job below: whole lower-cased
# values, nulls a token of their own.
TOKEN_FREQUENCIES_SQL = """
SELECT lower(first_name) AS token,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM person_records) AS rel_freq
FROM person_records
GROUP BY lower(first_name)
"""


def token_frequencies(spark, data_dir):
    """Each lower-cased first name's share of all record rows (null token included)."""
    return U.token_frequencies(T.person_records(spark, data_dir)).select("token", "rel_freq")


# The same result as DuckDB SQL, used to test the job below.
DISTINCT_CLUSTER_TOKENS_SQL = """
SELECT DISTINCT cluster, lower(first_name) AS token
FROM person_records
WHERE first_name IS NOT NULL
"""


def distinct_cluster_tokens(spark, data_dir):
    """Distinct lower-cased first names per cluster."""
    return U.distinct_cluster_tokens(T.person_records(spark, data_dir))


def cluster_token_arrays(spark, data_dir):
    """Per cluster, its tokens with relative frequencies as a sorted struct array."""
    return U.cluster_token_arrays(T.person_records(spark, data_dir))


def attach_cluster_arrays(spark, data_dir):
    """Each current record with its cluster's postcode and token arrays."""
    return U.attach_cluster_arrays(T.person_records(spark, data_dir))


def attach_token_frequency(spark, data_dir):
    """(cluster, token, rel_freq) for every distinct token of every cluster."""
    return U.attach_token_frequency(T.person_records(spark, data_dir))


def attach_postcode_coordinates(spark, data_dir):
    """Each current record with its postcode centroid's coordinates."""
    return U.attach_postcode_coordinates(T.person_records(spark, data_dir),
                                         T.postcode_centroids(spark, data_dir))


def cast_vectors(spark, data_dir, length=10, quarantine_dir=None):
    """Stored vectors as double vectors of fixed length, with a status for unusable ones.

    Unusable vectors are written to ``quarantine_dir`` as stored, with their status.
    """
    vectors = T.record_vectors(spark, data_dir)
    unusable = V.distinct_vectors(vectors).withColumn("status", V.vector_status("vector", length)).where("status <> 'ok'")
    unusable.write.mode("overwrite").parquet(quarantine_dir or scratch_path(spark, "vectors_quarantine"))
    return V.cast_vectors(vectors, length)


def vector_quality_report(spark, data_dir):
    """Vectors per model and status."""
    return V.vector_quality_report(T.record_vectors(spark, data_dir))


def sample_records(spark, data_dir, k=316, seed=42):
    """Exact-size repeatable sample of current records."""
    return sample(T.person_records(spark, data_dir), k, seed).select(*RECORD_COLUMNS)


DEFAULT_ATTRIBUTES = ("full_name", "dob", "postcode_fake")


def cross_pairs_job(spark, data_dir, k=316, seed=42, attributes=DEFAULT_ATTRIBUTES):
    """All k^2 ordered pairs of a sample, each attribute suffixed _l and _r."""
    s = sample(T.person_records(spark, data_dir), k, seed).select("unique_id", *attributes)
    return cross_pairs(s, list(attributes), k)


def shuffle_pairs_job(spark, data_dir, k=316, seed=42):
    """The cross pairs in a random, repeatable order."""
    return shuffle_pairs(cross_pairs_job(spark, data_dir, k, seed), seed)


def limit_pairs(spark, data_dir, n=1000, order="pair_id"):
    """At most n candidate pairs; with the default order, the n smallest pair ids."""
    return limit_rows(T.candidate_pairs(spark, data_dir), n, order)


# The same result as DuckDB SQL, used to test the job below with its default tables.
ROW_COUNT_SQL = """
SELECT 'person_records' AS table_name, count(*) AS c FROM person_records
UNION ALL SELECT 'record_updates', count(*) FROM record_updates
UNION ALL SELECT 'record_vectors', count(*) FROM record_vectors
UNION ALL SELECT 'candidate_pairs', count(*) FROM candidate_pairs
UNION ALL SELECT 'postcode_centroids', count(*) FROM postcode_centroids
"""


def row_count(spark, data_dir, tables=("person_records", "record_updates", "record_vectors",
                                       "candidate_pairs", "postcode_centroids")):
    """Rows of each input table, as stored."""
    parts = [T.read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("c"))
             .select(F.lit(t).alias("table_name"), "c") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def apply_record_updates(spark, data_dir, output_dir=None, quarantine_dir=None):
    """Merge the change feed into the current records; quarantine rows with unknown ops."""
    from pairlens.operators.updates import apply_updates

    merged, bad = apply_updates(T.person_records(spark, data_dir), T.record_updates(spark, data_dir))
    bad.write.mode("overwrite").parquet(quarantine_dir or scratch_path(spark, "updates_quarantine"))
    target = output_dir or scratch_path(spark, "current_records")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
