"""Per-entity roll-ups: postcode arrays, token frequencies and token arrays.

All of them aggregate with a partial (map-side) step before the shuffle, so
a cluster or token that holds a large share of the rows is reduced on every
mapper before it reaches one reducer. The arrays they build are bounded by
the number of distinct values, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.operators.records import latest_copies

# Share of all rows from which a token counts as frequent; at most 1 / share tokens can.
FREQUENT_SHARE = 0.001


def cluster_value_arrays(records: DataFrame, value: str = "postcode_fake", key: str = "cluster",
                         out: str = "postcode_array") -> DataFrame:
    """Distinct non-null values per key, sorted by code point; null when none."""
    s = F.collect_set(value)
    return records.groupBy(key).agg(F.when(F.size(s) > 0, F.array_sort(s)).alias(out))


def token_counts(records: DataFrame, value: str = "first_name") -> DataFrame:
    """Rows per whole lower-cased value (null kept as its own token)."""
    return records.groupBy(F.lower(F.col(value)).alias("token")).agg(F.count(F.lit(1)).alias("rows"))


def token_frequencies(records: DataFrame, value: str = "first_name") -> DataFrame:
    """Each lower-cased value's share of all rows, nulls included in the total.

    The total is the sum over the per-token counts, a scalar subquery that
    runs once, so the table is scanned once and the token shuffle is reused.
    """
    counts = token_counts(records, value)
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select("token", "rows", (F.col("rows") / total).alias("rel_freq"))


def distinct_cluster_tokens(records: DataFrame, value: str = "first_name", key: str = "cluster") -> DataFrame:
    """Distinct (cluster, lower-cased non-null value)."""
    return (records.where(F.col(value).isNotNull())
            .select(key, F.lower(F.col(value)).alias("token")).distinct())


def attach_token_frequency(records: DataFrame, value: str = "first_name", key: str = "cluster") -> DataFrame:
    """(cluster, token, rel_freq) for every distinct token of every cluster.

    The clusters of a frequent token stay where they are: those tokens, a
    thousand at most, are broadcast. Only rare tokens are shuffled, so no task
    holds all clusters of a common name.
    """
    freqs = token_frequencies(records, value).where(F.col("token").isNotNull()).select("token", "rel_freq")
    frequent = F.broadcast(freqs.where(F.col("rel_freq") >= FREQUENT_SHARE))
    rare = freqs.where(F.col("rel_freq") < FREQUENT_SHARE)
    tokens = distinct_cluster_tokens(records, value, key)
    common = tokens.join(frequent, "token")
    others = tokens.join(frequent, "token", "left_anti").join(rare, "token")
    return common.unionByName(others).select(key, "token", "rel_freq")


def cluster_token_arrays(records: DataFrame, value: str = "first_name", key: str = "cluster",
                         out: str = "token_freq_array") -> DataFrame:
    """Per cluster with a non-null value: sorted array of {value, rel_freq}."""
    tokens = attach_token_frequency(records, value, key)
    return (tokens.groupBy(key)
            .agg(F.array_sort(F.collect_list(
                F.struct(F.col("token").alias("value"), F.col("rel_freq")))).alias(out)))


def attach_cluster_arrays(records: DataFrame, token_records: DataFrame | None = None) -> DataFrame:
    """Each current record with its cluster's postcode array and token array.

    ``token_records`` are the rows token frequencies are computed from (for
    example after common values were injected); they default to ``records``.
    """
    token_records = records if token_records is None else token_records
    current = latest_copies(records, columns=["cluster"]).select("unique_id", "cluster")
    return (current
            .join(cluster_value_arrays(records), "cluster", "left")
            .join(cluster_token_arrays(token_records), "cluster", "left")
            .select("unique_id", "cluster", "postcode_array", "token_freq_array"))


def unique_centroids(centroids: DataFrame) -> DataFrame:
    """Postcodes listed exactly once with both coordinates; others give no point."""
    once = (centroids.groupBy("postcode")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("lat").alias("lat"), F.first("lng").alias("lng")))
    return (once.where((F.col("_n") == 1) & F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .select("postcode", "lat", "lng"))


def attach_postcode_coordinates(records: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each current record with the coordinates of its exact postcode match."""
    current = latest_copies(records, columns=["postcode_fake"]).select("unique_id", "postcode_fake")
    points = unique_centroids(centroids)
    return (current.join(points, current["postcode_fake"] == points["postcode"], "left")
            .select("unique_id", "postcode_fake", "lat", "lng"))
