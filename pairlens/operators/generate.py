"""Repeatable stand-in data: uniform points in a box and uniform vectors.

Each value is a pure function of (seed, field, id) through a 64-bit hash, so
the same parameters give the same rows under any partitioning and ids are
drawn independently. No shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.config import default_partitions

# The latitude and longitude box of the postcode centroids.
DEFAULT_BOX = {"lat": (49.9, 58.7), "lng": (-8.2, 1.8)}

_MASK_53 = (1 << 53) - 1
_MASK_24 = (1 << 24) - 1


def uniform(seed, field: str, id_col: Column, *extra: Column, bits: int = 53) -> Column:
    """A uniform draw in [0, 1) from a seeded hash of (field, id, extra...)."""
    h = F.xxhash64(F.lit(str(seed)), F.lit(field), id_col, *extra)
    if bits == 24:
        return h.bitwiseAND(F.lit(_MASK_24)).cast("double") / float(1 << 24)
    return h.bitwiseAND(F.lit(_MASK_53)).cast("double") / float(1 << 53)


def id_range(spark: SparkSession, k: int, name: str) -> DataFrame:
    """Ids 1..k, spread over the cluster's default parallelism."""
    parts = max(1, min(default_partitions(spark), int(k)))
    return spark.range(1, int(k) + 1, numPartitions=parts).withColumnRenamed("id", name)


def random_coordinates(spark: SparkSession, k: int = 3162, seed=42, box=None) -> DataFrame:
    """k points with lat and lng drawn uniformly inside the box."""
    box = box or DEFAULT_BOX
    (lat_lo, lat_hi), (lng_lo, lng_hi) = box["lat"], box["lng"]
    ids = id_range(spark, k, "point_id")
    pid = F.col("point_id")
    return ids.select(
        "point_id",
        (F.lit(lat_lo) + uniform(seed, "lat", pid) * (lat_hi - lat_lo)).alias("lat"),
        (F.lit(lng_lo) + uniform(seed, "lng", pid) * (lng_hi - lng_lo)).alias("lng"))


def random_vectors(spark: SparkSession, k: int = 3162, d: int = 10, seed=42) -> DataFrame:
    """k vectors of d floats drawn uniformly from [0, 1).

    Draws use 24 bits, so each float is exact and strictly below 1.
    """
    ids = id_range(spark, k, "vector_id")
    vid = F.col("vector_id")
    vec = F.transform(F.sequence(F.lit(1), F.lit(int(d))),
                      lambda i: uniform(seed, "vector", vid, i, bits=24).cast("float"))
    return ids.select("vector_id", vec.alias("vector"))
