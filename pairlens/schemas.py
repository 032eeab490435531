"""Declared schemas of the input tables."""

from pyspark.sql.types import (ArrayType, DoubleType, FloatType, LongType, StringType,
                               StructField, StructType, TimestampType)

PERSON_RECORDS = StructType([
    StructField("unique_id", LongType()),
    StructField("cluster", LongType()),
    StructField("full_name", StringType()),
    StructField("first_name", StringType()),
    StructField("surname", StringType()),
    StructField("dob", StringType()),
    StructField("birth_place", StringType()),
    StructField("postcode_fake", StringType()),
    StructField("gender", StringType()),
    StructField("occupation", StringType()),
    StructField("source", StringType()),
    StructField("ingested_at", TimestampType()),
])

# Columns a person record cannot do without.
PERSON_REQUIRED = ("unique_id", "cluster", "ingested_at")

RECORD_UPDATES = StructType([
    StructField("update_id", LongType()),
    StructField("unique_id", LongType()),
    StructField("op", StringType()),
    StructField("full_name", StringType()),
    StructField("first_name", StringType()),
    StructField("surname", StringType()),
    StructField("dob", StringType()),
    StructField("postcode_fake", StringType()),
    StructField("changed_at", TimestampType()),
    StructField("arrived_at", TimestampType()),
])

RECORD_VECTORS = StructType([
    StructField("unique_id", LongType()),
    StructField("model", StringType()),
    StructField("vector", ArrayType(FloatType())),
    StructField("embedded_at", TimestampType()),
])

CANDIDATE_PAIRS = StructType([
    StructField("pair_id", LongType()),
    StructField("unique_id_l", LongType()),
    StructField("unique_id_r", LongType()),
    StructField("blocking_rule", StringType()),
    StructField("generated_at", TimestampType()),
])

POSTCODE_CENTROIDS = StructType([
    StructField("postcode", StringType()),
    StructField("lat", DoubleType()),
    StructField("lng", DoubleType()),
    StructField("area", StringType()),
])

TABLES = {
    "person_records": PERSON_RECORDS,
    "record_updates": RECORD_UPDATES,
    "record_vectors": RECORD_VECTORS,
    "candidate_pairs": CANDIDATE_PAIRS,
    "postcode_centroids": POSTCODE_CENTROIDS,
}

TOKEN_FREQ_ARRAY = ArrayType(StructType([
    StructField("value", StringType()),
    StructField("rel_freq", DoubleType()),
]))
