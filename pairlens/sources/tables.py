"""Read the input tables of a data folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables use their declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def person_records(spark, data_dir):
    return read_table(spark, data_dir, "person_records")


def candidate_pairs(spark, data_dir):
    return read_table(spark, data_dir, "candidate_pairs")


def record_updates(spark, data_dir):
    return read_table(spark, data_dir, "record_updates")


def record_vectors(spark, data_dir):
    return read_table(spark, data_dir, "record_vectors")


def postcode_centroids(spark, data_dir):
    return read_table(spark, data_dir, "postcode_centroids")
