"""Parquet sources and sinks: checked loads, pair-table writes, staging, reports."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from pairlens import schemas
from pairlens.config import default_partitions

log = logging.getLogger("pairlens")

MAX_ROWS_PER_FILE = 1_000_000
# Stored types that Parquet readers widen to a declared one without loss.
WIDENED = {("int", "bigint"), ("float", "double")}


class SchemaMismatch(ValueError):
    """A source does not match the declared schema."""


def check_schema(actual: StructType, declared: StructType) -> None:
    """Fail, naming the column, when a declared column is missing or can't be read as declared."""
    found = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in found:
            raise SchemaMismatch(f"column {f.name!r} is missing (declared {f.dataType.simpleString()})")
        stored, wanted = found[f.name].simpleString(), f.dataType.simpleString()
        if found[f.name] != f.dataType and (stored, wanted) not in WIDENED:
            raise SchemaMismatch(
                f"column {f.name!r} is {stored}, declared {wanted}")


def load_checked_parquet(spark: SparkSession, path: str, declared: StructType = schemas.PERSON_RECORDS,
                         required=schemas.PERSON_REQUIRED, name: str | None = "person_records") -> DataFrame:
    """Read Parquet under a declared schema and register it as a temp view.

    The schema is checked from the file footers before any row is read; then
    one aggregate pass counts nulls in the required columns. Any mismatch
    raises ``SchemaMismatch`` naming the column, and nothing is registered.
    """
    check_schema(spark.read.parquet(path).schema, declared)
    df = spark.read.schema(declared).parquet(path)
    if required:
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        bad = [c for c in required if nulls[c]]
        if bad:
            raise SchemaMismatch(f"required column {bad[0]!r} holds {nulls[bad[0]]} null value(s)")
    if name:
        df.createOrReplaceTempView(name)
    return df


def write_pair_table(df: DataFrame, path: str, max_rows: int = MAX_ROWS_PER_FILE) -> None:
    """Write (replacing the folder) as Parquet files of at most ``max_rows`` rows.

    Each task writes its own files, so the write is as parallel as the data.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", int(max_rows)).parquet(path)


def table_report(spark: SparkSession, path: str) -> DataFrame:
    """One row: rows, size in MiB of the data files, two rows rendered as JSON text.

    Row count comes from the Parquet footers; sizes from the binary-file
    source with the content column pruned, so no data is re-read.
    """
    data = spark.read.parquet(path)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
             .agg((F.coalesce(F.sum("length"), F.lit(0)) / 1048576.0)))
    preview = data.limit(2).agg(F.collect_list(F.to_json(F.struct(*data.columns))))
    return data.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", files.scalar().alias("size_mib"), preview.scalar().alias("preview"))


def write_and_report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a pair table, log its report, and return the table read back."""
    write_pair_table(df, path)
    report = table_report(spark, path).first()
    log.info("pair table %s: %d rows, %.3f MiB, preview %s", path, report["rows"], report["size_mib"],
             report["preview"])
    return spark.read.parquet(path)


def widen_float_vectors(df: DataFrame) -> DataFrame:
    """Cast every array<float> column to array<double>."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, FloatType):
            cols.append(F.col(f.name).cast("array<double>").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def stage_table(spark: SparkSession, path: str, name: str, partitions: int | None = None,
                key=None) -> DataFrame:
    """Load a stored pair table, spread it, keep it in memory and register it.

    Float vectors are read as doubles. Rows are hash-spread on ``key`` when
    given (round-robin otherwise) over ``partitions`` (default: twice the
    default parallelism), persisted in memory with spill to disk, and
    registered as a temp view named ``name``.
    """
    n = partitions or 2 * default_partitions(spark)
    df = widen_float_vectors(spark.read.parquet(path))
    df = df.repartition(n, *([key] if isinstance(key, str) else (key or [])))
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.createOrReplaceTempView(name)
    return spark.table(name)
