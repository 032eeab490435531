"""Running first-name token frequencies over a stream of person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens import schemas
from pairlens.streaming.common import batch_writer, read_stream, run


def stream_token_frequencies(spark: SparkSession, records_source: str, work_dir: str,
                             max_files: int | None = None) -> DataFrame:
    """Update running counts per lower-cased first name; return (token, rows, rel_freq).

    Counts live in the streaming aggregate's state; each micro-batch emits
    the tokens whose count changed, written per batch id. The newest emitted
    count per token is current.
    """
    stream = read_stream(spark, records_source, schemas.PERSON_RECORDS, max_files)
    counts = stream.groupBy(F.lower("first_name").alias("token")).agg(F.count(F.lit(1)).alias("rows"))
    run(counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(batch_writer(f"{work_dir}/counts")))
    return current_frequencies(spark, work_dir)


def current_frequencies(spark: SparkSession, work_dir: str) -> DataFrame:
    emitted = spark.read.parquet(f"{work_dir}/counts")
    latest = (emitted.groupBy("token").agg(F.max(F.struct("batch_id", "rows")).alias("_s"))
              .select("token", F.col("_s.rows").alias("rows")))
    total = latest.agg(F.sum("rows")).scalar()
    return latest.select("token", F.col("rows").cast("long").alias("rows"),
                         (F.col("rows") / total).alias("rel_freq"))
