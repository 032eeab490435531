"""Apply the record change feed as a stream.

State: per record id, the last valid change and whether a delete was seen,
kept by a streaming aggregate in the checkpoint. Each micro-batch emits the
records whose state changed; they are written per batch id. The current
records are the base records merged with the newest emitted state per id.
Unknown ops go to a quarantine through an exactly-once file sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens import schemas
from pairlens.operators.records import latest_copies
from pairlens.operators.updates import last_change_per_record, merge_changes, split_updates
from pairlens.streaming.common import batch_writer, read_stream, run


def stream_record_updates(spark: SparkSession, updates_source: str, records: DataFrame, work_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Process newly arrived change files; return the current records.

    ``work_dir`` holds the checkpoints, the emitted per-record state and the
    quarantine; reusing it resumes the stream.
    """
    stream = read_stream(spark, updates_source, schemas.RECORD_UPDATES, max_files)
    valid, bad = split_updates(stream)
    state = last_change_per_record(valid)
    run(state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint/state")
        .foreachBatch(batch_writer(f"{work_dir}/state")))
    run(bad.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{work_dir}/checkpoint/quarantine")
        .option("path", f"{work_dir}/quarantine"))
    return current_records(spark, records, work_dir)


def current_records(spark: SparkSession, records: DataFrame, work_dir: str) -> DataFrame:
    """Base records merged with the newest emitted state of every changed id."""
    try:
        emitted = spark.read.parquet(f"{work_dir}/state")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        emitted = None  # nothing emitted yet: no change has arrived
    base = latest_copies(records)
    if emitted is None:
        changes = None
    else:
        changes = (emitted.groupBy("unique_id")
                   .agg(F.max(F.struct("batch_id", "last", "deleted")).alias("_s"))
                   .select("unique_id", F.col("_s.last").alias("last"), F.col("_s.deleted").alias("deleted")))
    if changes is None:
        return merge_changes(base, last_change_per_record(
            spark.createDataFrame([], schemas.RECORD_UPDATES).withColumn("op_norm", F.lit("upsert"))))
    return merge_changes(base, changes)
