"""Run a function over every text of a table, a bounded batch at a time.

Operators pick the two columns they need before anything else, so further
columns of a table, whatever their names, never meet an operator's own.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from pairlens.config import scratch_path
from pairlens.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) with a null text read as the empty text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def map_texts(pairs: DataFrame, rows_of: Callable[[Iterator[tuple[int, str]]], Iterator[tuple]],
              schema: str) -> DataFrame:
    """Apply ``rows_of`` to each task's stream of (id, text) pairs.

    ``rows_of`` yields tuples in the order of ``schema``. Texts arrive whole and
    one at a time; rows leave in batches of a few thousand, so a task never
    holds more than one input batch and one output batch.
    """
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stream():
            for batch in batches:
                ids, texts = batch.column(0), batch.column(1)
                for start in range(0, len(ids), 512):
                    yield from zip(ids[start:start + 512].to_pylist(), texts[start:start + 512].to_pylist())

        held: list[tuple] = []
        for row in rows_of(stream()):
            held.append(row)
            if len(held) == 4096:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return pairs.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    running the steps before them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """``stored``, with the rows dealt out by ``key``: joins on it then read them in place, without a shuffle.

    Spark keeps such files as a table only. Its name is given up at once; dropping
    an external table leaves its files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    table = path.rpartition("/")[2].replace("-", "_")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(parts, key).write.option("compression", "zstd").option("path", path)
     .bucketBy(parts, key).saveAsTable(table))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver has collected the plans they belong to as
    garbage, which may otherwise take until long after the job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
