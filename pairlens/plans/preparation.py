"""Jobs that tidy person records before they are linked."""

from __future__ import annotations

from pyspark.sql import functions as F

from pairlens.config import scratch_path
from pairlens.operators.records import latest_copies
from pairlens.operators.standardise import one_edit_corrections, standardise
from pairlens.schemas import PERSON_RECORDS
from pairlens.sources import tables as T


def standardise_person_records(spark, data_dir, output_dir=None):
    """The current copy of every record with one form for each name, place, date, postcode and gender.

    The table has the columns of the person records, so linkage jobs can read
    it in their place. It is written to ``output_dir`` and read back.
    """
    target = output_dir or scratch_path(spark, "standardised_records")
    current = latest_copies(T.person_records(spark, data_dir))
    standardise(current).select(*PERSON_RECORDS.names).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def spelling_corrections(spark, data_dir, ratio=10, output_dir=None):
    """Names and birth places that look like misspellings, each with the common spelling next to it.

    A value is listed when ``ratio`` times as many records hold a value one
    edit away; among several such values the most common is its correction.
    The corrections are written to ``output_dir`` and read back.
    """
    columns = ["first_name", "surname", "birth_place"]
    records = standardise(latest_copies(T.person_records(spark, data_dir)))
    values = (records.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                                for c in columns])))
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records")))
    target = output_dir or scratch_path(spark, "spelling_corrections")
    one_edit_corrections(values, ratio).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
