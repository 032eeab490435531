"""Header CSV input typed by a declared schema, with a quarantine for bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pairlens import schemas
from pairlens.config import default_partitions
from pairlens.sources.parquet import SchemaMismatch


ORIGINAL = "_original_line"


def read_typed_csv(spark: SparkSession, path: str, declared: StructType = schemas.PERSON_RECORDS,
                   required=schemas.PERSON_REQUIRED, multi_line: bool = True):
    """Read header CSV as text, type it by ``declared``; return ``(typed, quarantine)``.

    Columns are found by their names in the header, in any order; a declared
    column that the header lacks is an error. Values are read as strings, then converted with ``try_cast``. Rows
    where a required column does not convert go to the quarantine, as the CSV
    line they came from; all others are typed output. Empty fields read as
    null.

    Fields may hold quoted line breaks. Spark cannot split such files, so one
    task parses each file and the rows are then spread over all tasks. For files
    known to have no line breaks inside fields, ``multi_line=False`` also splits
    the parsing.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line)
    # A line with more or fewer fields than the header is kept as it is; others can be written again from their fields.
    named = reader.csv(path).schema
    text = reader.option("columnNameOfCorruptRecord", ORIGINAL).schema(
        StructType([*named.fields, StructField(ORIGINAL, StringType())])).csv(path)
    if multi_line:
        text = text.repartition(default_partitions(spark))
    missing = [f.name for f in declared.fields if f.name not in text.columns]
    if missing:
        raise SchemaMismatch(f"the header lacks {', '.join(missing)}")
    parsed = text.select(F.coalesce(ORIGINAL, F.to_csv(F.struct(*[F.col(f"`{f.name}`") for f in named]))).alias("raw_line"),
                         F.struct(*[f.name for f in declared.fields]).alias("f"))
    typed_cols = []
    for f in declared.fields:
        raw = F.col("f").getField(f.name)
        if isinstance(f.dataType, StringType):
            typed_cols.append(raw.alias(f.name))
        else:
            typed_cols.append(F.expr(f"try_cast(f.`{f.name}` AS {f.dataType.simpleString()})").alias(f.name))
    typed = parsed.select("raw_line", *typed_cols)
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    good = typed.where(~bad).drop("raw_line")
    quarantine = typed.where(bad).select("raw_line")
    return good, quarantine


def write_records_csv(df: DataFrame, path: str) -> None:
    """Write records as header CSV with ISO timestamps, nulls as empty fields.

    Outer blanks of text values are kept (Spark's writer trims them by default).
    """
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
