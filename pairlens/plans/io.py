"""Jobs that load, stage, write and report tables."""

from __future__ import annotations

from pairlens import schemas
from pairlens.config import scratch_path
from pairlens.plans.builders import build_name_pairs, postcode_array_pairs
from pairlens.sources import parquet as P
from pairlens.sources import tables as T
from pairlens.sources.csv import read_typed_csv


def load_records_parquet(spark, data_dir, path=None, name="person_records"):
    """Load person records under the declared schema, failing loudly, and register them."""
    return P.load_checked_parquet(spark, path or T.table_path(data_dir, "person_records"),
                                  schemas.PERSON_RECORDS, schemas.PERSON_REQUIRED, name)


def load_records_csv(spark, csv_path, output_dir=None, quarantine_dir=None, multi_line=True):
    """Type header CSV person records; quarantine rows that fail; write typed Parquet."""
    typed, quarantine = read_typed_csv(spark, csv_path, multi_line=multi_line)
    quarantine.write.mode("overwrite").parquet(quarantine_dir or scratch_path(spark, "csv_quarantine"))
    target = output_dir or scratch_path(spark, "records_typed")
    typed.write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.PERSON_RECORDS).parquet(target)


def stage_pair_table(spark, data_dir, n=1000, seed=42, name="fullname_nonmatching", path=None):
    """Stage the stored name pair table in memory under ``name``."""
    if path is None:
        path = scratch_path(spark, "name_pairs")
        build_name_pairs(spark, data_dir, n, seed, output_dir=path)
    return P.stage_table(spark, path, name)


def write_pair_table(spark, data_dir, n=10_000_000, seed=42, path=None):
    """Write the postcode-array pair table (files of at most 1,000,000 rows) and read it back."""
    target = path or scratch_path(spark, "postcode_array_pairs")
    P.write_pair_table(postcode_array_pairs(spark, data_dir, n, seed), target)
    return spark.read.parquet(target)


def pair_table_report(spark, data_dir, path=None, n=10_000_000, seed=42):
    """Rows, size in MiB and two preview rows of a written pair table."""
    if path is None:
        path = scratch_path(spark, "postcode_array_pairs")
        P.write_pair_table(postcode_array_pairs(spark, data_dir, n, seed), path)
    return P.table_report(spark, path)
