"""Round trips of the sources and sinks, and restarts of the streaming jobs."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from pairlens.plans import io
from pairlens.sources import tables as T
from pairlens.sources.csv import read_typed_csv, write_records_csv
from pairlens.sources.parquet import SchemaMismatch, load_checked_parquet, write_pair_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pair_table_round_trip_in_bounded_files(spark, sf0001, scratch_dir):
    from pairlens.plans.builders import postcode_array_pairs
    pairs = postcode_array_pairs(spark, sf0001, n=40_000)
    target = os.path.join(scratch_dir, "pairs")
    write_pair_table(pairs, target, max_rows=5_000)
    back = spark.read.parquet(target)
    assert back.schema.simpleString() == pairs.schema.simpleString()
    assert _rows(back) == _rows(pairs)
    files = glob.glob(os.path.join(target, "*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 5_000 for f in files)
    # Rewriting replaces the previous contents.
    write_pair_table(pairs.limit(10), target, max_rows=5_000)
    assert spark.read.parquet(target).count() == 10


def test_csv_round_trip_and_quarantine(spark, odd_dir, scratch_dir):
    recs = T.person_records(spark, odd_dir)
    path = os.path.join(scratch_dir, "csv")
    write_records_csv(recs, path)
    # A made-up broken line: its id and cluster are not numbers.
    with open(os.path.join(path, "zz-broken.csv"), "w") as fh:
        fh.write("unique_id,cluster,full_name,first_name,surname,dob,birth_place,postcode_fake,"
                 "gender,occupation,source,ingested_at\n")
        fh.write("abc,xyz,Test Person,Test,Person,1900-01-01,,,,,register_a,2024-01-01T00:00:00.000000Z\n")
    typed, bad = read_typed_csv(spark, path)
    assert bad.count() == 1
    assert typed.count() == recs.count()

    def norm(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(norm(r) for r in typed.collect()) == sorted(norm(r) for r in recs.collect())


def test_load_records_parquet_registers_a_view(spark, sf0001):
    df = io.load_records_parquet(spark, sf0001)
    assert spark.table("person_records").count() == df.count()


def _record_batch(spark, folder, rows):
    """Append made-up record copies (id, surname, full name, day of arrival), all with one birth date, as a new file."""
    from pairlens import schemas
    copies = spark.createDataFrame(rows, "unique_id long, surname string, full_name string, day int")
    copies = copies.selectExpr("*", "'1850-02-03' AS dob", "timestamp'2024-01-01' + make_interval(0, 0, 0, day) AS ingested_at")
    given = set(copies.columns)
    copies.selectExpr(*[f.name if f.name in given else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                        for f in schemas.PERSON_RECORDS]).coalesce(1).write.mode("append").parquet(folder)


def test_narrower_numbers_are_read_as_declared(spark, scratch_dir):
    target = os.path.join(scratch_dir, "narrow")
    spark.createDataFrame([(7, 0.5)], "id int, x float").write.parquet(target)
    declared = spark.createDataFrame([], "id long, x double").schema
    df = load_checked_parquet(spark, target, declared, required=["id"], name=None)
    assert df.schema == declared and [tuple(r) for r in df.collect()] == [(7, 0.5)]
    with pytest.raises(SchemaMismatch, match="'x'"):
        load_checked_parquet(spark, target, spark.createDataFrame([], "id long, x int").schema, required=[], name=None)
