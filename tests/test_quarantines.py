"""Rows set aside keep what was delivered and why it could not be used."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pairlens.plans import records
from pairlens.sources.csv import read_typed_csv


@pytest.mark.parametrize("multi_line", [True, False])
def test_lines_are_kept_as_delivered(spark, scratch_dir, multi_line):
    lines = ['1,"a, b"', 'x,"a, b",surplus', "y", "2,c", 'z,"q ""r"""']
    with open(os.path.join(scratch_dir, "part.csv"), "w") as out:
        out.write("\n".join(["id,name", *lines]) + "\n")
    declared = StructType([StructField("id", LongType()), StructField("name", StringType())])
    typed, aside = read_typed_csv(spark, scratch_dir, declared, ["id"], multi_line)
    assert sorted(map(tuple, typed.collect())) == [(1, "a, b"), (2, "c")]
    kept = [r.raw_line.rstrip("\n") for r in aside.collect()]
    assert len(kept) == 3 and {'x,"a, b",surplus', "y"} < set(kept)


def test_unusable_vectors_are_set_aside(spark, odd_dir, scratch_dir):
    got = records.cast_vectors(spark, odd_dir, quarantine_dir=f"{scratch_dir}/bad").collect()
    stored = pd.read_parquet(f"{odd_dir}/record_vectors.parquet").drop_duplicates(["unique_id", "model"])
    aside = spark.read.parquet(f"{scratch_dir}/bad").collect()
    assert len(got) == len(stored)
    assert Counter(r.status for r in aside) == Counter(r.status for r in got if r.status != "ok")
    assert aside and all((r.vector is None) == (r.status == "null") for r in aside)
