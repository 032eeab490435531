"""Counts over stored pair tables, string measures over arrays, and counts by any level, against plain Python."""

from __future__ import annotations

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from pairlens.functions import strings
from pairlens.operators import levels as L
from pairlens.plans import builders, candidates


@pytest.fixture(params=["odd_dir", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def latest(folder):
    records = pd.read_parquet(f"{folder}/person_records.parquet").sort_values("ingested_at")
    return records.drop_duplicates("unique_id", keep="last").set_index("unique_id")


def jaccard(a, b):
    return len(set(a) & set(b)) / len(set(a) | set(b)) if a and b else None


def test_measures_over_postcode_arrays(spark, folder):
    records = pd.read_parquet(f"{folder}/person_records.parquet")
    arrays = records.dropna(subset=["postcode_fake"]).groupby("cluster")["postcode_fake"].unique().to_dict()
    cluster = latest(folder)["cluster"].to_dict()
    functions = {"levenshtein": strings.levenshtein, "damerau_levenshtein": strings.damerau_levenshtein,
                 "jaro": strings.jaro, "jaro_winkler": strings.jaro_winkler, "jaccard": jaccard}
    want = {}
    for row in pd.read_parquet(f"{folder}/candidate_pairs.parquet").itertuples():
        if row.unique_id_l in cluster and row.unique_id_r in cluster:
            elements = list(product(*[arrays.get(cluster[i], ()) for i in (row.unique_id_l, row.unique_id_r)]))
            for name, function in functions.items():
                values = [v for a, b in elements if (v := function(a, b)) is not None]
                want[row.pair_id, name] = (min(values), max(values)) if values else (None, None)
    got = candidates.pairwise_array_measures(spark, folder).collect()
    assert len(got) == len(want)
    assert all((r.smallest, r.largest) == pytest.approx(want[r.pair_id, r.measure]) for r in got)


def test_postcode_pairs_are_measured_without_a_shuffle(spark, sf0001):
    measures = candidates.pairwise_array_measures(spark, sf0001)
    assert "hashpartitioning(element" not in measures._jdf.queryExecution().executedPlan().toString()


def test_any_level_counts_candidate_pairs(spark, sf0001):
    counts = {r.level: r.c_true for r in candidates.match_counts_all_levels(spark, sf0001).collect()}
    for level in (L.cosine(), L.date_diff_string(), L.token_frequency(), L.distance_km(), L.array_subset()):
        assert candidates.match_count(spark, sf0001, level).first().c == counts[level.name]
    assert candidates.match_count(spark, sf0001, L.date_diff()).first().c == counts["date_diff_string"]
    condition = "surname_l = surname_r and jaro_winkler(full_name_l, full_name_r) >= 0.9"
    rows = candidates.level_custom_sql(spark, sf0001, condition).where("is_match").count()
    assert rows > 0 and candidates.match_count(spark, sf0001, L.custom_sql(condition)).first().c == rows


def test_counts_over_stored_tables(spark, folder, scratch_dir):
    got = {r.level: r for r in builders.stored_pair_table_counts(spark, folder, n=900, output_dir=scratch_dir).collect()}
    assert len(got) == 14 and {r.rows for r in got.values()} == {900}
    names = spark.read.parquet(f"{scratch_dir}/names").select("full_name_l", "full_name_r").collect()
    both = [(a, b) for a, b in names if a is not None and b is not None]
    assert got["exact"].c == sum(a == b for a, b in both)
    assert got["jaro_winkler"].c == sum(strings.jaro_winkler(a, b) >= 0.9 for a, b in both)
    assert got["levenshtein"].c == sum(strings.levenshtein(a, b) <= 1 for a, b in both)
    days = [(a, b) for a, b in spark.read.parquet(f"{scratch_dir}/dobs").select("dob_date_l", "dob_date_r").collect() if a and b]
    assert isinstance(days[0][0], date)
    assert got["date_diff"].c == got["date_diff_string"].c == sum(abs((a - b).days) <= 5 for a, b in days)
    vectors = [(np.array(a), np.array(b)) for a, b in spark.read.parquet(f"{scratch_dir}/vectors").select(
        "vector_l", "vector_r").collect() if a and b]
    cosines = [a @ b / np.linalg.norm(a) / np.linalg.norm(b) for a, b in vectors if a.any() and b.any()]
    assert got["cosine"].c == (sum(c >= 0.8 for c in cosines) if cosines else None)
