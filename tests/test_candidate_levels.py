"""Candidate-pair level jobs against a plain pandas brute force.

The jobs run over the small tables with nulls, repeated rows and repeated
keys, and over the smallest scale; the brute force reads the same Parquet
files with pandas and scores every pair with the pure-Python measures.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from pairlens.functions.strings import damerau_levenshtein, jaro, jaro_winkler, levenshtein
from pairlens.plans import candidates, linkage


def _latest(records: pd.DataFrame) -> pd.DataFrame:
    ordered = records.sort_values(["unique_id", "ingested_at"])
    return ordered.groupby("unique_id", as_index=False).tail(1).set_index("unique_id")


def _resolved_pairs(data_dir: str, column: str) -> pd.DataFrame:
    records = pd.read_parquet(f"{data_dir}/person_records.parquet")
    cands = pd.read_parquet(f"{data_dir}/candidate_pairs.parquet")
    latest = _latest(records)
    ok = cands["unique_id_r"].notna() & cands["unique_id_l"].isin(latest.index) & \
        cands["unique_id_r"].isin(latest.index)
    cands = cands[ok].copy()
    cands["unique_id_r"] = cands["unique_id_r"].astype("int64")
    cands["l"] = cands["unique_id_l"].map(latest[column])
    cands["r"] = cands["unique_id_r"].map(latest[column])
    return cands


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _expected(data_dir, column, fn):
    pairs = _resolved_pairs(data_dir, column)
    out = {}
    for pid, a, b in zip(pairs["pair_id"], pairs["l"], pairs["r"]):
        a, b = _none(a), _none(b)
        out[int(pid)] = None if a is None or b is None else fn(a, b)
    return out


def _jaccard(a, b):
    if a == "" or b == "":
        return None
    sa, sb = set(a), set(b)
    return len(sa & sb) / len(sa | sb)


CASES = [
    ("level_jaro_winkler", jaro_winkler, 0.9, True),
    ("level_jaro", jaro, 0.9, True),
    ("level_levenshtein", levenshtein, 1, False),
    ("level_damerau_levenshtein", damerau_levenshtein, 1, False),
    ("level_exact", lambda a, b: int(a == b), 1, True),
]


@pytest.mark.parametrize("job,fn,threshold,at_least", CASES)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_string_levels_match_brute_force(spark, folder, job, fn, threshold, at_least):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["pair_id"]: (r["score"], r["is_match"])
           for r in getattr(candidates, job)(spark, data_dir).collect()}
    want = _expected(data_dir, "full_name", fn)
    assert set(got) == set(want)
    for pid, score in want.items():
        g_score, g_match = got[pid]
        if score is None:
            assert g_score is None and g_match is None, pid
            continue
        assert g_score == pytest.approx(score, abs=1e-9), pid
        assert g_match == (score >= threshold if at_least else score <= threshold), pid


def test_jaccard_level_matches_brute_force(spark, odd_dir):
    got = {r["pair_id"]: r["score"] for r in candidates.level_jaccard(spark, odd_dir).collect()}
    want = _expected(odd_dir, "full_name", _jaccard)
    assert set(got) == set(want)
    for pid, score in want.items():
        assert (got[pid] is None) == (score is None), pid
        if score is not None:
            assert got[pid] == pytest.approx(score), pid


def test_match_count_is_sum_of_level_rows(spark, sf0001):
    total = candidates.match_count(spark, sf0001).first()["c"]
    rows = candidates.level_levenshtein(spark, sf0001).where("is_match").count()
    assert total == rows


def test_clean_candidate_pairs_brute_force(spark, odd_dir):
    records = pd.read_parquet(f"{odd_dir}/person_records.parquet")
    cands = pd.read_parquet(f"{odd_dir}/candidate_pairs.parquet")
    ids = set(records["unique_id"])
    ok = cands["unique_id_r"].notna() & cands["unique_id_l"].isin(ids) & cands["unique_id_r"].isin(ids)
    ok &= cands["unique_id_l"] != cands["unique_id_r"]
    c = cands[ok].copy()
    c["lo"] = c[["unique_id_l", "unique_id_r"]].min(axis=1).astype("int64")
    c["hi"] = c[["unique_id_l", "unique_id_r"]].max(axis=1).astype("int64")
    want = {(lo, hi): (int(g["pair_id"].min()), sorted(set(g["blocking_rule"])))
            for (lo, hi), g in c.groupby(["lo", "hi"])}
    got = {(r["id_low"], r["id_high"]): (r["pair_id"], list(r["rules"]))
           for r in linkage.clean_candidate_pairs(spark, odd_dir).collect()}
    assert got == want
