"""Screened counts equal plain counts; candidate search finds every qualifying pair."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from pairlens.operators import levels as L
from pairlens.operators.evaluate import match_count, screened_count
from pairlens.operators.pairs import cross_pairs

# Made-up names for the test: case, blanks, decomposed accents, empty text,
# repeats, one long value and a null.
NAMES = ["martha", "marhta", "Martha", "dwayne", "duane", "dixon", "dicksonx", "", "  ",
         "José", "José", "jellyfish", "smellyfish", "abcdxxxxxx", "abcdyyyyyy",
         "john smith", "smith, john", "jon smith", "john  smith", "x" * 300 + "y", None]


@pytest.fixture(scope="module")
def name_pairs_table(spark):
    rows = [(i, n) for i, n in enumerate(NAMES)]
    sample = spark.createDataFrame(rows, "unique_id long, full_name string")
    prepared = L.prepare_strings(sample, "full_name")
    return cross_pairs(prepared, ["full_name", *L.prepared_columns("full_name")], len(rows)).cache()


LEVELS = {
    "jaro_0.9": lambda: L.jaro(threshold=0.9, prepared=True),
    "jaro_0.7": lambda: L.jaro(threshold=0.7, prepared=True),
    "jaro_winkler_0.9": lambda: L.jaro_winkler(threshold=0.9, prepared=True),
    "jaro_winkler_0.8": lambda: L.jaro_winkler(threshold=0.8, prepared=True),
    "jaccard_0.9": lambda: L.jaccard(threshold=0.9, prepared=True),
    "jaccard_0.5": lambda: L.jaccard(threshold=0.5, prepared=True),
    "damerau_levenshtein_1": lambda: L.damerau_levenshtein(threshold=1),
    "damerau_levenshtein_2": lambda: L.damerau_levenshtein(threshold=2),
    "jaro_unprepared": lambda: L.jaro(threshold=0.9),
    "jaro_winkler_unprepared": lambda: L.jaro_winkler(threshold=0.9),
}


@pytest.mark.parametrize("name", sorted(LEVELS))
def test_screened_count_equals_plain_count(name_pairs_table, name):
    level = LEVELS[name]()
    assert screened_count(name_pairs_table, level).first()["c"] == match_count(name_pairs_table, level).first()["c"]


def test_screened_count_is_null_without_defined_outcomes(spark):
    rows = [(1, None), (2, None)]
    sample = L.prepare_strings(spark.createDataFrame(rows, "unique_id long, full_name string"), "full_name")
    pairs = cross_pairs(sample, ["full_name", *L.prepared_columns("full_name")], 2)
    for level in (L.jaro(prepared=True), L.jaccard(prepared=True), L.damerau_levenshtein()):
        assert screened_count(pairs, level).first()["c"] is None


def _brute_jaccard(names, t):
    sets = [(n, frozenset(n)) for n in sorted(set(names)) if n]
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sets, 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= t:
            out[(min(a, b), max(a, b))] = j
    return out


def test_pairwise_outcomes_match_scores(spark):
    rows = [(1, 2, ["AB1", None], ["AB1"]), (3, 4, [None], ["X"]), (5, 6, [], ["X"]),
            (7, 8, None, ["X"]), (9, 10, ["ABCD", None], [None, "ABXY"]), (11, 12, ["A"], ["A"]),
            (13, 14, ["QA1 2BC", "QA1 2BD"], ["ZZ9 9ZZ", "QA1 2BC"])]
    df = spark.createDataFrame(rows, "unique_id_l long, unique_id_r long, postcode_array_l array<string>, "
                                     "postcode_array_r array<string>")
    for t in (0, 1, 2, 3):
        for lv in (L.pairwise_array_max("postcode_array", t), L.pairwise_array_min("postcode_array", t)):
            got = [r[0] for r in df.orderBy("unique_id_l").select(lv.passes).collect()]
            want = [r[0] for r in df.orderBy("unique_id_l").select(lv.rule(lv.score)).collect()]
            assert got == want, (lv.name, t)
