"""Known values and laws of the pure-Python string measures."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairlens.functions import string_batches, strings
from pairlens.functions.strings import damerau_levenshtein, jaro, jaro_winkler, levenshtein


@pytest.mark.parametrize("a,b,expected", [
    ("MARTHA", "MARHTA", 0.944444),
    ("DWAYNE", "DUANE", 0.822222),
    ("DIXON", "DICKSONX", 0.766667),
    ("abc", "abc", 1.0),
    ("", "abc", 0.0),
    ("", "", 0.0),
    ("a", "b", 0.0),
])
def test_jaro_known_values(a, b, expected):
    assert jaro(a, b) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("a,b,expected", [
    ("MARTHA", "MARHTA", 0.961111),
    ("DWAYNE", "DUANE", 0.84),
    ("DIXON", "DICKSONX", 0.813333),
    ("JELLYFISH", "SMELLYFISH", 0.896296),
])
def test_jaro_winkler_known_values(a, b, expected):
    assert jaro_winkler(a, b) == pytest.approx(expected, abs=1e-6)


def test_jaro_winkler_boost_only_above_point_seven():
    # "ab" vs "ac": Jaro 2/3, below the boost threshold, so no prefix boost.
    assert jaro_winkler("ab", "ac") == pytest.approx(jaro("ab", "ac"))


@pytest.mark.parametrize("a,b,expected", [
    ("ca", "abc", 2),        # unrestricted: swap then insert
    ("abcdef", "badcfe", 3),
    ("kitten", "sitting", 3),
    ("", "abc", 3),
    ("abc", "", 3),
    ("same", "same", 0),
    ("ab", "ba", 1),
])
def test_damerau_levenshtein_known_values(a, b, expected):
    assert damerau_levenshtein(a, b) == expected


def test_code_points_not_bytes():
    composed, decomposed = "José", "José"
    assert levenshtein(composed, decomposed) == 2
    assert damerau_levenshtein("éa", "aé") == 1


def _brute_dl(a: str, b: str) -> int:
    """Breadth-first search over single edits: the exact unrestricted distance."""
    alphabet = set(a) | set(b)
    frontier, seen, dist = {a}, {a}, 0
    while b not in frontier:
        nxt = set()
        for s in frontier:
            for i in range(len(s) + 1):
                for ch in alphabet:
                    nxt.add(s[:i] + ch + s[i:])
                if i < len(s):
                    nxt.add(s[:i] + s[i + 1:])
                    for ch in alphabet:
                        nxt.add(s[:i] + ch + s[i + 1:])
                if i + 1 < len(s):
                    nxt.add(s[:i] + s[i + 1] + s[i] + s[i + 2:])
        frontier = {s for s in nxt if s not in seen and len(s) <= max(len(a), len(b)) + 1}
        seen |= frontier
        dist += 1
    return dist


@pytest.mark.parametrize("a,b", list(itertools.product(["", "ab", "ba", "abc", "ca", "cab", "acb"], repeat=2)))
def test_damerau_levenshtein_matches_search(a, b):
    assert damerau_levenshtein(a, b) == _brute_dl(a, b)


text = st.text(alphabet="abcdeé ", max_size=8)


@settings(max_examples=300, deadline=None)
@given(text, text)
def test_measure_laws(a, b):
    j = jaro(a, b)
    assert 0.0 <= j <= 1.0
    assert jaro(b, a) == pytest.approx(j)
    jw = jaro_winkler(a, b)
    assert j - 1e-12 <= jw <= 1.0 + 1e-12
    dl, lev = damerau_levenshtein(a, b), levenshtein(a, b)
    assert dl == damerau_levenshtein(b, a)
    assert dl <= lev <= 2 * dl
    assert abs(len(a) - len(b)) <= dl <= max(len(a), len(b))
    assert (dl == 0) == (a == b)


@pytest.mark.parametrize("measure", ["jaro", "jaro_winkler", "damerau_levenshtein"])
@settings(max_examples=60, deadline=None)
@given(pairs=st.lists(st.tuples(st.text("abcé\0🙂", max_size=70), st.text("abcé\0🙂", max_size=70)), max_size=12))
def test_whole_columns_score_like_single_pairs(measure, pairs):
    left, right = (np.array([p[i] for p in pairs] + [None], object)[:-1] for i in (0, 1))
    scores = getattr(string_batches, measure)(left, right)
    assert scores.tolist() == [getattr(strings, measure)(a, b) for a, b in pairs]
