"""Standardised records, spelling corrections, blocking keys and missed matches against plain Python."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from pairlens.functions.strings import jaro_winkler
from pairlens.operators.records import latest_copies
from pairlens.operators.standardise import one_edit_corrections, standardise
from pairlens.plans import linkage, preparation, resolution
from pairlens.sources import tables as T

COLUMNS = ["full_name", "first_name", "surname", "birth_place", "dob", "postcode_fake", "gender"]


def test_each_value_gets_one_form(spark):
    # Made-up people for this test.
    given = [("Smith,  ANN ", " Ann\tMarie", "O'Neil", "  ", " 03/02/1980 ", "ab1 2cd", " M"),
             ("a,b,c", "JOSÉ", "", None, "1980-02-30", "x1", "Female"),
             ("smith,", "É", "ẞ", "York", "1980-2-3", " ", "other"),
             (None,) * 7]
    expected = [("ann smith", "ann marie", "o'neil", None, "1980-02-03", "AB1 2CD", "male"),
                ("a,b,c", "josé", None, None, None, "X1", "female"),
                ("smith,", "é", "ß", "york", None, None, None),
                (None,) * 7]
    once = standardise(spark.createDataFrame(given, ", ".join(f"{c} string" for c in COLUMNS)))
    assert [tuple(row) for row in once.collect()] == expected
    assert [tuple(row) for row in standardise(once).collect()] == expected


def test_standardised_records_cover_every_id_once_and_stay_as_they_are(spark, odd_dir):
    table = preparation.standardise_person_records(spark, odd_dir)
    assert table.columns == T.person_records(spark, odd_dir).columns
    assert table.count() == T.person_records(spark, odd_dir).select("unique_id").distinct().count()
    again = standardise(table)
    assert again.exceptAll(table).isEmpty() and table.exceptAll(again).isEmpty()


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        differing = [i for i in range(len(a)) if a[i] != b[i]]
        if len(differing) == 2 and differing[1] == differing[0] + 1:
            i, j = differing
            return a[i] == b[j] and a[j] == b[i]
        return len(differing) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _corrections(counts: dict, ratio: float) -> set:
    found = set()
    for (column, value), records in counts.items():
        near = [(-n, other) for (c, other), n in counts.items()
                if c == column and n >= ratio * records and _one_edit(value, other)]
        if near:
            n, correction = min(near)
            found.add((column, value, records, correction, -n))
    return found


def test_corrections_of_all_short_words(spark):
    words = ["".join(w) for k in (1, 2, 3, 4) for w in itertools.product("abé", repeat=k)]
    counts = {(c, w): 1 + (i * 7919 + j) % 23 for j, c in enumerate("xy") for i, w in enumerate(words)}
    values = spark.createDataFrame([(*k, n) for k, n in counts.items()], "column_name string, value string, records long")
    for ratio in (1, 3):
        assert {tuple(r) for r in one_edit_corrections(values, ratio).collect()} == _corrections(counts, ratio)


def test_corrections_of_all_records(spark, odd_dir):
    rows = preparation.standardise_person_records(spark, odd_dir).collect()
    counts = Counter((c, r[c]) for r in rows for c in ("first_name", "surname", "birth_place") if r[c] is not None)
    got = [tuple(r) for r in preparation.spelling_corrections(spark, odd_dir, ratio=3).collect()]
    assert len(got) == len(set(got)) and set(got) == _corrections(counts, 3)


@pytest.fixture(scope="module")
def people(spark, odd_dir):
    return latest_copies(T.person_records(spark, odd_dir)).collect()


def test_blocking_keys_count_pairs_and_matches(spark, odd_dir, people):
    columns = ("surname", "dob", "gender")

    def value(person, column):
        text = person[column]
        return text.strip(" ").lower() if text and column == "surname" else text

    def pairs(groups) -> int:
        return sum(n * (n - 1) // 2 for n in groups.values())

    known, expected = pairs(Counter(p["cluster"] for p in people)), {}
    for size in (1, 2, 3):
        for key in itertools.combinations(sorted(columns), size):
            agreed = [(tuple(value(p, c) for c in key), p["cluster"]) for p in people if all(value(p, c) for c in key)]
            expected[key] = pairs(Counter(k for k, _ in agreed)), pairs(Counter(agreed))
    cheap = {key for key, (n, _) in expected.items() if n <= 2 * len(people)}
    rows = resolution.find_blocking_keys(spark, odd_dir, columns, pairs_per_record=2).collect()
    assert len(rows) == 7
    for row in rows:
        key = tuple(row["blocking_key"].split(","))
        assert (row["pairs"], row["matches"]) == expected[key]
        assert row["recall"] == pytest.approx(row["matches"] / known)
        assert row["suggested"] == (key in cheap and not any(set(c) < set(key) for c in cheap))
    assert expected["dob", "surname"][0] == linkage.blocked_pairs(spark, odd_dir).count()


def test_missed_matches_are_the_known_ones_outside_entities(spark, odd_dir, people):
    entity = {r["unique_id"]: r["entity_id"] for r in linkage.deduplicate_person_records(spark, odd_dir).collect()}
    looked_at = {(r[0], r[1]) for r in linkage.blocked_pairs(spark, odd_dir).select("unique_id_l", "unique_id_r").collect()}
    looked_at |= {(r["id_low"], r["id_high"]) for r in linkage.clean_candidate_pairs(spark, odd_dir).collect()}
    clusters, names = defaultdict(list), {p["unique_id"]: p["full_name"] for p in people}
    for p in people:
        clusters[p["cluster"]].append(p["unique_id"])
    expected = {pair for ids in clusters.values() for pair in itertools.combinations(sorted(ids), 2)
                if entity[pair[0]] != entity[pair[1]]}
    rows = resolution.explain_missed_matches(spark, odd_dir).collect()
    assert expected and len(rows) == len(expected)
    for row in rows:
        pair = row["unique_id_l"], row["unique_id_r"]
        a, b = names[pair[0]], names[pair[1]]
        assert pair in expected and row["compared"] == (pair in looked_at)
        assert row["jaro_winkler"] == (None if a is None or b is None else jaro_winkler(a, b))
        assert not (row["compared"] and row["name_ok"] and row["dob_ok"])
