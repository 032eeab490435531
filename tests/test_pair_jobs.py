"""Pair tables, roll-ups attached to records, and scores of candidate pairs against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from pairlens.functions.strings import damerau_levenshtein, jaro, jaro_winkler, levenshtein
from pairlens.operators import pairs, rollups
from pairlens.plans import builders, candidates, records
from pairlens.sources import tables as T


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return T.person_records(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def people(stored):
    latest = {}
    for row in sorted(stored, key=lambda r: r["ingested_at"]):
        latest[row["unique_id"]] = row
    return latest


@pytest.fixture(scope="module")
def postcodes(stored):
    found = defaultdict(set)
    for row in stored:
        found[row["cluster"]] |= {row["postcode_fake"]} - {None}
    return {cluster: sorted(values) or None for cluster, values in found.items()}


@pytest.fixture(scope="module")
def tokens(stored):
    shares = Counter(r["first_name"].lower() for r in stored if r["first_name"] is not None)
    found = defaultdict(set)
    for row in stored:
        if row["first_name"] is not None:
            name = row["first_name"].lower()
            found[row["cluster"]].add((name, shares[name] / len(stored)))
    return {cluster: sorted(values) for cluster, values in found.items()}


@pytest.fixture(scope="module")
def proposed(spark, odd_dir, people):
    return {r["pair_id"]: (people[r["unique_id_l"]], people[r["unique_id_r"]])
            for r in T.candidate_pairs(spark, odd_dir).collect()
            if r["unique_id_l"] in people and r["unique_id_r"] in people}


def _date(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date() if text and len(text) == 10 else None
    except ValueError:
        return None


def _of_both(measure, a, b):
    return None if a is None or b is None else measure(a, b)


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_every_record_meets_every_record_once(spark, odd_dir, people, monkeypatch, block_rows):
    monkeypatch.setattr(pairs, "BLOCK_ROWS", block_rows)
    rows = records.cross_pairs_job(spark, odd_dir, k=40).collect()
    ids = {r["unique_id_l"] for r in rows}
    assert len(ids) == 40 and len(rows) == 1600
    assert {(r["unique_id_l"], r["unique_id_r"]) for r in rows} == {(a, b) for a in ids for b in ids}
    for r in rows:
        for side in "lr":
            person = people[r[f"unique_id_{side}"]]
            assert all(r[f"{c}_{side}"] == person[c] for c in ("full_name", "dob", "postcode_fake"))


def test_shuffled_and_limited_pairs(spark, odd_dir):
    plain = records.cross_pairs_job(spark, odd_dir, k=12).collect()
    once, again = (records.shuffle_pairs_job(spark, odd_dir, k=12).collect() for _ in range(2))
    assert once == again and once != sorted(once, key=lambda r: r[:2]) and set(once) == set(plain)
    ids = sorted(r["pair_id"] for r in T.candidate_pairs(spark, odd_dir).collect())
    assert sorted(r["pair_id"] for r in records.limit_pairs(spark, odd_dir, n=9).collect()) == ids[:9]


@pytest.mark.parametrize("frequent", [0.0, 0.01, 2.0])
def test_tokens_have_their_share_whether_frequent_or_rare(spark, odd_dir, tokens, monkeypatch, frequent):
    monkeypatch.setattr(rollups, "FREQUENT_SHARE", frequent)
    rows = [tuple(r) for r in records.attach_token_frequency(spark, odd_dir).collect()]
    assert sorted(rows) == sorted((c, *token) for c, found in tokens.items() for token in found)


def test_records_carry_their_clusters_arrays(spark, odd_dir, people, postcodes, tokens):
    rows = records.attach_cluster_arrays(spark, odd_dir).collect()
    assert len(rows) == len(people)
    for r in rows:
        cluster = people[r["unique_id"]]["cluster"]
        assert r["cluster"] == cluster and r["postcode_array"] == postcodes[cluster]
        assert (r["token_freq_array"] and [tuple(t) for t in r["token_freq_array"]]) == tokens.get(cluster)


def test_built_tables_hold_each_sides_values(spark, odd_dir, scratch_dir, people, postcodes):
    made = {"names": builders.build_name_pairs, "dobs": builders.build_dob_pairs,
            "postcodes": builders.build_postcode_array_pairs}
    for name, build in made.items():
        build(spark, odd_dir, n=400, output_dir=f"{scratch_dir}/{name}").collect()
    read = {name: spark.read.parquet(f"{scratch_dir}/{name}").collect() for name in made}
    assert {name: len(rows) for name, rows in read.items()} == dict.fromkeys(made, 400)
    for side in "lr":
        for r in read["names"]:
            assert r[f"full_name_{side}"] == people[r[f"unique_id_{side}"]]["full_name"]
        for r in read["dobs"]:
            text = people[r[f"unique_id_{side}"]]["dob"]
            assert (r[f"dob_str_{side}"], r[f"dob_date_{side}"]) == (text, _date(text))
        for r in read["postcodes"]:
            assert r[f"postcode_array_{side}"] == postcodes[people[r[f"unique_id_{side}"]]["cluster"]]


def test_wide_scores_of_candidate_pairs(spark, odd_dir, proposed, postcodes):
    rows = {r["pair_id"]: r for r in candidates.score_candidate_pairs(spark, odd_dir).collect()}
    assert set(rows) == set(proposed)
    for pair_id, (a, b) in proposed.items():
        row = rows[pair_id]
        for name, measure in (("jaro", jaro), ("jaro_winkler", jaro_winkler), ("levenshtein", levenshtein),
                              ("damerau_levenshtein", damerau_levenshtein), ("exact", lambda x, y: int(x == y))):
            assert row[f"{name}_score"] == _of_both(measure, a["full_name"], b["full_name"]), (pair_id, name)
        days = _of_both(lambda x, y: abs((x - y).days), _date(a["dob"]), _date(b["dob"]))
        assert row["date_diff_string_score"] == days
        left, right = postcodes[a["cluster"]], postcodes[b["cluster"]]
        if left and right:
            assert row["array_intersect_score"] == len(set(left) & set(right))
            assert row["pairwise_array_min_score"] == min(levenshtein(x, y) for x in left for y in right)


def test_levels_over_all_postcodes_of_two_clusters(spark, odd_dir, proposed, postcodes):
    sides = {p: (postcodes[a["cluster"]] or [], postcodes[b["cluster"]] or []) for p, (a, b) in proposed.items()}
    elements = Counter((p, x, y) for p, (left, right) in sides.items() for x in left for y in right)
    listed = candidates.array_element_pairs(spark, odd_dir).collect()
    assert Counter(tuple(r) for r in listed if r[1] is not None) == elements
    for job, measure, best in ((candidates.level_pairwise_array_max, levenshtein, max),
                               (candidates.level_pairwise_array_min, levenshtein, min),
                               (candidates.level_pairwise_jaro_winkler, jaro_winkler, max)):
        rows = job(spark, odd_dir).collect()
        assert len(rows) == len(proposed)
        for r in rows:
            left, right = sides[r["pair_id"]]
            if left and right:
                assert r["score"] == best(measure(x, y) for x in left for y in right)


def test_matching_pairs_and_distinct_names(spark, odd_dir, proposed):
    names = {p: (a["full_name"], b["full_name"]) for p, (a, b) in proposed.items()
             if a["full_name"] is not None and b["full_name"] is not None}
    passing = {p: jaro_winkler(*pair) for p, pair in names.items() if jaro_winkler(*pair) >= 0.9}
    assert {r["pair_id"]: r["score"] for r in candidates.matching_pairs(spark, odd_dir).collect()} == passing
    scored = {(r["name_l"], r["name_r"]): (r["pairs"], r["jaro_winkler"], r["damerau_levenshtein"])
              for r in candidates.distinct_name_pair_scores(spark, odd_dir).collect()}
    assert scored == {pair: (n, jaro_winkler(*pair), damerau_levenshtein(*pair))
                      for pair, n in Counter(names.values()).items()}
