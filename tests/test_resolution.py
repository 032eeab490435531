"""Blocking by several keys, match probabilities and cluster quality, against plain pandas and Python versions."""

from __future__ import annotations

import math
from itertools import combinations

import pandas as pd
import pytest

from pairlens.operators.pairs import salted_self_join_pairs
from pairlens.plans import linkage, resolution


@pytest.fixture(params=["odd_dir", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def latest(folder):
    records = pd.read_parquet(f"{folder}/person_records.parquet")
    return records.sort_values("ingested_at").drop_duplicates("unique_id", keep="last").set_index("unique_id")


def agreements(current):
    """{(id_l, id_r): names of the keys the two records agree on}"""
    found = {}
    for name, columns in resolution.BLOCKING_KEYS.items():
        groups = {}
        for row in current[list(columns)].itertuples():
            parts = [v.strip(" ").lower() if isinstance(v, str) and c in resolution.NAME_COLUMNS else v
                     for c, v in zip(columns, row[1:])]
            if all(isinstance(v, str) and v for v in parts):
                groups.setdefault(tuple(parts), []).append(row[0])
        for ids in groups.values():
            for pair in combinations(sorted(ids), 2):
                found.setdefault(pair, set()).add(name)
    return found


def test_union_of_blocking_keys(spark, folder):
    got = resolution.blocking_rule_union_pairs(spark, folder).collect()
    want = agreements(latest(folder))
    assert want and len(got) == len(want)
    assert {(r.unique_id_l, r.unique_id_r): r["keys"] for r in got} == {k: sorted(v) for k, v in want.items()}


def test_coverage_of_blocking_keys(spark, folder):
    current = latest(folder)
    cluster = current["cluster"].dropna().to_dict()
    found = agreements(current)
    true = {p for p in found if p[0] in cluster and cluster[p[0]] == cluster.get(p[1])}
    sizes = current["cluster"].value_counts()
    want, seen = [], set()
    for i, name in enumerate(resolution.BLOCKING_KEYS):
        agree = {p for p, keys in found.items() if name in keys}
        new, seen = agree - seen, seen | agree
        want.append((i + 1, name, len(agree), len(new), len(agree & true), len(new & true),
                     len(seen & true) / int((sizes * (sizes - 1) // 2).sum())))
    assert sorted(map(tuple, resolution.blocking_rule_coverage(spark, folder).collect())) == want


def test_cluster_metrics(spark):
    members = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, None), (3, None), (4, "a")]
    pairs = list(combinations(members, 2))
    predicted = sum(x[0] == y[0] for x, y in pairs)
    true = sum(x[1] == y[1] is not None for x, y in pairs)
    correct = sum(x[0] == y[0] and x[1] == y[1] is not None for x, y in pairs)
    frame = spark.createDataFrame(members, "entity_id long, cluster string")
    assert tuple(resolution.linkage_metrics(frame).first()) == (
        predicted, true, correct, correct / predicted, correct / true, 2 * correct / (predicted + true))
    assert tuple(resolution.linkage_metrics(frame.limit(0)).first()) == (0, 0, 0, None, None, None)


def test_cluster_metrics_cover_all_records(spark, folder):
    entity = {r.unique_id: r.entity_id for r in linkage.cluster_matched_pairs(spark, folder).collect()}
    current = latest(folder)
    sizes = pd.Series(entity).value_counts()
    row = resolution.cluster_linkage_metrics(spark, folder).first()
    clusters = current["cluster"].value_counts()
    assert row.predicted_pairs == int((sizes * (sizes - 1) // 2).sum())
    assert row.true_pairs == int((clusters * (clusters - 1) // 2).sum())


def test_match_probabilities(spark, folder):
    """The result reproduces itself: one more estimate from its probabilities gives the same weights."""
    got = resolution.predict_match_probability(spark, folder).toPandas()
    clean = linkage.clean_candidate_pairs(spark, folder).toPandas()
    assert sorted(zip(got.id_low, got.id_high)) == sorted(zip(clean.id_low, clean.id_high))
    p = got["match_probability"]
    weight = math.log2(p.mean() / (1 - p.mean()))
    for column, levels in (("name_level", 3), ("dob_level", 3), ("postcode_level", 2)):
        held = [(1 + p[got[column] == k].sum(), 1 + (1 - p)[got[column] == k].sum()) for k in range(levels)]
        m, u = (sum(side) for side in zip(*held))
        weight = weight + got[column].map({-1: 0.0} | {k: math.log2(a / m / (b / u)) for k, (a, b) in enumerate(held)})
    assert (weight - got["match_weight"]).abs().max() < 1e-4


def test_hot_key_pairs_are_complete(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(300)]
    got = salted_self_join_pairs(spark.createDataFrame(rows, "unique_id long, k string"), ["k"], target_group=7)
    want = sorted((a[0], b[0], a[1]) for a, b in combinations(rows, 2) if a[1] == b[1])
    assert sorted(map(tuple, got.collect())) == want


def test_match_weights_run_until_they_converge():
    from itertools import product

    from pairlens.operators.fellegi_sunter import em_weights
    # Counts of a known mixture: 20% matches, which agree in 70% of cases, others in 30%.
    patterns = [(k, 1e6 * (0.2 * 0.7 ** sum(k) * 0.3 ** (3 - sum(k)) + 0.8 * 0.3 ** sum(k) * 0.7 ** (3 - sum(k))))
                for k in product((0, 1), repeat=3)]
    share, fitted = em_weights(patterns, ["name", "dob", "postcode"])
    assert share == pytest.approx(0.2, abs=1e-4)
    assert fitted["name"][1] == pytest.approx((0.7, 0.3), abs=1e-4)
    assert em_weights(patterns, ["name", "dob", "postcode"], max_iter=200)[0] != pytest.approx(0.2, abs=1e-4)
