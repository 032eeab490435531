"""Pairs carry what is compared, and are decided where they are made."""

from __future__ import annotations

from itertools import combinations

import pytest


def test_pairs_carry_columns_of_both_sides(spark):
    from pairlens.operators.pairs import salted_self_join_pairs
    rows = [(i, "hot" if i % 3 else "cold", f"v{i}") for i in range(60)]
    got = salted_self_join_pairs(spark.createDataFrame(rows, "unique_id long, k string, v string"), ["k"],
                                 target_group=7, carry=["v"])
    want = sorted((a[0], b[0], a[1], a[2], b[2]) for a, b in combinations(rows, 2) if a[1] == b[1])
    assert sorted(map(tuple, got.collect())) == want


def test_agreements_are_counted_across_batches(monkeypatch):
    import pandas as pd

    from pairlens.plans import resolution
    monkeypatch.setattr(resolution, "COUNTED_ROWS", 3)
    rows = [("a", "x", 1, 2), ("a", "y", 1, 1), ("a", None, 2, 1), ("a", "x", 2, 1), ("b", "x", 1, 1), ("c", "y", 3, 4)]
    table = pd.DataFrame(rows, columns=["c0", "c1", "cluster", "members"])
    parts = resolution._agreements(0, [1])(iter([table[:2], table[2:3], table[3:5], table[5:]]))
    got = pd.concat(parts).groupby("key").sum()
    assert got.loc[1].tolist() == [10 + 6, 3 + 1 + 6]
    assert got.loc[3].tolist() == [3 + 6, 1 + 6]


def test_equal_names_of_a_block_give_few_links(spark):
    from pairlens.operators.components import connected_components
    from pairlens.plans.linkage import record_links
    rows = [(i, "ann hill", "hill", "1900-01-01") for i in range(1000)] + [(1000, "bob dale", "hill", "1900-01-01")]
    people = spark.createDataFrame(rows, "unique_id long, full_name string, surname string, dob string")
    links = record_links(people, spark.createDataFrame([], "unique_id_l long, unique_id_r long"))
    assert links.count() < 5000
    assert {tuple(r) for r in connected_components(people.select("unique_id"), links).collect()} == {
        (i, 0) for i in range(1000)} | {(1000, 1000)}


def test_best_similarity_of_arrays(spark):
    from pairlens.functions.strings import jaro_winkler
    from pairlens.functions.udfs import best_jaro_winkler_udf
    rows = [(["AB1 2CD", "XY9 8ZZ"], ["AB1 2CE", "QQ1 1QQ"]), (["AB1"], ["AB1", None]), ([], ["AB1"]), (None, ["AB1"]),
            ([None], ["AB1"])]
    table = spark.createDataFrame(rows, "a array<string>, b array<string>").coalesce(1)
    got = [r[0] for r in table.select(best_jaro_winkler_udf("a", "b")).collect()]
    assert got[0] == pytest.approx(max(jaro_winkler(x, y) for x in rows[0][0] for y in rows[0][1]))
    assert got[1:] == [1.0, None, None, None]
