"""Components against a plain union-find; measures by name in SQL; CSV columns by header name."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest

from pairlens.functions.udfs import register_similarity_functions
from pairlens.operators import levels as L
from pairlens.operators.components import connected_components
from pairlens.plans import candidates
from pairlens.sources.csv import read_typed_csv
from pairlens.sources.parquet import SchemaMismatch


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)] + [(7, 7), (8, None)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = sorted({x for e in edges for x in e if x is not None} | {42})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "unique_id long"),
                               spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.unique_id: r.entity_id for r in got} == {n: root(n) for n in nodes} and len(got) == len(nodes)


def test_a_task_hands_on_one_edge_per_node():
    from pairlens.operators.components import local_stars
    pairs = np.array([(b, a) for a, b in combinations(range(10, 60), 2)] + [(91, 90), (93, 92), (92, 91)])
    node, root = local_stars(pairs[:, 0], pairs[:, 1])
    assert dict(zip(node.tolist(), root.tolist())) == dict.fromkeys(range(11, 60), 10) | dict.fromkeys((91, 92, 93), 90)
    assert len(node) == 52


def test_groups_that_many_tasks_hold_parts_of(spark, monkeypatch):
    from pairlens.operators import components
    monkeypatch.setattr(components, "BLOCK_EDGES", 3)
    edges = [(k, k + 7) for k in range(0, 300)] + [(1000, k) for k in range(1001, 1050)] + [(1049, 2000), (2000, 2001)]
    got = components.component_stars(spark.createDataFrame(edges, "src long, dst long").repartition(9)).collect()
    want = {k: k % 7 for k in range(307)} | dict.fromkeys([*range(1000, 1050), 2000, 2001], 1000)
    assert len(got) == len(want) and {r.node: r.root for r in got} == want


def test_measures_are_callable_by_level_name(spark):
    register_similarity_functions(spark)
    row = spark.sql("select jaro('martha', 'marhta') j, jaro_winkler('martha', 'marhta') w, "
                    "cosine(array(1D, 0D), array(1D, 1D)) c, cosine(array(0D), array(1D)) n").first()
    assert row.j == pytest.approx(0.944444, abs=1e-6) and row.w == pytest.approx(0.961111, abs=1e-6)
    assert row.c == pytest.approx(0.5 ** 0.5) and row.n is None


@pytest.mark.parametrize("level, table", [(L.array_intersect, candidates.level_array_intersect),
                                          (L.distance_km, candidates.level_distance_km)])
def test_match_count_takes_any_level(spark, sf0001, level, table):
    assert candidates.match_count(spark, sf0001, level()).first()[0] == table(spark, sf0001).where("is_match").count()


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    from pyspark.sql.types import LongType, StringType, StructType
    declared = StructType().add("id", LongType()).add("name", StringType())
    path = os.path.join(scratch_dir, "people.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('name,id\n"two\nlines",1\nplain,2\nbroken,x\n')
    good, bad = read_typed_csv(spark, path, declared, ["id"])
    assert sorted(map(tuple, good.collect())) == [(1, "two\nlines"), (2, "plain")]
    assert [r.raw_line for r in bad.collect()] == ["broken,x"]
    with pytest.raises(SchemaMismatch):
        read_typed_csv(spark, path, declared.add("town", StringType()), ["id"])


def test_one_csv_file_is_typed_by_several_tasks(spark, scratch_dir):
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StructType
    path = os.path.join(scratch_dir, "ids.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("id\n" + "".join(f"{k}\n" for k in range(500)))
    declared = StructType().add("id", LongType())
    good, _ = read_typed_csv(spark, path, declared, ["id"])
    assert good.select(F.spark_partition_id()).distinct().count() > 1
    plain, _ = read_typed_csv(spark, path, declared, ["id"], multi_line=False)
    assert sorted(r.id for r in good.collect()) == sorted(r.id for r in plain.collect()) == list(range(500))
