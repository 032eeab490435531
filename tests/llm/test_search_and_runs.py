"""Ranked search, periodic runs and nearest neighbours against plain brute-force versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pairlens.llm import multi_index, periodic_runs, ranked_search


def plain_runs(words):
    """Every diagonal in full, smallest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start - period, length), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 3)):
            words, letters = [], rng.choice([1, 2, 3, 6])
            while len(words) < rng.choice([0, 5, 20, 60, 150]):
                if words and rng.random() < 0.5:
                    tail = words[-rng.randint(1, min(len(words), rng.choice([3, 10, 40]))):]
                    words += [tail[i % len(tail)] for i in range(rng.randint(1, 4 * len(tail)))]
                else:
                    words += [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 8))]
            texts.append(words)
        want, before = [], 0
        for words in texts:
            want += [[start + before, length, period] for start, length, period in plain_runs(words)]
            before += len(words) + 1
        assert periodic_runs.Diagonals(periodic_runs.numbered(texts)).runs().tolist() == want


def test_runs_of_odd_texts(spark):
    texts = [(1, "a b " * 6), (2, None), (3, ""), (4, " \t\n"), (5, "x " * 200_000), (1, "a b " * 6), (None, "one two"),
             (6, "start " + "la la di " * 9 + "end"), (7, "café x " * 12)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, runs int")
    got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.periodic_runs(docs).collect())
    assert got == Counter([
        (1, ((0, 12, 2),), "a b"), (1, ((0, 12, 2),), "a b"), (2, (), ""), (3, (), ""), (4, (), ""),
        (5, ((0, 200_000, 1),), "x"), (None, (), "one two"), (6, ((1, 27, 3),), "start la la di end"),
        (7, ((0, 12, 1),), "café x")])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "river stones")], "item_id long, text string")
    assert periodic_runs.periodic_runs(docs).count() == 0
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(items.toDF("doc_id", "text"), items.limit(0)).count() == 0


def plain_ranking(docs, items, k):
    def words(text):
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    counts = [(i, Counter(words(t))) for i, t in docs if words(t)]
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    merged = {}
    for item, text in items:
        if item is not None:
            merged.setdefault(item, set()).update(words(text))
    out = []
    for item, wanted in merged.items():
        scores = []
        for i, c in counts:
            normaliser = 50 + 50 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * normaliser)) for t in wanted if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("part_documents", [50_000, 7])
def test_ranking_equals_brute_force(spark, monkeypatch, part_documents):
    monkeypatch.setattr(ranked_search, "PART_DOCUMENTS", part_documents)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "über", "café", "A1", "a1"]
    docs = [(i, " ".join(rng.choices(vocabulary, weights=[1 / (j + 1) for j in range(65)], k=rng.choice([1, 5, 40, 300]))))
            for i in range(300)]
    docs += [(None, "w50 w51"), (3, docs[3][1]), (900, None), (901, ""), (902, "?!"), (903, "w1 " * 50_000)]
    docs += [(1000 + i, "w40 same text") for i in range(80)]
    items = [(i, " ".join(rng.sample(vocabulary, 8))) for i in range(12)]
    items += [(1, "w40, w41!"), (None, "w1"), (50, None), (51, "nowhere"), (52, "w40 w40")]
    got = ranked_search.search(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, terms string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 10)


def test_neighbours_found_and_ranked(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + 0.6 * rng.normal(size=16)).tolist()) for i in range(3000)]
    same = vectors[100][1]
    vectors += [(5000 + i, same) for i in range(300)] + [(7, vectors[7][1])]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [1.0, None] * 8), (9003, [float("nan")] * 16),
           (9004, [float("inf")] * 16), (9005, [1.0] * 9), (None, same), (9006, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, score string")
    got = {}
    for row in multi_index.nearest_neighbours(table, table.where("vec_id % 50 = 0"), centroids=16).collect():
        got.setdefault(row.query_id, []).append(row)
    ids = np.array([i for i, _ in vectors])
    units = np.array([v for _, v in vectors])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    queries = sorted({i for i, _ in vectors if i % 50 == 0})
    assert sorted(got) == queries
    hits = 0
    for query in queries:
        cosine = units @ units[ids == query][0]
        best = [i for i in dict.fromkeys(ids[np.lexsort((ids, -np.round(cosine, 12)))].tolist()) if i != query][:5]
        rows = sorted(got[query], key=lambda r: r.rank)
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5] and query not in {r.vec_id for r in rows}
        assert all(abs(r.score - cosine[ids == r.vec_id][0]) < 1e-12 for r in rows)
        hits += len({r.vec_id for r in rows} & set(best))
    assert hits >= 0.9 * 5 * len(queries)
    assert [r.vec_id for r in sorted(got[5000], key=lambda r: r.rank)] == [100, 5001, 5002, 5003, 5004]


def test_neighbours_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0])], "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(table, table.where("vec_id = 0"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert multi_index.nearest_neighbours(table.limit(0), table).count() == 0
