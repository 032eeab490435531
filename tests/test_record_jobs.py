"""Record, roll-up, blocking and linkage jobs against pandas brute force.

Inputs are the small tables with nulls, repeated rows and repeated keys
(``odd``) and the smallest scale; every expected value is recomputed row by
row in plain Python.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from pairlens.functions.strings import jaro_winkler
from pairlens.plans import linkage, records


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else x


def _records(data_dir):
    return pd.read_parquet(f"{data_dir}/person_records.parquet")


def _latest(df):
    return df.sort_values(["unique_id", "ingested_at"]).groupby("unique_id").tail(1)


def _strict_date(text):
    text = _none(text)
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_token_frequencies(spark, data_dir):
    df = _records(data_dir)
    total = len(df)
    counts = defaultdict(int)
    for v in df["first_name"]:
        v = _none(v)
        counts[None if v is None else v.lower()] += 1
    got = {r["token"]: r["rel_freq"] for r in records.token_frequencies(spark, data_dir).collect()}
    assert set(got) == set(counts)
    for token, n in counts.items():
        assert got[token] == pytest.approx(n / total)
    assert sum(got.values()) == pytest.approx(1.0)


def test_cluster_value_arrays(spark, data_dir):
    df = _records(data_dir)
    want = {}
    for cluster, g in df.groupby("cluster"):
        vals = sorted({v for v in g["postcode_fake"] if _none(v) is not None})
        want[int(cluster)] = vals or None
    got = {r["cluster"]: r["postcode_array"] for r in records.cluster_value_arrays(spark, data_dir).collect()}
    assert got == want


def test_parse_dates(spark, data_dir):
    df = _records(data_dir)
    rows = records.parse_dates(spark, data_dir).collect()
    assert len(rows) == len(df)
    for r in rows:
        assert r["dob_date"] == _strict_date(r["dob"]), r["dob"]


def test_dedupe_records_keeps_latest_copy(spark, data_dir):
    df = _latest(_records(data_dir)).set_index("unique_id")
    got = {r["unique_id"]: r for r in records.dedupe_records(spark, data_dir).collect()}
    assert set(got) == set(df.index)
    for uid, r in got.items():
        assert _none(df.loc[uid, "full_name"]) == r["full_name"]


def test_blocked_pairs(spark, data_dir):
    df = _latest(_records(data_dir))
    groups = defaultdict(list)
    for uid, surname, dob in zip(df["unique_id"], df["surname"], df["dob"]):
        surname, dob = _none(surname), _none(dob)
        if surname is None or dob is None:
            continue
        key = surname.strip().lower()
        if key == "" or dob == "":
            continue
        groups[(key, dob)].append(int(uid))
    want = set()
    for ids in groups.values():
        ids.sort()
        want |= {(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]}
    got = [(r["unique_id_l"], r["unique_id_r"]) for r in linkage.blocked_pairs(spark, data_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_cluster_matched_pairs(spark, data_dir):
    recs = _records(data_dir)
    latest = _latest(recs).set_index("unique_id")
    cands = pd.read_parquet(f"{data_dir}/candidate_pairs.parquet")
    ids = set(latest.index)
    edges = []
    for a, b in zip(cands["unique_id_l"], cands["unique_id_r"]):
        b = _none(b)
        if b is None or a not in ids or b not in ids or a == b:
            continue
        na, nb = _none(latest.loc[a, "full_name"]), _none(latest.loc[b, "full_name"])
        da, db = _strict_date(latest.loc[a, "dob"]), _strict_date(latest.loc[b, "dob"])
        if na is None or nb is None or da is None or db is None:
            continue
        if jaro_winkler(na, nb) >= 0.9 and abs((da - db).days) <= 5:
            edges.append((int(a), int(b)))
    want = _components([int(i) for i in ids], edges)
    got = {r["unique_id"]: r["entity_id"] for r in linkage.cluster_matched_pairs(spark, data_dir).collect()}
    assert got == want


def _apply_updates_brute(data_dir):
    recs = _latest(_records(data_dir))
    cols = ["cluster", "full_name", "first_name", "surname", "dob", "postcode_fake", "birth_place"]
    state = {int(r.unique_id): {c: _none(getattr(r, c)) for c in cols} | {"last_change": None}
             for r in recs.itertuples()}
    ups = pd.read_parquet(f"{data_dir}/record_updates.parquet").drop_duplicates("update_id")
    ups = ups[ups["op"].str.strip().str.lower().isin(["upsert", "delete"])]
    ups = ups.sort_values(["changed_at", "update_id"])
    for u in ups.itertuples():
        uid, op = int(u.unique_id), u.op.strip().lower()
        if op == "delete":
            state.pop(uid, None)
            continue
        row = state.get(uid) or {"cluster": None, "birth_place": None}
        for c in ["full_name", "first_name", "surname", "dob", "postcode_fake"]:
            row[c] = _none(getattr(u, c))
        row["last_change"] = u.changed_at
        state[uid] = row
    return state


def test_apply_record_updates(spark, data_dir, scratch_dir):
    want = _apply_updates_brute(data_dir)
    got = {r["unique_id"]: r for r in
           records.apply_record_updates(spark, data_dir, output_dir=f"{scratch_dir}/out",
                                        quarantine_dir=f"{scratch_dir}/bad").collect()}
    assert set(got) == set(want)
    for uid, row in want.items():
        g = got[uid]
        for c in ["cluster", "full_name", "first_name", "surname", "dob", "postcode_fake", "birth_place"]:
            assert g[c] == row[c], (uid, c)
        if row["last_change"] is None:
            assert g["last_change"] is None
        else:
            assert pd.Timestamp(g["last_change"]).tz_localize(None) == pd.Timestamp(row["last_change"]).tz_localize(None)


def test_sample_is_repeatable_under_any_partitioning(spark, sf0001):
    from pairlens.operators.pairs import sample_records
    from pairlens.sources.tables import person_records
    base = person_records(spark, sf0001)
    a = {r["unique_id"] for r in sample_records(base, 50, 7).collect()}
    b = {r["unique_id"] for r in sample_records(base.repartition(13), 50, 7).collect()}
    bigger = {r["unique_id"] for r in sample_records(base.repartition(3), 80, 7).collect()}
    assert a == b and len(a) == 50
    assert a <= bigger
