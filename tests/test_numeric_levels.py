"""Distance, cosine, array and token-rarity levels and spatial blocking against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from pairlens.plans import candidates, linkage

RADIUS_KM = 6371.0


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _tables(data_dir):
    recs = pd.read_parquet(f"{data_dir}/person_records.parquet")
    latest = recs.sort_values(["unique_id", "ingested_at"]).groupby("unique_id").tail(1).set_index("unique_id")
    cands = pd.read_parquet(f"{data_dir}/candidate_pairs.parquet")
    ok = cands["unique_id_r"].notna() & cands["unique_id_l"].isin(latest.index) & \
        cands["unique_id_r"].isin(latest.index)
    cands = cands[ok].astype({"unique_id_r": "int64"})
    return recs, latest, cands


def test_level_distance_km(spark, data_dir):
    _, latest, cands = _tables(data_dir)
    cent = pd.read_parquet(f"{data_dir}/postcode_centroids.parquet")
    counts = Counter(cent["postcode"])
    points = {r.postcode: (r.lat, r.lng) for r in cent.itertuples()
              if counts[r.postcode] == 1 and _none(r.lat) is not None and _none(r.lng) is not None}

    def point(uid):
        return points.get(_none(latest.loc[uid, "postcode_fake"]))

    got = {r["pair_id"]: (r["score"], r["is_match"]) for r in candidates.level_distance_km(spark, data_dir).collect()}
    assert set(got) == set(int(p) for p in cands["pair_id"])
    for pid, a, b in zip(cands["pair_id"], cands["unique_id_l"], cands["unique_id_r"]):
        pa, pb = point(a), point(b)
        score, match = got[int(pid)]
        if pa is None or pb is None:
            assert score is None and match is None
        else:
            want = _haversine(*pa, *pb)
            assert score == pytest.approx(want, abs=1e-6)
            assert match == (want <= 5.0)


def test_haversine_known_value():
    assert _haversine(0, 0, 0, 1) == pytest.approx(111.195, abs=1e-3)


def test_level_cosine(spark, data_dir):
    cands = pd.read_parquet(f"{data_dir}/candidate_pairs.parquet")
    cands = cands[cands["unique_id_r"].notna()].astype({"unique_id_r": "int64"})
    vecs = pd.read_parquet(f"{data_dir}/record_vectors.parquet")
    vecs = vecs[vecs["model"] == "name-v1"].drop_duplicates(["unique_id"])

    def usable(v):
        # pandas shows a null element as NaN
        if v is None or len(v) != 10 or any(x is None for x in v):
            return None
        arr = np.asarray(v, dtype=np.float32).astype(np.float64)
        return None if np.isnan(arr).any() or not arr.any() else arr

    by_id = {int(u): usable(v) for u, v in zip(vecs["unique_id"], vecs["vector"])}
    got = {r["pair_id"]: (r["score"], r["is_match"]) for r in candidates.level_cosine(spark, data_dir).collect()}
    assert set(got) == set(int(p) for p in cands["pair_id"])
    for pid, a, b in zip(cands["pair_id"], cands["unique_id_l"], cands["unique_id_r"]):
        va, vb = by_id.get(int(a)), by_id.get(int(b))
        score, match = got[int(pid)]
        if va is None or vb is None:
            assert score is None and match is None, pid
        else:
            want = float(va @ vb / math.sqrt((va @ va) * (vb @ vb)))
            assert score == pytest.approx(want, abs=1e-9)
            assert match == (want >= 0.8)


def _cluster_sets(recs, column, transform=lambda v: v):
    sets = defaultdict(set)
    for c, v in zip(recs["cluster"], recs[column]):
        v = _none(v)
        sets[int(c)]
        if v is not None:
            sets[int(c)].add(transform(v))
    return {c: (s or None) for c, s in sets.items()}


def test_level_array_intersect_and_subset(spark, data_dir):
    recs, latest, cands = _tables(data_dir)
    arrays = _cluster_sets(recs, "postcode_fake")

    def arr(uid):
        return arrays[int(latest.loc[uid, "cluster"])]

    inter = {r["pair_id"]: r["score"] for r in candidates.level_array_intersect(spark, data_dir).collect()}
    subset = {r["pair_id"]: r["is_match"] for r in candidates.level_array_subset(spark, data_dir).collect()}
    for pid, a, b in zip(cands["pair_id"], cands["unique_id_l"], cands["unique_id_r"]):
        sa, sb = arr(a), arr(b)
        if sa is None or sb is None:
            assert inter[int(pid)] is None and subset[int(pid)] is None
        else:
            assert inter[int(pid)] == len(sa & sb)
            assert subset[int(pid)] == (sa <= sb or sb <= sa)


def test_level_token_frequency(spark, data_dir):
    recs, latest, cands = _tables(data_dir)
    total = len(recs)
    freq = Counter(None if _none(v) is None else v.lower() for v in recs["first_name"])
    tokens = _cluster_sets(recs, "first_name", str.lower)

    def toks(uid):
        return tokens[int(latest.loc[uid, "cluster"])]

    got = {r["pair_id"]: (r["score"], r["is_match"]) for r in candidates.level_token_frequency(spark, data_dir).collect()}
    for pid, a, b in zip(cands["pair_id"], cands["unique_id_l"], cands["unique_id_r"]):
        ta, tb = toks(a), toks(b)
        want = 1.0
        if ta is not None and tb is not None:
            for t in ta & tb:
                want *= freq[t] / total
        score, match = got[int(pid)]
        assert score == pytest.approx(want, rel=1e-9)
        assert match == (want < 0.0001)


def test_geo_blocked_pairs(spark, data_dir):
    cent = pd.read_parquet(f"{data_dir}/postcode_centroids.parquet")
    counts = Counter(cent["postcode"])
    pts = cent[cent["postcode"].map(counts).eq(1) & cent["lat"].notna() & cent["lng"].notna()]
    pts = pts.sort_values("postcode").reset_index(drop=True)
    lat, lng = np.radians(pts["lat"].to_numpy()), np.radians(pts["lng"].to_numpy())
    a = (np.sin((lat[None, :] - lat[:, None]) / 2) ** 2
         + np.cos(lat[:, None]) * np.cos(lat[None, :]) * np.sin((lng[None, :] - lng[:, None]) / 2) ** 2)
    km = 2 * RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, a)))
    i, j = np.nonzero(np.triu(km <= 5.0, k=1))
    codes = pts["postcode"].tolist()
    want = {(codes[x], codes[y]) for x, y in zip(i, j)}
    got = [(r["postcode_l"], r["postcode_r"]) for r in linkage.geo_blocked_pairs(spark, data_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
