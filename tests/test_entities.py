"""Entity refresh, register links and merged records against plain Python versions over the same tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairlens import schemas
from pairlens.functions.strings import jaro_winkler
from pairlens.plans import entities, linkage, resolution


@pytest.fixture(params=["odd_dir", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name):
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    return frame.astype(object).where(frame.notna(), None)


def latest(folder):
    records = table(folder, "person_records").sort_values("ingested_at")
    return records.drop_duplicates("unique_id", keep="last").set_index("unique_id").to_dict("index")


def day(text):
    try:
        return date.fromisoformat(text) if text and len(text) == 10 and text[4] == text[7] == "-" else None
    except ValueError:
        return None


def alike(a, b):
    """(Jaro-Winkler, days) of two records that agree on name and birth date, else None."""
    days = [day(r["dob"]) for r in (a, b)]
    if None in days or a["full_name"] is None or b["full_name"] is None or abs((days[0] - days[1]).days) > 5:
        return None
    score = jaro_winkler(a["full_name"], b["full_name"])
    return (score, abs((days[0] - days[1]).days)) if score >= 0.9 else None


def regrouped(records, candidates):
    """{unique_id: smallest id of its group}, all records grouped at once."""
    blocks = defaultdict(list)
    for i, r in records.items():
        surname = (r["surname"] or "").strip(" ").lower()
        if surname and r["dob"]:
            blocks[surname, r["dob"]].append(i)
    pairs = {p for ids in blocks.values() for p in combinations(sorted(ids), 2)}
    pairs |= {(min(p), max(p)) for p in candidates if None not in p and p[0] != p[1]}
    root = {i: i for i in records}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        if a in records and b in records and alike(records[a], records[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in records}


def after_updates(records, updates):
    records = {i: dict(r) for i, r in records.items()}
    seen = {}
    for u in updates.to_dict("records"):
        if (u["op"] or "").strip(" ").lower() in ("upsert", "delete"):
            seen[u["update_id"]] = u
    for u in sorted(seen.values(), key=lambda u: (u["changed_at"], u["update_id"])):
        if u["op"].strip(" ").lower() == "delete":
            records.pop(u["unique_id"], None)
        else:
            records.setdefault(u["unique_id"], {}).update({c: u[c] for c in ("full_name", "surname", "dob")})
    return records


def expected_refresh(folder):
    pairs = table(folder, "candidate_pairs")
    candidates = list(zip(pairs["unique_id_l"], pairs["unique_id_r"]))
    old = latest(folder)
    before = regrouped(old, candidates)
    after = regrouped(after_updates(old, table(folder, "record_updates")), candidates)
    sizes = Counter(after.values())
    return {i: (before.get(i), after.get(i), sizes.get(after.get(i))) for i in before.keys() | after.keys()}


def as_dict(rows):
    found = {r.unique_id: (r.entity_before, r.entity_after, r.size_after) for r in rows}
    assert len(found) == len(rows)
    return found


def test_refreshed_entities_equal_a_full_regroup(spark, folder, scratch_dir):
    got = entities.refresh_entities_after_updates(spark, folder, quarantine_dir=f"{scratch_dir}/bad")
    assert as_dict(got.collect()) == expected_refresh(folder)
    ops = table(folder, "record_updates")["op"]
    unknown = sum((op or "").strip(" ").lower() not in ("upsert", "delete") for op in ops)
    assert spark.read.parquet(f"{scratch_dir}/bad").count() == unknown


def test_refresh_after_made_up_changes(spark, scratch_dir):
    """Chains of close birth dates, cut, joined, moved and extended by random changes."""
    rng = random.Random(2)
    start = date(1850, 1, 1)

    def person(i, group, step):
        return {"unique_id": i, "cluster": 0, "full_name": f"ann{group} lee{group} {group}", "surname": f"lee{group}",
                "dob": str(start + timedelta(step)), "source": "a", "ingested_at": datetime(2024, 1, 1)}

    people = [person(10 * g + s, g, 4 * s) for g in range(30) for s in range(10)]
    links = [{"pair_id": i, "unique_id_l": a, "unique_id_r": b, "blocking_rule": "x", "generated_at": datetime(2024, 1, 1)}
             for i, (a, b) in enumerate([(10 * g + s, 10 * g + s + 1) for g in range(30) for s in range(9)] + [(5, None), (7, 7), (3, 900)])]
    changes = []
    for i in range(60):
        to = person(rng.choice([rng.randrange(300), 900 + i]), rng.randrange(30), rng.randrange(40))
        changes.append({**to, "update_id": i, "op": rng.choice(["upsert", " Upsert ", "delete", "merge"]),
                        "changed_at": datetime(2025, 1, 1 + i // 3), "arrived_at": datetime(2025, 6, 1)})
    folder = f"{scratch_dir}/in"
    for name, rows in (("person_records", people), ("candidate_pairs", links), ("record_updates", changes + changes[:9])):
        schema = schemas.TABLES[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    first = entities.refresh_entities_after_updates(spark, folder, output_dir=f"{scratch_dir}/out")
    want = expected_refresh(folder)
    assert as_dict(first.collect()) == want
    assert len({v[1] for v in want.values()}) > 30 and any(v[0] != v[1] for v in want.values())
    # A stored entity table serves as well, and a second run changes nothing.
    linkage.deduplicate_person_records(spark, folder, output_dir=f"{scratch_dir}/entities")
    again = entities.refresh_entities_after_updates(spark, folder, entities_dir=f"{scratch_dir}/entities",
                                                    output_dir=f"{scratch_dir}/out")
    assert as_dict(again.collect()) == want
    assert os.path.isdir(f"{scratch_dir}/out")


def test_register_links(spark, folder):
    records = latest(folder)
    blocks = defaultdict(list)
    for name, columns in resolution.BLOCKING_KEYS.items():
        for i, r in records.items():
            parts = [(r[c] or "").strip(" ").lower() if c in resolution.NAME_COLUMNS else r[c] for c in columns]
            if all(parts):
                blocks[name, *parts].append(i)
    choices = defaultdict(list)
    for a, b in {p for ids in blocks.values() for p in combinations(sorted(ids), 2)}:
        agree = alike(records[a], records[b])
        if agree and records[a]["source"] != records[b]["source"]:
            for i, j in ((a, b), (b, a)):
                choices[i, records[j]["source"]].append((-round(agree[0], 6), agree[1], j, agree[0]))
    best = {key: min(found) for key, found in choices.items()}
    want = {(i, records[i]["source"], other, j, round(score, 9), days, best[j, records[i]["source"]][2] == i)
            for (i, other), (_, days, j, score) in best.items()}
    got = entities.link_registers(spark, folder).collect()
    assert want and len(got) == len(want)
    assert {(r.unique_id, r.source, r.other_source, r.other_id, round(r.jaro_winkler, 9), r.dob_days, r.mutual)
            for r in got} == want


def test_merged_records(spark, folder, scratch_dir):
    groups = defaultdict(list)
    entity = {r.unique_id: r.entity_id for r in linkage.deduplicate_person_records(
        spark, folder, output_dir=f"{scratch_dir}/entities").collect()}
    for i, r in latest(folder).items():
        groups[entity[i]].append(r)
    want = []
    for entity_id, members in groups.items():
        row = [entity_id, len(members), sorted({r["source"] for r in members})]
        for name in entities.MERGED_ATTRIBUTES:
            votes = defaultdict(list)
            for r in members:
                if r[name] and (name != "dob" or day(r[name])):
                    votes[r[name]].append(r["ingested_at"])
            ranked = sorted(votes, key=lambda v: (-len(votes[v]), -max(votes[v]).value, v))
            row.append(ranked[0] if ranked else None)
        want.append(row)
    got = entities.merge_entity_records(spark, folder, entities_dir=f"{scratch_dir}/entities")
    assert sorted(map(list, got.collect())) == sorted(want)
    assert got.agg(F.sum("records")).first()[0] == len(entity)


def test_ties_between_merged_values(spark):
    from pairlens.operators.entities import agreed_values

    at = {day: datetime(2024, 1, day) for day in range(1, 9)}
    rows = [(1, "b", at[1]), (1, "a", at[2]), (1, "b", at[3]), (1, "a", at[3]),       # equal counts and times: a
            (2, "a", at[5]), (2, "b", at[6]),                                         # the newer record decides
            (3, "a", at[8]), (3, "b", at[1]), (3, "b", at[2]),                        # the count comes first
            (4, None, at[1])]
    members = spark.createDataFrame(rows, "entity_id long, name string, ingested_at timestamp")
    got = agreed_values(members, {"name": F.col("name")}).collect()
    assert sorted(map(tuple, got)) == [(1, "a"), (2, "b"), (3, "b"), (4, None)]


def test_large_and_small_entities_merge_alike(spark, monkeypatch):
    from pairlens.operators import entities
    rows = [(k % 5 if k < 40 else 9, f"v{k % 3}", datetime(2024, 1, 1 + k % 20)) for k in range(90)]
    members = spark.createDataFrame(rows, "entity_id long, name string, ingested_at timestamp")
    found = []
    for limit in (0, 10, 1000):
        monkeypatch.setattr(entities, "LARGE_ENTITY", limit)
        found.append(sorted(map(tuple, entities.agreed_values(members, {"name": F.col("name")}).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 6


def test_updates_carry_only_named_columns(spark, odd_dir):
    from pairlens.operators.updates import apply_updates
    tables = [spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("person_records", "record_updates")]
    columns = ["unique_id", "surname", "birth_place"]
    few, every = apply_updates(*tables, columns)[0], apply_updates(*tables)[0]
    assert few.columns == columns
    assert sorted(few.collect(), key=str) == sorted(every.select(*columns).collect(), key=str)
