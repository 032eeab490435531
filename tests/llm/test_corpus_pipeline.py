"""The corpus pipeline from documents to token ids, on small tables made up for the test."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

import corpus_pipeline
from pairlens.llm import byte_bpe

WORDS = "the river runs over old stones while birds call from tall green reeds and boats drift by slowly home".split()
PASSAGE = "Which of these seven lanterns was lit by the keeper before dawn, and who had asked for it in writing?"


def prose(seed):
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(9)).capitalize()
                     for _ in range(12)) + "."


def junk(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["$$$", "###", "CLICK", "|||", "&&", "BUY!!!"]) for _ in range(60))


def write(spark, folder, documents, columns="doc_id long, text string"):
    spark.createDataFrame(documents, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def documents():
    good = [(i, prose(i)) for i in range(200)]
    return good + [(i, junk(i)) for i in range(200, 400)]


def test_every_stage_on_ids_and_texts_alone(spark, scratch_dir, documents):
    odd = [(500, prose(7)), (501, f"{prose(501)} {PASSAGE} {prose(502)}"), (502, None), (503, ""), (3, prose(3)),
           (504, f"{prose(504)} password = hunter22secret"), (None, prose(505))]
    write(spark, scratch_dir, documents + odd)
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    token = {rank: raw for raw, rank in ranks.items()}
    kept = {r.doc_id: b"".join(token[i] for i in r.ids).decode() for r in rows}
    assert len(rows) == len(kept)                                     # a repeated row is there once
    assert {i for i in kept if i is not None and 200 <= i < 400} == set()
    assert len(kept.keys() & set(range(200))) >= 190                  # clean documents stay
    assert not kept.keys() & {500, 501}                               # a copy, and a text with a benchmark passage
    assert "hunter22secret" not in kept[504] and kept[504].startswith(prose(504))
    assert kept[None] == prose(505) and kept[3] == prose(3)


def test_no_documents(spark, scratch_dir):
    write(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
