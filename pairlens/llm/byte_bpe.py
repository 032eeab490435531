"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern. A minimal
perfect hash over the vocabulary resolves every pre-token that is a token
itself. Any other pre-token is a linked list of bytes whose neighbours are
merged lowest rank first, candidates waiting in a heap.

The vocabulary is a rank file: a line per token, its bytes in base64 and its
rank. It is read on the driver from a path given as an argument and sent to the
tasks; its size is a property of the tokenizer, a few megabytes, whatever the
amount of text.

Defined results: a null text counts as empty and has no ids; strings that look
like special tokens are ordinary text; texts of any length are encoded whole;
repeated rows are each encoded; null ids decode to empty bytes; a table's other
columns, whatever their names, are not read.
"""

from __future__ import annotations

import base64
import heapq
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.texts import id_and_text, read_documents

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash from n byte strings to n slots, by hashing and displacing.

    Keys fall into buckets; each bucket, fullest first, gets the first
    displacement that sends all its keys to free slots. A bucket of one key
    holds its slot itself, as a negative number.
    """

    FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

    def __init__(self, keys: dict[bytes, int]):
        n = self.size = len(keys)
        self.buckets = n // 4 + 1
        held: dict[int, list] = {}
        for key, value in keys.items():
            bucket, seed = self._places(key)
            held.setdefault(bucket, []).append((seed, key, value))
        self.moves = [0] * self.buckets
        self.keys: list[bytes] = [b""] * n
        self.values = [0] * n
        free = np.ones(n, bool)
        singles = []
        for bucket, members in sorted(held.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                singles.append((bucket, members[0]))
                continue
            seeds = np.array([m[0] for m in members], np.uint64)
            low = 0
            while True:
                slots = self._slots(seeds, np.arange(low, low + 64, dtype=np.uint64)[:, None])
                fits = free[slots].all(axis=1)
                for at in np.flatnonzero(fits).tolist():
                    if len(set(slots[at].tolist())) == len(members):
                        break
                else:
                    low += 64
                    continue
                break
            self.moves[bucket] = low + at
            for slot, (_, key, value) in zip(slots[at].tolist(), members):
                free[slot], self.keys[slot], self.values[slot] = False, key, value
        for slot, (bucket, (_, key, value)) in zip(np.flatnonzero(free).tolist(), singles):
            self.moves[bucket], self.keys[slot], self.values[slot] = -slot - 1, key, value

    def _places(self, key: bytes) -> tuple[int, int]:
        h = xxhash.xxh3_128_intdigest(key)
        return (h >> 64) % self.buckets, h & 0xFFFFFFFFFFFFFFFF

    def _slots(self, seeds: np.ndarray, moves: np.ndarray) -> np.ndarray:
        mixed = (seeds ^ moves * np.uint64(self.FACTORS[0])) * np.uint64(self.FACTORS[1])
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        bucket, seed = self._places(key)
        move = self.moves[bucket]
        if move < 0:
            slot = -move - 1
        else:
            mixed = (seed ^ move * self.FACTORS[0] & 0xFFFFFFFFFFFFFFFF) * self.FACTORS[1] & 0xFFFFFFFFFFFFFFFF
            slot = (mixed >> 32) % self.size
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token that is no token: merge the lowest-ranked neighbours, leftmost first, until none is left.

    A heap entry is one number: rank, start and end of a possible merge, in
    that order of weight.
    """
    n, rank_of = len(piece), ranks.get
    bits = n.bit_length()
    mask = (1 << bits) - 1
    end = list(range(1, n + 1))         # of the part that starts here; 0 once merged into its left neighbour
    before = list(range(-1, n))
    heap = []
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            heap.append((rank << bits | i) << bits | i + 2)
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        stop, start = entry & mask, entry >> bits & mask
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue                    # one of the two parts has changed since
        end[start], end[middle], before[stop] = stop, 0, start
        if stop < n:
            after = end[stop]
            rank = rank_of(piece[start:after])
            if rank is not None:
                heapq.heappush(heap, (rank << bits | start) << bits | after)
        if start:
            left = before[start]
            rank = rank_of(piece[left:stop])
            if rank is not None:
                heapq.heappush(heap, (rank << bits | left) << bits | stop)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class Encoder(dict):
    """Ids by pre-token, worked out when a pre-token is first asked for.

    Once full, the entries become the older generation, and those still in use
    move back as they are asked for.
    """

    def __init__(self, ranks: dict[bytes, int], whole: PerfectHash, pattern: str):
        super().__init__()
        self.ranks, self.whole, self.split, self.older = ranks, whole, regex.compile(pattern).findall, {}

    def __missing__(self, pre_token: str) -> tuple[int, ...]:
        ids = self.older.get(pre_token)
        if ids is None:
            raw = pre_token.encode()
            token = self.whole.get(raw)
            ids = (token,) if token is not None else tuple(merge_bytes(raw, self.ranks))
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[pre_token] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.split(text))), np.int32)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids): the token ids of every text."""
    # A worker process keeps its copy of the broadcast from task to task, and with it the encoder it made.
    sent = docs.sparkSession.sparkContext.broadcast({"ranks": ranks, "whole": vars(PerfectHash(ranks))})

    def run(batches):
        held = sent.value
        if "encoder" not in held:
            whole = PerfectHash.__new__(PerfectHash)
            vars(whole).update(held["whole"])
            held["encoder"] = Encoder(held["ranks"], whole, pattern)
        encoder = held["encoder"]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(text) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))],
                    ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that every row's ids stand for."""
    vocabulary: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        tokens = pa.array(sent.value, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part.column(1)
                sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                # The tokens' bytes lie end to end; only the borders between texts are cut anew.
                spelled = tokens.take(ids.flatten())
                ends = np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy())])
                borders = ends[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
                decoded = pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer(borders), spelled.buffers()[2] or pa.py_buffer(b"")])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decode(encode(read_documents(spark, data_dir), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
