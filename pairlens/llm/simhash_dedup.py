"""Near-duplicates by SimHash, linked through a self-join of binary tries.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles. Two fingerprints link if they differ in at most
``distance`` bits.

Fingerprints within that distance agree on at least one of ``distance + 1``
blocks of bits. For each block in turn, fingerprints are brought together by
it and form binary tries below it, which are traversed against themselves: a
pair of nodes descends into its four pairs of children, differing bits add up,
and a pair beyond the distance is dropped with everything under it. A
fingerprint can only have a fixed number of others within the distance, so
links stay in proportion to distinct fingerprints, however many copies a text
has.

Defined results: a null text counts as empty; texts without words have
fingerprint zero and are linked like any other; repeated rows share a
component; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.texts import id_and_text, map_texts, read_documents, stored
from pairlens.operators.components import component_stars

SEED = 42
BITS = 64


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 4096):
        part = hashes[low:low + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    return map_texts(id_and_text(docs), lambda rows: ((i, simhash(t, shingle_words)) for i, t in rows),
                     "doc_id long, fingerprint long")


def _rotated(values: np.ndarray, left: int) -> np.ndarray:
    if left == 0:
        return values
    return values << np.uint64(left) | values >> np.uint64(BITS - left)


def trie_self_join(keys: np.ndarray, shared: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sorted distinct keys that agree on the top ``shared`` bits and differ in 1 to ``distance`` others.

    A trie node is a range of the sorted keys, a level of the trie a bit. All
    node pairs of a level are handled at once; a pair of single keys is settled
    by counting its differing bits.
    """
    top = keys >> np.uint64(BITS - shared)
    edges = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1], [True]]))
    a0, a1 = edges[:-1], edges[1:]
    pairs = np.stack([a0, a1, a0, a1, np.zeros(len(a0), np.int64)])
    pairs = pairs[:, a1 - a0 > 1]
    left, right = [], []
    for level in range(BITS - 1 - shared, -1, -1):
        if not pairs.shape[1]:
            break
        zeros = np.concatenate([[0], np.cumsum((keys >> np.uint64(level) & np.uint64(1)) == 0)])
        a0, a1, b0, b1, wrong = pairs
        am, bm = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
        same = a0 == b0
        children = np.concatenate([
            np.stack([a0, am, b0, bm, wrong]), np.stack([am, a1, bm, b1, wrong]),
            np.stack([a0, am, bm, b1, wrong + 1]),
            np.stack([am, a1, b0, bm, wrong + 1])[:, ~same]], axis=1)
        a0, a1, b0, b1, wrong = children
        size_a, size_b = a1 - a0, b1 - b0
        alive = (wrong <= distance) & (size_a > 0) & (size_b > 0) & ~((a0 == b0) & (size_a == 1))
        single = alive & (size_a == 1) & (size_b == 1)
        i, j = a0[single], b0[single]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= distance
        left.append(i[near])
        right.append(j[near])
        pairs = children[:, alive & ~single]
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """(src, dst): each pair of distinct fingerprints at most ``distance`` bits apart, once.

    ``prints`` has distinct values in its one column ``fingerprint``.
    """
    cuts = [BITS * k // (distance + 1) for k in range(distance + 2)]
    blocks = list(zip(cuts, cuts[1:]))

    def shared_with_earlier(x: np.ndarray, block: int) -> np.ndarray:
        found = np.zeros(len(x), bool)
        for low, high in blocks[:block]:
            found |= x << np.uint64(low) >> np.uint64(BITS - high + low) == 0
        return found

    def run(batches):
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not held:
            return
        block_of, values = (np.concatenate(c) for c in zip(*held))
        for block, (low, high) in enumerate(blocks):
            keys = np.sort(_rotated(values[block_of == block].view(np.uint64), low))
            if len(keys) < 2:
                continue
            i, j = trie_self_join(keys, high - low, distance)
            src, dst = (_rotated(keys[k], (BITS - low) % BITS) for k in (i, j))
            first = ~shared_with_earlier(src ^ dst, block)
            yield pa.RecordBatch.from_arrays([pa.array(src[first].view(np.int64)), pa.array(dst[first].view(np.int64))],
                                             ["src", "dst"])

    by_block = prints.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", low), BITS - high + low)
                 .alias("bits")) for k, (low, high) in enumerate(blocks)])).alias("at"), "fingerprint")
    return (by_block.repartition(F.col("at.block"), F.col("at.bits")).select("at.block", "fingerprint")
            .mapInArrow(run, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): component_id is the smallest doc_id reachable over links."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    stars = stored(component_stars(links(distinct.select("fingerprint"), distance)), "fingerprint_components")
    roots = (distinct.join(stars, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(roots.join(smallest, "root").select("fingerprint", "component_id"), "named_fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each component, the one with the smallest id, all columns kept.

    A row without an id cannot stand for others and stays. Of rows that share
    the id of a document that stays, one is kept.
    """
    found = stored(near_duplicates(docs, shingle_words, distance), "near_duplicates")
    staying = (found.where("doc_id = component_id").groupBy(F.col("component_id").alias("first_id"))
               .agg(F.count(F.lit(1)).alias("copies")))
    # Only the ids are hashed for the join; texts pass by it unsorted.
    whole = docs.select(F.struct("*").alias("row"))

    def rows(ids: DataFrame) -> DataFrame:
        return whole.join(ids.select("first_id").hint("shuffle_hash"), F.col("row.doc_id") == F.col("first_id"),
                          "left_semi")

    kept = rows(staying.where("copies = 1")).unionByName(whole.where("row.doc_id is null"))
    repeated = staying.where("copies > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows(repeated).groupBy("row.doc_id").agg(F.any_value("row").alias("row")).select("row"))
    return kept.select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate component of every document."""
    return near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
