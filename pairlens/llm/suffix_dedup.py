"""Suffix-array dedup: every long string that an earlier document holds is cut out.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Common prefixes of suffixes tell which strings
repeat. They are derived from a Burrows-Wheeler transform: intervals of suffixes
with a common prefix are extended backwards, a letter at a time and breadth
first, so that common prefixes come out by increasing value; the search stops
at ``length``, and suffixes not told apart by then share a string that long.

No single transform could hold a large corpus, so equal strings are first
brought together. Of the ``ANCHOR``-byte strings inside a window of ``length``
bytes, the one with the smallest hash is the window's anchor; equal windows
have equal anchors. Consecutive windows with one anchor form a segment. Copies
of a whole text are set aside first: the text is looked at once, for the smallest
id that holds it. Only anchors found in two texts or more matter, and equal
segments under one anchor are indexed once, again with their smallest id. An
anchor with a single such segment has no others to compare it with.

Where a passage was pasted into many texts, its borders give one anchor as many
segments as there are texts. Segments under an anchor that holds more than an
index block are first cut into pieces of ``PIECE`` neighbouring windows, brought
together by the bytes that all windows of a piece share. Pieces in one group
differ in the few bytes around that, and equal ones are indexed once, so a group
stays small however many texts there are. A segment that repeats a few words over
and over gives each different piece once, with all its places. Every repeat is
found by the same index, in segments or in pieces of them.

Defined results: a null text counts as empty; texts shorter than ``length``
lose nothing; matches never cross documents; rows with one id never cut each
other, so repeated rows are treated alike; a row without an id ranks after all
others.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pairlens.llm.texts import free_shuffles, id_and_text, read_documents, stored, stored_by

LENGTH = 50
ANCHOR = 20
PIECE = 4                               # windows
SEPARATOR = 255                         # occurs in no UTF-8 text and sorts last
INDEX_BYTES = 250_000                   # small enough to stay in a processor's cache
NAMELESS = (1 << 63) - 1


def string_hashes(raw: bytes, size: int = ANCHOR) -> np.ndarray:
    """A hash of the ``size``-byte string at each place of a text that is no shorter."""
    factor, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
    powers, width = {1: np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)}, 1
    while width * 2 <= size:
        part = powers[width]
        mixed = part[:-width] * factor
        mixed ^= mixed >> shift
        powers[2 * width] = mixed * factor + part[width:]
        width *= 2
    hashed, done = powers[width], width
    for part in sorted(powers, reverse=True):
        if part <= size - done:
            count = len(raw) - done - part + 1
            hashed = (hashed[:count] * factor) + powers[part][done:done + count]
            done += part
    hashed = hashed * factor
    hashed ^= hashed >> shift
    return hashed * factor


def anchors(raw: bytes, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, start) of each run of windows with one anchor; a run ends where the next starts."""
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed = string_hashes(raw, size)
    windows, least, width = length - size + 1, hashed, 1
    while width * 2 <= windows:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < windows:
        rest = windows - width
        least = np.minimum(least[:-rest], least[rest:])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts], starts


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first 64 bytes, and for each place in that order the first 8 bytes."""
    padded = np.concatenate([text, np.full(8, SEPARATOR, np.uint8)]).tobytes()
    first = np.empty(len(text), np.uint64)
    for k in range(8):
        first[k::8] = np.frombuffer(padded, ">u8", (len(text) - k + 7) // 8, k)
    order = np.argsort(first)
    keys = first[order]
    rank = np.empty(len(text), np.int64)
    rank[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
    bits = len(text).bit_length()
    for known in (8, 16, 32):
        after = np.zeros(len(text), np.int64)
        after[:-known] = rank[known:] + 1
        if 3 * bits < 64:               # sorting values with their places inside is faster than argsort
            both = np.sort((rank << bits | after) << bits | np.arange(len(text)))
            order, keys = both & (1 << bits) - 1, both >> bits
        else:
            both = rank << 32 | after
            order = np.argsort(both)
            keys = both[order]
        rank[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
    return order, first[order]


def repeat_groups(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and where in it a suffix no longer shares ``length`` bytes with the one before.

    ``length`` is 9 to 64. Strings with a separator are never extended, so
    suffixes within ``length`` bytes of one are in no meaningful group.
    """
    order, first = suffix_order(text)
    n = len(text)
    transform = text[order - 1]
    by_letter = np.argsort(transform, kind="stable")
    back = np.empty(n, np.int64)        # place of the suffix one byte longer
    back[by_letter] = np.arange(n)
    same = transform[by_letter[1:]] == transform[by_letter[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_letter[:-1][same]] = by_letter[1:][same]
    previous[by_letter[1:][same]] = by_letter[:-1][same]
    differs = np.ones(n + 1, bool)
    differs[1:n] = first[1:] != first[:-1]
    edges = np.flatnonzero(differs)
    low, high = edges[:-1], edges[1:]
    for _ in range(8, length):
        sizes = high - low
        if not len(sizes):
            break
        within = np.repeat(np.arange(len(low)), sizes)
        places = np.arange(len(within)) + (low - np.cumsum(sizes) + sizes)[within]
        letters = transform[places] != SEPARATOR
        places, within = places[letters], within[letters]
        # An extension runs from the first to the last occurrence of its letter in the interval.
        new_low = np.sort(back[places[previous[places] < low[within]]])
        new_high = np.sort(back[places[following[places] >= high[within]]]) + 1
        fresh = ~differs[new_high]
        low, high = new_low[fresh], new_high[fresh]
        differs[high] = True
    return order, differs[:n]


def earlier_owners(segments: list[bytes], owners: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """Per segment, the windows that some segment with a smaller owner holds too, as rows of (from, to)."""
    text = np.frombuffer(b"".join(s + b"\xff" for s in segments), np.uint8)
    sizes = np.array([len(s) + 1 for s in segments])
    starts = np.cumsum(sizes) - sizes
    order, begins = repeat_groups(text, length)
    of = np.repeat(np.arange(len(segments)), sizes)
    window = np.arange(len(text)) - starts[of] <= sizes[of] - 1 - length
    owner = np.where(window, owners[of], NAMELESS)
    groups = np.flatnonzero(begins)
    least = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(np.append(groups, len(text))))
    earlier = np.zeros(len(text) + 1, np.int8)
    earlier[order] = least < owner[order]
    earlier[:-1] &= window
    turns = np.flatnonzero(np.diff(earlier, prepend=0)).reshape(-1, 2)
    at = of[turns[:, 0]]
    return np.split(turns - starts[at][:, None], np.searchsorted(at, np.arange(1, len(segments))))


def _index(batches):
    """Segments sorted by anchor, to the windows of each that an earlier document holds."""

    def settle(rows):
        anchor, content, segments, owner = zip(*rows)
        cuts = [c.ravel() for c in earlier_owners(segments, np.array(owner))]
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(owner, pa.int64()),
             pa.array(cuts, pa.list_(pa.int32()))], ["anchor", "content", "first_owner", "cuts"])

    rows = (row for batch in _small_batches(batches, 1024) for row in zip(*(c.to_pylist() for c in batch.columns)))
    held, size = [], 0
    for _, group in groupby(rows, key=itemgetter(0)):
        group = list(group)
        held += group
        size += sum(len(row[2]) for row in group)
        if size >= INDEX_BYTES:
            yield settle(held)
            held, size = [], 0
    if held:
        yield settle(held)


def _removed(raw: bytes, cuts: list[dict] | None) -> tuple[int, int, str]:
    """(bytes removed, maximal removed runs, digest of the rest)."""
    spans, digest, at, removed = 0, hashlib.sha256(), 0, 0
    last = -1
    for start, end in sorted((c["start"], c["end"]) for c in cuts or ()):
        if start > last:
            spans += 1
            digest.update(raw[at:start])
        removed += max(0, end - max(start, last))
        last = at = max(last, end)
    digest.update(raw[at:])
    return removed, spans, digest.hexdigest()


def _small_batches(batches, rows: int = 256):
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _anchor_rows(batches):
    """(anchor, key) of every text's runs, each anchor once."""
    for batch in _small_batches(batches):
        found = [np.unique(anchors(text.encode("utf-8", "surrogatepass"))[0]) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)),
             pa.array(np.repeat(batch.column(0).to_numpy(), [len(a) for a in found]))], ["anchor", "key"])


def _shared_rows(batches):
    """Of (anchor, key) rows in order of anchor, those whose anchor some other key has too.

    Equal rows give one if they are neighbours.
    """
    anchor, key, paired = np.zeros(0, np.int64), np.zeros(0, np.int64), False

    def rows(keep):
        return pa.RecordBatch.from_arrays([pa.array(anchor[keep]), pa.array(key[keep])], ["anchor", "key"])

    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
        key = np.concatenate([key, batch.column(1).to_numpy()])
        fresh = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1])])
        anchor, key = anchor[fresh], key[fresh]
        same = anchor[1:] == anchor[:-1]
        before = np.concatenate([[paired], same])
        yield rows(np.flatnonzero(before[:-1] | same))
        # The last row waits for its successor.
        anchor, key, paired = anchor[-1:], key[-1:], bool(before[-1])
    if paired:
        yield rows(slice(None))


def _runs(batches):
    """Where each text's segments under a shared anchor lie, and a digest of each."""
    for batch in _small_batches(batches):
        parts, contents = [], []
        for key, owner, text, shared in zip(*(column.to_pylist() for column in batch.columns)):
            raw = text.encode("utf-8", "surrogatepass")
            anchor, start = anchors(raw)
            end = np.append(start[1:], len(raw) - LENGTH + 1) + LENGTH - 1
            hit = np.isin(anchor.view(np.int64), np.array(shared, np.int64))
            anchor, start, end = anchor.view(np.int64)[hit], start[hit], end[hit]
            parts.append((np.full(len(start), key), np.full(len(start), owner), anchor, start, end - start))
            contents += [xxh3_64_intdigest(raw[i:j]) for i, j in zip(start.tolist(), end.tolist())]
        columns = [np.concatenate(column) for column in zip(*parts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                [*columns, np.array(contents, np.uint64).view(np.int64)],
                [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.int64()])],
            ["key", "owner", "anchor", "start", "size", "content"])


def _segments(batches):
    """Cut the listed segments out of each text."""
    for batch in _small_batches(batches):
        rows = []
        for text, wanted in zip(*(column.to_pylist() for column in batch.columns)):
            raw = text.encode("utf-8", "surrogatepass")
            rows += [(w["anchor"], w["content"], raw[w["start"]:w["start"] + w["size"]], w["first_owner"])
                     for w in wanted]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
            ["anchor", "content", "segment", "first_owner"])


def pieces(anchor: int, segment: bytes) -> list[tuple[int, int, int]]:
    """(first window, windows, group) of each piece of a segment under an anchor.

    A window's place is told by its first occurrence of the anchor, so equal
    windows lie in pieces of one group, wherever their segments start.
    """
    held = np.flatnonzero(string_hashes(segment).view(np.int64) == anchor)
    windows = np.arange(len(segment) - LENGTH + 1)
    at = held[np.searchsorted(held, windows)]
    part = (at - windows) // PIECE
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    sizes = np.diff(first, append=len(windows))
    shared = (at - PIECE * part)[first]
    return [(start, size, xxh3_64_intdigest(segment[common:common + LENGTH - PIECE + 1], part) - (1 << 63))
            for start, size, common, part in zip(first.tolist(), sizes.tolist(), shared.tolist(), part[first].tolist())]


def _pieces(batches):
    """The different pieces of each text's listed segments, with a digest and all places of each."""

    def different(anchor, segment):
        places = defaultdict(list)
        for at, size, group in pieces(anchor, segment):
            places[group, segment[at:at + size + LENGTH - 1]].append(at)
        return places.items()

    rows = ((anchor, content, owner, places, group, xxh3_64_intdigest(piece) - (1 << 63), piece)
            for batch in _segments(batches)
            for anchor, content, segment, owner in zip(*(column.to_pylist() for column in batch.columns))
            for (group, piece), places in different(anchor, segment))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.binary())
    for part in batched(rows, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), kinds)],
                                         ["anchor", "content", "first_owner", "at", "group", "piece", "text"])


def _located(segments: DataFrame) -> DataFrame:
    """(key, wanted): per text, the segments to cut out of it."""
    return segments.groupBy("key").agg(
        F.collect_list(F.struct("anchor", "content", "start", "size", "first_owner")).alias("wanted"))


def _indexed(segments: DataFrame) -> DataFrame:
    """The windows of each segment (anchor, content, segment, first_owner) that an earlier document holds."""
    return (segments.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_index, "anchor long, content long, first_owner long, cuts array<int>"))


def compare_pieces(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """What ``_indexed`` gives for these segments, from an index of their pieces."""
    cut = stored(texts.join(_located(segments).hint("shuffle_hash"), "key").select("text", "wanted").mapInArrow(
        _pieces, "anchor long, content long, first_owner long, at array<int>, group long, piece long, text binary"), "pieces")
    different = cut.groupBy("group", "piece").agg(F.any_value("text").alias("text"), F.min("first_owner").alias("first_owner"))
    found = stored(_indexed(different.select(F.col("group").alias("anchor"), F.col("piece").alias("content"), "text", "first_owner")),
                   "piece_index").select(F.col("anchor").alias("group"), F.col("content").alias("piece"),
                                         F.col("first_owner").alias("least"), F.col("cuts").alias("inside"))
    every = F.array(F.lit(0), F.octet_length("text") - LENGTH + 1)
    cuts = (cut.join(found, ["group", "piece"]).where((F.col("first_owner") > F.col("least")) | (F.size("inside") > 0))
            .withColumn("inside", F.when(F.col("first_owner") > F.col("least"), every).otherwise(F.col("inside")))
            .select("anchor", "content", F.flatten(F.transform(
                "at", lambda at: F.transform("inside", lambda place: place + at))).alias("places"))
            # Pieces don't overlap, so in order each start still stands before its end.
            .groupBy("anchor", "content").agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("cuts")))
    return (segments.select("anchor", "content", "first_owner").join(cuts, ["anchor", "content"], "left")
            .withColumn("cuts", F.coalesce("cuts", F.array().cast("array<int>"))))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(key, owner, text): every text once, with the smallest id that holds it; stored, so that keys last.

    Each later step joins something small to the texts by key, so they are dealt out by it once.
    """
    return stored_by(docs.groupBy("text").agg(F.min("doc_id").alias("owner"))
                     .select(F.monotonically_increasing_id().alias("key"), "owner", "text"), "key", "distinct_texts")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(key, cuts): per text that loses bytes, the (start, end) ranges to cut, in bytes, overlapping ones included.

    ``texts`` has (key, owner, text), as ``distinct_texts`` gives them.
    """
    spark = texts.sparkSession
    shared = stored(texts.select("key", "text").mapInArrow(_anchor_rows, "anchor long, key long")
                    .repartition("anchor").sortWithinPartitions("anchor")
                    .mapInArrow(_shared_rows, "anchor long, key long")
                    .groupBy("key").agg(F.collect_list("anchor").alias("shared")), "shared_anchors")
    free_shuffles(spark)
    runs = stored(texts.join(shared.hint("shuffle_hash"), "key").select("key", "owner", "text", "shared").mapInArrow(
        _runs, "key long, owner long, anchor long, start int, size int, content long"), "shared_runs")
    free_shuffles(spark)
    # One row per segment, with a place to read it from. Both parts of the place are of one row, as neither is null.
    under_anchor = Window.partitionBy("anchor")
    segments = stored(runs.groupBy("anchor", "content").agg(
        F.min("owner").alias("first_owner"), F.first("key").alias("key"), F.first("start").alias("start"),
        F.first("size").alias("size"))
        .withColumn("compared", F.count("*").over(under_anchor) > 1)
        .withColumn("crowded", F.col("compared") & (F.sum("size").over(under_anchor) > INDEX_BYTES)), "segments")
    free_shuffles(spark)
    wanted = _located(segments.where("compared and not crowded"))
    indexed = stored(_indexed(texts.join(wanted.hint("shuffle_hash"), "key").select("text", "wanted").mapInArrow(
        _segments, "anchor long, content long, segment binary, first_owner long")), "segment_index")
    free_shuffles(spark)
    crowded = segments.where("crowded")
    if not crowded.isEmpty():
        indexed = indexed.union(stored(compare_pieces(texts, crowded), "compared_pieces"))
        free_shuffles(spark)
    alone = segments.where("not compared").select("anchor", "content", "first_owner",
                                                  F.array().cast("array<int>").alias("cuts"))
    later = F.col("owner") > F.col("first_owner")
    windows = F.when(later, F.array(F.struct(
        F.lit(0).alias("low"), (F.col("size") - LENGTH + 1).alias("high")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("cuts") - 2, F.lit(2)),
                    lambda k: F.struct(F.get("cuts", k).alias("low"), F.get("cuts", k + 1).alias("high"))))
    return (runs.join(indexed.union(alone), ["anchor", "content"])
            .where(later | (F.size("cuts") > 0))
            .select("key", "start", F.explode(windows).alias("w"))
            .groupBy("key").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("w.low")).alias("start"),
                (F.col("start") + F.col("w.high") + LENGTH - 1).alias("end"))).alias("cuts")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document."""
    spark = docs.sparkSession
    rows = id_and_text(docs).select(F.coalesce("doc_id", F.lit(NAMELESS)).alias("doc_id"), "text")
    texts = distinct_texts(rows)
    free_shuffles(spark)
    cuts = stored(repeated_spans(texts), "repeated_spans")
    free_shuffles(spark)

    def cut(batches):
        for batch in _small_batches(batches):
            done = [(owner, hashlib.sha256(raw).hexdigest(), *_removed(raw, spans)) for owner, raw, spans in (
                (owner, text.encode("utf-8", "surrogatepass"), spans)
                for owner, text, spans in zip(*(column.to_pylist() for column in batch.columns)))]
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*done), (
                        pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                    ["owner", "sha256", "n_removed", "n_spans", "kept_sha256"])

    per_text = stored(texts.join(cuts.hint("shuffle_hash"), "key", "left").select("owner", "text", "cuts").mapInArrow(
        cut, "owner long, sha256 string, n_removed long, n_spans long, kept_sha256 string"), "cut_texts")
    free_shuffles(spark)
    # A later copy of a whole text loses all of it, if it is long enough to hold a window.
    copy = (F.col("doc_id") > F.col("owner")) & (F.col("n_bytes") >= LENGTH)
    return (rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2("text", 256).alias("sha256"))
            .join(per_text, "sha256")
            .select(F.nullif("doc_id", F.lit(NAMELESS)).alias("doc_id"), "n_bytes",
                    F.when(copy, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
                    F.when(copy, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("n_spans"),
                    F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256")))


def document_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to strings that earlier documents hold."""
    return remove_repeats(read_documents(spark, data_dir))
