"""Benchmark decontamination: q-gram filtering with verification by banded alignment.

A passage counts as leaked if a document holds it with at most a given share of
its bytes inserted, deleted or replaced. By the q-gram lemma such a copy shares
a least number of q-grams with the passage, and all of them lie within a band
of neighbouring diagonals (position in the text minus position in the passage).
Shared q-grams are counted per band, bands overlap so that every copy lies in
one as a whole, and only bands that reach the least number are aligned.

Passages are a stated query set: they are read in blocks of bounded size, each
sent to the tasks once, and every document is searched for every block.

Letters are compared in lower case. Defined results: null or empty
texts hold no passage; passages shorter than a q-gram, or null, are never
found; repeated passages are each reported; repeated rows are each searched;
a passage found several times in a document gives a row for each place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.llm.texts import id_and_text, map_texts, read_documents, stored
from pairlens.sources.tables import table_path

Q = 8
SEPARATOR = b"\xff"                     # occurs in no UTF-8 text
CHUNK_BYTES = 4_000_000
BLOCK_BYTES = 2_000_000
NO_MATCH = 1 << 20
# A q-gram that a block of passages holds more often, such as a run of blanks, says little.
FREQUENT = 1_000
SHARED_AT_ONCE = 4_000_000


def _grams(raw: bytes) -> np.ndarray:
    """The q-gram starting at each byte, as one number."""
    n = len(raw) - Q + 1
    grams = np.empty(max(n, 0), np.uint64)
    for k in range(min(Q, max(n, 0))):
        grams[k::Q] = np.frombuffer(raw, "<u8", (n - k + Q - 1) // Q, k)
    return grams


def _slot(grams: np.ndarray) -> np.ndarray:
    return grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)


@dataclass
class Passages:
    """A block of passages, indexed by q-gram."""

    ids: list[int]
    raw: list[bytes]
    max_edit_share: float

    def __post_init__(self):
        sizes = np.array([len(r) for r in self.raw])
        self.budget = np.minimum((self.max_edit_share * sizes).astype(np.int64), (sizes - Q) // Q)
        self.width = self.budget + 1
        self.least = sizes - Q + 1 - Q * self.budget
        grams = [_grams(r) for r in self.raw]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        every = every[order]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        at = np.concatenate([np.arange(len(g)) for g in grams])[order]
        telling = self._telling(every, item)
        self.item, self.at = item[telling], at[telling]
        self.grams, self.first, self.times = np.unique(every[telling], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[_slot(self.grams)] = True

    def _telling(self, grams: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which places of the sorted q-grams to index.

        The most frequent ones are left out, up to half of those a copy must
        share, and the least number falls by as many: a copy that shares n of all
        places shares at least n less the places left out.
        """
        times = np.unique(grams, return_inverse=True, return_counts=True)
        times = times[2][times[1]]
        order = np.lexsort((-times, item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        out = order[(times[order] > FREQUENT) & (rank < self.least[item[order]] // 2)]
        self.least = self.least - np.bincount(item[out], minlength=len(self.least))
        telling = np.ones(len(grams), bool)
        telling[out] = False
        return telling

    def candidates(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, lowest diagonal) of each band that shares enough q-grams with the text.

        Shared q-grams are listed a bounded number at a time. Places in the text
        only grow, so bands that no later place can reach are settled and go.
        """
        places = np.flatnonzero(self.maybe[_slot(grams)])
        found = np.searchsorted(self.grams, grams[places])
        found[found == len(self.grams)] = 0
        real = self.grams[found] == grams[places]
        places, found = places[real], found[real]
        listed = np.cumsum(self.times[found])
        enough, bands, counts = [], np.empty(0, np.int64), np.empty(0, np.int64)
        start = 0
        while start < len(places):
            before = listed[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(listed, before + SHARED_AT_ONCE, "right")))
            new, times = self._bands(places[start:stop], found[start:stop])
            bands, back = np.unique(np.concatenate([bands, new]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, times])).astype(np.int64)
            start = stop
            # A band that later places reach has at least this number.
            reached = places[start] // self.width[bands >> 40] if start < len(places) else np.int64(1) << 40
            both, total = self._joined(bands, counts)
            enough.append(both[total >= self.least[both >> 40]])
            open_still = (bands & (1 << 40) - 1) >= reached - 2
            bands, counts = bands[open_still], counts[open_still]
        found = np.unique(np.concatenate([np.empty(0, np.int64), *enough]))
        item = found >> 40
        return item, (found & (1 << 40) - 1) * self.width[item] - self.longest

    def _bands(self, places: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage << 40 | band, shared q-grams) for some places and the indexed q-gram at each."""
        times = self.times[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        # Diagonals start at minus the longest passage; shifted, they are never negative.
        band = (np.repeat(places, times) - self.at[entry] + self.longest) // self.width[item]
        return np.unique(item << 40 | band, return_counts=True)

    @staticmethod
    def _joined(bands: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each band together with the one after it, so that every copy lies in one as a whole."""
        both = np.unique(np.concatenate([bands, bands - (bands & (1 << 40) - 1 > 0)]))
        total = np.zeros(len(both), np.int64)
        total[np.searchsorted(both, bands)] += counts
        after = np.searchsorted(both, bands - 1)
        joined = (after < len(both)) & (both[np.minimum(after, len(both) - 1)] == bands - 1)
        np.add.at(total, after[joined], counts[joined])
        return both, total

    @property
    def longest(self) -> int:
        return max(map(len, self.raw))


def align(patterns: list[bytes], text: np.ndarray, low: np.ndarray, width: np.ndarray,
          anchored: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(edits, end in the text) of the best alignment of each pattern within its band of diagonals.

    ``low`` is each band's lowest diagonal, ``width`` its number of diagonals.
    An alignment may start anywhere in the band, or, if ``anchored``, at text
    position ``low + width // 2`` only. All patterns advance together, a row a
    step.
    """
    count, cells = len(patterns), int(width.max()) + 1
    sizes = np.array([len(p) for p in patterns])
    letters = np.full((count, sizes.max()), 255, np.uint8)
    for row, pattern in zip(letters, patterns):
        row[:len(pattern)] = np.frombuffer(pattern, np.uint8)
    steps = np.arange(cells)
    outside = steps >= width[:, None]
    cost = np.abs(steps - (width // 2)[:, None]) if anchored else np.zeros((count, cells), np.int64)
    cost = np.where(outside | (anchored & (steps < (width // 2)[:, None])), NO_MATCH, cost)
    edits, ends = np.full(count, NO_MATCH), np.zeros(count, np.int64)
    for i in range(sizes.max()):
        at = low[:, None] + steps + i
        inside = (at >= 0) & (at < len(text))
        letter = np.where(inside, text[np.clip(at, 0, len(text) - 1)], 254)
        replaced = cost + (letter != letters[:, i:i + 1])
        skipped = np.concatenate([cost[:, 1:], np.full((count, 1), NO_MATCH)], axis=1) + 1
        cost = np.where(outside, NO_MATCH, np.minimum(replaced, skipped))
        cost = np.minimum.accumulate(cost - steps, axis=1) + steps
        done = np.flatnonzero(sizes == i + 1)
        if len(done):
            best = cost[done].argmin(axis=1)
            edits[done], ends[done] = cost[done, best], low[done] + best + i + 1
    return edits, ends


def search(raws: list[bytes], passages: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, passage, start, end, edits) for every leaked passage, positions in bytes."""
    joined = SEPARATOR.join(raws)
    if len(joined) < Q:
        return
    starts = np.cumsum([0] + [len(r) + 1 for r in raws])
    item, low = passages.candidates(_grams(joined))
    text = np.frombuffer(joined, np.uint8)
    found = []
    for part in range(0, len(item), 2048):
        i, d = item[part:part + 2048], low[part:part + 2048]
        budget = passages.budget[i]
        edits, ends = align([passages.raw[k] for k in i], text, d, 2 * budget + 2)
        good = edits <= budget
        i, edits, ends, budget = i[good], edits[good], ends[good], budget[good]
        if not len(i):
            continue
        # From the end backwards, the same alignment gives the start.
        _, back = align([passages.raw[k][::-1] for k in i], text[::-1], len(text) - ends - budget - 1,
                        2 * budget + 3, anchored=True)
        found += zip(np.searchsorted(starts, ends - 1, "right") - 1, i, len(text) - back, ends, edits)
    last = None
    for doc, i, start, end, edit in sorted((d, i, s, e, n) for d, i, s, e, n in found):
        start, end = max(start, starts[doc]), min(end, starts[doc + 1] - 1)
        if last and last[:2] == (doc, i) and start < last[3]:
            last = min(last, (doc, i, start, end, edit), key=lambda m: m[4])
            continue
        if last:
            yield last[0], last[1], last[2] - starts[last[0]], last[3] - starts[last[0]], last[4]
        last = (doc, i, start, end, edit)
    if last:
        yield last[0], last[1], last[2] - starts[last[0]], last[3] - starts[last[0]], last[4]


def _folded(text: str) -> bytes:
    """The text in lower case, each letter staying one code point."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(low if len(low := letter.lower()) == 1 else letter for letter in text)
    return lower.encode("utf-8", "surrogatepass")


def _chunks(rows: Iterator[tuple[int, str]]) -> Iterator[list[tuple[int, bytes]]]:
    held, size = [], 0
    for doc_id, text in rows:
        held.append((doc_id, _folded(text)))
        size += len(held[-1][1])
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def passage_blocks(items: DataFrame, max_edit_share: float) -> Iterator[Passages]:
    """The passages (item_id, text) in blocks of at most ``BLOCK_BYTES`` and one passage."""
    ids, raw, size = [], [], 0
    usable = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(F.octet_length("text") >= Q)
    for item_id, text in usable.toLocalIterator():
        ids.append(item_id)
        raw.append(_folded(text))
        size += len(raw[-1])
        if size >= BLOCK_BYTES:
            yield Passages(ids, raw, max_edit_share)
            ids, raw, size = [], [], 0
    if ids:
        yield Passages(ids, raw, max_edit_share)


def find_leaks(docs: DataFrame, items: DataFrame, max_edit_share: float = 0.08) -> DataFrame:
    """(doc_id, item_id, start, end, edits) of every benchmark passage in the documents, in code points."""
    schema = "doc_id long, item_id long, start long, end long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for passages in passage_blocks(items, max_edit_share):

        def rows(texts, passages=passages):
            for chunk in _chunks(texts):
                for doc, item, start, end, edits in search([raw for _, raw in chunk], passages):
                    doc_id, raw = chunk[doc]
                    before = len(raw[:start].decode("utf-8", "ignore"))
                    inside = len(raw[start:end].decode("utf-8", "ignore"))
                    yield doc_id, passages.ids[item], before, before + inside, int(edits)

        found = found.unionByName(stored(map_texts(id_and_text(docs), rows, schema), "benchmark_leaks"))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, max_edit_share: float = 0.08) -> DataFrame:
    """The documents that hold no benchmark passage, all columns kept.

    Texts are judged where they lie, so nothing is shuffled. With several blocks
    of passages, what one leaves is written for the next, so tasks hold one block.
    """
    for number, passages in enumerate(passage_blocks(items, max_edit_share)):
        if number:
            docs = stored(docs, "clean_documents")

        def run(batches, passages=passages):
            for batch in batches:
                texts = batch.column("text")
                clean = np.ones(batch.num_rows, bool)
                for chunk in _chunks((i, t or "") for i, t in enumerate(texts.to_pylist())):
                    for doc, *_ in search([raw for _, raw in chunk], passages):
                        clean[chunk[doc][0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark passage."""
    return find_leaks(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
