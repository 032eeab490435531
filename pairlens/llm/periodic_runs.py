"""Periodic run detection: stretches of words that repeat with a fixed period.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, the period is the smallest such, the stretch is at least twice as long
as the period and at least ``MIN_WORDS`` long, and no neighbouring word extends
it. "a b a b a b a b a b a b" is a run of length 12 and period 2.

Equal words at a lag of d words lie on diagonal d. Words are read from left to
right, each one's earlier occurrences add to the match length of their
diagonals, and a diagonal that ends with enough matches gives a run. A run of
period d needs d matches in a row, so long lags are followed by grams of as
many words and only at every such gram's own width: a text that repeats nothing
costs one pass, and one that repeats a single word a million times still costs
no more than its length times its logarithm.

Words are separated by ASCII white space. Defined results: null, empty and
blank texts have no words and no runs; repeated rows each give their result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairlens.llm.texts import id_and_text, map_texts

MIN_WORDS = 12
FIRST_GRAM = 3
BATCH_WORDS = 100_000


def _ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each different pair; -1 for pairs that occur once or have a part of -1."""
    out = np.full(len(left), -1, np.int64)
    usable = np.flatnonzero((left >= 0) & (right >= 0))
    if len(usable):
        keys = left[usable] * (right[usable].max() + 1) + right[usable]
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank = np.cumsum(new) - 1
        rank[np.bincount(rank)[rank] == 1] = -1
        out[usable[order]] = rank
    return out


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    """``ranks`` read ``by`` places further on, -1 beyond the end."""
    return np.concatenate([ranks[by:], np.full(min(by, len(ranks)), -1)])


class Diagonals:
    """Match lengths on the diagonals of one sequence of words, by grams of doubling width."""

    def __init__(self, words: np.ndarray):
        self.words = words
        pairs = _ranks(words, _shifted(words, 1))
        self.width, self.grams = [], []
        width, grams = FIRST_GRAM, _ranks(pairs, _shifted(words, 2))
        while (grams >= 0).any():
            self.width.append(width)
            self.grams.append(grams)
            grams, width = _ranks(grams, _shifted(grams, width)), 2 * width

    def _equal(self, ranks: np.ndarray, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
        inside = (at - lag >= 0) & (at < len(ranks))
        here = ranks[np.where(inside, at, 0)]
        return inside & (here >= 0) & (here == ranks[np.where(inside, at - lag, 0)])

    def occurrences(self, level: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """(place, lag) of every earlier occurrence, ``low`` to ``high - 1`` words back, of each
        gram that starts at a multiple of its width."""
        grams, width = self.grams[level], self.width[level]
        places = np.flatnonzero(grams >= 0)
        stride = len(grams) + high
        ordered = np.sort(grams[places] * stride + places)
        whole = places[places % width == 0]
        keys = grams[whole] * stride + whole
        first = np.searchsorted(ordered, keys - high + 1)
        times = np.searchsorted(ordered, keys - low, "right") - first
        # An earlier gram's places end where this gram's begin.
        first_own = np.searchsorted(ordered, grams[whole] * stride)
        times -= np.maximum(first_own - first, 0)
        first = np.maximum(first, first_own)
        times = np.maximum(times, 0)
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = np.repeat(whole, times)
        return place, place - ordered[entry] % stride

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(lag, start, end) of the stretches long enough for a run, each as far as it goes."""
        low = 1
        for level, width in enumerate(self.width):
            # A stretch of 2 * width - 1 matches holds a whole gram at a multiple of its width.
            high = 4 * width - 1
            place, lag = self.occurrences(level, low, high)
            low = high
            if not len(place):
                continue
            order = np.lexsort((place, lag))
            place, lag = place[order], lag[order]
            goes_on = (lag[1:] == lag[:-1]) & (place[1:] == place[:-1] + width)
            begins, ends = np.concatenate([[True], ~goes_on]), np.concatenate([~goes_on, [True]])
            lag, start, end = lag[begins], place[begins], place[ends] + width
            steps = [(w, g) for w, g in zip(self.width[:level], self.grams[:level])][::-1]
            for size, ranks in steps + [(1, self.words)] * (FIRST_GRAM - 1):
                start = np.where(self._equal(ranks, start - size, lag) & (start >= size), start - size, start)
                end = np.where(self._equal(ranks, end, lag), end + size, end)
            enough = end - start >= np.maximum(MIN_WORDS - lag, lag)
            yield lag[enough], start[enough], end[enough]

    def runs(self) -> np.ndarray:
        """Rows (start, length, period), by start and then period."""
        found = [np.stack([start - lag, end - start + lag, lag], axis=1) for lag, start, end in self.matches()]
        if not found:
            return np.empty((0, 3), np.int64)
        rows = np.concatenate(found)
        if not len(rows):
            return rows
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        # A stretch also has the multiples of its period; the smallest stands first.
        first = np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
        rows = rows[first]
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts in a row as numbers, each text followed by a number of its own.

    No run crosses such a number: it would have to match itself.
    """
    flat = pa.array(list(chain.from_iterable(texts)), pa.large_binary()).dictionary_encode()
    ids = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum([len(words) for words in texts])
    return np.insert(ids, ends, len(flat.dictionary) + np.arange(len(texts)))


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _results(ids: list[int], texts: list[list[bytes]]) -> Iterator[tuple]:
    runs = Diagonals(numbered(texts)).runs()
    starts = np.cumsum([0] + [len(words) + 1 for words in texts])
    bounds = np.searchsorted(runs[:, 0], starts)
    for k, (doc_id, words) in enumerate(zip(ids, texts)):
        own = runs[bounds[k]:bounds[k + 1]] - [starts[k], 0, 0]
        kept = collapsed(words, own) if len(own) else words
        yield (doc_id, [dict(zip(("start", "length", "period"), run)) for run in own.tolist()],
               b" ".join(kept).decode("utf-8", "surrogatepass"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) of every text.

    ``runs`` holds (start, length, period) in words, by start and then period.
    ``collapsed`` is the text with each run cut to its first period, words
    joined by one space.
    """
    def rows(texts: Iterator[tuple[int, str]]) -> Iterator[tuple]:
        ids, held, size = [], [], 0
        for doc_id, text in texts:
            ids.append(doc_id)
            held.append(text.encode("utf-8", "surrogatepass").split())
            size += len(held[-1])
            if size >= BATCH_WORDS:
                yield from _results(ids, held)
                ids, held, size = [], [], 0
        if ids:
            yield from _results(ids, held)

    return map_texts(id_and_text(docs, id_col, text_col), rows,
                     "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
