"""Jaro, Jaro-Winkler and Damerau-Levenshtein over whole columns of value pairs.

The measures are those of ``strings``, worked out for thousands of pairs at
once: every step is one numpy operation over a block of pairs of similar
length. A character's matches in the other value are the bits of one 64-bit
number, so pairs with a longer value go through ``strings`` one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pairlens.functions import strings

LONGEST = 63          # code points that fit the bits of a number
BLOCK = 4096          # pairs worked on at once, few enough for the processor's cache
LOW_BITS = (np.uint64(1) << np.arange(LONGEST + 1, dtype=np.uint64)) - np.uint64(1)


def _codes(values: np.ndarray, width: int) -> np.ndarray:
    """Code points, one row per value, zeros behind its end."""
    return np.array(values, dtype=f"U{width}").view(np.uint32).reshape(len(values), width)


def _jaro(a: np.ndarray, la: np.ndarray, b: np.ndarray, lb: np.ndarray) -> np.ndarray:
    window = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
    equal = np.zeros((a.shape[1], len(a), 8), np.uint8)
    for i in range(a.shape[1]):
        bits = np.packbits(b == a[:, i:i + 1], axis=1, bitorder="little")
        equal[i, :, :bits.shape[1]] = bits
    equal = equal.view("<u8")[:, :, 0]
    used, matched = np.zeros(len(a), np.uint64), np.zeros((a.shape[1], len(a)), bool)
    for i in range(a.shape[1]):
        reach = LOW_BITS[np.minimum(i + window + 1, lb)] & ~LOW_BITS[np.clip(i - window, 0, lb)]
        free = np.where(i < la, equal[i] & reach & ~used, np.uint64(0))
        first = free & (~free + np.uint64(1))
        used |= first
        matched[i] = first != 0
    out_of_order = np.zeros(len(a), np.int64)
    for i in range(a.shape[1]):
        first = np.where(matched[i], used & (~used + np.uint64(1)), np.uint64(0))
        used ^= first
        out_of_order += matched[i] & (equal[i] & first == 0)
    m = matched.sum(axis=0)
    some = np.maximum(m, 1)
    score = (m / np.maximum(la, 1) + m / np.maximum(lb, 1) + (m - out_of_order // 2) / some) / 3.0
    return np.where(m > 0, score, 0.0)


def _jaro_winkler(a: np.ndarray, la: np.ndarray, b: np.ndarray, lb: np.ndarray) -> np.ndarray:
    score = _jaro(a, la, b, lb)
    prefix, alike = np.zeros(len(a), np.int64), np.ones(len(a), bool)
    for i in range(min(4, a.shape[1])):
        alike &= (a[:, i] == b[:, i]) & (i < la) & (i < lb)
        prefix += alike
    return np.where(score > 0.7, score + 0.1 * prefix * (1.0 - score), score)


def _damerau_levenshtein(a: np.ndarray, la: np.ndarray, b: np.ndarray, lb: np.ndarray) -> np.ndarray:
    n, width = a.shape
    a, b, rows = np.ascontiguousarray(a.T), np.ascontiguousarray(b.T), np.arange(n)
    # cost[i + 1, j + 1] turns the first i characters of a into the first j of b.
    cost = np.full((width + 2, width + 2, n), 2 * width, np.int16)
    cost[1:, 1] = cost[1, 1:] = np.arange(width + 1, dtype=np.int16)[:, None]
    flat = cost.reshape(-1)
    row_of = np.zeros((width, n), np.int64)     # last earlier row whose character is b[j]
    for i in range(1, width + 1):
        column_of = np.zeros(n, np.int64)       # last earlier column whose character is a[i]
        for j in range(1, width + 1):
            same, row = a[i - 1] == b[j - 1], row_of[j - 1]
            swapped = flat[(row * (width + 2) + column_of) * n + rows] + (i - row + j - column_of - 1)
            best = np.minimum(cost[i, j + 1], cost[i + 1, j]) + 1
            np.minimum(best, cost[i, j] + ~same, out=best)
            cost[i + 1, j + 1] = np.minimum(best, swapped)
            column_of[same] = j
            row[same] = i
    return cost[la + 1, lb + 1, rows]


def _over_blocks(block: Callable, single: Callable, left: np.ndarray, right: np.ndarray, dtype) -> np.ndarray:
    la = np.fromiter(map(len, left), np.int64, len(left))
    lb = np.fromiter(map(len, right), np.int64, len(right))
    longest, out = np.maximum(la, lb), np.empty(len(left), dtype)
    order = np.argsort(longest, kind="stable")
    short = int(np.searchsorted(longest[order], LONGEST, side="right"))
    for start in range(0, short, BLOCK):
        at = order[start:min(start + BLOCK, short)]
        width = max(int(longest[at[-1]]), 1)
        out[at] = block(_codes(left[at], width), la[at], _codes(right[at], width), lb[at])
    for at in order[short:]:
        out[at] = single(left[at], right[at])
    return out


def jaro(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaro similarity of each pair of two arrays of text, without nulls."""
    return _over_blocks(_jaro, strings.jaro, left, right, np.float64)


def jaro_winkler(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaro-Winkler similarity of each pair (weight 0.1, prefix 4)."""
    return _over_blocks(_jaro_winkler, strings.jaro_winkler, left, right, np.float64)


def damerau_levenshtein(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Unrestricted Damerau-Levenshtein distance of each pair."""
    return _over_blocks(_damerau_levenshtein, strings.damerau_levenshtein, left, right, np.int32)
