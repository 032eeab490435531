"""Pure-Python string measures that Spark has no built-in for.

They score one value pair a call. Columns of pairs go through
``string_batches``, which turns to these for very long values. All measures
work on code points: Python ``str`` indexing and ``len`` already count code
points, which matches Spark's ``length`` and ``levenshtein``.
"""

from __future__ import annotations


def jaro(a: str, b: str) -> float:
    """Jaro similarity (Jaro 1989).

    Characters match when equal and at most ``max(max_len // 2 - 1, 0)``
    positions apart; each character of ``b`` is used once, scanning ``a`` from
    the left and taking the first unused match. ``t`` is half the number of
    matched characters that are out of order, rounded down.
    """
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    if a == b:
        return 1.0
    window = max(max(la, lb) // 2 - 1, 0)
    free = list(b)
    used = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        lo = i - window if i > window else 0
        hi = i + window + 1
        if hi > lb:
            hi = lb
        for j in range(lo, hi):
            if free[j] == ch:
                free[j] = None
                used[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    out_of_order = 0
    k = 0
    for j in range(lb):
        if used[j]:
            if b[j] != matched_a[k]:
                out_of_order += 1
            k += 1
    t = out_of_order // 2
    return (m / la + m / lb + (m - t) / m) / 3.0


def jaro_winkler(a: str, b: str, prefix_weight: float = 0.1, max_prefix: int = 4,
                 boost_threshold: float = 0.7) -> float:
    """Jaro-Winkler similarity (Winkler 1990).

    ``j + prefix_weight * p * (1 - j)`` when the Jaro score ``j`` exceeds
    ``boost_threshold``, else ``j``; ``p`` is the common prefix length, capped
    at ``max_prefix``.
    """
    j = jaro(a, b)
    if j <= boost_threshold:
        return j
    p = 0
    for x, y in zip(a, b):
        if x != y or p == max_prefix:
            break
        p += 1
    return j + prefix_weight * p * (1.0 - j)


def damerau_levenshtein(a: str, b: str) -> int:
    """Unrestricted Damerau-Levenshtein distance (Lowrance and Wagner 1975).

    Inserts, deletes, substitutions and swaps of two adjacent characters each
    cost 1, and later edits may touch swapped characters, so ``ca`` to ``abc``
    is 2.
    """
    if a == b:
        return 0
    la, lb = len(a), len(b)
    if la == 0:
        return lb
    if lb == 0:
        return la
    big = la + lb
    width = lb + 2
    # Row-major (la + 2) x (lb + 2) table with a sentinel row and column.
    d = [0] * ((la + 2) * width)
    d[0] = big
    for i in range(la + 1):
        d[(i + 1) * width] = big
        d[(i + 1) * width + 1] = i
    for j in range(lb + 1):
        d[j + 1] = big
        d[width + j + 1] = j
    last_row = {}
    for i in range(1, la + 1):
        ai = a[i - 1]
        last_col = 0
        row = (i + 1) * width
        prev = i * width
        for j in range(1, lb + 1):
            bj = b[j - 1]
            i1 = last_row.get(bj, 0)
            j1 = last_col
            if ai == bj:
                cost = 0
                last_col = j
            else:
                cost = 1
            best = d[prev + j] + cost
            v = d[row + j] + 1
            if v < best:
                best = v
            v = d[prev + j + 1] + 1
            if v < best:
                best = v
            v = d[i1 * width + j1] + (i - i1 - 1) + 1 + (j - j1 - 1)
            if v < best:
                best = v
            d[row + j + 1] = best
        last_row[ai] = i
    return d[(la + 1) * width + lb + 1]


def levenshtein(a: str, b: str) -> int:
    """Levenshtein distance; used by tests and as a plain-Python reference."""
    if a == b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]
