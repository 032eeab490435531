"""Counts over one text's words and lines, as quality rules use them.

Words are maximal runs of anything but ASCII white space; characters are
Unicode code points. ``bytes.split`` and ``bytes.strip`` cut at exactly that
white space.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
WINDOW = 8


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + n]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal hashes only nominate windows; the words themselves decide.
    seen: dict[tuple, list[int]] = {}
    for start in np.flatnonzero(np.isin(mixed, twice)).tolist():
        seen.setdefault(tuple(words[start:start + window]), []).append(start)
    edges = np.zeros(len(words) + 1, np.int64)
    for starts in seen.values():
        if len(starts) > 1:
            np.add.at(edges, starts, 1)
            np.add.at(edges, np.asarray(starts) + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbol characters, repeated lines, words in repeated windows)."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    word_chars = len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_window_words(words)
