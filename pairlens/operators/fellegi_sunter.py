"""Unsupervised Fellegi-Sunter weights by expectation maximisation.

The pairs are first reduced, in Spark, to counts per agreement pattern (one
row per combination of comparison levels). The number of patterns is the
product of the level counts, independent of the number of pairs, so the EM
iterations run on that small table.
"""

from __future__ import annotations

import logging
import math
from itertools import count

import numpy as np


def em_weights(patterns, comparisons, max_iter: int | None = None, tol: float = 1e-9, prior: float = 0.1):
    """Fit m and u probabilities per comparison level from pattern counts.

    ``patterns`` is a list of (levels tuple, count); a level of -1 means the
    comparison was not possible and carries no evidence. Returns
    (lambda, {comparison: {level: (m, u)}}).

    Runs until the values move by less than ``tol`` in all, or for ``max_iter``
    iterations if given; a fit that this ends early is logged as unfinished.
    """
    levels = [sorted({p[0][i] for p in patterns if p[0][i] >= 0}) for i in range(len(comparisons))]
    counts = np.array([float(p[1]) for p in patterns])
    obs = np.array([p[0] for p in patterns], dtype=int)
    m, u = [], []
    for i, lv in enumerate(levels):
        k = len(lv)
        ranks = {v: j for j, v in enumerate(lv)}
        # Start: matches favour the top levels, non-matches the bottom ones.
        mi = np.array([2.0 ** j for j in range(k)])
        ui = mi[::-1].copy()
        m.append((ranks, mi / mi.sum()))
        u.append((ranks, ui / ui.sum()))
    lam = prior
    for _ in count() if max_iter is None else range(max_iter):
        pm = np.full(len(counts), lam)
        pu = np.full(len(counts), 1.0 - lam)
        for i in range(len(comparisons)):
            ranks, mi = m[i]
            _, ui = u[i]
            for row, level in enumerate(obs[:, i]):
                if level >= 0:
                    pm[row] *= mi[ranks[level]]
                    pu[row] *= ui[ranks[level]]
        w = pm / np.maximum(pm + pu, 1e-300)
        new_lam = float((counts * w).sum() / counts.sum())
        new_m, new_u = [], []
        for i in range(len(comparisons)):
            ranks, _ = m[i]
            k = len(ranks)
            nm, nu = np.full(k, 1e-12), np.full(k, 1e-12)
            for row, level in enumerate(obs[:, i]):
                if level >= 0:
                    nm[ranks[level]] += counts[row] * w[row]
                    nu[ranks[level]] += counts[row] * (1.0 - w[row])
            new_m.append((ranks, nm / nm.sum()))
            new_u.append((ranks, nu / nu.sum()))
        delta = abs(new_lam - lam) + sum(float(np.abs(a[1] - b[1]).sum()) for a, b in zip(new_m, m))
        lam, m, u = new_lam, new_m, new_u
        if delta < tol:
            break
    else:
        logging.getLogger(__name__).warning("match weights did not converge in %d iterations", max_iter)
    out = {}
    for i, name in enumerate(comparisons):
        ranks, mi = m[i]
        _, ui = u[i]
        out[name] = {lv: (float(mi[j]), float(ui[j])) for lv, j in ranks.items()}
    return lam, out


def smoothed_em(counts: dict[tuple, int], start: list[dict[int, tuple[float, float]]], share: float = 0.1,
                tolerance: float = 1e-8):
    """Share of matches, and (m, u) by level for each comparison, from pairs counted per agreement pattern.

    One pair is added to every level, so that no probability is ever zero.
    Runs until no value moves by more than ``tolerance``.
    """
    if not counts:
        return share, start
    total = sum(counts.values())
    while True:
        sums = [{level: [1.0, 1.0] for level in levels} for levels in start]
        matched = 0.0
        for pattern, pairs in counts.items():
            match, other = share, 1 - share
            for levels, level in zip(start, pattern):
                m, u = levels.get(level, (1.0, 1.0))
                match, other = match * m, other * u
            p = match / (match + other)
            matched += pairs * p
            for level_sums, level in zip(sums, pattern):
                if level in level_sums:
                    level_sums[level][0] += pairs * p
                    level_sums[level][1] += pairs * (1 - p)
        fitted = []
        for level_sums in sums:
            all_m, all_u = map(sum, zip(*level_sums.values()))
            fitted.append({level: (m / all_m, u / all_u) for level, (m, u) in level_sums.items()})
        moved = max(abs(matched / total - share), *(
            abs(new - old) for after, before in zip(fitted, start)
            for level in after for new, old in zip(after[level], before[level])))
        share, start = matched / total, fitted
        if moved <= tolerance:
            return share, start


def match_weight(m: float, u: float) -> float:
    return math.log2(m / u) if m > 0 and u > 0 else float("nan")
