"""Comparison levels: a named score and a thresholded outcome over a pair table.

A level reads the two sides of its column (``<column>_l`` and
``<column>_r``) and yields a score ``Column`` and a boolean outcome
``Column``. Null inputs give null scores and outcomes, except for the token
frequency level, which is never null. Thresholds are inclusive except for the
token frequency level, which passes below its threshold.

Levels whose measure needs Python (Jaro, Jaro-Winkler, Damerau-Levenshtein)
also carry a native pre-screen used when only the count matters: rows the
screen decides are never sent to Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.functions import columns as C
from pairlens.functions.udfs import damerau_levenshtein_udf, jaro_udf, jaro_winkler_udf


@dataclass(frozen=True)
class Level:
    """A comparison level.

    ``score`` is the measure (None for purely boolean levels), ``rule`` maps a
    score column to the outcome, and ``passes`` is the outcome computed from
    the inputs directly (sometimes cheaper than ``rule(score)``).
    """
    name: str
    score: Optional[Column]
    passes: Column
    inputs: tuple = ()
    rule: Optional[Callable[[Column], Column]] = None
    # For Python measures: the measure's field name and a native pre-screen
    # returning (sure pass, may pass) columns.
    python_measure: Optional[str] = None
    screen: Optional[Callable[[], tuple]] = None
    # Where the outcome is non-null; used with ``screen``.
    defined: Optional[Column] = None


def _sides(column: str):
    return F.col(f"{column}_l"), F.col(f"{column}_r")


def _both(column: str) -> Column:
    l, r = _sides(column)
    return l.isNotNull() & r.isNotNull()


def exact(column: str = "full_name") -> Level:
    l, r = _sides(column)
    s = C.exact_score(l, r)
    return Level("exact", s, s == 1, (column,), lambda x: x == 1)


def levenshtein(column: str = "full_name", threshold: int = 1) -> Level:
    l, r = _sides(column)
    s = C.levenshtein(l, r)
    # Outcome from the bounded form: work stops once the bound is exceeded.
    bounded = C.levenshtein(l, r, threshold)
    return Level("levenshtein", s, bounded >= 0, (column,), lambda x: x <= threshold)


def prepare_strings(df: DataFrame, column: str = "full_name") -> DataFrame:
    """Per record: features of ``column`` that let pair screens skip most pairs.

    ``<column>_len`` is the length in code points, ``<column>_nchars`` the
    number of distinct code points (null for null or empty text) and
    ``<column>_mask`` a 63-bit set of hashed code points. Computed once per
    record, before pairing, so a pair pays only integer arithmetic.
    """
    s = F.col(column)
    chars = C.char_set(s)
    # One of 63 bits per character (2^62 is still an exact double and a long).
    mask = F.aggregate(chars, F.lit(0).cast("long"),
                       lambda acc, ch: acc.bitwiseOR(
                           F.pow(F.lit(2.0), F.pmod(F.hash(ch), F.lit(63))).cast("long")))
    return (df.withColumn(f"{column}_len", F.length(s))
            .withColumn(f"{column}_nchars", F.size(chars).cast("int"))
            .withColumn(f"{column}_mask", mask))


def prepared_columns(column: str = "full_name"):
    return [f"{column}_len", f"{column}_nchars", f"{column}_mask"]


def _only_in(mask_a: Column, mask_b: Column) -> Column:
    """Bits set in ``mask_a`` but not ``mask_b``: each stands for at least one
    distinct character of one side that the other side lacks."""
    return F.bit_count(mask_a.bitwiseAND(F.bitwise_not(mask_b)))


def _shared_upper_bound(column: str, prepared: bool):
    """Upper bounds of the shared characters from either side's view.

    Returns ``(la, lb, m)`` with ``m`` an upper bound of Jaro's matched
    characters: every side character whose value the other side lacks cannot
    match. With prepared masks, a bit set on one side only marks at least one
    such distinct character; without them the exact character sets are used.
    """
    l, r = _sides(column)
    if prepared:
        la, lb = F.col(f"{column}_len_l"), F.col(f"{column}_len_r")
        ml, mr = F.col(f"{column}_mask_l"), F.col(f"{column}_mask_r")
        m = F.least(la - _only_in(ml, mr), lb - _only_in(mr, ml))
        return la, lb, m
    la, lb = F.length(l), F.length(r)
    sl, sr = C.char_set(l), C.char_set(r)
    shared = F.size(F.array_intersect(sl, sr))
    m = F.least(la - F.size(sl) + shared, lb - F.size(sr) + shared)
    return la, lb, m


def jaccard(column: str = "full_name", threshold: float = 0.9, prepared: bool = False) -> Level:
    l, r = _sides(column)
    s = C.jaccard(l, r)
    defined = l.isNotNull() & r.isNotNull() & (F.length(l) > 0) & (F.length(r) > 0)

    def screen():
        dl, dr = F.col(f"{column}_nchars_l"), F.col(f"{column}_nchars_r")
        ml, mr = F.col(f"{column}_mask_l"), F.col(f"{column}_mask_r")
        inter = F.least(dl - _only_in(ml, mr), dr - _only_in(mr, ml))
        # |A n B| / |A u B| grows with |A n B|, so the bound on it bounds the score.
        ub = F.when(inter > 0, inter / (dl + dr - inter)).otherwise(F.lit(0.0))
        return l == r, ub + 1e-12 >= threshold

    # Without prepared features a screen would cost as much as the score itself.
    return Level("jaccard", s, s >= threshold, (column,), lambda x: x >= threshold,
                 None, screen if prepared else None, defined)


def _jaro_upper_bound(column: str, prepared: bool = False) -> Column:
    """An upper bound of Jaro: with transpositions at best zero and ``m`` at
    most the shared-character bound, Jaro <= (m/la + m/lb + 1) / 3."""
    la, lb, m = _shared_upper_bound(column, prepared)
    return F.when(m > 0, (m / la + m / lb + 1.0) / 3.0).otherwise(F.lit(0.0))


def jaro(column: str = "full_name", threshold: float = 0.9, prepared: bool = False) -> Level:
    l, r = _sides(column)
    s = jaro_udf(l, r)

    def screen():
        ub = _jaro_upper_bound(column, prepared)
        # Equal non-empty text scores 1; empty text scores 0.
        return (l == r) & (F.length(l) > 0), ub + 1e-12 >= threshold

    return Level("jaro", s, s >= threshold, (column,), lambda x: x >= threshold, "jaro", screen,
                 _both(column))


def jaro_winkler(column: str = "full_name", threshold: float = 0.9, prepared: bool = False) -> Level:
    l, r = _sides(column)
    s = jaro_winkler_udf(l, r)

    def screen():
        ub = _jaro_upper_bound(column, prepared)
        # The prefix boost adds at most 0.4 of the remaining gap.
        ub = ub + 0.4 * (1.0 - ub)
        return (l == r) & (F.length(l) > 0), ub + 1e-12 >= threshold

    return Level("jaro_winkler", s, s >= threshold, (column,), lambda x: x >= threshold,
                 "jaro_winkler", screen, _both(column))


def damerau_levenshtein(column: str = "full_name", threshold: int = 1) -> Level:
    l, r = _sides(column)
    s = damerau_levenshtein_udf(l, r)

    def screen():
        # DL <= Lev <= 2 * DL: Lev <= t passes, Lev > 2t fails.
        lev = C.levenshtein(l, r, 2 * threshold)
        return (lev >= 0) & (lev <= threshold), lev > threshold

    return Level("damerau_levenshtein", s, s <= threshold, (column,), lambda x: x <= threshold,
                 "damerau_levenshtein", screen, _both(column))


def date_diff_string(column: str = "dob", threshold: int = 5) -> Level:
    l, r = _sides(column)
    s = C.abs_day_diff(C.strict_date(l), C.strict_date(r))
    return Level("date_diff_string", s, s <= threshold, (column,), lambda x: x <= threshold)


def date_diff(column: str = "dob_date", threshold: int = 5) -> Level:
    l, r = _sides(column)
    s = C.abs_day_diff(l, r)
    return Level("date_diff", s, s <= threshold, (column,), lambda x: x <= threshold)


def array_intersect(column: str = "postcode_array", n: int = 1) -> Level:
    l, r = _sides(column)
    s = C.array_intersect_size(l, r)
    return Level("array_intersect", s, s >= n, (column,), lambda x: x >= n)


def array_subset(column: str = "postcode_array") -> Level:
    l, r = _sides(column)
    return Level("array_subset", None, C.array_subset(l, r), (column,))


def pairwise_array_max(column: str = "postcode_array", threshold: int = 2) -> Level:
    l, r = _sides(column)
    s = C.pairwise_levenshtein(l, r, "max")
    passes = C.pairwise_levenshtein_reaches(l, r, threshold, "max")
    return Level("pairwise_array_max", s, passes, (column,), lambda x: x >= threshold)


def pairwise_array_min(column: str = "postcode_array", threshold: int = 2) -> Level:
    l, r = _sides(column)
    s = C.pairwise_levenshtein(l, r, "min")
    passes = C.pairwise_levenshtein_reaches(l, r, threshold, "min")
    return Level("pairwise_array_min", s, passes, (column,), lambda x: x <= threshold)


def token_frequency(column: str = "token_freq_array", threshold: float = 0.0001) -> Level:
    l, r = _sides(column)
    s = C.token_frequency_product(l, r)
    return Level("token_frequency", s, s < threshold, (column,), lambda x: x < threshold)


def distance_km(lat: str = "lat", lng: str = "lng", threshold: float = 5.0) -> Level:
    s = C.haversine_km(f"{lat}_l", f"{lng}_l", f"{lat}_r", f"{lng}_r")
    return Level("distance_km", s, s <= threshold, (lat, lng), lambda x: x <= threshold)


def cosine(column: str = "vector", threshold: float = 0.8, length: int = 10) -> Level:
    """Cosine over prepared sides: ``<column>_l`` as array<double>, ``<column>_norm2_l``.

    Preparing the squared norms per record (``prepare_vectors``) leaves one dot
    product per pair. Unusable vectors must already be null.
    """
    l, r = _sides(column)
    s = C.cosine_from_parts(C.dot(l, r), F.col(f"{column}_norm2_l"), F.col(f"{column}_norm2_r"))
    s = F.when(l.isNotNull() & r.isNotNull(), s)
    return Level("cosine", s, s >= threshold, (column, f"{column}_norm2"), lambda x: x >= threshold)


def prepare_vectors(df: DataFrame, column: str = "vector", length: int = 10) -> DataFrame:
    """Per record: the vector as array<double> (null if unusable) and its squared norm."""
    v = C.as_double_vector(column)
    usable = F.when(C.usable_vector(v, length), v)
    return (df.withColumn(column, usable)
            .withColumn(f"{column}_norm2", C.squared_norm(F.col(column))))


def custom_sql(condition: str, name: str = "custom_sql", columns=()) -> Level:
    """A caller's SQL boolean condition over the ``_l``/``_r`` columns.

    ``columns`` names the record columns that it reads; none means any.
    """
    return Level(name, None, F.expr(condition), tuple(columns))


def with_name(level: Level, name: str) -> Level:
    return Level(name, level.score, level.passes, level.inputs, level.rule,
                 level.python_measure, level.screen, level.defined)


def outcome_not_null(level: Level) -> Column:
    return level.passes.isNotNull()
