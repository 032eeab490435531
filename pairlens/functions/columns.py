"""Native Column expressions for the comparison measures.

Everything here compiles to JVM expressions (whole-stage code generation
where Spark supports it, interpreted higher-order functions for arrays), so
none of it leaves the executor JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
EARTH_RADIUS_KM = 6371.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text) -> Column:
    """Date named by text of exactly ``yyyy-MM-dd`` that exists; else null."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def abs_day_diff(left, right) -> Column:
    """Absolute calendar-day difference of two date columns."""
    return F.abs(F.datediff(col(left), col(right)))


def exact_score(left, right) -> Column:
    """1 when equal, 0 when not, null when either side is null."""
    return (col(left) == col(right)).cast("int")


def levenshtein(left, right, bound: int | None = None) -> Column:
    """Levenshtein distance; with ``bound`` the result is -1 beyond it."""
    if bound is None:
        return F.levenshtein(col(left), col(right))
    return F.levenshtein(col(left), col(right), bound)


def char_set(text) -> Column:
    """Distinct code points of a string; null for null or empty text."""
    return F.array_distinct(F.split(F.nullif(col(text), F.lit("")), ""))


def jaccard_of_sets(left_set, right_set) -> Column:
    """|A n B| / |A u B| of two prepared character sets."""
    a, b = col(left_set), col(right_set)
    return (F.size(F.array_intersect(a, b)).cast("double")
            / F.size(F.array_union(a, b)))


def jaccard(left, right) -> Column:
    """Jaccard similarity of the code-point sets of two strings."""
    return jaccard_of_sets(char_set(left), char_set(right))


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, inputs in degrees."""
    la1, lo1, la2, lo2 = (F.radians(col(c)) for c in (lat1, lng1, lat2, lng2))
    h = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    # Clamp rounding overshoot with when(): least() would skip a null.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return 2 * radius_km * F.asin(F.sqrt(h))


def as_double_vector(vector) -> Column:
    return col(vector).cast("array<double>")


def dot(left, right) -> Column:
    """Dot product of two double arrays of equal length."""
    return F.aggregate(F.zip_with(col(left), col(right), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(vector) -> Column:
    return F.aggregate(col(vector), F.lit(0.0), lambda acc, x: acc + x * x)


def usable_vector(vector, length: int = 10) -> Column:
    """Non-null, exactly ``length`` elements, none of them null."""
    v = col(vector)
    return (v.isNotNull() & (F.size(v) == length)
            & ~F.exists(v, lambda x: x.isNull()))


def cosine_from_parts(dot_lr, norm2_l, norm2_r) -> Column:
    """dot / sqrt(|l|^2 |r|^2), null for a zero vector."""
    denom = col(norm2_l) * col(norm2_r)
    return F.when(denom > 0, col(dot_lr) / F.sqrt(denom))


def cosine(left, right, length: int = 10) -> Column:
    """Cosine similarity in double precision; null unless both vectors are usable."""
    lv, rv = as_double_vector(left), as_double_vector(right)
    ok = usable_vector(lv, length) & usable_vector(rv, length)
    return F.when(ok, cosine_from_parts(dot(lv, rv), squared_norm(lv), squared_norm(rv)))


def array_intersect_size(left, right) -> Column:
    """Distinct non-null values shared by two arrays; null if either is null."""
    lv, rv = col(left), col(right)
    return F.when(lv.isNotNull() & rv.isNotNull(),
                  F.size(F.array_intersect(F.array_compact(lv), F.array_compact(rv))))


def array_subset(left, right) -> Column:
    """One array's distinct values all occur in the other, the smaller non-empty."""
    lv = F.array_distinct(F.array_compact(col(left)))
    rv = F.array_distinct(F.array_compact(col(right)))
    smaller = F.least(F.size(lv), F.size(rv))
    return F.when(col(left).isNotNull() & col(right).isNotNull(),
                  (smaller > 0) & (F.size(F.array_intersect(lv, rv)) == smaller))


def pairwise_levenshtein(left, right, reduce: str = "max") -> Column:
    """Max (or min) Levenshtein distance over all element pairs of two arrays.

    Null when either array is null or empty.
    """
    agg = F.array_max if reduce == "max" else F.array_min
    lv, rv = col(left), col(right)
    inner = F.transform(lv, lambda x: agg(F.transform(rv, lambda y: F.levenshtein(x, y))))
    return F.when((F.size(lv) > 0) & (F.size(rv) > 0), agg(inner))


def pairwise_levenshtein_reaches(left, right, threshold: int, reduce: str = "max") -> Column:
    """The outcome of ``pairwise_levenshtein(...) >= t`` (max) or ``<= t`` (min), cheaply.

    Max >= t holds when some element pair is more than t - 1 apart; min <= t
    when some pair is within t. Both use Spark's bounded edit distance, which
    stops once the bound is passed, and ``exists``, which stops at the first
    hit. Null elements are skipped, as the reductions skip null distances;
    null when either side has no non-null element.
    """
    lv, rv = F.array_compact(col(left)), F.array_compact(col(right))

    def hit(x, y):
        if reduce == "max":
            return F.lit(True) if threshold <= 0 else F.levenshtein(x, y, threshold - 1) < 0
        return F.lit(False) if threshold < 0 else F.levenshtein(x, y, threshold) >= 0

    return F.when((F.size(lv) > 0) & (F.size(rv) > 0),
                  F.exists(lv, lambda x: F.exists(rv, lambda y: hit(x, y))))


def element_pairs(left, right) -> Column:
    """Every (element_l, element_r) struct of two arrays, left-major order."""
    lv, rv = col(left), col(right)
    return F.flatten(F.transform(
        lv, lambda x: F.transform(rv, lambda y: F.struct(x.alias("element_l"), y.alias("element_r")))))


def token_frequency_product(left, right) -> Column:
    """Product of left rel_freq over left tokens also in the right array.

    1.0 when nothing is shared or either array is null, so never null.
    """
    lv, rv = col(left), col(right)
    shared = F.filter(lv, lambda t: F.array_contains(rv.getField("value"), t.getField("value")))
    return F.coalesce(F.aggregate(shared, F.lit(1.0), lambda p, t: p * t.getField("rel_freq")),
                      F.lit(1.0))
