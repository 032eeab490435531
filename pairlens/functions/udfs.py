"""Arrow-batched UDFs for Jaro, Jaro-Winkler and Damerau-Levenshtein.

Spark has no built-in for these three measures. Each UDF receives whole Arrow
batches as pandas Series and scores all their value pairs at once (see
``string_batches``); nulls on either side give null.
``register_similarity_functions`` also exposes them, and the native measures,
to Spark SQL so caller-written conditions can use them by name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from pairlens.functions import string_batches

STRING_SCORES_TYPE = StructType([
    StructField("jaro", DoubleType()),
    StructField("jaro_winkler", DoubleType()),
    StructField("damerau_levenshtein", IntegerType()),
])

# Element pairs of two arrays that are scored at once.
ELEMENT_PAIRS = 200_000


def _pairwise(measure, left: pd.Series, right: pd.Series) -> pd.Series:
    missing = (left.isna() | right.isna()).to_numpy()
    known = ~missing
    scores = measure(left.to_numpy(object)[known], right.to_numpy(object)[known])
    values = np.zeros(len(left), scores.dtype)
    values[known] = scores
    array = pd.arrays.IntegerArray if scores.dtype.kind == "i" else pd.arrays.FloatingArray
    return pd.Series(array(values, missing), index=left.index)


@F.pandas_udf(DoubleType())
def jaro_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaro similarity of two string columns."""
    return _pairwise(string_batches.jaro, left, right)


@F.pandas_udf(DoubleType())
def jaro_winkler_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaro-Winkler similarity of two string columns (weight 0.1, prefix 4)."""
    return _pairwise(string_batches.jaro_winkler, left, right)


@F.pandas_udf(IntegerType())
def damerau_levenshtein_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    """Unrestricted Damerau-Levenshtein distance of two string columns."""
    return _pairwise(string_batches.damerau_levenshtein, left, right)


@F.pandas_udf(STRING_SCORES_TYPE)
def string_scores_udf(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    """All three Python-side measures in one Arrow round trip."""
    return pd.DataFrame({name: _pairwise(getattr(string_batches, name), left, right)
                         for name in STRING_SCORES_TYPE.names})


def _element_blocks(left: pd.Series, right: pd.Series):
    """(rows, left elements, right elements) of all element pairs, ``ELEMENT_PAIRS`` or one left element at a time."""
    rows, ls, rs, held = [], [], [], 0
    for row, (a, b) in enumerate(zip(left, right)):
        if a is None or b is None or not len(a) or not len(b):
            continue
        step = max(ELEMENT_PAIRS // len(b), 1)
        for start in range(0, len(a), step):
            part = a[start:start + step]
            ls.append(np.repeat(part, len(b)))
            rs.append(np.tile(b, len(part)))
            rows.append(np.full(len(ls[-1]), row))
            held += len(ls[-1])
            if held >= ELEMENT_PAIRS:
                yield np.concatenate(rows), np.concatenate(ls), np.concatenate(rs)
                rows, ls, rs, held = [], [], [], 0
    if held:
        yield np.concatenate(rows), np.concatenate(ls), np.concatenate(rs)


@F.pandas_udf(DoubleType())
def best_jaro_winkler_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    """Best Jaro-Winkler similarity between any text of one array and any of the other; null without a pair.

    Different pairs of texts are scored once per block, however many rows hold them.
    """
    best = np.full(len(left), -1.0)
    for rows, a, b in _element_blocks(left, right):
        (code_a, texts_a), (code_b, texts_b) = pd.factorize(a), pd.factorize(b)
        known = (code_a >= 0) & (code_b >= 0)
        places, back = np.unique(code_a[known] * len(texts_b) + code_b[known], return_inverse=True)
        if len(places):
            scores = string_batches.jaro_winkler(texts_a[places // len(texts_b)], texts_b[places % len(texts_b)])
            np.maximum.at(best, rows[known], scores[back])
    return pd.Series(pd.arrays.FloatingArray(best, best < 0), index=left.index)


# SQL bodies of the native measures, registered as temporary SQL functions so
# that they stay inside the JVM when called from caller-written conditions.
_SQL_FUNCTIONS = {
    "jaccard": (
        "a STRING, b STRING", "DOUBLE",
        "CASE WHEN a = '' OR b = '' THEN NULL ELSE "
        "CAST(size(array_intersect(split(a, ''), split(b, ''))) AS DOUBLE) / "
        "size(array_union(split(a, ''), split(b, ''))) END",
    ),
    "haversine_km": (
        "lat1 DOUBLE, lng1 DOUBLE, lat2 DOUBLE, lng2 DOUBLE", "DOUBLE",
        "CASE WHEN lat1 IS NULL OR lng1 IS NULL OR lat2 IS NULL OR lng2 IS NULL THEN NULL "
        "ELSE 2 * 6371.0D * asin(sqrt(LEAST(1.0D, "
        "pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) "
        "* pow(sin(radians(lng2 - lng1) / 2), 2)))) END",
    ),
    "cosine": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>", "DOUBLE",
        "aggregate(zip_with(a, b, (x, y) -> x * y), 0.0D, (s, v) -> s + v) / nullif("
        "sqrt(aggregate(a, 0.0D, (s, v) -> s + v * v)) * sqrt(aggregate(b, 0.0D, (s, v) -> s + v * v)), 0.0D)",
    ),
    "date_diff_days": (
        "a STRING, b STRING", "INT",
        "abs(datediff("
        "CASE WHEN a RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(a, 'yyyy-MM-dd') END, "
        "CASE WHEN b RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(b, 'yyyy-MM-dd') END))",
    ),
}


def register_similarity_functions(spark: SparkSession) -> None:
    """Make every string measure callable from Spark SQL in this session.

    ``jaro_similarity``, ``jaro_winkler_similarity`` and ``damerau_levenshtein``
    are the Arrow UDFs, the first two also callable as ``jaro`` and
    ``jaro_winkler`` like their levels; ``jaccard``, ``cosine``,
    ``haversine_km`` and ``date_diff_days`` are SQL functions over built-ins;
    ``levenshtein`` is Spark's own.
    """
    spark.udf.register("jaro", jaro_udf)
    spark.udf.register("jaro_winkler", jaro_winkler_udf)
    spark.udf.register("jaro_similarity", jaro_udf)
    spark.udf.register("jaro_winkler_similarity", jaro_winkler_udf)
    spark.udf.register("damerau_levenshtein", damerau_levenshtein_udf)
    for name, (args, returns, body) in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
