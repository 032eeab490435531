"""Record-level operators: current copies, date parsing, checks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.functions.columns import ISO_DATE_SHAPE, strict_date

COMMON_FIRST_NAMES = ("john", "william", "james")  # written where unique_id mod 10 is 0, 1, 2


def latest_copies(records: DataFrame, key: str = "unique_id", order: str = "ingested_at",
                  columns=None, dealt=False) -> DataFrame:
    """One row per ``key``: the copy with the greatest ``order`` value.

    Copies with equal order values are identical, so the tie does not matter.
    One shuffle on ``key``, with a partial aggregate before it, so a record
    repeated many times is reduced on the map side. ``columns`` limits the
    other columns carried (the packed struct hides them from column pruning,
    so callers that read few columns should name them). ``dealt`` keeps the
    rows known as dealt out by ``key``: a join with another table that has each
    key once then shuffles only that table. Where keys repeat a lot, leave it
    out, so that adaptive execution can split a crowded partition.
    """
    if columns is not None:
        records = records.select(key, order, *[c for c in columns if c not in (key, order)])
    cols = [c for c in records.columns]
    packed = F.struct(*[F.col(c) for c in [order] + [c for c in cols if c != order]])
    latest = (records.groupBy(key)
              .agg(F.max(packed).alias("_latest"))
              .select(*[F.col(key) if dealt and c == key else F.col("_latest").getField(c).alias(c) for c in cols]))
    return latest


def dedupe_records(records: DataFrame) -> DataFrame:
    """One current row per record id, all columns as stored."""
    return latest_copies(records)


def parse_dates(records: DataFrame, text: str = "dob", out: str = "dob_date") -> DataFrame:
    """Add a typed date beside the text; anything but a real ``yyyy-MM-dd`` date is null."""
    return records.withColumn(out, strict_date(text))


def inject_common_values(records: DataFrame, column: str = "first_name",
                         values=COMMON_FIRST_NAMES, key: str = "unique_id") -> DataFrame:
    """Overwrite ``column`` with ``values[i]`` where ``key mod 10 == i``.

    Used to make many pairs share a token. Deterministic per record id, so
    copies of one record stay alike and applying it twice changes nothing.
    """
    expr = F.col(column)
    for i, v in reversed(list(enumerate(values))):
        expr = F.when(F.pmod(F.col(key), F.lit(10)) == i, F.lit(v)).otherwise(expr)
    return records.withColumn(column, expr)


def dob_category(text: str = "dob"):
    """Shape class of birth-date text, first that applies."""
    t = F.col(text)
    return (F.when(t.isNull(), "null")
            .when(F.trim(t) == "", "empty")
            .when(strict_date(t).isNotNull(), "valid")
            .when(t.rlike(ISO_DATE_SHAPE), "impossible")
            .when(t.rlike(r"^[0-9]{4}$"), "year_only")
            .when(strict_date(F.trim(t)).isNotNull(), "padded")
            .otherwise("other"))


def dob_parse_report(records: DataFrame) -> DataFrame:
    """Rows per birth-date shape category."""
    return (records.groupBy(dob_category().alias("category"))
            .agg(F.count(F.lit(1)).alias("rows")))


def record_rule_violations(records: DataFrame, centroids: DataFrame,
                           long_name: int = 200) -> DataFrame:
    """One row per distinct record copy and broken rule.

    Rules: missing_name, bad_dob, unknown_postcode, long_name. The postcode
    lookup is a left anti-style check through a left join against the distinct
    centroid postcodes.
    """
    copies = records.select("unique_id", "ingested_at", "full_name", "dob", "postcode_fake").distinct()
    known = centroids.select(F.col("postcode").alias("_known")).distinct()
    checked = copies.join(known, copies["postcode_fake"] == known["_known"], "left")
    rules = F.array(
        F.when(F.col("full_name").isNull() | (F.trim(F.col("full_name")) == ""), F.lit("missing_name")),
        F.when(F.col("dob").isNotNull() & strict_date("dob").isNull(), F.lit("bad_dob")),
        F.when(F.col("postcode_fake").isNotNull() & F.col("_known").isNull(), F.lit("unknown_postcode")),
        F.when(F.length("full_name") > long_name, F.lit("long_name")),
    )
    return (checked.select("unique_id", "ingested_at", F.explode(F.array_compact(rules)).alias("rule")))


def cluster_profile(records: DataFrame) -> DataFrame:
    """Per cluster: rows, records, distinct names, dates and postcodes, null names."""
    return (records.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("unique_id").alias("records"),
        F.countDistinct("full_name").alias("names"),
        F.countDistinct("dob").alias("dobs"),
        F.countDistinct("postcode_fake").alias("postcodes"),
        F.count_if(F.col("full_name").isNull()).cast("long").alias("null_names"),
    ))
