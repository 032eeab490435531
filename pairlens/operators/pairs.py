"""Pair-table operators: repeatable samples, cross pairs, candidate pairs.

A pair table has one row per ordered pair; each attribute ``x`` appears as
``x_l`` and ``x_r``, and the record ids as ``unique_id_l`` and
``unique_id_r``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.operators.records import latest_copies

# Rows in a block of a sample; a cross join pairs whole blocks.
BLOCK_ROWS = 256
# Target rows per output partition of a cross join.
PAIRS_PER_PARTITION = 125_000


def sample_key(seed, key: str = "unique_id") -> Column:
    """md5 hex digest of ``'<seed>:<id>'``: a repeatable, engine-independent draw."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def sample_records(records: DataFrame, k: int, seed=42, key: str = "unique_id", columns=None) -> DataFrame:
    """The ``k`` current records with the smallest seeded digest, ties by id.

    Planned as a top-k (each partition keeps its own k, then one merge of at
    most k rows per partition), so the sample never needs a full sort. The
    same seed gives the same records under any partitioning, and a larger k a
    superset. ``columns`` limits the record columns carried, as in
    ``latest_copies``.
    """
    current = latest_copies(records, key, columns=columns)
    return (current.withColumn("_draw", sample_key(seed, key))
            .orderBy("_draw", key).limit(int(k)).drop("_draw"))


def side(df: DataFrame, suffix: str, columns, key: str = "unique_id") -> DataFrame:
    """Select the key and attributes of one side, each renamed ``x<suffix>``."""
    return df.select(F.col(key).alias(f"{key}{suffix}"),
                     *[F.col(c).alias(f"{c}{suffix}") for c in columns])


def cross_pairs(sample: DataFrame, columns, k: int, key: str = "unique_id") -> DataFrame:
    """All k^2 ordered pairs of a sample, self-pairs and mirrors kept.

    Rows fall into blocks by a hash of their id, and every pair of blocks is
    one cell of a grid. A row is sent to the cells of its block, where it
    meets the other block's rows, so a task holds a few blocks at a time
    however large the sample is, and neither side is broadcast.
    """
    blocks = max(math.ceil(k / BLOCK_ROWS), 1)
    parts = max(sample.sparkSession.sparkContext.defaultParallelism, math.ceil(k * k / PAIRS_PER_PARTITION))
    parts = min(parts, blocks * blocks)

    def cells(suffix: str, own: str, other: str) -> DataFrame:
        return (side(sample, suffix, columns, key)
                .withColumn(own, F.pmod(F.xxhash64(f"{key}{suffix}"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                .repartition(parts, "_row", "_column"))

    out = cells("_l", "_row", "_column").join(cells("_r", "_column", "_row").hint("shuffle_hash"), ["_row", "_column"])
    ordered = [f"{key}_l", f"{key}_r"] + [f"{c}{s}" for c in columns for s in ("_l", "_r")]
    return out.select(*ordered)


def shuffle_pairs(pairs: DataFrame, seed=42, left: str = "unique_id_l", right: str = "unique_id_r") -> DataFrame:
    """Random but repeatable row order, fixed by the seed and both ids.

    A range-partitioned global sort on a seeded 64-bit hash of both ids, ties
    by the ids, so two runs with one seed give the same sequence whatever the
    partitioning.
    """
    h = F.xxhash64(F.lit(str(seed)), F.col(left), F.col(right))
    return (pairs.withColumn("_order", h)
            .orderBy("_order", left, right).drop("_order"))


def limit_rows(df: DataFrame, n: int, order=None) -> DataFrame:
    """At most n rows; with an order, the first n under it."""
    if order:
        df = df.orderBy(*([order] if isinstance(order, str) else order))
    return df.limit(int(n))


def scorable_pairs(candidates: DataFrame, current: DataFrame, columns,
                   key: str = "unique_id") -> DataFrame:
    """Candidate pairs whose two ids are present, each side's attributes attached.

    ``current`` holds one row per record id. Two equi-joins on the ids; the
    records side is shuffled once by id and that exchange is reused for the
    second join. Adaptive execution broadcasts a side only when its runtime
    size is under the broadcast threshold and splits skewed id partitions.
    """
    cand = candidates.where(F.col(f"{key}_l").isNotNull() & F.col(f"{key}_r").isNotNull())
    left = side(current, "_l", columns, key)
    right = side(current, "_r", columns, key)
    return cand.join(left, f"{key}_l", "inner").join(right, f"{key}_r", "inner")


def resolve_candidates(candidates: DataFrame, records: DataFrame, columns,
                       key: str = "unique_id") -> DataFrame:
    """``scorable_pairs`` against the latest copy of every record."""
    current = latest_copies(records, key, columns=list(columns)).select(key, *columns)
    out = scorable_pairs(candidates, current, columns, key)
    lead = ["pair_id", f"{key}_l", f"{key}_r"]
    rest = [c for c in out.columns if c not in lead]
    return out.select(*lead, *rest)


def clean_candidate_pairs(candidates: DataFrame, records: DataFrame, key: str = "unique_id"):
    """Usable candidate pairs, each unordered record pair once.

    Returns ``(clean, drops)``: ``clean`` has id_low < id_high, the smallest
    pair_id, the sorted distinct rules and the first generation time; ``drops``
    counts removed rows per reason (null_id, unknown_id, self_pair,
    duplicate).
    """
    ids = records.select(F.col(key).alias("_id")).distinct()
    left_known = ids.select(F.col("_id").alias("_known_l"))
    right_known = ids.select(F.col("_id").alias("_known_r"))
    marked = (candidates
              .join(left_known, candidates[f"{key}_l"] == left_known["_known_l"], "left")
              .join(right_known, candidates[f"{key}_r"] == right_known["_known_r"], "left")
              .withColumn("_reason",
                          F.when(F.col(f"{key}_l").isNull() | F.col(f"{key}_r").isNull(), "null_id")
                          .when(F.col("_known_l").isNull() | F.col("_known_r").isNull(), "unknown_id")
                          .when(F.col(f"{key}_l") == F.col(f"{key}_r"), "self_pair")))
    usable = marked.where(F.col("_reason").isNull())
    clean = (usable
             .groupBy(F.least(f"{key}_l", f"{key}_r").alias("id_low"),
                      F.greatest(f"{key}_l", f"{key}_r").alias("id_high"))
             .agg(F.min("pair_id").alias("pair_id"),
                  F.array_sort(F.collect_set("blocking_rule")).alias("rules"),
                  F.min("generated_at").alias("first_generated"),
                  F.count(F.lit(1)).alias("_rows")))
    dropped = (marked.where(F.col("_reason").isNotNull())
               .groupBy(F.col("_reason").alias("reason")).agg(F.count(F.lit(1)).alias("rows")))
    merged = clean.where(F.col("_rows") > 1).agg(
        F.lit("duplicate").alias("reason"), F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("rows"))
    return clean.drop("_rows"), dropped.unionByName(merged)


def attach_sides(pairs: DataFrame, current: DataFrame, columns, left_key: str, right_key: str,
                 key: str = "unique_id") -> DataFrame:
    """Attach each side's attributes to a pair table keyed by two id columns."""
    left = current.select(F.col(key).alias(left_key), *[F.col(c).alias(f"{c}_l") for c in columns])
    right = current.select(F.col(key).alias(right_key), *[F.col(c).alias(f"{c}_r") for c in columns])
    return pairs.join(left, left_key, "inner").join(right, right_key, "inner")


def salted_self_join_pairs(keyed: DataFrame, key_cols, id_col: str = "unique_id",
                           target_group: int = 2000, carry=()) -> DataFrame:
    """All unordered pairs (id_l < id_r) of rows sharing ``key_cols``, with ``carry`` of both sides.

    What a caller compares travels with the rows, as ``x_l`` and ``x_r``, so the
    pairs themselves, which outnumber the rows, need not be joined with anything.

    A key shared by m rows is split into ``s = ceil(m / target_group)``
    buckets by a hash of the id; every two buckets meet in a cell of their own,
    so a key holding a third of all rows still spreads its m(m-1)/2 output
    pairs over s(s+1)/2 cells instead of one task. Each row is replicated s
    times, once per bucket it meets. Only keys with more than ``target_group``
    rows are broadcast, as hashes; a collision merely splits a smaller key.
    Both sides of the join read one shuffle.
    """
    key_cols = list(key_cols)
    hashed = F.xxhash64(*key_cols)
    crowded = (keyed.groupBy(hashed.alias("_key")).agg(F.count(F.lit(1)).alias("_m"))
               .where(F.col("_m") > target_group))
    buckets = F.coalesce(F.ceil(F.col("_m") / target_group), F.lit(1)).cast("int")
    placed = (keyed.withColumn("_key", hashed).join(F.broadcast(crowded), "_key", "left")
              .withColumn("_s", buckets)
              .withColumn("_b", F.pmod(F.xxhash64(F.col(id_col)), F.col("_s")).cast("int")))
    cells = F.transform(F.sequence(F.lit(0), F.col("_s") - 1), lambda c: F.struct(
        F.least("_b", c).alias("_lo"), F.greatest("_b", c).alias("_hi")))

    def end(suffix: str) -> DataFrame:
        return placed.select(*key_cols, F.inline(cells), F.col("_b").alias(f"_b{suffix}"),
                             F.col(id_col).alias(f"{id_col}{suffix}"), *[F.col(c).alias(f"{c}{suffix}") for c in carry])

    # Rows of one bucket meet in the cell it has for itself, not again where it meets others.
    return (end("_l").join(end("_r").hint("merge"), [*key_cols, "_lo", "_hi"])
            .where((F.col(f"{id_col}_l") < F.col(f"{id_col}_r"))
                   & ((F.col("_lo") == F.col("_hi")) | (F.col("_b_l") != F.col("_b_r"))))
            .select(f"{id_col}_l", f"{id_col}_r", *key_cols, *[f"{c}{side}" for c in carry for side in ("_l", "_r")]))
