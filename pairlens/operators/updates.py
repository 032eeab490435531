"""Merging the record change feed into the current person records.

The merge is an aggregate, not a replay: for every record id, the last valid
change in (changed_at, update_id) order decides the outcome, and whether any
delete came before it decides if the record was re-created. Both are
commutative maxima, so arrival order, late rows and repeated deliveries do
not change the result, and the same aggregate works in batch and as a
streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.operators.records import latest_copies

VALID_OPS = ("upsert", "delete")
UPDATED_FIELDS = ("full_name", "first_name", "surname", "dob", "postcode_fake")
OUTPUT_COLUMNS = ("unique_id", "cluster", "full_name", "first_name", "surname", "dob", "postcode_fake",
                  "birth_place", "last_change")


def normalised_op():
    return F.lower(F.trim(F.col("op")))


def split_updates(updates: DataFrame):
    """(valid, quarantined): valid rows carry a normalised ``op_norm``."""
    op = normalised_op()
    valid = updates.where(op.isin(*VALID_OPS)).withColumn("op_norm", op)
    bad = updates.where(~op.isin(*VALID_OPS) | op.isNull())
    return valid, bad


def last_change_per_record(valid: DataFrame) -> DataFrame:
    """Per unique_id: the last change as a struct, and whether any delete was seen."""
    last = F.struct(F.col("changed_at"), F.col("update_id"), F.col("op_norm"),
                    *[F.col(c) for c in UPDATED_FIELDS])
    return valid.groupBy("unique_id").agg(
        F.max(last).alias("last"), F.max((F.col("op_norm") == "delete").cast("int")).alias("deleted"))


def merge_changes(base: DataFrame, changes: DataFrame, columns=OUTPUT_COLUMNS) -> DataFrame:
    """Current records after applying per-record last changes to ``base`` (one row per id)."""
    held = [c for c in columns if c not in ("unique_id", "last_change")]
    b = base.select("unique_id", *held).withColumn("_in_base", F.lit(True))
    joined = b.join(changes, "unique_id", "full_outer")
    op = F.col("last.op_norm")
    keep_base = F.col("_in_base") & (F.coalesce(F.col("deleted"), F.lit(0)) == 0)
    merged = {c: F.when(op.isNull(), F.col(c)).otherwise(F.col(f"last.{c}")) if c in UPDATED_FIELDS
              else F.when(op.isNull() | keep_base, F.col(c)) for c in held}
    merged |= {"unique_id": F.col("unique_id"), "last_change": F.col("last.changed_at")}
    return joined.where(op.isNull() | (op != "delete")).select(*[merged[c].alias(c) for c in columns])


def apply_updates(records: DataFrame, updates: DataFrame, columns=OUTPUT_COLUMNS):
    """(current records, quarantined updates) after merging the change feed; ``columns`` limits the columns carried."""
    valid, bad = split_updates(updates)
    latest = latest_copies(records, columns=[c for c in columns if c not in ("unique_id", "last_change")],
                           dealt=True)
    return merge_changes(latest, last_change_per_record(valid), columns), bad
