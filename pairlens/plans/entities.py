"""Jobs on entities: keep them current, link registers, and merge each entity's records into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.config import scratch_path
from pairlens.functions.columns import abs_day_diff, strict_date
from pairlens.functions.udfs import jaro_winkler_udf
from pairlens.operators.entities import agreed_values, best_counterparts, refresh_entities
from pairlens.operators.records import latest_copies
from pairlens.operators.updates import apply_updates
from pairlens.plans.linkage import deduplicate_person_records, record_links, surname_dob_key
from pairlens.plans.resolution import BLOCKING_KEYS, union_pairs
from pairlens.sources import tables as T

LINKED_BY = ["full_name", "surname", "dob"]
MERGED_ATTRIBUTES = ("full_name", "first_name", "surname", "dob", "birth_place", "postcode_fake", "gender")


def _entities(spark, data_dir, entities_dir) -> DataFrame:
    table = spark.read.parquet(entities_dir) if entities_dir else deduplicate_person_records(spark, data_dir)
    return table.select("unique_id", "entity_id")


def _written(spark, df: DataFrame, output_dir, name: str) -> DataFrame:
    target = output_dir or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _around(candidates: DataFrame, changed: DataFrame) -> DataFrame:
    """The records that candidate pairs propose for the changed ones."""
    ends = F.array(*[F.struct(F.col(f"unique_id_{a}").alias("changed_id"), F.col(f"unique_id_{b}").alias("unique_id"))
                     for a, b in ("lr", "rl")])
    ids = changed.select(F.col("unique_id").alias("changed_id"))
    return candidates.select(F.inline(ends)).join(ids, "changed_id", "left_semi").select("unique_id")


def refresh_entities_after_updates(spark, data_dir, entities_dir=None, output_dir=None, quarantine_dir=None):
    """Every record's entity before and after the change feed, regrouping only entities that changes reach.

    ``entities_dir`` holds the entity table to refresh, as written by
    ``deduplicate_person_records``; without it, that job is run. Updates with an
    unknown operation go to ``quarantine_dir``, the result to ``output_dir``.
    """
    before = _entities(spark, data_dir, entities_dir).withColumnRenamed("entity_id", "entity_before")
    records, candidates = T.person_records(spark, data_dir), T.candidate_pairs(spark, data_dir)
    current, bad = apply_updates(records, T.record_updates(spark, data_dir), ["unique_id", *LINKED_BY])
    _written(spark, bad, quarantine_dir, "updates_quarantine")
    old = latest_copies(records, columns=LINKED_BY, dealt=True).select("unique_id", F.struct(*LINKED_BY).alias("old"))
    new = current.select("unique_id", F.struct(*LINKED_BY).alias("new"))
    state = _written(spark, old.join(new, "unique_id", "full_outer").join(before, "unique_id", "left").select(
        "unique_id", "entity_before", F.col("new").isNotNull().alias("present"),
        (~F.col("old").eqNullSafe(F.col("new"))).alias("changed"), "new.*"), None, "entity_state")

    def touched(present: DataFrame, changed: DataFrame) -> list[DataFrame]:
        key = ["surname_key", "dob"]
        sharing = surname_dob_key(present).join(surname_dob_key(changed).select(*key).distinct(), key, "left_semi")
        return [sharing, _around(candidates, changed)]

    refreshed = refresh_entities(state, touched, lambda some: record_links(some, candidates))
    return _written(spark, refreshed, output_dir, "refreshed_entities")


def link_registers(spark, data_dir, keys=None, threshold=0.9, days=5, output_dir=None):
    """For every record, its best counterpart in each other register, and whether the choice is mutual.

    Counterparts come from the pairs of ``blocking_rule_union_pairs`` with
    agreeing names and birth dates. The more alike name ranks first, to six
    decimals, then the closer birth date, then the smaller id.
    """
    pairs = union_pairs(spark, data_dir, keys or BLOCKING_KEYS, carry=["full_name", "dob", "source"])
    near = pairs.withColumn("dob_days", abs_day_diff(strict_date("dob_l"), strict_date("dob_r"))).where(
        (F.col("source_l") != F.col("source_r")) & (F.col("dob_days") <= days)
        & F.col("full_name_l").isNotNull() & F.col("full_name_r").isNotNull())
    links = (near.withColumn("jaro_winkler", jaro_winkler_udf("full_name_l", "full_name_r"))
             .where(F.col("jaro_winkler") >= threshold))
    best = best_counterparts(links, [-F.round("jaro_winkler", 6), F.col("dob_days")], ["jaro_winkler", "dob_days"])
    return _written(spark, best.select("unique_id", "source", "other_source", "other_id", "jaro_winkler", "dob_days",
                                       "mutual"), output_dir, "register_links")


def merge_entity_records(spark, data_dir, entities_dir=None, output_dir=None):
    """One record per entity, each attribute with the value most of the entity's records hold.

    Empty text and birth dates that don't exist don't count as values.
    """
    current = latest_copies(T.person_records(spark, data_dir), columns=[*MERGED_ATTRIBUTES, "source"],
                            dealt=True)
    members = _written(spark, current.join(_entities(spark, data_dir, entities_dir), "unique_id"), None, "entity_members")
    values = {name: F.when(F.col(name) != "", F.col(name)) for name in MERGED_ATTRIBUTES}
    values["dob"] = F.when(strict_date("dob").isNotNull(), F.col("dob"))
    sizes = members.groupBy("entity_id").agg(F.count(F.lit(1)).alias("records"),
                                             F.array_sort(F.collect_set("source")).alias("sources"))
    merged = sizes.join(agreed_values(members, values), "entity_id")
    return _written(spark, merged.select("entity_id", "records", "sources", *MERGED_ATTRIBUTES), output_dir,
                    "merged_records")
