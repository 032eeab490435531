"""What follows once records are grouped into entities or linked in pairs.

Best counterparts across registers, one merged record per entity, and the
repair of entities after their records have changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairlens.config import shared_dir
from pairlens.operators.components import connected_components

LARGE_ENTITY = 10_000                   # records


def best_counterparts(links: DataFrame, better: list[Column], carry: list[str]) -> DataFrame:
    """For every record and every other source, the linked record there that ranks first.

    ``links`` has a row per linked pair of records of different sources:
    (unique_id_l, source_l, unique_id_r, source_r) and the columns ``carry``.
    ``better`` ranks a record's links, smaller values first; the smaller id
    decides ties. ``mutual`` tells whether each is the other's choice.
    """
    rank = F.struct(*[value.alias(f"rank{i}") for i, value in enumerate(better)])
    ends = F.array(*[F.struct(F.col(f"unique_id_{a}").alias("unique_id"), F.col(f"source_{a}").alias("source"),
                              F.col(f"source_{b}").alias("other_source"),
                              F.struct(rank.alias("rank"), F.col(f"unique_id_{b}").alias("other_id"), *carry).alias("link"))
                     for a, b in ("lr", "rl")])
    # The best is a minimum, so every task first reduces the links it holds.
    best = (links.select(F.inline(ends)).groupBy("unique_id", "source", "other_source")
            .agg(F.min("link").alias("link"))
            .select("unique_id", "source", "other_source", "link.other_id", *[f"link.{c}" for c in carry]))
    # Two records choose each other when the pair is listed from both sides.
    pair = Window.partitionBy(F.least("unique_id", "other_id"), F.greatest("unique_id", "other_id"))
    return best.withColumn("mutual", F.count(F.lit(1)).over(pair) == 2)


def agreed_values(members: DataFrame, attributes: dict[str, Column], entity: str = "entity_id",
                  recency: str = "ingested_at") -> DataFrame:
    """One row per entity with, for each attribute, the value that most of its records hold.

    ``attributes`` maps a name to the column giving a record's value, null where
    it doesn't count. Ties go to the value whose newest record is the latest,
    then to the smaller one. An attribute without values is null. Records are
    gathered by entity once, and all counting is done there. Entities of more
    than ``LARGE_ENTITY`` records are counted by value first, so that they are
    reduced where their records lie.
    """
    large = F.broadcast(members.groupBy(entity).agg(F.count(F.lit(1)).alias("records"))
                        .where(F.col("records") > LARGE_ENTITY).select(entity))
    return (_agreed(members.join(large, entity, "left_anti").repartition(entity), attributes, entity, recency)
            .unionByName(_agreed(members.join(large, entity, "left_semi"), attributes, entity, recency)))


def _agreed(members: DataFrame, attributes: dict[str, Column], entity: str, recency: str) -> DataFrame:
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value"))
                       for name, value in attributes.items()])
    votes = (members.select(entity, F.unix_micros(recency).alias("seen"), F.inline(values)).where("value is not null")
             .groupBy(entity, "attribute", "value").agg(F.count(F.lit(1)).alias("records"), F.max("seen").alias("latest")))
    order = F.struct((-F.col("records")).alias("fewer"), (-F.col("latest")).alias("older"), "value")
    chosen = votes.groupBy(entity).agg(*[
        F.min(F.when(F.col("attribute") == name, order)).alias(name) for name in attributes])
    every = members.select(entity).distinct()
    return every.join(chosen, entity, "left").select(entity, *[F.col(f"{name}.value").alias(name) for name in attributes])


def refresh_entities(state: DataFrame, touched: Callable[[DataFrame, DataFrame], list[DataFrame]],
                     links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Regroup only the entities that a change of records can have altered.

    ``state`` has a row per record present before or after the change:
    ``unique_id``, ``entity_before`` (null if new), ``present`` (after),
    ``changed`` (new, gone, or with other values), and what the two functions
    read. ``touched(records, changed)`` gives tables (unique_id) of the records
    that the changed ones may now be linked to; too many do no harm.
    ``links(records)`` gives the links (src, dst) among some records.

    A link can have gone only inside an entity that held a changed record, and
    can have come only between a changed record and one that ``touched`` names.
    Those entities are taken apart and grouped anew from their own records; all
    others keep their id. Returns (unique_id, entity_before, entity_after,
    size_after), the last two null for a record that is gone.
    """
    shared_dir(state.sparkSession)
    present, changed = state.where("present"), state.where("changed")
    stale = changed.select("entity_before")
    for found in touched(present, changed.where("present")):
        stale = stale.unionByName(state.join(found.select("unique_id").distinct(), "unique_id", "left_semi")
                                  .select("entity_before"))
    stale = stale.where("entity_before is not null").distinct().withColumn("stale", F.lit(True))
    marked = present.join(stale, "entity_before", "left").checkpoint()
    again = marked.where("stale or entity_before is null")
    grouped = connected_components(again.select("unique_id"), links(again))
    kept = marked.where("stale is null and entity_before is not null").select(
        "unique_id", F.col("entity_before").alias("entity_id"))
    after = grouped.unionByName(kept)
    sizes = after.groupBy("entity_id").agg(F.count(F.lit(1)).alias("size_after"))
    return (state.select("unique_id", "entity_before").join(after.join(sizes, "entity_id"), "unique_id", "left")
            .select("unique_id", "entity_before", F.col("entity_id").alias("entity_after"), "size_after"))
