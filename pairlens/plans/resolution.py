"""Jobs around a whole linkage run: candidate pairs from several blocking keys,
what each key adds, which keys are worth using, a match probability per pair,
how well the resulting entities agree with known clusters, and why matches were
missed."""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.config import scratch_path
from pairlens.functions import columns as C
from pairlens.functions.udfs import jaro_winkler_udf
from pairlens.operators.fellegi_sunter import match_weight, smoothed_em
from pairlens.operators.pairs import salted_self_join_pairs
from pairlens.operators.records import latest_copies
from pairlens.plans.linkage import cluster_matched_pairs, deduplicate_person_records, pattern_pairs
from pairlens.sources import tables as T

log = logging.getLogger("pairlens")

BLOCKING_KEYS = {
    "surname_dob": ("surname", "dob"),
    "first_name_dob": ("first_name", "dob"),
    "name_postcode": ("first_name", "surname", "postcode_fake"),
}
NAME_COLUMNS = ("first_name", "surname")

# Where the estimate of m and u starts, per comparison and agreement level.
START = {
    "name_level": {0: (0.05, 0.9), 1: (0.05, 0.05), 2: (0.9, 0.05)},
    "dob_level": {0: (0.05, 0.9), 1: (0.05, 0.05), 2: (0.9, 0.05)},
    "postcode_level": {0: (0.1, 0.9), 1: (0.9, 0.1)},
}


def _pairs_within(members: Column) -> Column:
    """Unordered pairs among as many members, in whole numbers."""
    return F.shiftright(members * (members - 1), 1)


def union_pairs(spark, data_dir, keys, carry=()) -> DataFrame:
    """(unique_id_l, unique_id_r, keys) of the record pairs that agree on at least one of ``keys``.

    Record columns in ``carry`` come along from both sides. Every record brings
    the values of all keys, so a pair is made under the first key it agrees on
    and names the others at once; pairs are never brought together again.
    """
    used = sorted({column for columns in keys.values() for column in columns})
    current = latest_copies(T.person_records(spark, data_dir), columns=sorted({*used, *carry}))
    value = {c: F.nullif(F.lower(F.trim(c)) if c in NAME_COLUMNS else F.col(c).cast("string"), F.lit("")) for c in used}
    places = F.array(*[F.when(F.concat(*[value[c] for c in columns]).isNotNull(),
                              F.struct(F.lit(i).alias("nth"), F.xxhash64(*[value[c] for c in columns]).alias("place")))
                       for i, columns in enumerate(keys.values())])
    keyed = current.select("unique_id", *[value[c].alias(f"key_{c}") for c in used], *carry,
                           F.inline(F.array_compact(places)))
    pairs = salted_self_join_pairs(keyed, ["nth", "place"], carry=[*[f"key_{c}" for c in used], *carry])

    def agree(columns) -> Column:
        return reduce(and_, [F.coalesce(F.col(f"key_{c}_l") == F.col(f"key_{c}_r"), F.lit(False)) for c in columns])

    first = F.lit(None).cast("int")
    for i, columns in reversed(list(enumerate(keys.values()))):
        first = F.when(agree(columns), i).otherwise(first)
    return pairs.where(F.col("nth") == first).select(
        "unique_id_l", "unique_id_r",
        F.array_compact(F.array(*[F.when(agree(keys[name]), F.lit(name)) for name in sorted(keys)])).alias("keys"),
        *[f"{c}{side}" for c in carry for side in ("_l", "_r")])


def blocking_rule_union_pairs(spark, data_dir, keys=None, output_dir=None):
    """Unordered record pairs that agree on at least one blocking key, with the keys they agree on.

    ``keys`` maps a name to the columns that must agree. A record with a null
    or empty part takes no part in that key. The pair table is written to
    ``output_dir`` and read back.
    """
    target = output_dir or scratch_path(spark, "blocked_union")
    union_pairs(spark, data_dir, keys or BLOCKING_KEYS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def blocking_rule_coverage(spark, data_dir, keys=None):
    """Per blocking key, in order: pairs and true matches, in all and beyond the keys before it."""
    keys = keys or BLOCKING_KEYS
    current = latest_copies(T.person_records(spark, data_dir), columns=["cluster"]).select("unique_id", "cluster")
    pairs = union_pairs(spark, data_dir, keys, carry=["cluster"])
    match = F.col("cluster_l") == F.col("cluster_r")
    sums, seen = [], F.lit(False)
    for i, name in enumerate(keys):
        agree = F.array_contains("keys", name)
        sums += [F.count_if(test).alias(f"{column}{i}") for column, test in (
            ("pairs", agree), ("new_pairs", agree & ~seen), ("matches", agree & match),
            ("new_matches", agree & ~seen & match), ("found", (agree | seen) & match))]
        seen = seen | agree
    true_pairs = (current.where("cluster is not null").groupBy("cluster").agg(F.count("*").alias("n"))
                  .agg(F.sum(_pairs_within(F.col("n")))).scalar())
    rows = F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(name).alias("blocking_key"),
        *[F.col(f"{column}{i}").alias(column) for column in ("pairs", "new_pairs", "matches", "new_matches", "found")])
        for i, name in enumerate(keys)])
    return (pairs.agg(*sums).select(F.inline(rows)).withColumn("true_pairs", true_pairs)
            .select("position", "blocking_key", "pairs", "new_pairs", "matches", "new_matches",
                    F.when(F.col("true_pairs") > 0, F.col("found") / F.col("true_pairs")).alias("recall_so_far")))


def linkage_metrics(members: DataFrame) -> DataFrame:
    """Pairwise precision, recall and F1 of ``members`` (entity_id, cluster), a row per record.

    Pairs are never formed: group sizes per entity, per cluster and per both
    give all three counts. A null cluster is shared with nobody.
    """
    entity, cluster = F.grouping("entity_id") == 0, F.grouping("cluster") == 0
    sizes = members.groupingSets([["entity_id"], ["cluster"], ["entity_id", "cluster"]], "entity_id", "cluster").agg(
        F.count("*").alias("n"), entity.alias("by_entity"), cluster.alias("by_cluster"))
    by_entity, by_cluster, known = F.col("by_entity"), F.col("by_cluster"), F.col("cluster").isNotNull()

    def total(test):
        return F.coalesce(F.sum(F.when(test, _pairs_within(F.col("n")))), F.lit(0))

    counts = sizes.agg(total(by_entity & ~by_cluster).alias("predicted_pairs"),
                       total(~by_entity & by_cluster & known).alias("true_pairs"),
                       total(by_entity & by_cluster & known).alias("correct_pairs"))
    both = F.col("predicted_pairs") + F.col("true_pairs")
    return counts.select(
        "*", F.when(F.col("predicted_pairs") > 0, F.col("correct_pairs") / F.col("predicted_pairs")).alias("precision"),
        F.when(F.col("true_pairs") > 0, F.col("correct_pairs") / F.col("true_pairs")).alias("recall"),
        F.when(both > 0, 2 * F.col("correct_pairs") / both).alias("f1"))


def cluster_linkage_metrics(spark, data_dir):
    """How well the entities of ``cluster_matched_pairs`` agree with the known clusters, over all records."""
    current = latest_copies(T.person_records(spark, data_dir), columns=["cluster"]).select("unique_id", "cluster")
    return linkage_metrics(cluster_matched_pairs(spark, data_dir).join(current, "unique_id"))


def predict_match_probability(spark, data_dir, output_dir=None):
    """Match weight and probability of every clean candidate pair, estimated without labels.

    The pairs' agreement levels are written once. Their counts per pattern, at
    most a few dozen rows, give m, u and the share of matches; these are
    logged, and the scored pair table is written to ``output_dir``.
    """
    staged = scratch_path(spark, "agreement_levels")
    levels = list(START)
    (pattern_pairs(spark, data_dir)
     .select(F.col("unique_id_l").alias("id_low"), F.col("unique_id_r").alias("id_high"), *levels)
     .write.parquet(staged))
    pairs = spark.read.parquet(staged)
    counts = {tuple(row[:-1]): row[-1] for row in pairs.groupBy(*levels).count().collect()}
    share, probabilities = smoothed_em(counts, list(START.values()))
    log.info("share of matches: %s", share)
    weight = F.lit(match_weight(share, 1 - share))
    for column, fitted in zip(levels, probabilities):
        log.info("%s, m and u by level: %s", column, fitted)
        evidence = F.lit(0.0)
        for level, (m, u) in fitted.items():
            evidence = F.when(F.col(column) == level, match_weight(m, u)).otherwise(evidence)
        weight = weight + evidence
    target = output_dir or scratch_path(spark, "match_probabilities")
    (pairs.withColumn("match_weight", weight)
     .withColumn("match_probability", 1 / (1 + F.pow(F.lit(2.0), -F.col("match_weight"))))
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)


# Rows that are counted at a time, besides those of the last value.
COUNTED_ROWS = 200_000
KEY_COLUMNS = ("first_name", "surname", "dob", "birth_place", "postcode_fake", "gender")


def _agreements(lead: int, others: list[int]):
    """For rows in order of column ``lead``: pairs and matches of every column set of it and some of ``others``.

    Batches hold a column of codes per text column, 0 where it has no value, then cluster and members.
    Rows with one value of ``lead`` are counted together, many values at a time.
    """
    def pairs_in(codes: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, int]:
        _, group = np.unique(codes, return_inverse=True)
        sizes = np.bincount(group, members).astype(np.int64)
        return group, int((sizes * (sizes - 1) // 2).sum())

    def count(table: pd.DataFrame) -> pd.DataFrame:
        codes = {i: pd.factorize(table[f"c{i}"])[0].astype(np.int64) for i in (lead, *others)}
        known = {i: table[f"c{i}"].notna().to_numpy() for i in others}
        cluster, members = pd.factorize(table["cluster"])[0].astype(np.int64), table["members"].to_numpy()
        found = []

        def extend(key: int, rows: np.ndarray, group: np.ndarray, rest: list[int]) -> None:
            group, pairs = pairs_in(group, members[rows])
            _, matches = pairs_in(group * (len(table) + 1) + cluster[rows], members[rows])
            found.append((key, pairs, matches))
            for at, i in enumerate(rest):
                held = known[i][rows]
                extend(key | 1 << i, rows[held], group[held] * (len(table) + 1) + codes[i][rows[held]], rest[at + 1:])

        extend(1 << lead, np.arange(len(table)), codes[lead], others)
        return pd.DataFrame(found, columns=["key", "pairs", "matches"])

    def run(batches):
        held = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            one_value = held[0][f"c{lead}"].iloc[0] == batch[f"c{lead}"].iloc[-1]
            if one_value or sum(map(len, held)) < COUNTED_ROWS:
                continue
            table = pd.concat(held)
            # The last value may go on in the next batch.
            open_value = (table[f"c{lead}"] == table[f"c{lead}"].iloc[-1]).to_numpy()
            yield count(table[~open_value])
            held = [table[open_value]]
        if sum(map(len, held)):
            yield count(pd.concat(held))

    return run


def find_blocking_keys(spark, data_dir, columns=KEY_COLUMNS, pairs_per_record=10):
    """Every set of ``columns`` as a blocking key: pairs to compare and known matches among them.

    A key is suggested when it gives at most ``pairs_per_record`` pairs a
    record and no smaller key within it does. Pairs are counted from group
    sizes, never made. A column set is a number with one bit per column; there
    are 2^n - 1 of them for n columns. Records are dealt out once per column, by
    its values, and all sets in which no other column has more different values
    are counted there.
    """
    names = sorted(columns)
    sets = 2 ** len(names) - 1
    current = latest_copies(T.person_records(spark, data_dir), columns=[*names, "cluster"])
    value = {c: F.nullif(F.lower(F.trim(c)) if c in NAME_COLUMNS else F.col(c), F.lit("")) for c in names}

    def has(key: Column, i: int) -> Column:
        return key.bitwiseAND(F.lit(1 << i)) != 0

    valued = current.select("cluster", *[value[c].alias(f"c{i}") for i, c in enumerate(names)])
    variety = valued.agg(*[F.approx_count_distinct(f"c{i}") for i in range(len(names))]).first()
    order = sorted(range(len(names)), key=lambda i: -variety[i])
    counted = []
    for at, lead in enumerate(order):
        used = [f"c{i}" for i in order[at:]]
        alike = valued.where(F.col(f"c{lead}").isNotNull()).groupBy("cluster", *used).agg(F.count(F.lit(1)).alias("members"))
        if len(used) == 1:
            # The column with the fewest values, on its own: reduced where the records lie.
            counted.append(alike.groupBy(*used).agg(F.sum("members").alias("members"),
                                                    F.sum(_pairs_within(F.col("members"))).alias("matches"))
                           .agg(F.lit(1 << lead).alias("key"), F.sum(_pairs_within(F.col("members"))).alias("pairs"),
                                F.sum("matches").alias("matches")))
            continue
        counted.append(alike.repartition(f"c{lead}").sortWithinPartitions(f"c{lead}").mapInPandas(
            _agreements(lead, order[at + 1:]), "key int, pairs long, matches long"))
    counts = reduce(DataFrame.unionByName, counted).groupBy("key").agg(
        F.sum("pairs").alias("pairs"), F.sum("matches").alias("matches"))
    totals = (current.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
              .agg(F.coalesce(F.sum("members"), F.lit(0)).alias("records"),
                   F.coalesce(F.sum(_pairs_within(F.col("members"))), F.lit(0)).alias("known")))
    none = F.lit(0).cast("long")
    rated = (spark.range(1, sets + 1).select(F.col("id").cast("int").alias("key"))
             .join(counts, "key", "left").crossJoin(totals)
             .select("key", F.coalesce("pairs", none).alias("pairs"), F.coalesce("matches", none).alias("matches"),
                     "known", (F.coalesce("pairs", none) <= F.col("records") * pairs_per_record).alias("affordable")))
    # One row per column set, so all of them fit one array.
    together = rated.agg(F.collect_list(F.struct(*rated.columns)).alias("rows"),
                         F.collect_list(F.when(F.col("affordable"), F.col("key"))).alias("enough"))
    key = F.col("row.key")
    smaller = F.exists("enough", lambda other: (other != key) & (other.bitwiseAND(key) == other))
    return together.select("enough", F.explode("rows").alias("row")).select(
        F.concat_ws(",", *[F.when(has(key, i), F.lit(c)) for i, c in enumerate(names)]).alias("blocking_key"),
        "row.pairs", "row.matches",
        F.when(F.col("row.known") > 0, F.col("row.matches") / F.col("row.known")).alias("recall"),
        (F.col("row.affordable") & ~smaller).alias("suggested"))


def explain_missed_matches(spark, data_dir, threshold=0.9, days=5, output_dir=None):
    """Known matches that deduplication left in different entities, with what kept them apart.

    ``compared`` tells whether the pair was looked at at all: blocked by
    surname and birth date, or proposed. The scores are those that
    deduplication uses. The pairs are written to ``output_dir`` and read back;
    their number per reason is logged.
    """
    current = latest_copies(T.person_records(spark, data_dir), columns=["cluster", "full_name", "surname", "dob"])
    entities = deduplicate_person_records(spark, data_dir, threshold=threshold, days=days)
    surname = F.nullif(F.lower(F.trim("surname")), F.lit(""))
    known = (current.join(entities.select("unique_id", "entity_id"), "unique_id")
             .select("unique_id", "cluster", "full_name", "dob", surname.alias("surname_key"), "entity_id"))
    missed = salted_self_join_pairs(known, ["cluster"], carry=["full_name", "dob", "surname_key", "entity_id"]).where(
        "entity_id_l <> entity_id_r")
    blocked = ((F.col("surname_key_l") == F.col("surname_key_r")) & (F.col("dob_l") == F.col("dob_r"))
               & (F.col("dob_l") != ""))
    # Scored where they are made, so that only ids and scores meet the proposed pairs.
    scored = missed.select("unique_id_l", "unique_id_r", F.coalesce(blocked, F.lit(False)).alias("blocked"),
                           jaro_winkler_udf("full_name_l", "full_name_r").alias("jaro_winkler"),
                           C.abs_day_diff(C.strict_date("dob_l"), C.strict_date("dob_r")).alias("dob_days"))
    proposed = (T.candidate_pairs(spark, data_dir)
                .select(F.least("unique_id_l", "unique_id_r").alias("unique_id_l"),
                        F.greatest("unique_id_l", "unique_id_r").alias("unique_id_r"))
                .distinct().withColumn("proposed", F.lit(True)))
    explained = (scored.join(proposed, ["unique_id_l", "unique_id_r"], "left")
                 .select("unique_id_l", "unique_id_r",
                         (F.coalesce("proposed", F.lit(False)) | F.col("blocked")).alias("compared"),
                         "jaro_winkler", "dob_days")
                 .withColumns({"name_ok": F.col("jaro_winkler") >= threshold, "dob_ok": F.col("dob_days") <= days}))
    target = output_dir or scratch_path(spark, "missed_matches")
    explained.write.mode("overwrite").parquet(target)
    result = spark.read.parquet(target)
    for row in result.groupBy("compared", "name_ok", "dob_ok").count().collect():
        log.info("missed matches with compared %s, name_ok %s, dob_ok %s: %d", *row)
    return result
