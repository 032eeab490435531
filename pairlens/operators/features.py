"""Per-record features that comparison levels read, prepared once per record.

Preparing on records (one row per id) instead of on pairs means the roll-ups,
coordinate lookups and vector norms are computed once per record, not once
per pair that mentions it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.operators.levels import prepare_vectors
from pairlens.operators.records import latest_copies, parse_dates
from pairlens.operators.rollups import cluster_token_arrays, cluster_value_arrays, unique_centroids


def model_vectors(vectors: DataFrame, model: str = "name-v1") -> DataFrame:
    """(unique_id, vector) for one model; repeated rows are identical copies."""
    return (vectors.where(F.col("model") == model)
            .select("unique_id", "vector").dropDuplicates(["unique_id"]))


def record_features(records: DataFrame, *, arrays: bool = False, tokens: bool = False,
                    centroids: DataFrame | None = None, vectors: DataFrame | None = None,
                    model: str = "name-v1", token_records: DataFrame | None = None,
                    keep=None) -> DataFrame:
    """The latest copy of every record, with the requested features attached.

    ``keep`` names the record columns the caller reads; only those (and what
    the features need) enter the latest-copy aggregate, so the scan reads
    only them. Without it every column is kept.

    arrays: the cluster's sorted distinct postcodes (``postcode_array``).
    tokens: the cluster's token array (``token_freq_array``), computed over
    ``token_records`` (default ``records``).
    centroids: ``lat``/``lng`` of the record's exact postcode match.
    vectors: the model's vector as array<double> (null unless usable) and its
    squared norm ``vector_norm2``.
    A ``dob_date`` in ``keep`` is the birth date read from its text.
    """
    base = records
    if keep is not None:
        needed = {"unique_id", "ingested_at", *keep}
        if "dob_date" in keep:
            needed.add("dob")
        if arrays or tokens:
            needed.add("cluster")
        if centroids is not None:
            needed.add("postcode_fake")
        base = records.select(*[c for c in records.columns if c in needed])
    feats = latest_copies(base)
    if keep is not None and "dob_date" in keep:
        feats = parse_dates(feats)
    if arrays:
        feats = feats.join(cluster_value_arrays(records), "cluster", "left")
    if tokens:
        feats = feats.join(cluster_token_arrays(records if token_records is None else token_records),
                           "cluster", "left")
    if centroids is not None:
        pts = unique_centroids(centroids)
        feats = (feats.join(pts, feats["postcode_fake"] == pts["postcode"], "left").drop("postcode"))
    if vectors is not None:
        feats = prepare_vectors(feats.join(model_vectors(vectors, model), "unique_id", "left"))
    return feats
