"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Each half of a vector is quantised on its own, so two short lists of centroids
divide the space into as many cells as there are pairs of centroids. A query
visits cells by the sum of its two halves' distances, nearest first, found with
a heap, until the cells visited hold enough entries; those entries are ranked
again by their exact cosine.

How many entries are enough depends on the data, so it is measured: for a
bounded number of sample queries the exact neighbours are found among all
vectors, and the share of entries to visit is the smallest that reaches the
wanted recall on them.

The vectors under one centroid of the first half, and the queries that reach
it, meet in tasks of bounded size, however many there are of either. Of equal
vectors only those with the smallest ids can be among the nearest, so the others
leave the index before anything is shuffled.

Defined results: a vector that is null, all zero, of another length than most,
or holds a null or a number that is not finite, and a vector without an id, takes
no part. An id stored with several vectors counts with the nearest of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlens.llm.texts import stored
from pairlens.sources.tables import table_path

TASK_VECTORS = 50_000
TASK_QUERIES = 10_000
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the vectors that have a direction, all of one length."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    found = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)))
    usual = found.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size(v) == (usual["length"] if usual else 0))


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, float) for v in column])


def _unit(x: np.ndarray) -> np.ndarray:
    # Divided by the largest part first, very large and very small numbers keep their squares.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] + (centroids * centroids).sum(1) - 2 * x @ centroids.T


def train_centroids(x: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """k-means centroids of the rows of ``x``, at most one for each different row."""
    rng = np.random.default_rng(0)
    different = np.unique(x, axis=0)
    centroids = different[rng.choice(len(different), min(count, len(different)), replace=False)]
    for _ in range(steps):
        nearest = _distances(x, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        members = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(members > 0, sums / np.maximum(members, 1), centroids)
    return centroids


def nearest_ranked(queries: pd.DataFrame, entries: pd.DataFrame, k: int, visits=None) -> pd.DataFrame:
    """(query_id, vec_id, score) of each query's ``k`` nearest entries, ties to smaller ids.

    ``visits(rows)``, if given, tells which entries each of these queries may see.
    """
    ids, own = entries["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    vectors, wanted = _unit(_matrix(entries["vector"])), _unit(_matrix(queries["vector"]))
    out = []
    for first in range(0, len(own), 256):
        rows = slice(first, first + 256)
        score = wanted[rows] @ vectors.T
        hidden = ids == own[rows, None]
        if visits is not None:
            hidden |= ~visits(rows)
        score[hidden] = -np.inf
        # Every entry within rounding of the k-th best stays until scores are exact.
        least = np.partition(score, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        query, entry = np.nonzero((score >= least[:, None] - 1e-12) & (score > -np.inf))
        out.append(pd.DataFrame({"query_id": own[rows][query], "vec_id": ids[entry],
                                 "score": (wanted[rows][query] * vectors[entry]).sum(axis=1)}))
    found = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    found = found.drop_duplicates(["query_id", "vec_id"])
    return found[found.groupby("query_id").cumcount() < k]


@dataclass
class MultiIndex:
    """Centroids of both halves and the number of entries in each pair's cell."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _distances(units[:, :half], self.first), _distances(units[:, half:], self.second)

    def cells(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.distances(units)
        return a.argmin(axis=1), b.argmin(axis=1)

    def reach(self, a: np.ndarray, b: np.ndarray, enough: int) -> float:
        """How far to go for ``enough`` entries: the summed distance of the last cell visited."""
        order_a, order_b = np.argsort(a), np.argsort(b)
        near_a, near_b = a[order_a].tolist(), b[order_b].tolist()
        sizes = self.sizes[np.ix_(order_a, order_b)].tolist()
        heap, seen, last = [(near_a[0] + near_b[0], 0, 0)], 0, 0.0
        while heap and seen < enough:
            last, i, j = heapq.heappop(heap)
            seen += sizes[i][j]
            if i + 1 < len(near_a):
                heapq.heappush(heap, (near_a[i + 1] + near_b[j], i + 1, j))
            # Each pair has one way in: along its row from the first column.
            if i == 0 and j + 1 < len(near_b):
                heapq.heappush(heap, (near_a[0] + near_b[j + 1], 0, j + 1))
        return last + 1e-9


def _sample(vectors: DataFrame, count: int, seed: int) -> pd.DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(count).toPandas()


def build_index(entries: DataFrame, centroids: int, sample_rows: int) -> tuple[MultiIndex, DataFrame]:
    """The index and its entries (a, b, vec_id, vector); codebooks are fitted on ``sample_rows`` vectors."""
    units = _unit(_matrix(_sample(entries, sample_rows, 0)["vector"]))
    half = units.shape[1] // 2
    index = MultiIndex(train_centroids(units[:, :half], centroids), train_centroids(units[:, half:], centroids), None)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = index.cells(_unit(_matrix(batch.column("vector").to_pylist())))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), *batch.columns],
                                                 names=["a", "b", *batch.schema.names])

    placed = stored(entries.mapInArrow(assign, "a int, b int, vec_id long, vector array<double>"), "index_entries")
    sizes = np.zeros((len(index.first), len(index.second)), np.int64)
    for row in placed.groupBy("a", "b").count().collect():
        sizes[row.a, row.b] = row["count"]
    return MultiIndex(index.first, index.second, sizes), placed


def entries_to_visit(index: MultiIndex, placed: DataFrame, queries: pd.DataFrame, k: int, recall: float) -> int:
    """How many entries a query has to visit for ``recall``, measured on sample queries against all entries."""
    def search(batches):
        for batch in batches:
            if batch.num_rows:
                entries = batch.to_pandas()
                best = nearest_ranked(queries, entries, k)
                cells = entries.drop_duplicates("vec_id").set_index("vec_id")[["a", "b"]]
                yield pa.RecordBatch.from_pandas(best.join(cells, on="vec_id"), preserve_index=False)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = (placed.mapInArrow(search, f"{FOUND}, a int, b int")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toPandas())
    row = pd.Series(np.arange(len(queries)), index=queries["query_id"])
    row = row[~row.index.duplicated()]
    a, b = index.distances(_unit(_matrix(queries["vector"])))
    needed = []
    for query_id, found in truth.groupby("query_id"):
        far = a[row[query_id]][:, None] + b[row[query_id]]
        needed += [int(index.sizes[far < far[i, j] + 1e-9].sum()) for i, j in zip(found["a"], found["b"])]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95, centroids: int = 64,
                       sample_rows: int = 20_000, sample_queries: int = 200, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` nearest vectors, found through the index.

    Both tables hold ``id_col`` and ``vector_col``; a query never finds its own
    id. ``recall`` is what the search is tuned for on ``sample_queries``
    queries. With more vectors, take ``centroids`` in proportion to the square
    root of their number.
    """
    every = usable_vectors(vectors, id_col, vector_col)
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    entries = every.withColumn("copy", F.dense_rank().over(by_id)).where(F.col("copy") <= k + 1).drop("copy")
    asked = usable_vectors(queries, id_col, vector_col).withColumnRenamed("vec_id", "query_id")
    spark = vectors.sparkSession
    if every.isEmpty() or asked.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, placed = build_index(entries, centroids, sample_rows)
    length = index.first.shape[1] + index.second.shape[1]
    asked = asked.where(F.size("vector") == length)
    sample = _sample(asked.withColumnRenamed("query_id", "vec_id"), sample_queries, 1).rename(columns={"vec_id": "query_id"})
    enough = entries_to_visit(index, placed, sample, k, recall) if len(sample) else 1

    # Tasks: entries under one centroid of the first half, in slices, by slices of the queries.
    entry_slices = np.maximum(1, -(-index.sizes.sum(axis=1) // TASK_VECTORS)).tolist()
    query_slices = max(1, -(-asked.count() // TASK_QUERIES))

    def route(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = index.distances(_unit(_matrix(batch.column("vector").to_pylist())))
                reach = [index.reach(x, y, enough) for x, y in zip(a, b)]
                lists = [np.flatnonzero(x + y.min() <= r).tolist() for x, y, r in zip(a, b, reach)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(reach), pa.array(lists, pa.list_(pa.int32()))],
                    names=[*batch.schema.names, "reach", "lists"])

    slices = F.array(*[F.lit(n) for n in entry_slices])
    routed = (stored(asked.mapInArrow(route, "query_id long, vector array<double>, reach double, lists array<int>"), "routed_queries")
              .select("query_id", "vector", "reach", F.explode("lists").alias("a"),
                      F.pmod(F.hash("query_id"), F.lit(query_slices)).alias("queries"))
              .withColumn("entries", F.explode(F.sequence(F.lit(0), F.get(slices, F.col("a")) - 1))))
    dealt = (placed.withColumn("entries", F.pmod(F.hash("vec_id"), F.get(slices, F.col("a"))))
             .withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_slices - 1)))))
    task = ["a", "entries", "queries"]

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        a, b = index.distances(_unit(_matrix(asking["vector"])))
        far_a, b_of = a[:, held["a"].iat[0]][:, None], held["b"].to_numpy()
        reach = asking["reach"].to_numpy()[:, None]
        return nearest_ranked(asking, held, k, lambda rows: far_a[rows] + b[rows][:, b_of] <= reach[rows])

    found = routed.groupBy(*task).cogroup(dealt.groupBy(*task)).applyInPandas(search, FOUND)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
