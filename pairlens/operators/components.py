"""Connected components of a large undirected graph, as DataFrame iterations.

Alternating large-star and small-star steps: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows, until each
component is a star around its smallest node. The number of steps grows with
the logarithm of the component size, and no step holds more edges than there
were at the start. Only nodes with edges take part.

Before the first step every task replaces the edges it holds by a star around
the smallest node of each group that they connect. A group of n nodes may come
with an edge for each of its n(n-1)/2 pairs; n-1 of them are shuffled. Most nodes
then have a single edge, to a smaller node. They wait outside the steps and take
that node's root in the end.

Each step writes the smallest neighbours and the edges to the shared checkpoint
folder. Lineage stays one step long, a lost executor repeats at most one step,
and because both sides of a step's join are read from files and shuffled for
that join alone, adaptive execution can split the partition of a node that
touches a large part of all edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.config import shared_dir

BLOCK_EDGES = 1_000_000                 # edges that a task connects at once


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) for every node but the smallest, its root, of each group that the edges (a, b) connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        root = root[root]
    held = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[held], nodes[root[held]]


def _connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer edges (a, b) with a > b that connect the same nodes."""
    held, size = [], 0

    def stars() -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(ends) for ends in local_stars(a, b)], ["a", "b"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK_EDGES:
            yield stars()
            held, size = [], 0
    if size:
        yield stars()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (a, b) with a > b; returns distinct edges of the same form."""
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least")).checkpoint()
    moved = (around.join(least, F.col("a") == F.col("node"))
             .where(F.col("b") > F.col("a") if large else F.lit(True))
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    if not large:
        moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct().checkpoint()


def _rooted(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, root) for every node with an edge to another node, but for the roots."""
    shared_dir(edges.sparkSession)
    pairs = (edges.select(F.greatest(src, dst).cast("long").alias("a"), F.least(src, dst).cast("long").alias("b"), src, dst)
             .where(F.col(src) != F.col(dst)).select("a", "b").mapInArrow(_connected, "a long, b long").checkpoint())
    around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    leaves = (around.groupBy("a").agg(F.min("b").alias("b"), F.max("b").alias("most"))
              .where((F.col("b") == F.col("most")) & (F.col("b") < F.col("a"))).select("a", "b").checkpoint())
    joined = pairs.join(leaves.select("a"), "a", "left_anti").distinct().checkpoint()
    before, now = None, _state(joined)
    while now != before:
        joined = _star(_star(joined, large=True), large=False)
        before, now = now, _state(joined)
    roots = joined.select(F.col("a").alias("b"), F.col("b").alias("root"))
    return (joined.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(leaves.join(roots, "b", "left").select(F.col("a").alias("node"), F.coalesce("root", "b").alias("root"))))


def component_stars(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, root) for every node with an edge to another node; root is its component's smallest node.

    Nodes are whole numbers. A root is listed with itself. Edge order, direction
    and repeats do not matter; an edge with a null end links nothing.
    """
    stars = _rooted(edges, src, dst)
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "unique_id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, entity_id) with entity_id the smallest node id in the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``. Nodes
    without edges are their own entity.
    """
    stars = _rooted(edges, src, dst).withColumnRenamed("node", "member")
    known = nodes.select(F.col(node)).distinct()
    return (known.join(stars, F.col(node) == F.col("member"), "left")
            .select(node, F.coalesce("root", node).alias("entity_id")))
