"""Exact k-means over integer vectors, with a vantage-point tree over the centroids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk.llm.storage import load, materialise

#: Components are clipped here, so that the distance of any two vectors of up to 64 components fits a long.
LIMIT = 1 << 27
#: What rounding may take off a bound, as a share of the distances that it comes from.
SLACK = 1e-9


class Node(NamedTuple):
    """A ball of centroids. ``members`` are those measured here: all of a leaf's, or a branch's vantage point.

    A branch has two ``children``, each with the least and the greatest
    distance of its centroids from the vantage point.
    """

    members: np.ndarray
    children: tuple[tuple[int, float, float], ...] = ()


def squared_distances(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point from the centroid."""
    apart = points - centroid
    return np.einsum("ij,ij->i", apart, apart)


def vantage_tree(centroids: np.ndarray, leaf: int = 4) -> list[Node]:
    """The tree's nodes, the root first. A branch's other centroids are halved by their distance from its vantage point."""
    nodes: list[Node] = []

    def grow(members: np.ndarray) -> int:
        place = len(nodes)
        nodes.append(Node(members))
        if len(members) <= leaf:
            return place
        # the one farthest from the others' mean parts them best
        start = centroids[members]
        vantage = int(squared_distances(start, start.mean(axis=0).astype(np.int64)).argmax())
        rest = np.delete(members, vantage)
        away = np.sqrt(squared_distances(centroids[rest], start[vantage]))
        order = away.argsort(kind="stable")
        halves = np.array_split(order, 2)
        nodes[place] = Node(members[[vantage]], tuple((grow(rest[h]), away[h].min(), away[h].max()) for h in halves))
        return place

    if len(centroids):
        grow(np.arange(len(centroids)))
    return nodes


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid, the smaller number on a tie.

    Each point goes through the tree best-first: it always takes the open node
    with the lowest bound, and is done when that bound exceeds its best distance.
    An equal bound is still looked into, as a tie may hide there. In each turn all
    points that take the same node are measured together.
    """
    best = np.full(len(points), np.iinfo(np.int64).max)
    cluster = np.full(len(points), len(centroids), np.int32)
    bound = np.full((len(points), len(tree)), np.inf)
    bound[:, 0] = 0
    rows = np.arange(len(points))
    while len(rows):
        node = bound[rows].argmin(axis=1)
        low = bound[rows, node]
        live = low <= np.sqrt(best[rows])
        rows, node, low = rows[live], node[live], low[live]
        order = node.argsort(kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(node[order])) + 1) if len(rows) else ():
            at, place = rows[own], int(node[own[0]])
            bound[at, place] = np.inf
            for c in tree[place].members:
                away = squared_distances(points[at], centroids[c])
                closer = (away < best[at]) | ((away == best[at]) & (c < cluster[at]))
                best[at[closer]], cluster[at[closer]] = away[closer], c
            for child, least, greatest in tree[place].children:  # ``away`` is the distance from the vantage point
                reach = np.sqrt(away)
                bound[at, child] = np.maximum(low[own], np.maximum(reach - greatest, least - reach) - SLACK * (reach + greatest))
    return cluster, best


def whole_vectors(vectors: DataFrame, row_id: str, vector: str, size: int, scale: int) -> DataFrame:
    """(id, v): floor(``scale`` * x) for the components x of vectors with ``size`` of them, all finite."""
    schema = T.StructType([T.StructField("id", vectors.schema[row_id].dataType), *T.StructType.fromDDL("v array<int>").fields])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
            values = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            finite = np.isfinite(values).all(axis=1)
            with np.errstate(over="ignore"):
                whole = np.clip(np.floor(values[finite] * scale), -LIMIT, LIMIT).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, whole.size + 1, size, dtype=np.int32)), pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(finite)), lists], ["id", "v"])

    return vectors.select(F.col(row_id).alias("id"), F.col(vector).cast("array<double>").alias("v")).mapInArrow(convert, schema)


def _points(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _sums_by_cluster(whole: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number and componentwise sum of the vectors nearest to each centroid. Each task sends one row for a centroid."""
    k, size = centroids.shape
    shared = whole.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, tree = shared.value
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            points = _points(batch.column(0), size)
            cluster, _ = nearest_centroids(points, centres, tree)
            order = cluster.argsort(kind="stable")
            own, first = np.unique(cluster[order], return_index=True)
            if len(own):
                total[own, :size] += np.add.reduceat(points[order], first, axis=0)
                total[:, size] += np.bincount(cluster, minlength=k)
        seen = np.flatnonzero(total[:, size])
        part = np.tile(np.arange(size + 1, dtype=np.int32), len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(seen, size + 1).astype(np.int32)), pa.array(part), pa.array(total[seen].ravel())], ["cluster", "part", "n"])

    sums = whole.select("v").mapInArrow(add_up, "cluster int, part int, n long").groupBy("cluster", "part").agg(F.sum("n").alias("n"))
    found: dict[int, list[int]] = {}
    for r in sums.orderBy("cluster", "part").collect():  # at most k times (size + 1) rows
        found.setdefault(r.cluster, []).append(r.n)
    shared.unpersist()
    return {c: (row[-1], row[:-1]) for c, row in found.items()}


def cluster_vectors(
    vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """(``row_id``, cluster, distance) of each vector after ``rounds`` of k-means, and the centroids.

    Components are taken as whole numbers, floor(``scale`` * x), so that sums,
    means and distances are exact and the result doesn't depend on how the table
    is partitioned. Centroids start as the ``k`` vectors whose ids hash lowest. A
    round moves each to the floor of its vectors' mean; one without vectors stays.

    Vectors of another length than ``size``, and those with a null or non-finite
    component, are left out. Repeated rows count each; a null id hashes as ''.
    Without vectors there are no centroids and no rows. Components count as at
    most 2^27 either way. The driver holds only ``k`` vectors.
    """
    whole = materialise(whole_vectors(vectors, row_id, vector, size, scale), "whole-vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.select("v", hashed.alias("hashed")).orderBy("hashed", "v").limit(k).collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        for c, (n, total) in _sums_by_cluster(whole, centroids).items():
            centroids[c] = [s // n for s in total]
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))
    schema = T.StructType([T.StructField(row_id, whole.schema["id"].dataType), *T.StructType.fromDDL("cluster int, distance long").fields])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = nearest_centroids(_points(batch.column(1), size), *shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], schema.fieldNames())

    return whole.mapInArrow(assign, schema), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the clusters' and the total inertia, and a checksum of the centroid."""
    rows, centroids = cluster_vectors(load(spark, tables_dir, "embeddings"))
    rows = materialise(rows, "vector-clusters")
    sums = {r.cluster: r.s for r in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}  # a row for each centroid
    checksums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = [(c, s, sum(sums.values()), checksums[c]) for c, s in sums.items()]
    of_cluster = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
