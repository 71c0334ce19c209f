"""Clusters of vectors around centroids, with most centroids ruled out by a few rotated coordinates.

Vectors are rounded to whole numbers, so distances, means and ties are exact
and every run gives the same clusters. Computing every distance in full would
cost a product of all components for every vector and centroid. Instead each
vector is stored with its coordinates along the leading principal axes and the
length of what they leave out. In this short form the distance of two vectors
is never more than their real one, so a centroid that is too far by the short
form needs no further look; only the others are compared in whole numbers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from epiframe.llm.common import map_batches, stored

_LIMIT = 1 << 27  # components beyond it are set to it: distances then fit 64 bits
_ROWS = 2048  # vectors compared at once
_LONGEST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of each component, for vectors of one size without gaps."""
    fits = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(_LIMIT))), F.lit(float(-_LIMIT)))).cast("int"))
    return vectors.where(fits).select("vec_id", whole.alias("whole"))


def principal_axes(whole: DataFrame, size: int, leading: int) -> np.ndarray:
    """The leading principal axes of all vectors, one a column; unit vectors where there are fewer than two."""
    if len(whole.take(2)) < 2:
        return np.eye(size, leading)
    vectors = whole.select(array_to_vector(F.col("whole").cast("array<double>")).alias("vector"))
    return PCA(k=leading, inputCol="vector", outputCol="rotated").fit(vectors).pc.toArray()


def short_form(whole: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates along the axes, then the length of the rest."""
    x = whole.astype(np.float64)
    lead = x @ axes
    rest = np.sqrt(np.maximum((x * x).sum(1) - (lead * lead).sum(1), 0))
    return np.column_stack([lead, rest])


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)


def nearest(whole: np.ndarray, short: np.ndarray, centroids: np.ndarray,
            short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of several, and its squared distance."""
    found = []
    for at in range(0, len(whole), _ROWS):
        x, s = whole[at:at + _ROWS], short[at:at + _ROWS]
        scale = (s * s).sum(1)[:, None] + (short_centroids * short_centroids).sum(1)
        # Less what rounding may add, so that no centroid is ruled out by an error in the last digits.
        least = scale - 2 * s @ short_centroids.T - 1e-9 * scale - 1e-6
        likely = ((x - centroids[least.argmin(1)]) ** 2).sum(1)
        row, number = np.nonzero(least <= likely[:, None])
        distance = ((x[row] - centroids[number]) ** 2).sum(1)
        order = np.lexsort((number, distance, row))
        first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
        found.append((number[first], distance[first]))
    return tuple(np.concatenate(part) for part in zip(*found))


def centroid_clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                      leading: int = 12, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` of moving them to their vectors' means.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Vectors of
    another size, null ones and those with a null or non-finite component are
    left out. The first centroids are the vectors whose SHA-256 of
    ``seed:vec_id`` comes first; repeated rows may start several equal
    centroids, of which only the first gets vectors. A centroid without
    vectors stays where it is. With fewer vectors than ``k``, each starts one.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distance summed over the cluster and over all; at most the largest long)
    and centroid_sha256 (of the components as decimals joined by commas).
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, size, scale), "centroids-whole")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = rows.orderBy(place.asc_nulls_last(), "whole").limit(k).collect()
    schema = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid_sha256 string")
    if not starts:
        return spark.createDataFrame([], schema)
    centroids = np.array([r.whole for r in starts], np.int64)
    axes = principal_axes(rows, size, min(leading, size))

    def shorten(batch: pa.RecordBatch) -> dict[str, object]:
        short = short_form(_matrix(batch.column("whole"), np.int64), axes)
        return {"vec_id": batch.column("vec_id"), "whole": batch.column("whole"), "short": pa.array(list(short))}

    rows = stored(map_batches(rows, "vec_id long, whole array<int>, short array<double>", shorten), "centroids-short")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _matrix(batch.column("whole"), np.int64)
        return whole, *nearest(whole, _matrix(batch.column("short"), np.float64), centroids,
                               short_form(centroids, axes))

    for _ in range(rounds):
        def sums(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> dict[str, object]:
            whole, cluster, _ = assigned(batch, centroids)
            total = np.zeros((len(centroids), size + 1), np.int64)
            np.add.at(total, cluster, np.column_stack([whole, np.ones(len(whole), np.int64)]))
            number, part = np.nonzero(np.broadcast_to(total[:, -1:] > 0, total.shape))
            return {"cluster": pa.array(number), "part": pa.array(part), "total": pa.array(total[number, part])}

        # At most k * (size + 1) rows reach the driver.
        moved = (map_batches(rows, "cluster long, part long, total long", sums)
                 .groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect())
        total = np.zeros((len(centroids), size + 1), np.int64)
        for r in moved:
            total[r.cluster, r.part] = r.total
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :-1] // total[filled, -1:]

    def assign(batch: pa.RecordBatch) -> dict[str, object]:
        _, cluster, distance = assigned(batch, centroids)
        return {"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster.astype(np.int32)),
                "distance": pa.array(distance)}

    found = stored(map_batches(rows, "vec_id long, cluster int, distance long", assign), "centroids-assigned")
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    as_long = lambda total: F.least(total, F.lit(_LONGEST).cast("decimal(38,0)")).cast("long")
    per_cluster = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)")).alias("sum"))
    everything = per_cluster.agg(F.sum("sum").alias("all"))
    # One row a centroid, so the broadcast side has at most k rows.
    report = (per_cluster.crossJoin(everything).join(digests, "cluster")
              .select("cluster", as_long(F.col("sum")).alias("cluster_inertia"),
                      as_long(F.col("all")).alias("inertia"), "centroid_sha256"))
    return found.join(F.broadcast(report), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
