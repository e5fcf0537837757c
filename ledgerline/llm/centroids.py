"""Clustering of embeddings around centroids, by population counts of bit planes.

The components of a vector become small integers.  Bit k of all 64 of them makes
one 64-bit word, the k-th plane.  The number of common bits of a vector's plane and
a centroid's plane, weighted by both places, adds up to their exact dot product, and
so to exact squared distances; no rounding depends on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .textbytes import map_batches

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
#: Integers for one unit of a component.
SCALE = 64
#: Integers are held to this size, so that all squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Rows that are compared with the centroids at a time.
BLOCK = 8_192


def plane_weights(count: int) -> np.ndarray:
    """What a bit of each plane is worth; the last plane holds the sign."""
    weights = np.int64(1) << np.arange(count, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(values: np.ndarray) -> np.ndarray:
    """The bit planes of each row of 64 integers, as many as the largest of all needs."""
    count = max(int(values.max(initial=0)).bit_length(), int(-values.min(initial=0) - 1).bit_length() if values.min(initial=0) < 0 else 0) + 1
    bits = (values[:, None, :] >> np.arange(count)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64).reshape(len(values), count)


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot products of all rows of ``planes`` with all rows of ``others``."""
    out = np.zeros((len(planes), len(others)), np.int64)
    for i, a in enumerate(plane_weights(planes.shape[1])):
        for j, b in enumerate(plane_weights(others.shape[1])):
            out += np.bitwise_count(planes[:, i, None] & others[None, :, j]).astype(np.int64) * (a * b)
    return out


def plane_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of each of the 64 components over all rows."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), bitorder="little").reshape(len(planes), planes.shape[1], DIMENSIONS)
    return plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def nearest(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (of equally near ones the first), and the squared distance."""
    away = squares[:, None] - 2 * dot_products(planes, to_planes(centroids)) + (centroids * centroids).sum(axis=1)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(best)), best]


def _pack(batch: pa.RecordBatch) -> pa.RecordBatch:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, DIMENSIONS)
    values = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    planes = to_planes(values)
    packed = pa.Array.from_buffers(pa.binary(), len(planes), [None, pa.py_buffer((np.arange(len(planes) + 1) * 8 * planes.shape[1]).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(planes))])
    return pa.RecordBatch.from_arrays([batch.column("id"), packed, pa.array((values * values).sum(axis=1))], ["id", "planes", "square"])


def _blocks(batches):
    """Rows with equally many planes: the batch, their places in it, planes and squared lengths."""
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(at, BLOCK)
            size = np.diff(np.frombuffer(batch.column("planes").buffers()[1], np.int32)[batch.column("planes").offset :][: batch.num_rows + 1])
            square = batch.column("square").to_numpy()
            for n in np.unique(size):
                rows = np.flatnonzero(size == n)
                some = batch.take(pa.array(rows))
                yield some, np.frombuffer(b"".join(some.column("planes").to_pylist()), np.uint64).reshape(len(rows), -1), square[rows]


def _summed(centroids: np.ndarray):
    """A row per cluster and task: number of rows and component sums."""

    def run(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), DIMENSIONS), np.int64)
        for _, planes, square in _blocks(batches):
            cluster, _ = nearest(planes, square, centroids)
            for c in np.unique(cluster):
                own = planes[cluster == c]
                count[c] += len(own)
                total[c] += plane_sums(own)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(count[held]), *(pa.array(total[held, k]) for k in range(DIMENSIONS))], ["cluster", "n", *(f"s{k}" for k in range(DIMENSIONS))])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches):
        for batch, planes, square in _blocks(batches):
            cluster, away = nearest(planes, square, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(away)], ["id", "cluster", "distance"])

    return run


def _integers(planes: bytes) -> np.ndarray:
    """The 64 integers of one packed vector."""
    bits = np.unpackbits(np.frombuffer(planes, np.uint8), bitorder="little").reshape(-1, DIMENSIONS)
    return plane_weights(len(bits)) @ bits.astype(np.int64)


def cluster(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of each vector (``id``, ``cluster``, squared ``distance``), and the centroids.

    Vectors with other than 64 components, or with one that is null or not finite, are left out.  A component x counts as floor(64 x), held to 2^27 on either side.  The first centroids are the vectors whose ids have the smallest hashes; each of ``rounds`` moves every centroid to the floor of its vectors' mean, and an empty one stays.  Equally near centroids: the first.  Equal vectors have equal results; fewer vectors than ``clusters`` make fewer centroids, an empty table none; other columns are ignored."""
    kept = vectors.select(F.col(id_column).alias("id"), F.col(column).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kept = kept.filter((F.size("vector") == DIMENSIONS) & F.forall("vector", finite))
    kind = kept.schema["id"].dataType.simpleString()
    packed = materialize(map_batches(kept, lambda batches: map(_pack, batches), f"id {kind}, planes binary, square long"), "planes")
    # a fixed number of rows, whatever the number of vectors
    first = packed.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "planes").limit(clusters).collect()
    centroids = np.array([_integers(r.planes) for r in first], np.int64).reshape(-1, DIMENSIONS)
    columns = [f"s{k}" for k in range(DIMENSIONS)]
    for _ in range(rounds if len(first) else 0):
        sums = map_batches(packed, _summed(centroids), "cluster int, n long, " + ", ".join(f"{c} long" for c in columns))
        centroids = centroids.copy()
        for r in sums.groupBy("cluster").agg(F.sum("n"), *(F.sum(c) for c in columns)).collect():
            centroids[r[0]] = [s // r[1] for s in r[2:]]
    if not len(first):
        return packed.select("id", F.lit(0).alias("cluster"), F.col("square").alias("distance")), centroids
    return map_batches(packed, _assigned(centroids), f"id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark, sf_dir: str) -> DataFrame:
    """All embeddings around 16 centroids, with the squared distances added up over each cluster and over all."""
    found, centroids = cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    found = materialize(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    sums = sums.select("cluster", "cluster_inertia", F.lit(sums.agg(F.sum("cluster_inertia")).first()[0]).cast("long").alias("inertia"), "centroid_sha256")
    # one row a cluster
    return found.join(F.broadcast(sums), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
