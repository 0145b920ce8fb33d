"""Assign integer vectors to their nearest centroids, and move the centroids, exactly.

Vectors are ordered along a Hilbert curve, so that neighbours in the order are close in
space, and cut into blocks. A block stores the smallest and largest value of each
component, its box. The distance from a centroid to the box bounds the distance to every
vector inside from both sides: a centroid that is farther from the nearest point of the
box than another one is from the farthest point can't win any vector of the block. Only
the centroids left are compared with the vectors, all at once; a block with one
centroid left needs no comparison to tell the winner.

Everything is integer arithmetic, so no result depends on the order of the sums. Only
centroids, whose number and length are fixed, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.shared import read_table, stored

BLOCK = 256  # vectors
CURVE_BITS = 2  # of each component on the curve
LARGEST = 1 << 27  # of a component's size: squared distances of 64 components then fit 64 bits
EXACT_IN_DOUBLES = 1 << 20  # up to here 64-bit floating point gives exact distances, and faster

BLOCKS = "ids array<long>, vectors binary, low array<long>, high array<long>"


def integer_vectors(rows: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """(id, vector): each component x as floor(scale * x).

    Vectors that are null, have another length, or hold null or non-finite components take no
    part. Neither do those with a component of 2**27 or more after scaling.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    whole = rows.where((F.size(vector) == size) & usable)
    return whole.select(F.col(key).cast("long").alias("id"), scaled.alias("vector"))


def hilbert_keys(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on a Hilbert curve through the box from ``low`` to ``high``; equal sizes, so bytes compare like numbers.

    The curve's axes are turned and flipped level by level, from the largest cells to the smallest.
    """
    width = np.maximum(high - low, 1).astype(np.float64)
    cells = np.clip((vectors - low) / width * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
    top = 1 << (bits - 1)
    axes = range(cells.shape[1])
    level = top
    while level > 1:
        below = level - 1
        for axis in axes:
            flipped = (cells[:, axis] & level) > 0
            swapped = np.where(flipped, 0, (cells[:, 0] ^ cells[:, axis]) & below)
            cells[:, 0] ^= np.where(flipped, below, swapped)
            cells[:, axis] ^= swapped
        level >>= 1
    for axis in axes[1:]:
        cells[:, axis] ^= cells[:, axis - 1]
    turned = np.zeros(len(cells), np.int64)
    level = top
    while level > 1:
        turned ^= np.where(cells[:, -1] & level, level - 1, 0)
        level >>= 1
    cells ^= turned[:, None]
    planes = [(cells >> b) & 1 for b in reversed(range(bits))]
    return [key.tobytes() for key in np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def curve_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to 256 vectors that follow each other on the curve, stored."""
    bounds = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), F.max("col")).orderBy("pos").collect()
    if not bounds:
        return stored(vectors.sparkSession.createDataFrame([], BLOCKS), "vector-blocks")
    _, low, high = (np.array(x, np.int64) for x in zip(*bounds, strict=True))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = pa.array(hilbert_keys(_matrix(batch.column("vector")), low, high), pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, places], ["id", "vector", "place"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                matrix = _matrix(part.column("vector"))
                found.append((part.column("id").to_pylist(), matrix.tobytes(), matrix.min(0).tolist(), matrix.max(0).tolist()))
            if found:
                types = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "low", "high"])

    placed = vectors.mapInArrow(keyed, "id long, vector array<long>, place binary")
    # the id splits vectors that share a place
    ordered = stored(placed, "placed-vectors").repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return stored(ordered.select("id", "vector").mapInArrow(blocks, BLOCKS), "vector-blocks")


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some vector in the box."""
    beyond = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((beyond**2).sum(1) <= (across**2).sum(1).min())


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of the nearest centroid, the first of equals, and the squared distance."""
    kind = np.float64 if max(np.abs(vectors).max(), np.abs(centroids).max()) < EXACT_IN_DOUBLES else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    distances = (v**2).sum(1)[:, None] - 2 * (v @ c.T) + (c**2).sum(1)
    row = distances.argmin(1)
    return row, distances[np.arange(len(v)), row].astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, clusters, distances) of each block."""
    for batch in batches:
        for ids, data, low, high in zip(*batch.columns, strict=True):
            vectors = np.frombuffer(data.as_py(), np.int64).reshape(-1, centroids.shape[1])
            left = possible_centroids(low.values.to_numpy(), high.values.to_numpy(), centroids)
            row, distance = nearest(vectors, centroids[left])
            yield ids.values, vectors, left[row], distance


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), object)
        for _, vectors, clusters, _ in _assigned(batches, centroids):
            for cluster in np.unique(clusters):
                own = vectors[clusters == cluster]
                total[cluster] += np.append(own.sum(0), len(own))
        cluster, place = np.nonzero(total)
        values = pa.array([int(v) for v in total[cluster, place]], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), values], ["cluster", "place", "total"])

    parts = blocks.mapInArrow(sums, "cluster long, place long, total long")
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals[cluster, place] = int(total)
    moved = centroids.copy()
    for cluster in np.flatnonzero(totals[:, -1]):
        moved[cluster] = totals[cluster, :-1] // totals[cluster, -1]
    return moved


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 hashes, in that order; of repeated ids the smallest vectors first."""
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(drawn, "vector").limit(clusters).select("vector").collect()], np.int64)


def cluster_vectors(vectors: DataFrame, size: int, clusters: int, rounds: int, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector, and the centroids after ``rounds`` moves.

    ``vectors`` come from :func:`integer_vectors`. A vector belongs to the nearest centroid, of equally near ones
    to that with the smallest number; ``distance`` is squared. Ids may repeat; each row is a vector of its own. With fewer vectors than
    ``clusters`` there are as many centroids as vectors, and an empty table gives an empty one.
    """
    vectors = stored(vectors, "integer-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    blocks = curve_blocks(vectors, size)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved_centroids(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return stored(blocks.mapInArrow(assign, "id long, cluster int, distance long"), "clustered-vectors"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the 64-component embeddings, with each vector's squared distance to its centroid."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 64, 64)
    assigned, centroids = cluster_vectors(vectors, 64, clusters=16, rounds=3)
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [
        (cluster, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
        for cluster, own in inertia.items()
    ]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
