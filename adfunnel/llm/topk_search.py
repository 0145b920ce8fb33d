"""Exact nearest vectors by inner product from an impact-ordered index.

Vectors are dealt into blocks. In each block every dimension has a posting list
ordered by value and cut into segments of one quantised value. A query turns a
segment's bound into an impact, the most that the segment can add to a score
above the least that its dimension adds anyway, and takes segments of all
dimensions in falling order of impact. After each band of impacts it knows
how high every vector could still get. Once the vectors that could reach the best
k are few, they are scored exactly. So the search stops early only where the
bounds prove that nothing is lost, and the scores returned are exact.

Blocks of queries meet blocks of vectors, so the work spreads over
(number of vectors / block) x (number of queries / block) tasks' worth of rows,
and each pair of blocks sends back at most k rows for a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.shared import read_table, stored

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
LEVELS = 32  # quantised values in a posting list
#: Impact bands as shares of a query's largest impact; the last takes all that is left.
BANDS = (0.75, 0.6, 0.5, 0.4, 0.3, 0.0)


class ImpactIndex:
    """Posting lists of one block of integer vectors, shape (vectors, dimensions)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, self.dims = vectors.shape
        self.postings = np.argsort(-vectors, axis=0, kind="stable").T.copy()  # highest value first
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.width = np.maximum(1, -(-(high - low + 1) // LEVELS))
        level = (vectors - low) // self.width
        counts = np.stack([np.bincount(level[:, d], minlength=LEVELS)[::-1] for d in range(self.dims)])
        #: Segment s of dimension d is postings[d, starts[d, s]:starts[d, s + 1]].
        self.starts = np.concatenate([np.zeros((self.dims, 1), np.int64), counts.cumsum(axis=1)], axis=1)
        steps = np.arange(LEVELS - 1, -1, -1)
        self.segment_low = low[:, None] + steps * self.width[:, None]
        self.segment_high = self.segment_low + self.width[:, None] - 1
        self.filled = counts > 0

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores of every vector that can be among the best k, ties included."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        if n <= k or not len(used):
            return np.arange(n), self.vectors @ query
        q = query[used, None]
        impact = np.where(q > 0, q * self.segment_high[used], q * self.segment_low[used])
        filled = self.filled[used]
        impact -= np.where(filled, impact, np.iinfo(np.int64).max).min(axis=1)[:, None]
        impact = np.where(filled, impact, 0)
        slack = int((np.abs(query) * self.width).sum())  # how far quantised sums can lie above the exact ones
        gained, seen = np.zeros(n, np.int64), np.zeros(n, np.int64)
        taken = np.zeros_like(filled)
        for share in BANDS:
            floor = int(share * impact.max())
            band = filled & ~taken & (impact >= floor)
            taken |= band
            for row in np.flatnonzero(band.any(axis=1)):
                d, parts = used[row], np.flatnonzero(band[row])
                start, stop = self.starts[d, parts[0]], self.starts[d, parts[-1] + 1]
                members = self.postings[d, start:stop]
                sizes = self.starts[d, parts[0] + 1 : parts[-1] + 2] - self.starts[d, parts[0] : parts[-1] + 1]
                gained[members] += np.repeat(impact[row, parts[0] : parts[-1] + 1], sizes)
                seen[members] += 1
            reach = gained + (len(used) - seen) * floor
            safe = np.partition(gained, n - k)[n - k] - slack
            possible = np.flatnonzero(reach >= safe)
            if len(possible) <= max(4 * k, n // 64):
                break
        return possible, self.vectors[possible] @ query


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a list of (id, vector); shorter vectors are filled up with zeros."""
    ids, vectors = rows.field(0).to_numpy(), rows.field(1)
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(ids), max(1, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return ids, out


def _same_width(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, width - a.shape[1])))


def _search_blocks(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors = _matrix(batch.column("vectors")[i].values)
                query_ids, queries = _matrix(batch.column("queries")[i].values)
                width = max(vectors.shape[1], queries.shape[1])
                index = ImpactIndex(ids, _same_width(vectors, width))
                found = []
                for query_id, query in zip(query_ids, _same_width(queries, width), strict=True):
                    rows, scores = index.search(query, k + 1)  # one more: the query's own row may be among them
                    members = ids[rows]
                    other = members != query_id
                    members, scores = members[other], scores[other]
                    best = np.lexsort((members, -scores))[:k]
                    found.append((np.full(len(best), query_id), members[best], scores[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)],
                    ["query_id", "vec_id", "score"],
                )

    return search


def fixed_point(vector: Column, scale: int = 1024) -> Column:
    """Components as floor(scale * x); null if the vector or a component is null or not finite."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for every query, the query's own id left out.

    Both inputs hold (``vec_id`` long, ``vector`` array<long>); rows with a null id or
    vector take no part, and a shorter vector counts as filled up with zeros. Returns
    (query_id, rank from 1, vec_id, score), all others if fewer than k exist; ties
    go to the smaller id, and a repeated id counts as often as it occurs. Scores must
    stay below 2^62. An empty input gives no rows.
    """
    rows = F.struct("vec_id", "vector")

    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        df = df.select("vec_id", "vector").where("vec_id is not null and vector is not null")
        n = max(1, -(-df.count() // size))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(f"{name}_block")
        return df.groupBy(block).agg(F.collect_list(rows).alias(name)), n

    left, _ = blocks(vectors, VECTORS_PER_BLOCK, "vectors")
    right, n_queries = blocks(queries, QUERIES_PER_BLOCK, "queries")
    left = left.withColumn("queries_block", F.explode(F.expr(f"sequence(0L, {n_queries - 1}L)")))
    pairs = left.join(right, "queries_block").repartition("vectors_block", "queries_block")
    found = pairs.mapInArrow(_search_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = stored(found, "top-k").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)
