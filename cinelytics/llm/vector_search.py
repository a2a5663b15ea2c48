"""Exact nearest neighbours by inner product, pruned by segment statistics from coarse to fine.

Cut two vectors q and c into segments. With a segment's mean m and deviation s, the squared distance of q and c
is at least the sum over segments of size * ((m_q - m_c)^2 + (s_q - s_c)^2). With the lengths of q and c, that
lower bound of the distance gives an upper bound of the inner product. Candidates below a query's tenth best
score by a coarse bound, then by a finer one, are left out; the others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Segments of the coarse and of the fine statistics.
LEVELS = (4, 16)
#: Queries that are sent to the executors at a time; more queries take more passes over the candidates.
PASS_QUERIES = 16_384
#: Candidates that are bounded together.
STEP_ROWS = 2_048

RESULT = "query_id long, vec_id long, score long"


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """floor(``scale`` * x) of every component; null if the vector is null or has a null or non-finite component."""
    x = vector.cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(x.isNotNull() & ~bad, F.transform(x, lambda v: F.floor(v * scale)))


def _segment_stats(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that squared differences add up to the bound."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.concatenate([np.stack([p.mean(1) for p in parts], 1) * root, np.stack([p.std(1) for p in parts], 1) * root], 1)


class Queries:
    """Queries of one dimension, their statistics, and a score that each one's k-th best result reaches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.stats = [_segment_stats(vectors, s) for s in LEVELS]
        self.norm = (vectors**2).sum(1)
        self.floor = np.full(len(ids), -np.inf)
        if len(ids) > k:  # the queries are candidates of each other
            for at in range(0, len(ids), STEP_ROWS):
                scores = vectors[at:at + STEP_ROWS] @ vectors.T
                scores[ids[at:at + STEP_ROWS, None] == ids] = -np.inf
                self.floor[at:at + STEP_ROWS] = np.partition(scores, -k, axis=1)[:, -k]

    def survivors(self, part: slice, vectors: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query of ``part`` and a candidate whose inner product may reach the query's ``floor``."""
        both = self.norm[part, None] + (vectors**2).sum(1)
        room = both * (1 + 1e-9) - 2 * floor[part, None] + 1  # scores are integers, so rounding can't hide one
        alive = np.ones(both.shape, bool)
        for mine, segments in zip(self.stats, LEVELS):
            mine, theirs = mine[part], _segment_stats(vectors, segments)
            alive &= (mine**2).sum(1)[:, None] + (theirs**2).sum(1) - 2 * mine @ theirs.T <= room
            if not alive.any():
                break
        q, c = np.nonzero(alive)
        return q + part.start, c


def _exact(queries: np.ndarray, vectors: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of pairs of integer vectors; those beyond 64 bits are cut off at the ends of the range."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] >= 2.0**53:
        whole = [sum(int(x) * int(y) for x, y in zip(queries[i], vectors[j])) for i, j in zip(q, c)]
        return np.array([min(max(w, -(1 << 63)), (1 << 63) - 1) for w in whole], np.int64)
    if 16 * len(q) > len(queries) * len(vectors):  # cheaper than gathering so many pairs
        return (queries @ vectors.T)[q, c].astype(np.int64)
    return np.einsum("ij,ij->i", queries[q], vectors[c]).astype(np.int64)


def _best(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best of every query: the highest scores, ties to smaller ids."""
    order = np.lexsort((ids, ~scores, q))
    q = q[order]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: dict[int, Queries] = shared.value
        floors = {d: q.floor.copy() for d, q in queries.items()}
        kept = {d: [np.empty(0, np.int64)] * 3 for d in queries}
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy().astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            for d in np.unique(sizes).tolist():
                if d not in queries:
                    continue
                own, rows = queries[d], np.flatnonzero(sizes == d)
                for at in range(0, len(rows), STEP_ROWS):
                    part = rows[at:at + STEP_ROWS]
                    vectors = flat[starts[part][:, None] + np.arange(d)]
                    for q0 in range(0, len(own.ids), STEP_ROWS):
                        kept[d] = _step(own, slice(q0, q0 + STEP_ROWS), ids[part], vectors, floors[d], kept[d])
        for d, (q, found, scores) in kept.items():
            yield pa.RecordBatch.from_arrays([pa.array(queries[d].ids[q]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return run


def _step(own: Queries, part: slice, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, kept: list[np.ndarray]) -> list[np.ndarray]:
    """Adds a block of candidates to the best results of a block of queries, and raises the queries' floors."""
    q, c = own.survivors(part, vectors, floor)
    other = own.ids[q] != ids[c]
    q, c = q[other], c[other]
    if not len(q):
        return kept
    scores = _exact(own.vectors[part], vectors, q - part.start, c)
    reach = scores >= floor[q]
    q, c, scores = q[reach], c[reach], scores[reach]
    merged = [np.concatenate(x) for x in zip(kept, (q, ids[c], scores))]
    best = _best(*merged, own.k)
    kept = [x[best] for x in merged]
    full, last = np.unique(kept[0], return_index=True)
    counts = np.diff([*last, len(kept[0])])
    full, last = full[counts == own.k], last[counts == own.k] + own.k - 1
    floor[full] = np.maximum(floor[full], kept[2][last])
    return kept


def nearest_by_inner_product(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                             vector_col: str = "embedding", scale: int = 1024, pass_queries: int = PASS_QUERIES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query, but for the query's own id.

    Both tables have ``id_col`` and ``vector_col``; every query must also be a row of ``vectors``. Components are
    turned into floor(``scale`` * x), so scores are exact integers. Returns ``(query_id, rank, vec_id, score)``, ranks from 1,
    ties to the smaller id. Rows without an id, and vectors that are null or hold a null or non-finite component,
    take no part. Vectors are compared with those of the same number of components. A query with fewer candidates
    has all of them; one with none has no row. Repeated rows are candidates each; a repeated query counts once.
    """

    def rows(table: DataFrame) -> DataFrame:
        whole = integer_vector(F.col(vector_col), scale)
        return table.select(F.col(id_col).cast("long").alias("id"), whole.alias("v")).where("id IS NOT NULL AND v IS NOT NULL")

    candidates, asked = rows(vectors), rows(queries).dropDuplicates(["id"])
    passes = asked.count() // pass_queries + 1
    found = None
    for n in range(passes):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == n).collect()
        by_size: dict[int, list] = {}
        for r in own:
            by_size.setdefault(len(r["v"]), []).append(r)
        blocks = {d: Queries(np.array([r["id"] for r in group]), np.array([r["v"] for r in group], np.float64).reshape(len(group), d), k) for d, group in by_size.items()}
        part = candidates.mapInArrow(_search(spark.sparkContext.broadcast(blocks)), RESULT)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
