"""Nearest vectors by inner product, with multiprobe p-stable hashing.

Inner products become distances by one extra coordinate that gives all stored
vectors the same length. Gaussian projections cut into cells of equal width hash
near vectors into the same or neighbouring buckets. For each query the chance
that a neighbour lies in a bucket follows from the query's place in its own cells
and from how far its neighbours are, which a sample of the vectors tells; buckets
are visited in that order until the chances add up to ``success`` in every table.

Vectors that lie close together, such as copies, are missed or found together, so
chances alone do not do. Visits go on until that share of the query's neighbours
in the sample is found as well, and as many vectors as are asked for. Candidates of
all tables are merged and ranked by their exact inner product.

How many buckets that takes depends on the data: the nearer the neighbours are
compared with other vectors, the fewer. Nothing caps it.

Vectors stay where they are stored. Queries come to them in blocks of a bounded
number, and each task returns its best candidates for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.session import ensure_checkpoint_dir
from isotherm.sources.tables import table_path

TABLES, PROJECTIONS, WIDTH, SUCCESS = 2, 3, 0.8, 0.8
QUERY_BLOCK = 16_384
# Vectors that tell where a query's neighbours are.
SAMPLE_VECTORS = 2000
BATCH_VECTORS = 2048


class ProbeTables:
    """Bucket numbers of vectors, and which buckets each query visits.

    ``length`` is the largest length of a stored vector; all are scaled by it.
    ``sample`` holds some of the stored vectors, and ``ids`` theirs."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, length: float, count: int, success: float = SUCCESS, seed: int = 3):
        self.success, self.count = success, count
        draw = np.random.default_rng(seed)
        self.length, self.sample, self.ids = length, sample, ids
        self.lines = draw.normal(size=(TABLES, sample.shape[1] + 1, PROJECTIONS))
        self.shift = draw.random((TABLES, PROJECTIONS))
        # Projections of vectors of length 1 leave +-4.5 in one case of 100,000;
        # the outermost cells take those in.
        self.reach = math.ceil(4.5 / WIDTH)
        self.cells = 2 * self.reach + 1

    def _places(self, table: int, vectors: np.ndarray, stored: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(1 - (vectors ** 2).sum(axis=1), 0)) if stored else np.zeros(len(vectors))
        return np.column_stack([vectors, rest]) @ self.lines[table] / WIDTH + self.shift[table]

    def buckets(self, table: int, vectors: np.ndarray) -> np.ndarray:
        cell = np.clip(np.floor(self._places(table, vectors / self.length, True)), -self.reach, self.reach).astype(np.int64)
        return (cell + self.reach) @ self.cells ** np.arange(PROJECTIONS)

    def visits(self, table: int, queries: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        """One row per query, one column per bucket."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        scores = unit @ (self.sample / self.length).T
        own = query_ids[:, None] == self.ids
        scores[own] = -1
        count = min(self.count, len(self.sample))
        nearest = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        far = np.take_along_axis(scores, nearest, axis=1).min(axis=1)
        near = np.sqrt(np.maximum(2 - 2 * far, 0.01))[:, None, None]
        at = self._places(table, unit, False)
        edges = np.arange(-self.reach, self.reach + 2, dtype=float)
        edges[0], edges[-1] = -np.inf, np.inf
        below = _normal((edges - at[:, :, None]) * (WIDTH / near))
        chance = np.diff(below, axis=2)
        joint = chance[:, 0]
        for k in range(1, PROJECTIONS):
            joint = (chance[:, k][:, :, None] * joint[:, None, :]).reshape(len(queries), -1)
        order = np.argsort(-joint, axis=1)
        bucket, rows = self.buckets(table, self.sample), np.arange(len(queries))[:, None]
        close, others = np.zeros(joint.shape), np.tile(np.bincount(bucket, minlength=joint.shape[1]), (len(queries), 1))
        np.add.at(close, (rows, bucket[nearest]), 1 / count)
        query, same = np.nonzero(own)
        np.subtract.at(others, (query, bucket[same]), 1)
        needed = np.zeros(joint.shape, bool)
        for found, enough in ((joint, self.success), (close, self.success), (others, self.count)):
            ranked = np.take_along_axis(found, order, axis=1)
            needed |= np.cumsum(ranked, axis=1) - ranked < enough
        out = np.zeros(joint.shape, bool)
        np.put_along_axis(out, order, needed, axis=1)
        return out


def _normal(x: np.ndarray) -> np.ndarray:
    """The normal distribution function, to about 1e-4."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * x + 0.070566 * np.clip(x, -9, 9) ** 3, -60, 60)))


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int,
         allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, score)``: for each query the ``count`` highest inner
    products, ties to the smaller id, never with itself."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    if allowed is not None:
        scores[~allowed] = -np.inf
    least = np.partition(scores, -count, axis=1)[:, -count] if scores.shape[1] > count else np.full(len(scores), -np.inf)
    # Scores that differ by rounding only are decided by their exact sums.
    q, v = np.nonzero((scores >= (least - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0)))[:, None]) & np.isfinite(scores))
    exact = np.concatenate([(queries[q[i:i + 50_000]] * vectors[v[i:i + 50_000]]).sum(axis=1) for i in range(0, len(q), 50_000)] or [np.zeros(0)])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    keep = rank < count
    return q[keep], v[keep], exact[keep]


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for every row that ``is_query`` marks.

    Vectors that are NULL, zero or hold NULL or non-finite components take no
    part, nor do those whose length in components is not the most common one.
    A query has fewer rows if there are fewer candidates. Ids are integers.
    """
    usable = (F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                           is_query.alias("is_query")).where(usable).where("id is not null"))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    sizes = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.sqrt(F.max(square)).alias("length"))
    most = sizes.orderBy(F.desc("rows"), "n").first()
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if most is None:
        return none
    rows = rows.where(F.size("v") == most.n)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("id", "v").collect()
    tables = ProbeTables(np.array([r.v for r in sample]), np.array([r.id for r in sample]), most.length, count)
    queries = rows.where("is_query")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    if blocks > 1:
        ensure_checkpoint_dir(vectors.sparkSession)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = None
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).select("id", "v").collect()
        part = _search(rows, np.array([r.id for r in block], np.int64), np.array([r.v for r in block]).reshape(-1, most.n), tables, count)
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
        if blocks > 1:  # finished now, so that the driver holds the queries of one block
            part = part.checkpoint()
        found = part if found is None else found.union(part)
    return found


def _search(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, tables: ProbeTables, count: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = None
        # The best candidates so far: query (by number), vector and score.
        kept = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            if not len(query_ids) or not batch.num_rows:
                continue
            if visits is None:
                visits = [np.concatenate([tables.visits(t, queries[i:i + 256], query_ids[i:i + 256]) for i in range(0, len(queries), 256)]) for t in range(TABLES)]
            for first in range(0, batch.num_rows, BATCH_VECTORS):
                part = batch.slice(first, BATCH_VECTORS)
                ids = part.column("id").to_numpy()
                stored = part.column("v").flatten().to_numpy().reshape(len(ids), -1)
                buckets = [tables.buckets(t, stored) for t in range(TABLES)]
                found = [kept]
                for q in range(0, len(queries), 2048):
                    allowed = np.logical_or.reduce([v[q:q + 2048][:, b] for v, b in zip(visits, buckets)])
                    own, other, scores = best(queries[q:q + 2048], query_ids[q:q + 2048], stored, ids, count, allowed)
                    found.append((q + own, ids[other], scores))
                query, vector, score = (np.concatenate(part) for part in zip(*found))
                order = np.lexsort((vector, -score, query))
                query = query[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < count
                kept = query[first], vector[order][first], score[order][first]
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])], ["query_id", "vec_id", "score"])

    return rows.select("id", "v").mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
