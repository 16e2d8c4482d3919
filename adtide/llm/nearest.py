"""Exact search for the vectors with the greatest inner product, by a table of pivots.

Vectors are rounded to whole numbers, ``floor(scale * x)``.  One more
coordinate gives all of them the same length, which turns the greatest inner
product into the smallest distance.  The index stores each vector with its
distances to a few pivots.  By the triangle inequality, a query and a vector
are at least as far apart as their distances to any pivot differ; the greatest
of these differences bounds the score from above.  Each task takes its vectors in the
order of that bound and stops where the bound falls below the lowest score
that still counts.  The best of all tasks are then ranked.

Queries are stated apart from the vectors and sent to the tasks in blocks of
bounded size; each block reads the index once.  Pivots are drawn from a sample
of bounded size: they decide on speed alone.

Defined results: vectors that are null or hold a null or a component that is
not finite take no part, nor do rows without id; of rows with one id, the
vector that comes first in order counts; shorter vectors count as if zeros
followed; fewer vectors than asked for give fewer ranks; an empty table gives
an empty result; other columns are ignored.  Scores must fit into 53 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.session import new_run_dir, written

SCALE = 64
PIVOTS = 12
PIVOT_SAMPLE = 2_000
QUERIES_PER_BLOCK = 8_192
FIRST_LOOK = 8  # times the number of results: evaluated before the rest is weighed
VECTORS = "vec_id long, vector array<double>"


def whole_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with whole components, one row for each id with a usable vector."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long"), vector.alias("embedding")).where("vec_id IS NOT NULL").where(usable)
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select("vec_id", whole.alias("vector"))


def _matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample of which each is far from those before it."""
    chosen = [int(np.argmax((sample ** 2).sum(axis=1)))]
    near = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        near = np.minimum(near, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(np.argmax(near)))
    return sample[chosen]


def _distances(vectors: np.ndarray, last: np.ndarray, pivots: np.ndarray, pivot_last: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot; ``last`` are the added coordinates."""
    square = ((vectors ** 2).sum(axis=1) + last ** 2)[:, None] + (pivots ** 2).sum(axis=1) + pivot_last ** 2
    return np.sqrt(np.maximum(square - 2 * (vectors @ pivots.T + np.outer(last, pivot_last)), 0))


class Search:
    """The best vectors seen so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, pivot_last: np.ndarray, length2: float, top: int):
        self.ids, self.queries, self.top = ids, queries, top
        self.far = _distances(queries, np.zeros(len(queries)), pivots, pivot_last)
        self.reach = (queries ** 2).sum(axis=1) + length2
        self.found = [np.empty((2, 0)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def _keep(self, q: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = vectors @ self.queries[q]
        ours = (scores >= self.least[q]) & (ids != self.ids[q])
        rows = np.concatenate([self.found[q], np.stack([scores[ours], ids[ours]])], axis=1)
        if rows.shape[1] >= self.top:
            rows = rows[:, np.lexsort((rows[1], -rows[0]))[:self.top]]
            self.least[q] = rows[0, -1]
        self.found[q] = rows

    def look(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        """Take the vectors whose ``distances`` to the pivots (one row a pivot) leave them a chance."""
        slack = 1e-9 * (1 + float(self.reach.max(initial=0)))
        for q in range(len(self.ids)):
            apart = np.abs(distances[0] - self.far[q, 0])
            for pivot in range(1, len(distances)):
                np.maximum(apart, np.abs(distances[pivot] - self.far[q, pivot]), out=apart)
            most = (self.reach[q] - apart * apart) / 2 + slack  # no score is higher
            places = np.flatnonzero(most >= self.least[q])
            size = FIRST_LOOK * self.top
            while len(places):
                if len(places) > size:
                    order = np.argpartition(-most[places], size)
                    now, places = places[order[:size]], places[order[size:]]
                else:
                    now, places = places, places[:0]
                self._keep(q, ids[now], vectors[now])
                places, size = places[most[places] >= self.least[q]], size * 4

    def rows(self) -> pa.RecordBatch:
        sizes = [f.shape[1] for f in self.found]
        every = np.concatenate([*self.found, np.empty((2, 0))], axis=1).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, sizes), pa.int64()), pa.array(every[1]), pa.array(every[0])],
                                          names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``top`` vectors with the greatest inner product with each query.

    Both tables have ``vec_id, vector`` as :func:`whole_vectors` gives them; a
    query never finds its own id.  Equal scores are ranked by smaller id.
    """
    spark = vectors.sparkSession
    vectors = written(vectors, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    width, length2 = vectors.agg(F.max(F.size("vector")), F.max(square)).first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("vector").toArrow()
    pivots = _far_apart(_matrix(sample.column(0).combine_chunks(), width), PIVOTS)
    added = lambda rows: np.sqrt(np.maximum(length2 - (rows ** 2).sum(axis=1), 0))
    pivot_last = added(pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            distances = _distances(rows, added(rows), pivots, pivot_last)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(distances), pa.list_(pa.float64()))],
                                             names=["vec_id", "vector", "distances"])

    index = written(vectors.mapInArrow(measure, VECTORS + ", distances array<double>"), "pivot-table")
    queries = written(queries, "vector-queries")
    blocks = -(-queries.count() // QUERIES_PER_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    best = new_run_dir(spark, "nearest")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(best)
    for k in range(blocks):
        mine = queries.where(block == k).toArrow()
        ids, wanted = mine.column(0).to_numpy(), _matrix(mine.column(1).combine_chunks(), width)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = Search(ids, wanted, pivots, pivot_last, length2, top)
            for batch in batches:
                distances = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
                state.look(batch.column(0).to_numpy(), _matrix(batch.column(1), width), np.ascontiguousarray(distances.T))
            yield state.rows()

        index.mapInArrow(search, schema).write.mode("append").parquet(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(schema).parquet(best)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 20, top: int = 20) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``top`` others with the greatest inner product."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), top)
