"""Exact top-k inner products by sequential reads of sorted lists.

Vectors are cut into blocks. A block keeps one list per component, sorted by
value. A query reads all lists in step, from the end that its own component
favours, and never looks a vector up out of turn. What it has read bounds every
vector's score from below and above: components not read yet lie between the
list's current value and its far end. Reading stops once no vector outside the
best k can still enter them, ties included; the scores of the vectors that are
left are then completed. Blocks return k rows per query, and one window per
query merges them.

Each pair of a block and a batch of queries is one task. Components are scaled to
whole numbers, so scores are exact. Vectors that are null, empty or hold a null
or non-finite component take no part; shorter ones count as padded with zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sporecast.sources.tables import read_table

SCALE = 1024
QUERY_BATCH = 20_000
BLOCK_ROWS = 8_192


class SortedLists:
    """One block of whole-number vectors as lists sorted by component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.ascontiguousarray(np.take_along_axis(vectors, order, axis=0).T)
        self.order = np.ascontiguousarray(order.T)

    def read(self, lists: np.ndarray, weight: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """One stretch of some lists: the rows, and what each adds to a score."""
        return self.order[:, part][lists], self.values[:, part][lists] * weight[:, None]

    def top(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than ``skip``, ties to smaller ids."""
        n = len(self.ids)
        falling, rising = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        most, least = query[falling], query[rising]
        floor_falling, floor_rising = self.values[falling, 0] * most, self.values[rising, -1] * least
        lower = np.full(n, float(floor_falling.sum() + floor_rising.sum()))
        unread = np.full(n, len(falling) + len(rising))
        left = np.flatnonzero(self.ids != skip)
        depth, step = 0, max(k, n // 8)
        while depth < n and len(left) > 4 * k:
            until = min(n, depth + step)
            high, gain_high = self.read(falling, most, slice(n - until, n - depth))
            low, gain_low = self.read(rising, least, slice(depth, until))
            gain_high -= floor_falling[:, None]
            gain_low -= floor_rising[:, None]
            rows = np.concatenate([high.ravel(), low.ravel()])
            lower += np.bincount(rows, np.concatenate([gain_high.ravel(), gain_low.ravel()]), n)
            unread -= np.bincount(rows, minlength=n)
            still_possible = np.r_[0, np.cumsum(np.sort(np.r_[gain_high[:, 0], gain_low[:, -1]])[::-1])]
            bar = np.partition(lower[left], len(left) - k)[len(left) - k]
            left = left[lower[left] + still_possible[unread[left]] >= bar]
            depth = until
        scores = self.vectors[left] @ query
        best = np.lexsort((self.ids[left], -scores))[:k]
        return self.ids[left[best]], scores[best]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    counts = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(counts), width), np.int64)
    inside = np.arange(width) < counts[:, None]
    out[inside] = vectors.flatten().to_numpy()
    return out


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (vectors, queries))
        lists = SortedLists(vectors["vec_id"].to_numpy(), _matrix(vectors, width))
        ids = queries["vec_id"].to_numpy()
        found = [lists.top(query, k, own) for own, query in zip(ids, _matrix(queries, width))]
        return pa.table(
            {
                "query_id": np.repeat(ids, [len(f[0]) for f in found]),
                "vec_id": np.concatenate([f[0] for f in found]),
                "score": np.concatenate([f[1] for f in found]),
            }
        )

    return run


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows of (vec_id, vector) with components floor(scale * x); vectors that cannot take part are left out."""
    usable = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of every query with all vectors but its own: query_id, rank, vec_id, score."""
    n_blocks = vectors.count() // BLOCK_ROWS + 1
    n_batches = queries.count() // QUERY_BATCH + 1

    def spread(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    blocks = vectors.withColumn("block", spread(n_blocks)).withColumn("batch", each(n_batches))
    asked = queries.withColumn("batch", spread(n_batches)).withColumn("block", each(n_blocks))
    found = (
        blocks.groupBy("block", "batch")
        .cogroup(asked.groupBy("block", "batch"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
