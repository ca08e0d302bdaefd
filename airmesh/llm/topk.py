"""Exact top-k inner products by aggregating sorted lists without random access.

Vectors are dealt into blocks. A block keeps one list per component, sorted by value, and answers
a query by reading all lists from their favourable end, a stretch at a time. What has been read
of a vector gives a lower and an upper bound of its score: unread components lie between the
end of their list and the last value read. Reading stops when so few vectors can still reach the
k-th best lower bound that their scores are resolved directly. The best k of every block compete
for the final answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
_FINALISTS = 4


class SortedLists:
    """One block of integer vectors with a sorted list per component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(vectors.T, self.order, 1)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, ties to the lower id."""
        n, width = self.vectors.shape
        down = (query > 0)[:, None]
        lists = np.where(down, self.order[:, ::-1], self.order)
        gains = np.where(down, self.values[:, ::-1], self.values) * query[:, None]
        least = gains[:, -1].astype(np.float64)
        rivals = np.flatnonzero(self.ids != query_id)
        known, unread = np.zeros(n), np.ones((n, width))
        done, stretch = 0, max(16, n // 8)
        components = np.arange(width)[:, None]
        while done < n and len(rivals) > _FINALISTS * k:
            end = min(n, done + stretch)
            read = lists[:, done:end]
            known += np.bincount(read.ravel(), gains[:, done:end].ravel(), n)
            unread[read, components] = 0
            done = end
            lower = (known + unread @ least)[rivals]
            upper = (known + unread @ gains[:, done - 1].astype(np.float64))[rivals]
            rivals = rivals[upper >= np.partition(lower, len(lower) - k)[len(lower) - k]]
        scores = self.vectors[rivals] @ query
        best = np.lexsort((self.ids[rivals], -scores))[:k]
        return self.ids[rivals][best], scores[best]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    return ids, table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def top_inner_products(vectors: DataFrame, is_query, k: int, scale: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` (``vec_id, embedding``) for
    which the condition ``is_query`` holds, the ``k`` rows with the highest inner product.

    Components count as ``floor(scale * x)``, so scores are exact integers (up to 2**53). Rows
    with a null id, without a vector, or with a null or non-finite component take no part; only
    vectors of equal length are compared, and empty ones never are. A query never finds its own
    id; rows that repeat another id are found again; equal scores go to the lower id. Other
    columns are ignored.
    """
    component = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & sound & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), component.alias("vector"), F.size("embedding").alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-total // block_rows)), max(1, -(-asking // block_rows))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own_block = F.xxhash64("vec_id")
    candidates = rows.select("vec_id", "vector", "width", F.pmod(own_block, F.lit(blocks)).cast("int").alias("block"),
                             every(query_blocks).alias("query_block"))
    queries = rows.filter("asks").select("vec_id", "vector", "width", every(blocks).alias("block"),
                                         F.pmod(own_block, F.lit(query_blocks)).cast("int").alias("query_block"))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asked.num_rows:
            lists = SortedLists(*_matrix(own))
            for query_id, query in zip(*_matrix(asked)):
                ids, scores = lists.top(query_id, query, min(k, own.num_rows))
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    key = ["width", "block", "query_block"]
    found = candidates.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
