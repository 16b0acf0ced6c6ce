"""Exact nearest vectors by inner product, with the threshold algorithm over sorted lists.

Vectors are dealt into blocks. A block holds its vectors once more for each dimension, sorted by
that component. A query reads all lists side by side, from the end where its own component is of the
same sign, and scores the vectors it meets. No vector further down can score more than the components
at the depth reached; once that bound is below the k-th best score, the block is done.
"""

from __future__ import annotations



import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curdle.sources.tables import read_table

#: Neighbours of a query.
NEIGHBOURS = 5
#: Vectors in a block, and queries that visit a block together.
BLOCK_VECTORS, QUERIES_TOGETHER = 2_000, 2_000
#: Components are multiplied by this and rounded down.
SCALE = 256


class SortedLists:
    """A block of vectors with its per-dimension lists, fullest component first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(-self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, 0)

    def top(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """Score and id of the k best vectors but ``own``; equal scores by the smaller id."""
        size = len(self.ids)
        down, up = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = np.zeros(size, bool)
        scores = np.full(size, np.iinfo(np.int64).min)
        depth, best = 0, np.empty(0, np.int64)
        while depth < size:
            reach = min(size, max(8, 4 * depth))
            new = np.zeros(size, bool)
            new[self.order[depth:reach, down]] = True
            new[self.order[size - reach : size - depth, up]] = True
            if not len(down) and not len(up):
                new[:] = True  # a query of zeros scores all alike
            at = np.flatnonzero(new & ~seen)
            scores[at] = self.vectors[at] @ query
            seen[at] = True
            depth = reach
            best = np.flatnonzero(seen & (self.ids != own))
            best = best[np.argsort(-scores[best], kind="stable")[:k]]
            bound = self.sorted[depth - 1, down] @ query[down] + self.sorted[size - depth, up] @ query[up]
            if len(best) == k and scores[best[-1]] > bound:
                break
        return [(int(scores[i]), int(self.ids[i])) for i in best]


def _vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vector`` with whole components; vectors with null or non-finite ones are left out."""
    component = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return usable.select("vec_id", F.transform(component, lambda x: F.floor(x * SCALE)).alias("vector"))


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k vectors of ``vec_id, embedding`` with the highest inner product for each query row of the
    same columns: ``query_id, rank, vec_id, score``.

    A query is compared with all vectors of its own length but itself; equal scores rank by the smaller
    id. Every group of queries visits every block, and a block keeps only its best k for each query.
    """
    vectors, asked = _vectors(table), _vectors(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    groups = max(1, -(-asked.count() // QUERIES_TOGETHER))
    length = F.size("vector").alias("length")

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = vectors.select(
        "vec_id", "vector", length, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), numbers(groups).alias("group")
    )
    visits = asked.select(
        "vec_id", "vector", length, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), numbers(blocks).alias("block")
    )

    def search(block: pd.DataFrame, visiting: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple[int, int, int]] = []
        if len(block):
            lists = SortedLists(block.vec_id.to_numpy(), np.stack(block.vector.to_numpy()))
            for own, query in zip(visiting.vec_id, visiting.vector):
                rows += [(own, vec_id, score) for score, vec_id in lists.top(query, own, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["length", "block", "group"]
    found = candidates.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every one whose id is divisible by 50."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(table, table.where(F.col("vec_id") % 50 == 0))
