"""Exact nearest vectors by inner product, with branch and bound over dimension blocks.

Vectors lie in slices, each stored by dimension rather than by vector. A query adds up
its products block by block of dimensions; after each block the norms of what remains
bound every score from both sides, and vectors that can no longer reach the best k
are left out of the next block. Scores are whole numbers, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.llm.corpus import read_table

SLICE_ROWS = 16_384
DIM_BLOCK = 16


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector, or any component, is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class VerticalSlice:
    """Some vectors, stored by dimension, with the norms of what remains after each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that ties go to the smaller id
        self.ids, self.columns = ids[order], np.ascontiguousarray(vectors[order].T)
        self.cuts = [*range(0, len(self.columns), DIM_BLOCK), len(self.columns)]
        self.rest = self._rest(self.columns)

    def _rest(self, columns: np.ndarray) -> list[np.ndarray]:
        """Norms over the dimensions from each cut on, rounded up."""
        squares = [np.square(columns[a:].astype(np.float64)).sum(axis=0) for a in self.cuts[1:]]
        return [np.sqrt(s) * (1 + 1e-12) for s in squares]

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k highest inner products, without the query's own row."""
        alive = np.flatnonzero(self.ids != query_id)
        total = np.zeros(len(alive), dtype=self.columns.dtype)
        left = self._rest(query[:, None])
        for i, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:], strict=True)):
            part = self.columns[a:b] if len(alive) == self.columns.shape[1] else self.columns[a:b, alive]
            total = total + query[a:b] @ part
            if b < len(self.columns) and len(alive) > k:
                slack = left[i][0] * self.rest[i][alive] + 1
                least = np.partition(total - slack, len(alive) - k)[len(alive) - k]
                keep = total + slack >= least
                alive, total = alive[keep], total[keep]
        top = np.argsort(-total, kind="stable")[:k]
        return self.ids[alive[top]], total[top]


def _search_slices(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Each slice's vectors come first, then the queries against them."""
    key, ids, vectors, held = None, [], [], None
    for batch in batches:
        found = []
        slices = zip(batch["dims"], batch["slice"], batch["is_query"], batch["vec_id"], batch["numbers"], strict=True)
        for dims, part, is_query, vec_id, numbers in slices:
            if (dims, part) != key:
                key, ids, vectors, held = (dims, part), [], [], None
            if not is_query:
                ids.append(vec_id)
                vectors.append(numbers)
                continue
            if not ids:
                continue
            if held is None:
                matrix = np.stack(vectors)
                largest = max(1, float(np.abs(matrix.astype(np.float64)).max(initial=0)))
                held = VerticalSlice(np.array(ids), matrix)
                small, vectors = held.columns.astype(np.float64), []
                whole = held.columns
            # Products of doubles are exact, and fast, as long as the sums stay below 2 ** 53.
            exact = dims * largest * max(1, float(np.abs(numbers.astype(np.float64)).max(initial=0))) < 2 ** 53
            held.columns = small if exact else whole
            near, scores = held.best(vec_id, numbers.astype(held.columns.dtype), k)
            found.append(pd.DataFrame({"query_id": vec_id, "vec_id": near, "score": scores.astype(np.int64)}))
        yield pd.concat(found, ignore_index=True) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id, and a query never finds its own id. Vectors with a null
    id, or with null or non-finite components, take no part; vectors of different length
    are not compared. A repeated id is one query (its smallest vector) but several
    candidates. Other columns are ignored; empty tables give no rows.
    """
    plain = lambda df: (df.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers("embedding", scale).alias("numbers"))
                        .where("vec_id is not null and numbers is not null and size(numbers) > 0"))
    slices = max(1, math.ceil(vectors.count() / SLICE_ROWS))
    dealt = plain(vectors).select(F.size("numbers").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice"),
                                  F.lit(False).alias("is_query"), "vec_id", "numbers")
    asked = plain(queries).groupBy("vec_id").agg(F.min("numbers").alias("numbers"))
    # Every slice sees every query; the slices are large, so the copies are few.
    sent = asked.select(F.size("numbers").alias("dims"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
                        F.lit(True).alias("is_query"), "vec_id", "numbers")
    found = (dealt.union(sent).repartition("dims", "slice").sortWithinPartitions("dims", "slice", "is_query")
             .mapInPandas(lambda b: _search_slices(b, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all vectors for every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)
