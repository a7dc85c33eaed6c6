"""Exact inner-product search by the threshold algorithm.

For every dimension a list of the candidates is kept in order of its value.
Queries walk into all lists from both ends, score each candidate that they meet,
and stop once no unseen candidate can reach their k-th score: the values at the
current depth bound what an unseen one can score.  Queries walk in groups, so
that one matrix product scores what they meet.

Candidates and queries are dealt into blocks, and each pair of blocks is one
task's work, so no task holds more than a block of either.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096
_FIRST_DEPTH = 32
_TOGETHER = 256


def quantize(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector has a null or
    non-finite component, or none at all."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite & (F.size(vector) > 0), whole)


class Found(NamedTuple):
    """Scored candidates: number of the query, id and score."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def add(self, more: Found) -> Found:
        return Found(*[np.concatenate(pair) for pair in zip(self, more, strict=True)])

    def first(self, k: int) -> Found:
        """The k best of each query, in order."""
        order = np.lexsort((self.vec_id, -self.score, self.query))
        query = self.query[order]
        kept = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        return Found(*[values[kept] for values in self])


class SortedLists:
    """One block of candidates with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        n = len(ids)
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0)
        # The depth at which a candidate is first met, from either end of any list.
        depth = np.full(n, n)
        from_end = np.minimum(np.arange(n), np.arange(n)[::-1])
        for column in order.T:
            depth[column] = np.minimum(depth[column], from_end)
        met = np.argsort(depth, kind="stable")
        self.depth, self.ids, self.vectors = depth[met], ids[met], vectors[met]

    def top(self, own: np.ndarray, queries: np.ndarray, k: int) -> Found:
        """The k best candidates of each query but those with its own id, ties
        to the smaller id."""
        n, at, to = len(self.ids), 0, _FIRST_DEPTH
        best = Found(*[np.empty(0, np.int64)] * 2, np.empty(0, queries.dtype))
        lowest = np.iinfo(np.int64).min if queries.dtype == np.int64 else -np.inf
        walking = np.arange(len(queries))
        while at < n and len(walking):
            end = int(np.searchsorted(self.depth, to))
            scores = queries[walking] @ self.vectors[at:end].T
            wanted = self.ids[at:end] != own[walking, None]
            if end - at > k:
                scores[~wanted] = lowest
                wanted &= scores >= np.partition(scores, end - at - k, axis=1)[:, end - at - k, None]
            row, column = np.nonzero(wanted)
            best = best.add(Found(walking[row], self.ids[at:end][column], scores[row, column])).first(k)
            if end < n:
                asked = queries[walking]
                bound = np.maximum(asked, 0) @ self.values[n - 1 - to] + np.minimum(asked, 0) @ self.values[to]
                last = np.full(len(queries), -np.inf)
                full = np.flatnonzero(np.bincount(best.query, minlength=len(queries)) == k)
                last[full] = best.score[np.searchsorted(best.query, full, side="right") - 1]
                walking = walking[bound >= last[walking]]
            at, to = end, to * 4
        return best


def _search_block(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(candidates) and len(queries):
            vectors, asked = np.stack(candidates["vector"]), np.stack(queries["vector"])
            reach = float(np.abs(vectors).max()) * float(np.abs(asked).max()) * vectors.shape[1]
            exact = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
            lists = SortedLists(candidates["id"].to_numpy(np.int64), vectors.astype(exact))
            ids, asked = queries["id"].to_numpy(np.int64), asked.astype(exact)
            for at in range(0, len(ids), _TOGETHER):
                own = ids[at:at + _TOGETHER]
                best = lists.top(own, asked[at:at + _TOGETHER], k)
                found.append(pd.DataFrame({"query_id": own[best.query], "vec_id": best.vec_id,
                                           "score": best.score.astype(np.int64)}))
        return pd.concat(found)

    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Returns `query_id`, `rank` (from 1), `vec_id`, `score`.  Every row is a
    candidate except for rows with the query's own id.  Rows without an id or
    with an unusable vector take no part; vectors are compared with those of
    their own length.  If a query id repeats, its smallest vector is asked."""
    usable = (vectors.select(F.col(vec_id).cast("long").alias("id"), quantize(F.col(vector), scale).alias("vector"),
                             is_query.alias("asked"))
              .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
              .withColumn("length", F.size("vector")))
    n, asked = usable.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    n_blocks, n_query_blocks = (max(1, math.ceil(x / y)) for x, y in ((n, CANDIDATE_BLOCK), (asked, QUERY_BLOCK)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    of = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    candidates = (usable.drop("asked").withColumn("block", of(n_blocks))
                  .withColumn("query_block", every(n_query_blocks)))
    queries = (usable.where("asked").groupBy("id").agg(F.min("vector").alias("vector"))
               .withColumn("length", F.size("vector")).withColumn("query_block", of(n_query_blocks))
               .withColumn("block", every(n_blocks)))
    keys = ["length", "block", "query_block"]
    found = (candidates.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInPandas(_search_block(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
