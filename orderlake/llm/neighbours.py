"""Approximate nearest neighbours with a forest of hash prefixes.

Every vector gets one long hash string per tree, a bit for each random hyperplane, and a
tree is the sorted array of these strings. A query descends to its longest matching
prefix, then ascends in all trees at once, one bit at a time; each step widens the run
of sorted strings that share the prefix and adds what is new to the candidates. It stops
when a vector as near as the worst of its best `k` would hardly have been missed so far.

The index is dealt into parts of a set size, and the queries into blocks; each task
holds one part and one block, and the best of all parts are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class HashForest:
    """Sorted hash strings over the rows of a matrix; nearness is the inner product.

    One more dimension lifts all rows to the length of the longest, which turns the
    largest inner product into the smallest angle.
    """

    def __init__(self, rows: np.ndarray, trees: int, depth: int, seed: int) -> None:
        self.rows, self.trees, self.depth = rows, trees, depth
        squares = (rows**2).sum(1)
        self.reach = math.sqrt(squares.max())
        lift = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.planes = np.random.default_rng(seed).normal(size=(rows.shape[1] + 1, trees * depth))
        codes = self._codes(np.column_stack((rows, lift)))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, lifted: np.ndarray) -> np.ndarray:
        bits = (lifted @ self.planes > 0).reshape(len(lifted), self.trees, self.depth)
        return (bits @ (1 << np.arange(self.depth - 1, -1, -1, dtype=np.int64))).T

    def search(self, queries: np.ndarray, k: int, miss: float) -> list[np.ndarray]:
        """Row numbers of candidates for each query, among them its `k` nearest with a chance of 1 - `miss` each."""
        codes = self._codes(np.column_stack((queries, np.zeros(len(queries)))))
        runs = np.empty((self.depth + 1, 2, self.trees, len(queries)), np.int64)
        for x in range(self.depth + 1):
            low = codes >> (self.depth - x) << (self.depth - x)
            for t in range(self.trees):
                runs[x, 0, t] = np.searchsorted(self.sorted[t], low[t])
                runs[x, 1, t] = np.searchsorted(self.sorted[t], low[t] + (1 << (self.depth - x)))
        lengths = np.sqrt((queries**2).sum(1)) * self.reach
        return [self._ascend(q, runs[:, :, :, i], lengths[i], k, miss) for i, q in enumerate(queries)]

    def _ascend(self, query: np.ndarray, runs: np.ndarray, length: float, k: int, miss: float) -> np.ndarray:
        seen = np.zeros(len(self.rows), bool)
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        held = runs[self.depth, 0], runs[self.depth, 0]
        for x in range(self.depth, -1, -1):
            low, high = runs[x]
            if (low < held[0]).any() or (high > held[1]).any():
                before = seen.copy()
                for t in range(self.trees):
                    seen[self.order[t, low[t] : held[0][t]]] = True
                    seen[self.order[t, held[1][t] : high[t]]] = True
                held = low, high
                new = np.flatnonzero(seen & ~before)
                found, scores = np.append(found, new), np.append(scores, self.rows[new] @ query)
            if len(found) >= k:
                worst = np.partition(scores, -k)[-k] / length
                same = 1 - math.acos(min(1.0, max(-1.0, worst))) / math.pi
                if (1 - same**x) ** self.trees <= miss:
                    break
        best = min(len(found), k + 8)
        return found[np.argpartition(scores, -best)[-best:]] if best else found


def usable(vector: Column) -> Column:
    """Whether a vector takes part: filled, finite throughout and not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    trees: int = 12,
    depth: int = 24,
    miss: float = 0.05,
    part_rows: int = 8192,
    block_rows: int = 2048,
    seed: int = 11,
) -> DataFrame:
    """The `k` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    `vectors` needs `vec_id` and `embedding`; queries are the rows where `is_query` holds.
    A query is never its own neighbour; ties go to the smaller id. Vectors that are not
    `usable`, and rows without an id, take no part; vectors of different lengths are never
    compared. Equal vectors are indexed once, with their `k` + 1 smallest ids: no
    query can need more of them.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    parts = max(1, -(-rows.count() // part_rows))
    blocks = max(1, -(-rows.where("asks").count() // block_rows))
    deal = lambda n, salt: F.pmod(F.xxhash64("vector", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = (
        rows.select("vector", "vec_id", number.alias("copy"))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.size("vector").alias("dims"), deal(parts, 1).alias("part"), "vector", "ids")
        .select("*", every(blocks).alias("block"))
    )
    asked = rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("asker"))
    asking = asked.select(F.size("vector").alias("dims"), deal(blocks, 2).alias("block"), "vector", "asker").select(
        "*", every(parts).alias("part")
    )

    def search(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"asker": [], "vec_id": [], "score": []}
        if len(held) and len(queries):
            held = held.assign(first=[i[0] for i in held["ids"]]).sort_values("first", ignore_index=True)
            matrix, ids = np.stack(held["vector"]), held["ids"]
            questions = np.stack(queries["vector"])
            forest = HashForest(matrix, trees, depth, seed)
            for asker, q, found in zip(queries["asker"], questions, forest.search(questions, k + 1, miss), strict=True):
                exact = (matrix[found] * q).sum(1)
                ranked = sorted((-s, i) for s, f in zip(exact, found, strict=True) for i in ids[f])[: k + 1]
                out["asker"] += [asker] * len(ranked)
                out["vec_id"] += [i for _, i in ranked]
                out["score"] += [-s for s, _ in ranked]
        return pd.DataFrame(out)

    cell = ["dims", "part", "block"]
    found = (
        index.groupBy(*cell)
        .cogroup(asking.groupBy(*cell))
        .applyInPandas(search, "asker long, vec_id long, score double")
    )
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.select("*", F.row_number().over(Window.partitionBy("asker").orderBy(*order)).alias("place")).where(
        F.col("place") <= k + 1
    )
    queries = rows.where("asks").join(asked, "vector").select(F.col("vec_id").alias("query_id"), "asker")
    others = queries.join(best, "asker").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
