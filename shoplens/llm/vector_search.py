"""Exact top-k search by inner product, with a ball tree in every shard.

Vectors are dealt into shards. A tree of balls covers each shard; the largest
inner product that a query can have inside a ball follows from the ball's
centre and radius. The search takes balls in the order of that bound and skips
those that cannot reach the query's current k-th score.

Queries search their own shard first. The k-th score found there goes with
them to all other shards, which start from it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import settle

#: Vectors of a shard and queries of a block, at most about; a task holds one of each.
SHARD_ROWS, BLOCK_ROWS = 50_000, 4096
#: Shards that even a small table has, so that several tasks share the work.
LEAST_SHARDS = 24
LEAF_ROWS = 128

_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    lists = column.combine_chunks()
    rows = len(lists)
    return np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).reshape(rows, -1)


def _once(rows: pa.Table) -> pa.Table:
    """Each id once."""
    _, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    return rows if len(first) == len(rows) else rows.take(first)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of whole-numbered rows; sums beyond 64 bits
    stop at the largest or smallest value."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    product = whole(a) @ whole(b).T
    return np.clip(product, -(2**63), 2**63 - 1).astype(np.int64)


class BallTree:
    """Balls around a shard's vectors, halved down to ``LEAF_ROWS``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._ball(np.arange(len(ids)))

    def _ball(self, rows: np.ndarray) -> tuple:
        own = self.vectors[rows]
        centre = own.mean(axis=0)
        distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
        radius = float(distance.max(initial=0))
        if radius == 0:  # equal vectors: only the smallest ids can be among the best
            return centre, radius, rows[np.argsort(self.ids[rows])], ()
        if len(rows) <= LEAF_ROWS:
            return centre, radius, rows, ()
        one = own[distance.argmax()]
        two = own[((own - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (two - one), kind="stable")
        half = len(rows) // 2
        return centre, radius, rows, (self._ball(rows[order[:half]]), self._ball(rows[order[half:]]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, ...]:
        """The best ``k`` (query, id, score) of each query that reach its floor."""
        best = Best(len(queries), k, floors)
        norms = np.sqrt((queries**2).sum(axis=1))
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            (centre, radius, rows, halves), who = stack.pop()
            bound = queries[who] @ centre + norms[who] * radius
            who = who[bound + 1e-6 * (1 + np.abs(bound)) >= best.kth[who]]
            if not len(who):
                continue
            if halves:
                value = [float((queries[who] @ half[0] + norms[who] * half[1]).mean()) for half in halves]
                stack.extend((halves[i], who) for i in np.argsort(value))  # the better half is taken first
                continue
            if radius == 0:
                rows = rows[: k + 1]  # one of them may be the query itself
            scores = inner_products(queries[who], self.vectors[rows])
            good = (scores >= best.kth[who][:, None]) & (self.ids[rows] != query_ids[who][:, None])
            at, row = np.nonzero(good)
            best.add(who[at], self.ids[rows[row]], scores[at, row])
        return query_ids[best.query], best.ids, best.scores


class Best:
    """The current best scores of all queries; ties go to the smaller id."""

    def __init__(self, n: int, k: int, floors: np.ndarray):
        self.k, self.kth = k, floors.copy()
        self.query = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        query, ids = np.concatenate([self.query, query]), np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        order = np.lexsort((ids, ~scores, query))  # ~x orders like -x and cannot overflow
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.kth[query[full]] = np.maximum(self.kth[query[full]], scores[full])
        kept = rank < self.k
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]


def _table(found: tuple[np.ndarray, ...]) -> pa.Table:
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("query_id", "vec_id", "score"), found, strict=True)})


def _each(n: int) -> Column:
    """A row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_k(
    vectors: DataFrame, is_query: Column, *, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query.

    Components x count as floor(``scale`` * x), so scores are exact integers.
    ``is_query`` picks the queries among all rows. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and
    a query with fewer partners has fewer rows. Null and empty vectors and
    those with a null or non-finite component take no part; vectors of
    different lengths are never compared. Repeated rows count once; rows that
    share an id must be copies. Other columns are ignored.
    """
    doubles = F.col(vector_col).cast("array<double>")
    sound = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x * scale) < math.inf))
    rows = settle(
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), doubles.alias("vector"), is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & sound)
        .withColumn("width", F.size("vector"))
    )
    total, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards = max(LEAST_SHARDS, -(-total // SHARD_ROWS))
    blocks = max(1, -(-n_queries // BLOCK_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))

    def own_shard(table: pa.Table) -> pa.Table:
        table = _once(table)
        ids, matrix = table["vec_id"].to_numpy(), _matrix(table["vector"], scale)
        asks = table["asks"].to_numpy()
        tree = BallTree(ids, matrix)
        return _table(tree.search(ids[asks], matrix[asks], k, np.full(asks.sum(), -math.inf)))

    near = settle(rows.groupBy("shard", "width").applyInArrow(own_shard, _FOUND))
    floors = near.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).alias("block")
    every_shard = _each(shards)
    queries = (
        rows.where("asks")
        .join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .select("vec_id", "vector", "width", block, "floor", F.col("shard").alias("home"), every_shard.alias("shard"))
        .where("shard <> home")
        .drop("home")
    )
    renamed = [F.col(name).alias(name) for name in ("vec_id", "vector", "width", "shard")]
    candidates = rows.select(*renamed, _each(blocks).alias("block"))

    def other_shard(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asking) or not len(held):
            return _table((np.zeros(0, np.int64),) * 3)
        asking, held = _once(asking), _once(held)
        floor = np.array([-math.inf if x is None else x for x in asking["floor"].to_pylist()])
        tree = BallTree(held["vec_id"].to_numpy(), _matrix(held["vector"], scale))
        return _table(tree.search(asking["vec_id"].to_numpy(), _matrix(asking["vector"], scale), k, floor))

    keys = ("shard", "block", "width")
    far = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(other_shard, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.union(far).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
