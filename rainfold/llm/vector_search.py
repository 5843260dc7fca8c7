"""Exact search for the largest inner products with ball trees.

Candidates are dealt into shards of bounded size and queries into blocks.  For
each pair of the two, a ball tree over the shard is searched by branch and
bound: a ball cannot hold a product above query x centre + length of query x
radius.  Every query starts from the k-th score it reaches on a common sample,
so no shard searches balls that the sample has already beaten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, query_row long, vec_id long, score long"
LEAST = np.iinfo(np.int64).min


class BallTree:
    """Vectors in a binary tree of balls: each node has a centre, a radius and either two children or rows."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, leaf: int = 128) -> None:
        points = vectors[rows].astype(np.float64)
        self.rows, self.children = rows, ()
        self.centre = points.mean(axis=0)
        away = np.linalg.norm(points - self.centre, axis=1)
        self.radius = float(away.max())
        if len(rows) > leaf and self.radius > 0:
            one = points[away.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            order = np.argsort(points @ (other - one), kind="stable")
            self.children = tuple(BallTree(vectors, rows[half], leaf) for half in np.array_split(order, 2))


class Search:
    """The best ``k`` of one shard for a block of queries; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 floor: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.query_ids, self.queries, self.k = ids, vectors, query_ids, queries, k
        self.lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
        self.floor = floor.copy()
        self.best = [(np.array([], np.int64), np.array([], np.int64))] * len(queries)
        tree = BallTree(vectors, np.arange(len(ids)))
        self.visit(tree, np.arange(len(queries)), self.bound(tree, np.arange(len(queries))))

    def bound(self, ball: BallTree, asked: np.ndarray) -> np.ndarray:
        centre = self.queries[asked] @ ball.centre
        reach = self.lengths[asked] * ball.radius
        return centre + reach + 1e-9 * (np.abs(centre) + reach) + 1e-6

    def visit(self, ball: BallTree, asked: np.ndarray, bound: np.ndarray) -> None:
        """Search a ball for the queries that it may still serve, each taking the child of higher bound first."""
        asked = asked[bound >= self.floor[asked]]
        if not len(asked):
            return
        if ball.children:
            one, other = ball.children
            first, second = self.bound(one, asked), self.bound(other, asked)
            ahead = first >= second
            self.visit(one, asked[ahead], first[ahead])
            self.visit(other, asked, second)
            self.visit(one, asked[~ahead], first[~ahead])
            return
        scores = products(self.queries[asked], self.vectors[ball.rows])
        ids = self.ids[ball.rows]
        for query, row in zip(asked.tolist(), scores):
            good = (row >= self.floor[query]) & (ids != self.query_ids[query])
            if good.any():
                score, found = (np.concatenate(pair) for pair in zip(self.best[query], (row[good], ids[good])))
                top = np.lexsort((found, -score))[:self.k]
                self.best[query] = score[top], found[top]
                if len(top) == self.k:
                    self.floor[query] = max(self.floor[query], score[top[-1]])


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where that is exact, which is faster."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    if most >= 2.0 ** 63:
        raise OverflowError("an inner product of these vectors does not fit 64 bits")
    if most < 2.0 ** 53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(len(column), -1)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 8192, query_rows: int = 4096,
                 sample_rows: int = 1024) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (array<long>); other
    columns are ignored.  Candidates are all rows but those with the query's own
    id, and of its length; a query with fewer candidates gets them all.  Rows
    with a null id, vector or component take no part.  A query repeated with the
    same vector is asked once.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors, queries = vectors.where(usable).select("vec_id", "vector"), queries.where(usable).select("vec_id", "vector").distinct()
    shards, blocks = 1 + vectors.count() // shard_rows, 1 + queries.count() // query_rows
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(sample_rows).toArrow().to_pylist()
    by_size = {n: tuple(np.array([r[c] for r in sample if len(r["vector"]) == n], np.int64) for c in ("vec_id", "vector"))
               for n in {len(r["vector"]) for r in sample}}
    shared = vectors.sparkSession.sparkContext.broadcast(by_size)

    @F.arrow_udf("long")
    def floor(asked: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, rows in asked:
            found = np.full(len(ids), LEAST)
            for at, (own, row) in enumerate(zip(ids.to_pylist(), rows.to_pylist())):
                if len(row) in shared.value:
                    known, table = shared.value[len(row)]
                    scores = products(np.array([row], np.int64), table.reshape(len(known), -1))[0][known != own]
                    found[at] = np.partition(scores, -k)[-k] if len(scores) >= k else LEAST
            yield pa.array(found)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.empty((4, 0), np.int64)]
        if len(asked) and len(held):
            ids = asked["vec_id"].to_numpy()
            best = Search(held["vec_id"].to_numpy(), _matrix(held["vector"]), ids, _matrix(asked["vector"]),
                          asked["floor"].to_numpy(), k).best
            found += [np.stack(np.broadcast_arrays(i, row, near, score)) for i, row, (score, near)
                      in zip(ids, asked["query_row"].to_numpy(), best)]
        return pa.table(dict(zip(("query_id", "query_row", "vec_id", "score"), np.concatenate(found, axis=1))))

    row = F.xxhash64("vec_id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumns({"floor": floor("vec_id", "vector"), "query_row": row, "size": F.size("vector"),
                                 "block": F.pmod(row, F.lit(blocks)).cast("int")}).withColumn("shard", every(shards))
    held = vectors.withColumns({"size": F.size("vector"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")}
                               ).withColumn("block", every(blocks))
    keys = ["size", "shard", "block"]
    found = asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
