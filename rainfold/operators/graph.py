"""Graph algorithms on edge DataFrames: components, PageRank and triangles.

Iterative algorithms write their state every round to the cluster's shared
folder, so lineage stays one round deep and a lost executor recomputes at most
one round.  Per-round progress checks bring back a single
number to the driver, never the graph.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.session import scratch_path
from rainfold.sources.fs import delete


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs ``(a, b)`` with ``a < b``; self pairs and NULL ends dropped."""
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    return e.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()


def both_directions(pairs: DataFrame) -> DataFrame:
    """``(src, dst)`` in both directions of every unordered pair ``(a, b)``."""
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


class RoundTables:
    """State of an iterative job, one Parquet table a round in the cluster's shared folder.

    A written table cuts the lineage and survives lost executors.  The table of
    the round before is removed once its successor is complete, so disk use
    stays at two rounds; the last table stays for the job's result.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.root, self.rounds = spark, scratch_path(spark, "rounds", uuid.uuid4().hex), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.rounds += 1
        df.write.parquet(f"{self.root}/{self.rounds}")
        if self.rounds > 1:
            delete(self.spark, f"{self.root}/{self.rounds - 1}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{self.rounds}")


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Least node id of each node's component, whatever the length of its paths.

    Alternates two steps on edges held as (child, parent) with child > parent:
    every node first links its larger neighbours to the least node it knows,
    then its smaller ones.  Both keep the components, and the rounds needed grow
    with the logarithm of the longest path.  The fixed point is one star around
    the least node of each component.
    """
    rounds = RoundTables(nodes.sparkSession)
    edges = rounds.keep(pairs.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()) != before:
        before = now
        ends = both_directions(edges.select(F.col("parent").alias("a"), F.col("child").alias("b")))
        least = ends.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("parent"))
        larger = (ends.where(F.col("dst") > F.col("src")).join(least, "src")
                  .select(F.col("dst").alias("child"), "parent").distinct())
        own = larger.groupBy("child").agg(F.min("parent").alias("least"))
        smaller = (larger.join(own, "child").where(F.col("parent") != F.col("least"))
                   .select(F.col("parent").alias("child"), F.col("least").alias("parent")))
        edges = rounds.keep(smaller.unionByName(own.withColumnRenamed("least", "parent")).distinct())
    return (nodes.select("node").distinct().join(edges.withColumnRenamed("child", "node"), "node", "left")
            .select("node", F.coalesce("parent", "node").alias("label")))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Stationary PageRank of a directed graph with distinct ``(src, dst)`` edges.

    Nodes are all edge ends.  Rank held by nodes without out-links is spread
    evenly over all nodes, so ranks sum to 1.  A round shrinks the total error
    by the damping factor at least, so the error left after it is at most
    damping / (1 - damping) times what the round moved.  Rounds stop when that
    bound is under ``tolerance`` of the least possible rank, which holds every
    rank to that relative error at any graph size.
    """
    rounds = RoundTables(edges.sparkSession)
    e = edges.select("src", "dst").distinct()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = RoundTables(edges.sparkSession).keep(
        e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("w")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("rank"))
    has_out = outdeg.select(F.col("src").alias("_s"))
    ranks = rounds.keep(nodes.join(has_out, nodes["node"] == has_out["_s"], "left")
                        .select("node", F.col("_s").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("rank"),
                                F.lit(0.0).alias("_old")))
    moved = 1.0
    while moved * damping / (1.0 - damping) > tolerance * (1.0 - damping) / n:
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        contrib = (weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = rounds.keep(ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
                            .select("node", "has_out",
                                    (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
                                    F.col("rank").alias("_old")))
        moved = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
    return ranks.select("node", "rank")


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """Triangles through each node of an undirected graph given as unordered pairs ``(a, b)``.

    Edges are oriented from the lower to the higher (degree, id) end, so every
    node keeps at most about sqrt(2m) out-edges.  Each triangle is then found
    exactly once as a path u -> v -> w closed by u -> w, and credited to its
    three corners.  Nodes without triangles get 0.
    """
    adj = both_directions(pairs)
    deg = adj.groupBy("src").agg(F.count(F.lit(1)).alias("_d"))
    d_a = deg.select(F.col("src").alias("_na"), F.col("_d").alias("_da"))
    d_b = deg.select(F.col("src").alias("_nb"), F.col("_d").alias("_db"))
    with_deg = (pairs.join(d_a, pairs["a"] == d_a["_na"]).join(d_b, pairs["b"] == d_b["_nb"]))
    a_first = (F.col("_da") < F.col("_db")) | ((F.col("_da") == F.col("_db")) & (F.col("a") < F.col("b")))
    oriented = with_deg.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                               F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v")).checkpoint()
    first = oriented.select(F.col("u").alias("p"), F.col("v").alias("q"))
    second = oriented.select(F.col("u").alias("q2"), F.col("v").alias("r"))
    paths = first.join(second, first["q"] == second["q2"]).select("p", "q", "r")
    closing = oriented.select(F.col("u").alias("_p"), F.col("v").alias("_r"))
    triangles = paths.join(closing, (paths["p"] == closing["_p"]) & (paths["r"] == closing["_r"]), "left_semi")
    corners = triangles.select(F.explode(F.array("p", "q", "r")).alias("node"))
    counts = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    nodes = adj.select(F.col("src").alias("node")).distinct()
    return (nodes.join(counts, "node", "left")
            .select("node", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``(a, b)`` with ``a < b`` where both ``a -> b`` and ``b -> a`` exist."""
    e = edges.select("src", "dst").distinct()
    fwd = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.join(back, ["a", "b"], "left_semi")


__all__ = ["RoundTables", "undirected", "both_directions", "connected_components", "pagerank", "triangle_counts",
           "reciprocal_pairs"]
