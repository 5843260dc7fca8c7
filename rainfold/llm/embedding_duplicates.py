"""Near-duplicate vectors by cosine, found with rotated binary codes.

A random rotation turns every unit vector into one bit per dimension.  The bits,
with a stored correction factor, give an unbiased estimate of the cosine with
any other vector and a bound on its error; only pairs that the bound does not
rule out are computed exactly, in double precision.

Pairs to estimate come from further random rotations: vectors whose largest
rotated coordinates agree share a key.  The chance of that depends on the angle
of a pair alone, whatever the data look like, so the number of keys follows
from the recall asked for.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfold.operators.graph import RoundTables, connected_components

AXES = 64
"""Rotated coordinates that a part of a key chooses from."""

CONFIDENCE = 1.9
"""Width of the error bound; a pair at cosine 0.9 lies outside it about once in 100,000 times."""


@lru_cache(maxsize=4)
def rotation(size: int, seed: int, columns: int) -> np.ndarray:
    """Random orthonormal columns, the same ones in every process."""
    normal = np.random.default_rng([size, seed]).standard_normal((size, columns))
    return np.linalg.qr(normal)[0]


def key_parts(unit: np.ndarray, seed: int) -> np.ndarray:
    """Which of some random axes, with its sign, lies nearest to each vector."""
    turned = unit @ rotation(unit.shape[1], seed, min(AXES, unit.shape[1]))
    nearest = np.abs(turned).argmax(axis=1)
    return 2 * nearest + (turned[np.arange(len(unit)), nearest] > 0)


@lru_cache
def agreement(size: int, cosine: float, pairs: int = 1 << 15) -> float:
    """How often two vectors of this cosine agree in one part of a key, measured on random pairs."""
    rng = np.random.default_rng(size)
    one, other = rng.standard_normal((2, pairs, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    other = cosine * one + math.sqrt(1 - cosine ** 2) * other
    return float((key_parts(one, 1) == key_parts(other, 1)).mean())


def keys_needed(size: int, cosine: float, recall: float, parts: int) -> int:
    """Keys of so many parts that make a pair of this cosine meet with probability ``recall``."""
    missed = max(1 - agreement(size, cosine) ** parts, 1e-9)
    return max(1, math.ceil(math.log(1 - recall) / math.log(missed)))


def encode(vectors: np.ndarray, cosine: float, recall: float, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary codes, correction factors and keys of some vectors of one size."""
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ rotation(size, 0, size)
    keys = np.zeros((len(unit), keys_needed(size, cosine, recall, parts)), np.int64)
    for number in range(keys.shape[1]):
        for part in range(parts):
            keys[:, number] = keys[:, number] * 2 * AXES + key_parts(unit, 1 + number * parts + part)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(size), keys


def _rows(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    joined = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return joined.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def close_pairs(left: pa.Table, right: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of the given cosine or more; estimates leave few others to compute."""
    one, other = (_rows(t["vector"], np.float64) for t in (left, right))
    one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (one, other))
    size = one.shape[1]
    codes = np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(len(other), -1)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    factor = right["factor"].to_numpy()
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(size - 1, 1))
    estimate = (one @ rotation(size, 0, size)).astype(np.float32) @ signs.T
    a, b = np.nonzero(estimate >= ((cosine - error - 1e-5) * factor * math.sqrt(size)).astype(np.float32))
    at = range(0, len(a), 1 << 16)
    exact = [np.einsum("ij,ij->i", one[a[i:i + (1 << 16)]], other[b[i:i + (1 << 16)]]) for i in at]
    near = np.concatenate([np.array([]), *exact]) >= cosine
    return a[near], b[near]


def roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows, the first row that links ``a``-``b`` connect it with."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                 recall: float = 0.999, rows_at_once: int = 2048) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one size are linked when their cosine is ``cosine`` or more; each
    such pair is found with probability ``recall`` at least, closer ones more
    surely, and exact copies always.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the least id reachable, and ``kept`` marks the
    vector that has it.

    Copies are compared once, by two 64-bit hashes.  A key shared by more than
    ``rows_at_once`` different vectors is dealt into blocks, and every pair of
    blocks is a group of its own.  Only counts and one link per vector leave a
    group, never its pairs.

    Vectors that are null, empty or zero, or hold a null, infinite or undefined
    component link with nothing, nor do rows with a null id.  An id that several
    rows share stands for all of them: each of these rows has their links
    together.  Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite)
              & F.exists("vector", lambda x: x != 0))
    tables = RoundTables(vectors.sparkSession)
    hashed = rows.withColumns({"one": F.when(usable, F.xxhash64("vector")),
                               "two": F.when(usable, F.xxhash64(F.lit(1), "vector"))})
    copied = hashed.where(F.col("one").isNotNull()).groupBy("one", "two").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    marked = tables.keep(hashed.join(copied, ["one", "two"], "left").select(
        "vec_id", "vector", F.coalesce("first_id", "vec_id").alias("node"), F.coalesce("n", F.lit(1)).alias("copies"),
        "one", "two"))
    first = marked.where(F.col("one").isNotNull() & (F.col("vec_id") == F.col("node")))
    distinct = first.where("copies = 1").unionByName(
        first.where("copies > 1").dropDuplicates(["one", "two"])).select("node", "vector", "copies")
    parts = max(1, math.ceil(math.log(max(distinct.count(), 1) / rows_at_once, 2 * AXES)))

    @F.arrow_udf("struct<code binary, factor double, keys array<long>>")
    def code(column: pa.Array) -> pa.Array:
        sizes = np.array([len(v) for v in column])
        out: list = [None] * len(column)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            whole = encode(_rows(column.take(pa.array(at)), np.float64), cosine, recall, parts)
            for row, bits, factor, keys in zip(at, *whole):
                out[row] = {"code": bits.tobytes(), "factor": factor, "keys": keys.tolist()}
        return pa.array(out, pa.struct({"code": pa.binary(), "factor": pa.float64(), "keys": pa.list_(pa.int64())}))

    coded = RoundTables(vectors.sparkSession).keep(
        distinct.withColumn("coded", code("vector")).select("node", "copies", "vector", "coded.*"))
    group = [F.size("vector").alias("size"), F.posexplode("keys").alias("number", "key")]
    names = ["size", "number", "key"]
    crowded = coded.select(*group).groupBy(names).count().where(F.col("count") > rows_at_once).select(
        *names, F.ceil(F.col("count") / rows_at_once).alias("blocks"))
    dealt = coded.select("*", *group).join(crowded, names, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop(
        "other", "blocks")

    def link(met: pa.Table) -> pa.Table:
        number, low, high = (met[name][0].as_py() for name in ("number", "low", "high"))
        block = met["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        a, b = close_pairs(met.take(left), met.take(right), cosine)
        a, b = left[a], right[b]
        keys = _rows(met["keys"], np.int64)
        new = (a < b if low == high else a != b) & ~(keys[a, :number] == keys[b, :number]).any(axis=1)
        a, b = a[new], b[new]
        copies, links = met["copies"].to_numpy(), np.zeros(len(met), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        node, linked = met["node"].to_numpy(), np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked], "root": node[roots(a, b, len(met))[linked]]})

    found = RoundTables(vectors.sparkSession).keep(dealt.groupBy(*names, "low", "high").applyInArrow(
        link, "node long, links long, root long").groupBy("node", "root").agg(F.sum("links").alias("links")))
    component = connected_components(found.select("node"), found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(component, "node")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return marked.select("vec_id", "node", "copies").join(linked, "node", "left").select(
        "vec_id", links.alias("n_links"), F.coalesce("label", "node").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
