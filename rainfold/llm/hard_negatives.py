"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Anchors are compared with all rows in tiles.  Each task reads some rows once and
streams the anchors past them from a shared table, so no row is copied for
another anchor.  Tiles are multiplied by Strassen's scheme on 64-bit integers,
which is exact: sums that leave 64 bits on the way wrap around and come back.
Every tile keeps its best rows per anchor, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfold.llm import files

ANCHORS_AT_ONCE = 1024


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = 64) -> np.ndarray:
    """``a @ b`` of 64-bit integers by seven products of half the size, as long as all sides exceed ``leaf``."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return small_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22, leaf)
    m2 = strassen(a21 + a22, b11, leaf)
    m3 = strassen(a11, b12 - b22, leaf)
    m4 = strassen(a22, b21 - b11, leaf)
    m5 = strassen(a11 + a12, b22, leaf)
    m6 = strassen(a21 - a11, b11 + b12, leaf)
    m7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, in floating point where all sums are whole numbers below 2**53 and so exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if 0 <= most < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, ties by smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


class Shard:
    """Distinct rows of one vector size, as columns: ids, labels and the vectors side by side."""

    def __init__(self, rows: pa.Table, size: int) -> None:
        rows = rows.filter(pa.compute.equal(pa.compute.list_value_length(rows["vector"]), size))
        vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
        whole = np.column_stack([rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors])
        whole = np.unique(whole, axis=0)
        self.ids, self.labels, self.vectors = whole[:, 0], whole[:, 1], np.ascontiguousarray(whole[:, 2:].T)


Pick = Callable[[dict, np.ndarray, Shard], Iterator[tuple]]


def scan(rows: DataFrame, anchors: str, pick: Pick, schema: str, rows_at_once: int) -> DataFrame:
    """Stream the anchors stored at ``anchors`` past all rows; ``pick`` takes an anchor, its scores and the rows scored."""
    names = [part.split()[0] for part in schema.split(",")]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                part = batch.slice(start, rows_at_once)
                if sum(map(len, held)) + len(part) > rows_at_once:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(part)
        if held:
            yield pa.Table.from_batches(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = files.locate(anchors)
        for table in shards(batches):
            of_size = {size: Shard(table, size) for size in
                       pa.compute.unique(pa.compute.list_value_length(table["vector"])).to_pylist()}
            for block in dataset.dataset(path, filesystem=system).to_batches(batch_size=ANCHORS_AT_ONCE):
                asked, found = block.to_pylist(), []
                for size, shard in of_size.items():
                    same = [anchor for anchor in asked if len(anchor["vector"]) == size]
                    tile = np.array([anchor["vector"] for anchor in same], np.int64).reshape(len(same), size)
                    for anchor, scores in zip(same, strassen(tile, shard.vectors)):
                        found.extend(pick(anchor, scores, shard))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in list(zip(*found)) or [[]] * len(names)], names)

    return rows.mapInArrow(compare, schema)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), rows_at_once: int = 1 << 15) -> DataFrame:
    """Negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Both tables have ``vec_id`` (long), ``label`` (integer) and ``vector``
    (array<long>); other columns are ignored.  An anchor's positives are the
    ``positives`` other rows of its label that score highest by inner product.
    For each, the first ``negatives`` rows of other labels are listed whose score
    lies within ``window`` per cent of the positive's.  Ties go to the smaller id.

    Only vectors of an anchor's own length are compared with it.  Rows with a
    null id, label, vector or component take no part, nor do vectors of length
    2**31 or more, whose products may not fit 64 bits.  Repeated rows count once,
    anchors too.  Anchors without a positive, and positives without a negative,
    have no rows.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull()) & (length < 2.0 ** 62))
    typed = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")]
    rows, anchors = rows.where(usable).select(*typed), anchors.where(usable).select(*typed).distinct()
    folder = files.new_folder(rows.sparkSession, "anchors")
    anchors.write.parquet(f"{folder}/asked")

    def same_label(anchor: dict, scores: np.ndarray, shard: Shard) -> Iterator[tuple]:
        allowed = (shard.labels == anchor["label"]) & (shard.ids != anchor["vec_id"])
        for at in best(scores, shard.ids, allowed, positives):
            yield anchor["vec_id"], anchor["label"], shard.ids[at], scores[at]

    near = scan(rows, f"{folder}/asked", same_label,
                "anchor_id long, anchor_label long, positive_id long, positive_score long", rows_at_once).distinct()
    order = Window.partitionBy("anchor_id", "anchor_label").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    chosen = near.groupBy("anchor_id", "anchor_label").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors.join(chosen, (F.col("vec_id") == F.col("anchor_id")) & (F.col("label") == F.col("anchor_label"))).select(
        "vec_id", "label", "vector", "positives").write.parquet(f"{folder}/matched")

    def in_window(anchor: dict, scores: np.ndarray, shard: Shard) -> Iterator[tuple]:
        other = shard.labels != anchor["label"]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            least, most = -(-window[0] * score // 100), window[1] * score // 100
            for at in best(scores, shard.ids, other & (scores >= least) & (scores <= most), negatives):
                yield anchor["vec_id"], positive["positive_id"], shard.ids[at], score, scores[at]

    hard = scan(rows, f"{folder}/matched", in_window, "anchor_id long, positive_id long, negative_id long, "
                "positive_score long, negative_score long", rows_at_once).distinct()
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
