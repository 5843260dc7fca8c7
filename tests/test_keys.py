"""Surrogate ids: dense 1..n, independent of partitioning, and equal to a global numbering when ordered."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rainfold.operators.keys import assign_surrogate_key


def _frame(spark):
    # Made-up rows with repeats and NULLs; a third of them share one key.
    data = [("hot", i % 7, None if i % 5 == 0 else f"t{i % 11}") for i in range(300)]
    data += [(f"k{i}", i % 3, f"t{i}") for i in range(600)]
    data += [(None, 1, None)] * 3
    return spark.createDataFrame(data, "k string, n int, t string")


def test_open_ids_are_dense_and_repeatable(spark):
    df = _frame(spark)
    a = assign_surrogate_key(df, buckets=16)
    b = assign_surrogate_key(df.repartition(7), buckets=16)
    ids = sorted(r["id"] for r in a.collect())
    assert ids == list(range(1, df.count() + 1))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_ordered_ids_equal_global_row_number(spark):
    df = _frame(spark)
    ours = assign_surrogate_key(df, order_by=["n", "k", "t"], bucket=F.col("n"))
    w = Window.orderBy(F.col("n").asc_nulls_first(), F.col("k").asc_nulls_first(), F.col("t").asc_nulls_first())
    reference = df.select(F.row_number().over(w).alias("id"), "k", "n", "t")
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, reference.collect()), key=str)
