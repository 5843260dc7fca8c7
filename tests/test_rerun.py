"""A full load rerun on unchanged input gives identical tables, ids included."""

from __future__ import annotations

from collections import Counter

from helpers import data_dir

from rainfold.model import ALL_TABLES
from rainfold.plans import jobs


def test_rerun_gives_identical_tables(spark, scratch):
    root = data_dir("odd")
    first, second = f"{scratch}/first", f"{scratch}/second"
    for out, parallel in [(first, 8), (second, 1)]:
        jobs.build_ods(spark, root, out, parallel_writes=parallel)
        jobs.build_warehouse(spark, out, out, parallel_writes=parallel)
    a, b = jobs.load_model(spark, first), jobs.load_model(spark, second)
    for t in ALL_TABLES:
        rows_a = Counter(tuple(r) for r in a[t.name].collect())
        rows_b = Counter(tuple(r) for r in b[t.name].collect())
        assert rows_a == rows_b, t.name
