"""Streaming loads: a stream stopped and restarted on growing input ends with the batch result."""

from __future__ import annotations

import os
import shutil

import pytest
from helpers import as_bag, data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from rainfold import tasks
from rainfold.plans import ods
from rainfold.sources.staging import scan_documents, scan_tabular
from rainfold.streaming import jobs as streams


def _split_staging(spark, src: str, dst: str, parts: int) -> list[str]:
    """Write the staging table as ``parts`` files in staging order, into a holding folder."""
    raw = spark.read.parquet(src)
    doc = [c for c in raw.columns if c != "loaded_at"][0]
    df = raw.withColumn("_n", F.row_number().over(Window.orderBy("loaded_at", doc)))
    total = df.count()
    paths = []
    for i in range(parts):
        lo, hi = i * total // parts, (i + 1) * total // parts
        p = os.path.join(dst, f"part-{i:03d}")
        df.where((F.col("_n") > lo) & (F.col("_n") <= hi)).drop("_n").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(held: str, inbox: str, index: int) -> None:
    """Move one held file into the watched folder, as a new arrival."""
    for f in os.listdir(held):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(held, f), os.path.join(inbox, f"arrival-{index:03d}.parquet"))


def _run_in_parts(spark, scratch, table, job):
    src = os.path.join(data_dir("odd"), f"{table}.parquet")
    held = _split_staging(spark, src, os.path.join(scratch, "held"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(held[0], inbox, 0)
    job(inbox, out, ckpt)
    _land(held[1], inbox, 1)
    _land(held[2], inbox, 2)
    job(inbox, out, ckpt)
    return job(inbox, out, ckpt)


def test_review_ingest_survives_restarts(spark, scratch):
    root = data_dir("odd")
    precip = ods.ods_precipitation(scan_tabular(spark, root, "stg_precipitation"))
    temp = ods.ods_temperature(scan_tabular(spark, root, "stg_temperature"))
    result = _run_in_parts(spark, scratch, "stg_review",
                           lambda src, out, ck: streams.stream_review_ingest(spark, src, precip, temp, out, ck))
    batch = ods.ods_review(ods.review_documents(scan_documents(spark, root, "stg_review")), precip, temp)
    assert as_bag(result.collect(), result.columns) == as_bag(batch.collect(), batch.columns)


def test_daily_ratings_survive_restarts(spark, scratch):
    result = _run_in_parts(spark, scratch, "stg_review",
                           lambda src, out, ck: streams.stream_daily_business_ratings(spark, src, out, ck))
    single = tasks.stream_daily_business_ratings(spark, data_dir("odd"))
    assert as_bag(result.collect(), result.columns) == as_bag(single.collect(), single.columns)


def test_checkin_counts_survive_restarts(spark, scratch):
    result = _run_in_parts(spark, scratch, "stg_checkin",
                           lambda src, out, ck: streams.stream_checkin_daily_counts(spark, src, out, ck))
    single = tasks.stream_checkin_daily_counts(spark, data_dir("odd"))
    assert as_bag(result.collect(), result.columns) == as_bag(single.collect(), single.columns)


def test_late_quarantine_survives_restarts(spark, scratch):
    result = _run_in_parts(spark, scratch, "stg_review",
                           lambda src, out, ck: streams.stream_late_review_quarantine(spark, src, out, ck))
    single = tasks.stream_late_review_quarantine(spark, data_dir("odd"))
    assert as_bag(result.collect(), result.columns) == as_bag(single.collect(), single.columns)
    assert result.count() > 0


def test_running_table_reads_few_folders_after_many_batches(spark, scratch):
    """Also when the run is stopped, and a batch with a half-written snapshot is run again."""
    def open_table():
        return streams.RunningTable(spark, os.path.join(scratch, "table"), "id long, total long", ["id"], every=4)

    table, expected = open_table(), {}
    for number in range(22):
        if number == 9:
            table = open_table()
        changed = {number % 5: number, 100 + number: number}
        batch = spark.createDataFrame(list(changed.items()), "id long, total long").coalesce(1)
        expected |= changed
        table.write(batch, number)
        if number == 11:
            os.remove(os.path.join(table.out, "snapshot=11", "_SUCCESS"))
            table = open_table()
            assert {r["id"]: r["total"] for r in table.current().collect()} == expected
            table.write(batch, number)
        assert len(table.folders()) <= 4
    assert {r["id"]: r["total"] for r in table.current().collect()} == expected
    assert not os.path.exists(os.path.join(table.out, "batch=12"))


@pytest.mark.parametrize("column, job", [
    ("reviewjson", streams.stream_daily_business_ratings),
    ("checkinjson", streams.stream_checkin_daily_counts),
    ("reviewjson", streams.stream_late_review_quarantine),
])
def test_small_files_share_a_batch(spark, scratch, column, job):
    """On documents made up for the test."""
    document = '{"review_id": "r", "business_id": "b", "date": "2020-01-01 10:00:00", "stars": 4}'
    rows = spark.range(6).selectExpr(f"'{document}' AS {column}", "timestamp_ntz'2021-01-01 00:00:00' AS loaded_at")
    inbox, progress = os.path.join(scratch, "inbox"), os.path.join(scratch, "progress")
    rows.repartition(6).write.parquet(inbox)
    result = job(spark, inbox, os.path.join(scratch, "out"), progress)
    assert sum(r["reviews"] if "reviews" in r else r["checkins"] if "checkins" in r else 1 for r in result.collect()) == 6
    assert [name for name in os.listdir(os.path.join(progress, "commits")) if name.isdigit()] == ["0"]
