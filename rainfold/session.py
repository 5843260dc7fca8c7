"""Session helpers: the shared work folder and a session builder for the CLI."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming progress records.

    This is the folder the cluster names in ``spark.checkpoint.dir``, so every
    executor can reach it.  Only when the setting is absent (a local session,
    as in tests) is a fresh folder created and registered as the checkpoint
    folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="rainfold-")
        sc.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_dir(spark), "rainfold", *parts])


def build_session(app_name: str = "rainfold", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs assume: ANSI casts, UTC, AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    elif os.environ.get("RAINFOLD_SHUFFLE_PARTITIONS"):
        builder = builder.config("spark.sql.shuffle.partitions",
                                 os.environ["RAINFOLD_SHUFFLE_PARTITIONS"])
    return builder.getOrCreate()
