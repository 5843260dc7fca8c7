"""Shared Spark session and staging helpers for the tests."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("rainfold-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_staging(spark, root: str, tables: dict[str, list]) -> str:
    """Write staging tables given as lists of JSON texts (documents) or of dicts (weather rows)."""
    loaded = dt.datetime(2022, 1, 1, 0, 0, 0)
    doc_cols = {"stg_business": "businessjson", "stg_user": "customerjson", "stg_review": "reviewjson",
                "stg_tip": "tipjson", "stg_checkin": "checkinjson", "stg_covid": "covidjson"}
    for name, rows in tables.items():
        path = os.path.join(root, f"{name}.parquet")
        if name in doc_cols:
            data = [(r, loaded) if isinstance(r, str) else r for r in rows]
            df = spark.createDataFrame(data, f"{doc_cols[name]} string, loaded_at timestamp_ntz")
        else:
            cols = ["date", "precipitation", "precipitation_normal"] if name == "stg_precipitation" else \
                ["date", "min", "max", "normal_min", "normal_max"]
            df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                       ", ".join(f"{c} string" for c in cols))
        df.coalesce(1).write.mode("overwrite").parquet(path)
    return root
