"""Readers for the raw staging tables (one JSON document per row, or flat text)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rainfold.model import STAGING_DOCUMENT_TABLES, STAGING_FLAT_TABLES, STAGING_TABLES
from rainfold.sources.fs import is_folder


def staging_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_documents(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A document staging table: its JSON text column plus ``loaded_at``."""
    col = STAGING_DOCUMENT_TABLES[name]
    return spark.read.parquet(staging_path(root, name)).select(col, "loaded_at")


def scan_tabular(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A flat weather staging table, every column read as text."""
    cols = STAGING_FLAT_TABLES[name]
    df = spark.read.parquet(staging_path(root, name))
    return df.select(*[df[c].cast("string").alias(c) for c in cols])


def scan_staging(spark: SparkSession, root: str, name: str) -> DataFrame:
    if name in STAGING_DOCUMENT_TABLES:
        return scan_documents(spark, root, name)
    return scan_tabular(spark, root, name)


@dataclass
class Staging:
    """The eight staging tables of one load."""

    business: DataFrame
    user: DataFrame
    review: DataFrame
    tip: DataFrame
    checkin: DataFrame
    covid: DataFrame
    precipitation: DataFrame
    temperature: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Staging":
        return cls(**{n[len("stg_"):]: scan_staging(spark, root, n) for n in STAGING_TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name[len("stg_"):] if name.startswith("stg_") else name)


def stream_documents(spark: SparkSession, path: str, schema, max_batch: int = 512 << 20) -> DataFrame:
    """Stream a staging table that grows by files landing in a folder.

    ``path`` is either the folder, or one Parquet file, in which case its folder
    is watched for that file name only.  Files are taken oldest first, so rows
    arrive in the order they were staged.  A batch takes files of up to
    ``max_batch`` bytes together: each one costs the same few jobs and passes over the
    state, so their number must not follow the number of files.
    """
    reader = (spark.readStream.schema(schema)
              .option("maxBytesPerTrigger", max_batch)
              .option("latestFirst", "false"))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, _, base = path.rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)
