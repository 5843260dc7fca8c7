"""Tables split by key, so that an update rewrites only the parts that it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.sources.fs import exists

PARTS = 64


def part_of(key: str, parts: int = PARTS) -> Column:
    """The part that rows of a key belong to."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int").alias("part")


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table at ``root`` with its column ``part``; empty if there is none yet."""
    if not exists(spark, root):
        return spark.createDataFrame([], f"{schema}, part int")
    return spark.read.schema(f"{schema}, part int").parquet(root)


def replace_parts(rows: DataFrame, root: str) -> None:
    """Replace the parts that ``rows`` has rows of.

    New files are written aside first, so ``rows`` may read the table itself.
    Parts are exchanged one after the other when all are written; a run stopped
    in between leaves each part either old or new.
    """
    (rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(root))
