"""Reading and writing loaded tables: full-refresh writes coerced to the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.model import TableSpec


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def insert_select(df: DataFrame, spec: TableSpec, defaults: dict | None = None) -> DataFrame:
    """Bind a result to a table's columns by name and coerce it to their types.

    Columns are put in declared order; a declared column missing from ``df``
    takes its default (NULL unless given).  Binding is by name, never by
    position, so a builder may produce columns in any order.
    """
    defaults = defaults or {}
    have = set(df.columns)
    cols = []
    for name, typ in spec.columns:
        if name in have:
            cols.append(F.col(f"`{name}`").cast(typ).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(typ).alias(name))
    return df.select(*cols)


def replace_table(df: DataFrame, root: str, spec: TableSpec, sort_within: list[str] | None = None) -> str:
    """Full refresh: replace the table's folder with ``df`` as Parquet.

    The layer folder is created when missing.  A run stopped half-way leaves
    the previous files or a partial set; the next complete run restores the
    exact result, because every write is a full overwrite of its own folder.
    """
    path = table_path(root, spec.layer, spec.name)
    out = insert_select(df, spec)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    out.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def scan_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl()).parquet(table_path(root, spec.layer, spec.name))
