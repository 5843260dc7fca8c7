"""Integrity checks that report violations and never remove rows.

Each check aggregates by the checked value first (partial aggregation on the
map side), so a hot key costs one row per task before the shuffle, and the
foreign-key check anti-joins the aggregated child values against the
parent's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def as_text(col: Column, dtype: str) -> Column:
    """A value as text: dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss``, others as cast."""
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    if dtype.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def _dtype(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def check_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """``(table_name, key_value, rows)`` for keys that are NULL or held by two or more rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(F.lit(table_name).alias("table_name"),
                      as_text(F.col(key), _dtype(df, key)).alias("key_value"),
                      F.col("rows").cast("bigint"))


def check_unique(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """``(table_name, column_name, value, rows)`` for non-NULL values held by two or more rows."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        as_text(F.col(column), _dtype(df, column)).alias("value"), F.col("rows").cast("bigint"))


def check_foreign_key(child: DataFrame, table_name: str, column: str,
                      parent: DataFrame, parent_column: str) -> DataFrame:
    """``(table_name, column_name, value, rows)`` for non-NULL child values without a parent row."""
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = values.join(keys, values[column] == keys["_pk"], "left_anti")
    return orphans.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                          as_text(F.col(column), _dtype(child, column)).alias("value"),
                          F.col("rows").cast("bigint"))
