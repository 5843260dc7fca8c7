"""DataFrame-level operators of the load: projections, predicates, joins, generators and casts.

Each takes and returns a DataFrame and is written with built-in expressions
only, so it stays inside generated code.  The table builders compose these
same expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfold.functions import casts
from rainfold.functions import text as tx
from rainfold.functions.documents import object_as_map


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# --- projections and predicates ----------------------------------------------------------------

def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (source -> output), in its order; ``"*"`` keeps all."""
    cols = []
    for src, out in mapping.items():
        cols.append(F.col("*") if src == "*" else _c(src).alias(out))
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals a literal (NULL never matches)."""
    return df.where(_c(col) == F.lit(value))


def filter_present(df: DataFrame, col: str, sentinel: str | None = None) -> DataFrame:
    """Rows whose column is non-NULL and, when given, differs from the sentinel."""
    return df.where(tx.present(_c(col), sentinel))


def blank_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exactly ``''`` becomes NULL in the given columns; whitespace is kept."""
    return df.select(*[tx.blank_to_null(_c(c)).alias(c) if c in cols else _c(c) for c in df.columns])


def sentinel_to_null(df: DataFrame, cols: list[str], sentinel: str) -> DataFrame:
    """A case-sensitive placeholder becomes NULL in the given columns, before any cast."""
    return df.select(*[tx.sentinel_to_null(_c(c), sentinel).alias(c) if c in cols else _c(c) for c in df.columns])


def flag_to_boolean(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """The number 1 becomes true; 0, other values and NULL become false."""
    return df.withColumn(out or col, casts.flag_is_one(_c(col)))


# --- joins -------------------------------------------------------------------------------------------

def align_series(left: DataFrame, right: DataFrame, on: str = "date") -> DataFrame:
    """Rows of two daily series on their common dates (a date repeated in either multiplies rows)."""
    r = F.broadcast(right.withColumnRenamed(on, "_on"))
    return left.join(r, left[on] == r["_on"], "inner").drop("_on")


def require_dimension(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Keep rows whose key is in the dimension, once per matching dimension row.

    Only the key is read from the dimension; repeated dimension keys
    multiply rows, as an inner join does.
    """
    k = dim.select(_c(dim_key or key).alias("_k"))
    return df.join(k, df[key] == k["_k"], "inner").drop("_k")


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Join a fact to several dimensions given as ``(dimension, fact column, dimension key)``.

    Dimension columns are prefixed by nothing; keys are dropped after the
    join.  Spark picks each join from the tables' real sizes.
    """
    out = fact
    for i, (dim, fact_col, dim_key) in enumerate(dims):
        d = dim.withColumnRenamed(dim_key, f"_k{i}")
        out = out.join(d, out[fact_col] == d[f"_k{i}"], "inner").drop(f"_k{i}")
    return out


# --- aggregations ----------------------------------------------------------------------------------

def distinct_dimension(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Distinct tuples of the given named expressions (NULLs compare equal)."""
    return df.select(*[e.alias(n) for n, e in exprs.items()]).distinct()


def pivot_attributes(df: DataFrame, id_col: str, key_col: str, value_col: str,
                     mapping: list[tuple[str, str]]) -> DataFrame:
    """Key/value rows to one wide row per id: each column is the greatest value of its key.

    ``mapping`` lists ``(key, column)``; keys outside it are ignored but still
    give the id a row, and missing keys give NULL.
    """
    aggs = [F.max(F.when(_c(key_col) == F.lit(k), _c(value_col))).alias(col) for k, col in mapping]
    return df.groupBy(id_col).agg(*aggs)


# --- generators --------------------------------------------------------------------------------------

def explode_tokens(df: DataFrame, col: str, out: str = "token", keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty comma token, trimmed of spaces after the empty ones are dropped."""
    return df.select(*(keep or []), F.explode(tx.category_tokens(_c(col))).alias(out))


def split_to_rows(df: DataFrame, col: str, delimiter: str = ",", out: str = "piece",
                  keep: list[str] | None = None) -> DataFrame:
    """One row per piece of a delimited text, untrimmed, empty pieces kept; NULL gives no rows."""
    return df.select(*(keep or []), F.explode(F.split(_c(col), re.escape(delimiter), -1)).alias(out))


def flatten_object(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """One ``(key, value)`` row per member of a JSON object held as text; other values give no rows."""
    return df.select(*(keep or []), F.explode(object_as_map(_c(col))).alias("key", "value"))


def flatten_embedded(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """One ``(key, value)`` row per member of a Python-literal flag dictionary held in text.

    Text that is not one complete dictionary emits nothing.
    """
    entries = df.select(*(keep or []), F.explode(tx.python_bool_dict(_c(col))).alias("_e"))
    return entries.select(*(keep or []), F.col("_e.key").alias("key"), F.col("_e.value").alias("value"))


# --- casts and text ----------------------------------------------------------------------------------

_STRICT = {"bigint": casts.strict_long, "double": casts.strict_double, "timestamp_ntz": casts.strict_timestamp,
           "boolean": casts.strict_boolean_text}
_LENIENT = {"bigint": casts.lenient_long, "double": casts.lenient_double, "timestamp_ntz": casts.lenient_timestamp,
            "boolean": casts.lenient_boolean_text}


def cast_strict(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types; text that cannot be read fails the job."""
    def conv(c, t):
        return _STRICT[t](_c(c)) if t in _STRICT else casts.strict_measure(_c(c)) if t.startswith("decimal") \
            else _c(c).cast(t)
    return df.select(*[conv(c, types[c]).alias(c) if c in types else _c(c) for c in df.columns])


def cast_lenient(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types; text that cannot be read becomes NULL."""
    def conv(c, t):
        return _LENIENT[t](_c(c)) if t in _LENIENT else casts.lenient_measure(_c(c)) if t.startswith("decimal") \
            else _c(c).try_cast(t)
    return df.select(*[conv(c, types[c]).alias(c) if c in types else _c(c) for c in df.columns])


def parse_compact_date(df: DataFrame, col: str) -> DataFrame:
    """``yyyyMMdd`` text to a date; an impossible date fails the job."""
    return df.withColumn(col, casts.parse_compact_date(_c(col)))


def truncate_to_date(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Calendar date of a timestamp or timestamp text."""
    return df.withColumn(out or col, F.to_date(_c(col)))


def split_time_range(df: DataFrame, col: str, open_col: str = "open_time", close_col: str = "close_time") -> DataFrame:
    """``H:M-H:M`` to ``HH:mm:ss`` open and close times around the first ``-``; ranges kept as written."""
    opening, closing = tx.time_range_parts(_c(col))
    return df.withColumn(open_col, opening).withColumn(close_col, closing)


def normalize_text(df: DataFrame, trim: list[str] | None = None, upper: list[str] | None = None) -> DataFrame:
    """Trim spaces (U+0020 only) from some columns and upper-case others."""
    trim, upper = set(trim or []), set(upper or [])
    out = []
    for c in df.columns:
        e = _c(c)
        if c in trim:
            e = F.trim(e)
        if c in upper:
            e = F.upper(e)
        out.append(e.alias(c))
    return df.select(*out)
