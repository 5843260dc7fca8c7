"""Shredding JSON documents into columns.

Each document is parsed once with ``from_json`` against a schema that reads
every wanted field as text: numbers keep their written form and nested
objects keep their JSON text, so the typed casts that follow decide what is
valid.  Keys are case-sensitive and may contain spaces.  A document that is
not one JSON object, so also blank text or text after the object, fails the
job, as the load requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def document_fields(doc, fields: list[str], strict: bool = True) -> Column:
    """Struct of the named top-level fields of a JSON document, all as text.

    An absent field or JSON null gives NULL.  ``strict`` fails the job on a
    document that is not one JSON object; otherwise such a document gives NULL.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    listed = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), T.ArrayType(text_schema(fields)),
                         {"mode": "FAILFAST" if strict else "PERMISSIVE"})
    bad = F.raise_error(F.lit("a document is not one JSON object")) if strict else F.lit(None)

    def only(found: Column) -> Column:
        return F.when((F.size(found) == 1) & F.get(found, F.lit(0)).isNotNull(), F.get(found, F.lit(0))).otherwise(bad)

    return F.get(F.transform(F.array(listed), only), F.lit(0))  # parsed once, then looked at


def shred_json(df: DataFrame, doc_col: str, fields: list[str], keep: list[str] | None = None,
               strict: bool = True) -> DataFrame:
    """Replace a document column by one text column per wanted field."""
    keep = keep or []
    parsed = df.select(*keep, document_fields(doc_col, fields, strict).alias("_doc"))
    return parsed.select(*keep, *[F.col("_doc").getField(f).alias(f) for f in fields])


def is_object_text(col) -> Column:
    """Whether a field's text is a JSON object (its JSON text starts with ``{``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.startswith(F.ltrim(c), F.lit("{"))


def object_as_map(col) -> Column:
    """Map of an object field's members to their values as text; NULL if not an object."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(c, T.MapType(T.StringType(), T.StringType()), {"mode": "PERMISSIVE"})
    return F.when(is_object_text(c), parsed)


def member(map_col, key: str) -> Column:
    """Value of ``key`` in a map column, NULL when the key is absent."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    return F.try_element_at(m, F.lit(key))


def top_level_keys(doc) -> Column:
    """Array of the distinct top-level keys of a JSON object document."""
    c = F.col(doc) if isinstance(doc, str) else doc
    return F.array_distinct(F.json_object_keys(c))
