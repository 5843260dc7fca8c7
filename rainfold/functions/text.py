"""Text cleaning, list splitting and Python-literal dictionary reading as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col) -> Column:
    """Exactly ``''`` becomes NULL; whitespace-only text is kept."""
    return F.nullif(_c(col), F.lit(""))


def sentinel_to_null(col, sentinel: str) -> Column:
    """A case-sensitive placeholder such as ``'None'`` or ``'FALSE'`` becomes NULL."""
    c = _c(col)
    return F.when(c == F.lit(sentinel), F.lit(None).cast("string")).otherwise(c)


def present(col, sentinel: str | None = None) -> Column:
    """Non-NULL and, when given, different from the sentinel."""
    c = _c(col)
    cond = c.isNotNull()
    return cond & (c != F.lit(sentinel)) if sentinel is not None else cond


def category_tokens(col) -> Column:
    """Category names of a comma list: zero-length pieces dropped, then spaces trimmed.

    A piece made only of spaces therefore becomes the name ``''``.  ``trim``
    removes U+0020 only, so tabs and other white space stay.
    """
    pieces = F.split(_c(col), ",", -1)
    return F.transform(F.filter(pieces, lambda p: F.length(p) > 0), lambda p: F.trim(p))


def split_pieces(col, delimiter: str = ",") -> Column:
    """Every piece of a delimited list, untrimmed, empty pieces kept."""
    import re

    return F.split(_c(col), re.escape(delimiter), -1)


# H:M or H:M:S clock text, hours and minutes of one or two digits.
_CLOCK = r"^\s*([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d))?\s*$"


def clock_text(col) -> Column:
    """``8:0`` as ``08:00:00``; NULL when the text is missing or not a clock reading."""
    c = _c(col)
    ok = c.rlike(_CLOCK)

    def part(i):
        return F.lpad(F.coalesce(F.nullif(F.regexp_extract(c, _CLOCK, i), F.lit("")), F.lit("0")), 2, "0")

    return F.when(ok, F.concat_ws(":", part(1), part(2), part(3)))


def time_range_parts(col) -> tuple[Column, Column]:
    """``(open, close)`` clock texts of an ``H:M-H:M`` range, split at the first ``-``.

    A missing or empty part gives NULL, and one that is no time fails the job;
    ranges are kept as written, overnight or not.
    """
    def strict(part: Column) -> Column:
        message = F.concat(F.lit("cannot read as a time: "), part)
        return F.when(_unreadable(part), F.raise_error(message)).otherwise(clock_text(part))

    pieces = F.split(_c(col), "-", -1)
    return strict(F.get(pieces, 0)), strict(F.get(pieces, 1))


def _unreadable(part: Column) -> Column:
    return F.coalesce((F.trim(part) != "") & clock_text(part).isNull(), F.lit(False))


def unreadable_range(col) -> Column:
    """Whether a range holds a part that :func:`time_range_parts` would fail on."""
    pieces = F.split(_c(col), "-", -1)
    return _unreadable(F.get(pieces, 0)) | _unreadable(F.get(pieces, 1))


# --- Python-literal dictionaries -------------------------------------------------
# A key is quoted with ' or ", optionally prefixed u; a value is True, False or None.
_KEY = r"""u?(?:'[^'\\]*'|"[^"\\]*")"""
_VALUE = r"(?:True|False|None)"
_PAIR = rf"\s*{_KEY}\s*:\s*{_VALUE}\s*"
_DICT = rf"^\s*\{{\s*(?:{_PAIR}(?:,{_PAIR})*,?\s*)?\}}\s*$"
_ENTRY = r"""u?(?:'([^'\\]*)'|"([^"\\]*)")\s*:\s*(True|False|None)"""


def python_bool_dict(col) -> Column:
    """Entries of a Python-literal dictionary of flags, as ``array<struct<key, value>>``.

    ``{'lot': True, u'street': None}`` gives ``[(lot, true), (street, NULL)]``.
    Text that is not one complete such dictionary gives NULL; ``{}`` gives an
    empty array.  Pure built-in expressions, so it runs inside generated code.
    """
    c = _c(col)
    single = F.regexp_extract_all(c, F.lit(_ENTRY), 1)
    double = F.regexp_extract_all(c, F.lit(_ENTRY), 2)
    values = F.regexp_extract_all(c, F.lit(_ENTRY), 3)
    keys = F.zip_with(single, double, lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))))
    entries = F.zip_with(keys, values, lambda k, v: F.struct(
        k.alias("key"),
        F.when(v == "True", F.lit(True)).when(v == "False", F.lit(False)).alias("value")))
    return F.when(c.rlike(_DICT), entries)


def dict_flag(entries, key: str) -> Column:
    """Greatest non-NULL value (false < true) of ``key`` among the entries, else NULL."""
    e = _c(entries)
    hits = F.filter(e, lambda x: (x["key"] == F.lit(key)) & x["value"].isNotNull())
    return F.array_max(F.transform(hits, lambda x: x["value"]))
