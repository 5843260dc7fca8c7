"""Column casts with the load's two failure styles.

Strict casts fail the job on a present value that cannot be read as the
type; lenient casts turn such a value into NULL.  Both are built on
``try_cast`` and an explicit error, so they behave the same whether or not the
session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainfold.model import MEASURE


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def require_read(raw: Column, parsed: Column, what: str) -> Column:
    """``parsed``, failing the job where ``raw`` is present but ``parsed`` is NULL."""
    message = F.concat(F.lit(f"cannot read as {what}: "), raw.cast("string"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def strict_long(col) -> Column:
    """Integer read strictly; ``4.0`` and a quoted ``"12"`` are accepted."""
    return require_read(_c(col), lenient_long(col), "an integer")


def lenient_long(col) -> Column:
    """Integer reading, NULL for other text and for numbers with a fraction."""
    number = _c(col).try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def strict_double(col) -> Column:
    return require_read(_c(col), lenient_double(col), "a number")


def lenient_double(col) -> Column:
    return _c(col).try_cast("double")


def strict_measure(col, scale: int = 2) -> Column:
    """Decimal rounded half away from zero to ``scale`` places; bad text fails.

    The stored type stays ``decimal(18,2)``; a smaller scale only changes the
    rounding (``scale=0`` turns 0.35 into 0).
    """
    return require_read(_c(col), lenient_measure(col, scale), "a decimal")


def lenient_measure(col, scale: int = 2) -> Column:
    """Decimal reading, NULL for text that is not a number (``T``, ``M``, ``''``)."""
    c = _c(col).try_cast(measure_type(scale))
    return c if scale == 2 else c.cast(MEASURE)


def measure_type(scale: int) -> str:
    return f"decimal(18,{scale})"


def strict_timestamp(col) -> Column:
    """Wall-clock timestamp (no zone); surrounding spaces are ignored."""
    return require_read(_c(col), lenient_timestamp(col), "a timestamp")


def lenient_timestamp(col) -> Column:
    return F.trim(_c(col)).try_cast("timestamp_ntz")


def strict_boolean(col) -> Column:
    """Boolean text as Spark reads it (``True``, ``false``, ``1``...); other text fails."""
    return require_read(_c(col), _c(col).try_cast("boolean"), "a boolean")


def strict_boolean_text(col) -> Column:
    """``TRUE``/``FALSE`` in any case (or a JSON boolean); other text fails."""
    return require_read(_c(col), lenient_boolean_text(col), "TRUE or FALSE")


def lenient_boolean_text(col) -> Column:
    low = F.lower(_c(col))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_compact_date(col) -> Column:
    """``yyyyMMdd`` text as a date; an impossible date such as 20210229 fails the job."""
    text = F.trim(_c(col))
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd")))
    return require_read(text, parsed, "a yyyyMMdd date")


def flag_is_one(col) -> Column:
    """True exactly when the value is the number 1; anything else, NULL included, is false."""
    return F.coalesce(_c(col).try_cast("decimal(38,10)") == F.lit(1), F.lit(False))
