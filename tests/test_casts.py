"""Strict casts fail on unreadable values and lenient casts give NULL, whatever the session's ANSI setting."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rainfold.functions import casts

SCHEMA = "d string, i string, m string, t string, b string"


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _strict(df):
    return df.select(casts.parse_compact_date("d").alias("d"), casts.strict_long("i").alias("i"),
                     casts.strict_measure("m").alias("m"), casts.strict_timestamp("t").alias("t"),
                     casts.strict_boolean_text("b").alias("b"))


def test_strict_reads_good_values(ansi):
    row = _strict(ansi.createDataFrame([("20200101", "4.0", "0.355", " 2020-01-01 10:00:00", "TRUE")], SCHEMA)).first()
    assert (str(row["d"]), row["i"], row["m"], str(row["t"]), row["b"]) == (
        "2020-01-01", 4, Decimal("0.36"), "2020-01-01 10:00:00", True)
    nulls = _strict(ansi.createDataFrame([(None, None, None, None, None)], SCHEMA)).first()
    assert all(v is None for v in nulls)


@pytest.mark.parametrize("bad", [
    ("20210229", "1", "1", "2020-01-01", "TRUE"),
    ("20200101", "four", "1", "2020-01-01", "TRUE"),
    ("20200101", "1", "T", "2020-01-01", "TRUE"),
    ("20200101", "1", "1", "not a time", "TRUE"),
    ("20200101", "1", "1", "2020-01-01", "yes"),
])
def test_strict_fails_on_bad_values(ansi, bad):
    with pytest.raises(Exception):
        _strict(ansi.createDataFrame([bad], SCHEMA)).collect()


def test_lenient_gives_null(ansi):
    df = ansi.createDataFrame([("T",), ("",), ("M",), ("0.354",)], "v string")
    assert [r[0] for r in df.select(casts.lenient_measure("v")).collect()] == [None, None, None, Decimal("0.35")]
