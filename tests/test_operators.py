"""Semantics of the DataFrame operators on small made-up frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from rainfold.operators import relational as op


def _rows(df):
    """Rows as tuples, sorted with NULLs first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_projection_and_predicates(spark):
    df = spark.createDataFrame([("a", "", "None", 1), ("b", " ", "x", 0), (None, None, None, None)],
                               "k string, s string, t string, f int")
    assert _rows(op.project_rename(df, {"k": "key"})) == [(None,), ("a",), ("b",)]
    assert _rows(op.filter_equals(df, "k", "a").select("k")) == [("a",)]
    assert _rows(op.filter_present(df, "t", "None").select("k")) == [("b",)]
    assert _rows(op.blank_to_null(df, ["s"]).select("s")) == [(None,), (None,), (" ",)]
    assert _rows(op.sentinel_to_null(df, ["t"], "None").select("t")) == [(None,), (None,), ("x",)]
    assert _rows(op.flag_to_boolean(df, "f").select("f")) == [(False,), (False,), (True,)]


def test_joins_keep_inner_multiplicity(spark):
    t = spark.createDataFrame([("2020-01-01", 1), ("2020-01-01", 2), ("2020-01-02", 3)], "date string, t int")
    p = spark.createDataFrame([("2020-01-01", 9), ("2020-01-03", 8)], "date string, p int")
    assert _rows(op.align_series(t, p, "date")) == [("2020-01-01", 1, 9), ("2020-01-01", 2, 9)]
    facts = spark.createDataFrame([("b1", 5), ("b2", 4), ("b9", 1)], "business_id string, star int")
    dim = spark.createDataFrame([("b1", "x"), ("b1", "y"), ("b2", "z")], "business_id string, name string")
    assert _rows(op.require_dimension(facts, dim, "business_id")) == [("b1", 5), ("b1", 5), ("b2", 4)]
    joined = op.star_join(facts, [(dim, "business_id", "business_id")])
    assert _rows(joined) == [("b1", 5, "x"), ("b1", 5, "y"), ("b2", 4, "z")]


def test_distinct_and_pivot(spark):
    kv = spark.createDataFrame([("b1", "WiFi", "'no'"), ("b1", "WiFi", "u'free'"), ("b1", "Other", "1"),
                                ("b2", "Other", "2")], "id string, key string, value string")
    wide = op.pivot_attributes(kv, "id", "key", "value", [("WiFi", "wifi"), ("HasTV", "has_tv")])
    assert _rows(wide) == [("b1", "u'free'", None), ("b2", None, None)]
    assert _rows(op.distinct_dimension(kv, {"id": F.col("id")})) == [("b1",), ("b2",)]


def test_generators(spark):
    df = spark.createDataFrame([("b1", "Pizza, pizza,, ,Pizza", '{"Monday":"8:0-18:30"}',
                                 "{'lot': True, u\"street\": None}"),
                                ("b2", None, "None", "{'lot': Tru"), ("b3", "", None, "{}")],
                               "id string, cats string, hours string, park string")
    assert _rows(op.explode_tokens(df, "cats", keep=["id"])) == [
        ("b1", ""), ("b1", "Pizza"), ("b1", "Pizza"), ("b1", "pizza")]
    assert _rows(op.split_to_rows(df.where("id = 'b1'"), "cats", keep=["id"])) == [
        ("b1", ""), ("b1", " "), ("b1", " pizza"), ("b1", "Pizza"), ("b1", "Pizza")]
    assert _rows(op.flatten_object(df, "hours", keep=["id"])) == [("b1", "Monday", "8:0-18:30")]
    assert _rows(op.flatten_embedded(df, "park", keep=["id"])) == [("b1", "lot", True), ("b1", "street", None)]


def test_casts_and_text(spark):
    df = spark.createDataFrame([("20200131", "2020-01-31 23:59:59", "22:0-2:0", " x ", "monday", "T")],
                               "d string, ts string, r string, s string, day string, v string")
    row = op.parse_compact_date(df, "d").first()
    assert str(row["d"]) == "2020-01-31"
    assert str(op.truncate_to_date(df, "ts", "day_of").first()["day_of"]) == "2020-01-31"
    times = op.split_time_range(df, "r").first()
    assert (times["open_time"], times["close_time"]) == ("22:00:00", "02:00:00")
    norm = op.normalize_text(df, trim=["s"], upper=["day"]).first()
    assert (norm["s"], norm["day"]) == ("x", "MONDAY")
    assert op.cast_lenient(df, {"v": "decimal(18,2)"}).first()["v"] is None
