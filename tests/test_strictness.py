"""What the load must refuse, and how far roll-ups reach, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from rainfold.functions import casts
from rainfold.functions.documents import document_fields
from rainfold.operators import graph
from rainfold.plans import reports
from rainfold.sources.staging import stream_documents


@pytest.mark.parametrize("text", ["", " ", None, '{"a":1} more', '{"a":1}{"a":2}', "[1]", "null"])
def test_only_one_object_is_a_document(spark, text):
    docs = spark.createDataFrame([(text,)], "doc string")
    assert docs.select(document_fields("doc", ["a"], strict=False).alias("d")).first().d is None
    with pytest.raises(Exception):
        docs.select(document_fields("doc", ["a"])).collect()


def test_fractions_are_no_integers(spark):
    rows = spark.createDataFrame([("4.0",), ("12",), ("2019.5",), ("x",), (None,)], "v string")
    assert [r[0] for r in rows.select(casts.lenient_long("v")).collect()] == [4, 12, None, None, None]
    with pytest.raises(Exception):
        rows.select(casts.strict_long("v")).collect()


def test_long_path_is_one_component(spark):
    order = [0, *range(2, 521), 1]
    pairs = spark.createDataFrame([*zip(order, order[1:])], "a long, b long")
    labels = graph.connected_components(spark.range(522).withColumnRenamed("id", "node"), pairs)
    assert {r.label: r["count"] for r in labels.groupBy("label").count().collect()} == {0: 521, 521: 1}


def test_stream_reads_a_folder_by_uri(spark, scratch):
    spark.range(7).repartition(2).write.parquet(f"{scratch}/in.parquet")
    for path in (f"{scratch}/in.parquet", f"file://{scratch}/in.parquet"):
        got = []
        stream = stream_documents(spark, path, "id long")
        stream.writeStream.foreachBatch(lambda b, _: got.append(b.count())).trigger(availableNow=True).start().awaitTermination()
        assert sum(got) == 7


def test_roll_up_by_any_dimension(spark):
    fact = spark.createDataFrame([("b1", 1, 1, 5, 1, 0, 0), ("b1", 2, 2, 3, 0, 0, 0), ("b2", 2, 2, 4, 2, 0, 0)],
                                 "business_id string, date_id long, atmospheric_condition_id long, star long, cool long, "
                                 "funny long, useful long")
    business = spark.createDataFrame([("b1", "One"), ("b2", "Two")], "business_id string, business_name string")
    dates = spark.createDataFrame([(1, 2019), (2, 2020)], "id long, year int")
    weather = spark.createDataFrame([(1, 0.0), (2, 0.4)], "id long, precipitation double").withColumn(
        "wet", F.col("precipitation") > 0)
    roll = lambda by: {tuple(r[c] for c in by): (r.reviews, r.avg_star) for r in reports.olap_aggregate(
        fact, business, dates, weather, by=by).collect()}
    assert roll(("year",)) == {(2019,): (1, 5.0), (2020,): (2, 3.5)}
    assert roll(("wet", "business_name")) == {(False, "One"): (1, 5.0), (True, "One"): (1, 3.0), (True, "Two"): (1, 4.0)}
    assert roll(("business_id",)) == {("b1",): (2, 4.0), ("b2",): (1, 4.0)}
