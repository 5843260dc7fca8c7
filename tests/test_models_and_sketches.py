"""Approximate answers within their error bounds, and models above their quality bounds."""

from __future__ import annotations

import math

from helpers import data_dir, duckdb_rows
from pyspark.sql import functions as F

from rainfold import tasks
from rainfold.plans import jobs


def test_distinct_reviewers_within_bound(spark):
    root = data_dir("sf0.01")
    got = {r["business_id"]: r["approx_users"] for r in tasks.approx_distinct_reviewers(spark, root).collect()}
    _, exact = duckdb_rows(root, """
        SELECT json_extract_string(reviewjson, '$.business_id') b,
               count(DISTINCT json_extract_string(reviewjson, '$.user_id')) n
        FROM stg_review WHERE json_extract_string(reviewjson, '$.business_id') IS NOT NULL GROUP BY 1""")
    assert set(got) == {b for b, _ in exact}
    for b, n in exact:
        assert abs(got[b] - n) <= (1 if n < 20 else 0.05 * n)


def test_star_quartiles_within_bound(spark):
    root = data_dir("sf0.01")
    m = jobs.materialized_model(spark, root)
    stars = (m["fact_rating"].join(m["dim_date"], m["fact_rating"]["date_id"] == m["dim_date"]["id"])
             .where(F.col("star").isNotNull()).select(F.year("date").alias("y"), "star").collect())
    by_year = {}
    for r in stars:
        by_year.setdefault(r["y"], []).append(r["star"])
    for row in tasks.approx_star_quantiles(spark, root).collect():
        values = sorted(by_year[row["year"]])
        n = len(values)
        assert row["n"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = row[col]
            first, last = values.index(v) + 1, n - values[::-1].index(v)
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1


def test_classifier_beats_majority(spark):
    root = data_dir("sf0.01")
    latest = tasks.latest_reviews(spark, root)
    train = latest.where(F.col("date") < F.lit("2020-01-01").cast("timestamp_ntz"))
    top = train.groupBy("star").count().orderBy(F.desc("count")).first()["count"] / train.count()
    pred = tasks.review_star_classifier(spark, root)
    joined = pred.join(latest.select("review_id", "star"), "review_id")
    accuracy = joined.select(F.avg((F.col("predicted_star") == F.col("star")).cast("double"))).first()[0]
    assert pred.count() == latest.where(F.col("date") >= F.lit("2020-01-01").cast("timestamp_ntz")).count()
    assert accuracy >= top + 0.10


def test_forecast_and_topics_are_well_formed(spark):
    root = data_dir("sf0.001")
    fc = tasks.business_rating_forecast(spark, root).collect()
    assert fc and all(1.0 <= r["forecast_star"] <= 5.0 for r in fc)
    assert {r["months_ahead"] for r in fc} == {1, 2, 3}
    topics = tasks.review_topic_clusters(spark, root).collect()
    shares = {}
    for r in topics:
        shares[r["wet"]] = shares.get(r["wet"], 0.0) + r["share_of_day_kind"]
    assert all(math.isclose(s, 1.0, rel_tol=1e-9) for s in shares.values())
