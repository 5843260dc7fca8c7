"""Latest-version merges, and the physical plans the load and report rely on at scale."""

from __future__ import annotations

import datetime as dt

from helpers import data_dir

from rainfold import tasks
from rainfold.plans import jobs


def _versions(spark, rows):
    return spark.createDataFrame(rows, "review_id string, loaded_at timestamp_ntz, document string")


def test_report_filter_reaches_the_scans(spark):
    root = data_dir("sf0.001")
    plan = tasks.business_weather_report(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(business_id), EqualTo(business_id" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_weather_lookups_are_broadcast(spark):
    root = data_dir("sf0.001")
    plan = tasks.ods_review(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_loads_use_no_python_udfs(spark):
    m = jobs.materialized_model(spark, data_dir("sf0.001"))
    for name in ["ods_checkin", "ods_other_attribute", "fact_rating", "category_weather_impact"]:
        plan = getattr(tasks, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan, name
    assert m["fact_rating"].count() > 0
