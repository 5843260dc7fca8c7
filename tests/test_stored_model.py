"""Reports build only the tables they read, and later sessions find them."""

from __future__ import annotations

from conftest import write_staging

from rainfold import tasks
from rainfold.plans import jobs


def test_opening_hours_need_only_businesses(spark, scratch, monkeypatch):
    # One made-up business; no other staging table exists.
    root = write_staging(spark, scratch, {
        "stg_business": ['{"business_id":"b1","name":"n","hours":{"Monday":"9:0-17:0"}}']})
    assert [r["business_id"] for r in tasks.weekly_open_hours(spark, root).collect()] == ["b1"]
    monkeypatch.setattr(jobs.StoredModel, "write", None)
    assert tasks.weekly_open_hours(spark, root).count() == 1


def test_new_files_renew_only_what_depends_on_them(spark, scratch):
    root = write_staging(spark, scratch, {"stg_business": ['{"business_id":"b1"}'], "stg_tip": ['{"text":"a"}']})
    model = jobs.StoredModel(spark, root)
    before = model.root("business"), model.root("tip")
    write_staging(spark, root, {"stg_tip": ['{"text":"a"}', '{"text":"b"}']})
    assert model.root("business") == before[0] and model.root("tip") != before[1]
    assert model["tip"].count() == 2
