"""Screening of staged documents with planted invalid rows.

Every document below is made up for the test; the broken ones are broken on
purpose.
"""

from __future__ import annotations

from conftest import write_staging
from helpers import compare

from rainfold import tasks
from rainfold.plans import quality
from rainfold.sources.staging import Staging

REVIEWS = [
    '{"review_id":"r1","business_id":"b1","user_id":"u1","stars":5,"cool":0,"funny":0,"useful":0,'
    '"text":"fine","date":"2020-01-01 10:00:00"}',
    '{"review_id":"r2","business_id":"b1","user_id":"u1","stars":"five","date":"2020-01-01 10:00:00"}',
    '{"review_id":"","business_id":"b1","stars":4,"date":"2020-01-01 10:00:00"}',
    '{"review_id":"r3","business_id":"b1","stars":4,"date":"not a date"}',
    '{"review_id":"r4", "business_id":',
    '[1, 2, 3]',
]
CHECKINS = ['{"business_id":"b1","date":"2020-01-01 10:00:00, 2020-13-45 99:00:00"}',
            '{"business_id":"b2","date":"2020-01-01 10:00:00"}']
COVID = ['{"business_id":"b1","Grubhub enabled":"maybe","Temporary Closed Until":"FALSE"}',
         '{"business_id":"b2","Grubhub enabled":"TRUE","Temporary Closed Until":"soon"}',
         '{"business_id":"b3","Grubhub enabled":"true","Temporary Closed Until":"2020-06-01T00:00:00"}']
USERS = ['{"user_id":"u1","fans":"12","elite":"2019,20x0"}', '{"user_id":"u2","fans":"many"}',
         '{"name":"nobody"}', '{"user_id":"u3","fans":"3","elite":""}']
TIPS = ['{"business_id":"b1","text":"no user"}', '{"business_id":"b1","user_id":"u1","compliment_count":1}']
BUSINESSES = ['{"business_id":"b1","stars":4.5,"review_count":3}', '{"business_id":"b2","latitude":"north"}']


def test_quarantine_finds_planted_rows(spark, scratch):
    root = write_staging(spark, scratch, {
        "stg_review": REVIEWS, "stg_checkin": CHECKINS, "stg_covid": COVID, "stg_user": USERS,
        "stg_tip": TIPS, "stg_business": BUSINESSES,
        "stg_precipitation": [{"date": "20200101"}], "stg_temperature": [{"date": "20200101"}]})
    got = sorted((r["table_name"], r["reason"]) for r in tasks.quarantine_invalid_documents(spark, root).collect())
    assert got == sorted([
        ("stg_review", "bad_value"), ("stg_review", "missing_key"), ("stg_review", "bad_value"),
        ("stg_review", "malformed"), ("stg_review", "malformed"),
        ("stg_checkin", "bad_value"), ("stg_covid", "bad_value"), ("stg_covid", "bad_value"),
        ("stg_user", "bad_value"), ("stg_user", "bad_value"), ("stg_user", "missing_key"),
        ("stg_tip", "missing_key"), ("stg_business", "bad_value")])
    compare(tasks.quarantine_invalid_documents(spark, root), root, quality.QUARANTINE_INVALID_DOCUMENTS_SQL)
    valid = quality.valid_documents(Staging.load(spark, root).review, "stg_review")
    assert [r["reviewjson"] for r in valid.collect()] == [REVIEWS[0]]


def test_business_attributes_hours_and_trailing_text(spark):
    good = '{"business_id":"b","attributes":{"HasTV":"None","RestaurantsPriceRange2":"2"},"hours":{"Monday":"8:0-"}}'
    reasons = {good: None, good + " {}": "malformed", good.replace("None", "perhaps"): "bad_value",
               good.replace('"2"', '"cheap"'): "bad_value", good.replace("8:0", "25:99"): "bad_value"}
    staged = spark.createDataFrame([(d, None) for d in reasons], "businessjson string, loaded_at timestamp_ntz")
    found = quality.screen_documents(staged, "stg_business").collect()
    assert {r.businessjson: r.reason for r in found} == reasons
