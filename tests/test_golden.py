"""Golden tests: hand-written staging rows with known results.

All businesses, users, reviews and weather below are made up for the test;
several rows are deliberately odd (sentinels, broken dictionaries, blank
parts, repeated tokens, days missing from one weather series).
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import write_staging
from pyspark.sql import functions as F

from rainfold.plans import jobs, ods, quality, warehouse
from rainfold.sources.staging import Staging

PRECIPITATION = [
    {"date": "20200101", "precipitation": "0.35", "precipitation_normal": "0.11"},
    {"date": "20200102", "precipitation": "T", "precipitation_normal": "0.12"},
    {"date": "20200103", "precipitation": "2.5", "precipitation_normal": ""},
    {"date": "20200104", "precipitation": "0", "precipitation_normal": "0.10"},
]
TEMPERATURE = [
    {"date": "20200101", "min": "30", "max": "45", "normal_min": "28.4", "normal_max": "44.5"},
    {"date": "20200102", "min": "25", "max": "38", "normal_min": "28.3", "normal_max": "44.4"},
    {"date": "20200103", "min": "20", "max": "33", "normal_min": "28.2", "normal_max": "44.3"},
    {"date": "20200105", "min": "41", "max": "60", "normal_min": "28.0", "normal_max": "44.1"},
]
BUSINESS = [
    '{"business_id":"b1","name":"Alder Deli","is_open":1,"review_count":4,"stars":4.5,"address":"1 Main St",'
    '"city":"Northby","postal_code":"01234","state":"AA","latitude":40.5,"longitude":-75.25,'
    '"categories":"Italian, Delis,,Italian","attributes":{"Ambience":"{\'romantic\': True, \'casual\': False, '
    '\'divey\': None}","GoodForMeal":"{\'lunch\': True}","BusinessParking":"{u\'lot\': True, u\'street\': False}",'
    '"WiFi":"u\'free\'","RestaurantsPriceRange2":"2","HasTV":"None","BikeParking":"True"},'
    '"hours":{"Monday":"8:0-18:30","Friday":"22:0-2:0"}}',
    '{"business_id":"b2","name":"Birch Cafe","is_open":0,"review_count":1,"stars":4.0,"address":"","city":" ",'
    '"postal_code":"","state":"AA","categories":"Delis, ","attributes":{"Ambience":"None","GoodForMeal":"{}",'
    '"BusinessParking":"{\'lot\': Tru"},"hours":null}',
    '{"business_id":"b3","name":"Cedar Books","categories":null,"attributes":"None","hours":{"Sunday":"0:0-0:0"}}',
    '{"business_id":"b4","name":"Dune Bar","is_open":2,"categories":"","attributes":{"Ambience":"{\'cozy\': True}"}}',
]
CHECKIN = [
    '{"business_id":"b1","date":"2020-01-01 09:00:00, 2020-01-02 23:59:59, 2020-01-04 10:00:00"}',
    '{"business_id":"b2","date":"2020-01-03 00:00:00, 2020-01-03 00:00:00"}',
]
COVID = [
    '{"business_id":"b1","Call To Action enabled":"FALSE","Covid Banner":"FALSE","Grubhub enabled":"TRUE",'
    '"Request a Quote Enabled":"FALSE","Temporary Closed Until":"FALSE","Virtual Services Offered":"FALSE",'
    '"delivery or takeout":"TRUE","highlights":"FALSE"}',
    '{"business_id":"b2","Call To Action enabled":"TRUE","Covid Banner":"Pickup only","Grubhub enabled":"FALSE",'
    '"Request a Quote Enabled":"FALSE","Temporary Closed Until":"2020-06-01T00:00:00",'
    '"Virtual Services Offered":"classes","delivery or takeout":"FALSE","highlights":"false"}',
]
USER = [
    '{"user_id":"u1","name":"Ash","average_stars":3.72,"fans":2,"compliment_hot":1,'
    '"yelping_since":"2015-03-01 12:00:00","elite":"2018,2019","friends":"u2, u3"}',
    '{"user_id":"u2","name":"Bo","average_stars":2.5,"yelping_since":"2016-04-02 08:30:00","elite":"",'
    '"friends":"None"}',
    '{"user_id":"u3","name":"Cy","elite":"2020","friends":""}',
]
REVIEW = [
    '{"review_id":"r1","business_id":"b1","user_id":"u1","stars":5.0,"cool":1,"funny":0,"useful":2,'
    '"text":"Great","date":"2020-01-01 12:00:00"}',
    '{"review_id":"r2","business_id":"b1","user_id":"u2","stars":2.0,"cool":0,"funny":1,"useful":0,'
    '"text":"Slow","date":"2020-01-02 23:59:59"}',
    '{"review_id":"r3","business_id":"b2","user_id":"u1","stars":4.0,"cool":0,"funny":0,"useful":1,'
    '"text":"Fine","date":"2020-01-01 00:00:00"}',
    '{"review_id":"r4","business_id":"b1","user_id":"u3","stars":3.0,"cool":0,"funny":0,"useful":0,'
    '"text":"No temperature","date":"2020-01-04 10:00:00"}',
    '{"review_id":"r5","business_id":"b9","user_id":"u1","stars":1.0,"cool":0,"funny":0,"useful":0,'
    '"text":"Unknown business","date":"2020-01-03 10:00:00"}',
    '{"review_id":"r6","business_id":"b1","user_id":"u3","stars":4.0,"cool":0,"funny":0,"useful":0,'
    '"text":"No precipitation","date":"2020-01-05 10:00:00"}',
]
TIP = [
    '{"business_id":"b1","user_id":"u1","compliment_count":0,"text":"Go early","date":"2020-01-01 07:00:00"}',
    '{"business_id":"b2","user_id":"u2","compliment_count":3,"text":"Cash only","date":"2021-07-01 07:00:00"}',
]


def staging_tables(**changes):
    tables = {"stg_precipitation": PRECIPITATION, "stg_temperature": TEMPERATURE, "stg_business": BUSINESS,
              "stg_checkin": CHECKIN, "stg_covid": COVID, "stg_user": USER, "stg_review": REVIEW, "stg_tip": TIP}
    tables.update(changes)
    return tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    write_staging(spark, root, staging_tables())
    out = str(tmp_path_factory.mktemp("golden-out"))
    counts = {r["table_name"]: r["row_count"] for r in jobs.build_ods(spark, root, out).collect()}
    counts.update({r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, out, out).collect()})
    return root, out, counts, jobs.load_model(spark, out)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_row_counts(golden):
    _, _, counts, _ = golden
    assert counts == {
        "precipitation": 4, "temperature": 4, "business": 4, "address": 4, "category": 3, "category_business": 5,
        "ambience_attribute": 2, "good_for_meal_attribute": 1, "business_parking_attribute": 1,
        "other_attribute": 3, "open_and_close_time": 3, "checkin": 4, "covid": 2, "user": 3, "review": 4,
        "tip": 2, "user_elite": 3, "user_friend": 4, "dim_business": 4, "dim_date": 3, "dim_review": 4,
        "dim_atmospheric_condition": 3, "fact_rating": 3}


def test_weather(golden, spark):
    root, _, _, m = golden
    assert rows(m["precipitation"], "id", "precipitation") == [
        (1, Decimal("0.35")), (2, None), (3, Decimal("2.50")), (4, Decimal("0.00"))]
    rounded = ods.ods_precipitation(Staging.load(spark, root).precipitation, measure_scale=0)
    assert rows(rounded, "id", "precipitation") == [(1, Decimal("0.00")), (2, None), (3, Decimal("3.00")),
                                                    (4, Decimal("0.00"))]
    assert [r[0] for r in rows(m["temperature"], "date", "id")] == sorted(r[0] for r in rows(m["temperature"], "date"))
    assert [r[1] for r in rows(m["temperature"], "date", "id")] == [1, 2, 3, 4]


def test_business_and_address(golden):
    _, _, _, m = golden
    assert rows(m["business"], "business_id", "is_open") == [("b1", True), ("b2", False), ("b3", False), ("b4", False)]
    addr = {r["business_id"]: r for r in m["address"].collect()}
    assert addr["b2"]["street"] is None and addr["b2"]["postal_code"] is None and addr["b2"]["city"] == " "
    assert addr["b1"]["postal_code"] == "01234"


def test_categories(golden):
    _, _, _, m = golden
    assert rows(m["category"], "id", "name") == [(1, ""), (2, "Delis"), (3, "Italian")]
    names = {r["id"]: r["name"] for r in m["category"].collect()}
    bridge = sorted((r["business_id"], names[r["category_id"]]) for r in m["category_business"].collect())
    assert bridge == [("b1", "Delis"), ("b1", "Italian"), ("b1", "Italian"), ("b2", ""), ("b2", "Delis")]


def test_nested_attributes(golden):
    _, _, _, m = golden
    amb = {r["business_id"]: r.asDict() for r in m["ambience_attribute"].collect()}
    assert set(amb) == {"b1", "b4"}
    assert amb["b1"]["romantic"] is True and amb["b1"]["casual"] is False and amb["b1"]["divey"] is None
    assert all(v is None for k, v in amb["b4"].items() if k not in ("id", "business_id"))
    assert rows(m["good_for_meal_attribute"], "business_id", "lunch", "dinner") == [("b1", True, None)]
    assert rows(m["business_parking_attribute"], "business_id", "lot", "street", "garage") == [("b1", True, False, None)]


def test_other_attributes(golden):
    _, _, _, m = golden
    other = {r["business_id"]: r.asDict() for r in m["other_attribute"].collect()}
    assert set(other) == {"b1", "b2", "b4"}
    b1 = other["b1"]
    assert (b1["wifi"], b1["restaurants_price_range"], b1["bike_parking"], b1["has_tv"]) == ("u'free'", 2, True, None)
    for b in ("b2", "b4"):
        assert all(v is None for k, v in other[b].items() if k not in ("id", "business_id"))


def test_hours(golden):
    _, _, _, m = golden
    assert rows(m["open_and_close_time"], "day_of_the_week", "open_time", "close_time") == [
        ("FRIDAY", "22:00:00", "02:00:00"), ("MONDAY", "08:00:00", "18:30:00"), ("SUNDAY", "00:00:00", "00:00:00")]


def test_events(golden):
    _, _, _, m = golden
    days = sorted(str(r["date"])[:10] for r in m["checkin"].collect())
    assert days == ["2020-01-01", "2020-01-02", "2020-01-03", "2020-01-03"]
    covid = {r["business_id"]: r for r in m["covid"].collect()}
    assert covid["b1"]["covid_banner"] is None and covid["b1"]["highlights"] is None
    assert covid["b1"]["temporary_closed_until"] is None and covid["b1"]["virtual_services_offered"] is None
    assert covid["b2"]["highlights"] == "false"
    assert rows(m["review"], "review_id") == [("r1",), ("r2",), ("r3",), ("r5",)]
    assert len(m["tip"].collect()) == 2


def test_users(golden, spark):
    root, _, _, m = golden
    assert {r["user_id"]: r["average_stars"] for r in m["user"].collect()}["u1"] == Decimal("3.72")
    scaled = ods.ods_user(ods.user_documents(Staging.load(spark, root).user), measure_scale=0)
    assert {r["user_id"]: r["average_stars"] for r in scaled.collect()}["u1"] == Decimal("4.00")
    assert rows(m["user_elite"], "user_id", "elite") == [("u1", 2018), ("u1", 2019), ("u3", 2020)]
    assert sorted(r["user_id_2"] for r in m["user_friend"].collect()) == sorted(["u2", " u3", "None", ""])
    clean = ods.friend_edges(ods.user_documents(Staging.load(spark, root).user), clean=True)
    assert rows(clean, "user_id_1", "user_id_2") == [("u1", "u2"), ("u1", "u3")]


def test_star_schema(golden):
    _, _, _, m = golden
    assert {r["business_id"] for r in m["dim_business"].collect()} == {"b1", "b2", "b3", "b4"}
    assert [str(r["date"]) for r in m["dim_date"].orderBy("id").collect()] == ["2020-01-01", "2020-01-02", "2020-01-03"]
    assert {r["review_id"] for r in m["dim_review"].collect()} == {"r1", "r2", "r3", "r5"}
    assert [str(r["date"]) for r in m["dim_atmospheric_condition"].orderBy("id").collect()] == [
        "2020-01-01", "2020-01-02", "2020-01-03"]
    assert rows(m["fact_rating"], "review_id") == [("r1",), ("r2",), ("r3",)]


def test_report(golden):
    _, _, _, m = golden
    report = warehouse.business_weather_report(m["fact_rating"], m["dim_business"], m["dim_date"],
                                               m["dim_atmospheric_condition"], "b1")
    got = rows(report, "business_name", "date", "cool", "funny", "star", "useful", "temperature_min",
               "temperature_max", "precipitation")
    assert [(r[0], str(r[1]), *r[2:]) for r in got] == [
        ("Alder Deli", "2020-01-01", 1, 0, 5, 2, Decimal("30.00"), Decimal("45.00"), Decimal("0.35")),
        ("Alder Deli", "2020-01-02", 0, 1, 2, 0, Decimal("25.00"), Decimal("38.00"), None)]


def test_validation_and_reconciliation(golden, spark):
    root, _, _, m = golden
    orphans = quality.find_orphan_references(m.tables)
    got = {(r["table_name"], r["column_name"]): set() for r in orphans.collect()}
    for r in orphans.collect():
        got[(r["table_name"], r["column_name"])].add(r["value"])
    assert got[("review", "business_id")] == {"b9"}
    assert got[("user_friend", "user_id_2")] == {" u3", "None", ""}
    recon = quality.reconcile_review_load(Staging.load(spark, root).review, m.tables).first().asDict()
    assert recon == {"staged": 6, "loaded": 3, "no_weather": 2, "unknown_business": 1, "ods_rows": 4, "fact_rows": 3}
    report = {(r["table_name"], r["kind"], r["column_name"]): r["violations"]
              for r in quality.validate_model(m.tables).collect()}
    assert len(report) == 53
    assert report[("review", "foreign_key", "business_id")] == 1
    assert report[("user_friend", "foreign_key", "user_id_2")] == 3


def test_repeated_weather_date_multiplies(spark, scratch):
    extra = TEMPERATURE + [{"date": "20200101", "min": "31", "max": "46", "normal_min": "28.4", "normal_max": "44.5"}]
    root = write_staging(spark, scratch, staging_tables(stg_temperature=extra))
    out = scratch + "/out"
    jobs.build_ods(spark, root, out)
    jobs.build_warehouse(spark, out, out)
    m = jobs.load_model(spark, out)
    assert m["review"].count() == 6
    assert m["fact_rating"].count() == 9
    dup = quality.check_unique_constraints(m.tables).where(F.col("table_name") == "temperature").collect()
    assert [(r["value"], r["rows"]) for r in dup] == [("2020-01-01", 2)]


@pytest.mark.parametrize("change", [
    {"stg_business": BUSINESS + ['{"business_id":"b5","name":"Cut']},
    {"stg_precipitation": PRECIPITATION + [{"date": "20210229", "precipitation": "1"}]},
    {"stg_temperature": TEMPERATURE + [{"date": "20200106", "min": "T", "max": "1"}]},
])
def test_bad_input_fails_the_load(spark, scratch, change):
    root = write_staging(spark, scratch, staging_tables(**change))
    with pytest.raises(Exception):
        jobs.build_ods(spark, root, scratch + "/out")
