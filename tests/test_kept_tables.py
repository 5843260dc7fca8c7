"""Tables that later input extends, erasure and published names, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from helpers import data_dir

from rainfold import tasks
from rainfold.plans import erasure, history, jobs, reports

DAY = [dt.datetime(2021, 1, day) for day in range(1, 9)]


def profile(business: str, day: int, name: str):
    return business, DAY[day], json.dumps({"business_id": business, "name": name, "review_count": 1, "stars": 4})


def test_history_does_not_depend_on_the_order_of_arrival(spark, scratch):
    rows = [profile("b", 0, "old"), profile("b", 1, "old"), profile("b", 2, "new"), profile("b", 4, "old"),
            profile("b", 4, "a tie"), profile("c", 3, "other")]
    expected = {("b", "old", DAY[0], DAY[2]), ("b", "new", DAY[2], DAY[4]), ("b", "old", DAY[4], None),
                ("c", "other", DAY[3], None)}
    for number, order in enumerate([[2, 0, 1, 3, 4, 5], [5, 4, 3, 1, 0, 2], [0, 3, 1, 4, 2, 5]]):
        for row in [*order, order[0]]:
            batch = spark.createDataFrame([rows[row]], "business_id string, loaded_at timestamp_ntz, document string")
            periods = history.extend_history(spark, batch, f"{scratch}/{number}")
        found = [(r.business_id, r.name, r.valid_from, r.valid_to) for r in periods.collect()]
        assert len(found) == 4 and set(found) == expected
        assert all(r.is_current == (r.valid_to is None) for r in periods.collect())


def test_opening_ranges_lie_on_a_weekly_circle(spark):
    hours = [("late", "22:00:00", "02:00:00", "SUNDAY"), ("always", "00:00:00", "00:00:00", "MONDAY"),
             ("twice", "09:00:00", "12:00:00", "TUESDAY"), ("twice", "09:00:00", "12:00:00", "TUESDAY"),
             ("twice", "11:00:00", "14:00:00", "TUESDAY"), ("unread", None, "14:00:00", "TUESDAY")]
    visits = {"late": ["2021-01-03 21:59:59", "2021-01-03 22:00:00", "2021-01-04 01:59:59", "2021-01-04 02:00:00"],
              "always": ["2021-01-04 00:00:00", "2021-01-04 23:59:59", "2021-01-05 00:00:00"],
              "twice": ["2021-01-05 13:59:59", "2021-01-05 14:00:00", "2021-01-05 14:00:00"], "unread": ["2021-01-05 13:00:00"]}
    table = spark.createDataFrame(hours, "business_id string, open_time string, close_time string, day_of_the_week string")
    staged = spark.createDataFrame([(json.dumps({"business_id": b, "date": ", ".join(ts)}), DAY[0]) for b, ts in visits.items()],
                                   "checkinjson string, loaded_at timestamp_ntz")
    found = reports.checkins_outside_hours(table, staged).collect()
    assert {(r.business_id, r.checkins, r.outside) for r in found} == {("late", 4, 2), ("always", 3, 1), ("twice", 3, 2)}


def test_spells_match_a_plain_loop(spark):
    start = dt.date(2019, 12, 28)
    rain = [1, 1, 2, 0, 0, 0, 0, None, 0, 1, "gap", 1, 1, 0]
    rows = [(start + dt.timedelta(i), r) for i, r in enumerate(rain) if r != "gap"] + [(start, None), (start, 0)]
    found = reports.weather_spells(spark.createDataFrame(rows, "date date, precipitation int")).collect()
    days = {(r.date - start).days: (r.kind, r.day_of_spell) for r in found}
    assert days == {0: ("wet", 1), 1: ("wet", 2), 2: ("wet", 3), 3: ("dry", 1), 4: ("dry", 2), 5: ("dry", 3), 6: ("dry", 4),
                    8: ("dry", 1), 9: ("wet", 1), 11: ("wet", 1), 12: ("wet", 2), 13: ("dry", 1)}


def test_erased_user_stays_away_after_a_reload(spark, scratch):
    root = data_dir("sf0.001")
    user = erasure.most_reviewing_user(spark.read.parquet(f"{root}/stg_review.parquet"))
    removed = {r.table_name: r.rows_removed for r in erasure.erase_user(spark, root, scratch, user).collect()}
    assert set(removed) == set(erasure.ERASED_FROM) and removed["review"] > 0 and removed["fact_rating"] > 0
    again = erasure.erase_user(spark, f"{scratch}/staging", f"{scratch}/again", user)
    assert {r.rows_removed for r in again.collect()} == {0}
    model = jobs.materialized_model(spark, f"{scratch}/staging")
    for name in erasure.ERASED_FROM:
        written = spark.read.parquet(f"{scratch}/{'warehouse' if name in ('dim_date', 'dim_review', 'fact_rating') else 'ods'}/{name}")
        ids = {"id", "fact_id", "date_id"}
        kept = [c for c in written.columns if c not in ids]
        assert written.select(kept).exceptAll(model[name].select(kept)).count() == 0, name
        assert written.count() == model[name].count(), name


def test_friends_lists_lose_only_the_erased_user(spark):
    # Made-up user documents; the second name holds an escaped quote before the list.
    docs = ['{"user_id":"a","friends":"x, gone, y","fans":"3"}', '{"name":"\\"friends\\" $1 \\\\","friends" : "gone"}',
            '{"friends":"gone2, é\\u0041"}', '{"friends":null}', '{"friends":"é\\"q, gone"}']
    table = spark.createDataFrame([(d,) for d in docs], "d string")
    found = [json.loads(r[0]) for r in table.select(erasure.without_friend(table["d"], "gone")).collect()]
    expected = [json.loads(d) for d in docs]
    expected[0]["friends"], expected[1]["friends"], expected[4]["friends"] = "x, y", None, 'é"q'
    assert found == expected


def test_published_tables_are_read_by_name_and_replaced(spark, scratch):
    spark.sql("CREATE SCHEMA IF NOT EXISTS ods")
    first = jobs.publish_model_catalog(spark, data_dir("sf0.001"), scratch).collect()
    assert len(first) == 23 and first == jobs.publish_model_catalog(spark, data_dir("sf0.001"), scratch).collect()
    assert len(spark.catalog.listTables("ods")) - len(spark.catalog.listTables("warehouse")) == 18 - 5
    assert spark.table("ods.`user`").count() == tasks.ods_user(spark, data_dir("sf0.001")).count()


def test_loads_of_two_folders_can_both_be_read(spark):
    one, other = (tasks.build_ods(spark, data_dir(sf)) for sf in ("sf0.001", "odd"))
    assert one.count() == other.count() == 18
