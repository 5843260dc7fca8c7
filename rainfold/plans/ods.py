"""Builders of the eighteen operational (ODS) tables from raw staging.

Document tables are shredded once per source (``*_documents``) and every
builder takes that shredded frame, so a full load parses each document once.
Each builder returns exactly its table's columns, ids included.

Scale notes: shredding, splitting and flag reading are narrow (no shuffle).
Weather lookups broadcast the daily series, bounded by the calendar, so the
large event tables are never shuffled for them.  Tables keyed by business
(attribute pivots) shuffle once on ``business_id`` with partial aggregation.
Ids cost one shuffle per table (see ``rainfold.operators.keys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfold.functions import casts
from rainfold.functions.documents import member, object_as_map, shred_json
from rainfold.functions.text import (blank_to_null, category_tokens, dict_flag, present,
                                     python_bool_dict, sentinel_to_null, split_pieces,
                                     time_range_parts)
from rainfold.model import (AMBIENCE_FLAGS, GOOD_FOR_MEAL_FLAGS, OTHER_ATTRIBUTES, PARKING_FLAGS,
                            USER_COUNTERS, spec)
from rainfold.operators.joins import enrich_by_day
from rainfold.operators.keys import assign_surrogate_key

BUSINESS_FIELDS = ["business_id", "name", "address", "city", "state", "postal_code",
                   "latitude", "longitude", "stars", "review_count", "is_open",
                   "attributes", "categories", "hours"]
USER_FIELDS = ["user_id", "name", "average_stars", *USER_COUNTERS, "yelping_since", "elite", "friends"]
REVIEW_FIELDS = ["review_id", "business_id", "user_id", "stars", "cool", "funny", "useful", "text", "date"]
TIP_FIELDS = ["business_id", "user_id", "compliment_count", "text", "date"]
CHECKIN_FIELDS = ["business_id", "date"]
COVID_FIELDS = ["business_id", "Call To Action enabled", "Covid Banner", "Grubhub enabled",
                "Request a Quote Enabled", "Temporary Closed Until", "Virtual Services Offered",
                "delivery or takeout", "highlights"]


def _columns(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in spec(table).column_names])


# --- shredded documents ------------------------------------------------------------

def business_documents(stg_business: DataFrame) -> DataFrame:
    return shred_json(stg_business, "businessjson", BUSINESS_FIELDS, keep=["loaded_at"])


def user_documents(stg_user: DataFrame) -> DataFrame:
    return shred_json(stg_user, "customerjson", USER_FIELDS, keep=["loaded_at"])


def review_documents(stg_review: DataFrame) -> DataFrame:
    return shred_json(stg_review, "reviewjson", REVIEW_FIELDS, keep=["loaded_at"])


def tip_documents(stg_tip: DataFrame) -> DataFrame:
    return shred_json(stg_tip, "tipjson", TIP_FIELDS, keep=["loaded_at"])


def checkin_documents(stg_checkin: DataFrame) -> DataFrame:
    return shred_json(stg_checkin, "checkinjson", CHECKIN_FIELDS, keep=["loaded_at"])


def covid_documents(stg_covid: DataFrame) -> DataFrame:
    return shred_json(stg_covid, "covidjson", COVID_FIELDS, keep=["loaded_at"])


# --- weather -------------------------------------------------------------------------

def ods_precipitation(stg_precipitation: DataFrame, measure_scale: int = 2) -> DataFrame:
    """Daily rainfall: readings that are not numbers (``T``, ``M``, ``''``) become NULL."""
    typed = stg_precipitation.select(
        casts.parse_compact_date("date").alias("date"),
        casts.lenient_measure("precipitation", measure_scale).alias("precipitation"),
        casts.lenient_measure("precipitation_normal", measure_scale).alias("precipitation_normal"))
    order = ["date", "precipitation", "precipitation_normal"]
    return assign_surrogate_key(typed, order_by=order, bucket=F.col("date"))


def ods_temperature(stg_temperature: DataFrame, measure_scale: int = 2) -> DataFrame:
    """Daily temperatures cast strictly: any reading that is not a number fails the load."""
    typed = stg_temperature.select(
        casts.parse_compact_date("date").alias("date"),
        *[casts.strict_measure(c, measure_scale).alias(c) for c in ["min", "max", "normal_min", "normal_max"]])
    order = ["date", "min", "max", "normal_min", "normal_max"]
    return assign_surrogate_key(typed, order_by=order, bucket=F.col("date"))


# --- business --------------------------------------------------------------------------

def ods_business(docs: DataFrame) -> DataFrame:
    """One row per staged document; ``is_open`` is true only for the number 1."""
    return docs.select(
        "business_id",
        casts.flag_is_one("is_open").alias("is_open"),
        casts.strict_long("review_count").alias("review_count"),
        casts.strict_double("stars").alias("star"),
        "name")


def ods_address(docs: DataFrame) -> DataFrame:
    """Address parts per document; exactly-empty parts become NULL, whitespace is kept."""
    rows = docs.select(
        "business_id",
        blank_to_null("address").alias("street"),
        blank_to_null("city").alias("city"),
        blank_to_null("postal_code").alias("postal_code"),
        blank_to_null("state").alias("state"),
        casts.strict_double("latitude").alias("latitude"),
        casts.strict_double("longitude").alias("longitude"))
    return assign_surrogate_key(rows)


def category_tokens_of(docs: DataFrame) -> DataFrame:
    """``(business_id, name)`` per category token of every document, repeats kept."""
    return docs.select("business_id", F.explode(category_tokens("categories")).alias("name"))


def ods_category(docs: DataFrame) -> DataFrame:
    """Distinct category names, ids in code-point order of the name."""
    names = category_tokens_of(docs).select("name").distinct()
    # The two leading characters are a prefix of the order, so they can bucket it.
    return assign_surrogate_key(names, order_by=["name"], bucket=F.substring("name", 1, 2))


def ods_category_business(docs: DataFrame, category: DataFrame) -> DataFrame:
    """One bridge row per category token, with the vocabulary id of its name."""
    tokens = category_tokens_of(docs)
    vocab = category.select(F.col("name").alias("_name"), F.col("id").alias("category_id"))
    rows = tokens.join(vocab, tokens["name"] == vocab["_name"], "inner").select("business_id", "category_id")
    return assign_surrogate_key(rows)


def _nested_flags(docs: DataFrame, attribute: str, flags: list[str]) -> DataFrame:
    """Wide flags from one Python-style dictionary attribute, merged per business."""
    value = member(object_as_map("attributes"), attribute)
    entries = (docs.select("business_id", value.alias("_v"))
               .where(present("_v", "None"))
               .select("business_id", python_bool_dict("_v").alias("_e"))
               .where(F.col("_e").isNotNull() & (F.size("_e") > 0)))
    wide = entries.groupBy("business_id").agg(*[F.max(dict_flag("_e", f)).alias(f) for f in flags])
    return assign_surrogate_key(wide)


def ods_ambience_attribute(docs: DataFrame) -> DataFrame:
    return _nested_flags(docs, "Ambience", AMBIENCE_FLAGS)


def ods_good_for_meal_attribute(docs: DataFrame) -> DataFrame:
    return _nested_flags(docs, "GoodForMeal", GOOD_FOR_MEAL_FLAGS)


def ods_business_parking_attribute(docs: DataFrame) -> DataFrame:
    return _nested_flags(docs, "BusinessParking", PARKING_FLAGS)


def ods_other_attribute(docs: DataFrame) -> DataFrame:
    """The 23 plain attributes pivoted to one row per business.

    Lookups on the attribute map replace a flatten-then-pivot: no row
    explosion, one shuffle on ``business_id``.  Per column the greatest text
    other than ``'None'`` wins, then it is read as its type.
    """
    attrs = docs.select("business_id", object_as_map("attributes").alias("_m")).where(F.size("_m") > 0)
    texts = attrs.groupBy("business_id").agg(
        *[F.max(sentinel_to_null(member("_m", key), "None")).alias(col) for key, col, _ in OTHER_ATTRIBUTES])
    typed = []
    for _, col, typ in OTHER_ATTRIBUTES:
        if typ == "bigint":
            typed.append(casts.strict_long(col).alias(col))
        elif typ == "boolean":
            typed.append(casts.strict_boolean(col).alias(col))
        else:
            typed.append(F.col(col))
    return assign_surrogate_key(texts.select("business_id", *typed))


def ods_open_and_close_time(docs: DataFrame) -> DataFrame:
    """One row per document and listed weekday, times written ``HH:mm:ss``."""
    days = docs.select("business_id", F.explode(object_as_map("hours")).alias("_day", "_range"))
    opening, closing = time_range_parts("_range")
    rows = days.select("business_id", opening.alias("open_time"), closing.alias("close_time"),
                       F.upper("_day").alias("day_of_the_week"))
    return assign_surrogate_key(rows)


# --- events with weather -----------------------------------------------------------------

def ods_checkin(docs: DataFrame, precipitation: DataFrame, temperature: DataFrame) -> DataFrame:
    """One row per check-in time, with the weather ids of its day."""
    return assign_surrogate_key(checkin_rows(docs, precipitation, temperature))


def checkin_rows(docs: DataFrame, precipitation: DataFrame, temperature: DataFrame) -> DataFrame:
    """Check-in rows before ids are assigned.

    Only the business id and the time list are kept before ``explode``, so the
    long lists of busy businesses expand without dragging other columns.
    """
    times = (docs.select("business_id", F.explode(split_pieces("date", ",")).alias("_piece"))
             .select("business_id", casts.strict_timestamp("_piece").alias("date")))
    days = times.withColumn("_day", F.to_date("date"))
    rows = enrich_by_day(days, "_day", temperature, precipitation)
    return _columns_without_id(rows, "checkin")


def _columns_without_id(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in spec(table).column_names if c != "id"])


def ods_covid(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        "business_id",
        casts.strict_boolean_text("Call To Action enabled").alias("call_to_action_enabled"),
        sentinel_to_null("Covid Banner", "FALSE").alias("covid_banner"),
        casts.strict_boolean_text("Grubhub enabled").alias("grubhub_enabled"),
        casts.strict_boolean_text("Request a Quote Enabled").alias("request_a_quote_enabled"),
        F.when(F.col("`Temporary Closed Until`") == "FALSE", F.lit(None).cast("timestamp_ntz"))
         .otherwise(casts.strict_timestamp("Temporary Closed Until")).alias("temporary_closed_until"),
        sentinel_to_null("Virtual Services Offered", "FALSE").alias("virtual_services_offered"),
        casts.strict_boolean_text("delivery or takeout").alias("delivery_or_take_out"),
        sentinel_to_null("highlights", "FALSE").alias("highlights"))
    return assign_surrogate_key(rows)


def ods_user(docs: DataFrame, measure_scale: int = 2) -> DataFrame:
    return docs.select(
        "user_id", "name",
        casts.strict_measure("average_stars", measure_scale).alias("average_stars"),
        *[casts.strict_long(c).alias(c) for c in USER_COUNTERS],
        casts.strict_timestamp("yelping_since").alias("yelping_since"))


def typed_reviews(docs: DataFrame) -> DataFrame:
    """Review documents typed strictly, before any weather lookup."""
    return docs.select(
        "review_id", "business_id", "user_id",
        casts.strict_long("cool").alias("cool"),
        casts.strict_long("funny").alias("funny"),
        casts.strict_long("stars").alias("star"),
        casts.strict_long("useful").alias("useful"),
        "text",
        casts.strict_timestamp("date").alias("date"))


def ods_review(docs: DataFrame, precipitation: DataFrame, temperature: DataFrame) -> DataFrame:
    """Typed reviews with the weather ids of their day; days without weather drop out."""
    typed = typed_reviews(docs).withColumn("_day", F.to_date("date"))
    return _columns(enrich_by_day(typed, "_day", temperature, precipitation), "review")


def ods_tip(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        "business_id", "user_id",
        casts.strict_long("compliment_count").alias("compliment_count"),
        "text",
        casts.strict_timestamp("date").alias("date"))
    return assign_surrogate_key(rows)


def ods_user_elite(docs: DataFrame) -> DataFrame:
    """One integer row per comma piece of a non-empty elite list (``20,20`` gives two 20s)."""
    rows = (docs.where(present("elite", ""))
            .select("user_id", F.explode(split_pieces("elite", ",")).alias("_piece"))
            .select("user_id", casts.strict_long("_piece").alias("elite")))
    return assign_surrogate_key(rows)


def friend_edges(docs: DataFrame, clean: bool = False) -> DataFrame:
    """``(user_id_1, user_id_2)`` per piece of each friends list.

    As found by default: pieces untrimmed, ``''`` and ``'None'`` kept.  With
    ``clean`` the pieces are trimmed of spaces and ``''``/``'None'`` dropped.
    """
    edges = (docs.where(F.col("friends").isNotNull())
             .select(F.col("user_id").alias("user_id_1"),
                     F.explode(split_pieces("friends", ",")).alias("user_id_2")))
    if clean:
        edges = (edges.withColumn("user_id_2", F.trim("user_id_2"))
                 .where(~F.col("user_id_2").isin("", "None")))
    return edges


def ods_user_friend(docs: DataFrame, clean: bool = False) -> DataFrame:
    return assign_surrogate_key(friend_edges(docs, clean))


# --- reference SQL (DuckDB, staging tables registered under their names) ---------------
# Each statement restates one table's definition independently of the Spark code
# above.  Where ids are open, the statement numbers rows in one valid order and
# tests compare every other column.

def _j(doc: str, field: str) -> str:
    return f"""json_extract_string({doc}, '$."{field}"')"""


def _int(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) AS BIGINT)"


def _ts(expr: str) -> str:
    return f"CAST(trim({expr}) AS TIMESTAMP)"


ODS_PRECIPITATION_SQL = """
SELECT row_number() OVER (ORDER BY date NULLS FIRST, precipitation NULLS FIRST,
                                   precipitation_normal NULLS FIRST) AS id, *
FROM (SELECT CAST(strptime(trim(date), '%Y%m%d') AS DATE) AS date,
             TRY_CAST(precipitation AS DECIMAL(18,2)) AS precipitation,
             TRY_CAST(precipitation_normal AS DECIMAL(18,2)) AS precipitation_normal
      FROM stg_precipitation)
"""

ODS_TEMPERATURE_SQL = """
SELECT row_number() OVER (ORDER BY date NULLS FIRST, "min" NULLS FIRST, "max" NULLS FIRST,
                                   normal_min NULLS FIRST, normal_max NULLS FIRST) AS id, *
FROM (SELECT CAST(strptime(trim(date), '%Y%m%d') AS DATE) AS date,
             CAST("min" AS DECIMAL(18,2)) AS "min", CAST("max" AS DECIMAL(18,2)) AS "max",
             CAST(normal_min AS DECIMAL(18,2)) AS normal_min,
             CAST(normal_max AS DECIMAL(18,2)) AS normal_max
      FROM stg_temperature)
"""

ODS_BUSINESS_SQL = f"""
SELECT {_j('businessjson', 'business_id')} AS business_id,
       coalesce(TRY_CAST({_j('businessjson', 'is_open')} AS DECIMAL(38,10)) = 1, false) AS is_open,
       {_int(_j('businessjson', 'review_count'))} AS review_count,
       CAST({_j('businessjson', 'stars')} AS DOUBLE) AS star,
       {_j('businessjson', 'name')} AS name
FROM stg_business
"""

ODS_ADDRESS_SQL = f"""
SELECT row_number() OVER () AS id, * FROM (
SELECT {_j('businessjson', 'business_id')} AS business_id,
       nullif({_j('businessjson', 'address')}, '') AS street,
       nullif({_j('businessjson', 'city')}, '') AS city,
       nullif({_j('businessjson', 'postal_code')}, '') AS postal_code,
       nullif({_j('businessjson', 'state')}, '') AS state,
       CAST({_j('businessjson', 'latitude')} AS DOUBLE) AS latitude,
       CAST({_j('businessjson', 'longitude')} AS DOUBLE) AS longitude
FROM stg_business)
"""

_CATEGORY_TOKENS_SQL = f"""
SELECT business_id, trim(piece, ' ') AS name
FROM (SELECT {_j('businessjson', 'business_id')} AS business_id,
             unnest(string_split({_j('businessjson', 'categories')}, ',')) AS piece
      FROM stg_business)
WHERE length(piece) > 0
"""

ODS_CATEGORY_SQL = f"""
SELECT row_number() OVER (ORDER BY name) AS id, name
FROM (SELECT DISTINCT name FROM ({_CATEGORY_TOKENS_SQL}))
"""

ODS_CATEGORY_BUSINESS_SQL = f"""
SELECT row_number() OVER () AS id, * FROM (
SELECT t.business_id, c.id AS category_id
FROM ({_CATEGORY_TOKENS_SQL}) t JOIN ({ODS_CATEGORY_SQL}) c ON t.name = c.name)
"""

_PY_KEY = r"""u?('[^'\\]*'|"[^"\\]*")"""
_PY_PAIR = rf"\s*{_PY_KEY}\s*:\s*(True|False|None)\s*"
_PY_DICT = rf"^\s*\{{\s*({_PY_PAIR}(,{_PY_PAIR})*,?\s*)?\}}\s*$"
_PY_ENTRY = r"""u?(?:'([^'\\]*)'|"([^"\\]*)")\s*:\s*(True|False|None)"""


def _nested_flags_sql(attribute: str, flags: list[str]) -> str:
    cols = ",\n       ".join(
        f"max(CASE WHEN k = '{f}' AND v <> 'None' THEN v = 'True' END) AS {f}" for f in flags)
    return f"""
WITH src AS (
  SELECT {_j('businessjson', 'business_id')} AS business_id,
         json_extract_string(businessjson, '$.attributes."{attribute}"') AS txt
  FROM stg_business WHERE json_type(businessjson, '$.attributes') = 'OBJECT'),
ok AS (
  SELECT business_id, txt FROM src
  WHERE txt IS NOT NULL AND txt <> 'None' AND regexp_full_match(txt, '{_PY_DICT.replace("'", "''")}')),
entries AS (
  SELECT business_id,
         unnest(regexp_extract_all(txt, '{_PY_ENTRY.replace("'", "''")}', 1)) AS k1,
         unnest(regexp_extract_all(txt, '{_PY_ENTRY.replace("'", "''")}', 2)) AS k2,
         unnest(regexp_extract_all(txt, '{_PY_ENTRY.replace("'", "''")}', 3)) AS v
  FROM ok),
named AS (SELECT business_id, coalesce(k1, '') || coalesce(k2, '') AS k, v FROM entries)
SELECT row_number() OVER () AS id, * FROM (
SELECT business_id,
       {cols}
FROM named GROUP BY business_id)
"""


ODS_AMBIENCE_ATTRIBUTE_SQL = _nested_flags_sql("Ambience", AMBIENCE_FLAGS)
ODS_GOOD_FOR_MEAL_ATTRIBUTE_SQL = _nested_flags_sql("GoodForMeal", GOOD_FOR_MEAL_FLAGS)
ODS_BUSINESS_PARKING_ATTRIBUTE_SQL = _nested_flags_sql("BusinessParking", PARKING_FLAGS)


def _other_attribute_sql() -> str:
    texts = ",\n       ".join(
        f"""max(nullif(json_extract_string(att, '$."{key}"'), 'None')) AS {col}"""
        for key, col, _ in OTHER_ATTRIBUTES)
    typed = []
    for _, col, typ in OTHER_ATTRIBUTES:
        if typ == "bigint":
            typed.append(_int(col) + f" AS {col}")
        elif typ == "boolean":
            typed.append(f"CAST({col} AS BOOLEAN) AS {col}")
        else:
            typed.append(col)
    return f"""
WITH src AS (
  SELECT {_j('businessjson', 'business_id')} AS business_id,
         json_extract(businessjson, '$.attributes') AS att
  FROM stg_business
  WHERE json_type(businessjson, '$.attributes') = 'OBJECT'
    AND len(json_keys(json_extract(businessjson, '$.attributes'))) > 0),
texts AS (SELECT business_id,
       {texts}
       FROM src GROUP BY business_id)
SELECT row_number() OVER () AS id, * FROM (
SELECT business_id, {", ".join(typed)} FROM texts)
"""


ODS_OTHER_ATTRIBUTE_SQL = _other_attribute_sql()


def _clock_sql(expr: str) -> str:
    pat = r"^\s*(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\s*$"
    parts = [f"lpad(coalesce(nullif(regexp_extract({expr}, '{pat}', {i}), ''), '0'), 2, '0')" for i in (1, 2, 3)]
    return f"CASE WHEN regexp_matches({expr}, '{pat}') THEN {parts[0]} || ':' || {parts[1]} || ':' || {parts[2]} END"


ODS_OPEN_AND_CLOSE_TIME_SQL = f"""
WITH days AS (
  SELECT {_j('businessjson', 'business_id')} AS business_id,
         unnest(json_keys(json_extract(businessjson, '$.hours'))) AS day,
         json_extract(businessjson, '$.hours') AS hours
  FROM stg_business WHERE json_type(businessjson, '$.hours') = 'OBJECT'),
ranges AS (
  SELECT business_id, day, json_extract_string(hours, '$."' || day || '"') AS rng FROM days),
parts AS (
  SELECT business_id, day, string_split(rng, '-') AS p FROM ranges)
SELECT row_number() OVER () AS id, * FROM (
SELECT business_id, {_clock_sql('p[1]')} AS open_time,
       {_clock_sql('CASE WHEN len(p) >= 2 THEN p[2] END')} AS close_time,
       upper(day) AS day_of_the_week
FROM parts)
"""

ODS_CHECKIN_SQL = f"""
WITH t AS ({ODS_TEMPERATURE_SQL}), p AS ({ODS_PRECIPITATION_SQL}),
pieces AS (
  SELECT {_j('checkinjson', 'business_id')} AS business_id,
         {_ts("unnest(string_split(" + _j('checkinjson', 'date') + ", ','))")} AS date
  FROM stg_checkin)
SELECT row_number() OVER () AS id, * FROM (
SELECT pieces.business_id, p.id AS precipitation_id, t.id AS temperature_id, pieces.date
FROM pieces JOIN t ON t.date = CAST(pieces.date AS DATE) JOIN p ON p.date = CAST(pieces.date AS DATE))
"""


def _bool_text(expr: str) -> str:
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


ODS_COVID_SQL = f"""
SELECT row_number() OVER () AS id, * FROM (
SELECT {_j('covidjson', 'business_id')} AS business_id,
       {_bool_text(_j('covidjson', 'Call To Action enabled'))} AS call_to_action_enabled,
       nullif({_j('covidjson', 'Covid Banner')}, 'FALSE') AS covid_banner,
       {_bool_text(_j('covidjson', 'Grubhub enabled'))} AS grubhub_enabled,
       {_bool_text(_j('covidjson', 'Request a Quote Enabled'))} AS request_a_quote_enabled,
       CASE WHEN {_j('covidjson', 'Temporary Closed Until')} = 'FALSE' THEN NULL
            ELSE {_ts(_j('covidjson', 'Temporary Closed Until'))} END AS temporary_closed_until,
       nullif({_j('covidjson', 'Virtual Services Offered')}, 'FALSE') AS virtual_services_offered,
       {_bool_text(_j('covidjson', 'delivery or takeout'))} AS delivery_or_take_out,
       nullif({_j('covidjson', 'highlights')}, 'FALSE') AS highlights
FROM stg_covid)
"""

ODS_USER_SQL = f"""
SELECT {_j('customerjson', 'user_id')} AS user_id, {_j('customerjson', 'name')} AS name,
       CAST({_j('customerjson', 'average_stars')} AS DECIMAL(18,2)) AS average_stars,
       {", ".join(_int(_j('customerjson', c)) + f" AS {c}" for c in USER_COUNTERS)},
       {_ts(_j('customerjson', 'yelping_since'))} AS yelping_since
FROM stg_user
"""

_TYPED_REVIEWS_SQL = f"""
SELECT {_j('reviewjson', 'review_id')} AS review_id, {_j('reviewjson', 'business_id')} AS business_id,
       {_j('reviewjson', 'user_id')} AS user_id,
       {_int(_j('reviewjson', 'cool'))} AS cool, {_int(_j('reviewjson', 'funny'))} AS funny,
       {_int(_j('reviewjson', 'stars'))} AS star, {_int(_j('reviewjson', 'useful'))} AS useful,
       {_j('reviewjson', 'text')} AS text, {_ts(_j('reviewjson', 'date'))} AS date
FROM stg_review
"""

ODS_REVIEW_SQL = f"""
WITH t AS ({ODS_TEMPERATURE_SQL}), p AS ({ODS_PRECIPITATION_SQL}), r AS ({_TYPED_REVIEWS_SQL})
SELECT r.review_id, r.business_id, r.user_id, p.id AS precipitation_id, t.id AS temperature_id,
       r.cool, r.funny, r.star, r.useful, r.text, r.date
FROM r JOIN t ON t.date = CAST(r.date AS DATE) JOIN p ON p.date = CAST(r.date AS DATE)
"""

ODS_TIP_SQL = f"""
SELECT row_number() OVER () AS id, * FROM (
SELECT {_j('tipjson', 'business_id')} AS business_id, {_j('tipjson', 'user_id')} AS user_id,
       {_int(_j('tipjson', 'compliment_count'))} AS compliment_count,
       {_j('tipjson', 'text')} AS text, {_ts(_j('tipjson', 'date'))} AS date
FROM stg_tip)
"""

ODS_USER_ELITE_SQL = f"""
SELECT row_number() OVER () AS id, * FROM (
SELECT user_id, {_int('piece')} AS elite FROM (
  SELECT {_j('customerjson', 'user_id')} AS user_id,
         unnest(string_split({_j('customerjson', 'elite')}, ',')) AS piece
  FROM stg_user WHERE {_j('customerjson', 'elite')} <> ''))
"""

ODS_USER_FRIEND_SQL = f"""
SELECT row_number() OVER () AS id, * FROM (
SELECT {_j('customerjson', 'user_id')} AS user_id_1,
       unnest(string_split({_j('customerjson', 'friends')}, ',')) AS user_id_2
FROM stg_user WHERE {_j('customerjson', 'friends')} IS NOT NULL)
"""
