"""Table model of the operational store and the star schema.

Every loaded table is described once here: its columns with Spark types, its
primary key, unique columns and foreign keys.  Writers coerce to these
columns, and the integrity checks and the validation report are driven from
the same description, so a table added here is checked automatically.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MEASURE = "decimal(18,2)"
"""Type of weather readings and average stars: a decimal with two places."""

STAGING_DOCUMENT_TABLES = {
    # staging table -> column holding one JSON document per row
    "stg_business": "businessjson",
    "stg_user": "customerjson",
    "stg_review": "reviewjson",
    "stg_tip": "tipjson",
    "stg_checkin": "checkinjson",
    "stg_covid": "covidjson",
}

STAGING_FLAT_TABLES = {
    "stg_precipitation": ["date", "precipitation", "precipitation_normal"],
    "stg_temperature": ["date", "min", "max", "normal_min", "normal_max"],
}

STAGING_TABLES = list(STAGING_DOCUMENT_TABLES) + list(STAGING_FLAT_TABLES)

# Natural key of each document table; tips have none of their own.
DOCUMENT_KEYS = {
    "stg_business": "business_id",
    "stg_user": "user_id",
    "stg_review": "review_id",
    "stg_tip": None,
    "stg_checkin": "business_id",
    "stg_covid": "business_id",
}

# Keys of the three nested attribute dictionaries and the flags kept from each.
AMBIENCE_FLAGS = ["romantic", "intimate", "touristy", "hipster", "divey",
                  "classy", "trendy", "upscale", "casual"]
GOOD_FOR_MEAL_FLAGS = ["dessert", "latenight", "lunch", "dinner", "brunch", "breakfast"]
PARKING_FLAGS = ["garage", "street", "validated", "lot", "valet"]

# Plain business attributes: (JSON key, column, type), in the column order of
# the other_attribute table.  Several column names are not a plain snake-casing
# of the key, so the map is explicit.
OTHER_ATTRIBUTES = [
    ("BusinessAcceptsCreditCards", "business_accepts_credit_card", "boolean"),
    ("ByAppointmentOnly", "by_appointment_only", "boolean"),
    ("BikeParking", "bike_parking", "boolean"),
    ("Caters", "cater", "boolean"),
    ("CoatCheck", "coat_check", "boolean"),
    ("DogsAllowed", "dogs_allowed", "boolean"),
    ("HappyHour", "happy_hour", "boolean"),
    ("HasTV", "has_tv", "boolean"),
    ("OutdoorSeating", "outdoor_seating", "boolean"),
    ("RestaurantsDelivery", "restaurants_delivery", "boolean"),
    ("RestaurantsPriceRange2", "restaurants_price_range", "bigint"),
    ("RestaurantsReservations", "restaurants_reservation", "boolean"),
    ("RestaurantsTakeOut", "restaurants_take_out", "boolean"),
    ("WheelchairAccessible", "wheelchair_accessible", "boolean"),
    ("WiFi", "wifi", "string"),
    ("Alcohol", "alcohol", "string"),
    ("GoodForKids", "good_for_kid", "boolean"),
    ("DriveThru", "drive_thru", "boolean"),
    ("RestaurantsAttire", "restaurants_attire", "string"),
    ("RestaurantsGoodForGroups", "restaurants_good_for_group", "boolean"),
    ("RestaurantsTableService", "restaurants_table_service", "boolean"),
    ("NoiseLevel", "noise_level", "string"),
    ("BusinessAcceptsBitcoin", "business_accepts_bitcoin", "boolean"),
]

USER_COUNTERS = [
    "compliment_cool", "compliment_cute", "compliment_funny", "compliment_hot",
    "compliment_list", "compliment_more", "compliment_note", "compliment_photos",
    "compliment_plain", "compliment_profile", "compliment_writer",
    "cool", "fans", "funny", "review_count", "useful",
]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str  # "ods" or "warehouse"
    columns: list[tuple[str, str]]
    primary_key: str
    unique: list[str] = field(default_factory=list)
    foreign_keys: list[ForeignKey] = field(default_factory=list)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


def _fk(column: str, parent: str) -> ForeignKey:
    table, col = parent.split(".")
    return ForeignKey(column, table, col)


_BIZ = "business.business_id"
_USER = "user.user_id"

ODS_TABLES: list[TableSpec] = [
    TableSpec("precipitation", "ods", [
        ("id", "bigint"), ("date", "date"),
        ("precipitation", MEASURE), ("precipitation_normal", MEASURE)],
        "id", unique=["date"]),
    TableSpec("temperature", "ods", [
        ("id", "bigint"), ("date", "date"), ("min", MEASURE), ("max", MEASURE),
        ("normal_min", MEASURE), ("normal_max", MEASURE)],
        "id", unique=["date"]),
    TableSpec("business", "ods", [
        ("business_id", "string"), ("is_open", "boolean"), ("review_count", "bigint"),
        ("star", "double"), ("name", "string")],
        "business_id"),
    TableSpec("address", "ods", [
        ("id", "bigint"), ("business_id", "string"), ("street", "string"),
        ("city", "string"), ("postal_code", "string"), ("state", "string"),
        ("latitude", "double"), ("longitude", "double")],
        "id", unique=["business_id"], foreign_keys=[_fk("business_id", _BIZ)]),
    TableSpec("category", "ods", [("id", "bigint"), ("name", "string")],
              "id", unique=["name"]),
    TableSpec("category_business", "ods", [
        ("id", "bigint"), ("business_id", "string"), ("category_id", "bigint")],
        "id", foreign_keys=[_fk("business_id", _BIZ), _fk("category_id", "category.id")]),
    TableSpec("ambience_attribute", "ods",
              [("id", "bigint"), ("business_id", "string")]
              + [(f, "boolean") for f in AMBIENCE_FLAGS],
              "id", foreign_keys=[_fk("business_id", _BIZ)]),
    TableSpec("good_for_meal_attribute", "ods",
              [("id", "bigint"), ("business_id", "string")]
              + [(f, "boolean") for f in GOOD_FOR_MEAL_FLAGS],
              "id", foreign_keys=[_fk("business_id", _BIZ)]),
    TableSpec("business_parking_attribute", "ods",
              [("id", "bigint"), ("business_id", "string")]
              + [(f, "boolean") for f in PARKING_FLAGS],
              "id", foreign_keys=[_fk("business_id", _BIZ)]),
    TableSpec("other_attribute", "ods",
              [("id", "bigint"), ("business_id", "string")]
              + [(col, typ) for _, col, typ in OTHER_ATTRIBUTES],
              "id", foreign_keys=[_fk("business_id", _BIZ)]),
    TableSpec("open_and_close_time", "ods", [
        ("id", "bigint"), ("business_id", "string"), ("open_time", "string"),
        ("close_time", "string"), ("day_of_the_week", "string")],
        "id", foreign_keys=[_fk("business_id", _BIZ)]),
    TableSpec("checkin", "ods", [
        ("id", "bigint"), ("business_id", "string"), ("precipitation_id", "bigint"),
        ("temperature_id", "bigint"), ("date", "timestamp_ntz")],
        "id", foreign_keys=[_fk("business_id", _BIZ),
                            _fk("precipitation_id", "precipitation.id"),
                            _fk("temperature_id", "temperature.id")]),
    TableSpec("covid", "ods", [
        ("id", "bigint"), ("business_id", "string"), ("call_to_action_enabled", "boolean"),
        ("covid_banner", "string"), ("grubhub_enabled", "boolean"),
        ("request_a_quote_enabled", "boolean"), ("temporary_closed_until", "timestamp_ntz"),
        ("virtual_services_offered", "string"), ("delivery_or_take_out", "boolean"),
        ("highlights", "string")],
        "id", foreign_keys=[_fk("business_id", _BIZ)]),
    TableSpec("user", "ods",
              [("user_id", "string"), ("name", "string"), ("average_stars", MEASURE)]
              + [(c, "bigint") for c in USER_COUNTERS]
              + [("yelping_since", "timestamp_ntz")],
              "user_id"),
    TableSpec("review", "ods", [
        ("review_id", "string"), ("business_id", "string"), ("user_id", "string"),
        ("precipitation_id", "bigint"), ("temperature_id", "bigint"),
        ("cool", "bigint"), ("funny", "bigint"), ("star", "bigint"), ("useful", "bigint"),
        ("text", "string"), ("date", "timestamp_ntz")],
        "review_id", foreign_keys=[_fk("business_id", _BIZ), _fk("user_id", _USER),
                                   _fk("precipitation_id", "precipitation.id"),
                                   _fk("temperature_id", "temperature.id")]),
    TableSpec("tip", "ods", [
        ("id", "bigint"), ("business_id", "string"), ("user_id", "string"),
        ("compliment_count", "bigint"), ("text", "string"), ("date", "timestamp_ntz")],
        "id", foreign_keys=[_fk("business_id", _BIZ), _fk("user_id", _USER)]),
    TableSpec("user_elite", "ods", [
        ("id", "bigint"), ("user_id", "string"), ("elite", "bigint")],
        "id", foreign_keys=[_fk("user_id", _USER)]),
    TableSpec("user_friend", "ods", [
        ("id", "bigint"), ("user_id_1", "string"), ("user_id_2", "string")],
        "id", foreign_keys=[_fk("user_id_1", _USER), _fk("user_id_2", _USER)]),
]

WAREHOUSE_TABLES: list[TableSpec] = [
    TableSpec("dim_business", "warehouse", [
        ("business_id", "string"), ("business_name", "string")], "business_id"),
    TableSpec("dim_date", "warehouse", [("id", "bigint"), ("date", "date")],
              "id", unique=["date"]),
    TableSpec("dim_review", "warehouse", [("review_id", "string"), ("text", "string")],
              "review_id"),
    TableSpec("dim_atmospheric_condition", "warehouse", [
        ("id", "bigint"),
        ("temperature_min", MEASURE), ("temperature_max", MEASURE),
        ("temperature_normal_min", MEASURE), ("temperature_normal_max", MEASURE),
        ("precipitation", MEASURE), ("precipitation_normal", MEASURE),
        ("date", "date")], "id"),
    TableSpec("fact_rating", "warehouse", [
        ("fact_id", "bigint"), ("business_id", "string"), ("date_id", "bigint"),
        ("atmospheric_condition_id", "bigint"), ("review_id", "string"),
        ("cool", "bigint"), ("funny", "bigint"), ("star", "bigint"), ("useful", "bigint")],
        "fact_id", foreign_keys=[_fk("business_id", "dim_business.business_id"),
                                 _fk("date_id", "dim_date.id"),
                                 _fk("atmospheric_condition_id", "dim_atmospheric_condition.id"),
                                 _fk("review_id", "dim_review.review_id")]),
]

ALL_TABLES = ODS_TABLES + WAREHOUSE_TABLES
SPECS = {t.name: t for t in ALL_TABLES}


def spec(name: str) -> TableSpec:
    return SPECS[name]
