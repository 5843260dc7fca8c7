"""The load's individual steps, each run on its own over the staging tables.

Every function takes ``(spark, staging_root)`` and applies one operator to
the whole staging tables (or to the model built from them), which makes each
step inspectable and testable in isolation: its plan can be explained and its
rows compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.functions.documents import document_fields
from rainfold.model import OTHER_ATTRIBUTES, spec
from rainfold.operators import quality as checks
from rainfold.operators import relational as op
from rainfold.operators import joins, keys
from rainfold.plans import jobs, ods
from rainfold.session import scratch_path
from rainfold.sources import staging, tables


def _docs(spark, root, table):
    return staging.scan_documents(spark, root, table)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """The review documents as staged: JSON text and load time."""
    return staging.scan_documents(spark, root, "stg_review")


def scan_tabular(spark: SparkSession, root: str) -> DataFrame:
    """The temperature readings as staged, every field as text."""
    return staging.scan_tabular(spark, root, "stg_temperature")


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The loaded review table, read back in full from storage."""
    m = jobs.materialized_model(spark, root)
    m.build("review")
    return tables.scan_table(spark, m.root("review"), spec("review"))


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the business table in the work folder with a fresh build and read it back."""
    out = scratch_path(spark, "steps", jobs.staging_fingerprint(spark, root))
    tables.replace_table(ods.ods_business(ods.business_documents(_docs(spark, root, "stg_business"))),
                         out, spec("business"))
    return tables.scan_table(spark, out, spec("business"))


def insert_select(spark: SparkSession, root: str) -> DataFrame:
    """Shredded business fields bound by name to the business table's columns and types."""
    docs = ods.business_documents(_docs(spark, root, "stg_business"))
    shaped = docs.select("name", F.col("stars").alias("star"), "business_id", "review_count")
    return tables.insert_select(shaped, spec("business"))


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Business id and name of every staged business, renamed for the business dimension."""
    docs = ods.business_documents(_docs(spark, root, "stg_business"))
    return op.project_rename(docs, {"business_id": "business_id", "name": "business_name"})


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the business named by the most review documents."""
    from rainfold.tasks import most_reviewed_business

    m = jobs.materialized_model(spark, root)
    return op.filter_equals(m["fact_rating"], "business_id", most_reviewed_business(spark, root))


def filter_present(spark: SparkSession, root: str) -> DataFrame:
    """User documents whose elite list is present and not empty."""
    docs = ods.user_documents(_docs(spark, root, "stg_user")).select("user_id", "elite")
    return op.filter_present(docs, "elite", "")


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Address parts of every business document with empty parts as NULL."""
    docs = ods.business_documents(_docs(spark, root, "stg_business")).select(
        "business_id", "address", "city", "postal_code", "state")
    return op.blank_to_null(docs, ["address", "city", "postal_code", "state"])


def sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Pandemic text fields with the ``FALSE`` placeholder as NULL."""
    docs = ods.covid_documents(_docs(spark, root, "stg_covid")).select(
        "business_id", "Covid Banner", "Virtual Services Offered", "highlights")
    return op.sentinel_to_null(docs, ["Covid Banner", "Virtual Services Offered", "highlights"], "FALSE")


def flag_to_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Open flag of every business document: true only for the number 1."""
    docs = ods.business_documents(_docs(spark, root, "stg_business")).select("business_id", "is_open")
    return op.flag_to_boolean(docs, "is_open")


def lookup_key(spark: SparkSession, root: str) -> DataFrame:
    """Category tokens of every business with the vocabulary id of their name."""
    docs = ods.business_documents(_docs(spark, root, "stg_business"))
    tokens = op.explode_tokens(docs, "categories", "name", keep=["business_id"])
    ids = joins.lookup_key(tokens, ods.ods_category(docs), "name", "id", "category_id")
    return ids.select("business_id", "category_id")


def enrich_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Review ids and days tagged with the ids of that day's temperature and precipitation rows."""
    from rainfold.tasks import _weather

    precip, temp = _weather(spark, root)
    reviews = ods.review_documents(_docs(spark, root, "stg_review")).select(
        "review_id", F.to_date(F.trim("date").cast("timestamp_ntz")).alias("day"))
    return joins.enrich_by_day(reviews, "day", temp, precip)


def align_series(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and precipitation readings of the days present in both series."""
    m = jobs.materialized_model(spark, root)
    t = m["temperature"].select("date", "min", "max", "normal_min", "normal_max")
    p = m["precipitation"].select("date", "precipitation", "precipitation_normal")
    return op.align_series(t, p, "date")


def require_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Loaded reviews whose business is in the business dimension."""
    m = jobs.materialized_model(spark, root)
    return op.require_dimension(m["review"].select("review_id", "business_id", "star"), m["dim_business"],
                                "business_id")


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its business name, date and day's weather readings."""
    m = jobs.materialized_model(spark, root)
    joined = op.star_join(m["fact_rating"], [
        (m["dim_business"], "business_id", "business_id"),
        (m["dim_date"], "date_id", "id"),
        (m["dim_atmospheric_condition"].drop("date"), "atmospheric_condition_id", "id")])
    return joined.select("fact_id", "business_name", "date", "star", "temperature_max", "precipitation")


def distinct_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct calendar days of the loaded reviews."""
    m = jobs.materialized_model(spark, root)
    return op.distinct_dimension(m["review"], {"date": F.to_date("date")})


def pivot_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The 23 plain attributes as text, pivoted from key/value rows to one row per business."""
    docs = ods.business_documents(_docs(spark, root, "stg_business"))
    members = op.flatten_object(docs, "attributes", keep=["business_id"])
    cleaned = op.sentinel_to_null(members, ["value"], "None")
    return op.pivot_attributes(cleaned, "business_id", "key", "value", [(k, c) for k, c, _ in OTHER_ATTRIBUTES])


def explode_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per category token of every business document."""
    docs = ods.business_documents(_docs(spark, root, "stg_business"))
    return op.explode_tokens(docs, "categories", "category", keep=["business_id"])


def split_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per piece of every user's friends list, as found."""
    docs = ods.user_documents(_docs(spark, root, "stg_user")).where(F.col("friends").isNotNull())
    return op.split_to_rows(docs, "friends", ",", "friend", keep=["user_id"])


def flatten_object(spark: SparkSession, root: str) -> DataFrame:
    """One row per member of every business's hours object."""
    docs = ods.business_documents(_docs(spark, root, "stg_business"))
    return op.flatten_object(docs, "hours", keep=["business_id"])


def flatten_embedded(spark: SparkSession, root: str) -> DataFrame:
    """One row per flag of every readable parking dictionary."""
    docs = ods.business_documents(_docs(spark, root, "stg_business"))
    members = op.flatten_object(docs, "attributes", keep=["business_id"])
    parking = op.filter_equals(members, "key", "BusinessParking").select("business_id", F.col("value").alias("text"))
    return op.flatten_embedded(op.filter_present(parking, "text", "None"), "text", keep=["business_id"])


def shred_json(spark: SparkSession, root: str) -> DataFrame:
    """Review documents shredded into one text column per field."""
    return ods.review_documents(_docs(spark, root, "stg_review"))


def extract_path(spark: SparkSession, root: str) -> DataFrame:
    """Fields with spaces in their keys, read from the pandemic documents."""
    fields = ["business_id", "Covid Banner", "Temporary Closed Until", "delivery or takeout"]
    d = document_fields("covidjson", fields)
    return _docs(spark, root, "stg_covid").select(*[d.getField(f).alias(f) for f in fields])


def cast_strict(spark: SparkSession, root: str) -> DataFrame:
    """Review fields cast strictly to their types."""
    docs = ods.review_documents(_docs(spark, root, "stg_review")).select(
        "review_id", "stars", "cool", "funny", "useful", "date")
    return op.cast_strict(docs, {"stars": "bigint", "cool": "bigint", "funny": "bigint", "useful": "bigint",
                                 "date": "timestamp_ntz"})


def cast_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Rainfall readings cast leniently: text that is not a number becomes NULL."""
    raw = staging.scan_tabular(spark, root, "stg_precipitation")
    return op.cast_lenient(raw, {"precipitation": "decimal(18,2)", "precipitation_normal": "decimal(18,2)"})


def parse_compact_date(spark: SparkSession, root: str) -> DataFrame:
    """Temperature dates parsed from ``yyyyMMdd``."""
    return op.parse_compact_date(staging.scan_tabular(spark, root, "stg_temperature").select("date"), "date")


def truncate_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar day of every tip."""
    docs = ods.tip_documents(_docs(spark, root, "stg_tip")).select("business_id", "user_id", "date")
    return op.truncate_to_date(docs, "date", "day")


def split_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Open and close times of every listed weekday of every business."""
    days = op.flatten_object(ods.business_documents(_docs(spark, root, "stg_business")), "hours",
                             keep=["business_id"])
    return op.split_time_range(days, "value").drop("value")


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Weekday keys of every hours object upper-cased, as the load stores them."""
    days = op.flatten_object(ods.business_documents(_docs(spark, root, "stg_business")), "hours",
                             keep=["business_id"]).select("business_id", "key")
    return op.normalize_text(days, upper=["key"])


def assign_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids 1..n for the staged tips, depending only on row content."""
    docs = ods.tip_documents(_docs(spark, root, "stg_tip")).select("business_id", "user_id", "text", "date")
    return keys.assign_surrogate_key(docs)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Business ids of the business table that are NULL or held by several rows."""
    m = jobs.materialized_model(spark, root)
    return checks.check_primary_key(m["business"], "business", "business_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Business ids held by several address rows."""
    m = jobs.materialized_model(spark, root)
    return checks.check_unique(m["address"], "address", "business_id")


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Business ids of loaded reviews without a business row."""
    m = jobs.materialized_model(spark, root)
    return checks.check_foreign_key(m["review"], "review", "business_id", m["business"], "business_id")


# --- reference SQL (DuckDB over the staging tables) -------------------------------------

def _j(doc: str, field: str) -> str:
    return f"""json_extract_string({doc}, '$."{field}"')"""


SCAN_DOCUMENTS_SQL = "SELECT reviewjson, loaded_at FROM stg_review"
SCAN_TABULAR_SQL = """SELECT CAST(date AS VARCHAR) AS date, CAST("min" AS VARCHAR) AS "min", CAST("max" AS VARCHAR) AS "max",
       CAST(normal_min AS VARCHAR) AS normal_min, CAST(normal_max AS VARCHAR) AS normal_max FROM stg_temperature"""
PROJECT_RENAME_SQL = f"SELECT {_j('businessjson', 'business_id')} AS business_id, {_j('businessjson', 'name')} AS business_name FROM stg_business"
FILTER_PRESENT_SQL = f"""SELECT * FROM (SELECT {_j('customerjson', 'user_id')} AS user_id, {_j('customerjson', 'elite')} AS elite
FROM stg_user) WHERE elite IS NOT NULL AND elite <> ''"""
BLANK_TO_NULL_SQL = f"""SELECT {_j('businessjson', 'business_id')} AS business_id,
       nullif({_j('businessjson', 'address')}, '') AS address, nullif({_j('businessjson', 'city')}, '') AS city,
       nullif({_j('businessjson', 'postal_code')}, '') AS postal_code, nullif({_j('businessjson', 'state')}, '') AS state
FROM stg_business"""
SENTINEL_TO_NULL_SQL = f"""SELECT {_j('covidjson', 'business_id')} AS business_id,
       nullif({_j('covidjson', 'Covid Banner')}, 'FALSE') AS "Covid Banner",
       nullif({_j('covidjson', 'Virtual Services Offered')}, 'FALSE') AS "Virtual Services Offered",
       nullif({_j('covidjson', 'highlights')}, 'FALSE') AS highlights FROM stg_covid"""
FLAG_TO_BOOLEAN_SQL = f"""SELECT {_j('businessjson', 'business_id')} AS business_id,
       coalesce(TRY_CAST({_j('businessjson', 'is_open')} AS DECIMAL(38,10)) = 1, false) AS is_open FROM stg_business"""
EXPLODE_TOKENS_SQL = f"""SELECT business_id, trim(piece, ' ') AS category FROM (
  SELECT {_j('businessjson', 'business_id')} AS business_id,
         unnest(string_split({_j('businessjson', 'categories')}, ',')) AS piece FROM stg_business)
WHERE length(piece) > 0"""
SPLIT_TO_ROWS_SQL = f"""SELECT {_j('customerjson', 'user_id')} AS user_id,
       unnest(string_split({_j('customerjson', 'friends')}, ',')) AS friend
FROM stg_user WHERE {_j('customerjson', 'friends')} IS NOT NULL"""
EXTRACT_PATH_SQL = f"""SELECT {_j('covidjson', 'business_id')} AS business_id, {_j('covidjson', 'Covid Banner')} AS "Covid Banner",
       {_j('covidjson', 'Temporary Closed Until')} AS "Temporary Closed Until",
       {_j('covidjson', 'delivery or takeout')} AS "delivery or takeout" FROM stg_covid"""
CAST_LENIENT_SQL = """SELECT CAST(date AS VARCHAR) AS date, TRY_CAST(precipitation AS DECIMAL(18,2)) AS precipitation,
       TRY_CAST(precipitation_normal AS DECIMAL(18,2)) AS precipitation_normal FROM stg_precipitation"""
PARSE_COMPACT_DATE_SQL = "SELECT CAST(strptime(trim(date), '%Y%m%d') AS DATE) AS date FROM stg_temperature"
TRUNCATE_TO_DATE_SQL = f"""SELECT {_j('tipjson', 'business_id')} AS business_id, {_j('tipjson', 'user_id')} AS user_id,
       {_j('tipjson', 'date')} AS date, CAST(CAST(trim({_j('tipjson', 'date')}) AS TIMESTAMP) AS DATE) AS day FROM stg_tip"""
