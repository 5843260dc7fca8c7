"""Star schema builders: four dimensions and the rating fact.

Scale notes.  The date and weather dimensions are bounded by the number of
weather days (every loaded review's day is in the weather series), so they
are broadcast.  Spark picks the join of ``dim_business`` from its real size.
``dim_review`` is fact-sized: the fact joins it on ``review_id`` with a
shuffle that reads only the key column, never the review text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfold.model import spec
from rainfold.operators.keys import assign_surrogate_key

ATMOSPHERE_ORDER = ["date", "temperature_min", "temperature_max", "temperature_normal_min",
                    "temperature_normal_max", "precipitation", "precipitation_normal"]


def dim_business(ods_business: DataFrame) -> DataFrame:
    """Distinct ``(business_id, name)`` pairs, businesses without reviews included."""
    return ods_business.select("business_id", F.col("name").alias("business_name")).distinct()


def dim_date(ods_review: DataFrame) -> DataFrame:
    """Distinct calendar days of loaded reviews, ids in date order."""
    days = ods_review.select(F.to_date("date").alias("date")).distinct()
    return assign_surrogate_key(days, order_by=["date"], bucket=F.col("date"))


def dim_review(ods_review: DataFrame) -> DataFrame:
    """Distinct ``(review_id, text)`` pairs of loaded reviews."""
    return ods_review.select("review_id", "text").distinct()


def dim_atmospheric_condition(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Distinct weather readings of days present in both series, ids in date order."""
    t = temperature.select(
        "date", F.col("min").alias("temperature_min"), F.col("max").alias("temperature_max"),
        F.col("normal_min").alias("temperature_normal_min"),
        F.col("normal_max").alias("temperature_normal_max"))
    p = precipitation.select(F.col("date").alias("_p_date"), "precipitation", "precipitation_normal")
    rows = t.join(F.broadcast(p), t["date"] == p["_p_date"], "inner").drop("_p_date")
    rows = rows.select(*[c for c in spec("dim_atmospheric_condition").column_names if c != "id"]).distinct()
    return assign_surrogate_key(rows, order_by=ATMOSPHERE_ORDER, bucket=F.col("date"))


def fact_rating(ods_review: DataFrame, dim_business_df: DataFrame, dim_date_df: DataFrame,
                dim_atmospheric_df: DataFrame, dim_review_df: DataFrame) -> DataFrame:
    """Review-grain fact: one row per full match of a review with its four dimensions.

    Weather is found again by date, not through the ids in ``ods_review``.
    Repeated dimension rows multiply fact rows, as inner joins do.
    """
    rows = fact_rows(ods_review, dim_business_df, dim_date_df, dim_atmospheric_df, dim_review_df)
    return assign_surrogate_key(rows, id_col="fact_id")


def fact_rows(ods_review: DataFrame, dim_business_df: DataFrame, dim_date_df: DataFrame,
              dim_atmospheric_df: DataFrame, dim_review_df: DataFrame) -> DataFrame:
    """The fact's rows before ``fact_id`` is assigned."""
    reviews = ods_review.select("review_id", "business_id", F.to_date("date").alias("_day"),
                                "cool", "funny", "star", "useful")
    biz = dim_business_df.select(F.col("business_id").alias("_biz"))
    days = F.broadcast(dim_date_df.select(F.col("date").alias("_d_date"), F.col("id").alias("date_id")))
    atm = F.broadcast(dim_atmospheric_df.select(F.col("date").alias("_a_date"),
                                                       F.col("id").alias("atmospheric_condition_id")))
    rev = dim_review_df.select(F.col("review_id").alias("_rid"))
    rows = (reviews
            .join(biz, reviews["business_id"] == biz["_biz"], "inner")
            .join(days, F.col("_day") == days["_d_date"], "inner")
            .join(atm, F.col("_day") == atm["_a_date"], "inner"))
    rows = rows.join(rev, rows["review_id"] == rev["_rid"], "inner")
    return rows.select(*[c for c in spec("fact_rating").column_names if c != "fact_id"])


def business_weather_report(fact: DataFrame, dim_business_df: DataFrame, dim_date_df: DataFrame,
                            dim_atmospheric_df: DataFrame, business_id: str) -> DataFrame:
    """Each rated review of one business with its date, votes, star and that day's weather.

    The business filter is applied to the fact and to ``dim_business`` before
    the joins, so with Parquet tables it reaches both scans as a pushed filter.
    """
    f = fact.where(F.col("business_id") == F.lit(business_id))
    b = dim_business_df.where(F.col("business_id") == F.lit(business_id)).select(
        F.col("business_id").alias("_b"), "business_name")
    d = dim_date_df.select(F.col("id").alias("_date_id"), "date")
    a = dim_atmospheric_df.select(F.col("id").alias("_atm_id"), "temperature_min", "temperature_max",
                                  "precipitation")
    rows = (f.join(b, f["business_id"] == b["_b"], "inner")
            .join(d, f["date_id"] == d["_date_id"], "inner")
            .join(a, f["atmospheric_condition_id"] == a["_atm_id"], "inner"))
    return rows.select("business_name", "date", "cool", "funny", "star", "useful",
                       "temperature_min", "temperature_max", "precipitation")


# --- reference SQL (DuckDB over the staging tables) -------------------------------------
# Composed from the operational statements; each restates one star table.

def _with_ods() -> str:
    from rainfold.plans.ods import ODS_BUSINESS_SQL, ODS_PRECIPITATION_SQL, ODS_REVIEW_SQL, ODS_TEMPERATURE_SQL

    return (f"WITH o_business AS ({ODS_BUSINESS_SQL}), o_review AS ({ODS_REVIEW_SQL}), "
            f"o_temperature AS ({ODS_TEMPERATURE_SQL}), o_precipitation AS ({ODS_PRECIPITATION_SQL})")


_DIM_BUSINESS = "SELECT DISTINCT business_id, name AS business_name FROM o_business"
_DIM_DATE = ("SELECT row_number() OVER (ORDER BY date) AS id, date FROM "
             "(SELECT DISTINCT CAST(date AS DATE) AS date FROM o_review)")
_DIM_REVIEW = "SELECT DISTINCT review_id, text FROM o_review"
_DIM_ATMOSPHERE = """
SELECT row_number() OVER (ORDER BY date, temperature_min NULLS FIRST, temperature_max NULLS FIRST,
         temperature_normal_min NULLS FIRST, temperature_normal_max NULLS FIRST,
         precipitation NULLS FIRST, precipitation_normal NULLS FIRST) AS id, * FROM (
  SELECT DISTINCT t."min" AS temperature_min, t."max" AS temperature_max,
         t.normal_min AS temperature_normal_min, t.normal_max AS temperature_normal_max,
         p.precipitation, p.precipitation_normal, t.date
  FROM o_temperature t JOIN o_precipitation p ON t.date = p.date)
"""
_FACT = """
SELECT row_number() OVER () AS fact_id, r.business_id, d.id AS date_id, a.id AS atmospheric_condition_id,
       r.review_id, r.cool, r.funny, r.star, r.useful
FROM o_review r
JOIN dim_business b ON r.business_id = b.business_id
JOIN dim_date d ON CAST(r.date AS DATE) = d.date
JOIN dim_atmospheric_condition a ON CAST(r.date AS DATE) = a.date
JOIN dim_review v ON r.review_id = v.review_id
"""


def _with_star() -> str:
    return (_with_ods() + f", dim_business AS ({_DIM_BUSINESS}), dim_date AS ({_DIM_DATE}), "
            f"dim_review AS ({_DIM_REVIEW}), dim_atmospheric_condition AS ({_DIM_ATMOSPHERE}), "
            f"fact_rating AS ({_FACT})")


DIM_BUSINESS_SQL = _with_ods() + " " + _DIM_BUSINESS
DIM_DATE_SQL = _with_ods() + " " + _DIM_DATE
DIM_REVIEW_SQL = _with_ods() + " " + _DIM_REVIEW
DIM_ATMOSPHERIC_CONDITION_SQL = _with_ods() + " " + _DIM_ATMOSPHERE
FACT_RATING_SQL = _with_star() + " SELECT * FROM fact_rating"
STAR_SQL_PREFIX = _with_star()
"""``WITH`` clause defining the five star tables, for statements built on the star."""

MOST_REVIEWED_BUSINESS_SQL = """
SELECT business_id FROM (
  SELECT json_extract_string(reviewjson, '$.business_id') AS business_id, count(*) AS n
  FROM stg_review GROUP BY 1 HAVING business_id IS NOT NULL)
ORDER BY n DESC, business_id LIMIT 1
"""

BUSINESS_WEATHER_REPORT_SQL = STAR_SQL_PREFIX + f"""
SELECT b.business_name, d.date, f.cool, f.funny, f.star, f.useful,
       a.temperature_min, a.temperature_max, a.precipitation
FROM fact_rating f
JOIN dim_business b ON f.business_id = b.business_id
JOIN dim_date d ON d.id = f.date_id
JOIN dim_atmospheric_condition a ON a.id = f.atmospheric_condition_id
WHERE f.business_id = ({MOST_REVIEWED_BUSINESS_SQL})
"""
