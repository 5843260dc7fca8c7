"""Runnable jobs: one function per job, each taking ``(spark, staging_root)``.

``staging_root`` is the folder holding the staging tables as
``<name>.parquet``.  Table jobs compute their table from staging; reports and
checks read those tables of the operational store and star schema that they
need, built from the same staging on first use
(``rainfold.plans.jobs.StoredModel``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.functions.documents import document_fields
from rainfold.plans import erasure, history, jobs, learning, merge, ods, quality, reports, social, warehouse
from rainfold.session import scratch_path, work_dir
from rainfold.sources.fs import is_folder
from rainfold.sources.staging import Staging, scan_documents, scan_tabular, staging_path
from rainfold.streaming import jobs as streams


def _weather(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (ods.ods_precipitation(scan_tabular(spark, root, "stg_precipitation")),
            ods.ods_temperature(scan_tabular(spark, root, "stg_temperature")))


def _business_docs(spark, root):
    return ods.business_documents(scan_documents(spark, root, "stg_business"))


def _user_docs(spark, root):
    return ods.user_documents(scan_documents(spark, root, "stg_user"))


# --- operational tables -----------------------------------------------------------------

def ods_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_precipitation(scan_tabular(spark, root, "stg_precipitation"))


def ods_temperature(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_temperature(scan_tabular(spark, root, "stg_temperature"))


def ods_business(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_business(_business_docs(spark, root))


def ods_address(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_address(_business_docs(spark, root))


def ods_category(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_category(_business_docs(spark, root))


def ods_category_business(spark: SparkSession, root: str) -> DataFrame:
    docs = _business_docs(spark, root)
    return ods.ods_category_business(docs, ods.ods_category(docs))


def ods_ambience_attribute(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_ambience_attribute(_business_docs(spark, root))


def ods_good_for_meal_attribute(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_good_for_meal_attribute(_business_docs(spark, root))


def ods_business_parking_attribute(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_business_parking_attribute(_business_docs(spark, root))


def ods_other_attribute(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_other_attribute(_business_docs(spark, root))


def ods_open_and_close_time(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_open_and_close_time(_business_docs(spark, root))


def ods_checkin(spark: SparkSession, root: str) -> DataFrame:
    precip, temp = _weather(spark, root)
    return ods.ods_checkin(ods.checkin_documents(scan_documents(spark, root, "stg_checkin")), precip, temp)


def ods_covid(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_covid(ods.covid_documents(scan_documents(spark, root, "stg_covid")))


def ods_user(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_user(_user_docs(spark, root))


def ods_review(spark: SparkSession, root: str) -> DataFrame:
    precip, temp = _weather(spark, root)
    return ods.ods_review(ods.review_documents(scan_documents(spark, root, "stg_review")), precip, temp)


def ods_tip(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_tip(ods.tip_documents(scan_documents(spark, root, "stg_tip")))


def ods_user_elite(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_user_elite(_user_docs(spark, root))


def ods_user_friend(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_user_friend(_user_docs(spark, root))


# --- star schema -------------------------------------------------------------------------

def dim_business(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_business(jobs.materialized_model(spark, root)["business"])


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_date(jobs.materialized_model(spark, root)["review"])


def dim_review(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_review(jobs.materialized_model(spark, root)["review"])


def dim_atmospheric_condition(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return warehouse.dim_atmospheric_condition(m["temperature"], m["precipitation"])


def fact_rating(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return warehouse.fact_rating(m["review"], m["dim_business"], m["dim_date"],
                                 m["dim_atmospheric_condition"], m["dim_review"])


# --- loads ----------------------------------------------------------------------------------

def folder_key(root: str) -> str:
    """Name for what is kept about one staging folder, whatever files it holds by now."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def build_ods(spark: SparkSession, root: str) -> DataFrame:
    """Full operational load into a place of its own for each staging folder; returns row counts per table."""
    return jobs.build_ods(spark, root, scratch_path(spark, "loads", folder_key(root)))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full star refresh over the operational tables that ``build_ods`` writes for ``root``."""
    out = scratch_path(spark, "loads", folder_key(root))
    jobs.build_ods(spark, root, out)
    return jobs.build_warehouse(spark, out, out)


def refresh_warehouse_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Load, rebuild, validate and reconcile in a place of its own for each staging folder."""
    return jobs.refresh_warehouse_end_to_end(spark, root, scratch_path(spark, "refreshed", folder_key(root)))


def publish_model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Load the model and publish its tables by name; each run takes the place of the one before."""
    return jobs.publish_model_catalog(spark, root, scratch_path(spark, "published"))


def erase_user_data(spark: SparkSession, root: str, user_id: str | None = None) -> DataFrame:
    """Erase a user, by default the one with most staged reviews; the remaining data goes to a new folder."""
    if user_id is None:
        user_id = erasure.most_reviewing_user(scan_documents(spark, root, "stg_review"))
    return erasure.erase_user(spark, root, scratch_path(spark, "erased", uuid.uuid4().hex), user_id)


def upsert_reviews_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge the staged reviews into the current review table kept in the work folder."""
    current = _merged(spark, root, "stg_review", "reviewjson", "review_id")
    return merge.review_fields(current).select(*merge.REVIEW_COLUMNS)


def upsert_business_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge the staged business profiles into the current business table kept in the work folder."""
    current = _merged(spark, root, "stg_business", "businessjson", "business_id")
    return merge.business_fields(current).select(*merge.BUSINESS_COLUMNS)


def _merged(spark: SparkSession, root: str, name: str, doc_col: str, key: str) -> DataFrame:
    """The current-state table after merging the files that are new in a staging folder.

    A table that is one file grows by being written anew, so each such file has
    a current-state table of its own.
    """
    path = staging_path(root, name)
    place = folder_key(root) if is_folder(spark, path) else jobs.staging_fingerprint(spark, root, [name])
    incoming = merge.by_file(spark.read.parquet(path), doc_col, key)
    return merge.merge_into_table(spark, incoming, scratch_path(spark, "current", name, place), key)


def business_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Extend the history of business profiles kept in the work folder by the staged ones."""
    incoming = merge.keyed_versions(scan_documents(spark, root, "stg_business"), "businessjson", "business_id")
    return history.extend_history(spark, incoming, scratch_path(spark, "history", folder_key(root)))


# --- models ------------------------------------------------------------------------------------

def weather_star_regression(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return learning.weather_star_regression(m["fact_rating"], m["dim_atmospheric_condition"])


def latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every staged review (greatest ``loaded_at``, then document text)."""
    versions = merge.keyed_versions(scan_documents(spark, root, "stg_review"), "reviewjson", "review_id")
    return merge.review_fields(merge.latest_versions(versions, "review_id"))


def review_star_classifier(spark: SparkSession, root: str) -> DataFrame:
    return learning.review_star_classifier(latest_reviews(spark, root))


def business_rating_forecast(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return learning.business_rating_forecast(m["fact_rating"], m["dim_date"], m["dim_atmospheric_condition"])


def review_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return learning.review_topic_clusters(m["review"], m["precipitation"])


def business_recommender(spark: SparkSession, root: str) -> DataFrame:
    work_dir(spark)
    versions = merge.keyed_versions(scan_documents(spark, root, "stg_business"), "businessjson", "business_id")
    businesses = merge.business_fields(merge.latest_versions(versions, "business_id"))
    return learning.business_recommender(latest_reviews(spark, root), businesses)


# --- streams ----------------------------------------------------------------------------------
# Each stream keeps its output and progress under a folder named for the
# staging folder, so running a job again resumes where it stopped.

def _stream_dirs(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = scratch_path(spark, "streams", name, folder_key(root))
    return f"{base}/out", f"{base}/checkpoint"


def stream_review_ingest(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, root, "review_ingest")
    precip, temp = _weather(spark, root)
    return streams.stream_review_ingest(spark, staging_path(root, "stg_review"), precip, temp, out, ckpt)


def stream_late_review_quarantine(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, root, "late_review_quarantine")
    return streams.stream_late_review_quarantine(spark, staging_path(root, "stg_review"), out, ckpt)


def stream_daily_business_ratings(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, root, "daily_business_ratings")
    return streams.stream_daily_business_ratings(spark, staging_path(root, "stg_review"), out, ckpt)


def stream_checkin_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, root, "checkin_daily_counts")
    return streams.stream_checkin_daily_counts(spark, staging_path(root, "stg_checkin"), out, ckpt)


# --- reports ----------------------------------------------------------------------------------

def most_reviewed_business(spark: SparkSession, root: str) -> str | None:
    """The business named by the most review documents (ties: smallest id)."""
    ids = scan_documents(spark, root, "stg_review").select(
        document_fields("reviewjson", ["business_id"]).getField("business_id").alias("business_id"))
    top = (ids.where(F.col("business_id").isNotNull()).groupBy("business_id").count()
           .orderBy(F.col("count").desc(), F.col("business_id").asc()).limit(1).collect())
    return top[0]["business_id"] if top else None


def business_weather_report(spark: SparkSession, root: str, business_id: str | None = None) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    business_id = business_id if business_id is not None else most_reviewed_business(spark, root)
    return warehouse.business_weather_report(m["fact_rating"], m["dim_business"], m["dim_date"],
                                             m["dim_atmospheric_condition"], business_id)


# --- validation and exploration ---------------------------------------------------------------

def _staging_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    stg = Staging.load(spark, root)
    return {f"stg_{k}": getattr(stg, k) for k in
            ["business", "user", "review", "tip", "checkin", "covid", "precipitation", "temperature"]}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(jobs.materialized_model(spark, root).tables)


def check_unique_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_constraints(jobs.materialized_model(spark, root).tables)


def find_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_orphan_references(jobs.materialized_model(spark, root).tables)


def validate_model(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per constraint, written as a report table in the work folder."""
    m = jobs.materialized_model(spark, root)
    path = scratch_path(spark, "reports", folder_key(root), "validation")
    quality.validate_model(m.tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_review_load(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return quality.reconcile_review_load(scan_documents(spark, root, "stg_review"), m)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Content profile of the operational review table."""
    return quality.profile_table(jobs.materialized_model(spark, root)["review"])


def profile_json_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_json_keys(_staging_frames(spark, root))


def duplicate_staging_documents(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_staging_documents(_staging_frames(spark, root))


def weather_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    s = _staging_frames(spark, root)
    return quality.weather_coverage_gaps(s["stg_review"], s["stg_checkin"], s["stg_temperature"],
                                         s["stg_precipitation"])


def quarantine_invalid_documents(spark: SparkSession, root: str) -> DataFrame:
    """Invalid staging documents, written to a quarantine table in the work folder."""
    path = scratch_path(spark, "quarantine", jobs.staging_fingerprint(spark, root))
    quality.quarantine_invalid_documents(_staging_frames(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- star-schema reports ----------------------------------------------------------------------

def olap_aggregate(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.olap_aggregate(m["fact_rating"], m["dim_business"])


def olap_drill_down(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.olap_drill_down(m["fact_rating"], m["dim_date"])


def olap_slice_dice(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.olap_slice_dice(m["fact_rating"], m["dim_date"], m["address"])


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.weather_impact(m["fact_rating"], m["dim_atmospheric_condition"])


def business_wet_dry_gap(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.business_wet_dry_gap(m["fact_rating"], m["dim_atmospheric_condition"], m["dim_business"])


def temperature_anomaly_ratings(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.temperature_anomaly_ratings(m["fact_rating"], m["dim_atmospheric_condition"])


def category_weather_impact(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.category_weather_impact(m["fact_rating"], m["dim_atmospheric_condition"],
                                           m["category_business"], m["category"])


def city_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.city_rating_summary(m["fact_rating"], m["address"])


def attribute_rating_impact(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.attribute_rating_impact(m["fact_rating"], m["other_attribute"])


def star_weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.star_weather_correlation(m["fact_rating"], m["dim_atmospheric_condition"])


def business_monthly_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.business_monthly_rating_trend(m["fact_rating"], m["dim_date"])


def top_businesses_per_category(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.top_businesses_per_category(m["fact_rating"], m["category_business"], m["category"])


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.category_cooccurrence(m["category_business"], m["category"])


def approx_star_quantiles(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.approx_star_quantiles(m["fact_rating"], m["dim_date"])


def review_count_consistency(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.review_count_consistency(m["business"], scan_documents(spark, root, "stg_review"),
                                            m["fact_rating"])


def user_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.user_rating_summary(m["user"], m["review"])


def user_cohort_ratings(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.user_cohort_ratings(m["user"], m["review"])


def elite_rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.elite_rating_by_year(m["review"], m["user_elite"])


def checkin_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.checkin_daily_weather(m["checkin"], m["temperature"], m["precipitation"])


def checkin_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.checkin_hour_profile(scan_documents(spark, root, "stg_checkin"))


def tip_weather_activity(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.tip_weather_activity(m["tip"], m["temperature"], m["precipitation"])


def covid_status_summary(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.covid_status_summary(m["covid"], m["address"])


def weekly_open_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_open_hours(jobs.materialized_model(spark, root)["open_and_close_time"])


def businesses_open_at(spark: SparkSession, root: str) -> DataFrame:
    return reports.businesses_open_at(jobs.materialized_model(spark, root)["open_and_close_time"])


def checkins_outside_hours(spark: SparkSession, root: str) -> DataFrame:
    hours = jobs.materialized_model(spark, root)["open_and_close_time"]
    return reports.checkins_outside_hours(hours, scan_documents(spark, root, "stg_checkin"))


def weather_spell_ratings(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.weather_spell_ratings(m["fact_rating"], m["dim_date"], m["dim_atmospheric_condition"])


def rating_cube(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return reports.rating_cube(m["fact_rating"], m["dim_date"], m["dim_atmospheric_condition"])


def pandemic_delivery_activity(spark: SparkSession, root: str) -> DataFrame:
    covid = jobs.materialized_model(spark, root)["covid"]
    return reports.pandemic_delivery_activity(covid, scan_documents(spark, root, "stg_checkin"), latest_reviews(spark, root))


def duplicate_review_text(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_review_text(scan_documents(spark, root, "stg_review"))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_reviewers(scan_documents(spark, root, "stg_review"))


# --- friend network ------------------------------------------------------------------------------

def friend_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return social.friend_degree_distribution(m["user_friend"], m["user"])


def reciprocal_friendships(spark: SparkSession, root: str) -> DataFrame:
    return social.reciprocal_friendships(jobs.materialized_model(spark, root)["user_friend"])


def friend_connected_components(spark: SparkSession, root: str) -> DataFrame:
    work_dir(spark)
    m = jobs.materialized_model(spark, root)
    return social.friend_connected_components(m["user_friend"], m["user"])


def friend_pagerank(spark: SparkSession, root: str) -> DataFrame:
    work_dir(spark)
    return social.friend_pagerank(jobs.materialized_model(spark, root)["user_friend"])


def friend_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    work_dir(spark)
    return social.friend_triangle_count(jobs.materialized_model(spark, root)["user_friend"])


def friend_rating_similarity(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return social.friend_rating_similarity(m["user_friend"], m["review"])


def friend_recommendations(spark: SparkSession, root: str) -> DataFrame:
    m = jobs.materialized_model(spark, root)
    return social.friend_recommendations(m["user_friend"], m["user"])
