"""Erasing a user from staged data, operational tables and the star schema.

Everything that remains is written to a new folder: ``staging`` for later loads,
and the tables that named the user.  The rest of the model does not change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.functions.documents import document_fields
from rainfold.model import STAGING_DOCUMENT_TABLES, STAGING_TABLES, spec
from rainfold.plans import jobs, warehouse
from rainfold.sources.staging import scan_staging, staging_path
from rainfold.sources.tables import replace_table, scan_table

ERASED_FROM = ["user", "user_elite", "user_friend", "review", "tip", "dim_date", "dim_review", "fact_rating"]
FRIENDS = r'(?s)^(.*?"friends"\s*+:\s*+)"[^"\\]*+(?:\\.[^"\\]*+)*+"(.*)$'
"""A user document before and after the text of its friends list."""
FRIENDS_TEXT = r'(?s)^\{"friends":(.*)\}$'


def most_reviewing_user(stg_review: DataFrame) -> str | None:
    """The user named by the most review documents (ties: smallest id)."""
    users = stg_review.select(document_fields("reviewjson", ["user_id"])["user_id"].alias("user_id"))
    top = users.where(F.col("user_id").isNotNull()).groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return top["user_id"] if top else None


def without_friend(document: Column, user_id: str) -> Column:
    """A user document whose friends list does not name ``user_id``; a list of nobody else becomes null."""
    friends = document_fields(document, ["friends"])["friends"]
    pieces = F.split(friends, ",")
    left = F.filter(pieces, lambda piece: F.trim(piece) != user_id)
    quoted = F.regexp_extract(F.to_json(F.struct(F.array_join(left, ",").alias("friends"))), FRIENDS_TEXT, 1)
    changed = F.concat(F.regexp_extract(document, FRIENDS, 1), F.when(F.size(left) > 0, quoted).otherwise("null"),
                       F.regexp_extract(document, FRIENDS, 2))
    return F.when(F.exists(pieces, lambda piece: F.trim(piece) == user_id), changed).otherwise(document)


def erase_from_staging(spark: SparkSession, staging_root: str, out_root: str, user_id: str) -> None:
    """Write all staging tables without the user's documents and without the user in others' friends lists."""
    for name in STAGING_TABLES:
        rows = scan_staging(spark, staging_root, name)
        if name in ("stg_user", "stg_review", "stg_tip"):
            doc = STAGING_DOCUMENT_TABLES[name]
            rows = rows.where(~document_fields(doc, ["user_id"])["user_id"].eqNullSafe(F.lit(user_id)))
            if name == "stg_user":
                rows = rows.withColumn(doc, without_friend(F.col(doc), user_id))
        rows.write.mode("overwrite").parquet(staging_path(out_root, name))


def erase_user(spark: SparkSession, staging_root: str, out_root: str, user_id: str | None) -> DataFrame:
    """Erase one user; returns ``table_name``, ``rows_before`` and ``rows_removed`` of the tables that can name one.

    ``<out_root>/staging`` gets what later loads read, ``<out_root>`` the eight
    tables.  Ids compare exactly, friends without outer spaces.  Days, texts and
    ratings that only this user gave leave the star schema; a day on which others
    reviewed stays.  Erasing the same user from the result removes nothing.
    """
    model = jobs.materialized_model(spark, staging_root)
    erase_from_staging(spark, staging_root, f"{out_root}/staging", user_id)
    own = lambda column: F.col(column).eqNullSafe(F.lit(user_id))
    left = {name: model[name].where(~own("user_id")) for name in ("user", "user_elite", "review", "tip")}
    left["user_friend"] = model["user_friend"].where(
        ~F.trim("user_id_1").eqNullSafe(F.lit(user_id)) & ~F.trim("user_id_2").eqNullSafe(F.lit(user_id)))
    for name, rows in left.items():
        replace_table(rows, out_root, spec(name))
    reviews = scan_table(spark, out_root, spec("review"))
    replace_table(warehouse.dim_date(reviews), out_root, spec("dim_date"))
    replace_table(warehouse.dim_review(reviews), out_root, spec("dim_review"))
    replace_table(warehouse.fact_rating(
        reviews, model["dim_business"], scan_table(spark, out_root, spec("dim_date")), model["dim_atmospheric_condition"],
        scan_table(spark, out_root, spec("dim_review"))), out_root, spec("fact_rating"), sort_within=["business_id"])
    before = {name: model[name].count() for name in ERASED_FROM}
    after = {name: scan_table(spark, out_root, spec(name)).count() for name in ERASED_FROM}
    return spark.createDataFrame([(name, before[name], before[name] - after[name]) for name in ERASED_FROM],
                                 "table_name string, rows_before bigint, rows_removed bigint")
