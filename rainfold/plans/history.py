"""Validity periods of business profiles, kept in a table that later input extends.

The table holds every version of a profile with the period that it lies in, so
an older version that arrives late can split a period, or join two.  Only the
parts of the table that get new versions are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfold.plans.merge import business_fields
from rainfold.sources.parts import part_of, read_parts, replace_parts

PROFILE = ["name", "city", "state", "is_open", "review_count", "star"]
VERSIONS = ("business_id string, loaded_at timestamp_ntz, document string, name string, city string, state string, "
            "is_open boolean, review_count bigint, star double, starts boolean, valid_to timestamp_ntz")


def with_periods(versions: DataFrame) -> DataFrame:
    """Mark the versions that start a period, and say when it ends.

    A version with the same profile as the one before continues its period.
    """
    profile = F.struct(*PROFILE)
    order = Window.partitionBy("business_id").orderBy("loaded_at")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    first = F.row_number().over(order) == 1
    marked = versions.withColumn("starts", first | ~profile.eqNullSafe(F.lag(profile).over(order)))
    return marked.withColumn("valid_to", F.min(F.when(F.col("starts"), F.col("loaded_at"))).over(later))


def extend_history(spark: SparkSession, incoming: DataFrame, table_root: str) -> DataFrame:
    """Add staging rows ``(business_id, loaded_at, document)`` to the history and return all its periods.

    Of versions staged at the same moment the greatest text counts.  The result
    depends on the versions alone, not on when or how often they arrive.
    """
    stored = read_parts(spark, table_root, VERSIONS)
    rows = incoming.withColumn("part", part_of("business_id")).groupBy("part", "business_id", "loaded_at").agg(
        F.max("document").alias("document"))
    known = stored.select("business_id", "loaded_at", F.col("document").alias("known"))
    new = rows.join(known, ["business_id", "loaded_at"], "left").where(
        F.col("known").isNull() | (F.col("document") > F.col("known")))
    touched = [row["part"] for row in new.select("part").distinct().collect()]
    if touched:
        kept = ["part", "business_id", "loaded_at", "document"]
        both = stored.select(kept).unionByName(rows.select(kept)).where(F.col("part").isin(touched))
        versions = both.groupBy("part", "business_id", "loaded_at").agg(F.max("document").alias("document"))
        typed = business_fields(versions.withColumn("versions", F.lit(1))).drop("versions")
        replace_parts(with_periods(typed).withColumn("part", part_of("business_id")), table_root)
        stored = read_parts(spark, table_root, VERSIONS)
    return stored.where("starts").select("business_id", *PROFILE, F.col("loaded_at").alias("valid_from"), "valid_to",
                                         F.col("valid_to").isNull().alias("is_current"))


# --- reference SQL (DuckDB over the staging tables) -------------------------------------

BUSINESS_PROFILE_HISTORY_SQL = """
WITH v AS (SELECT json_extract_string(businessjson, '$.business_id') AS business_id, loaded_at,
                  max(businessjson) AS d FROM stg_business GROUP BY 1, 2),
p AS (SELECT business_id, loaded_at, json_extract_string(d, '$.name') AS name, json_extract_string(d, '$.city') AS city,
             json_extract_string(d, '$.state') AS state,
             coalesce(TRY_CAST(json_extract_string(d, '$.is_open') AS DECIMAL(38,10)) = 1, false) AS is_open,
             CAST(CAST(json_extract_string(d, '$.review_count') AS DECIMAL(38,0)) AS BIGINT) AS review_count,
             CAST(json_extract_string(d, '$.stars') AS DOUBLE) AS star
      FROM v WHERE business_id IS NOT NULL),
s AS (SELECT *, row(name, city, state, is_open, review_count, star) AS r FROM p),
c AS (SELECT * FROM (SELECT *, lag(loaded_at) OVER w IS NULL OR r IS DISTINCT FROM lag(r) OVER w AS starts
                     FROM s WINDOW w AS (PARTITION BY business_id ORDER BY loaded_at)) WHERE starts)
SELECT business_id, name, city, state, is_open, review_count, star, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY business_id ORDER BY loaded_at)
"""
