"""Data validation, reconciliation and exploration over the loaded model and raw staging.

Every check reports; none removes rows.  The model's table specs
(``rainfold.model``) name the keys, unique columns and references checked,
so the checks follow the model as it changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfold.functions import casts
from rainfold.functions.documents import document_fields, member, object_as_map, top_level_keys
from rainfold.functions.text import sentinel_to_null, split_pieces, unreadable_range
from rainfold.model import (ALL_TABLES, DOCUMENT_KEYS, OTHER_ATTRIBUTES, STAGING_DOCUMENT_TABLES, USER_COUNTERS)
from rainfold.operators.quality import as_text, check_foreign_key, check_primary_key, check_unique
from rainfold.plans import ods


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_primary_key(tables[t.name], t.name, t.primary_key) for t in ALL_TABLES])


def check_unique_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_unique(tables[t.name], t.name, c) for t in ALL_TABLES for c in t.unique])


def find_orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_foreign_key(tables[t.name], t.name, fk.column,
                                     tables[fk.parent_table], fk.parent_column)
                   for t in ALL_TABLES for fk in t.foreign_keys])


def _violation_row(counts: DataFrame, layer: str, table: str, kind: str, column: str,
                   parent: str | None, rows_expr) -> DataFrame:
    total = counts.agg(F.coalesce(F.sum(rows_expr), F.lit(0)).cast("bigint").alias("violations"))
    return total.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                        F.lit(kind).alias("kind"), F.lit(column).alias("column_name"),
                        F.lit(parent).cast("string").alias("parent"), "violations")


def validate_model(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint with its violation count, zero counts included.

    Primary keys count rows whose key is NULL or shared; unique columns count
    rows whose non-NULL value is shared; foreign keys count rows whose non-NULL
    value has no parent.
    """
    parts = []
    for t in ALL_TABLES:
        parts.append(_violation_row(check_primary_key(tables[t.name], t.name, t.primary_key),
                                    t.layer, t.name, "primary_key", t.primary_key, None, F.col("rows")))
        for c in t.unique:
            parts.append(_violation_row(check_unique(tables[t.name], t.name, c),
                                        t.layer, t.name, "unique", c, None, F.col("rows")))
        for fk in t.foreign_keys:
            orphans = check_foreign_key(tables[t.name], t.name, fk.column,
                                        tables[fk.parent_table], fk.parent_column)
            parts.append(_violation_row(orphans, t.layer, t.name, "foreign_key", fk.column,
                                        f"{fk.parent_table}.{fk.parent_column}", F.col("rows")))
    return _union(parts)


def reconcile_review_load(stg_review: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Staged reviews split into loaded, dropped for missing weather and dropped for an unknown business.

    ``staged = loaded + no_weather + unknown_business`` holds by construction.
    The lookups are against distinct dates and distinct business ids, so they
    flag rows without multiplying them.
    """
    staged = ods.review_documents(stg_review).select(
        "business_id", F.to_date(casts.strict_timestamp("date")).alias("_day"))
    t_days = F.broadcast(tables["temperature"].select(F.col("date").alias("_t")).distinct())
    p_days = F.broadcast(tables["precipitation"].select(F.col("date").alias("_p")).distinct())
    biz = (tables["business"].select(F.col("business_id").alias("_b"))
                             .where(F.col("_b").isNotNull()).distinct())
    flagged = (staged.join(t_days, staged["_day"] == t_days["_t"], "left")
               .join(p_days, staged["_day"] == p_days["_p"], "left")
               .join(biz, staged["business_id"] == biz["_b"], "left"))
    no_weather = F.col("_t").isNull() | F.col("_p").isNull()
    unknown = ~no_weather & F.col("_b").isNull()
    split = flagged.agg(F.count(F.lit(1)).alias("staged"),
                        F.count_if(no_weather).alias("no_weather"),
                        F.count_if(unknown).alias("unknown_business"))
    ods_rows = tables["review"].agg(F.count(F.lit(1)).alias("ods_rows"))
    fact_rows = tables["fact_rating"].agg(F.count(F.lit(1)).alias("fact_rows"))
    one = split.withColumn("_k", F.lit(1))
    out = (one.join(ods_rows.withColumn("_k", F.lit(1)), "_k")
           .join(fact_rows.withColumn("_k", F.lit(1)), "_k"))
    return out.select(
        F.col("staged").cast("bigint"),
        (F.col("staged") - F.col("no_weather") - F.col("unknown_business")).cast("bigint").alias("loaded"),
        F.col("no_weather").cast("bigint"), F.col("unknown_business").cast("bigint"),
        F.col("ods_rows").cast("bigint"), F.col("fact_rows").cast("bigint"))


# --- exploration -------------------------------------------------------------------------

def profile_table(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, least and greatest value as text.

    Counts and extremes of all columns come from one aggregate.  Distinct values
    are counted on 128-bit digests, one row for each of a column's values, so
    long texts are never shuffled.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    digests = F.array(*[F.unhex(F.md5(F.col(f"`{name}`").cast("string").cast("binary"))) for name in df.columns])
    values = df.select(F.posexplode(digests).alias("column", "digest")).where(F.col("digest").isNotNull()).distinct()
    counted = values.groupBy("column").agg(F.count("*").alias("distinct_values"))
    stats = df.agg(*aggs)
    per_column = []
    for i, field in enumerate(df.schema.fields):
        dtype = field.dataType.simpleString()
        per_column.append(F.struct(
            F.lit(i).alias("column"),
            F.lit(field.name).alias("column_name"),
            F.col("_rows").cast("bigint").alias("rows"),
            (F.col("_rows") - F.col(f"_n{i}")).cast("bigint").alias("nulls"),
            as_text(F.col(f"_lo{i}"), dtype).alias("min_value"),
            as_text(F.col(f"_hi{i}"), dtype).alias("max_value")))
    rows = stats.select(F.explode(F.array(*per_column)).alias("_c")).select("_c.*")
    return rows.join(counted, "column", "left").select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value")


def profile_json_keys(staging: dict[str, DataFrame]) -> DataFrame:
    """How often each top-level key occurs per document table, and how often its value is JSON null."""
    parts = []
    for table, col in STAGING_DOCUMENT_TABLES.items():
        docs = staging[table].select(F.col(col).alias("_doc"))
        # Only flags are carried along with each key, not the document's values.
        flags = docs.select(top_level_keys("_doc").alias("_keys"), F.transform_values(
            object_as_map("_doc"), lambda _, value: value.isNull()).alias("_null"))
        members = flags.select(F.explode("_keys").alias("json_key"), "_null")
        parts.append(members.groupBy("json_key").agg(
            F.count(F.lit(1)).cast("bigint").alias("documents"),
            F.count_if(F.coalesce(F.try_element_at("_null", F.col("json_key")), F.lit(True))).cast("bigint").alias("null_values"))
            .select(F.lit(table).alias("table_name"), "json_key", "documents", "null_values"))
    return _union(parts)


def duplicate_staging_documents(staging: dict[str, DataFrame]) -> DataFrame:
    """Per document table: rows, distinct texts, repeats, distinct natural keys and keys with versions."""
    parts = []
    for table, col in STAGING_DOCUMENT_TABLES.items():
        key = DOCUMENT_KEYS[table]
        docs = staging[table].select(F.col(col).alias("_doc"))
        digest = F.sha2("_doc", 256).alias("_doc")
        if key is None:
            totals = docs.select(digest).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_doc").alias("distinct_documents"))
            parts.append(totals.select(
                F.lit(table).alias("table_name"), F.col("rows").cast("bigint"),
                F.col("distinct_documents").cast("bigint"),
                (F.col("rows") - F.col("distinct_documents")).cast("bigint").alias("repeated_rows"),
                F.lit(None).cast("bigint").alias("distinct_keys"),
                F.lit(None).cast("bigint").alias("keys_with_versions")))
            continue
        keyed = docs.select(digest, document_fields("_doc", [key]).getField(key).alias("_key"))
        totals = keyed.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_doc").alias("distinct_documents"),
                           F.count_distinct("_key").alias("distinct_keys"))
        versions = (keyed.where(F.col("_key").isNotNull()).groupBy("_key")
                    .agg(F.count_distinct("_doc").alias("_v"))
                    .agg(F.count_if(F.col("_v") >= 2).alias("keys_with_versions")))
        out = totals.withColumn("_k", F.lit(1)).join(versions.withColumn("_k", F.lit(1)), "_k")
        parts.append(out.select(
            F.lit(table).alias("table_name"), F.col("rows").cast("bigint"),
            F.col("distinct_documents").cast("bigint"),
            (F.col("rows") - F.col("distinct_documents")).cast("bigint").alias("repeated_rows"),
            F.col("distinct_keys").cast("bigint"), F.col("keys_with_versions").cast("bigint")))
    return _union(parts)


def weather_coverage_gaps(stg_review: DataFrame, stg_checkin: DataFrame,
                          stg_temperature: DataFrame, stg_precipitation: DataFrame) -> DataFrame:
    """Days in the event period missing a temperature or precipitation row, with the events on them.

    Events are reduced to per-day counts before anything else, so the
    calendar work is bounded by the number of days, not by the events.
    """
    review_days = (ods.review_documents(stg_review)
                   .select(F.to_date(casts.strict_timestamp("date")).alias("day"))
                   .groupBy("day").agg(F.count(F.lit(1)).alias("reviews")))
    checkin_days = (ods.checkin_documents(stg_checkin)
                    .select(F.explode(split_pieces("date", ",")).alias("_p"))
                    .select(F.to_date(casts.strict_timestamp("_p")).alias("day"))
                    .groupBy("day").agg(F.count(F.lit(1)).alias("checkins")))
    events = review_days.join(checkin_days, "day", "full_outer").where(F.col("day").isNotNull())
    span = events.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    t_days = stg_temperature.select(casts.parse_compact_date("date").alias("_t")).distinct()
    p_days = stg_precipitation.select(casts.parse_compact_date("date").alias("_p")).distinct()
    cal = (calendar.join(t_days, calendar["day"] == t_days["_t"], "left")
           .join(p_days, calendar["day"] == p_days["_p"], "left")
           .where(F.col("_t").isNull() | F.col("_p").isNull()))
    out = cal.join(events, "day", "left")
    return out.select("day", F.col("_t").isNull().alias("missing_temperature"),
                      F.col("_p").isNull().alias("missing_precipitation"),
                      F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                      F.coalesce("checkins", F.lit(0)).cast("bigint").alias("checkins"))


# --- screening ---------------------------------------------------------------------------

def _bad_long(c):
    return c.isNotNull() & casts.lenient_long(c).isNull()


def _bad_double(c):
    return c.isNotNull() & casts.lenient_double(c).isNull()


def _bad_ts(c):
    return c.isNotNull() & casts.lenient_timestamp(c).isNull()


def _bad_boolean(c):
    return c.isNotNull() & c.try_cast("boolean").isNull()


def _bad_bool_text(c):
    return c.isNotNull() & casts.lenient_boolean_text(c).isNull()


def _bad_values(table: str, d) -> "F.Column":
    """Whether a shredded document holds a field the typed load would fail to cast."""
    f = d.getField
    if table == "stg_business":
        checks = [_bad_long(f("review_count"))] + [_bad_double(f(x)) for x in ("stars", "latitude", "longitude")]
        checks.append(F.exists(F.map_values(object_as_map(f("hours"))), unreadable_range))
        plain, bad = object_as_map(f("attributes")), {"bigint": _bad_long, "boolean": _bad_boolean}
        checks += [bad[kind](sentinel_to_null(member(plain, key), "None")) for key, _, kind in OTHER_ATTRIBUTES if kind in bad]
    elif table == "stg_user":
        checks = ([f("average_stars").isNotNull() & casts.lenient_measure(f("average_stars")).isNull()]
                  + [_bad_long(f(c)) for c in USER_COUNTERS] + [_bad_ts(f("yelping_since"))]
                  + [F.exists(split_pieces(f("elite"), ","), lambda p: _bad_long(p)) & (f("elite") != "")])
    elif table == "stg_review":
        checks = [_bad_long(f(c)) for c in ("stars", "cool", "funny", "useful")] + [_bad_ts(f("date"))]
    elif table == "stg_tip":
        checks = [_bad_long(f("compliment_count")), _bad_ts(f("date"))]
    elif table == "stg_checkin":
        checks = [F.exists(split_pieces(f("date"), ","), lambda p: _bad_ts(p))]
    else:
        closed = f("Temporary Closed Until")
        checks = [_bad_bool_text(f(x)) for x in ("Call To Action enabled", "Grubhub enabled",
                                                 "Request a Quote Enabled", "delivery or takeout")]
        checks.append(closed.isNotNull() & (closed != "FALSE") & casts.lenient_timestamp(closed).isNull())
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in checks])


_FIELDS = {"stg_business": ods.BUSINESS_FIELDS, "stg_user": ods.USER_FIELDS, "stg_review": ods.REVIEW_FIELDS,
           "stg_tip": ods.TIP_FIELDS, "stg_checkin": ods.CHECKIN_FIELDS, "stg_covid": ods.COVID_FIELDS}


def screen_documents(stg: DataFrame, table: str) -> DataFrame:
    """The staging rows with a ``reason`` column: NULL for valid rows, else the first problem found."""
    col = STAGING_DOCUMENT_TABLES[table]
    d = document_fields(col, _FIELDS[table], strict=False)
    keys = ["business_id", "user_id"] if table == "stg_tip" else [DOCUMENT_KEYS[table]]
    missing = reduce(lambda a, b: a | b, [F.coalesce(d.getField(k), F.lit("")) == "" for k in keys])
    reason = (F.when(d.isNull(), F.lit("malformed"))
              .when(missing, F.lit("missing_key"))
              .when(_bad_values(table, d), F.lit("bad_value")))
    return stg.withColumn("reason", reason)


def quarantine_invalid_documents(staging: dict[str, DataFrame]) -> DataFrame:
    """Invalid staging rows of every document table, with the first reason that applies."""
    parts = []
    for table, col in STAGING_DOCUMENT_TABLES.items():
        screened = screen_documents(staging[table], table).where(F.col("reason").isNotNull())
        parts.append(screened.select(F.lit(table).alias("table_name"), "reason",
                                     F.col(col).alias("document"), "loaded_at"))
    return _union(parts)


def valid_documents(stg: DataFrame, table: str) -> DataFrame:
    """The staging rows that pass the screen, unchanged, ready for the typed load."""
    return screen_documents(stg, table).where(F.col("reason").isNull()).drop("reason")


__all__ = ["check_primary_keys", "check_unique_constraints", "find_orphan_references", "validate_model",
           "reconcile_review_load", "profile_table", "profile_json_keys", "duplicate_staging_documents",
           "weather_coverage_gaps", "quarantine_invalid_documents", "valid_documents", "screen_documents"]


# --- reference SQL (DuckDB over the staging tables) -------------------------------------

def _model_sql() -> str:
    """``WITH`` clause naming every loaded table ``t_<name>``, restated from staging."""
    from rainfold.plans import ods as o
    from rainfold.plans import warehouse as w

    ctes = [f"t_{t.name} AS ({getattr(o, 'ODS_' + t.name.upper() + '_SQL')})" for t in ALL_TABLES if t.layer == "ods"]
    star = {"dim_business": w._DIM_BUSINESS, "dim_date": w._DIM_DATE, "dim_review": w._DIM_REVIEW,
            "dim_atmospheric_condition": w._DIM_ATMOSPHERE}
    ctes += ["o_business AS (SELECT * FROM t_business)", "o_review AS (SELECT * FROM t_review)",
             "o_temperature AS (SELECT * FROM t_temperature)", "o_precipitation AS (SELECT * FROM t_precipitation)"]
    ctes += [f"{n} AS ({q})" for n, q in star.items()] + [f"fact_rating AS ({w._FACT})"]
    ctes += [f"t_{n} AS (SELECT * FROM {n})" for n in list(star) + ["fact_rating"]]
    return "WITH " + ",\n".join(ctes)


def _sql_text(col: str, dtype: str) -> str:
    if dtype == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    if dtype.startswith("timestamp"):
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({col} AS VARCHAR)"


def _types(t):
    return dict(t.columns)


def _pk_sql(t) -> str:
    k = t.primary_key
    return (f"SELECT '{t.name}' AS table_name, {_sql_text(k, _types(t)[k])} AS key_value, count(*) AS \"rows\" "
            f"FROM t_{t.name} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1")


def _unique_sql(t, c) -> str:
    return (f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, {_sql_text(c, _types(t)[c])} AS value, "
            f"count(*) AS \"rows\" FROM t_{t.name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")


def _fk_sql(t, fk) -> str:
    c = fk.column
    return (f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, {_sql_text(c, _types(t)[c])} AS value, "
            f"count(*) AS \"rows\" FROM t_{t.name} ch WHERE {c} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM t_{fk.parent_table} pa WHERE pa.{fk.parent_column} = ch.{c}) GROUP BY {c}")


CHECK_PRIMARY_KEYS_SQL = _model_sql() + "\n" + "\nUNION ALL\n".join(_pk_sql(t) for t in ALL_TABLES)
CHECK_UNIQUE_CONSTRAINTS_SQL = _model_sql() + "\n" + "\nUNION ALL\n".join(
    _unique_sql(t, c) for t in ALL_TABLES for c in t.unique)
FIND_ORPHAN_REFERENCES_SQL = _model_sql() + "\n" + "\nUNION ALL\n".join(
    _fk_sql(t, fk) for t in ALL_TABLES for fk in t.foreign_keys)


def _validate_sql() -> str:
    parts = []
    for t in ALL_TABLES:
        parts.append(f"SELECT '{t.layer}' AS layer, '{t.name}' AS table_name, 'primary_key' AS kind, "
                     f"'{t.primary_key}' AS column_name, CAST(NULL AS VARCHAR) AS parent, "
                     f"CAST(coalesce(sum(\"rows\"), 0) AS BIGINT) AS violations FROM ({_pk_sql(t)})")
        for c in t.unique:
            parts.append(f"SELECT '{t.layer}', '{t.name}', 'unique', '{c}', NULL, "
                         f"CAST(coalesce(sum(\"rows\"), 0) AS BIGINT) FROM ({_unique_sql(t, c)})")
        for fk in t.foreign_keys:
            parts.append(f"SELECT '{t.layer}', '{t.name}', 'foreign_key', '{fk.column}', "
                         f"'{fk.parent_table}.{fk.parent_column}', "
                         f"CAST(coalesce(sum(\"rows\"), 0) AS BIGINT) FROM ({_fk_sql(t, fk)})")
    return _model_sql() + "\n" + "\nUNION ALL\n".join(parts)


VALIDATE_MODEL_SQL = _validate_sql()

RECONCILE_REVIEW_LOAD_SQL = _model_sql() + """,
staged AS (
  SELECT json_extract_string(reviewjson, '$.business_id') AS business_id,
         CAST(CAST(trim(json_extract_string(reviewjson, '$.date')) AS TIMESTAMP) AS DATE) AS day
  FROM stg_review),
flags AS (
  SELECT (day NOT IN (SELECT date FROM t_temperature) OR day NOT IN (SELECT date FROM t_precipitation)
          OR day IS NULL) AS no_weather,
         (business_id IS NULL OR business_id NOT IN (SELECT business_id FROM t_business
                                                    WHERE business_id IS NOT NULL)) AS unknown_biz
  FROM staged)
SELECT CAST(count(*) AS BIGINT) AS staged,
       CAST(count(*) - count(*) FILTER (WHERE no_weather)
            - count(*) FILTER (WHERE NOT no_weather AND unknown_biz) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE no_weather) AS BIGINT) AS no_weather,
       CAST(count(*) FILTER (WHERE NOT no_weather AND unknown_biz) AS BIGINT) AS unknown_business,
       (SELECT CAST(count(*) AS BIGINT) FROM t_review) AS ods_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM t_fact_rating) AS fact_rows
FROM flags
"""


def _profile_review_sql() -> str:
    from rainfold.model import spec as _spec

    parts = []
    for c, typ in _spec("review").columns:
        parts.append(f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS \"rows\", "
                     f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
                     f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
                     f"{_sql_text('min(' + c + ')', typ)} AS min_value, "
                     f"{_sql_text('max(' + c + ')', typ)} AS max_value FROM t_review")
    return _model_sql() + "\n" + "\nUNION ALL\n".join(parts)


PROFILE_TABLE_SQL = _profile_review_sql()

PROFILE_JSON_KEYS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, k AS json_key, CAST(count(*) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE json_type({c}, '$."' || k || '"') = 'NULL') AS BIGINT) AS null_values
FROM (SELECT {c}, unnest(list_distinct(json_keys({c}))) AS k FROM {t}) GROUP BY k"""
                                             for t, c in STAGING_DOCUMENT_TABLES.items())


def _dup_sql(t: str, c: str, key: str | None) -> str:
    if key is None:
        return (f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS \"rows\", "
                f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_documents, "
                f"CAST(count(*) - count(DISTINCT {c}) AS BIGINT) AS repeated_rows, "
                f"CAST(NULL AS BIGINT) AS distinct_keys, CAST(NULL AS BIGINT) AS keys_with_versions FROM {t}")
    k = f"json_extract_string({c}, '$.{key}')"
    return (f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS \"rows\", "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_documents, "
            f"CAST(count(*) - count(DISTINCT {c}) AS BIGINT) AS repeated_rows, "
            f"CAST(count(DISTINCT {k}) AS BIGINT) AS distinct_keys, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT {k} AS kk FROM {t} WHERE {k} IS NOT NULL "
            f"GROUP BY kk HAVING count(DISTINCT {c}) >= 2)) AS keys_with_versions FROM {t}")


DUPLICATE_STAGING_DOCUMENTS_SQL = "\nUNION ALL\n".join(
    _dup_sql(t, c, DOCUMENT_KEYS[t]) for t, c in STAGING_DOCUMENT_TABLES.items())

def _quarantine_sql() -> str:
    def j(doc, f):
        return f"""json_extract_string({doc}, '$."{f}"')"""

    def bad_long(e):
        return f"({e} IS NOT NULL AND TRY_CAST(TRY_CAST({e} AS DECIMAL(38,0)) AS BIGINT) IS NULL)"

    def bad_double(e):
        return f"({e} IS NOT NULL AND TRY_CAST({e} AS DOUBLE) IS NULL)"

    def bad_ts(e):
        return f"({e} IS NOT NULL AND TRY_CAST(trim({e}) AS TIMESTAMP) IS NULL)"

    def bad_bool(e):
        return f"({e} IS NOT NULL AND lower({e}) NOT IN ('true', 'false'))"

    def pieces(e, check):
        return f"coalesce(list_bool_or(list_transform(string_split({e}, ','), lambda p: {check('p')})), false)"

    checks = {
        "stg_business": [bad_long(j("businessjson", "review_count"))]
        + [bad_double(j("businessjson", f)) for f in ("stars", "latitude", "longitude")],
        "stg_user": [f"({j('customerjson', 'average_stars')} IS NOT NULL AND "
                     f"TRY_CAST({j('customerjson', 'average_stars')} AS DECIMAL(18,2)) IS NULL)"]
        + [bad_long(j("customerjson", c)) for c in USER_COUNTERS] + [bad_ts(j("customerjson", "yelping_since"))]
        + [f"({j('customerjson', 'elite')} <> '' AND {pieces(j('customerjson', 'elite'), bad_long)})"],
        "stg_review": [bad_long(j("reviewjson", c)) for c in ("stars", "cool", "funny", "useful")]
        + [bad_ts(j("reviewjson", "date"))],
        "stg_tip": [bad_long(j("tipjson", "compliment_count")), bad_ts(j("tipjson", "date"))],
        "stg_checkin": [pieces(j("checkinjson", "date"), bad_ts)],
        "stg_covid": [bad_bool(j("covidjson", f)) for f in ("Call To Action enabled", "Grubhub enabled",
                                                            "Request a Quote Enabled", "delivery or takeout")]
        + [f"({j('covidjson', 'Temporary Closed Until')} <> 'FALSE' AND "
           f"{bad_ts(j('covidjson', 'Temporary Closed Until'))})"],
    }
    parts = []
    for table, col in STAGING_DOCUMENT_TABLES.items():
        keys = ["business_id", "user_id"] if table == "stg_tip" else [DOCUMENT_KEYS[table]]
        missing = " OR ".join(f"coalesce({j(col, k)}, '') = ''" for k in keys)
        bad = " OR ".join(f"coalesce({c}, false)" for c in checks[table])
        parts.append(f"""
SELECT * FROM (
  SELECT '{table}' AS table_name,
         CASE WHEN NOT json_valid({col}) OR json_type({col}) <> 'OBJECT' THEN 'malformed'
              WHEN {missing} THEN 'missing_key'
              WHEN {bad} THEN 'bad_value' END AS reason,
         {col} AS document, loaded_at
  FROM {table}) WHERE reason IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


QUARANTINE_INVALID_DOCUMENTS_SQL = _quarantine_sql()


def _load_counts_sql(tables, with_layer: bool = False) -> str:
    from rainfold.plans import ods as o

    parts = []
    for t in tables:
        source = (getattr(o, f"ODS_{t.name.upper()}_SQL") if t.layer == "ods"
                  else f"{_model_sql()} SELECT * FROM t_{t.name}")
        layer = f"'{t.layer}' AS layer, " if with_layer else ""
        parts.append(f"SELECT {layer}'{t.name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({source})")
    return "\nUNION ALL\n".join(parts)


BUILD_ODS_SQL = _load_counts_sql([t for t in ALL_TABLES if t.layer == "ods"])
BUILD_WAREHOUSE_SQL = _load_counts_sql([t for t in ALL_TABLES if t.layer == "warehouse"])
REFRESH_WAREHOUSE_END_TO_END_SQL = _load_counts_sql(ALL_TABLES, with_layer=True)

WEATHER_COVERAGE_GAPS_SQL = """
WITH r AS (SELECT CAST(CAST(trim(json_extract_string(reviewjson, '$.date')) AS TIMESTAMP) AS DATE) AS day
           FROM stg_review),
c AS (SELECT CAST(CAST(trim(p) AS TIMESTAMP) AS DATE) AS day
      FROM (SELECT unnest(string_split(json_extract_string(checkinjson, '$.date'), ',')) AS p FROM stg_checkin)),
rd AS (SELECT day, count(*) AS reviews FROM r WHERE day IS NOT NULL GROUP BY day),
cd AS (SELECT day, count(*) AS checkins FROM c WHERE day IS NOT NULL GROUP BY day),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM (SELECT day FROM rd UNION ALL SELECT day FROM cd)),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
td AS (SELECT DISTINCT CAST(strptime(trim(date), '%Y%m%d') AS DATE) AS d FROM stg_temperature),
pd AS (SELECT DISTINCT CAST(strptime(trim(date), '%Y%m%d') AS DATE) AS d FROM stg_precipitation)
SELECT cal.day, cal.day NOT IN (SELECT d FROM td) AS missing_temperature,
       cal.day NOT IN (SELECT d FROM pd) AS missing_precipitation,
       CAST(coalesce(rd.reviews, 0) AS BIGINT) AS reviews, CAST(coalesce(cd.checkins, 0) AS BIGINT) AS checkins
FROM cal LEFT JOIN rd ON rd.day = cal.day LEFT JOIN cd ON cd.day = cal.day
WHERE cal.day NOT IN (SELECT d FROM td) OR cal.day NOT IN (SELECT d FROM pd)
"""
