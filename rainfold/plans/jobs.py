"""Full loads: staging -> operational tables -> star schema, with their row counts.

Each table is written as Parquet under ``<root>/<layer>/<table>`` with a full
overwrite, so a rerun on unchanged input gives identical tables and a run
stopped half-way is repaired by running again.  Later stages read earlier
tables back from storage, which cuts lineage (a lost executor recomputes
from files, not from the raw documents) and lets scans prune columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.model import ODS_TABLES, STAGING_DOCUMENT_TABLES, STAGING_TABLES, WAREHOUSE_TABLES, spec
from rainfold.operators.keys import assign_surrogate_key
from rainfold.plans import ods, warehouse
from rainfold.session import scratch_path
from rainfold.sources.fs import exists, file_signature
from rainfold.sources.staging import Staging, scan_staging, staging_path
from rainfold.sources.tables import replace_table, scan_table, table_path


def row_counts(spark: SparkSession, root: str, names: list[str], with_layer: bool = False) -> DataFrame:
    """``(table_name, row_count)`` of written tables, counted by Spark from the files as they are now."""
    parts = []
    for name in names:
        s = spec(name)
        counted = scan_table(spark, root, s).agg(F.count(F.lit(1)).alias("row_count"))
        cols = [F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")]
        if with_layer:
            cols.insert(0, F.lit(s.layer).alias("layer"))
        parts.append(counted.select(*cols))
    counts = reduce(DataFrame.unionByName, parts)
    return spark.createDataFrame(counts.collect(), counts.schema)


def build_ods(spark: SparkSession, staging_root: str, out_root: str, measure_scale: int = 2,
              staging: Staging | None = None, parallel_writes: int = 8) -> DataFrame:
    """Load the eight staging tables into the eighteen operational tables.

    Weather is written before check-ins and reviews because they look up its
    ids.  Business and user documents feed several tables each, so they are
    parsed once and kept (memory, spilling to disk) for the duration of the
    load.  Independent tables are written by concurrent Spark jobs, which keeps
    executors busy while small tables finish.
    """
    stg = staging or Staging.load(spark, staging_root)
    biz = ods.business_documents(stg.business).persist(StorageLevel.MEMORY_AND_DISK)
    users = ods.user_documents(stg.user).persist(StorageLevel.MEMORY_AND_DISK)

    def stored(name: str) -> DataFrame:
        return scan_table(spark, out_root, spec(name))

    # Tables of one wave depend only on earlier waves, so each wave's writes
    # run as concurrent Spark jobs.
    independent = {
        "precipitation": lambda: ods.ods_precipitation(stg.precipitation, measure_scale),
        "temperature": lambda: ods.ods_temperature(stg.temperature, measure_scale),
        "business": lambda: ods.ods_business(biz),
        "address": lambda: ods.ods_address(biz),
        "category": lambda: ods.ods_category(biz),
        "ambience_attribute": lambda: ods.ods_ambience_attribute(biz),
        "good_for_meal_attribute": lambda: ods.ods_good_for_meal_attribute(biz),
        "business_parking_attribute": lambda: ods.ods_business_parking_attribute(biz),
        "other_attribute": lambda: ods.ods_other_attribute(biz),
        "open_and_close_time": lambda: ods.ods_open_and_close_time(biz),
        "covid": lambda: ods.ods_covid(ods.covid_documents(stg.covid)),
        "user": lambda: ods.ods_user(users, measure_scale),
        "tip": lambda: ods.ods_tip(ods.tip_documents(stg.tip)),
        "user_elite": lambda: ods.ods_user_elite(users),
        "user_friend": lambda: ods.ods_user_friend(users),
    }
    kept: list[DataFrame] = []

    def checkins() -> DataFrame:
        # Read twice while ids are assigned; kept so documents are split and
        # matched to weather once.
        rows = ods.checkin_rows(ods.checkin_documents(stg.checkin), stored("precipitation"),
                                stored("temperature")).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(rows)
        return assign_surrogate_key(rows)

    dependent = {
        "category_business": lambda: ods.ods_category_business(biz, stored("category")),
        "checkin": checkins,
        "review": lambda: ods.ods_review(ods.review_documents(stg.review), stored("precipitation"),
                                         stored("temperature")),
    }
    try:
        write_tables(out_root, independent, parallel_writes)
        write_tables(out_root, dependent, parallel_writes)
    finally:
        for df in [biz, users, *kept]:
            df.unpersist()
    return row_counts(spark, out_root, [t.name for t in ODS_TABLES])


def write_tables(out_root: str, builders: dict, parallel_writes: int = 8, sort_within: dict | None = None) -> None:
    """Build and write several tables, up to ``parallel_writes`` Spark jobs at a time.

    Any failure is raised after the running writes finish, so the caller's
    later stages do not start.
    """
    sort_within = sort_within or {}

    def one(name: str) -> None:
        replace_table(builders[name](), out_root, spec(name), sort_within=sort_within.get(name))

    if parallel_writes <= 1:
        for name in builders:
            one(name)
        return
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        for future in [pool.submit(one, name) for name in builders]:
            future.result()


def build_warehouse(spark: SparkSession, ods_root: str, out_root: str | None = None,
                    parallel_writes: int = 4) -> DataFrame:
    """Rebuild the star schema from the operational business, review and weather tables.

    The four dimensions are written first and read back, so the fact joins
    stored dimensions (with their final ids) and reads only the columns it needs.
    """
    out_root = out_root or ods_root
    o_business = scan_table(spark, ods_root, spec("business"))
    o_review = scan_table(spark, ods_root, spec("review"))
    o_temp = scan_table(spark, ods_root, spec("temperature"))
    o_precip = scan_table(spark, ods_root, spec("precipitation"))

    write_tables(out_root, {
        "dim_business": lambda: warehouse.dim_business(o_business),
        "dim_date": lambda: warehouse.dim_date(o_review),
        "dim_review": lambda: warehouse.dim_review(o_review),
        "dim_atmospheric_condition": lambda: warehouse.dim_atmospheric_condition(o_temp, o_precip),
    }, parallel_writes)
    dims = {n: scan_table(spark, out_root, spec(n))
            for n in ["dim_business", "dim_date", "dim_review", "dim_atmospheric_condition"]}
    # The joined rows are read twice while ids are assigned (bucket counts,
    # then numbering); keeping them avoids running the fact's joins twice.
    rows = warehouse.fact_rows(o_review, dims["dim_business"], dims["dim_date"],
                               dims["dim_atmospheric_condition"], dims["dim_review"])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Files sorted by business keep one business's rows together, so the
        # per-business report skips most row groups by their min/max statistics.
        replace_table(assign_surrogate_key(rows, id_col="fact_id"), out_root, spec("fact_rating"),
                      sort_within=["business_id"])
    finally:
        rows.unpersist()
    return row_counts(spark, out_root, [t.name for t in WAREHOUSE_TABLES])


def refresh_warehouse_end_to_end(spark: SparkSession, staging_root: str, out_root: str) -> DataFrame:
    """Scheduled refresh: operational load, star rebuild, then validation and reconciliation.

    Stages run in order and an exception in one stops the later ones.  The
    validation and reconciliation results are written as tables under
    ``<out_root>/reports``; violations are reported, never removed, and do not
    fail the run.  Returns ``(layer, table_name, row_count)`` of the 23 tables.
    """
    from rainfold.plans import quality

    ods_counts = build_ods(spark, staging_root, out_root)
    star_counts = build_warehouse(spark, out_root, out_root)
    model = load_model(spark, out_root)
    quality.validate_model(model.tables).write.mode("overwrite").parquet(f"{out_root}/reports/validation")
    stg = Staging.load(spark, staging_root)
    (quality.reconcile_review_load(stg.review, model.tables)
     .write.mode("overwrite").parquet(f"{out_root}/reports/reconciliation"))
    return (ods_counts.select(F.lit("ods").alias("layer"), "table_name", "row_count")
            .unionByName(star_counts.select(F.lit("warehouse").alias("layer"), "table_name", "row_count")))


def publish_model_catalog(spark: SparkSession, staging_root: str, out_root: str) -> DataFrame:
    """Load the model and give its 23 tables names: ``ods.<table>`` and ``warehouse.<table>`` in Spark's catalog.

    Names refer to the files of the load, so there is no second copy, and the
    next run replaces both.  Missing schemas are created; other tables in them
    stay.  Names last as long as the catalog that the session uses.  Returns
    what is found under each name: ``schema_name``, ``table_name``,
    ``column_names`` and ``row_count``.
    """
    build_ods(spark, staging_root, out_root)
    build_warehouse(spark, out_root)
    found = []
    for table in ODS_TABLES + WAREHOUSE_TABLES:
        name = f"{table.layer}.`{table.name}`"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.layer}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({table.ddl()}) USING parquet LOCATION '{table_path(out_root, table.layer, table.name)}'")
        named = spark.table(name)
        found.append((table.layer, table.name, named.columns, named.count()))
    return spark.createDataFrame(
        found, "schema_name string, table_name string, column_names array<string>, row_count bigint")


@dataclass
class LoadedModel:
    """The 23 written tables of one load, read back from storage."""

    root: str
    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def load_model(spark: SparkSession, root: str) -> LoadedModel:
    return LoadedModel(root, {t.name: scan_table(spark, root, t) for t in ODS_TABLES + WAREHOUSE_TABLES})


# What each table is built from, in the order in which its builder takes them.
BUILT_FROM = {
    "precipitation": ["stg_precipitation"],
    "temperature": ["stg_temperature"],
    "business": ["stg_business"],
    "address": ["stg_business"],
    "category": ["stg_business"],
    "category_business": ["stg_business", "category"],
    "ambience_attribute": ["stg_business"],
    "good_for_meal_attribute": ["stg_business"],
    "business_parking_attribute": ["stg_business"],
    "other_attribute": ["stg_business"],
    "open_and_close_time": ["stg_business"],
    "checkin": ["stg_checkin", "precipitation", "temperature"],
    "covid": ["stg_covid"],
    "user": ["stg_user"],
    "review": ["stg_review", "precipitation", "temperature"],
    "tip": ["stg_tip"],
    "user_elite": ["stg_user"],
    "user_friend": ["stg_user"],
    "dim_business": ["business"],
    "dim_date": ["review"],
    "dim_review": ["review"],
    "dim_atmospheric_condition": ["temperature", "precipitation"],
    "fact_rating": ["review", "dim_business", "dim_date", "dim_atmospheric_condition", "dim_review"],
}


def staging_behind(name: str) -> set[str]:
    """The staging tables that a table depends on, directly or through other tables."""
    return {name} if name in STAGING_TABLES else set().union(*map(staging_behind, BUILT_FROM[name]))


def build_step(name: str) -> int:
    """Tables of one step depend only on tables of earlier steps."""
    return 0 if name in STAGING_TABLES else 1 + max(map(build_step, BUILT_FROM[name]))


def staging_fingerprint(spark: SparkSession, staging_root: str, names: Iterable[str] = STAGING_TABLES) -> str:
    """Short hash of the staging files' names, sizes and modification times."""
    h = hashlib.sha256()
    for name in sorted(names):
        for line in file_signature(spark, staging_path(staging_root, name)):
            h.update(line.encode())
    return h.hexdigest()[:16]


@cache
def builders_version() -> str:
    """Short hash of the code that tables are built with."""
    package = Path(__file__).parents[1]
    code = [package / "model.py", package / "plans" / "ods.py", package / "plans" / "warehouse.py",
            *sorted(package.glob("functions/*.py")), *sorted(package.glob("operators/*.py"))]
    return hashlib.sha256(b"".join(path.read_bytes() for path in code)).hexdigest()[:8]


class StoredModel:
    """The tables over one staging folder, each built and written when it is first read.

    A table lies in the shared work folder under a hash of the staging files
    behind it and of the code that builds it.  Finished tables so serve later
    sessions too, and new files or code renew the tables that depend on them.
    """

    def __init__(self, spark: SparkSession, staging_root: str) -> None:
        self.spark, self.staging_root = spark, staging_root
        self.read: dict[str, DataFrame] = {}

    def root(self, name: str) -> str:
        staged = staging_fingerprint(self.spark, self.staging_root, staging_behind(name))
        return scratch_path(self.spark, "model", f"{staged}-{builders_version()}")

    def missing(self, name: str) -> set[str]:
        """The table and those it needs, as far as they were not written to their end."""
        if name in STAGING_TABLES or exists(
                self.spark, table_path(self.root(name), spec(name).layer, name) + "/_SUCCESS"):
            return set()
        return {name}.union(*map(self.missing, BUILT_FROM[name]))

    def source(self, name: str) -> DataFrame:
        if name not in STAGING_TABLES:
            return scan_table(self.spark, self.root(name), spec(name))
        staged = scan_staging(self.spark, self.staging_root, name)
        return getattr(ods, f"{name[len('stg_'):]}_documents")(staged) if name in STAGING_DOCUMENT_TABLES else staged

    def write(self, name: str) -> None:
        builder = getattr(warehouse, name) if spec(name).layer == "warehouse" else getattr(ods, f"ods_{name}")
        replace_table(builder(*map(self.source, BUILT_FROM[name])), self.root(name), spec(name),
                      sort_within=["business_id"] if name == "fact_rating" else None)

    def build(self, *names: str, parallel_writes: int = 8) -> None:
        """Write what is missing of the named tables; those of one step by concurrent Spark jobs."""
        missing = sorted(set().union(*map(self.missing, names)), key=build_step)
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            for _, step in groupby(missing, build_step):
                list(pool.map(self.write, step))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.read:
            self.build(name)
            self.read[name] = self.source(name)
        return self.read[name]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All tables."""
        self.build(*BUILT_FROM)
        return {name: self[name] for name in BUILT_FROM}


def materialized_model(spark: SparkSession, staging_root: str) -> StoredModel:
    """The tables that reports over a staging folder read."""
    return StoredModel(spark, staging_root)
