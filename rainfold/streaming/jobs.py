"""Continuous loads of staged documents with Structured Streaming.

Every job reads a staging folder as a file stream (oldest files first, so
rows arrive in staging order), keeps its progress in a checkpoint folder and
writes output that a restart can neither lose nor double:

* appends go through Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* ``foreachBatch`` outputs are written to a folder named by the batch id
  with overwrite, so a batch replayed after a crash replaces its own
  earlier partial output;
* running aggregates keep their state in the checkpoint (state store) and
  emit absolute values for changed keys; the current table holds, per key,
  the value of the latest batch that changed it (``RunningTable``).

``trigger_once=True`` processes what is available and stops, which is how a
scheduler runs these jobs between arrivals; without it they keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfold.functions import casts
from rainfold.functions.text import split_pieces
from rainfold.model import STAGING_DOCUMENT_TABLES
from rainfold.plans import ods
from rainfold.sources.fs import delete, exists, list_names
from rainfold.sources.staging import stream_documents


def document_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(STAGING_DOCUMENT_TABLES[table], T.StringType()),
                         T.StructField("loaded_at", T.TimestampNTZType())])


def _run(writer, trigger_once: bool, path: str | None = None):
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start(path) if path else writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows written by ``foreachBatch`` batches under ``out`` (empty when none yet)."""
    if not exists(spark, out):
        return spark.createDataFrame([], schema + ", batch bigint")
    return spark.read.schema(schema + ", batch bigint").parquet(out)


class RunningTable:
    """Current values of a running aggregate: the latest snapshot and the batches after it.

    Each batch writes the values that it changed; every ``every``-th one also writes
    a snapshot of all values.  A reader needs one snapshot and fewer than ``every``
    batches, however long the stream has run.  A snapshot counts once it is
    complete, and a batch run again writes its own folders anew.  Batches before
    the last snapshot but one are removed if this run wrote them; those of earlier
    runs stay and are not read.
    """

    def __init__(self, spark: SparkSession, out: str, schema: str, keys: list[str], every: int = 16) -> None:
        self.spark, self.out, self.keys, self.every = spark, out, keys, every
        self.schema = T.StructType.fromDDL(schema)
        self.written: dict[int, list[str]] = {}

    def numbers(self, kind: str) -> list[int]:
        """Numbers of the complete folders of a kind, ascending."""
        names = list_names(self.spark, self.out) if exists(self.spark, self.out) else []
        found = sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{kind}="))
        return [n for n in found if kind == "batch" or exists(self.spark, f"{self.out}/{kind}={n}/_SUCCESS")]

    def folders(self, before: int | None = None) -> list[str]:
        """What holds the current values, or those that snapshot ``before`` is made of."""
        start = max([n for n in self.numbers("snapshot") if before is None or n < before], default=-1)
        batches = [n for n in self.numbers("batch") if n > start and (before is None or n <= before)]
        return [f"snapshot={start}"] * (start >= 0) + [f"batch={n}" for n in batches]

    def current(self, before: int | None = None) -> DataFrame:
        """Each key with the values of the latest batch that changed it."""
        folders = self.folders(before)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.out}/{folder}" for folder in folders])
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:batch|snapshot)(?:=|%3D)(\d+)/[^/]+$", 1).cast("long")
        values = [name for name in self.schema.names if name not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), number).alias("latest"))
        return latest.select(*self.keys, "latest.*")

    def write(self, batch: DataFrame, number: int) -> None:
        self.save(batch, f"batch={number}", number)
        if (number + 1) % self.every == 0:
            last = max([n for n in self.numbers("snapshot") if n < number], default=-1)
            self.save(self.current(before=number), f"snapshot={number}", number)
            replaced = [path for n in self.written if n <= last for path in self.written[n]
                        if path != f"{self.out}/snapshot={last}"]
            for path in replaced:
                delete(self.spark, path)
            self.written = {n: [path for path in paths if path not in replaced] for n, paths in self.written.items()}

    def save(self, rows: DataFrame, folder: str, number: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.out}/{folder}")
        self.written.setdefault(number, []).append(f"{self.out}/{folder}")


# --- reviews ---------------------------------------------------------------------------------

def stream_review_ingest(spark: SparkSession, source: str, precipitation: DataFrame, temperature: DataFrame,
                         out: str, checkpoint: str, trigger_once: bool = True) -> DataFrame:
    """Append newly staged reviews, typed and tagged with weather ids, to the review table.

    The weather tables are static inputs joined to each micro-batch; the
    result after the whole source is read equals the batch load of the same
    rows.
    """
    stream = stream_documents(spark, source, document_schema("stg_review"))
    typed = ods.ods_review(ods.review_documents(stream), precipitation, temperature)
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    _run(writer, trigger_once, out)
    return spark.read.parquet(out)


LATE_SCHEMA = "review_id string, business_id string, date timestamp_ntz, loaded_at timestamp_ntz, lateness_days bigint"


def stream_late_review_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  max_delay_days: int = 30, trigger_once: bool = True) -> DataFrame:
    """Route reviews staged more than ``max_delay_days`` after they were written to a quarantine table.

    On-time rows go to ``<out>/on_time`` with all their fields, for the normal load; late rows to
    ``<out>/quarantine``, which is returned.
    """
    stream = stream_documents(spark, source, document_schema("stg_review"))
    rows = ods.review_documents(stream).withColumn("date", casts.strict_timestamp("date"))
    late = F.col("loaded_at") > F.col("date") + F.expr(f"INTERVAL {int(max_delay_days)} DAYS")
    tagged = rows.select("*", F.coalesce(late, F.lit(False)).alias("_late"),
                         F.extract(F.lit("DAY"), F.col("loaded_at") - F.col("date")).cast("bigint").alias("lateness_days"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.col("_late")).select("review_id", "business_id", "date", "loaded_at", "lateness_days")
             .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
            (batch.where(~F.col("_late")).drop("_late", "lateness_days")
             .write.mode("overwrite").parquet(f"{out}/on_time/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = tagged.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    _run(writer, trigger_once)
    return read_batches(spark, f"{out}/quarantine", LATE_SCHEMA).drop("batch")


RATING_SCHEMA = "business_id string, day date, reviews bigint, star_sum bigint"


def stream_daily_business_ratings(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  trigger_once: bool = True) -> DataFrame:
    """Keep daily review counts and star sums per business; late rows revise their own day."""
    stream = stream_documents(spark, source, document_schema("stg_review"))
    rows = ods.review_documents(stream).select(
        "business_id", F.to_date(casts.strict_timestamp("date")).alias("day"),
        casts.strict_long("stars").alias("star"))
    running = rows.groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("reviews"),
                                                     F.coalesce(F.sum("star"), F.lit(0)).alias("star_sum"))
    table = RunningTable(spark, out, RATING_SCHEMA, ["business_id", "day"])
    writer = running.writeStream.outputMode("update").foreachBatch(table.write).option("checkpointLocation", checkpoint)
    _run(writer, trigger_once)
    return table.current().select("business_id", "day", F.col("reviews").cast("bigint"), F.col("star_sum").cast("bigint"),
                          (F.col("star_sum").cast("double") / F.col("reviews")).alias("avg_star"))


# --- check-ins ---------------------------------------------------------------------------------

CHECKIN_SCHEMA = "business_id string, day date, checkins bigint"


def stream_checkin_daily_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                                trigger_once: bool = True) -> DataFrame:
    """Keep daily check-in counts per business as documents arrive, late ones included."""
    stream = stream_documents(spark, source, document_schema("stg_checkin"))
    pieces = (ods.checkin_documents(stream)
              .select("business_id", F.explode(split_pieces("date", ",")).alias("_p"))
              .select("business_id", F.to_date(casts.strict_timestamp("_p")).alias("day")))
    running = pieces.groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("checkins"))
    table = RunningTable(spark, out, CHECKIN_SCHEMA, ["business_id", "day"])
    writer = running.writeStream.outputMode("update").foreachBatch(table.write).option("checkpointLocation", checkpoint)
    _run(writer, trigger_once)
    return table.current().select("business_id", "day", F.col("checkins").cast("bigint"))


# --- reference SQL (DuckDB over the staging tables): the final state after the whole source -----

def _review_sql(select: str) -> str:
    return f"""
WITH r AS (SELECT json_extract_string(reviewjson, '$.review_id') AS review_id,
                  json_extract_string(reviewjson, '$.business_id') AS business_id,
                  CAST(trim(json_extract_string(reviewjson, '$.date')) AS TIMESTAMP) AS date,
                  CAST(CAST(json_extract_string(reviewjson, '$.stars') AS DECIMAL(38,0)) AS BIGINT) AS star,
                  loaded_at
           FROM stg_review)
{select}"""


def _ingest_sql() -> str:
    from rainfold.plans.ods import ODS_REVIEW_SQL

    return ODS_REVIEW_SQL


STREAM_REVIEW_INGEST_SQL = _ingest_sql()

STREAM_LATE_REVIEW_QUARANTINE_SQL = _review_sql("""
SELECT review_id, business_id, date, loaded_at,
       CAST(floor(date_diff('second', date, loaded_at) / 86400) AS BIGINT) AS lateness_days
FROM r WHERE loaded_at > date + INTERVAL 30 DAYS""")

STREAM_DAILY_BUSINESS_RATINGS_SQL = _review_sql("""
SELECT business_id, CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS reviews,
       CAST(coalesce(sum(star), 0) AS BIGINT) AS star_sum, coalesce(sum(star), 0) / count(*) AS avg_star
FROM r GROUP BY 1, 2""")

STREAM_CHECKIN_DAILY_COUNTS_SQL = """
WITH p AS (SELECT json_extract_string(checkinjson, '$.business_id') AS business_id,
                  CAST(CAST(trim(unnest(string_split(json_extract_string(checkinjson, '$.date'), ','))) AS TIMESTAMP)
                       AS DATE) AS day
           FROM stg_checkin)
SELECT business_id, day, CAST(count(*) AS BIGINT) AS checkins FROM p GROUP BY 1, 2
"""
