"""From raw documents to token files for training: filter, deduplicate, decontaminate, mix and encode.

Every stage takes (spark, docs, folder) and returns documents, but for the last,
which lists what the token files hold.  ``folder`` has the tables ``documents``,
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.llm import decontamination, files, mixing, queries, simhash, toxicity


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of each text as it is now."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier takes for toxic go."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, folder, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays: that of the least id."""
    return simhash.keep_one_per_group(docs, words_per_shingle=4, most_bits=4)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of the benchmark are cut out of the documents."""
    return recounted(decontamination.remove_contamination(docs, queries.table(spark, folder, "benchmark"), window=10))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are taken by weight, so a document may come several times or not at all."""
    return recounted(mixing.mixed_documents(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents become token ids in flat files."""
    return queries.written_tokens(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("source mix", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again, so none runs twice."""
    docs, to = queries.table(spark, sf_dir, "documents"), files.new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{to}/{number}")
        docs = spark.read.parquet(f"{to}/{number}")
    return docs
