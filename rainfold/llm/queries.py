"""The operators applied to whole tables: one function of (spark, folder) per job.

``folder`` holds ``documents``, ``benchmark``, ``labels``, ``pages`` and
``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.llm import (
    collocations,
    decontamination,
    embedding_duplicates,
    files,
    hard_negatives,
    html_text,
    mixing,
    repeated_passages,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    vector_search,
    warc,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """Text of the lower-case word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), words_per_shingle=4, most_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_contamination(docs, table(spark, folder, "benchmark"), window=10)
    hit = F.aggregate("contamination.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "contamination.n_words", hit.alias("n_hit"),
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix by source weights takes."""
    taken = mixing.mix(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return taken.groupBy("row_id", F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target").agg(
        F.sum("words").alias("taken")).drop("row_id")


def written_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents as token ids to new files and list what the files hold."""
    to = files.new_folder(spark, "tokens")
    token_files.write_token_files(docs, to, word_tokenizer(), end_id=1)
    return token_files.read_token_files(spark, to).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in flat files."""
    return written_tokens(spark, table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Model:
    """Fitted on the labels of four fifths of the ids; the other fifth is held out to judge it."""
    return toxicity.train(docs, table(spark, folder, "labels"), F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.with_toxicity(docs, toxicity_model(spark, folder, docs), name="score").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new WARC archives and list what the archives hold."""
    to = files.new_folder(spark, "archive")
    warc.write_archives(table(spark, folder, "pages"), to)
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("long").alias(name)
    return warc.read_archives(spark, to).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings of highest inner product for every hundredth one, on a scale of 1024 steps."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = table(spark, folder, "embeddings").where(F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return vector_search.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.with_visible_text(table(spark, folder, "pages").select("page_id", "html")).select("page_id", "text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the pattern matches, and all spans as kind:start:stop."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(docs, secret_scan.train(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(
        F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all passages of 400 bytes that stand elsewhere too are cut.

    In ``text``, what a cut leaves of a character is U+FFFD.
    """
    found = repeated_passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=400)
    return found.select("doc_id", "kept.n_bytes", (F.col("kept.n_bytes") - F.octet_length("kept.octets")).alias("n_removed"),
                        F.size("kept.spans").cast("long").alias("n_spans"), F.sha2("kept.octets", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept.octets").cast("string")).alias("text"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return embedding_duplicates.link_vectors(table(spark, folder, "embeddings"), cosine=0.9)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, on a scale of 256 steps; every seventh one has its label moved on."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table(spark, folder, "embeddings").where(F.forall("embedding", finite)).select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, rows.where("vec_id % 100 = 0"), positives=5, negatives=10, window=(30, 90))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two to four words that stand together more often than their parts suggest, by language."""
    return collocations.collocations(table(spark, folder, "documents"), least=30, most=2000)
