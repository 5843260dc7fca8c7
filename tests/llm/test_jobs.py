"""The corpus jobs and the pipeline over a small folder of made-up tables, against plain loops."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from rainfold.llm import decontamination, mixing, queries, simhash, toxicity

CLASHING = "found int, toxicity int, row_id int, row_text string, source_key int"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture()
def folder(spark, scratch, words):
    """Made-up documents with copies, near copies, a benchmark passage, a repeated passage and odd texts."""
    leak, shared = words(15, 1), words(120, 2)
    texts = [words(60, i) for i in range(10, 30)] + [words(60, 10), words(60, 11) + " more", f"{words(20, 3)} {leak.upper()} end",
             f"one {shared} two", f"three, {shared}", None, "", " \n", "é" * 900, "you awful idiot " * 9, "password: hunter22x"]
    docs = [(i, text, ["en", "de", None][i % 3], ["web", "books", None][i % 3], len(text or "")) for i, text in enumerate(texts)]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "benchmark": ([("q1", leak), ("q2", words(5, 99)), (None, None)], "item_id string, text string"),
              "labels": ([(i, 1, int("idiot" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch, docs


def test_contaminated_documents(spark, folder):
    path, docs = folder
    items = {r.item_id: words_of(r.text) for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()}
    for row in queries.contaminated_documents(spark, path).collect():
        text, hit, found = words_of(docs[row.doc_id][1]), set(), set()
        for item, content in items.items():
            size = min(10, len(content))
            windows = {tuple(content[i:i + size]) for i in range(len(content) - size + 1)} if content else set()
            for at in range(len(text) - size + 1):
                if tuple(text[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row)[1:] == (len(text), len(hit), len(found), digest, bool(hit))


def test_documents_without_repeats(spark, folder):
    path, docs = folder
    octets = {i: (text or "").encode() for i, text, *_ in docs}
    places = defaultdict(list)
    for i, text in octets.items():
        for at in range(len(text) - 399):
            places[text[at:at + 400]].append((i, at))
    cut = {(i, at + k) for where in places.values() if len(where) > 1 for i, at in where for k in range(400)}
    for row in queries.without_repeats(spark, path).collect():
        text = octets[row.doc_id]
        left = bytes(b for at, b in enumerate(text) if (row.doc_id, at) not in cut)
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), len(text) - len(left), hashlib.sha256(left).hexdigest())
        assert row.text == left.decode("utf-8", "replace")
    assert cut


def test_near_duplicate_groups(spark, folder):
    path, docs = folder
    prints = {}
    for i, text, *_ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, path).collect()}
    assert found == {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def test_token_files_and_mix(spark, folder):
    path, docs = folder
    tokenizer, start = Tokenizer.from_str(queries.word_tokenizer()), 0
    for row in queries.token_id_files(spark, path).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(docs[row.doc_id][1] or "", add_special_tokens=False).ids, 1]
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    mixed = queries.source_mix(spark, path).collect()
    assert all(0 <= r.taken <= 3 * r["size"] for r in mixed) and len(mixed) == len(docs)


def test_pipeline_keeps_whole_documents(spark, folder):
    path, docs = folder
    result = corpus_pipeline.run(spark, path)
    assert {"doc_id", "n_tokens"} <= set(result.columns) and result.count() > 0
    mixed = corpus_pipeline.mix_sources(spark, queries.table(spark, path, "documents"), path)
    assert {(r.doc_id, r.text) for r in mixed.collect()} <= {(i, text) for i, text, *_ in docs}


def test_columns_of_the_caller_stay(spark, folder):
    path, docs = folder
    table = spark.createDataFrame([(i, text, source, i, i, i, "own", i) for i, text, _, source, _ in docs],
                                  f"doc_id long, text string, source string, {CLASHING}")
    benchmark = queries.table(spark, path, "benchmark")
    for out in (toxicity.drop_toxic(table, queries.toxicity_model(spark, path, table), threshold=2.0),
                simhash.keep_one_per_group(table), decontamination.remove_contamination(table, benchmark, block_bytes=20),
                mixing.mixed_documents(table)):
        assert out.columns == table.columns
        rows = out.collect()
        assert rows and all((r.found, r.toxicity, r.row_id, r.row_text, r.source_key) == (r.doc_id,) * 3 + ("own", r.doc_id) for r in rows)
