"""Operators on document texts against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rainfold.llm import decontamination, mixing, repeated_passages, secret_scan, simhash, toxicity

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts, extra="clash"):
    """Documents with a repeated row, a null id and a column named like an internal one."""
    rows = [(i, t, extra) for i, t in enumerate(texts)] + [(0, texts[0], extra), (None, "no id at all", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string")


def test_benchmark_windows_match_brute_force(spark, words):
    passages = [words(30, 1), words(12, 2), "two words", "", None]
    bench = spark.createDataFrame([*enumerate(passages), (None, words(12, 2))], "item_id long, text string")
    texts = ODD_TEXTS + [words(5, 3) + " " + passages[0].replace("a", "A") + ". " + words(4, 4), words(40, 5) + " two-words",
                         passages[1] + " " + passages[1], " ".join(passages[0].split()[:9])]
    windows = {}
    for item, text in [*enumerate(passages), ("null", passages[1])]:
        found = WORD.findall((text or "").lower())
        for at in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[at:at + 10]), set()).add(str(item))
    for block_bytes in (1 << 20, 50):
        marked = decontamination.mark_contamination(frame(spark, texts), bench, block_bytes=block_bytes)
        for row in marked.collect():
            found = WORD.findall("".join(c.lower() if c.isascii() else c for c in row.text or ""))
            hit, items = set(), set()
            for window, holders in windows.items():
                for at in range(len(found) - len(window) + 1):
                    if tuple(found[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        items |= holders
            assert row.contamination.n_words == len(found)
            assert row.contamination["items"] == sorted(items)
            assert {i for s in row.contamination.spans for i in range(s.start, s.stop)} == hit
    clean = decontamination.remove_contamination(frame(spark, texts), bench)
    assert clean.columns == ["doc_id", "text", "size"]
    left = {r.doc_id: r.text for r in clean.collect()}
    assert left[6] == words(5, 3) + " . " + words(4, 4) and 8 not in left and left[1] == "" and left[0] is None


def test_empty_tables(spark):
    docs = frame(spark, ["a"]).where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_contamination(docs, bench).count() == 0
    assert decontamination.mark_contamination(frame(spark, ["a b"]), bench).count() == 3
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert mixing.mix(docs.withColumn("source", F.lit("s"))).count() == 0
    assert secret_scan.with_secrets(docs, secret_scan.train(docs)).count() == 0


def test_repeated_passages_match_brute_force(spark, words):
    shared, copied = words(200, 7), words(300, 8)
    texts = ODD_TEXTS[:5] + ["y" * 401, "ab" * 500, "z" * 400, copied, copied, copied[:900] + "!" + copied[880:],
                             *(words(3, s) + shared[100:700] + words(s, s) for s in range(20, 32))]
    octets = [(t or "").encode() for t in [*texts, texts[0], "no id at all"]]
    starts = Counter(o[a:a + 400] for o in octets for a in range(len(o) - 399))
    expected = {}
    for o in octets:
        gone = np.zeros(len(o), bool)
        for a in range(len(o) - 399):
            if starts[o[a:a + 400]] > 1:
                gone[a:a + 400] = True
        expected[o] = bytes(np.frombuffer(o, np.uint8)[~gone])
    for row in repeated_passages.remove_repeats(frame(spark, texts)).collect():
        assert bytes(row.kept.octets) == expected[(row.text or "").encode()]


def test_strings_of_crowded_grams_are_counted_one_by_one(spark, words):
    passage = words(120, 9)
    docs = spark.createDataFrame([(str(i), i, words(i, i) + passage + words(9, i + 50)) for i in range(1, 9)],
                                 "doc string, text_hash long, text string")
    plain, crowded = ({r.doc: {i for s in r.spans for i in range(s.start, s.stop)} for r in
                       repeated_passages.repeated_spans(docs, 400, limit).collect()} for limit in (100, 1))
    assert plain == crowded and len(plain) == 8


def test_fingerprints_and_groups_match_brute_force(spark, words):
    base = words(300, 11)
    near = [base.replace(w, "zz", 1) for w in base.split()[5:60:6]]
    texts = ODD_TEXTS[:5] + [base, *near, words(300, 12), base.upper().replace("É", "é")]
    rows = simhash.near_duplicate_groups(frame(spark, texts)).collect()
    prints = []
    for text in [*texts, texts[0], "no id at all"]:
        found = SPACED.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(found[a:a + 4]).encode(), 42) for a in range(max(1, len(found) - 3))]
        prints.append(sum(1 << b for b in range(64) if found and 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    ids = [*range(len(texts)), 0, None]
    assert sorted(str((r.doc_id, r.fingerprint & (1 << 64) - 1)) for r in rows) == sorted(str(p) for p in zip(ids, prints))
    group = [*range(len(prints))]
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == dict(zip(ids[:-2], group))
    kept = simhash.keep_one_per_group(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({*group[:-2]})


def test_large_groups_keep_their_components():
    rng = np.random.default_rng(3)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 24, (700, 5)).astype(np.uint64), axis=1)
    prints = np.unique(flips ^ np.uint64(12345678901234567890))

    def labels(links):
        found = {int(p): int(p) for p in prints}
        for _ in range(30):
            for a, b in links:
                found[a] = found[b] = min(found[a], found[b])
        return found

    links = [(int(a), int(b)) for limit in (40,) for x, y in simhash.spanning_links(prints, 2, limit) for a, b in zip(x, y)]
    every = [(int(a), int(b)) for i, a in enumerate(prints) for b in prints[:i][np.bitwise_count(prints[:i] ^ a) <= 2]]
    assert labels(links) == labels(every)


def test_mix_meets_its_targets(spark, words):
    rows = [(i, words(40 + i % 90, i), s) for s, n in (("a", 60), ("b", 5), ("c", 80), (None, 30)) for i in range(n)]
    rows += [(900, None, "a"), (901, "", "c"), (901, "", "c"), (902, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(docs, block_words=64)
    got = taken.groupBy("row_id", "row.source", "size", "source_size", "target").agg(F.sum("words").alias("taken")).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r["size"] for r in got)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    capped, weights = {}, dict(zip(["a", "b", "c", "empty", None], (5, 2, 1, 5, 2)))
    while True:
        free = {s: w for s, w in weights.items() if s not in capped}
        level = (sum(sizes.values()) - sum(capped.values())) / sum(free.values())
        over = {s: 3 * sizes[s] for s, w in free.items() if w * level > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for source in sizes:
        mine = [r for r in got if r.source == source]
        target = capped.get(source, weights[source] * level)
        assert mine[0].target == pytest.approx(target) and abs(sum(r.taken for r in mine) - target) <= 1
    again = mixing.mixed_documents(docs.repartition(5), block_words=64)
    assert again.columns == docs.columns
    whole, sizes = again.collect(), {r.text: len((r.text or "").split()) for r in docs.collect()}
    assert {r.text for r in whole} <= set(sizes)
    off = sum(sizes[r.text] for r in whole) - sum(r.taken for r in got)
    assert abs(off) <= len({r.target for r in got}) * max(sizes.values()) / 2


def test_secrets_keep_every_pattern_match(spark, words):
    # These credentials are made up for the test.
    value = hashlib.sha1(b"made up").hexdigest()
    hidden = [f"{words(20, s)} token = \"{hashlib.sha1(bytes([s])).hexdigest()}\" {words(20, s + 99)}" for s in range(60)]
    texts = ODD_TEXTS + hidden + [f"é Password:'abc12' api_key=abcdef {value}", "AKIA" + "Q7" * 8 + " AKIAshort"]
    docs = frame(spark, texts)
    tagger = secret_scan.train(docs)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.with_secrets(docs, tagger).collect()}
    assert found[66] == [("assign", 19, 33), ("hex", 34, 74)]
    assert found[67] == [("access", 0, 20)]
    assert all([k for k, _, _ in found[i]] == ["assign", "hex"] for i in range(6, 66)) and found[None] == []
    beyond = hashlib.sha1(b"other").hexdigest().upper()
    plain = f'{words(9, 1)} credential = "{beyond}" {words(9, 2)}'
    assert not secret_scan.pattern_spans(plain)
    assert [plain[a:b] for a, b in tagger.spans(plain)] == [beyond]


def test_toxicity_on_held_out_texts(spark, words):
    # The insult is made up for the test.
    texts = [words(60, i) + (" Grumblesnout! " if i % 3 == 0 else " ") + words(20, i + 1000) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(900, 0), (901, 1), (None, 1), (5, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    held_out = [i for i in range(300) if i % 5 == 0]
    assert sum((scores[i] >= 0.5) == (i % 3 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert 0 <= scores[900] < 0.5
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    blank = toxicity.train(docs, labels.where("false"))
    assert 0 <= blank.score("any") < 0.5


def test_toxicity_of_long_texts(words):
    # Made up for the test: toxic texts hold many of the rough words, and clean ones hold one now and then.
    common, rough = words(300, 1).split(), [f"{word}zk" for word in words(60, 2).split()]
    rng = random.Random(3)

    def text(n_common, n_rough):
        chosen = rng.choices(common, k=n_common) + rng.sample(rough, n_rough)
        return " ".join(rng.sample(chosen, len(chosen)))

    texts = [text(200, 10 if i % 3 == 0 else i % 2) for i in range(300)]
    model = toxicity.fit(texts, np.array([int(i % 3 == 0) for i in range(300)]), 1 / 3)
    clean = " ".join(text(200, i % 2) for i in range(1000))
    toxic = text(200, 30)
    assert len(clean) > toxicity.CHARS_AT_ONCE
    assert model.score(text(200, 1)) < 0.5 and model.score(clean[:100_000]) < 0.5 and model.score(clean) < 0.5
    assert model.score(" ".join(text(200, 10) for _ in range(100))) >= 0.5
    for at in (0, 50_000, toxicity.CHARS_AT_ONCE - len(toxic) // 2):
        assert model.score(f"{clean[:at]} {toxic} {clean[at:]}") >= 0.5
