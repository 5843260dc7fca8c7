"""Remove every passage that also stands elsewhere in the corpus, to the byte.

A string of ``length`` bytes is judged by the least hashed gram in it, its
anchor: equal strings have equal anchors.  Neighbouring strings with the same
anchor form a stretch.

1. Stretches are counted by content.  All strings of a stretch that occurs
   twice are repeated, which settles copied documents without moving text.
2. Stretches that share a gram but differ may still share strings.  One text of
   each goes to the task that holds the gram, where a suffix array by
   bucket-pointer refinement finds the strings that start more than once.
3. The repeated strings come back to their documents and are cut out together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfold.llm.decontamination import merge_spans
from rainfold.operators.graph import RoundTables

GRAM = 128
MIX = np.uint64(0x9E3779B97F4A7C15)
STARTS_AT_ONCE = 1 << 20
TASK_BYTES = 1 << 20
PACKED_BITS = 21


def gram_hashes(octets: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, by doubling the hashed length."""
    hashed = (octets.astype(np.uint64) + np.uint64(1)) * MIX
    step = 1
    while step < GRAM:
        hashed = (hashed[:-step] ^ hashed[:-step] >> np.uint64(32)) * MIX + hashed[step:]
        step *= 2
    return (hashed ^ hashed >> np.uint64(29)) * MIX


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First start, last start and gram hash of each stretch; long texts in parts that cut stretches."""
    octets = np.frombuffer(text, np.uint8)
    for at in range(0, len(octets) - length + 1, STARTS_AT_ONCE):
        hashed = gram_hashes(octets[at:at + STARTS_AT_ONCE + length - 1])
        least = window_minimum(hashed, length - GRAM + 1)
        leaves = hashed[:len(least) - 1] == least[:-1]
        first = np.flatnonzero(np.concatenate(([True], leaves | (least[1:] != least[:-1]))))
        yield at + first, at + np.append(first[1:], len(least)) - 1, least[first].view(np.int64)


def refine(bucket: np.ndarray, places: np.ndarray, offset: int) -> np.ndarray:
    """Split the buckets of ``places`` by the bucket that stands ``offset`` further on.

    A bucket's pointer is its place in the order of suffixes, so places alone in
    their bucket keep theirs and are not sorted again.
    """
    shared = places[np.bincount(bucket[places], minlength=len(bucket))[bucket[places]] > 1]
    later = bucket[shared + offset]
    if len(bucket) <= 1 << PACKED_BITS:  # sorting plain numbers is far faster than sorting by two keys
        packed = np.sort((bucket[shared] << PACKED_BITS | later) << PACKED_BITS | np.arange(len(shared)))
        order = packed & (1 << PACKED_BITS) - 1
    else:
        order = np.lexsort((later, bucket[shared]))
    own, later = bucket[shared][order], later[order]
    new_own = np.concatenate(([True], own[1:] != own[:-1]))
    new = new_own | np.concatenate(([True], later[1:] != later[:-1]))
    at = np.arange(len(own))
    refined = bucket.copy()
    refined[shared[order]] = own + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_own, at, 0))
    return refined


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each place of the joined texts starts at another place too.

    Places within ``length`` of their text's end never do.  Buckets begin as
    8-grams; every pass doubles what they have in common, up to ``length``.
    """
    joined = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    grams = np.lib.stride_tricks.sliding_window_view(joined, 8)[:-1].copy().view(">u8")[:, 0]
    order = np.argsort(grams, kind="stable")
    new = np.concatenate(([True], np.diff(grams[order]) != 0))
    bucket = np.empty(len(order), np.int64)
    bucket[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    ends = np.cumsum([len(t) for t in texts])
    left = np.repeat(ends, [len(t) for t in texts]) - np.arange(len(bucket))
    common = 8
    while common < length:
        step = min(common, length - common)
        bucket = refine(bucket, np.flatnonzero(left >= common + step), step)
        common += step
    starts = np.flatnonzero(left >= length)
    found = np.zeros(len(bucket), bool)
    found[starts] = np.bincount(bucket[starts], minlength=len(bucket))[bucket[starts]] > 1
    return found


def _runs(found: np.ndarray) -> np.ndarray:
    """(first, last) of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([0], found, [0])).astype(np.int8))).reshape(-1, 2) - (0, 1)


def _batch(columns: dict[str, list | np.ndarray], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) for name, kind in kinds.items()], [*kinds])


LONG = pa.int64()
STRETCH = {"doc": pa.string(), "text_hash": LONG, "first": LONG, "last": LONG, "gram": LONG, "content": LONG}
RUN = {"gram": LONG, "content": LONG, "from": LONG, "to": LONG}


def repeated_spans(docs: DataFrame, length: int, group_limit: int = 20_000) -> DataFrame:
    """``doc``, ``text_hash`` and the byte spans of repeated strings, for each text that has any.

    ``docs`` has ``doc``, ``text_hash`` and ``text``.  A gram shared by more than
    ``group_limit`` different stretches is too much for one task: its strings are
    counted one by one instead, by a hash, which splits them evenly.
    """
    keep = lambda df: RoundTables(docs.sparkSession).keep(df)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text_hash, text in zip(*batch.columns):
                octets = text.as_py().encode("utf-8", "surrogatepass")
                for first, last, gram in stretches(octets, length):
                    content = np.array([xxhash.xxh3_64_intdigest(octets[a:b]) for a, b in
                                        zip(first.tolist(), (last + length).tolist())], np.uint64).view(np.int64)
                    yield _batch({"doc": [doc.as_py()] * len(first), "text_hash": np.full(len(first), text_hash.as_py()),
                                  "first": first, "last": last, "gram": gram, "content": content}, STRETCH)

    found = keep(docs.select("doc", "text_hash", "text").mapInArrow(
        scan, "doc string, text_hash long, first long, last long, gram long, content long"))
    kinds = keep(found.groupBy("gram", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("doc", "text_hash", "first", "last")).alias("place")))
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("contents")).where("contents > 1")
    wanted = kinds.join(mixed, "gram").select("place.doc", "place.text_hash", F.struct(
        "gram", "content", "place.first", "place.last", (F.col("contents") > group_limit).alias("hot")).alias("piece"))
    wanted = wanted.groupBy("doc", "text_hash").agg(F.collect_list("piece").alias("pieces"))

    @F.arrow_udf("array<binary>")
    def cut_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, pieces in batches:
            rows = []
            for text, wished in zip(texts, pieces):
                octets = text.as_py().encode("utf-8", "surrogatepass")
                rows.append([octets[p["first"]:p["last"] + length] for p in wished.as_py()])
            yield pa.array(rows, pa.list_(pa.binary()))

    texts = keep(docs.join(wanted, ["doc", "text_hash"]).select(
        F.explode(F.arrays_zip("pieces", cut_out("text", "pieces").alias("octets"))).alias("x")).select(
        "x.pieces.gram", "x.pieces.content", "x.pieces.hot", "x.octets"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes]] = []
        held = 0
        for batch in batches:
            for gram, content, octets in zip(*(c.to_pylist() for c in batch.columns)):
                if held > TASK_BYTES and gram != rows[-1][0]:
                    yield shared_runs(rows)
                    rows, held = [], 0
                if not rows or rows[-1][:2] != (gram, content):
                    rows.append((gram, content, octets))
                    held += len(octets)
        if rows:
            yield shared_runs(rows)

    def shared_runs(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        again = repeated_starts([octets for _, _, octets in rows], length)
        parts = np.split(again, np.cumsum([len(octets) for _, _, octets in rows])[:-1])
        runs = [(gram, content, a, b) for (gram, content, _), part in zip(rows, parts) for a, b in _runs(part).tolist()]
        return _batch(dict(zip(RUN, zip(*runs))) if runs else {name: [] for name in RUN}, RUN)

    def each_string(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, content, octets in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(octets) - length + 1
                halves = np.frombuffer(b"".join(xxhash.xxh3_128_digest(octets[a:a + length]) for a in range(n)), "<i8")
                yield _batch({"gram": np.full(n, gram), "content": np.full(n, content), "at": np.arange(n),
                              "low": halves[::2], "high": halves[1::2]},
                             {"gram": LONG, "content": LONG, "at": LONG, "low": LONG, "high": LONG})

    schema = "gram long, content long, from long, to long"
    sorted_ = texts.where("NOT hot").drop("hot").repartition("gram").sortWithinPartitions("gram", "content")
    single = texts.where("hot").drop("hot").dropDuplicates(["gram", "content"]).mapInArrow(
        each_string, "gram long, content long, at long, low long, high long")
    twice = single.groupBy("low", "high").agg(F.count("*").alias("n")).where("n > 1")
    hot = single.join(twice, ["low", "high"]).select("gram", "content", F.col("at").alias("from"), F.col("at").alias("to"))
    whole = kinds.where("times > 1").select("gram", "content", F.lit(0).cast("long").alias("from"),
                                            F.expr("place.last - place.first").alias("to"))
    runs = whole.unionByName(sorted_.mapInArrow(compare, schema)).unionByName(hot)
    span = F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + length).alias("stop"))
    return found.join(runs, ["gram", "content"]).groupBy("doc", "text_hash").agg(F.collect_set(span).alias("spans"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400,
                   name: str = "kept") -> DataFrame:
    """Add the struct ``name``: ``n_bytes``, the removed ``spans`` (start, stop) and the ``octets`` that stay.

    Each byte goes that is covered by a string of ``length`` UTF-8 bytes which
    also starts elsewhere, in the same document or another; matches never cross
    documents, and all copies go.  Null texts are empty.  Repeated rows are
    copies of each other.  An existing column ``name`` is replaced.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("doc"),
                        F.xxhash64(content).alias("text_hash"), content.alias("text"))
    kind = pa.struct([("n_bytes", LONG), ("spans", pa.list_(pa.struct([("start", LONG), ("stop", LONG)]))),
                      ("octets", pa.binary())])

    @F.arrow_udf("struct<n_bytes:long,spans:array<struct<start:long,stop:long>>,octets:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for value, found in zip(texts, spans):
                octets = value.as_py().encode("utf-8", "surrogatepass")
                merged = merge_spans(np.array([(s["start"], s["stop"]) for s in found.as_py() or ()],
                                              np.int64).reshape(-1, 2)).tolist()
                edges = [0, *(edge for span in merged for edge in span), len(octets)]
                rows.append({"n_bytes": len(octets), "spans": [{"start": a, "stop": b} for a, b in merged],
                             "octets": b"".join(octets[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            yield pa.array(rows, kind)

    spans = repeated_spans(keyed, length)
    return keyed.join(spans, ["doc", "text_hash"], "left").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != name], cut("text", "spans").alias(name))
