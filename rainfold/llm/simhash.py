"""Near-duplicate grouping by SimHash fingerprints.

Every text gets a 64-bit fingerprint from its word shingles.  Fingerprints that
differ in few bits are linked, and linked documents form one group.  Only
distinct fingerprints are compared, so exact copies cost nothing beyond one
partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfold.llm.columns import unused_name
from rainfold.operators.graph import RoundTables, connected_components

SEED = 42
BITS = 64
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of one text: bit i is set when over half of the shingle hashes have it.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text with fewer words than a shingle is hashed as one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[min(words_per_shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = [digest(joined[a:b], SEED)
                for a, b in zip(starts[at:at + HASHES_AT_ONCE], stops[at:at + HASHES_AT_ONCE])]
        octets = np.array(part, ">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     words_per_shingle: int = 4) -> DataFrame:
    """Add the signed 64-bit fingerprint of ``text`` as column ``name`` (replaced if present)."""

    @F.arrow_udf("long")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = (text_fingerprint(t.as_py(), words_per_shingle) for t in batch)
            yield pa.array(np.fromiter(found, np.uint64, len(batch)).view(np.int64))

    return docs.withColumn(name, fingerprint(F.col(text)))


def _bit_parts(mask: int, parts: int) -> list[int]:
    """Masks of ``parts`` near-equal runs of the bits set in ``mask``."""
    bits = [1 << i for i in range(BITS) if mask >> i & 1]
    return [sum(part.tolist()) for part in np.array_split(np.array(bits, object), parts)]


def _forest(prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected by distances of up to ``most_bits`` in a small group."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= most_bits
    fresh = np.ones(len(prints), bool)
    for start in range(len(prints)):
        todo = [start] if fresh[start] else []
        fresh[start] = False
        while todo:
            at = todo.pop()
            found = np.flatnonzero(near[at] & fresh)
            fresh[found] = False
            todo.extend(found.tolist())
            yield np.full(len(found), prints[at]), prints[found]


def spanning_links(prints: np.ndarray, most_bits: int,
                   group_limit: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links with the same components as all pairs of distinct fingerprints within ``most_bits``.

    Large groups are split again by the pigeonhole rule on the bits that still
    vary in them; a group in which no more than ``most_bits`` vary is a star.
    """
    if len(prints) < 2:
        return
    varying = int(np.bitwise_or.reduce(prints) ^ np.bitwise_and.reduce(prints))
    if varying.bit_count() <= most_bits:
        yield np.full(len(prints) - 1, prints[0]), prints[1:]
    elif len(prints) <= group_limit:
        yield from _forest(prints, most_bits)
    else:
        for part in _bit_parts(varying, most_bits + 1):
            keys = prints & np.uint64(part)
            order = np.argsort(keys, kind="stable")
            for group in np.split(prints[order], np.flatnonzero(np.diff(keys[order])) + 1):
                yield from spanning_links(group, most_bits, group_limit)


def near_links(prints: DataFrame, most_bits: int = 4, blocks: int = 7) -> DataFrame:
    """Pairs ``(a, b)`` that connect all distinct fingerprints within ``most_bits`` of each other.

    The 64 bits are cut into ``blocks`` blocks.  Two fingerprints that differ in
    ``most_bits`` bits agree in at least ``blocks - most_bits`` blocks, so they
    meet under a key made of some such choice of blocks.  The Hamming distance
    is verified within each key, and only a spanning forest leaves it, never
    all pairs.  A key holds distinct fingerprints only, at 8 bytes each.
    """
    parts = _bit_parts((1 << BITS) - 1, blocks)
    masks = [sum(chosen) for chosen in combinations(parts, blocks - most_bits)]
    signed = [int(np.uint64(m).astype(np.int64)) for m in masks]
    keyed = prints.select("print", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("choice", "mask")).select(
        "choice", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
    keyed = keyed.repartition("choice", "key").sortWithinPartitions("choice", "key", "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
            if left:
                if (left[0][:2, 0] == rows[:2, -1]).all():
                    left.append(rows)
                    continue
                rows = np.concatenate([*left, rows], axis=1)
            cuts = np.flatnonzero((np.diff(rows[:2], axis=1) != 0).any(axis=0)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield _links_of(rows[2, :last], cuts[:-1], most_bits)
            left = [rows[:, last:]]
        if left:
            yield _links_of(np.concatenate(left, axis=1)[2], np.array([], np.int64), most_bits)

    return keyed.mapInArrow(link, "a long, b long").distinct()


def _links_of(prints: np.ndarray, cuts: np.ndarray, most_bits: int) -> pa.RecordBatch:
    """Spanning links of consecutive groups that begin at 0 and at ``cuts``; pairs are checked all at once."""
    prints = prints.view(np.uint64)
    starts = np.concatenate(([0], cuts)).astype(np.int64)
    sizes = np.diff(np.append(starts, len(prints)))
    two = starts[sizes == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= most_bits]
    found = [(prints[two], prints[two + 1])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        found.extend(spanning_links(prints[start:start + size], most_bits))
    a, b = (np.concatenate([pair[i] for pair in found]).view(np.int64) for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          words_per_shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, text hash, fingerprint and ``component_id``.

    ``component_id`` is the least id reachable over links of up to ``most_bits``
    differing bits.  Null and empty texts have fingerprint 0 and are linked like
    any other.  A null id never is a component id unless its whole component has
    none.  Repeated rows give repeated results; other columns are ignored.
    """
    marked = with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                              "text", "fingerprint", words_per_shingle)
    marked = RoundTables(docs.sparkSession).keep(
        marked.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"))
    first = marked.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first_id"))
    links = near_links(first.select(F.col("node").alias("print")), most_bits)
    labels = connected_components(first, links)
    member = first.join(labels, "node")
    least = member.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = member.join(least, "label").select(F.col("node").alias("fingerprint"), "component_id")
    return marked.join(component, "fingerprint")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       words_per_shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that carry the least id of their near-duplicate group.

    All columns stay as they are.  Of rows repeated with the same id and text
    one stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text, words_per_shingle, most_bits)
    key = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    row = [unused_name(docs, "row_id"), unused_name(docs, "row_text")]
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        key("doc_id").alias(row[0]), F.col("text_hash").alias(row[1])).distinct()
    keyed = docs.withColumns(dict(zip(row, (key(doc_id), F.xxhash64(text)))))
    return keyed.join(kept, row, "left_semi").dropDuplicates(row).select(docs.columns)
