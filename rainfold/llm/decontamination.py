"""Benchmark decontamination: find and cut passages of benchmark items in training texts.

Documents are searched a shard at a time.  Each shard gets an FM-index over its
words, every benchmark window is counted by backward search, and the places of
those that occur are read from sampled suffix positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfold.llm.columns import unused_name
from rainfold.operators.graph import RoundTables

WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                   for c in range(256))
"""Lower-cases A-Z and blanks every ASCII byte but digits and letters; all other characters are word characters."""

HITS = "struct<n_words:long,items:array<string>,spans:array<struct<start:long,stop:long>>,kept:string>"
HITS_ARROW = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.string())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, by doubling the compared length."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    order, step = np.argsort(rank, kind="stable"), 1
    while len(rank) and rank[order[-1]] < len(rank) - 1:
        later = np.zeros(len(rank), np.int64)
        later[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 1) + later
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        step *= 2
    return order


class FMIndex:
    """Full-text index over integers: wavelet-tree ranks of the Burrows-Wheeler transform and sampled suffixes.

    ``symbols`` are below ``alphabet`` and end in a 0, which must not occur elsewhere.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, sample: int = 16) -> None:
        order = suffix_order(symbols)
        self.before = np.searchsorted(np.sort(symbols), np.arange(alphabet + 1))
        self.sampled = order % sample == 0
        self.sample_rank = np.concatenate(([0], np.cumsum(self.sampled)))
        self.positions = order[self.sampled]
        self.levels: list[tuple[int, np.ndarray, int]] = []
        column = symbols[order - 1]
        for level in reversed(range(alphabet.bit_length())):
            bits = column >> level & 1
            ones = np.concatenate(([0], np.cumsum(bits))).astype(np.int32)
            self.levels.append((level, ones, len(bits) - int(ones[-1])))
            column = np.concatenate((column[bits == 0], column[bits == 1]))

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for level, ones, zeros in self.levels:
            high = (symbol >> level & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            row = np.where(high, zeros + ones[row], row - ones[row])
        return row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The transform's symbol in each row."""
        found = np.zeros_like(row)
        for level, ones, zeros in self.levels:
            high = ones[row + 1] > ones[row]
            found |= high.astype(row.dtype) << level
            row = np.where(high, zeros + ones[row], row - ones[row])
        return found

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of the suffixes that begin with each phrase; phrases are right-aligned rows."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.before[-1], np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (high > low))
            symbol = phrases[live, -back]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix: walk back to the nearest sampled one."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[row])):
            at = row[walking]
            symbol = self.symbol(at)
            row[walking] = self.before[symbol] + self.rank(symbol, at)
            steps[walking] += 1
        return self.positions[self.sample_rank[row]] + steps


class Phrases:
    """The distinct windows of some benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.words: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 2) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                holders.setdefault(tuple(ids[at:at + window]), set()).add(item)
        self.items = list(holders.values())
        self.lengths = np.array([len(p) for p in holders], np.int64)
        self.table = np.zeros((len(holders), window), np.int64)
        for row, phrase in zip(self.table, holders):
            row[window - len(phrase):] = phrase

    def find(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list[str], np.ndarray]]:
        """For each text its word count, the items with a window in it and the merged (start, stop) word spans.

        Only runs of words that items use, as long as the shortest window, can
        hold one, so only these enter the index; 1 parts them.
        """
        known, shortest = self.words.get, int(min(self.lengths, default=1))
        counts, parts, places, owners = [], [], [], []
        for owner, text in enumerate(texts):
            ids = np.array([known(w, 1) for w in words_of(text)], np.int64)
            counts.append(len(ids))
            runs = np.flatnonzero(np.diff(np.concatenate(([0], ids > 1, [0])))).reshape(-1, 2)
            for start, stop in runs[runs[:, 1] - runs[:, 0] >= shortest]:
                parts.append(np.append(ids[start:stop], 1))
                places.append(np.arange(start, stop + 1))
                owners.append(np.full(stop + 1 - start, owner))
        items: list[set[str]] = [set() for _ in counts]
        spans = [np.empty((0, 2), np.int64)] * len(counts)
        if parts:
            place, owner = np.concatenate(places), np.concatenate(owners)
            index = FMIndex(np.append(np.concatenate(parts), 0), len(self.words) + 2)
            low, high = index.search(self.table, self.lengths)
            phrase = np.repeat(np.arange(len(low)), high - low)
            at = index.locate(np.arange(len(phrase)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low))
            for doc, held in np.unique(np.stack((owner[at], phrase)), axis=1).T.tolist():
                items[doc] |= self.items[held]
            order = np.argsort(owner[at], kind="stable")
            docs, starts = np.unique(owner[at][order], return_index=True)
            found = np.stack((place[at], place[at] + self.lengths[phrase]), axis=1)[order]
            for doc, group in zip(docs.tolist(), np.split(found, starts[1:])):
                spans[doc] = merge_spans(group)
        yield from zip(counts, map(sorted, items), spans)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted disjoint (start, stop) rows that cover the same places; touching spans become one."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    return np.stack((spans[first, 0], reach[np.append(np.flatnonzero(first)[1:] - 1, len(spans) - 1)]), axis=1)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10, name: str = "contamination",
                       block_bytes: int = 32_000_000) -> DataFrame:
    """Add the struct ``name``: word count, items found, merged word spans and, if there are any, the text left without them.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window, and one without words none.  Null texts have no words.  A
    null item id is reported as ``null``; an id repeated in the benchmark counts
    once.  An existing column ``name`` is replaced.

    Items reach the tasks in blocks of about ``block_bytes`` of text, each
    broadcast on its own.  What a block found is written before the next one is
    sent, so a benchmark of any size is searched whole in bounded memory.
    Documents are never shuffled.
    """
    content = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"),
                               F.coalesce(F.col(item_text), F.lit("")).alias("content"))
    size = content.agg(F.coalesce(F.sum(F.octet_length("content")), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    found, tables = docs.withColumn(name, F.lit(None).cast(HITS)), RoundTables(docs.sparkSession)
    for block in range(blocks):
        mine = content.where(F.pmod(F.xxhash64("item", "content"), F.lit(blocks)) == block)
        phrases = Phrases([tuple(row) for row in mine.toLocalIterator()], window)
        sent = docs.sparkSession.sparkContext.broadcast(phrases)
        found = found.withColumn(name, _searcher(sent)(F.col(text), F.col(name)))
        if blocks > 1:
            found = tables.keep(found)
            sent.destroy()
    return found


def _searcher(phrases: Broadcast):
    @F.arrow_udf(HITS)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            rows = []
            for text, (words, items, spans), before in zip(texts, phrases.value.find(t.as_py() for t in texts), earlier):
                if before := before.as_py():
                    items = sorted({*items, *before["items"]})
                    old = np.array([(s["start"], s["stop"]) for s in before["spans"]], np.int64).reshape(-1, 2)
                    spans = merge_spans(np.concatenate((old, spans)))
                rows.append({"n_words": words, "items": items,
                             "spans": [{"start": a, "stop": b} for a, b in spans.tolist()],
                             "kept": cut_words(text.as_py(), spans.tolist()) if len(spans) else None})
            yield pa.array(rows, HITS_ARROW)

    return search.asNondeterministic()  # else a filter on the result would search every text twice


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of each (start, stop) span and what stands between them."""
    octets = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^ ]+", octets.translate(WORD_BYTES))]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(octets[at:words[start][0]])
        at = words[stop - 1][1]
    return b"".join([*kept, octets[at:]]).decode("utf-8", "surrogatepass")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every benchmark passage cut from ``text``; documents that held nothing else go.

    Clean documents stay as they are, empty ones included.  ``options`` are
    those of :func:`mark_contamination`.
    """
    found = unused_name(docs, "found")
    marked = mark_contamination(docs, benchmark, text, name=found, **options)
    words = F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    left = marked.where((words == 0) | (words < F.col(f"{found}.n_words")))
    return left.withColumn(text, F.coalesce(f"{found}.kept", text)).select(docs.columns)
