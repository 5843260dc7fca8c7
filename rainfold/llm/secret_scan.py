"""Find credentials in texts: fixed patterns, and a tagger for what they miss.

A linear-chain conditional random field tags every word as the begin or inside
of a secret or as outside.  It learns from the values that the patterns find,
by shape, neighbouring words and features of the whole text, and so also finds
values of that look beside names and notations that no pattern lists.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
"""Kinds of span in their order of precedence; the last is the tagger's."""

OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 10
TEMPLATES = 8
WINDOW = 8


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, kind as number, kind, end) of all pattern matches, leftmost and not overlapping within a kind.

    An assigned value needs six characters.
    """
    lower = text.lower()
    found = [[m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(n in lower for n in NAMES) else [],
             [m.span() for m in ACCESS.finditer(text)] if "AKIA" in text else [],
             [m.span() for m in HEX.finditer(text)]]
    return sorted((a, i, KINDS[i], b) for i, spans in enumerate(found) for a, b in spans)


def word_features(word: str) -> list[int]:
    """One feature bucket per template: length, character classes, shares, ends and the word itself."""
    bare = word.strip("\"'.,;:()[]{}<>")
    digits = 0 if bare.isalpha() else sum(map(str.isdigit, bare))
    upper = 0 if bare.islower() else sum(map(str.isupper, bare))
    n = max(1, len(bare))
    classes = (digits > 0) + 2 * (upper > 0) + 4 * (digits + upper < len(bare)) + 8 * (not bare.isalnum())
    values = (min(63, len(bare)), classes, 8 * digits // n, 8 * upper // n, 4 * len({*bare[:64]}) // min(n, 64),
              zlib.crc32((word[0] + word[-1]).encode("utf-8", "replace")), classes * 8 + min(7, len(bare) // 6),
              zlib.crc32(bare.lower().encode("utf-8", "replace")))
    return [template * BUCKETS + value % BUCKETS for template, value in enumerate(values)]


def text_features(text: str, words: int) -> tuple[int, int]:
    """Buckets of the text's mean word length and of its size."""
    return min(15, len(text) // max(1, words)), 16 + min(15, words.bit_length())


@dataclass
class Tagger:
    """Weights by feature and label; ``word`` has a block of labels each for the word itself and its neighbours."""

    word: np.ndarray
    text: np.ndarray
    change: np.ndarray
    most_words: int = 400_000

    def __post_init__(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1, 9), np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of each word as itself, as the one before and as the one after; kept for words seen again."""
        if len(self.places) > self.most_words:
            self.__post_init__()
        if fresh := [w for w in {*words} if w not in self.places]:
            at = len(self.places)
            self.places.update(zip(fresh, range(at, at + len(fresh))))
            if at + len(fresh) > len(self.scores):
                self.scores = np.resize(self.scores, (2 * (at + len(fresh)), 9))
            for part in range(0, len(fresh), 10_000):
                features = np.array([word_features(w) for w in fresh[part:part + 10_000]])
                self.scores[at + part:at + part + len(features)] = self.word[features].sum(axis=1)
        return self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def tags(self, text: str, words: list[str]) -> np.ndarray:
        """The best label sequence of a whole text.

        Where "outside" leads by more than any change of labels can win back,
        the word is outside in the best sequence; Viterbi decoding is left for
        the runs between such words.
        """
        scores = self.word_scores(words)
        label = scores[:, :3] + self.text[list(text_features(text, len(words)))].sum(axis=0)
        label[1:] += scores[:-1, 3:6]
        label[:-1] += scores[1:, 6:]
        open_ = label[:, 1:].max(axis=1) + 2 * np.ptp(self.change) >= label[:, OUTSIDE]
        tags = np.zeros(len(words), np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], open_, [0])).astype(np.int8)))
        for start, stop in edges.reshape(-1, 2).tolist():
            tags[start:stop] = viterbi(label[start:stop], self.change)
        return tags

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Character spans of the secrets found, without quotes and punctuation around them."""
        words = text.split()
        if not words or not (tags := self.tags(text, words)).any():
            return
        places = [m.span() for m in re.finditer(r"\S+", text)]
        for at in np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & (np.append(OUTSIDE, tags[:-1]) == OUTSIDE)).tolist():
            last = at
            while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                last += 1
            start, end = places[at][0], places[last][1]
            while start < end and text[start] in "\"'.,;:()[]{}<>":
                start += 1
            while start < end and text[end - 1] in "\"'.,;:()[]{}<>":
                end -= 1
            if start < end:
                yield start, end


def viterbi(label: np.ndarray, change: np.ndarray) -> list[int]:
    """Best labels of a run of words that stands between outside words or text ends."""
    best, back = label[0] + change[OUTSIDE], []
    for row in label[1:]:
        ways = best[:, None] + change
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + row
    tag = int((best + change[:, OUTSIDE]).argmax())
    tags = [tag]
    for step in reversed(back):
        tags.append(tag := int(step[tag]))
    return tags[::-1]


def _windows(text: str) -> Iterator[tuple[list[str], list[int], tuple[int, int]]]:
    """Words and labels around each pattern value of a text, and around one word far from any."""
    places = [m.span() for m in re.finditer(r"\S+", text)]
    if not places:
        return
    starts = np.array([a for a, _ in places])
    labels = np.zeros(len(places), np.int64)
    values = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for start, end in values + [(a, b) for a, kind, _, b in pattern_spans(text) if kind]:
        first, last = np.searchsorted(starts, start, "right") - 1, np.searchsorted(starts, end - 1, "right") - 1
        labels[first], labels[first + 1:last + 1] = BEGIN, INSIDE
    words = [text[a:b] for a, b in places]
    about = text_features(text, len(words))
    for centre in [*np.flatnonzero(labels == BEGIN)[:4].tolist(), zlib.crc32(text.encode("utf-8", "replace")) % len(words)]:
        span = slice(max(0, centre - WINDOW), centre + WINDOW + 1)
        yield words[span], labels[span].tolist(), about


def fit(texts: list[str], steps: int = 150, rate: float = 0.3, penalty: float = 1e-3) -> Tagger:
    """Maximum conditional likelihood of the pattern values' labels, by forward-backward sums and AdaGrad steps."""
    parts = [w for text in texts for w in _windows(text)]
    size, n = 2 * WINDOW + 1, len(parts)
    word = np.zeros((TEMPLATES * BUCKETS, 9))
    about, change = np.zeros((32, 3)), np.zeros((3, 3))
    if not n:
        word[:, OUTSIDE] = 1
        return Tagger(word.astype(np.float32), about.astype(np.float32), change.astype(np.float32))
    features, labels, there = np.zeros((n, size, TEMPLATES), np.int64), np.zeros((n, size), np.int64), np.zeros((n, size), bool)
    for row, (words, tags, _) in enumerate(parts):
        features[row, :len(words)] = [word_features(w) for w in words]
        labels[row, :len(words)], there[row, :len(words)] = tags, True
    whole = np.array([a for _, _, a in parts])
    weights = [word, about, change]
    squares = [np.full_like(w, 1e-6) for w in weights]
    truth = np.eye(3)[labels] * there[:, :, None]
    pairs = there[:, 1:, None, None] * truth[:, :-1, :, None] * truth[:, 1:, None, :]
    for _ in range(steps):
        scores = word[features].sum(axis=2) * there[:, :, None]
        label = scores[..., :3] + about[whole].sum(axis=1)[:, None]
        label[:, 1:] += scores[:, :-1, 3:6]
        label[:, :-1] += scores[:, 1:, 6:]
        label = np.where(there[:, :, None], label, 0)
        held = np.exp(label - label.max(axis=2, keepdims=True))
        step = np.where(there[:, 1:, None, None], np.exp(change), 1.0)
        ahead, behind = np.empty_like(held), np.ones_like(held)
        ahead[:, 0] = held[:, 0]
        for t in range(1, size):
            ahead[:, t] = np.einsum("na,nab->nb", ahead[:, t - 1], step[:, t - 1]) * held[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(size - 2, -1, -1):
            behind[:, t] = np.einsum("nab,nb->na", step[:, t], held[:, t + 1] * behind[:, t + 1])
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(axis=2, keepdims=True)
        both = ahead[:, :-1, :, None] * step * (held * behind)[:, 1:, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        error = (chance - truth) * there[:, :, None]
        by_place = np.concatenate([error, np.pad(error[:, 1:], ((0, 0), (0, 1), (0, 0))),
                                   np.pad(error[:, :-1], ((0, 0), (1, 0), (0, 0)))], axis=2).reshape(-1, 9)
        slope = np.zeros_like(word)
        for template in range(TEMPLATES):
            ids = features[:, :, template].ravel()
            for column in range(9):
                slope[:, column] += np.bincount(ids, by_place[:, column], len(word))
        rest = np.zeros_like(about)
        for column in range(2):
            np.add.at(rest, whole[:, column], error.sum(axis=1))
        slopes = [slope, rest, ((both - pairs) * there[:, 1:, None, None]).sum(axis=(0, 1))]
        for weight, gradient, square in zip(weights, slopes, squares):
            gradient = gradient / n + penalty * weight
            square += gradient ** 2
            weight -= rate * gradient / np.sqrt(square)
    return Tagger(*(w.astype(np.float32) for w in weights))


def train(docs: DataFrame, text: str = "text", most_rows: int = 1000, longest: int = 20_000) -> Tagger:
    """Fit on at most ``most_rows`` different texts that look as if a pattern matches and as many others.

    They are picked by a hash of the text among those of up to ``longest``
    characters, so reruns agree, and no other text leaves its task.
    """
    texts = docs.select(F.col(text).alias("text")).where(F.length("text").between(1, longest))
    likely = F.col("text").rlike(r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    hashes = texts.select(likely.alias("likely"), F.xxhash64("text").alias("hash")).distinct()
    first = F.row_number().over(Window.partitionBy("likely").orderBy("hash"))
    picked = [row["hash"] for row in hashes.withColumn("n", first).where(F.col("n") <= most_rows).collect()]
    chosen = texts.withColumn("hash", F.xxhash64("text")).where(F.col("hash").isin(picked)).groupBy("hash").agg(F.min("text").alias("text"))
    return fit(sorted(row["text"] for row in chosen.collect()))


def with_secrets(docs: DataFrame, tagger: Tagger, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add the array ``name`` of (kind, start, stop) in code points, by start and then kind (replaced if present).

    All pattern matches are in it, and of the tagger's spans those that overlap
    none of them.  Null texts hold no secrets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,stop:long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for value in texts:
                content = value.as_py() or ""
                spans = pattern_spans(content)
                spans += [(a, 3, KINDS[3], b) for a, b in shared.value.spans(content)
                          if not any(a < stop and start < b for start, _, _, stop in spans)]
                rows.append([{"kind": k, "start": a, "stop": b} for a, _, k, b in sorted(spans)])
            yield pa.array(rows, kind)

    return docs.withColumn(name, scan(F.col(text)))
