"""Toxicity score of a text from its character n-grams.

A logistic model over the presence of n-grams, each scaled by its naive Bayes
log-count ratio between toxic and other texts, so that rare but telling
n-grams count from a few labelled texts on.

It judges windows of one size, as n-grams that stand in a long text by chance
would add up over the whole.  The worst window decides.  More windows also make
a bad one by chance more likely, so the evidence asked of it grows with the
square root of their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfold.llm.columns import unused_name

LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 20
PRIME = np.uint64(0x9E3779B97F4A7C15)
CHARS_AT_ONCE = 1 << 20
STEP = 1 << 11
"""Windows start so many characters apart and are twice as long, so each shorter passage is whole in one of them."""


def ngram_buckets(text: str | None) -> Iterator[list[np.ndarray]]:
    """Hash buckets of the n-grams of each length by start, in parts; letters in lower case, one space at either end."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    for at in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[at:at + CHARS_AT_ONCE + LENGTHS[-1] - 1]
        hashed, found = part * PRIME, []
        for length in range(2, LENGTHS[-1] + 1):
            hashed = (hashed[:-1] ^ hashed[:-1] >> np.uint64(29)) * PRIME + part[length - 1:]
            if length in LENGTHS:
                found.append((hashed * PRIME >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[:CHARS_AT_ONCE])
        yield found


def windows(text: str | None, feature: np.ndarray, features: int) -> Iterator[np.ndarray]:
    """Which of the ``features`` n-grams each window of the text has, one row a window, in parts."""
    last = np.zeros((0, features), bool)
    for part in ngram_buckets(text):
        steps = np.zeros((max(1, -(-max(map(len, part)) // STEP)), features + 1), bool)
        for buckets in part:
            place = feature[buckets]
            at = np.flatnonzero(place < features)
            steps[at // STEP, place[at]] = True
        steps = np.concatenate((last, steps[:, :-1]))
        if len(steps) > 1:
            yield steps[:-1] | steps[1:]
        elif not len(last):
            yield steps
        last = steps[-1:]


@dataclass
class Model:
    """``feature[bucket]`` is the n-gram's place in ``weights``, or their number for an n-gram without weight."""

    feature: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        parts = [found @ self.weights for found in windows(text, self.feature, len(self.weights))]
        evidence = max(float(part.max()) for part in parts) - np.log(sum(map(len, parts))) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + evidence, -500, 500))))


def fit(texts: list[str | None], toxic: np.ndarray, toxic_share: float, features: int = 2000, penalty: float = 1.0,
        steps: int = 200) -> Model:
    """Fit on labelled texts; ``toxic_share`` is the share of toxic texts where the model will be used.

    A label does not say where in a text the toxic passage is, so each text is
    learnt from the window of the highest sum of ratios.
    """
    totals = np.bincount(toxic, minlength=2)
    if not totals.all():
        odds = (toxic_share + 1e-6) / (1 - toxic_share + 1e-6)
        return Model(np.zeros(1 << BUCKET_BITS, np.int32), np.zeros(1), float(np.log(odds)))
    counts, pieces = np.zeros((2, 1 << BUCKET_BITS)), np.zeros((2, 1))
    for text, side in zip(texts, toxic):
        for part in ngram_buckets(text):
            for at in range(0, max(1, len(part[0])), 2 * STEP):
                counts[side, np.unique(np.concatenate([buckets[at:at + 2 * STEP] for buckets in part]))] += 1
                pieces[side] += 1
    share = (counts + 1) / (pieces + 2)
    ratio = np.log(share[1] / share[0])
    evidence = np.where(counts.sum(axis=0) >= 2, np.abs(share[1] - share[0]) * np.abs(ratio), 0)
    chosen = np.argsort(-evidence, kind="stable")[:features]
    feature = np.full(1 << BUCKET_BITS, features, np.int32)
    feature[chosen] = np.arange(features)
    x = np.ones((len(texts), features + 1), np.float32)
    for row, text in zip(x, texts):  # n-grams are read twice, as holding them takes far more than the texts
        found = np.concatenate([*windows(text, feature, features)])
        row[:-1] = found[(found @ ratio[chosen]).argmax()] * ratio[chosen]
    weight = np.where(toxic == 1, toxic_share / max(totals[1], 1), (1 - toxic_share) / max(totals[0], 1)) * len(texts)
    ridge = np.append(np.full(features, penalty), 0).astype(np.float32)
    direction = np.ones(features + 1, np.float32)
    for _ in range(20):
        direction = x.T @ (weight * (x @ direction)).astype(np.float32)
        top = float(np.linalg.norm(direction))
        direction /= max(top, 1e-12)
    step = 1 / (0.3 * top + penalty)
    theta = ahead = np.zeros(features + 1, np.float32)
    for turn in range(steps):
        error = (weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - toxic)).astype(np.float32)
        new = ahead - np.float32(step) * (x.T @ error + ridge * ahead)
        theta, ahead = new, new + np.float32(turn / (turn + 3)) * (new - theta)
    return Model(feature, theta[:-1] * ratio[chosen], float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, doc_id: str = "doc_id",
          text: str = "text", toxic: str = "toxic", most_rows: int = 4000, longest: int = 20_000) -> Model:
    """Fit on a bounded sample of the labelled documents.

    ``learn_from`` is a condition on ``labels``.  Of each class at most
    ``most_rows`` documents are used, picked by a hash of their id, and of these
    the texts of up to ``longest`` characters.  Rows without id or label are
    left out.  Without examples of both classes the model scores every text by
    the share of toxic labels.
    """
    rows = labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isin(0, 1))
    rows = (rows if learn_from is None else rows.where(learn_from)).select(
        F.col(doc_id).alias("_id"), F.col(toxic).cast("int").alias("_toxic"))
    share = rows.agg(F.avg("_toxic")).first()[0] or 0.0
    picked = [rows.where(F.col("_toxic") == side).orderBy(F.xxhash64("_id"), "_id").limit(most_rows) for side in (0, 1)]
    sample = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where(
        F.coalesce(F.length("_text"), F.lit(0)) <= longest).join(
        F.broadcast(picked[0].unionByName(picked[1])), "_id").orderBy("_id", "_text").select("_text", "_toxic").toArrow()
    return fit(sample["_text"].to_pylist(), sample["_toxic"].to_numpy(), share)


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the score of every whole text, 0 to 1, as column ``name`` (replaced if present); a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(name, score(F.col(text)))


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    score = unused_name(docs, "toxicity")
    return with_toxicity(docs, model, text, score).where(F.col(score) < threshold).select(docs.columns)
