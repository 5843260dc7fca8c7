"""Token ids as flat binary files.

A data set is a folder with one group of files a partition, in ascending
document order:

* ``*.bin``: all token ids, unsigned 16-bit (32-bit for larger vocabularies);
* ``*.idx``: unsigned 64-bit start of each document in the file, then its end;
* ``*.doc``: signed 64-bit document ids, the least value standing for null.

``parts`` (Parquet) lists the groups.  The first token of a group within the
whole set is the sum of the groups before it.  All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rainfold.llm import files

NO_ID = -(1 << 63)
PARTS = "part int, name string, width int, documents long, tokens long"


WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
"""How tokenizers that keep words apart split a text: never across white space, or letters and a mark."""


def keeps_words_apart(tokenizer: str) -> bool:
    """Whether a tokenizer ignores case and splits texts by ``WORDS``, so that a text's ids are those of its words in turn."""
    settings = json.loads(tokenizer)
    normalizer, splitter = settings.get("normalizer") or {}, settings.get("pre_tokenizer") or {}
    first = (splitter.get("pretokenizers") or [splitter])[0]
    return ([step["type"] for step in normalizer.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and first.get("pattern") == {"Regex": WORDS} and first.get("behavior") == "Removed" and first.get("invert") is True
            and not any(token["lstrip"] or token["rstrip"] or token["normalized"] or " " in token["content"]
                        for token in settings.get("added_tokens", [])))


class WordEncoder:
    """Encodes texts through a table of the ids of words seen before, or whole if the tokenizer may join words."""

    def __init__(self, tokenizer: str, most_words: int = 600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most_words = Tokenizer.from_str(tokenizer), most_words
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = keeps_words_apart(tokenizer)
        self.known: dict[str, bytes] = {}
        suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.encode_each([text])[0]
        words = text.replace("\n", " ").split(" ")
        if fresh := {*words}.difference(self.known):
            if len(self.known) > self.most_words:
                self.known, fresh = {}, {*words}
            self.learn(fresh)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: set[str]) -> None:
        parts = [self.parts(w) for w in words]
        new = {p for pair in parts for p in pair}.difference(self.known)
        letters = [p for p in new if p.isalpha()]
        others = [p for p in new if not p.isalpha()]
        self.known.update(zip(letters, self.encode_joined(letters)))
        self.known.update(zip(others, self.encode_each(others)))
        self.known.update((w, self.known[stem] + self.known[mark]) for w, (stem, mark) in zip(words, parts))

    def encode_each(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}").tobytes() for e in found]

    def encode_joined(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, encoded as one text, which costs far less, and cut where a token closes a word."""
        octets = self.encode_each([" ".join(words)])[0]
        ends = np.flatnonzero(self.closes_word[np.frombuffer(octets, f"<u{self.width}")]) + 1
        if len(ends) != len(words):
            return self.encode_each(words)
        edges = [0, *(ends * self.width).tolist()]
        return [octets[a:b] for a, b in zip(edges, edges[1:])]

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """A word of letters, in lower case if plain, and the marks after it; other words whole."""
        stem = word.rstrip(punctuation)
        if not stem.isalpha() or "İ" in stem:  # its lower case ends in a mark, which joins those after it
            return word, ""
        return stem.lower() if stem.isascii() else stem, word[len(stem):]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task with the words it knows."""
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, to ``folder``.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file.  Null texts are
    empty: they hold the end id alone.  Null document ids come first, repeated
    ones stay.  Other columns are ignored.  A task that runs again writes new
    files; only those that ``parts`` names count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(shared.value), TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        reach = n = 0
        with files.create(f"{folder}/{name}.bin") as ids, files.create(f"{folder}/{name}.idx") as index, \
                files.create(f"{folder}/{name}.doc") as owners:
            index.write(np.array([0], "<u8"))
            for batch in batches:
                lengths = []
                for value in batch.column("text"):
                    octets = encoder.encode(value.as_py()) + end
                    ids.write(octets)
                    lengths.append(len(octets) // encoder.width)
                ends = reach + np.cumsum(lengths, dtype=np.int64)
                index.write(ends.astype("<u8"))
                owners.write(batch.column("doc_id").to_numpy().astype("<i8"))
                reach, n = int(ends[-1]), n + len(lengths)
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "width": encoder.width, "documents": n,
                                           "tokens": reach}], pa.schema([("part", pa.int32()), ("name", pa.string()),
                                           ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, PARTS).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts").where("documents > 0")
    based = parts.withColumn("base", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, index, owners = (
                np.frombuffer(files.map_file(f"{folder}/{row['name']}.{kind}").read_buffer(), dtype)
                for kind, dtype in (("bin", f"<u{row['width']}"), ("idx", "<u8"), ("doc", "<i8")))
            for at in range(0, len(owners), 1000):
                doc, edge = owners[at:at + 1000], index[at:at + 1001].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc, mask=doc == NO_ID), pa.array(edge[:-1] + row["base"]), pa.array(np.diff(edge)),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(edge, edge[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return based.repartition(max(1, parts.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
