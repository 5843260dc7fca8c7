"""Collocations of two to four words, counted on a weighted de Bruijn graph.

Nodes are runs of three words and edges the runs of four that join them, with
their number of occurrences as weight.  Only the longest run that starts at each
word is counted: four words, or fewer where a piece of text ends.  All shorter
phrases follow from that, as a phrase occurs as often as edges leave it and
pieces end in it.

Edges that always follow each other are compacted into paths, so long repeated
passages are one row when phrases inside longer ones are looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfold.operators.graph import RoundTables, connected_components

PIECE_ENDS = b".,;:!?\n\v\f\r"
LONGEST = 4
OCTETS_AT_ONCE = 1 << 22
RUNS_AT_ONCE = 1 << 19
WORDS_AT_ONCE = 1 << 21
"""Numbers of two words must fit 64 bits side by side, with room to spare."""


def _ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_inverse=True)


def longest_runs(words: list[bytes], until: int) -> tuple[pa.Array, np.ndarray]:
    """Distinct longest runs from the first ``until`` words on, in order, and how often each occurs.

    ``words`` has ``b"."`` between pieces.  Numbers follow the order of the words,
    0 standing for none.
    """
    coded = pa.array(words, pa.binary()).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    known = coded.dictionary.take(order)
    number = np.empty(len(known) + 1, np.int64)
    number[order.to_numpy()] = np.arange(1, len(known) + 1)
    ids = np.zeros(len(words) + LONGEST, np.int64)
    ids[:len(words)] = number[coded.indices.to_numpy()]
    end = pc.index(known, pa.scalar(b".", pa.binary())).as_py()
    ids[ids == end + 1] = 0
    run = [ids[:until]]
    for ahead in range(1, LONGEST):
        run.append(np.where(run[-1] > 0, ids[ahead:until + ahead], 0))
    run = [part[run[0] > 0] for part in run]
    size = len(known) + 1
    first, first_at = _ranks(run[0] * size + run[1])
    last, last_at = _ranks(run[2] * size + run[3])
    both, counts = np.unique(first_at * max(len(last), 1) + last_at, return_counts=True)
    one, two = first[both // max(len(last), 1)], last[both % max(len(last), 1)]
    parts = [known.take(pa.array(part - 1, mask=part == 0)) for part in (one // size, one % size, two // size, two % size)]
    return pc.binary_join_element_wise(*parts, b" ", null_handling="skip").cast(pa.string()), counts


def run_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``run`` and ``n`` of the longest runs of words in the texts, summed up within parts of each task."""
    table = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary()).to_pylist()
                parts = np.cumsum([len(text) for text in texts]) // OCTETS_AT_ONCE
                for _, part in groupby(zip(parts, texts), key=lambda pair: pair[0]):
                    words = b".".join([text for _, text in part]).lower().translate(table).replace(b".", b" . ").split()
                    for start in range(0, len(words), WORDS_AT_ONCE - LONGEST):
                        runs, counts = longest_runs([*words[start:start + WORDS_AT_ONCE], b"."],
                                                    min(WORDS_AT_ONCE - LONGEST, len(words) - start))
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(runs)), runs, pa.array(counts, pa.int64())], ["lang", "run", "n"])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "lang string, run string, n long")


def first_words(words: int, phrase: str = "phrase") -> Column:
    return F.substring_index(phrase, " ", words)


def flows(rows: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of all words and phrases that the runs of one language begin with.

    A phrase gets what flows through it: the edges that leave it and the runs
    that end with it.  ``whole`` marks runs whose first two words have all their
    runs here; other phrases are not measured against ``least`` yet.
    """
    words = pc.split_pattern(rows["run"].combine_chunks(), " ")
    coded = words.flatten().dictionary_encode()
    sizes = pc.list_value_length(words).to_numpy()
    ids = np.zeros((len(rows), LONGEST), np.int64)
    ids[np.arange(LONGEST) < sizes[:, None]] = coded.indices.to_numpy() + 1
    size = len(coded.dictionary) + 1
    first, last = ids[:, 0] * size + ids[:, 1], ids[:, 2] * size + ids[:, 3]
    order = np.lexsort((last, first))
    ids, first, last = ids[order], first[order], last[order]
    n, whole = rows["n"].to_numpy()[order], rows["whole"].to_numpy()[order]
    new = np.ones(len(rows), bool)
    for length, keys in enumerate([(ids[:, 0],), (first,), (first, ids[:, 2]), (first, last)], 1):
        new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
        at = np.flatnonzero(new)
        total = np.add.reduceat(n, at)
        kept = (ids[at, length - 1] > 0) & ((length == 1) | ~whole[at] | (total >= least))
        parts = [coded.dictionary.take(pa.array(ids[at[kept], word] - 1)) for word in range(length)]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(rows["lang"][0], int(kept.sum())), pa.repeat(pa.scalar(length, pa.int32()), int(kept.sum())),
             pc.binary_join_element_wise(*parts, " "), pa.array(total[kept])], ["lang", "words", "phrase", "a"])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``a``: occurrences of every word, and of phrases that have ``least`` or more.

    Runs that begin with the same two words meet in one partition and follow
    each other there, so tasks read them in parts of bounded size.  Only what is
    frequent, words, and phrases at the edge of a part are summed up again.
    """
    pair = F.xxhash64("lang", first_words(2, "run"))
    dealt = run_counts(docs).repartition(pair).withColumn("pair", pair).sortWithinPartitions("pair")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) >= RUNS_AT_ONCE):
                rows, held = pa.Table.from_batches(held), []
                pairs = rows["pair"].to_numpy()
                rows = rows.append_column("whole", pa.array((pairs != pairs[0]) & (pairs != pairs[-1])))
                for lang in pc.unique(rows["lang"]):
                    yield from flows(rows.filter(pc.equal(rows["lang"], lang)), least)

    return dealt.mapInArrow(count, "lang string, words int, phrase string, a long").groupBy(
        "lang", "words", "phrase").agg(F.sum("a").alias("a")).where((F.col("words") == 1) | (F.col("a") >= least))


def paths(counts: DataFrame) -> DataFrame:
    """Frequent edges joined to ``path`` wherever each is always followed by the next: ``lang``, ``path`` and ``a``.

    Two edges are joined if the node between them occurs just as often as both.
    A chain is no longer than a text.  One that ends in its own first node may start at any of its edges.
    """
    last = F.substring_index("phrase", " ", 1 - LONGEST)
    edges = counts.where(F.col("words") == LONGEST).select("lang", "phrase", "a")
    nodes = counts.where(F.col("words") == LONGEST - 1).select("lang", F.col("phrase").alias("between"), "a")
    name = F.concat_ws(" ", "lang", "phrase")
    before = edges.select("lang", last.alias("between"), "a", name.alias("a_edge"))
    after = edges.select("lang", first_words(LONGEST - 1).alias("between"), "a", name.alias("b_edge"))
    joined = before.join(nodes, ["lang", "between", "a"]).join(after, ["lang", "between", "a"]).select(
        F.col("a_edge").alias("a"), F.col("b_edge").alias("b"))
    whole = connected_components(edges.select(name.alias("node")), joined)

    def walk(edges: pa.Table) -> pa.Table:
        follows = {}
        for phrase in edges["phrase"].to_pylist():
            start, _, word = phrase.rpartition(" ")
            follows[start] = word
        ends = {f"{start} {word}".partition(" ")[2] for start, word in follows.items()}
        at = next((start for start in follows if start not in ends), next(iter(follows)))
        path = [at]
        while at in follows:
            path.append(follows.pop(at))
            at = f"{at} {path[-1]}".partition(" ")[2]
        return pa.table({"lang": edges["lang"][:1], "path": [" ".join(path)], "a": edges["a"][:1]})

    return edges.withColumn("node", name).join(whole, "node").groupBy("label").applyInArrow(
        walk, "lang string, path string, a long")


def inner_phrases(counts: DataFrame) -> DataFrame:
    """The most frequent longer phrase around each shorter one: ``lang``, ``phrase`` and ``around``."""
    frequent = counts.where(F.col("words") == LONGEST - 1).select("lang", F.col("phrase").alias("path"), "a")
    whole = paths(counts).unionByName(frequent).withColumn("word", F.split("path", " "))
    windows = lambda words: F.transform(F.sequence(F.lit(1), F.size("word") - (words - 1)),
                                        lambda at: F.array_join(F.slice("word", at, words), " "))
    inner = [F.when(F.size("word") > words, windows(words)).otherwise(F.array()) for words in range(2, LONGEST)]
    return whole.select("lang", F.explode(F.concat(*inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("around"))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts (``text``, null: empty) are lower-cased (A-Z), cut into pieces at
    ``.,;:!?`` and line ends, and pieces into words at spaces and tabs.  ``a`` is
    how often a phrase of two to four words occurs, ``l`` and ``r`` how often its
    two parts do, ``n`` how many words the language (``lang``, null: ``und``)
    has.  The score is ``2000000 a / (l + r)``, rounded down, at the cut that
    makes it least; the first of equal cuts counts.  Phrases that occur less than
    ``least`` times are left out, and those with a longer one around them that
    occurs at least 80 % as often.  Ties go to the more frequent phrase, then by
    its bytes.  Repeated rows count again; other columns are ignored.
    """
    counts = RoundTables(docs.sparkSession).keep(phrase_counts(docs, least))
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    around = inner_phrases(counts)
    alone = counts.where("words > 1").join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (exact("around") * 100 < exact("a") * 80))
    cut = alone.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    cut = cut.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                           "right": F.expr("substring_index(phrase, ' ', k - words)")})
    part = lambda name, n: counts.where(F.col("a") >= least).select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)"))
    least_cut = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least_cut.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
