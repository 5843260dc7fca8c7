"""Mix sources to target weights by a low-discrepancy schedule of equal-word blocks.

The documents of each source are shuffled and cut into blocks of about equal
word counts.  Golden-ratio points, mapped through the sources' cumulative
shares, say which source fills each slot of the mix, and the n-th slot of a
source takes its n-th block, starting over when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfold.operators.graph import RoundTables

GOLDEN = (5 ** 0.5 - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10
RUN = 1 << 16


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``source_key`` and ``source_size``.

    Sources share all words by weight; weights repeat over the sources in code
    point order.  No target exceeds ``most_repeats`` times its source, and what
    is over goes to the others by weight.  With sources in order of the level at
    which they reach that limit, the common level is the largest one that any
    of them sees, so no rounds are needed.
    """
    ordered = totals.withColumn("_turn", F.row_number().over(Window.orderBy("source_key")) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_turn") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_key")
    everything = Window.partitionBy()
    return (ordered.withColumns({"_weight": weight, "_limit": limit})
            .withColumn("_level", (F.sum("source_size").over(everything) - F.sum("_limit").over(
                by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("_limit"))
                / F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
            .drop("_turn", "_weight", "_limit", "_level"))


def _numbered(rows: DataFrame, count: str, name: str) -> DataFrame:
    """Each row once for every number from 0 to below its ``count``, made in bounded runs."""
    runs = rows.withColumn("_run", F.explode(F.expr(f"sequence(0L, ({count} - 1) div {RUN})"))).repartition("source_key", "_run")
    first = F.col("_run") * RUN
    return runs.where(F.col(count) > 0).withColumn(name, F.explode(
        F.sequence(first, F.least(first + (RUN - 1), F.col(count) - 1)))).drop("_run")


def slot_schedule(sources: DataFrame) -> DataFrame:
    """``source_key``, ``slot_rank`` and ``position`` of every slot of the mix.

    ``sources`` has ``source_key``, ``first_cell`` (its cumulative share, in
    slots) and ``slots``.  Point i falls into cell floor(frac(i * golden) *
    all slots), and the cell's source gets slot i.  A source that the points
    leave a few slots short gets the rest at the end; surplus slots stay unused.
    """
    everything = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    cells = _numbered(sources, "slots", "_cell").select(
        "source_key", "slots", (F.col("first_cell") + F.col("_cell")).alias("_cell"))
    points = sources.sparkSession.range(everything).select(
        F.col("id").alias("position"),
        F.least(F.floor((F.col("id") * GOLDEN) % 1.0 * everything), F.lit(everything - 1)).alias("_cell"))
    run = F.floor(F.col("position") / RUN)
    dealt = points.join(cells, "_cell").select("source_key", "slots", "position", run.alias("_run"))
    before = dealt.groupBy("source_key", "_run").agg(F.count("*").alias("_n")).select(
        "source_key", "_run", (F.sum("_n").over(Window.partitionBy("source_key").orderBy("_run")) - F.col("_n"))
        .alias("_before"))
    within = F.row_number().over(Window.partitionBy("source_key", "_run").orderBy("position")) - 1
    ranked = (dealt.withColumn("_within", within).join(before, ["source_key", "_run"])
              .select("source_key", (F.col("_before") + F.col("_within")).alias("slot_rank"), "position", "slots"))
    got = ranked.groupBy("source_key").agg(F.count("*").alias("_got"))
    short = (sources.join(got, "source_key", "left").where(F.col("slots") > F.coalesce("_got", F.lit(0)))
             .withColumn("slot_rank", F.explode(F.sequence(F.coalesce("_got", F.lit(0)), F.col("slots") - 1)))
             .select("source_key", "slot_rank", (F.lit(everything) + F.col("first_cell")).alias("position")))
    return ranked.where(F.col("slot_rank") < F.col("slots")).drop("slots").unionByName(short)


def mix(docs: DataFrame, order_by: tuple[str, ...] = ("doc_id", "text"), text: str = "text", source: str = "source",
        weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, block_words: int = 1024) -> DataFrame:
    """One row for every time that the mix takes a document, and one for each document never taken.

    Columns: ``row`` (the document's own columns), ``row_id`` (tells documents
    apart, repeated rows too), ``size``, ``source_size``, ``target``,
    ``position`` in the mix (null: not taken) and ``words``.  The document that
    straddles its source's target is taken in part: its first ``words`` words.
    A null source is a source of its own, last in order; null and empty texts
    have no words and are never taken.  The shuffle depends on a hash of
    ``order_by`` alone, so reruns agree.
    """
    shuffled = F.xxhash64(*order_by)
    sized = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("a"), F.col(source)), F.lit("b")).alias("source_key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        shuffled.alias("_order"), F.shiftrightunsigned(shuffled, 64 - BUCKET_BITS).alias("_bucket"))
    buckets = RoundTables(docs.sparkSession).keep(sized.groupBy("source_key", "_bucket").agg(F.sum("size").alias("_words")))
    totals = buckets.groupBy("source_key").agg(F.sum("_words").alias("source_size"))
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    slots = F.when(F.col("source_size") > 0, F.ceil(F.floor("target") * F.col("blocks") / F.col("source_size"))).otherwise(0)
    sources = source_targets(totals, weights, most_repeats).withColumn("blocks", blocks).withColumn("slots", slots)
    sources = RoundTables(docs.sparkSession).keep(sources.withColumn(
        "first_cell", F.sum("slots").over(Window.orderBy("source_key")) - F.col("slots")))
    begins = buckets.withColumn("_before", F.sum("_words").over(
        Window.partitionBy("source_key").orderBy("_bucket")) - F.col("_words")).drop("_words")

    place = Window.partitionBy("source_key", "_bucket").orderBy("_order")
    placed = (sized.withColumns({"_n": F.row_number().over(place), "_reach": F.sum("size").over(
                  place.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
              .join(begins.join(sources, "source_key"), ["source_key", "_bucket"])
              .withColumn("_begin", F.col("_before") + F.col("_reach") - F.col("size")))
    block = F.when(F.col("size") > 0, F.floor(F.col("_begin") * F.col("blocks") / F.col("source_size"))).otherwise(-F.col("_n"))
    placed = placed.withColumn("_block", block)
    turns = slot_schedule(sources.select("source_key", "first_cell", "slots")).join(
        sources.select("source_key", "blocks"), "source_key").select(
        "source_key", (F.col("slot_rank") % F.col("blocks")).alias("_block"),
        F.floor(F.col("slot_rank") / F.col("blocks")).alias("_turn"), "position")
    left = F.floor("target").cast("long") - F.col("_turn") * F.col("source_size") - F.col("_begin")
    words = F.when(F.col("position").isNotNull(), F.greatest(F.least(F.col("size"), left), F.lit(0)))
    return placed.join(turns, ["source_key", "_block"], "left").select(
        "row", F.struct("source_key", "_bucket", "_n").alias("row_id"), "size", "source_size", "target",
        F.when(words > 0, F.col("position")).alias("position"), F.coalesce(words, F.lit(0)).alias("words"))


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix as whole documents, each as often as it is taken.

    The document at its source's target is taken if that ends nearer to the
    target than leaving it out.  ``options`` are those of :func:`mix`.
    """
    taken = mix(docs, text=text, **options).where((F.col("words") > 0) & (F.col("words") * 2 >= F.col("size")))
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns])
