"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents, in a shuffled order, into one common
stream.  A document's virtual finish time is the number of words its source
has sent up to its end, divided by the source's target.  Sorting all documents
by that time interleaves the sources in proportion to their targets.  The
stream is cut where its words reach the total budget.  A source whose target
exceeds its size starts over, up to a limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from teleflow.llm.common import (
    GAP_CHARACTERS,
    WORD_GAP,
    documents,
    running_total,
    stage_table,
    word_count,
    works_on,
)

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size`` and its ``target`` number of words.

    Sources in code point order (null last) take ``weights`` in turn and share
    the total size by weight.  A target stops at ``max_repeats`` times the
    source's size; what it leaves goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name)
    table = totals.withColumns({"_rank": turn, "_limit": F.col("source_size") * max_repeats}).withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") - 1) % len(weights) + 1)
    )
    # Sources reach their limits in order of limit per weight.  "_level" is what
    # a unit of weight gets if exactly the sources before this one are full.
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    table = table.withColumn("_level", left / F.sum("_weight").over(rest))
    table = table.withColumn("_full", F.col("_limit") <= F.col("_weight") * F.col("_level"))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    target = F.when(F.col("_full"), F.col("_limit").cast("double")).otherwise(F.col("_weight") * level)
    return table.select(
        F.col("source").alias("_source"), F.col("_rank").cast("long"), "source_size", target.alias("target")
    )


def _packets(max_repeats: int) -> Column:
    """What a document sends: an array with a packet for each copy.

    Every source has sent its target at virtual time 1.  A copy that is being
    sent then goes in two packets, so that one long document doesn't keep its
    source from its target.  Copies that start later can't enter the mix.
    """

    def copy(turn: Column) -> Column:
        start = F.col("sent") + turn * F.col("source_size")
        in_time = F.greatest(F.least(F.floor("target") - start, F.col("size")), F.lit(0))

        def packet(start: Column, words: Column) -> Column:
            finish = (start + words) / F.greatest("target", F.lit(1.0))
            place = F.struct(finish.alias("finish"), F.col("_rank").alias("rank"), start.alias("start"))
            return F.struct(place.alias("place"), words.alias("words"), turn.alias("turn"))

        return F.array(packet(start, in_time), packet(start + in_time, F.col("size") - in_time))

    packets = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy))
    return F.filter(packets, lambda p: (p["words"] > 0) & (p["place"]["start"] <= F.col("target")))


def budget_cut(queued: DataFrame, rows_per_slice: int = 20_000) -> tuple[Row, int] | None:
    """Place of the packet at which the sorted stream reaches the budget, and the words taken of it.

    The budget is the size of all documents together; None says that the whole
    stream stays within it.  The stream is sorted by ranges of virtual time,
    which hold about equally many words.  Their totals tell in which range the
    budget is reached, and only that range is added up packet by packet.
    """
    size = queued.agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).first()
    slices = math.ceil(size["rows"] / rows_per_slice)
    stream = queued.select(F.explode("packets").alias("packet")).select("packet.*")
    stream = stream.withColumn("slice", F.floor(F.least("place.finish", F.lit(2.0)) * slices))
    totals = stream.groupBy("slice").agg(F.sum("words").alias("words"))

    def reached(rows: DataFrame, order: str, before: int) -> Row | None:
        up_to = F.sum("words").over(Window.orderBy(order)) + before
        return rows.withColumn("up_to", up_to).where(F.col("up_to") >= size["words"]).orderBy(order).first()

    last = reached(totals, "slice", 0)
    if last is None:
        return None
    cut = reached(stream.where(F.col("slice") == last["slice"]), "place", last["up_to"] - last["words"])
    return cut["place"], cut["words"] - (cut["up_to"] - size["words"])


def fair_queue(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each document's place in the mix.

    ``docs`` holds ``doc_id``, ``source`` and ``size`` (words) and is read
    several times, so it should be a stored table.  Added are ``source_size``,
    ``target``, ``sent`` (words that the source sends before the document) and
    ``copies``, an array with the words taken from each copy of the document in
    the mix.  Only a document at a source's or the stream's end is taken in part.
    Documents with no words are never taken, repeated rows are documents of
    their own, and an empty table gives an empty mix.
    """
    targets = source_targets(docs, max_repeats=max_repeats)
    sources = docs.join(F.broadcast(targets) if _few(targets) else targets, F.col("source").eqNullSafe(F.col("_source")))
    queued = running_total(sources.drop("_source"), "_rank", F.col("size"), ["doc_id", "size"], "sent")
    queued = stage_table(queued, "queued-documents").withColumn("packets", _packets(max_repeats))
    cut = budget_cut(queued)

    def taken(packet: Column) -> Column:
        if cut is None:
            return packet["words"]
        place, words = cut
        end = F.struct(*[F.lit(value).alias(name) for name, value in place.asDict().items()])
        return F.when(packet["place"] < end, packet["words"]).when(packet["place"] == end, F.lit(words)).otherwise(0)

    def copy(turn: Column) -> Column:
        own = F.filter("packets", lambda packet: packet["turn"] == turn)
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, packet: total + taken(packet))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda words: words > 0)
    return queued.withColumn("copies", copies).drop("_rank", "packets")


def _few(targets: DataFrame, most: int = 10_000) -> bool:
    """Whether the table of sources is small enough to send to every executor."""
    return targets.limit(most + 1).count() <= most


def finish_time(turn: Column) -> Column:
    """Virtual time at which copy ``turn`` (from 0) of a document has been sent."""
    return (F.col("sent") + F.col("size") + turn * F.col("source_size")) / F.greatest("target", F.lit(1.0))


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, in the order of the mix."""
    docs = documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    queued = fair_queue(stage_table(docs, "document-sizes"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, words: total + words)
    return (
        queued.withColumns({"taken": taken, "finish": finish_time(F.lit(0))})
        .orderBy("finish", "doc_id")
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its first ``words`` words, unchanged up to there."""
    start = F.ltrim(text, F.lit(GAP_CHARACTERS))
    rest = F.element_at(F.split(start, WORD_GAP, words + 1), -1)
    return F.btrim(F.left(start, F.length(start) - F.length(rest)), F.lit(GAP_CHARACTERS))


@works_on("doc_id", "source", "text", "n_chars")
def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents in the order of the mix, with the columns of ``docs``.

    A document appears once for each copy that the mix takes; the copy at a
    source's cut holds only the words up to the cut.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    queued = fair_queue(sized)
    copies = queued.select("*", F.posexplode("copies").alias("_turn", "_words"))
    text = F.when(F.col("_words") < F.col("size"), first_words(F.col("text"), F.col("_words").cast("int"))).otherwise(
        F.col("text")
    )
    mixed = copies.withColumns({"text": text, "_finish": finish_time(F.col("_turn"))})
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.orderBy("_finish", "doc_id").select(*docs.columns)
