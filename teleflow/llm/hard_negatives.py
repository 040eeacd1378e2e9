"""Hard negatives: vectors of another label that score almost as high as a positive.

Scores are inner products of vectors of whole numbers.  Most pairs are judged
by a summary first: for segments of a vector, its mean there and how far it
deviates from it.  The products of the means, plus or minus those of the
deviations, bound the score of a pair.  Only pairs whose bounds reach the
wanted scores are looked at again with shorter segments, and at last in full.

Anchors come in blocks of a fixed size.  Each block is sent to all tasks, which
read the stored vectors where they lie and keep the best few of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teleflow.llm.common import stage_table

# Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in percent of the positive's.
LEAST_PERCENT = 80

# Anchors that are sent to all tasks at once, and those compared with a batch of vectors together.
BLOCK_ANCHORS = 20_000
TILE_ANCHORS = 64
# Segments of a vector in each summary, from coarse to fine.
SEGMENTS = (4, 16, 32)
# From this share of pairs on, one product of whole matrices is cheaper than single ones.
MANY = 0.1

RESULT_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``row``, ``vec_id``, ``label`` and ``v``, in whole numbers, of the rows that take part."""
    v = F.col("embedding").cast("array<double>")
    rows = table.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "label", v.alias("v"))

    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    rows = rows.where(F.col("label").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", bad))
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE)))
    rows = stage_table(rows.withColumn("label", F.xxhash64("label")), "labelled-vectors")
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


class Vectors:
    """Some vectors, with a summary of their segments for each number of segments."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.peak = float(np.abs(values).max(initial=0))
        self.summaries = []
        for count in SEGMENTS:
            cuts = np.unique(np.linspace(0, values.shape[1], count, endpoint=False).astype(int))
            sizes = np.diff(np.r_[cuts, values.shape[1]])
            means = np.add.reduceat(values, cuts, axis=1) / sizes
            rest = values - np.repeat(means, sizes, axis=1)
            # Scaled so that products of summaries count each component.
            self.summaries.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest * rest, cuts, axis=1))))


def products(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``x[i]``, ``y[j]``."""
    if len(i) > MANY * len(x) * len(y):
        return (x @ y.T)[i, j]
    return np.einsum("ij,ij->i", x[i], y[j])


def scored_pairs(
    anchors: Vectors, others: Vectors, allowed: np.ndarray, least: np.ndarray, most: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, other, score)`` of the allowed pairs that score from ``least`` to ``most`` of the anchor."""
    i, j = np.nonzero(allowed)
    largest = anchors.peak * others.peak * others.values.shape[1]
    for (means, spread), (other_means, other_spread) in zip(anchors.summaries, others.summaries):
        middle, reach = products(means, other_means, i, j), products(spread, other_spread, i, j)
        reach += 1 + 1e-12 * largest  # rounding
        near = (middle + reach >= least[i]) & (middle - reach <= most[i])
        i, j = i[near], j[near]
    if largest < 2**53:
        scores = products(anchors.values, others.values, i, j).astype(np.int64)
    elif largest < 2**63:
        scores = products(anchors.values.astype(np.int64), others.values.astype(np.int64), i, j)
    else:
        raise OverflowError("scores of these vectors exceed 64 bits")
    near = (scores >= least[i]) & (scores <= most[i])
    return i[near], j[near], scores[near]


def _best(found: list[np.ndarray], count: int) -> np.ndarray:
    """The first ``count`` columns ``(question, score, vec_id)`` of each question."""
    question, score, vec_id = rows = np.concatenate(found, axis=1)
    order = np.lexsort((vec_id, -score, question))
    question = question[order]
    starts = np.flatnonzero(np.r_[True, question[1:] != question[:-1]][: len(question)])
    place = np.arange(len(question)) - np.repeat(starts, np.diff(np.r_[starts, len(question)]))
    return rows[:, order[place < count]]


def best_scored(
    vectors: DataFrame, anchors: pd.DataFrame, same_label: bool, least: np.ndarray, most: np.ndarray, count: int
) -> DataFrame:
    """The best ``count`` rows ``(question, vec_id, score)`` for each question.

    Question ``q`` of anchor ``a`` has number ``a * width + q``, and asks for
    scores from ``least[a, q]`` to ``most[a, q]`` among the other vectors of the
    same label, or among those of other labels.
    """
    width = least.shape[1]
    order = np.argsort(anchors["label"].to_numpy(), kind="stable")
    values = np.array(anchors["v"].to_list(), dtype=np.float64).reshape(len(anchors), -1)
    sent = vectors.sparkSession.sparkContext.broadcast(
        (order, values, anchors["row"].to_numpy(), anchors["label"].to_numpy(), least, most)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, values, rows, labels, least, most = sent.value
        tiles = [order[low : low + TILE_ANCHORS] for low in range(0, len(order), TILE_ANCHORS)]
        tiles = [(tile, Vectors(values[tile]), least[tile].copy(), np.zeros((3, 0), dtype=np.int64)) for tile in tiles]
        for batch in batches:
            row, vec_id, label = (batch[name].to_numpy() for name in ("row", "vec_id", "label"))
            every = Vectors(batch["v"].flatten().to_numpy().reshape(len(batch), -1).astype(np.float64))
            for k, (tile, own, floor, best) in enumerate(tiles):
                allowed = (labels[tile][:, None] == label) == same_label
                allowed &= rows[tile][:, None] != row
                a, other, score = scored_pairs(own, every, allowed, floor.min(axis=1), most[tile].max(axis=1))
                found = [best]
                for q in range(width):
                    wanted = (score >= floor[a, q]) & (score <= most[tile][a, q])
                    found.append(np.stack([a[wanted] * width + q, score[wanted], vec_id[other[wanted]]]))
                if sum(part.shape[1] for part in found[1:]):
                    best = _best(found, count)
                    # A question with enough answers takes no lower scores any more.
                    question, answers = np.unique(best[0], return_counts=True)
                    last = np.cumsum(answers)[answers == count] - 1
                    floor.flat[question[answers == count]] = best[1, last]
                    tiles[k] = (tile, own, floor, best)
        for tile, _, _, best in tiles:
            question = tile[best[0] // width] * width + best[0] % width
            yield pa.RecordBatch.from_arrays(
                [pa.array(question), pa.array(best[2]), pa.array(best[1])], names=["question", "vec_id", "score"]
            )

    found = vectors.mapInArrow(search, "question long, vec_id long, score long")
    first = Window.partitionBy("question").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def _block_negatives(vectors: DataFrame, anchors: pd.DataFrame) -> DataFrame:
    """Hard negatives of one block of anchors."""
    lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    any_score = np.full((len(anchors), 1), lowest), np.full((len(anchors), 1), highest)
    positives = best_scored(vectors, anchors, True, *any_score, POSITIVES).toPandas()
    places = positives["question"].to_numpy(), positives["rank"].to_numpy() - 1
    scores = positives["score"].to_numpy()
    # Questions without a positive ask for nothing.
    least, most = np.full((len(anchors), POSITIVES), highest), np.full((len(anchors), POSITIVES), lowest)
    least[places], most[places] = -(-LEAST_PERCENT * scores // 100), scores
    negatives = best_scored(vectors, anchors, False, least, most, NEGATIVES)
    asked = pd.DataFrame({
        "question": places[0] * POSITIVES + places[1],
        "anchor_id": anchors["vec_id"].to_numpy()[places[0]],
        "positive_id": positives["vec_id"],
        "positive_score": scores,
    })
    schema = "question long, anchor_id long, positive_id long, positive_score long"
    named = F.broadcast(vectors.sparkSession.createDataFrame(asked, schema))
    return negatives.join(named, "question").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def hard_negatives(table: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the anchors in ``table`` (``vec_id``, ``embedding``, ``label``).

    The positives of an anchor are the best ``POSITIVES`` other vectors of its
    label.  For each, the best ``NEGATIVES`` vectors of other labels follow that
    score at most as high and at least ``LEAST_PERCENT`` of it, ties by smaller
    ``vec_id``.  Rows with a null label or vector, with a null or non-finite
    component, or with another length than most take no part.  Rows that repeat
    an id are vectors of their own, other columns are ignored, and an empty
    table gives an empty result.
    """
    vectors = usable_vectors(table)
    anchors = vectors.where(is_anchor)
    found = table.sparkSession.createDataFrame([], RESULT_SCHEMA)
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toPandas()
        if len(some):
            found = found.union(stage_table(_block_negatives(vectors, some), "hard-negatives"))
    return found
