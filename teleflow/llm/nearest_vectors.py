"""Nearest vectors by multi-index hashing.

A rotation learned from a sample turns each vector into a binary code whose
Hamming distances follow the angles between vectors.  Codes are cut into
substrings of 16 bits, and each substring has an index from its value to the
vectors with it.  If two codes differ in at most ``r`` of their bits, then one
of their ``m`` substrings differs in at most ``r / m`` bits, so looking up all
values that close to the query's substrings finds every code within ``r``.
Those are ranked by the exact cosine of the original vectors.

All vectors are dealt to blocks, each with its own indexes, and a group of
queries searches each block; the best of all blocks make the answer.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teleflow.llm.common import stage_table
from teleflow.sources.tables import read_table

NEAREST = 5
QUERY_STEP = 50
# Vectors that the rotation and the search radius are learned from, at most.
SAMPLE_VECTORS = 10_000
# Share of the sample's true neighbours that the radius must cover.
COVERED = 0.985
SUBSTRING_BITS = 16
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def learn_rotation(sample: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation that bring unit vectors closest to the corners of a cube."""
    mean = sample.mean(axis=0)
    centered = sample - mean
    rotation = np.linalg.qr(np.random.default_rng(0).standard_normal((sample.shape[1],) * 2))[0]
    for _ in range(steps):
        corners = np.where(centered @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(centered.T @ corners)
        rotation = left @ right
    return mean, rotation


def binary_codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Codes of unit vectors as rows of 16-bit substrings; missing bits are 0."""
    bits = (vectors - mean) @ rotation > 0
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
    return np.packbits(bits, axis=1).view(np.uint16)


def differing_bits(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def search_radius(vectors: np.ndarray, codes: np.ndarray, queries: int = 300) -> int:
    """Hamming distance within which ``COVERED`` of the nearest sample vectors lie."""
    distances = [0]
    for i in range(min(queries, len(vectors))):
        cosines = vectors @ vectors[i]
        cosines[i] = -2
        nearest = np.argsort(-cosines)[:NEAREST]
        distances += differing_bits(codes[nearest], codes[i]).tolist()
    return int(np.quantile(distances, COVERED, method="higher"))


@cache
def _close_values(bits: int) -> np.ndarray:
    """All 16-bit values with at most ``bits`` ones."""
    values = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)
    return values[np.bitwise_count(values) <= bits]


class SubstringIndex:
    """For each substring, the vectors in order of its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        every = np.arange((1 << SUBSTRING_BITS) + 1)
        self.starts = [np.searchsorted(column[order], every) for column, order in zip(codes.T, self.orders)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at most ``radius`` bits from ``code``."""
        found = np.zeros(len(self.codes), dtype=bool)
        for part, order, starts in zip(code, self.orders, self.starts):
            values = (_close_values(radius // len(code)) ^ part).astype(np.int64)
            low, count = starts[values], starts[values + 1] - starts[values]
            low, count = low[count > 0], count[count > 0]
            steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found[order[np.repeat(low, count) + steps]] = True
        places = np.flatnonzero(found)
        return places[differing_bits(self.codes[places], code) <= radius]


def usable_vectors(table: DataFrame) -> DataFrame:
    """``row``, ``vec_id`` and ``v`` of the vectors that take part.

    Left out are null vectors, zero vectors, vectors with a null or non-finite
    component and those of another length than most.  Rows that repeat an id
    are vectors of their own.
    """
    v = F.col("embedding").cast("array<double>")

    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    rows = table.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), v.alias("v"))
    rows = rows.where(F.col("v").isNotNull() & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0))
    rows = stage_table(rows, "vectors")
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, is_query: Column, most: int = NEAREST) -> DataFrame:
    """The ``most`` nearest other rows of each query row, by cosine."""
    schema = "query_row long, query_id long, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("row")).limit(SAMPLE_VECTORS).select("v").toPandas()["v"]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = np.stack(sample.to_list())
    known = known / np.linalg.norm(known, axis=1, keepdims=True)
    mean, rotation = learn_rotation(known)
    radius = search_radius(known, binary_codes(known, mean, rotation))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(block) and len(queries):
            raw = np.stack(block["v"].to_list())
            norms = np.sqrt((raw * raw).sum(axis=1))
            index = SubstringIndex(binary_codes(raw / norms[:, None], mean, rotation))
            ids, rows = block["vec_id"].to_numpy(), block["row"].to_numpy()
            for query in queries.itertuples():
                norm = math.sqrt((query.v * query.v).sum())
                code = binary_codes(query.v[None] / norm, mean, rotation)[0]
                places = index.within(code, radius)
                places = places[rows[places] != query.row]
                if len(places) < most:  # too few this close: rank the whole block
                    places = np.flatnonzero(rows != query.row)
                scores = (raw[places] * query.v).sum(axis=1) / (norms[places] * norm)
                for k in np.lexsort((ids[places], -scores))[:most]:
                    found.append((query.row, query.vec_id, ids[places[k]], scores[k]))
        return pd.DataFrame(found, columns=["query_row", "query_id", "vec_id", "score"])

    total, asked = vectors.count(), vectors.where(is_query).count()
    blocks, groups = math.ceil(total / BLOCK_VECTORS), max(1, math.ceil(asked / BLOCK_QUERIES))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    indexed = vectors.withColumn("block", dealt(blocks)).select("*", each(groups).alias("group"))
    queries = vectors.where(is_query).withColumn("group", dealt(groups)).select("*", each(blocks).alias("block"))
    found = indexed.groupBy("block", "group").cogroup(queries.groupBy("block", "group")).applyInPandas(search, schema)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest vectors of every fiftieth vector among all others."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % QUERY_STEP == 0)
