"""Sharding by Karmarkar-Karp differencing.

Documents with equal texts form an indivisible group, and the groups are dealt
to shards of nearly equal bytes.  Differencing starts with one partial
partition per group (all its bytes in one part) and repeatedly joins the two
partial partitions of largest spread, the fullest part of one with the
emptiest part of the other, until one partition is left.

Tasks do this for blocks of groups.  What a block leaves is again a partial
partition, a list of one number per shard, and the blocks' lists are joined
the same way at the end.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.llm.common import documents, running_total, stage_table

SHARDS = 16
GROUPS_PER_BLOCK = 50_000


def difference(partitions: list[list[int]]) -> list[list[int]]:
    """Part of the final partition that each part of each partial partition goes to.

    ``partitions`` holds lists of equal length, each in ascending order.  In the
    result, ``[i][k]`` is the final part of part ``k`` of partition ``i``; final
    parts are numbered in ascending order of their sums.
    """
    parts = len(partitions[0])
    heap = [(p[0] - p[-1], i, p) for i, p in enumerate(partitions)]
    heapq.heapify(heap)
    joins: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, first, a = heapq.heappop(heap)
        _, second, b = heapq.heappop(heap)
        sums = [x + y for x, y in zip(a, reversed(b))]
        order = sorted(range(parts), key=sums.__getitem__)
        joins.append((first, second, order))
        joined = [sums[k] for k in order]
        heapq.heappush(heap, (joined[0] - joined[-1], len(partitions) + len(joins) - 1, joined))
    places = {heap[0][1]: list(range(parts))}
    for number in range(len(joins) - 1, -1, -1):
        first, second, order = joins[number]
        final = places.pop(len(partitions) + number)
        own, other = [0] * parts, [0] * parts
        for k, part in zip(order, final):
            own[k] = part
            other[parts - 1 - k] = part
        places[first], places[second] = own, other
    return [places[i] for i in range(len(partitions))]


def _split_block(shards: int):
    def split(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["bytes", "key"], ascending=[False, True], ignore_index=True)
        empty = [0] * (shards - 1)
        final = difference([[*empty, size] for size in groups["bytes"].tolist()])
        return groups.assign(part=np.array([places[-1] for places in final], dtype=np.int32))

    return split


def _join_blocks(shards: int):
    def join(sums: pd.DataFrame) -> pd.DataFrame:
        table = sums.pivot_table(index="block", columns="part", values="bytes", fill_value=0, aggfunc="sum")
        table = table.reindex(columns=range(shards), fill_value=0).sort_index()
        # A block's parts are in ascending order of bytes already.
        final = difference([[int(x) for x in row] for row in table.to_numpy()])
        return pd.DataFrame(
            {
                "block": np.repeat(table.index.to_numpy(), shards),
                "part": np.tile(np.arange(shards, dtype=np.int32), len(table)),
                "shard": np.array(final, dtype=np.int32).ravel(),
            }
        )

    return join


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, a gapless number within the shard.

    ``docs`` holds ``doc_id``, ``size`` and ``key``; rows with equal keys stay
    together.  It is read several times, so it should be a stored table.
    """
    groups = docs.groupBy("key").agg(F.sum("size").alias("bytes"))
    blocks = max(1, math.ceil(groups.count() / GROUPS_PER_BLOCK))
    blocked = groups.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    split = stage_table(
        blocked.groupBy("block").applyInPandas(
            _split_block(shards), "key string, bytes long, block long, part int"
        ),
        "shard-parts",
    )
    # One row per block and part: sixteen small rows for 50,000 groups.
    sums = split.groupBy("block", "part").agg(F.sum("bytes").alias("bytes"))
    places = sums.groupBy().applyInPandas(_join_blocks(shards), "block long, part int, shard int")
    placed = docs.join(split.join(places, ["block", "part"]).select("key", "shard"), "key")
    return running_total(stage_table(placed, "shards"), "shard", F.lit(1), ["doc_id", "size", "text_crc32"], "slot")


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; a null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("key"),
    )
    return assign_shards(stage_table(docs, "document-sizes")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
