"""Set-similarity joins: pairs of entities whose token sets nearly coincide.

Each entity (for example a phone) has a set of tokens (for example hosts).
Entities with equal sets are found by grouping, and only different sets are
compared.  Two sets that are similar enough differ in few tokens, at most ``d``
for their sizes.  So when the tokens are dealt by their hash into ``d + 1``
parts, at least one part is the same in both sets.  Sets that share a part are
candidates, and candidates are scored with their exact Jaccard similarity.

No pair is missed, and a part holds so many tokens that sets which merely share
popular ones rarely meet.  A set has one key for each part, about one for every
nine tokens at a similarity of 0.9.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.session import scratch_path


def part_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """``(set_id, size, level, part, key)``: sets similar by ``threshold`` share a ``level``, ``part`` and ``key``.

    ``sets`` holds ``set_id`` and ``tokens``.  The sizes of similar sets differ by
    at most the factor ``1 / threshold``, which is also the width of a level of
    sizes.  So each set is keyed for its own level and for the next one.  Levels
    at which similar sets must be equal have no keys.
    """
    # Slightly wider levels keep rounding from putting similar sizes two levels apart.
    width = 1 / threshold * (1 + 1e-6)
    own = F.floor(F.log("size") / math.log(width))
    largest = F.floor(F.pow(F.lit(width), F.col("level") + 1) + 1e-6)
    differing = F.floor(2 * largest * (1 - threshold) / (1 + threshold) + 1e-6)
    sized = sets.withColumn("size", F.size("tokens"))
    levels = sized.withColumn("level", F.explode(F.array(own, own + 1))).withColumn("parts", differing + 1)
    # A part without tokens has a key too, since it may be the one that two sets share.
    empty = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda part: F.struct(part.alias("part"), F.lit(0).cast("long").alias("hash")))
    dealt = F.transform("tokens", lambda token: F.struct(F.pmod(F.xxhash64(token), "parts").alias("part"), F.xxhash64(F.lit(1), token).alias("hash")))
    hashes = levels.where(F.col("parts") > 1).select("set_id", "size", "level", F.inline(F.concat(empty, dealt)))
    return hashes.groupBy("set_id", "size", "level", "part").agg(F.bit_xor("hash").alias("key"))


def similar_pairs(
    sets: DataFrame, entity: str = "entity", token: str = "token", threshold: float = 0.8, min_tokens: int = 1
) -> DataFrame:
    """All pairs ``(a, b)`` with ``a < b`` whose exact Jaccard similarity is at least ``threshold``.

    ``sets`` holds one row per (entity, token); duplicates are removed here.
    Entities with fewer than ``min_tokens`` different tokens take no part.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = sets.sparkSession
    grouped = sets.where(F.col(entity).isNotNull()).groupBy(F.col(entity).alias("entity"))
    grouped = grouped.agg(F.array_sort(F.collect_set(token)).alias("tokens")).where(F.size("tokens") >= max(min_tokens, 1))
    # The sets feed several branches, so they are derived once.
    path = scratch_path(spark, "sets")
    grouped.withColumn("set_id", F.md5(F.to_json("tokens"))).write.parquet(path)
    stored = spark.read.parquet(path)
    members, different = stored.select("entity", "set_id"), stored.select("set_id", "tokens").dropDuplicates(["set_id"])

    keys = part_keys(different, threshold)
    left, right = (keys.select("level", "part", "key", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size")]) for side in "ab")
    near = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * (threshold - 1e-9)
    candidates = left.join(right, ["level", "part", "key"]).where((F.col("set_id_a") < F.col("set_id_b")) & near)
    scored = candidates.select("set_id_a", "set_id_b").distinct()
    for side in "ab":
        scored = scored.join(different.toDF(f"set_id_{side}", f"tokens_{side}"), f"set_id_{side}")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similarity = shared / (F.size("tokens_a") + F.size("tokens_b") - shared)
    scored = scored.select("set_id_a", "set_id_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)

    a, b = members.toDF("a", "set_id_a"), members.toDF("b", "set_id_b")
    across = scored.join(a, "set_id_a").join(b, "set_id_b")
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity")
    equal = a.join(b, F.col("set_id_a") == F.col("set_id_b")).where(F.col("a") < F.col("b"))
    return across.unionByName(equal.select("a", "b", F.lit(1.0).alias("similarity")))
