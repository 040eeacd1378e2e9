"""Routing phone-keyed rows to numbered buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from teleflow.functions.routing import DEFAULT_OTHER_BUCKET, DEFAULT_PREFIX_RULES, hash_bucket, prefix_bucket


def route_by_rule(
    df: DataFrame,
    rules: Sequence[tuple[str, int]] = DEFAULT_PREFIX_RULES,
    default: int = DEFAULT_OTHER_BUCKET,
    key: str = "phone",
    name: str = "bucket",
) -> DataFrame:
    """Add ``bucket`` from a first-match list of ``(prefix, bucket)`` rules."""
    return df.withColumn(name, prefix_bucket(key, rules, default))


def route_by_hash(df: DataFrame, n: int = 4, key: str = "phone", name: str = "bucket") -> DataFrame:
    """Add ``bucket`` = default hash routing of ``key`` into ``n`` buckets."""
    return df.withColumn(name, hash_bucket(key, n))
