"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from teleflow.session import scratch_path
from teleflow.sources.fs import remove_own

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders written by the step that ``write_result`` is running, if any.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete the shuffle files of each query as soon as it ends."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder and read it back.

    The written rows take the place of the shuffle files, which are deleted.
    Tables with texts take about a third less room by zstd than by Spark's default.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    with _shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_result(step: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``step`` returns, then remove the tables that ``step`` wrote on the way."""
    written: list[str] = []
    token = _WRITTEN.set(written)
    try:
        df = step()
    finally:
        _WRITTEN.reset(token)
    result = write_scratch(df, name)
    for path in written:
        remove_own(df.sparkSession, path)
    return result


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows of ``df``, written once for several uses and removed after them."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own(spark, path)
