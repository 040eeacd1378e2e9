"""Helpers that several of the text operators share."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teleflow.sources.scratch import write_scratch
from teleflow.sources.tables import read_table

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"

# Up to this many names of texts go to every task, so that the other texts needn't move.
MOST_NAMES = 4_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pages")


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Later steps then read the written rows instead of computing them again,
    and lost executors cost no recomputation of earlier steps.
    """
    return write_scratch(df, name)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def works_on(*used: str) -> Callable[[Stage], Stage]:
    """Marks a pipeline stage that works on the columns ``used`` alone.

    All other columns of its input are carried along as one and come back
    unchanged, so their names may be the same as any that the stage uses itself.
    """

    def decorate(stage: Stage) -> Stage:
        @wraps(stage)
        def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
            names = {name: f"`{name.replace('`', '``')}`" for name in docs.columns}
            others = [name for name in names if name not in used]
            # Parquet needs at least one field.
            fields = [F.lit(None).cast("int").alias("none")]
            fields += [F.col(names[name]).alias(f"c{i}") for i, name in enumerate(others)]
            own = [name for name in names if name in used]
            found = stage(spark, docs.select(*own, F.struct(*fields).alias("carried")), tables_dir)
            back = {name: F.col(f"carried.c{i}").alias(name) for i, name in enumerate(others)}
            return found.select(*[back.get(name, F.col(names[name])) for name in names])

        return run

    return decorate


def trimmed(text: Column) -> Column:
    """``text`` without white space at its ends; null counts as empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARACTERS))


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (0 for null)."""
    body = trimmed(text)
    return F.when(body == "", F.lit(0)).otherwise(F.size(F.split(body, WORD_GAP))).cast("long")


def running_total(
    df: DataFrame, group: str, value: Column, order: list[str], name: str, rows_per_slice: int = 20_000
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    The rows of a group are taken in a shuffled order that depends only on the
    columns in ``order``.  That order is cut into slices of about
    ``rows_per_slice`` rows; totals of the slices give each slice its start, so
    no task has to hold a whole group however large the group is.  ``df`` is
    read twice and ``group`` must not hold nulls.
    """
    slices = max(1, math.ceil(df.count() / rows_per_slice))
    mixed = F.xxhash64(F.lit(name), *order)
    place = F.floor((mixed / F.lit(2.0**64) + 0.5) * slices).cast("long")
    rows = df.withColumns({"_value": value.cast("long"), "_mixed": mixed, "_slice": place})
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_slice")
        .agg(F.sum("_value").alias("_total"))
        .select(group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    within = (
        Window.partitionBy(group, "_slice").orderBy("_mixed", *order).rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0))
    return rows.join(starts, [group, "_slice"]).select(*df.columns, before.alias(name))
