"""Unbroken runs of equal values within groups.

A group is cut into ordered slices.  Runs are found inside each slice, and a
table with one row for each slice joins those that go on from one slice to the
next, so a key with a large share of all rows is still worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_runs(df: DataFrame, key: str, order: Sequence[str], value: str, slice_expr: Column, name: str = "run") -> DataFrame:
    """Add ``name``, the ``order`` columns of the first row of the run that each row belongs to.

    Within a ``key``, rows in ``order`` form a run while ``value`` stays the
    same.  ``value`` must not be null, ``order`` must not tie, and
    ``slice_expr`` must not decrease in ``order``.
    """
    rows = df.withColumns({"_slice": slice_expr, "_at": F.struct(*order)})
    inside = Window.partitionBy(key, "_slice").orderBy(*order)
    before = F.lag(value).over(inside)
    rows = rows.withColumn("_start", F.when(before != F.col(value), F.col("_at")))
    rows = rows.withColumn("_inner", F.max("_start").over(inside))
    ends = [F.min(F.struct("_at", value)).alias("first"), F.max(F.struct("_at", value)).alias("last")]
    slices = rows.groupBy(key, "_slice").agg(*ends, F.max("_start").alias("inner"))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    last_value = F.lag(F.col("last")[value]).over(by_slice)
    goes_on = F.coalesce(last_value == F.col("first")[value], F.lit(False))
    slices = slices.withColumn("opened", F.when(~goes_on, F.col("first._at")))
    earlier = F.max(F.coalesce("inner", "opened")).over(by_slice.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(key, "_slice", F.coalesce("opened", earlier).alias("_carried"))
    marked = rows.join(slices, [key, "_slice"]).withColumn(name, F.coalesce("_inner", "_carried"))
    return marked.select(*df.columns, name)
