"""Global ranks, ordered buckets and numbering within groups.

None of these puts a whole dataset or a whole group in one task:

* :func:`global_row_number` range-sorts in parallel and derives each row's
  rank from per-partition counts (one row per partition, broadcast);
* :func:`sequence_within_groups` numbers a group's rows in order by first
  splitting the group into ordered slices (for example hours of event time),
  numbering inside each slice, and adding the row counts of earlier slices,
  so a key holding a large share of all rows is still numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default ranking: the four counters descending, then phone ascending by
# UTF-8 bytes (Spark's binary string order), so no two phones tie.
DEFAULT_RANK_ORDER = (
    ("up_packets", "desc"),
    ("down_packets", "desc"),
    ("up_flow", "desc"),
    ("down_flow", "desc"),
    ("phone", "asc"),
)


def sort_columns(order) -> list[Column]:
    """Columns from ``(name, 'asc'|'desc')`` pairs, names, or ready Columns."""
    out = []
    for item in order:
        if isinstance(item, Column):
            out.append(item)
        elif isinstance(item, str):
            out.append(F.col(item).asc())
        else:
            name, direction = item
            out.append(F.col(name).desc() if direction == "desc" else F.col(name).asc())
    return out

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n in ``order`` over the whole DataFrame, computed in parallel.

    The sorted rows are checkpointed to the shared checkpoint folder first,
    so the counts and the numbering see the same partitions even after a
    lost executor.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from teleflow.session import checkpoint_root

        checkpoint_root(spark)
    ordered = df.orderBy(*sort_columns(order)).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    index = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    ranked = ranked.withColumn(name, (F.col("_offset") + index + 1).cast("bigint"))
    return ranked.drop("_row_id", "_part", "_offset")


def rank_rows(df: DataFrame, order: Sequence[Column | str] = DEFAULT_RANK_ORDER, name: str = "rank") -> DataFrame:
    """Rank rows 1..n by ``order`` (busiest first by default, ties by phone)."""
    return global_row_number(df, order, name)


def sort_within_buckets(df: DataFrame, by: str = "bucket", order: Sequence[str] = ("phone",)) -> DataFrame:
    """Every row unchanged, laid out so each bucket's rows are contiguous and in
    ``order``; a large bucket spans several range partitions."""
    keys = [by, *order]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def sequence_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    name: str = "seq",
) -> DataFrame:
    """Number each group's rows 1..k in ascending ``order`` (the secondary sort).

    ``slice_expr`` must be non-decreasing in ``order`` (for example the hour of
    the first order column); it cuts every group into slices that are numbered
    independently and then shifted by the sizes of the group's earlier slices.
    """
    sliced = df.withColumn("_slice", slice_expr)
    sizes = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_slice_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_slice", F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order)
    numbered = sliced.withColumn("_n", F.row_number().over(inside))
    numbered = numbered.join(offsets, [*keys, "_slice"])
    return numbered.withColumn(name, (F.col("_before") + F.col("_n")).cast("bigint")).drop("_slice", "_n", "_before")


def running_sum_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    slice_expr: Column,
    name: str = "running",
) -> DataFrame:
    """Add the sum of ``value`` over each row and the earlier rows of its group, in ascending ``order``.

    ``slice_expr`` cuts groups as in :func:`sequence_within_groups`; the sums of
    a group's earlier slices are added to those inside a slice.
    """
    sliced = df.withColumn("_slice", slice_expr)
    sums = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_slice_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_slice", F.coalesce(F.sum("_slice_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumn("_inside", F.sum(value).over(inside)).join(offsets, [*keys, "_slice"])
    return summed.withColumn(name, F.col("_before") + F.col("_inside")).drop("_slice", "_inside", "_before")
