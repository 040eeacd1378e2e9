"""Exact nearest-rank percentiles per group, without sorting a group in one task.

A group's p-th percentile by nearest rank is the smallest value ``v`` such
that at least ``p`` percent of the group's values are ``<= v``, i.e. the value
at rank ``ceil(p / 100 * n)`` in ascending order.

Sorting all values of a group in one task does not survive a group that holds
a third of all rows, so the search runs in two aggregation passes:

1. values are cut into coarse ranges (``value >> range_bits``) and counted
   per ``(group, range)``; cumulative counts over those small histograms tell,
   for every requested rank, which range holds it and how many values lie
   below that range;
2. only the rows of those few target ranges are counted again per exact
   value, and the cumulative counts inside the range pick the value.

Both passes are partial hash aggregations, so a hot group is counted by every
task in parallel; the windows run over histograms, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teleflow.session import checkpoint_root


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    percentiles: Sequence[float],
    names: Sequence[str] | None = None,
    range_bits: int = 16,
) -> DataFrame:
    """One row per group: ``records`` and one column per percentile (nearest rank).

    ``value`` must be an integral column; nulls are ignored.
    """
    names = list(names or [f"p{int(p) if float(p).is_integer() else p}" for p in percentiles])
    vals = df.select(group, F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    vals = vals.withColumn("_range", F.shiftright(F.col("_v"), range_bits))
    # Both passes read the narrow (group, value, range) rows; they are
    # written once to the shared checkpoint folder so the input is not
    # computed twice.
    checkpoint_root(df.sparkSession)
    vals = vals.checkpoint(eager=True)

    per_range = vals.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_range.select(
        group,
        "_range",
        "_n",
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(group)).alias("records"),
    )
    # Target rank of every percentile, ceil(p/100 * n) computed exactly in integers.
    targets = cum.select(
        group,
        "_range",
        "_n",
        "_cum",
        "records",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("_name"),
                        F.greatest(
                            F.lit(1),
                            F.expr(f"CAST(CEIL(records * {_as_fraction(p)}) AS BIGINT)"),
                        ).alias("_rank"),
                    )
                    for name, p in zip(names, percentiles)
                ]
            )
        ).alias("_t"),
    ).where((F.col("_t._rank") > F.col("_cum") - F.col("_n")) & (F.col("_t._rank") <= F.col("_cum")))
    targets = targets.select(
        group, "_range", "records", F.col("_t._name").alias("_name"),
        (F.col("_t._rank") - (F.col("_cum") - F.col("_n"))).alias("_rank_in_range"),
    )
    # At most len(percentiles) target ranges per group: a small table.
    wanted = targets.select(group, "_range").distinct()
    in_targets = vals.join(wanted, [group, "_range"], "left_semi")
    per_value = in_targets.groupBy(group, "_range", "_v").agg(F.count(F.lit(1)).alias("_k"))
    inside = Window.partitionBy(group, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_value = per_value.withColumn("_vcum", F.sum("_k").over(inside))
    picked = per_value.join(targets, [group, "_range"]).where(
        (F.col("_rank_in_range") > F.col("_vcum") - F.col("_k")) & (F.col("_rank_in_range") <= F.col("_vcum"))
    )
    wide = picked.groupBy(group, "records").pivot("_name", names).agg(F.first("_v"))
    return wide.select(group, "records", *names)


def _as_fraction(p: float) -> str:
    """``p / 100`` as an exact SQL decimal literal, so the rank uses no floating point."""
    text = repr(float(p) / 100.0) if not float(p).is_integer() else f"{int(p)}/100"
    if "/" in text:
        num, den = text.split("/")
        return f"(CAST({num} AS DECIMAL(20,0)) / CAST({den} AS DECIMAL(20,0)))"
    if math.isfinite(float(text)):
        return f"CAST('{text}' AS DECIMAL(20,10))"
    raise ValueError(f"bad percentile {p}")
